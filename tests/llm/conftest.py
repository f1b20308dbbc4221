"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpus import EDGE_CASE_TABLES, write_corpus


@pytest.fixture(scope="session")
def sample_corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    return str(write_corpus(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES))


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return str(write_corpus(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(f"{request.param}_corpus")
