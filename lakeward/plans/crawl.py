"""Discover and catalog the datasets in a lake, and query them with SQL."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Mapping
from functools import partial
from itertools import chain, count
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, posexplode

from lakeward.governance import documents
from lakeward.operators.relational import union_by_name
from lakeward.plans import sql
from lakeward.plans.datasets import CORE_DATASETS
from lakeward.sources.dataset import Dataset
from lakeward.sources.discovery import find_datasets
from lakeward.sources.formats import quoted_name
from lakeward.sources.journal import utc_now
from lakeward.sources.lake import Lake
from lakeward.sources.storage import generate_unique_name
from lakeward.sources.versions import Version
from lakeward.workspace import run_concurrently, create_small_dataframe

_PROFILE_SCHEMA = (
    "bucket_name string, object_name string, column_name string, column_position int, "
    "file_format string, row_count bigint, null_count bigint, distinct_count bigint"
)


def discover_datasets(lake: Lake) -> dict[str, Dataset]:
    """Return all datasets in the lake, keyed by table name. Colliding names get a numeric suffix.

    Core datasets use their declared schema and tags, even if an external tool wrote them.
    """
    core_datasets = {dataset: dataset for dataset in CORE_DATASETS}
    datasets_by_name = {}
    for discovered in find_datasets(lake.storage):
        base_name = sql.table_name(discovered)
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        datasets_by_name[
            next(name for name in candidates if name not in datasets_by_name)
        ] = core_datasets.get(discovered, discovered)
    return datasets_by_name


def crawl_lake(lake: Lake) -> dict[str, Dataset]:
    """Catalog external datasets without modifying them, and return all readable datasets."""
    datasets = discover_datasets(lake)
    return {
        name: datasets[name]
        for name in _for_each_readable(lake, datasets, _catalog_external_dataset)
    }


def query_lake(
    lake: Lake, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL against the current version of every stored dataset.

    Governance records are exposed as ``lake_catalog``, ``lake_lineage`` and ``lake_quality``.
    """
    parsed_docs = documents.parse_documents(lake.documents())
    tables = {
        "lake_catalog": documents.catalog_entries(parsed_docs),
        "lake_lineage": documents.lineage_records(parsed_docs),
        "lake_quality": documents.quality_runs(parsed_docs),
        **_for_each_readable(lake, discover_datasets(lake), Lake.read),
    }
    return sql.run_sql_on_tables(lake.spark, tables, statement, parameters)


def profile_columns(lake: Lake, datasets: Mapping[str, Dataset]) -> DataFrame:
    """Return the position and exact row, null and distinct counts of each column in ``datasets``."""
    profiles = [create_small_dataframe(lake.spark, [], _PROFILE_SCHEMA)]
    for table, dataset in datasets.items():
        df = lake.read(dataset)
        count_exprs = [
            f"struct(count_if({column} IS NULL) AS nulls, count(DISTINCT {column}) AS different)"
            for column in map(quoted_name, df.columns)
        ]
        statement = f"SELECT count(*) AS total, array({', '.join(count_exprs)}) AS counts FROM `{table}`"
        stats_df = sql.run_sql_on_tables(lake.spark, {table: df}, statement)
        profile_df = stats_df.select("total", posexplode("counts")).select(
            lit(dataset.zone),
            lit(dataset.name),
            get(lit(df.columns), "pos"),
            col("pos") + 1,
            lit(dataset.file_format),
            "total",
            "col.*",
        )
        profiles.append(profile_df.toDF(*profiles[0].columns))
    return union_by_name(*profiles)


def _for_each_readable(
    lake: Lake, datasets: Mapping[str, Dataset], action: Callable[[Lake, Dataset], Any]
) -> dict[str, Any]:
    """Return the result of ``action`` for each dataset, skipping unreadable ones with a warning."""
    results = {}

    def run_or_warn(name: str) -> None:
        try:
            results[name] = action(lake, datasets[name])
        except (PySparkException, Py4JJavaError) as error:
            warnings.warn(
                f"{datasets[name].path} can't be read: {error!s:.300}", stacklevel=1
            )

    run_concurrently(lake.spark, *[partial(run_or_warn, name) for name in datasets])
    return {name: results[name] for name in datasets if name in results}


def _catalog_external_dataset(lake: Lake, dataset: Dataset) -> None:
    """Catalog an external dataset. Its sources are unknown, so no lineage is recorded."""
    if lake.version(dataset).number:
        return
    df = lake.read(dataset)
    version = Version(
        write_id=generate_unique_name(),
        written_at=utc_now(),
        row_count=df.count(),
        schema_json=df.schema.jsonValue(),
        tags=dataset.catalog_tags,
    )
    lake.journal.record_write(dataset, version)
