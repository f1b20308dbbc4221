"""Test the corpus jobs against their reference SQL, run in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from lakeward.llm import queries, queries_sql
from tests.llm.corpus import SCHEMAS
from tests.support import assert_rows_equal

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.shared_line_removal: queries_sql.SHARED_LINE_REMOVAL,
}


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_job_matches_reference_sql(spark, corpus, job):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(corpus, f"{name}.parquet"))).create_view(
                name
            )
        expected = connection.sql(SQL_BY_QUERY[job])
        result = job(spark, corpus)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
