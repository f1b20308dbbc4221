"""Helpers for building inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeward.sources.tables import TABLE_SCHEMAS
from lakeward.sources.versions import DatasetFiles
from lakeward.workspace import create_small_dataframe

at = datetime.fromisoformat

# Disable automatic broadcast joins and scale the AQE thresholds down to match the test data.
LARGE_CLUSTER_CONFIG = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
}


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of source table ``name``."""
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS[name])


def make_sale(
    transaction_id=1,
    customer_id="C1",
    sold="2024-01-15",
    product="P1",
    amount="10.00",
    payment_method="cash",
    received="2024-01-16",
) -> tuple:
    """Build a ``raw_transactions`` row."""
    decimal_amount = amount and Decimal(amount)
    return (
        transaction_id,
        customer_id,
        sold and at(sold),
        product,
        decimal_amount,
        payment_method,
        at(received),
    )


def make_customer(
    customer_id="C1", signup_date="2023-06-01", country="US", email="c@mail.example"
) -> tuple:
    """Build a ``raw_customers`` row with a synthetic name and email address."""
    return (
        customer_id,
        "Ada",
        "Example",
        email,
        signup_date and at(signup_date),
        country,
    )


def product(
    product_id="P1", category="toys", price="10.00", in_stock=True, name="Kite"
) -> tuple:
    """Build a ``raw_products`` row."""
    return product_id, name, category, price and Decimal(price), in_stock


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> Path:
    """Write every source table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return output_dir


def connect_duckdb(source_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``source_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(str(source_dir / f"{name}.parquet")).create_view(name)
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, selecting only ``columns`` if any are given."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: Iterable, ordered: bool = False
) -> None:
    """Assert that rows match, including duplicates. Float columns are compared with a tolerance."""
    actual_rows = [
        _normalize_value(row)
        for row in (actual.collect() if isinstance(actual, DataFrame) else actual)
    ]
    expected_rows = [_normalize_value(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_equal, row, other)
        ), f"{row} is not {other}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    df: DataFrame, sql: str, source_dir: Path, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB result of ``sql``."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall(), ordered)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After ``collect``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate the job being killed."""


def run_with_injected_failures(job, monkeypatch, points=("before", "after")) -> None:
    """Retry ``job`` until it succeeds, failing once per dataset at each of the commit ``points``."""
    original_commit = DatasetFiles.commit
    injected_failures = set()

    def fail_once(files, point):
        if point in points and (files._path, point) not in injected_failures:
            injected_failures.add((files._path, point))
            raise Stopped

    def commit_with_failures(files, version):
        fail_once(files, "before")
        original_commit(files, version)
        fail_once(files, "after")

    with monkeypatch.context() as patch:
        patch.setattr(DatasetFiles, "commit", commit_with_failures)
        for restarts in count():
            try:
                job()
                break
            except (Stopped, StreamingQueryException) as error:
                assert "Stopped" in f"{error!r} {error}"
    assert restarts >= 2


def _normalize_value(value):
    """Recursively convert structs (Rows in Spark, dicts in DuckDB) to tuples."""
    if isinstance(value, tuple | dict):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    return (
        [_normalize_value(item) for item in value] if isinstance(value, list) else value
    )


def _values_equal(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


def _sort_key(row: Sequence) -> list:
    def value_sort_key(value) -> tuple:
        if isinstance(value, int | float | Decimal):
            return 1, float(f"{value:.9g}") if isinstance(value, float) else value, ""
        return 0, 0, repr(value)

    return [value_sort_key(value) for value in row]
