"""Spark SQL helpers and predefined queries for lake datasets.

A dataset's table is named after its zone and path: ``sales/transactions.parquet`` in the process
zone is ``process_sales_transactions``.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakeward.plans.datasets import CORE_DATASETS, Reader
from lakeward.sources.dataset import Dataset, Zone
from lakeward.workspace import new_work_folder

# Temporary views are session-scoped, so registration must be serialized across threads.
_TABLE_BINDING_LOCK = threading.Lock()

SALES_BY_PAYMENT = """
SELECT payment_method,
       count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS total_sales,
       try_divide(double(sum(amount)), count(amount)) AS average_sale
FROM process_sales_transactions
GROUP BY payment_method
ORDER BY total_sales DESC NULLS LAST, payment_method
"""

PAYMENT_METHOD_USAGE = f"""
SELECT payment_method, transaction_count, total_sales AS total_amount, average_sale AS avg_amount
FROM ({SALES_BY_PAYMENT})
ORDER BY transaction_count DESC, payment_method NULLS LAST
"""

# Pre-aggregate both sides so that the walk-in account is a single row and can't skew the join.
REGION_SEGMENT_REVENUE = """
WITH spend AS (
    SELECT customer_id, sum(amount) AS amount
    FROM process_sales_transactions
    GROUP BY customer_id
),
buyers AS (
    SELECT customer_id, region, customer_segment, count(*) AS copies
    FROM process_crm_customers
    GROUP BY customer_id, region, customer_segment
)
SELECT region,
       customer_segment,
       count(*) AS customer_count,
       CAST(sum(amount * copies) AS DECIMAL(38, 2)) AS total_revenue,
       try_divide(double(sum(amount * copies)), count(amount)) AS avg_customer_spend
FROM buyers JOIN spend USING (customer_id)
GROUP BY region, customer_segment
ORDER BY region NULLS LAST, total_revenue DESC NULLS LAST
"""

TRANSACTION_DETAILS = """
SELECT transaction_id, customer_id, amount, product_name, category
FROM process_sales_transactions JOIN process_inventory_products USING (product_id)
LIMIT :row_count
"""

MONTHLY_SUMMARY = """
SELECT year,
       month,
       count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS total_amount
FROM process_sales_transactions
GROUP BY year, month
"""

REVENUE_BY_ZONE = """
SELECT month_year,
       sum(amount) FILTER (WHERE zone = 'raw') AS raw_revenue,
       sum(amount) FILTER (WHERE zone = 'process') AS integrated_revenue,
       sum(amount) FILTER (WHERE zone = 'access') AS published_revenue
FROM (
    SELECT 'raw' AS zone, left(string(date(transaction_date)), 7) AS month_year, amount
    FROM raw_sales_transactions
    UNION ALL
    SELECT 'process', month_year, amount FROM process_integrated_transaction_product_view
    UNION ALL
    SELECT 'access', month_year, total_sales FROM access_analytics_sales_by_category
)
GROUP BY month_year
ORDER BY month_year NULLS LAST
"""


def table_name(dataset: Dataset) -> str:
    """Return the dataset's SQL table name, omitting the zone's default file extension."""
    default_extension = ".csv" if dataset.zone == Zone.RAW else ".parquet"
    zone = re.sub(r"(-ingestion)?-zone", "", dataset.zone)
    return re.sub(
        r"\W", "_", f"{zone}_{dataset.name.removesuffix(default_extension)}"
    ).lower()


def run_sql_on_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL with ``:name`` parameters. Statements without a result set return no rows.

    ``tables`` are registered as temporary views for this statement only, to avoid stale reads.
    """
    with _TABLE_BINDING_LOCK:
        try:
            for name, df in tables.items():
                df.createOrReplaceTempView(f"`{name}`")
            return spark.sql(statement, args=dict(parameters or {}))
        finally:
            for name in tables:
                spark.catalog.dropTempView(name)


def run_sql(
    spark: SparkSession,
    read: Reader,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    datasets: Iterable[Dataset] = CORE_DATASETS,
) -> DataFrame:
    """Run a SQL statement against ``datasets``, loading each with ``read`` at call time."""
    tables = {table_name(dataset): read(dataset) for dataset in datasets}
    return run_sql_on_tables(spark, tables, statement, parameters)


@contextmanager
def stored_table(
    spark: SparkSession,
    read: Reader,
    name: str,
    query: str,
    datasets: Iterable[Dataset] = CORE_DATASETS,
) -> Iterator[DataFrame]:
    """Materialize ``query`` as the table ``name`` and drop it when the context exits.

    The table is created in a dedicated database to avoid collisions with existing tables.
    """
    database = f"lakeward_{uuid.uuid4().hex}"
    table = f"{database}.`{name}`"
    location = new_work_folder(spark, "sql")
    spark.sql(f"CREATE DATABASE {database} LOCATION :folder", {"folder": location})
    try:
        run_sql(
            spark,
            read,
            f"CREATE TABLE {table} USING parquet AS {query}",
            datasets=datasets,
        )
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"DROP DATABASE {database}")
