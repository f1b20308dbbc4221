"""Management reports and standard SQL queries, computed directly from the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakeward.operators.relational import sort_nulls_last
from lakeward.plans import crawl, sql
from lakeward.plans.datasets import (
    CUSTOMERS,
    PRODUCTS,
    TRANSACTIONS,
    make_source_reader,
)
from lakeward.queries.analyses import monthly_category_sales
from lakeward.queries.marts import customer_summary, product_sales, rfm_segments
from lakeward.retail import reports
from lakeward.sources.dataset import Dataset
from lakeward.sources.lake import Lake
from lakeward.workspace import checkpoint


def category_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales for every month and category in long format, filling gaps with 0."""
    return reports.category_trends(
        checkpoint(monthly_category_sales(spark, source_dir))
    )


def category_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot sales to one row per month and one column per category."""
    return reports.category_matrix(
        checkpoint(monthly_category_sales(spark, source_dir))
    )


def segment_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer count and spend per tenure segment, with percentages of the totals."""
    return reports.segment_analysis(customer_summary(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` products by revenue."""
    return reports.top_products(product_sales(spark, source_dir), limit)


def lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return historical customer lifetime value per tenure segment."""
    return reports.lifetime_value(customer_summary(spark, source_dir))


def category_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return average revenue and sales count per sold product in each category."""
    return reports.category_efficiency(product_sales(spark, source_dir))


def rfm_distribution(spark: SparkSession, source_dir: str, limit: int = 5) -> DataFrame:
    """Return the top RFM segments by revenue, with their shares of all customers and revenue."""
    return reports.rfm_distribution(rfm_segments(spark, source_dir), limit)


def adhoc_lake_sql(
    spark: SparkSession,
    source_dir: str,
    statement: str = sql.REVENUE_BY_ZONE,
    parameters: Mapping[str, Any] | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """Run an ad hoc SQL statement; the default returns monthly revenue per zone.

    If ``lake_root`` is given, the statement can query any dataset stored there. Otherwise it runs
    against the core datasets derived from the source tables.
    """
    if lake_root:
        return crawl.query_lake(Lake(spark, lake_root), statement, parameters)
    return sql.run_sql(
        spark, make_source_reader(spark, source_dir), statement, parameters
    )


def sql_sales_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales count, total and average per payment method, highest total first."""
    return _run_sales_sql(spark, source_dir, sql.SALES_BY_PAYMENT)


def sql_payment_method_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales count, total and average per payment method, most used first."""
    return _run_sales_sql(spark, source_dir, sql.PAYMENT_METHOD_USAGE)


def sql_region_segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return buyer count, revenue and average spend per region and tenure segment."""
    return _run_sales_sql(spark, source_dir, sql.REGION_SEGMENT_REVENUE, CUSTOMERS)


def sql_transaction_details(
    spark: SparkSession, source_dir: str, limit: int = 20
) -> DataFrame:
    """Preview up to ``limit`` arbitrary transactions with their product name and category."""
    return _run_sales_sql(
        spark, source_dir, sql.TRANSACTION_DETAILS, PRODUCTS, row_count=limit
    )


def sql_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly transaction counts and totals via a table that is dropped after reading."""
    reader = make_source_reader(spark, source_dir)
    summary = sql.stored_table(
        spark, reader, "monthly_summary", sql.MONTHLY_SUMMARY, [TRANSACTIONS]
    )
    with summary as table:
        return sort_nulls_last(checkpoint(table), "year", "month")


def _run_sales_sql(
    spark: SparkSession,
    source_dir: str,
    statement: str,
    *dimensions: Dataset,
    **parameters: Any,
) -> DataFrame:
    reader = make_source_reader(spark, source_dir)
    return sql.run_sql(
        spark, reader, statement, parameters, [TRANSACTIONS, *dimensions]
    )
