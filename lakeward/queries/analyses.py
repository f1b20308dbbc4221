"""Trends, estimates and models computed directly from the source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeward.plans import reporting
from lakeward.plans.datasets import PRODUCTS, RAW_TRANSACTIONS, make_source_reader
from lakeward.queries.common import open_lake
from lakeward.retail import estimates, marts, models, trends
from lakeward.retail.rules import RECENCY_AS_OF
from lakeward.sources.tables import read_table


def monthly_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute total sales per category and month."""
    read = make_source_reader(spark, source_dir)
    return trends.monthly_category_sales(read(RAW_TRANSACTIONS), read(PRODUCTS))


def category_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute month-over-month growth and year-to-date sales per category."""
    return trends.category_growth(monthly_category_sales(spark, source_dir))


def rfm_migration(
    spark: SparkSession,
    source_dir: str,
    from_date: datetime = datetime(2023, 12, 31),
    to_date: datetime = RECENCY_AS_OF,
) -> DataFrame:
    """Count buyers by RFM segment transition between ``from_date`` and ``to_date``."""
    return trends.rfm_migration(
        read_table(spark, source_dir, "raw_transactions"), from_date, to_date
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by month of first purchase."""
    return trends.cohort_retention(read_table(spark, source_dir, "raw_transactions"))


def category_cross_sell(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the shared buyer count and lift for each pair of categories."""
    read = make_source_reader(spark, source_dir)
    return trends.category_cross_sell(read(RAW_TRANSACTIONS), read(PRODUCTS))


def restock_priorities(
    spark: SparkSession, source_dir: str, as_of: datetime = RECENCY_AS_OF
) -> DataFrame:
    """Rank out-of-stock products by recent revenue within each category."""
    read = make_source_reader(spark, source_dir)
    return trends.restock_priorities(read(RAW_TRANSACTIONS), read(PRODUCTS), as_of)


def approx_category_reach(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write sketches and use them to estimate distinct buyers per category, monthly and overall."""
    lake = open_lake(spark, lake_root)
    reporting.publish_buyer_sketches(lake, make_source_reader(spark, source_dir))
    return estimates.category_reach(lake.read(reporting.BUYER_SKETCHES))


def approx_rfm_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate recency, frequency and spend percentiles for reviewing the fixed RFM thresholds."""
    buyers = marts.buyer_totals(read_table(spark, source_dir, "raw_transactions"))
    return estimates.rfm_quantiles(buyers)


def customer_clusters(
    spark: SparkSession, source_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster buyers into segments as an alternative to the fixed RFM thresholds."""
    buyers = marts.buyer_totals(read_table(spark, source_dir, "raw_transactions"))
    return models.customer_clusters(buyers, num_clusters)


def repeat_purchase_model(
    spark: SparkSession, source_dir: str, cutoff: datetime = datetime(2023, 11, 1)
) -> DataFrame:
    """Return each buyer's repurchase probability and outcome for the 90 days from ``cutoff``."""
    return models.repeat_purchase_model(
        read_table(spark, source_dir, "raw_transactions"), cutoff
    )


def category_sales_forecast(
    spark: SparkSession, source_dir: str, month: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Return each category's sales forecast for ``month``, with prior-month and actual sales."""
    return models.category_sales_forecast(
        monthly_category_sales(spark, source_dir), month
    )
