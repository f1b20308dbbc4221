"""Jobs that build the cleaned datasets and marts directly from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.operators.relational import sort_nulls_last
from lakeward.plans.datasets import (
    CUSTOMER_SUMMARY,
    CUSTOMERS,
    PRODUCTS,
    TRANSACTION_PRODUCT_VIEW,
    TRANSACTIONS,
    make_source_reader,
)
from lakeward.retail import marts
from lakeward.workspace import checkpoint


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return transactions with date parts, normalized payment method and amount category."""
    return make_source_reader(spark, source_dir)(TRANSACTIONS)


def enrich_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers with tenure, tenure segment, normalized country and region."""
    return make_source_reader(spark, source_dir)(CUSTOMERS)


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products with title-cased category, price tier and availability."""
    return make_source_reader(spark, source_dir)(PRODUCTS)


def transaction_product_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cleaned transactions enriched with product attributes and transaction month."""
    return make_source_reader(spark, source_dir)(TRANSACTION_PRODUCT_VIEW)


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the category mart: sales per product category and month, sorted by month."""
    read_source = make_source_reader(spark, source_dir)
    sales_lines = marts.category_lines(read_source(TRANSACTIONS), read_source(PRODUCTS))
    mart = marts.sales_by_category(sales_lines, read_source(TRANSACTIONS).count())
    return sort_nulls_last(mart, "month_year", "product_category")


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer mart: purchases, spend and CRM attributes per purchasing customer."""
    read_source = make_source_reader(spark, source_dir)
    return marts.customer_summary(read_source(TRANSACTIONS), read_source(CUSTOMERS))


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each row of the customer mart."""
    measure_cols = ("days_since_last_purchase", "transaction_count", "total_spend")
    score_cols = ("recency_score", "frequency_score", "monetary_score", "rfm_segment")
    scored_df = make_source_reader(spark, source_dir)(CUSTOMER_SUMMARY)
    return scored_df.select("customer_id", *measure_cols, *score_cols)


def product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales and revenue per product sold, for reports that do not need rankings."""
    read_source = make_source_reader(spark, source_dir)
    return marts.product_sales(read_source(TRANSACTIONS), read_source(PRODUCTS))


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product mart: sales, revenue, and rank and revenue share within the category."""
    return marts.product_performance(checkpoint(product_sales(spark, source_dir)))
