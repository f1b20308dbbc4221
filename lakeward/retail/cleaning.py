"""Standardise and join the three source extracts without filtering out any rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from lakeward.functions.dates import date_parts, days_since, month_key, parse_timestamp
from lakeward.functions.labels import Bands, band, map_values
from lakeward.functions.text import title_case
from lakeward.operators.skew import join_skewed_dimension
from lakeward.retail import rules


def clean_transactions(
    transactions: DataFrame,
    payment_methods: Mapping[str, str] = rules.PAYMENT_METHODS,
    amount_categories: Bands = rules.AMOUNT_CATEGORIES,
) -> DataFrame:
    """Standardise the payment method, add date parts and amount category, and drop ``received_at``.

    Unmapped payment methods become null so that the quality checks flag them. Already standardised
    names also become null, so only apply this to raw rows.
    """
    return (
        _with_timestamp(transactions.drop("received_at"), "transaction_date")
        .withColumn(
            "payment_method", map_values(col("payment_method"), payment_methods)
        )
        .withColumns(date_parts(col("transaction_date")))
        .withColumn("amount_category", band(col("amount"), amount_categories))
    )


def enrich_customers(
    customers: DataFrame,
    as_of: datetime = rules.TENURE_AS_OF,
    segments: Bands = rules.TENURE_SEGMENTS,
    aliases: Mapping[str, str] = rules.COUNTRY_ALIASES,
    regions: Mapping[str, str] = rules.COUNTRY_REGIONS,
) -> DataFrame:
    """Standardise the country, and add tenure at ``as_of``, tenure segment and sales region."""
    return (
        _with_timestamp(customers, "signup_date")
        .withColumn("country", map_values(col("country"), aliases, keep_unknown=True))
        .withColumn("tenure_days", days_since(col("signup_date"), as_of))
        .withColumn("customer_segment", band(col("tenure_days"), segments))
        .withColumn("region", map_values(col("country"), regions))
    )


def clean_products(
    products: DataFrame, price_tiers: Bands = rules.PRICE_TIERS
) -> DataFrame:
    """Title-case the category, and add a price tier and an availability label."""
    in_stock = col("in_stock")
    return products.withColumns(
        {
            "category": title_case(col("category")),
            "price_tier": band(col("price"), price_tiers),
            "availability": when(in_stock, "In Stock").when(~in_stock, "Out of Stock"),
        }
    )


def upsert_products(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by ``product_id``, replacing all matching rows. Expects one update per ID."""
    valid_updates = updates.filter(isnotnull("product_id")).select(*products.columns)
    return valid_updates.unionByName(products.join(valid_updates, "product_id", "anti"))


def transaction_product_view(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich cleaned transactions with product name, category, price tier and month of sale.

    This is a left join: a transaction appears once per matching product row, or once if unmatched.
    """
    columns = ["product_name", "category", "price_tier"]
    return with_month(
        join_skewed_dimension(transactions, products, "product_id", columns)
    )


def with_month(transactions: DataFrame) -> DataFrame:
    """Add ``month_year``, the month of sale as ``yyyy-MM``."""
    return transactions.withColumn("month_year", month_key(col("transaction_date")))


def _with_timestamp(df: DataFrame, column: str) -> DataFrame:
    """Parse a timestamp column read without an explicit schema; malformed dates fail the job."""
    if dict(df.dtypes)[column] == "timestamp_ntz":
        return df
    return df.withColumn(column, parse_timestamp(col(column).cast("string")))
