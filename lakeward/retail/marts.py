"""Data marts: monthly sales by category, customer summary and product performance.

Inputs must already be cleaned. Where the measures allow it, transactions are pre-aggregated by key
before joining a dimension, so a hot customer or product key contributes a single row to the join.

The extracts contain duplicate keys, so joins fan out: a sale counts once per matching dimension
row. ``lakeward.retail.reconciliation`` reports how much revenue is overcounted as a result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    isnotnull,
    lit,
    when,
)

from lakeward.functions.dates import days_since
from lakeward.functions.labels import band, segment_code
from lakeward.functions.numbers import to_money_total, sum_counts, money_mean, sum_money
from lakeward.operators import slices
from lakeward.operators.ranking import with_rank_and_share
from lakeward.operators.relational import (
    aggregate,
    join_dimension,
    aggregate_non_null_keys,
)
from lakeward.operators.skew import join_skewed_dimension
from lakeward.retail.cleaning import with_month
from lakeward.retail.rules import RECENCY_AS_OF, RFM_BANDS, RfmBands

CATEGORY_MONTH = ("product_category", "month_year")
CUSTOMER_ATTRIBUTES = (
    "first_name",
    "last_name",
    "email",
    "country",
    "region",
    "customer_segment",
)
PRODUCT_ATTRIBUTES = ("product_name", "category", "price_tier", "availability")

# Number of consecutive transaction ids counted by the same task, as they compress well together.
IDS_PER_BLOCK = 4096


def product_categories(products: DataFrame) -> DataFrame:
    """Count the rows per ``product_id`` and ``product_category`` as ``copies``."""
    renamed = products.withColumnRenamed("category", "product_category")
    return aggregate_non_null_keys(
        renamed, ["product_id", "product_category"], copies=F.count("*")
    )


def category_lines(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``month_year`` to transactions and join each ``product_category`` of their product.

    Duplicate product rows become a weight, ``copies``, instead of fanning out the join.
    """
    return with_month(transactions).join(product_categories(products), "product_id")


def category_lines_from_view(view: DataFrame) -> DataFrame:
    """Convert the integrated view to category lines of weight 1, as it is already fanned out."""
    return view.withColumnRenamed("category", "product_category").withColumn(
        "copies", lit(1)
    )


def sales_by_category(
    lines: DataFrame, line_count: int | None = None, **extra_measures: Column
) -> DataFrame:
    """Compute the sales total, mean, count and distinct transaction count per category and month.

    Each task holds every transaction id it counts. If an estimated ``line_count`` is given, the
    lines are first repartitioned across enough tasks, replacing the distinct count's own shuffle.
    """
    lines = lines.withColumn("id_block", expr(f"transaction_id div {IDS_PER_BLOCK}"))
    if line_count:
        lines = slices.repartition_small_groups(
            lines, line_count, *CATEGORY_MONTH, "id_block"
        )
    total = sum_money(col("amount") * col("copies"))
    count = sum_counts(when(isnotnull("amount"), col("copies")))
    return aggregate_non_null_keys(
        lines,
        CATEGORY_MONTH,
        total_sales=total,
        average_sale=money_mean(total, count),
        transaction_count=count,
        unique_transaction_count=count_distinct("id_block", "transaction_id"),
        **extra_measures,
    )


def category_totals(
    transactions: DataFrame, products: DataFrame, period: Column
) -> DataFrame:
    """Compute the sales total and count per ``period`` and category.

    No distinct count is needed, so sales are pre-aggregated by product before the catalog join.
    """
    per_product = aggregate_non_null_keys(
        transactions.withColumn("period", period),
        ["period", "product_id"],
        total=F.sum("amount"),
        sales=F.count("amount"),
    )
    return aggregate(
        per_product.join(product_categories(products), "product_id"),
        ["period", "product_category"],
        total_sales=sum_money(col("total") * col("copies")),
        transaction_count=F.sum(col("sales") * col("copies")),
    )


def buyer_totals(transactions: DataFrame, as_of: datetime = RECENCY_AS_OF) -> DataFrame:
    """Compute purchases, spend and recency per buyer. Sales after ``as_of`` make recency negative."""
    return aggregate_non_null_keys(
        transactions,
        ["customer_id"],
        transaction_count=F.count("transaction_id"),
        total_spend=sum_money("amount"),
        average_spend=money_mean(F.sum("amount"), F.count("amount")),
        min_spend=F.min("amount"),
        max_spend=F.max("amount"),
        first_purchase_date=F.min("transaction_date"),
        last_purchase_date=F.max("transaction_date"),
    ).withColumn(
        "days_since_last_purchase", days_since(col("last_purchase_date"), as_of)
    )


def customer_summary(
    transactions: DataFrame, customers: DataFrame, as_of: datetime = RECENCY_AS_OF
) -> DataFrame:
    """Join buyer totals to CRM attributes. Customers with no purchases are excluded."""
    buyers = buyer_totals(transactions, as_of)
    return join_skewed_dimension(buyers, customers, "customer_id", CUSTOMER_ATTRIBUTES)


def rfm_scores(
    recency_days: Column,
    purchase_count: Column,
    spend: Column,
    bands: RfmBands = RFM_BANDS,
) -> dict[str, Column]:
    """Return the recency, frequency and monetary scores and the combined ``rfm_segment``."""
    scores = {
        "recency_score": band(recency_days, bands.recency),
        "frequency_score": band(purchase_count, bands.frequency),
        "monetary_score": band(spend, bands.monetary),
    }
    return {**scores, "rfm_segment": segment_code(*scores.values())}


def with_rfm_scores(buyers: DataFrame, bands: RfmBands = RFM_BANDS) -> DataFrame:
    """Add the RFM scores and segment to buyer totals or to the customer summary."""
    measures = map(
        col, ("days_since_last_purchase", "transaction_count", "total_spend")
    )
    return buyers.withColumns(rfm_scores(*measures, bands))


def product_totals(sales: DataFrame) -> DataFrame:
    """Compute sales count, revenue and ``average_price`` (paid, not list price) per product."""
    return aggregate_non_null_keys(
        sales,
        ["product_id"],
        sales_count=F.count("transaction_id"),
        total_revenue=sum_money("amount"),
        average_price=money_mean(F.sum("amount"), F.count("amount")),
    )


def product_sales_from_view(view: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate the integrated view by product and join the catalog attributes."""
    return join_skewed_dimension(
        product_totals(view), products, "product_id", PRODUCT_ATTRIBUTES
    )


def product_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return the same rows as ``product_sales_from_view`` without building the view.

    The view duplicates a sale for each matching product row, so totals are scaled by that count.
    """
    product_row_counts = aggregate_non_null_keys(
        products, ["product_id"], copies=F.count("*")
    )
    copies = coalesce("copies", lit(1))
    totals = (
        join_dimension(
            product_totals(transactions), product_row_counts, "product_id", ["copies"]
        )
        .withColumn("sales_count", col("sales_count") * copies)
        .withColumn("total_revenue", to_money_total(col("total_revenue") * copies))
        .drop("copies")
    )
    return join_skewed_dimension(totals, products, "product_id", PRODUCT_ATTRIBUTES)


def product_performance(sales: DataFrame) -> DataFrame:
    """Add each product's sales-count rank and revenue share within its category.

    ``sales`` is read twice, so checkpoint it if it is expensive to compute.
    """
    ranked = with_rank_and_share(sales, "category", "sales_count", "total_revenue")
    return ranked.withColumnsRenamed(
        {"rank": "sales_rank_in_category", "share": "percent_of_category_sales"}
    )
