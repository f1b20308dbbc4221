"""Management reports built on the three marts. Outputs stay small regardless of mart size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc

from lakeward.functions.numbers import money_mean, sum_money, safe_divide
from lakeward.operators.pivot import pivot_cells, pivot_fill
from lakeward.operators.ranking import share_of_total
from lakeward.operators.relational import (
    aggregate,
    arg_max,
    aggregate_non_null_keys,
    top_k,
)


def category_matrix(monthly_sales: DataFrame) -> DataFrame:
    """Pivot sales to one row per month and one column per category, filling gaps with 0."""
    return pivot_fill(monthly_sales, "month_year", "product_category", "total_sales")


def category_trends(monthly_sales: DataFrame) -> DataFrame:
    """Return the category matrix in long format, for consumers that need a fixed schema."""
    return pivot_cells(monthly_sales, "month_year", "product_category", "total_sales")


def segment_analysis(customer_summary: DataFrame) -> DataFrame:
    """Compute customer count and spend per tenure segment, with each segment's share of the total.

    ``average_spend`` is the mean of the per-customer means, so every customer is weighted equally.
    """
    return aggregate_non_null_keys(
        customer_summary,
        ["customer_segment"],
        customer_count=F.count("*"),
        total_spend=sum_money("total_spend"),
        average_spend=avg("average_spend"),
        transaction_count=F.sum("transaction_count"),
    ).withColumns(
        {
            "percent_of_customers": share_of_total("customer_count"),
            "percent_of_revenue": share_of_total("total_spend"),
        }
    )


def top_products(product_sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue."""
    product_cols = ["product_id", "product_name", "category"]
    candidates = product_sales.select(
        *product_cols, "sales_count", "total_revenue", "average_price"
    )
    return top_k(candidates, "total_revenue", count, tiebreak=product_cols)


def lifetime_value(customer_summary: DataFrame) -> DataFrame:
    """Compute historical customer lifetime value per tenure segment."""
    customer_count = F.count("*")
    revenue = sum_money("total_spend")
    purchase_count = F.sum("transaction_count")
    return aggregate_non_null_keys(
        customer_summary,
        ["customer_segment"],
        customer_count=customer_count,
        total_revenue=revenue,
        avg_customer_value=money_mean(revenue, customer_count),
        avg_transactions=safe_divide(purchase_count, customer_count),
        avg_transaction_value=money_mean(revenue, purchase_count),
    )


def category_efficiency(product_sales: DataFrame) -> DataFrame:
    """Compute each category's revenue and sales count per sold product.

    Rows are sorted by ``revenue_per_product``, descending.
    """
    totals = aggregate_non_null_keys(
        product_sales,
        ["category"],
        total_sales=F.sum("sales_count"),
        total_revenue=sum_money("total_revenue"),
        product_count=F.count("*"),
    )
    return totals.withColumns(
        {
            "revenue_per_product": money_mean(
                col("total_revenue"), col("product_count")
            ),
            "sales_per_product": safe_divide(col("total_sales"), col("product_count")),
        }
    ).orderBy(desc("revenue_per_product"), "category")


def rfm_distribution(scored_customers: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` RFM segments by revenue, with shares computed over all segments."""
    segments = aggregate_non_null_keys(
        scored_customers,
        ["rfm_segment"],
        customer_count=F.count("*"),
        total_revenue=sum_money("total_spend"),
        transaction_count=F.sum("transaction_count"),
    ).withColumns(
        {
            "percent_customers": share_of_total("customer_count"),
            "percent_revenue": share_of_total("total_revenue"),
        }
    )
    return top_k(segments, "total_revenue", count, tiebreak=["rfm_segment"])


def recommendations(efficiency: DataFrame, segment_values: DataFrame) -> DataFrame:
    """Return the top-revenue category, most valuable segment and most efficient category as a row.

    The inputs are the ``category_efficiency`` and ``lifetime_value`` reports.
    """
    categories = efficiency.select("category", "total_revenue", "revenue_per_product")
    segments = segment_values.select("customer_segment", "avg_customer_value")
    return aggregate(
        categories.unionByName(segments, allowMissingColumns=True),
        [],
        top_category=arg_max("category", "total_revenue"),
        valuable_segment=arg_max("customer_segment", "avg_customer_value"),
        efficient_category=arg_max("category", "revenue_per_product"),
    )
