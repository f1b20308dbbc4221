"""Analyses for sales planning, customer targeting and inventory planning."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    posexplode,
    sort_array,
    when,
    year,
)

from lakeward.functions.dates import (
    days_since,
    month_key,
    month_index,
    month_start,
    timestamp_literal,
)
from lakeward.functions.numbers import to_money_total, sum_money, percent, safe_divide
from lakeward.operators.ranking import with_row_number
from lakeward.operators.relational import (
    aggregate,
    all_not_null,
    aggregate_non_null_keys,
)
from lakeward.retail import marts
from lakeward.retail.rules import RECENCY_AS_OF


def monthly_category_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute only ``total_sales`` per category and month, which is cheaper than the full mart."""
    month = month_start(col("transaction_date"))
    totals = marts.category_totals(transactions, products, month)
    return totals.select(
        "product_category", month_key(col("period")).alias("month_year"), "total_sales"
    )


def category_growth(monthly_sales: DataFrame) -> DataFrame:
    """Compute month-over-month growth and year-to-date sales per category.

    A calendar month without sales counts as 0. Growth is null if the previous month is 0 or less.
    """
    month = month_start(col("month_year"))
    by_category = Window.partitionBy("product_category").orderBy(month_index(month))
    by_year = Window.partitionBy("product_category", year(month)).orderBy("month_year")
    sales = col("total_sales")
    previous = col("previous_sales")
    return (
        monthly_sales.select(*marts.CATEGORY_MONTH, "total_sales")
        .withColumn(
            "previous_sales",
            to_money_total(F.sum(sales).over(by_category.rangeBetween(-1, -1))),
        )
        .withColumn(
            "growth_percent", when(previous > 0, percent(sales - previous, previous))
        )
        .withColumn("year_to_date_sales", to_money_total(F.sum(sales).over(by_year)))
    )


def rfm_migration(
    transactions: DataFrame, from_date: datetime, to_date: datetime
) -> DataFrame:
    """Count buyers for each RFM segment transition between two as-of dates.

    ``from_segment`` is null for new buyers. Both segments are computed in one pass over the sales.
    """
    buyers = aggregate_non_null_keys(
        transactions.filter(_sold_before(to_date)),
        ["customer_id"],
        from_segment=_rfm_segment_as_of(from_date),
        to_segment=_rfm_segment_as_of(to_date),
    )
    return aggregate(buyers, ["from_segment", "to_segment"], customer_count=count("*"))


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of buyers grouped by first purchase month."""
    active_months = aggregate_non_null_keys(
        transactions.withColumn("month", month_start(col("transaction_date"))),
        ["customer_id", "month"],
        spend=F.sum("amount"),
    )
    # This window is safe from skew: after aggregation, each buyer has at most one row per month.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = aggregate(
        active_months.withColumn("first_month", first_month),
        [
            month_key(col("first_month")).alias("cohort_month"),
            (month_index(col("month")) - month_index(col("first_month"))).alias("age"),
        ],
        active_customers=count("*"),
        revenue=sum_money("spend"),
    )
    size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("age")
    )
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month",
        col("age").alias("months_since"),
        "cohort_size",
        "active_customers",
        percent(col("active_customers"), col("cohort_size")).alias("retention_percent"),
        "revenue",
    )


def category_cross_sell(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute lift for each pair of categories with at least one buyer in common.

    Each buyer is reduced to a set of categories, and buyers with the same set to one weighted
    basket. Pairs are generated from these baskets, so that step is bounded by the number of
    categories and doesn't grow with a buyer's purchase count.
    """
    purchases = marts.category_lines(transactions, products)
    buyers = aggregate_non_null_keys(
        purchases, ["customer_id"], basket=sort_array(collect_set("product_category"))
    )
    baskets = aggregate(buyers, ["basket"], buyers=count("*"))
    basket_items = baskets.select(
        "*", posexplode("basket").alias("place", "category_a")
    )
    basket_suffix = F.slice("basket", col("place") + 1, F.size("basket"))
    pair_counts = aggregate(
        basket_items.withColumn("category_b", explode(basket_suffix)),
        ["category_a", "category_b"],
        buyers_both=F.sum("buyers"),
        leading=F.sum(when(col("place") == 0, col("buyers"))),
    )

    # A self-pair gives the category's buyer count. Each basket has exactly one first category, so
    # summing ``leading`` over self-pairs gives the total number of buyers.
    is_self_pair = col("category_a") == col("category_b")
    category_buyers = F.max(when(is_self_pair, col("buyers_both")))
    with_marginals = pair_counts.withColumns(
        {
            "buyers_a": category_buyers.over(Window.partitionBy("category_a")),
            "buyers_b": category_buyers.over(Window.partitionBy("category_b")),
            "everyone": F.sum(when(is_self_pair, col("leading"))).over(
                Window.partitionBy()
            ),
        }
    )
    confidence = safe_divide(col("buyers_both"), col("buyers_a"))
    support_b = safe_divide(col("buyers_b"), col("everyone"))
    lift = safe_divide(confidence, support_b).alias("lift")
    return with_marginals.filter(~is_self_pair).select(
        "category_a", "category_b", "buyers_a", "buyers_b", "buyers_both", lift
    )


def restock_priorities(
    transactions: DataFrame,
    products: DataFrame,
    as_of: datetime = RECENCY_AS_OF,
    period: timedelta = timedelta(days=90),
) -> DataFrame:
    """Rank out-of-stock products within each category by revenue over the last ``period``."""
    recent_sales = aggregate_non_null_keys(
        transactions.filter(_sold_before(as_of) & ~_sold_before(as_of - period)),
        ["product_id"],
        sales_count=count("*"),
        recent_revenue=sum_money("amount"),
        last_sold_at=F.max("transaction_date"),
    )
    out_of_stock = products.filter(~col("in_stock") & all_not_null("category"))
    distinct_products = out_of_stock.select("category", "product_id").distinct()
    candidates = distinct_products.join(recent_sales, "product_id")
    return with_row_number(
        candidates.select("category", *recent_sales.columns),
        "category",
        [desc("recent_revenue"), "product_id"],
        "priority",
    )


def _sold_before(cutoff: datetime) -> Column:
    return col("transaction_date") < timestamp_literal(cutoff)


def _rfm_segment_as_of(cutoff: datetime) -> Column:
    """Build an aggregate for a buyer's RFM segment at ``cutoff``; null if no prior purchases."""

    def col_before_cutoff(name: str) -> Column:
        return when(_sold_before(cutoff), col(name))

    last_purchase = F.max(col_before_cutoff("transaction_date"))
    scores = marts.rfm_scores(
        days_since(last_purchase, cutoff),
        count(col_before_cutoff("transaction_id")),
        sum_money(col_before_cutoff("amount")),
    )
    return when(last_purchase.isNotNull(), scores["rfm_segment"])
