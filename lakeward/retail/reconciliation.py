"""Reconcile the revenue in each mart with the revenue reported by the point-of-sale systems.

A mart drops sales that lack a required key, and overcounts those whose join key is duplicated in
a dimension. Both amounts are computed from the inputs and reported alongside the mart's own total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from lakeward.functions.numbers import sum_money
from lakeward.operators.relational import (
    aggregate,
    join_dimension,
    union_by_name,
    aggregate_non_null_keys,
)

_FIGURES = ("raw_revenue", "dropped_revenue", "repeated_revenue", "mart_revenue")


def revenue_reconciliation(
    transactions: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sales_by_category: DataFrame,
    customer_summary: DataFrame,
    product_performance: DataFrame,
) -> DataFrame:
    """Return one row per mart. A mart reconciles if its revenue equals raw - dropped + repeated."""
    matches = col("matches")
    by_product = join_dimension(
        aggregate(
            transactions,
            ["product_id", isnotnull("transaction_date").alias("is_dated")],
            amount=F.sum("amount"),
        ),
        aggregate_non_null_keys(
            products, ["product_id"], matches=count("*"), categorised=count("category")
        ),
        "product_id",
        ["matches", "categorised"],
    )
    by_customer = join_dimension(
        aggregate(transactions, ["customer_id"], amount=F.sum("amount")),
        aggregate_non_null_keys(customers, ["customer_id"], matches=count("*")),
        "customer_id",
        ["matches"],
    )
    breakdown = union_by_name(
        _revenue_breakdown(
            by_product,
            sales_by_category=when(col("is_dated"), col("categorised")),
            product_performance=_left_join_multiplicity(
                "product_id", matches * matches
            ),
        ),
        _revenue_breakdown(
            by_customer,
            customer_summary=_left_join_multiplicity("customer_id", matches),
        ),
    )
    published = union_by_name(
        _published_revenue("sales_by_category", sales_by_category, "total_sales"),
        _published_revenue("customer_summary", customer_summary, "total_spend"),
        _published_revenue("product_performance", product_performance, "total_revenue"),
    )
    return aggregate(
        breakdown.unionByName(published, allowMissingColumns=True),
        ["mart"],
        **{measure: sum_money(measure) for measure in _FIGURES},
    )


def _left_join_multiplicity(join_key: str, match_count: Column) -> Column:
    return when(isnotnull(join_key), coalesce(match_count, lit(1)))


def _revenue_breakdown(amounts: DataFrame, **fanout_by_mart: Column) -> DataFrame:
    """Compute raw, dropped and repeated revenue for each mart.

    ``fanout_by_mart`` gives the number of times each mart counts an amount; null means zero.
    """
    amount = col("amount")
    rows = [
        struct(
            lit(mart).alias("mart"),
            sum_money(amount).alias("raw_revenue"),
            sum_money(when(zeroifnull(fanout) == 0, amount)).alias("dropped_revenue"),
            sum_money(when(fanout > 1, amount * (fanout - 1))).alias(
                "repeated_revenue"
            ),
        )
        for mart, fanout in fanout_by_mart.items()
    ]
    return aggregate(amounts, [], marts=array(*rows)).select(inline("marts"))


def _published_revenue(name: str, mart: DataFrame, revenue_col: str) -> DataFrame:
    return aggregate(mart, [], mart=lit(name), mart_revenue=sum_money(revenue_col))
