"""Approximate aggregates from fixed-size sketches, for metrics too expensive to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from lakeward.functions.sketches import distinct_sketch
from lakeward.operators.relational import aggregate, aggregate_non_null_keys
from lakeward.retail.marts import CATEGORY_MONTH

RFM_MEASURES = {
    "recency": "days_since_last_purchase",
    "frequency": "transaction_count",
    "monetary": "total_spend",
}


def buyer_sketches(category_lines: DataFrame) -> DataFrame:
    """Compute the sales count and an HLL sketch of buyers per category and month."""
    return aggregate_non_null_keys(
        category_lines,
        CATEGORY_MONTH,
        row_count=F.sum("copies"),
        buyer_sketch=distinct_sketch(col("customer_id")),
    )


def category_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and month, plus an ``all`` rollup across months.

    Filter ``sketches`` first to get the reach of any other period.
    """
    periods = explode(array("month_year", lit("all")))
    return aggregate(
        sketches.withColumn("month_year", periods),
        CATEGORY_MONTH,
        row_count=F.sum("row_count"),
        approx_buyers=hll_sketch_estimate(hll_union_agg("buyer_sketch")),
    )


def rfm_quantiles(
    buyers: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate RFM percentiles with a relative rank error of at most ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(col_name).alias("buyer_count"),
            percentile_approx(col(col_name).cast("double"), fractions, accuracy).alias(
                "found"
            ),
        )
        for measure, col_name in RFM_MEASURES.items()
    ]
    return (
        aggregate(buyers, [], summaries=array(*summaries))
        .select(inline("summaries"))
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percentile"))
        .withColumn("approx_value", get("found", "place"))
        .select("measure", "percentile", "buyer_count", "approx_value")
    )
