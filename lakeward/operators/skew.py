"""A left join that handles key skew in the dimension as well as in the fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when

from lakeward.operators.relational import (
    all_not_null,
    join_dimension,
    aggregate_non_null_keys,
)
from lakeward.workspace import materialize_as_parquet

# Skew threshold: the most dimension rows that one task should process for a single key.
MAX_ROWS_PER_KEY = 10_000


def join_skewed_dimension(
    fact_df: DataFrame, raw_dim_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the same rows as ``join_dimension`` for a dimension that may have heavy key skew.

    Adaptive query execution can split skewed partitions on both sides of an inner join, but only
    on the left of a left join. If a large dimension is skewed, unmatched facts are therefore mapped
    to an all-null placeholder row so that an inner join can be used. This costs a second shuffle,
    so it is skipped otherwise.
    """
    dim_df = raw_dim_df.select(key, *columns).filter(all_not_null(key))
    if _is_broadcastable(dim_df):
        return join_dimension(fact_df, dim_df, key, columns)
    key_counts = materialize_as_parquet(
        aggregate_non_null_keys(dim_df, [key], _matches=count("*"))
    )
    if key_counts.filter(col("_matches") > MAX_ROWS_PER_KEY).isEmpty():
        return join_dimension(fact_df, dim_df, key, columns)

    null_row_df = dim_df.sparkSession.range(1).select(
        *[lit(None) for _ in dim_df.columns]
    )
    keyed_dim_df = dim_df.union(null_row_df).select(
        struct(key).alias("_partner"), *columns
    )
    join_key = struct(when(isnotnull("_matches"), col(key)).alias(key))
    keyed_fact_df = join_dimension(fact_df, key_counts, key, ["_matches"]).withColumn(
        "_partner", join_key
    )
    return keyed_fact_df.join(keyed_dim_df, "_partner").select(
        *fact_df.columns, *columns
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the optimizer's size estimate is within the auto-broadcast join threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(estimated_bytes) <= threshold
