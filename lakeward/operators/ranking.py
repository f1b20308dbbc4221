"""Compute ranks and shares within groups that may be too large for one task.

A window partitioned by category sends all of a category's products to a single task. These
operators apply windows only to small aggregates and join the results back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from lakeward.functions.numbers import percent
from lakeward.operators.relational import aggregate_non_null_keys
from lakeward.workspace import checkpoint


def share_of_total(value_col: str, *group_cols: str) -> Column:
    """Return ``value_col`` as a percentage of its overall or per-group total, or null if that is 0.

    This uses a window and is intended for small, already aggregated reports. When the row count
    grows with the data, use ``with_rank_and_share``.
    """
    return percent(
        col(value_col), F.sum(value_col).over(Window.partitionBy(*group_cols))
    )


def with_rank_and_share(
    df: DataFrame, group_col: str, order_col: str, value_col: str
) -> DataFrame:
    """Add each row's descending ``rank`` in its group and its ``share`` of the group's total.

    Tied rows get their average rank: 9, 7, 7, 3 rank 1, 2.5, 2.5, 4. The share is a percentage, or
    null if the total is 0. Both are null for a null group. ``order_col`` must be non-null.

    The windows run over a histogram of ``order_col``, which for counts that sum to n has at most
    ``sqrt(2n) + 1`` rows. ``df`` is read twice, so checkpoint it if it is expensive to compute.
    """
    histogram = aggregate_non_null_keys(
        df, [group_col, order_col], ties=count("*"), subtotal=F.sum(value_col)
    )
    group_window = Window.partitionBy(group_col)
    max_rank = F.sum("ties").over(group_window.orderBy(desc(order_col)))
    ranks = histogram.select(
        group_col,
        order_col,
        (max_rank - (col("ties") - 1) / 2).alias("rank"),
        F.sum("subtotal").over(group_window).alias("_total"),
    )
    share = percent(col(value_col), col("_total")).alias("share")
    return df.join(ranks, [group_col, order_col], "left").select(
        *df.columns, "rank", share
    )


def with_row_number(
    df: DataFrame, group_col: str, order_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``order_cols``. A null group gets null.

    Range partitioning spreads the rows evenly regardless of group size. A row's number is its
    position among its group's rows in the partition plus the group's row count in earlier
    partitions. The partitions are checkpointed because their boundaries are sampled and must not
    change if a task is retried.
    """
    sorted_df = df.repartitionByRange(group_col, *order_cols).sortWithinPartitions(
        group_col, *order_cols
    )
    position_cols = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    partitioned_df = checkpoint(sorted_df.withColumns(position_cols))

    partition_stats = aggregate_non_null_keys(
        partitioned_df, [group_col, "_slice"], size=count("*"), first=F.min("_serial")
    )
    prior_row_count = F.sum("size").over(
        Window.partitionBy(group_col).orderBy("_slice")
    ) - col("size")
    offsets = partition_stats.select(
        group_col, "_slice", (prior_row_count - col("first") + 1).alias("_shift")
    )

    row_number = (col("_serial") + col("_shift")).alias(output_col)
    return partitioned_df.join(offsets, [group_col, "_slice"], "left").select(
        *df.columns, row_number
    )
