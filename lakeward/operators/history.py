"""Lookbacks and as-of joins that avoid processing a key's entire history in one task.

Histories are split into time slices, and the main window is partitioned by key and slice. State
from earlier slices is carried forward by a second window that sees only a few rows per slice, so
its size scales with the time range rather than the row count.

Rows are repartitioned explicitly. Input that is already partitioned by key alone, as it is after a
join, would also satisfy the main window's required distribution, leaving a hot key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from lakeward.functions.dates import time_bucket
from lakeward.operators.relational import aggregate, all_not_null


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    count: int,
    slice_width: timedelta = timedelta(days=1),
) -> DataFrame:
    """Add ``preceding``: ``value_col`` from up to ``count`` previous rows per key, oldest first.

    ``order_cols`` is a timestamp column followed by tiebreakers. The timestamp and ``value_col``
    must be non-null.
    """

    def build_lag_array(window: WindowSpec) -> Column:
        return array(
            *[lag(value_col, offset).over(window) for offset in range(count, 0, -1)]
        )

    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order_cols)
    has_full_lookback = row_number().over(slice_window) > count
    is_interior = (
        has_full_lookback & lead(order_cols[0], count).over(slice_window).isNotNull()
    )
    sliced_df = df.withColumn("_slice", time_bucket(col(order_cols[0]), slice_width))
    lagged_df = sliced_df.repartition(*keys, "_slice").withColumns(
        {
            "_found": when(has_full_lookback, build_lag_array(slice_window)),
            "_inner_slice": when(is_interior, col("_slice")),
        }
    )
    # A key's slice-boundary rows share one partition; interior rows stay partitioned by slice.
    boundary_window = Window.partitionBy(*keys, "_inner_slice").orderBy(*order_cols)
    preceding = array_compact(coalesce("_found", build_lag_array(boundary_window)))
    return lagged_df.select(*df.columns, preceding.alias("preceding"))


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    version_order_cols: Sequence[str],
    slice_width: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Join each event to the version in effect at its timestamp, with nulls if there is none.

    The match is the latest version by ``version_order_cols`` (a timestamp, then tiebreakers) that
    has the same non-null ``keys`` and is at or before ``event_time_col``. Events and versions are
    sorted into one timeline, so an event never matches more than one version.
    """
    payload_cols = [
        name for name in versions.columns if name not in (*keys, *version_order_cols)
    ]
    event_rows = events.select(
        *keys,
        col(event_time_col).alias("_time"),
        struct(*events.columns).alias("_event"),
    )
    version_rows = versions.filter(all_not_null(*keys, version_order_cols[0])).select(
        *keys,
        col(version_order_cols[0]).alias("_time"),
        struct(*version_order_cols, *payload_cols).alias("_version"),
    )
    timeline = event_rows.unionByName(
        version_rows, allowMissingColumns=True
    ).withColumn("_slice", time_bucket(col("_time"), slice_width))

    # Seed each slice with the version in effect at its start. Its null timestamp sorts first.
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_versions = (
        aggregate(timeline, ["_slice", *keys], _version=F.max("_version"))
        .withColumn("_version", F.max("_version").over(prior_slices_window))
        .filter(all_not_null("_version"))
    )
    running_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy("_time", col("_event").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.unionByName(initial_versions, allowMissingColumns=True)
        .repartition(*keys, "_slice")
        .withColumn("_version", F.max("_version").over(running_window))
        .filter(all_not_null("_event"))
        .select("_event.*", "_version.*")
    )
