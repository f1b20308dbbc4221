"""Sessionise events into bursts, in which consecutive events are at most a given gap apart.

A span is a row with ``started_at``, ``ended_at`` and ``event_count``. Bursts are spans too, so
existing bursts can be merged incrementally with the spans of new events, however late they arrive.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from lakeward.functions.dates import time_bucket
from lakeward.operators.relational import aggregate


def build_event_spans(
    events: DataFrame, key_col: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into one span per key and time bucket of width ``gap``.

    Events in the same span always belong to the same burst. Even for a hot key, the number of
    spans is bounded by the time range of its history.
    """
    return aggregate(
        events,
        [key_col, time_bucket(col(time_col), gap).alias("_period")],
        started_at=F.min(time_col),
        ended_at=F.max(time_col),
        event_count=count("*"),
    ).drop("_period")


def merge_spans(spans: DataFrame, key_col: str, gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(key_col).orderBy("started_at", "ended_at")
    cutoff = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    numbered_spans = spans.withColumn("_opens", col("started_at") > cutoff).withColumn(
        "_burst", count_if("_opens").over(window)
    )
    return aggregate(
        numbered_spans,
        [key_col, "_burst"],
        started_at=F.min("started_at"),
        ended_at=F.max("ended_at"),
        event_count=F.sum("event_count"),
    ).drop("_burst")
