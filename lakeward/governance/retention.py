"""Reports on data that has exceeded its zone's retention period. Nothing is deleted."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    make_dt_interval,
    make_ym_interval,
    regexp_extract,
    struct,
    when,
)

from lakeward.functions.dates import month_key, month_start, timestamp_literal
from lakeward.governance.catalog import DATASET_KEYS, get_last_write_times
from lakeward.governance.policy import ROW_RETENTION_DAYS
from lakeward.operators.relational import aggregate, join_dimension


def dataset_retention(
    entries: DataFrame, zone_policies: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each catalogued dataset's expiry time and ``status`` from its last write.

    Valid policies are ``<n> days``, ``<n> years`` and ``permanent``. Others yield ``no_policy``.
    """
    days, years = (
        regexp_extract("retention_policy", rf"\A([0-9]{{1,3}}) {unit}\z", 1).try_cast(
            "int"
        )
        for unit in ("days", "years")
    )
    periods = zone_policies.select(
        col("bucket_name").alias("source_bucket"),
        make_dt_interval(days).alias("in_days"),
        make_ym_interval(years).alias("in_years"),
        (col("retention_policy") == "permanent").alias("is_permanent"),
    )
    uploaded_at = col("uploaded_at")
    expires_at = col("expires_at")
    period_end = coalesce(uploaded_at + col("in_days"), uploaded_at + col("in_years"))
    status = (
        when(expires_at < timestamp_literal(as_of), "expired")
        .when(expires_at.isNotNull(), "retained")
        .when(col("is_permanent"), "permanent")
        .otherwise("no_policy")
    )
    return (
        join_dimension(
            get_last_write_times(entries), periods, "source_bucket", periods.columns[1:]
        )
        .withColumn("expires_at", period_end)
        .select(*DATASET_KEYS, uploaded_at, expires_at, status.alias("status"))
    )


def row_retention(
    df: DataFrame, as_of: datetime, days_by_zone: Mapping[str, int] = ROW_RETENTION_DAYS
) -> DataFrame:
    """Count expired and retained rows per zone and ``received_at`` month in a single scan.

    A row that expires exactly at ``as_of`` is retained.
    """

    def build_zone_stats(zone: str, days: int) -> Column:
        expires_at = col("received_at") + make_dt_interval(lit(days))
        is_expired = expires_at < timestamp_literal(as_of)
        return struct(
            lit(zone).alias("bucket_name"),
            month_key(col("month")).alias("received_month"),
            count_if(is_expired).alias("expired_rows"),
            count_if(~is_expired).alias("retained_rows"),
            (count_if(~is_expired) == 0).alias("fully_expired"),
            F.min(when(~is_expired, expires_at)).alias("next_expiry_at"),
        )

    monthly_stats = aggregate(
        df.withColumn("month", month_start(col("received_at"))),
        ["month"],
        zones=array(
            *[build_zone_stats(zone, days) for zone, days in days_by_zone.items()]
        ),
    )
    return monthly_stats.select(inline("zones"))
