"""Streaming alerts on bursts of requests denied by the access policy.

Without a watermark, Spark's session windows only support complete output mode; with one, they drop
late requests. This job instead stores all bursts, even those below the alert threshold, and merges
each batch into them, so a late request can still extend a burst or merge two.

Bursts and alerts are partitioned by end month. A batch can only affect those that end no earlier
than one ``gap`` before its earliest request, so older partitions are neither read nor rewritten.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from lakeward.functions.dates import month_key
from lakeward.governance.access import with_access_decision
from lakeward.governance.policy import Policy
from lakeward.operators.bursts import build_event_spans, merge_spans
from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.lake import Lake, Partitions
from lakeward.sources.versions import Load
from lakeward.streaming.runner import start_job
from lakeward.workspace import checkpoint_and_measure, run_concurrently

ALERTS = Dataset(
    Zone.SECURITY,
    "alerts/denied_access.parquet",
    partition_by="month_year",
    tags={"description": "Bursts of denied requests that are long enough to look into"},
)
DENIED_BURSTS = Dataset(
    Zone.SECURITY,
    "alerts/denied_bursts.parquet",
    partition_by="month_year",
    tags={"description": "Every burst of denied requests, by the month it ends in"},
)
COUNTED_REQUESTS = Dataset(
    Zone.SECURITY,
    "alerts/counted_requests.parquet",
    partition_by="month_year",
    tags={"description": "The denied requests that are already part of a burst"},
)


def alert_on_denied_bursts(
    lake: Lake,
    requests: DataFrame,
    policy: Policy,
    gap: timedelta = timedelta(minutes=10),
    min_requests: int = 5,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each user's denials by ``gap`` and alert on bursts of at least ``min_requests``."""
    denied_df = (
        with_access_decision(requests.filter(isnotnull("user_name")), policy)
        .filter(~col("allowed"))
        .select("request_id", "user_name", "requested_at")
        .withColumn("month_year", month_key(col("requested_at")))
    )

    def apply_batch(batch_df: DataFrame, load: Load) -> None:
        distinct_df, metrics = checkpoint_and_measure(
            batch_df.distinct(),
            months=collect_set("month_year"),
            first_month=F.min(month_key(col("requested_at") - lit(gap))),
        )
        new_requests_df = _drop_already_counted(
            lake, distinct_df, metrics["months"], load
        )
        new_ids_df = new_requests_df.select(
            "request_id", "month_year", lit(load.sequence).alias("batch")
        )

        def update_alerts() -> None:
            spans_df = build_event_spans(
                new_requests_df, "user_name", "requested_at", gap
            )
            _merge_into_bursts(lake, spans_df, metrics["first_month"], gap, load)
            months = _get_months_since(
                lake, metrics["first_month"], DENIED_BURSTS, ALERTS
            )
            alerts_df = _build_alerts(lake.read(DENIED_BURSTS, months), min_requests)
            lake.replace_partitions(alerts_df, ALERTS, months, load)

        run_concurrently(
            lake.spark,
            update_alerts,
            lambda: lake.append(new_ids_df, COUNTED_REQUESTS, load),
        )

    return start_job(lake, ALERTS, denied_df, apply_batch, interval)


def read_alerts(lake: Lake) -> DataFrame:
    """Return all alerts with their user, time range and denied request count."""
    return lake.read(ALERTS).drop("month_year")


def _get_months_since(
    lake: Lake, first_month: str | None, *datasets: Dataset
) -> set[str]:
    existing_months = {
        month for dataset in datasets for month in lake.partitions(dataset)
    }
    return {month for month in existing_months if first_month and month >= first_month}


def _drop_already_counted(
    lake: Lake, requests: DataFrame, months: Partitions, load: Load
) -> DataFrame:
    """Deduplicate against earlier batches. Duplicates always share the same month partition."""
    if not lake.recover(COUNTED_REQUESTS).number:
        return requests
    counted_df = lake.read(COUNTED_REQUESTS, months).filter(
        col("batch") < load.sequence
    )
    return requests.join(counted_df.select("request_id"), "request_id", "anti")


def _merge_into_bursts(
    lake: Lake, spans_df: DataFrame, first_month: str | None, gap: timedelta, load: Load
) -> None:
    lake.recover(DENIED_BURSTS)
    if months := _get_months_since(lake, first_month, DENIED_BURSTS):
        spans_df = (
            lake.read(DENIED_BURSTS, months).drop("month_year").unionByName(spans_df)
        )
    bursts_df = merge_spans(spans_df, "user_name", gap)
    bursts_with_month_df = bursts_df.withColumn(
        "month_year", month_key(col("ended_at"))
    )
    lake.replace_partitions(bursts_with_month_df, DENIED_BURSTS, months, load)


def _build_alerts(bursts_df: DataFrame, min_requests: int) -> DataFrame:
    alerts_df = bursts_df.filter(col("event_count") >= min_requests)
    return alerts_df.selectExpr(
        "user_name",
        "started_at",
        "ended_at",
        "event_count AS denied_count",
        "month_year",
    )
