"""Reports on the history of quality runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from lakeward.functions.dates import time_bucket
from lakeward.functions.numbers import percent
from lakeward.operators.relational import (
    aggregate,
    all_not_null,
    get_latest_records,
    aggregate_non_null_keys,
)

RULE_KEYS = ("dataset", "check_type", "column_name")
RUN_ORDER = ("checked_at", "run_id")


def explode_checks(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per check, with a 1-based ``check_position``."""
    return runs.select("*", posexplode("checks").alias("place", "item")).select(
        "run_id",
        (col("place") + 1).alias("check_position"),
        "dataset",
        "checked_at",
        "item.*",
    )


def pass_rates(checks: DataFrame) -> DataFrame:
    """Compute the pass rate per dataset and check type, ignoring null outcomes."""
    passed_count = count_if("passed")
    total_count = count("passed")
    return aggregate_non_null_keys(
        checks,
        ["dataset", "check_type"],
        passed_count=passed_count,
        total_count=total_count,
        pass_rate=percent(passed_count, total_count),
    )


def failed_checks(checks: DataFrame) -> DataFrame:
    """Return the checks that failed."""
    return checks.filter(~col("passed")).drop("passed")


def find_failing_datasets(runs: DataFrame) -> DataFrame:
    """Return each ``dataset`` whose latest run has a failed check."""
    has_failure = array_contains("checks.passed", False).alias("failed")
    outcomes = runs.filter(all_not_null("dataset")).select(
        "dataset", *RUN_ORDER, has_failure
    )
    return (
        get_latest_records(outcomes, ["dataset"], RUN_ORDER)
        .filter("failed")
        .select("dataset")
    )


def find_open_failures(
    runs: DataFrame, bucket_width: timedelta = timedelta(days=1)
) -> DataFrame:
    """Return rules that failed their latest run, with the start and length of the failure streak.

    A rule fails a run if any of its checks in that run fails. History is aggregated in two stages,
    within time buckets and then across them, to avoid skew from frequently checked datasets.
    """
    checks = (
        explode_checks(runs)
        .filter(all_not_null(*RULE_KEYS, "passed"))
        .withColumn("slice", time_bucket(col("checked_at"), bucket_width))
        .repartition("slice", *RULE_KEYS)
    )
    run_key = struct(*RUN_ORDER)
    has_failure = ~bool_and("passed")
    outcomes = aggregate(
        checks,
        ["slice", *RULE_KEYS, *RUN_ORDER],
        failed_runs=has_failure.cast("bigint"),
        failing_since=when(has_failure, col("checked_at")),
        last_run=run_key,
        last_pass=when(~has_failure, run_key),
    )
    return (
        _merge_failure_streaks(
            _merge_failure_streaks(outcomes, ["slice", *RULE_KEYS]), RULE_KEYS
        )
        .filter(col("failed_runs") > 0)
        .select(
            *RULE_KEYS,
            "failed_runs",
            "failing_since",
            col("last_run.checked_at").alias("last_checked_at"),
            col("last_pass.checked_at").alias("last_passed_at"),
        )
    )


def _merge_failure_streaks(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine consecutive periods into one, counting only the failures after the last pass."""
    last_pass = F.max("last_pass").over(Window.partitionBy(*keys))
    is_open = coalesce(col("last_run") >= last_pass, lit(True))
    return aggregate(
        periods.withColumn("is_open", is_open),
        keys,
        failed_runs=F.sum(when(col("is_open"), col("failed_runs"))),
        failing_since=F.min(when(col("is_open"), col("failing_since"))),
        last_run=F.max("last_run"),
        last_pass=F.max("last_pass"),
    )
