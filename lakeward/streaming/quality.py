"""Streaming data quality checks on transactions, aggregated by delivery date.

Every row other than the earliest for its id is a duplicate, with no limit on the lookback. The job
therefore stores the first-seen date of every id. A day's duplicate count is its number of rows with
a non-null id, minus the ids first seen that day. If an earlier row arrives late, the id's
first-seen date is updated and the counts for both days are adjusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from lakeward.functions.labels import map_values
from lakeward.functions.numbers import sum_counts
from lakeward.operators.relational import aggregate, aggregate_non_null_keys
from lakeward.retail.rules import PAYMENT_METHODS, TRANSACTION_RULES
from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.lake import Lake
from lakeward.sources.versions import Load
from lakeward.streaming.runner import start_job
from lakeward.workspace import checkpoint_and_measure

# First-seen dates are partitioned into blocks of consecutive ids. A batch holds mostly recent ids,
# so it reads few partitions. Block numbers wrap around, which bounds the partition count.
IDS_PER_BLOCK = 10_000_000
BLOCK_COUNT = 4096

DAILY_QUALITY = Dataset(
    Zone.METADATA,
    "monitors/daily_transaction_quality.parquet",
    tags={"description": "Null and repeated values in each day's deliveries"},
)
FIRST_DELIVERIES = Dataset(
    Zone.METADATA,
    "monitors/first_deliveries.parquet",
    partition_by="id_block",
    tags={
        "description": "Each transaction id's first day, and any earlier one found later"
    },
)

_NULL_COUNT_COLUMNS = {f"null_{name}s": name for name in TRANSACTION_RULES["no_nulls"]}
_VIOLATION_COLUMNS = (*_NULL_COUNT_COLUMNS, "repeated_ids")
_ID_COLUMNS = ("transaction_id", "id_block")


def monitor_quality(
    lake: Lake, stream: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per delivery date with null counts, a duplicate count and a pass flag."""
    deliveries = stream.withColumns(
        {
            "received_date": col("received_at").cast("date"),
            "payment_method": map_values(col("payment_method"), PAYMENT_METHODS),
            "id_block": expr(
                f"pmod(transaction_id div {IDS_PER_BLOCK}, {BLOCK_COUNT})"
            ),
        }
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        first_seen_df, id_stats = checkpoint_and_measure(
            aggregate_non_null_keys(
                batch_df, _ID_COLUMNS, first_day=F.min("received_date")
            ),
            blocks=collect_set(col("id_block").cast("string")),
            lowest=F.min("transaction_id"),
            highest=F.max("transaction_id"),
        )

        def read_state() -> DataFrame:
            in_range = col("transaction_id").between(
                lit(id_stats["lowest"]), lit(id_stats["highest"])
            )
            return lake.read(FIRST_DELIVERIES, id_stats["blocks"]).filter(in_range)

        state_df = (
            read_state()
            if lake.recover(FIRST_DELIVERIES).number
            else first_seen_df.limit(0)
        )
        lake.append(
            _find_first_seen_changes(first_seen_df, state_df, load.sequence),
            FIRST_DELIVERIES,
            load,
        )
        changes_df = read_state().filter(col("batch") == load.sequence)
        count_deltas_df = _compute_daily_counts(batch_df).unionByName(
            _compute_duplicate_adjustments(changes_df), allowMissingColumns=True
        )
        lake.merge(count_deltas_df, DAILY_QUALITY, _sum_daily_counts, load)

    return start_job(lake, DAILY_QUALITY, deliveries, process_batch, interval)


def _compute_daily_counts(batch_df: DataFrame) -> DataFrame:
    """Compute the batch's daily counts, provisionally counting every non-null id as a duplicate."""
    return aggregate(
        batch_df,
        ["received_date"],
        row_count=count("*"),
        **{
            alias: count_if(isnull(name)) for alias, name in _NULL_COUNT_COLUMNS.items()
        },
        repeated_ids=count("transaction_id"),
    ).withColumn("passed", _has_no_violations())


def _find_first_seen_changes(
    first_seen_df: DataFrame, state_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return ids that are new or now have an earlier first-seen date, with any previous date.

    Only these rows are stored, tagged with ``batch_id`` so a replayed batch can read them back.
    """
    previous_df = aggregate_non_null_keys(
        state_df, ["transaction_id"], former_first_day=F.min("first_day")
    )
    return (
        first_seen_df.join(previous_df, "transaction_id", "left")
        .filter("former_first_day IS NULL OR first_day < former_first_day")
        .withColumn("batch", lit(batch_id).cast("bigint"))
    )


def _compute_duplicate_adjustments(changes_df: DataFrame) -> DataFrame:
    """Return duplicate count deltas: -1 on each id's new first-seen date, +1 on the previous."""
    adjustments = [
        struct(
            col(date_column).alias("received_date"), lit(delta).alias("repeated_ids")
        )
        for date_column, delta in (("first_day", -1), ("former_first_day", 1))
    ]
    return changes_df.select(inline(array(*adjustments)))


def _sum_daily_counts(days: DataFrame) -> DataFrame:
    totals = {name: sum_counts(name) for name in ("row_count", *_VIOLATION_COLUMNS)}
    return aggregate_non_null_keys(days, ["received_date"], **totals).withColumn(
        "passed", _has_no_violations()
    )


def _has_no_violations() -> Column:
    return greatest(*_VIOLATION_COLUMNS) == 0
