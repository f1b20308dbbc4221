"""Detect new rows in a table and resolve multiple versions of a row to the latest one."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from lakeward.operators.relational import aggregate, union_by_name
from lakeward.workspace import materialize_as_parquet


@dataclass(frozen=True)
class Upsert:
    """Upsert rule that keeps the latest row per ``keys`` by ``order``, with nulls sorting lowest.

    Attributes:
        summed: Columns that are summed over all of a key's rows instead.
        has_extract: Whether rows with a null first ``order`` column come from a full extract. These
            are all kept, including duplicates, until their key gets a row from outside the extract.
    """

    keys: Sequence[str]
    order: Sequence[str]
    summed: Sequence[str] = ()
    has_extract: bool = False

    def resolve(self, df: DataFrame) -> DataFrame:
        """Apply the upsert rule. Resolving subsets and then their union gives the same result."""
        if not self.has_extract:
            return self._winners(df)
        changes_df = df.filter(isnotnull(self.order[0]))
        unchanged_df = df.filter(isnull(self.order[0])).join(
            changes_df, list(self.keys), "anti"
        )
        return union_by_name(self._winners(changes_df), unchanged_df)

    def _winners(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in (*self.keys, *self.summed)
        ]
        latest_df = aggregate(
            df,
            self.keys,
            _row=max_by(struct(*value_cols), struct(*self.order)),
            **{name: F.sum(name) for name in self.summed},
        )
        return latest_df.select("*", "_row.*").select(*df.columns)


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Compare checksums to test whether two tables have the same rows, counting duplicates."""
    return _find_changed_partitions(
        _union_with_new_flag(left, right), left.columns, lit(True)
    ).isEmpty()


def find_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, batch_key: Column
) -> DataFrame:
    """Return the rows of ``incoming_df`` not yet in ``existing_df``; each extra copy counts as new.

    ``batch_key`` must be non-null and low-cardinality, such as the arrival date. Batches are
    compared by checksum, so rows are shuffled only for partially ingested ones. ``incoming_df`` may
    be the full history or just an increment. A batch that is redelivered with some of its rows
    replaced raises ``ValueError``, since appending the replacements would double-count them.
    """
    combined_df = _union_with_new_flag(incoming_df, existing_df)
    changed_batches = (
        _find_changed_partitions(combined_df, incoming_df.columns, batch_key)
        .filter("_offered > 0")
        .collect()
    )
    new_batches_df = incoming_df.filter(
        batch_key.isin([row[0] for row in changed_batches if not row["_taken"]])
    )
    partial_batches = [row[0] for row in changed_batches if row["_taken"]]
    if not partial_batches:
        return new_batches_df

    row_counts = materialize_as_parquet(
        aggregate(
            combined_df.filter(batch_key.isin(partial_batches)),
            incoming_df.columns,
            **_side_count_aggregates(),
        )
    )
    is_altered = expr(
        "bool_or(_offered > _taken) AND bool_or(_offered < _taken) AND bool_or(_offered = _taken)"
    )
    if (
        conflicts := aggregate(row_counts, [batch_key], altered=is_altered)
        .filter("altered")
        .take(1)
    ):
        raise ValueError(
            f"The delivery {conflicts[0][0]} was taken in before, with other rows"
        )
    copy_index = explode(expr("sequence(1, _offered - _taken)"))
    added_df = row_counts.filter("_offered > _taken").select("*", copy_index)
    return union_by_name(new_batches_df, added_df.select(incoming_df.columns))


def _union_with_new_flag(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return union_by_name(
        incoming_df.withColumn("_new", lit(True)),
        existing_df.withColumn("_new", lit(False)),
    )


def _side_count_aggregates() -> dict[str, Column]:
    return {"_offered": count_if("_new"), "_taken": count_if(~col("_new"))}


def _find_changed_partitions(
    combined_df: DataFrame, columns: Sequence[str], partition_key: Column
) -> DataFrame:
    """Return the partitions whose incoming and existing rows differ, with both row counts."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20)")
    checksum_diff = F.sum(when(col("_new"), row_hash).otherwise(-row_hash))
    partition_stats = aggregate(
        combined_df,
        [partition_key.alias("_part")],
        **_side_count_aggregates(),
        _balance=checksum_diff,
    )
    return partition_stats.filter("_offered != _taken OR _balance != 0")
