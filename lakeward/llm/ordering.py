"""Compute global running totals without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from lakeward.llm.frames import unique_column_name
from lakeward.sources.formats import column_named


def range_bucket_index(
    key_schema: StructType, bounds: Sequence[Sequence[str | None]]
) -> Column:
    """Count the ``bounds`` that are less than or equal to a row's key, using binary search.

    ``bounds`` must be in ascending order, each with one string value per column of ``key_schema``.
    Nulls sort first.
    """
    if not bounds:
        return lit(0)
    # Spark constant-folds an array of structs, but would zip separate arrays again for every row.
    string_bounds = array(*[struct(*map(lit, bound)) for bound in bounds])
    typed_bounds = string_bounds.cast(ArrayType(key_schema.toNullable()))
    key = struct(*map(column_named, key_schema.names))
    step_sizes = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(get(typed_bounds, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(lit(step_sizes), lit(0), advance)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    ties: Sequence[Column | str] = (),
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum for each integer measure, and also return the grand totals.

    Rows are ordered by ``keys``, then ``ties``. A first pass over only the keys and measures
    collects balanced range bounds and subtotals, one row per shuffle partition. The bounds are then
    inlined as literals, so the full rows are shuffled once and a retried task gets the same rows.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_key = F.min(struct(*keys))
    partition_stats = sorted(
        df.select(*keys, *[measure.alias(name) for name, measure in measures.items()])
        .repartitionByRange(num_partitions, *keys)
        .groupBy(spark_partition_id())
        .agg(
            array(*[min_key[key].cast("string") for key in keys]).alias("border"),
            struct(*[F.sum(name).alias(name) for name in measures]).alias("sums"),
        )
        .collect()
    )
    bucket_col = unique_column_name(df, "slice")
    bounds = [row.border for row in partition_stats[1:]]
    bucketed = df.withColumn(
        bucket_col, range_bucket_index(df.select(*keys).schema, bounds)
    )

    bucket_window = Window.partitionBy(bucket_col).orderBy(*keys, *ties)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_sums, totals = {}, {}
    for name, measure in measures.items():
        offsets = list(
            accumulate((row.sums[name] for row in partition_stats), initial=0)
        )
        prefix_sums[name] = (
            get(lit(offsets), col(bucket_col))
            + F.sum(measure).over(running_window)
            - measure
        )
        totals[name] = offsets[-1]
    return (
        bucketed.repartitionById(len(bounds) + 1, bucket_col)
        .withColumns(prefix_sums)
        .drop(bucket_col),
        totals,
    )
