"""Shard documents along a Hilbert curve over their metadata columns.

Sorting by one column enables data skipping for that column only. A contiguous range of a Hilbert
curve is compact in every dimension, so Parquet min/max statistics can prune files on any of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lakeward.llm.frames import unique_column_name
from lakeward.llm.ordering import range_bucket_index, with_running_totals
from lakeward.operators.relational import aggregate

# The rest of the 63-bit sort key is a hash of the id, which spreads a skewed cell across tasks.
MAX_CURVE_BITS = 40


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add zero-based ``curve_index``, ``shard`` and ``slot`` (position in the shard) columns.

    Each of ``dimensions`` is bucketed into ``2**bits`` equal-frequency cells over all rows. Rows
    are sorted along the Hilbert curve through these cells and split into ``num_shards`` contiguous
    ranges whose row counts differ by at most one. With an integer ``weight``, such as a size in
    bytes, each shard's total weight is instead within one document of the mean. Weights that are
    null or below 1 count as 1.

    Null dimension values go to the first cell. Rows within a cell are ordered by a hash of their
    id, including null ids. Duplicate rows each get their own slot. The text is never inspected.
    Other columns are preserved unless an output column overwrites them. Empty input produces empty
    output.
    """
    curve_bits = bits * len(dimensions)
    if num_shards < 1 or not 0 < curve_bits <= MAX_CURVE_BITS:
        raise ValueError(
            f"Give at least one shard and 1 to {MAX_CURVE_BITS} bits in all"
        )
    row_weight = lit(1) if weight is None else greatest(weight.cast("long"), lit(1))
    key_col, position_col, cum_weight_col = (
        unique_column_name(docs, name) for name in ("key", "position", "filled")
    )

    cells = _cells(docs, dimensions, bits)
    sort_key = shiftleft("curve_index", 63 - curve_bits) + shiftrightunsigned(
        xxhash64("doc_id"), curve_bits + 1
    )
    ordered_df, totals = with_running_totals(
        docs.withColumn("curve_index", _curve_index(cells, bits)).withColumn(
            key_col, sort_key
        ),
        [key_col],
        {position_col: lit(1), cum_weight_col: row_weight},
        ties=["doc_id", row_weight],
    )
    shard_expr = f"int(CAST({cum_weight_col} AS decimal(19)) * {num_shards} div {max(totals[cum_weight_col], 1)})"
    sharded_df = ordered_df.withColumn("shard", expr(shard_expr))

    if weight is None:
        offsets = {
            n: (n * totals[position_col] + num_shards - 1) // num_shards
            for n in range(num_shards)
        }
    else:
        offsets = dict(sharded_df.groupBy("shard").agg(F.min(position_col)).collect())
    offset = get(
        lit([offsets.get(shard, 0) for shard in range(num_shards)]), col("shard")
    )
    return sharded_df.withColumn("slot", col(position_col) - offset).drop(
        key_col, position_col, cum_weight_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new ``path`` as Parquet, partitioned by shard.

    Each task already holds a contiguous range of the curve, so each file does too, without another
    shuffle.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_ranges(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``row_count`` and per-dimension ``low``/``high`` bounds for pruning."""
    ranges = [
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    return sharded_df.groupBy("shard").agg(count("*").alias("row_count"), *ranges)


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute Hilbert indices from one array of ``bits``-bit cell coordinates per dimension.

    Implements the transform from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = [np.array(axis, np.int64) for axis in cells]
    for level in range(bits - 1, 0, -1):
        lower_mask = (1 << level) - 1
        for axis in axes:
            should_reflect = (axis >> level) & 1 == 1
            swap_mask = np.where(should_reflect, 0, (axes[0] ^ axis) & lower_mask)
            axes[0] ^= np.where(should_reflect, lower_mask, swap_mask)
            axis ^= swap_mask

    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it bit by bit.
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _curve_index(cells: Sequence[Column], bits: int) -> Column:
    @arrow_udf("long")
    def hilbert_index_udf(*axes: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([axis.to_numpy() for axis in axes], bits))

    return hilbert_index_udf(*cells)


def _cells(docs: DataFrame, dimensions: Sequence[str], bits: int) -> list[Column]:
    """Return a cell index expression per dimension, bucketing each value by its midpoint rank.

    A single histogram, ordered by ``axis``, holds the values of all dimensions.
    """
    axes = range(len(dimensions))
    value_cols = [f"value_{axis}" for axis in axes]
    exploded_df = (
        docs.select(*dimensions)
        .toDF(*value_cols)
        .withColumn("axis", explode(lit([*axes])))
    )
    axis_values = [
        expr(f"if(axis = {axis}, {value_cols[axis]}, NULL) {value_cols[axis]}")
        for axis in axes
    ]
    histogram = aggregate(exploded_df, ["axis", *axis_values], n=count("*"))
    ranked_df, totals = with_running_totals(
        histogram, ["axis", *value_cols], {"before": col("n")}
    )

    row_count = max(totals["before"] // len(dimensions), 1)
    cell = floor((col("before") % row_count + col("n") / 2) / row_count * 2**bits)
    min_value = coalesce(*[F.min(name).cast("string") for name in value_cols])
    lower_bounds = sorted(ranked_df.groupBy("axis", cell).agg(min_value).collect())

    def build_cell_index(axis: int) -> Column:
        axis_bounds = [
            (cell, value)
            for bound_axis, cell, value in lower_bounds
            if bound_axis == axis and value is not None
        ]
        bucket_index = range_bucket_index(
            docs.select(dimensions[axis]).schema, [[v] for _, v in axis_bounds]
        )
        return get(lit([0, *[cell for cell, _ in axis_bounds]]), bucket_index)

    return [build_cell_index(axis) for axis in axes]
