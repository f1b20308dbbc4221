"""Repartition by row count before a sort or aggregation that buffers all rows in memory.

Spark sizes partitions by compressed bytes, so a single task can get many millions of narrow rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from lakeward.functions.labels import map_values

# Approximate upper bound on rows per task, regardless of table size.
ROWS_PER_TASK = 1_000_000


def repartition_small_groups(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Hash partition by ``keys`` into enough partitions for about ``row_count`` rows."""
    return rows.repartition(_target_partition_count(rows, row_count), *keys)


def repartition_large_groups(
    rows: DataFrame, key: str, group_sizes: Mapping[str, int]
) -> DataFrame:
    """Partition the groups of a non-null ``key`` into even ranges using estimated ``group_sizes``.

    A large group spans many partitions, but each partition has few groups and so writes few files.
    """
    row_count = sum(group_sizes.values())
    if row_count <= ROWS_PER_TASK:
        return rows
    num_partitions = _target_partition_count(rows, row_count)
    key_col = col(key)
    offsets = dict(zip(group_sizes, accumulate(group_sizes.values(), initial=0)))
    position = map_values(key_col, offsets) + pmod(
        xxhash64(*rows.columns), map_values(key_col, group_sizes)
    )
    return rows.repartitionById(
        num_partitions, (position * num_partitions / row_count).cast("int")
    )


def _target_partition_count(rows: DataFrame, row_count: int) -> int:
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        ceil(row_count / ROWS_PER_TASK),
    )
