"""Find each query's nearest neighbors among the vectors that share a bucket with it.

Buckets are partitioned into zones, and a row is sent only to the zones of its own buckets, so the
shuffle grows with rows plus queries rather than their product. An oversized zone is split into
vector shards and query blocks, and each shard-block pair is processed in its own task. Neither side
is broadcast, and both are bounded in size per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    dense_rank,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from lakeward.llm.arrays import as_matrix, expand_ranges
from lakeward.workspace import materialize_as_parquet

VISITS = "array<struct<zone long, buckets array<long>>>"
# Number of rows a task processes at a time when hashing vectors or computing query probes.
ROWS_PER_STEP = 256
# Approximate limit on bucket entries per shard or block, regardless of its row count.
MAX_BUCKETS = 2**22


def with_bucket_assignments(
    rows: DataFrame, bucket_fn: Callable[[np.ndarray], np.ndarray], zones: int
) -> DataFrame:
    """Add ``visits``: the buckets ``bucket_fn`` assigns to each ``embedding``, grouped by zone."""

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_STEP):
                chunk = batch.slice(start, ROWS_PER_STEP)
                buckets = bucket_fn(as_matrix(chunk["embedding"])).reshape(
                    len(chunk), -1
                )
                yield chunk.append_column(
                    "visits", _group_buckets_by_zone(buckets, zones)
                )

    return rows.mapInArrow(assign_buckets, with_single_bucket(rows).schema)


def with_single_bucket(rows: DataFrame) -> DataFrame:
    """Assign all rows to the same bucket in ``visits``, which makes the search exact."""
    return rows.withColumn("visits", expr("array(struct(0, array(0)))").cast(VISITS))


def nearest_in_buckets(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int,
    shard_rows: int,
    block_queries: int,
) -> DataFrame:
    """Return ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest candidates per ``query_id``.

    Both inputs need ``vec_id``, ``embedding`` and ``visits``. Vectors also need a unique ``row``,
    which is used to deduplicate candidates that match a query in multiple zones.
    """
    split_counts = materialize_as_parquet(
        _count_zone_splits(vectors, shard_rows, "shards").join(
            _count_zone_splits(queries, block_queries, "blocks"), "zone"
        )
    )

    def group_by_tile(
        rows: DataFrame, key: str, split_col: str, replica_col: str
    ) -> GroupedData:
        assignments = rows.select("*", inline("visits")).drop("visits")
        tiled = assignments.join(split_counts, "zone").select(
            *assignments.columns,
            pmod(xxhash64(key), col(f"{split_col}s")).alias(split_col),
            explode(sequence(lit(0), col(f"{replica_col}s") - 1)).alias(replica_col),
        )
        return tiled.groupBy("zone", "shard", "block")

    def rerank(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _best_in_shard(shard, block, k)

    shards = group_by_tile(vectors, "row", "shard", "block")
    tiles = shards.cogroup(group_by_tile(queries, "vec_id", "block", "shard"))
    local_top_k = tiles.applyInArrow(
        rerank, "query_id long, vec_id long, row long, score double"
    )
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id", "row")
    )
    ranked = local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()


def _group_buckets_by_zone(buckets: np.ndarray, zones: int) -> pa.Array:
    buckets = np.take_along_axis(buckets, np.argsort(buckets % zones, kind="stable"), 1)
    zone_ids = buckets % zones
    is_start = np.diff(zone_ids, prepend=-1) != 0
    bucket_lists = pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_start), is_start.size), buckets.ravel()
    )
    assignments = pa.StructArray.from_arrays(
        [zone_ids[is_start], bucket_lists], ["zone", "buckets"]
    )
    return pa.ListArray.from_arrays(
        np.append(0, is_start.sum(axis=1).cumsum()), assignments
    )


def _count_zone_splits(rows: DataFrame, max_rows: int, name: str) -> DataFrame:
    """Return the number of splits each ``zone`` needs, in the column given by ``name``."""
    load = greatest(count("*") / max_rows, F.sum(size("buckets")) / MAX_BUCKETS)
    return rows.select(inline("visits")).groupBy("zone").agg(ceil(load).alias(name))


def _best_in_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    vec_ids = shard["vec_id"].to_numpy()
    row_ids = shard["row"].to_numpy()
    vectors = as_matrix(shard["embedding"])
    queries = as_matrix(block["embedding"])
    results = [(vec_ids[:0], vec_ids[:0], row_ids[:0], np.empty(0))]
    for query_id, query, candidates in zip(
        block["vec_id"].to_numpy(), queries, _iter_candidates(shard, block)
    ):
        candidates = candidates[vec_ids[candidates] != query_id]
        if len(candidates):
            scores = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
            shortlist = np.flatnonzero(scores <= np.sort(scores)[:k].max())
            top_k = shortlist[
                np.lexsort(
                    (
                        row_ids[candidates[shortlist]],
                        vec_ids[candidates[shortlist]],
                        scores[shortlist],
                    )
                )[:k]
            ]
            neighbors = candidates[top_k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    vec_ids[neighbors],
                    row_ids[neighbors],
                    scores[top_k],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "row", "score"]
    )


def _iter_candidates(shard: pa.Table, block: pa.Table) -> Iterator[np.ndarray]:
    """For each query, yield the indices of the vectors in ``shard`` that share a bucket with it."""
    bucket_lists = shard["buckets"].combine_chunks()
    buckets = bucket_lists.flatten().to_numpy()
    order = np.argsort(buckets)
    sorted_buckets = buckets[order]
    vector_indices = bucket_lists.value_parent_indices().to_numpy()[order]
    for probes in block["buckets"].to_numpy():
        starts, ends = (
            np.searchsorted(sorted_buckets, probes, side) for side in ("left", "right")
        )
        is_candidate = np.zeros(len(shard), bool)
        is_candidate[vector_indices[expand_ranges(starts, ends - starts)]] = True
        yield np.flatnonzero(is_candidate)
