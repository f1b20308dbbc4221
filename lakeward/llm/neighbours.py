"""Approximate nearest neighbour search with multi-probe LSH, reranked by exact Euclidean distance.

Each vector is hashed once to one bucket per table, and each query once to the buckets it probes.
``bucket_search`` matches queries to vectors by bucket, and candidates from all tables are merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    forall,
    monotonically_increasing_id,
    size,
)

from lakeward.llm.arrays import as_matrix
from lakeward.llm.bucket_search import (
    with_single_bucket,
    nearest_in_buckets,
    with_bucket_assignments,
)
from lakeward.llm.frames import bounded_sample
from lakeward.llm.stable_hashing import HashTables
from lakeward.workspace import materialize_as_parquet


@dataclass(frozen=True)
class SearchSettings:
    """LSH index parameters and per-task size limits.

    The bucket width is calibrated to reach ``recall`` on at most ``sample_rows`` sampled vectors.
    ``shard_rows`` and ``block_queries`` bound a task's memory and don't affect the result.
    """

    tables: int = 24
    functions: int = 12
    probes: int = 64
    recall: float = 0.98
    sample_rows: int = 8192
    shard_rows: int = 65_536
    block_queries: int = 32_768
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index of ``count`` vectors of dimension ``length``.

    ``rows`` holds the materialized vectors with their bucket assignments from ``tables``.
    """

    rows: DataFrame
    count: int
    length: int
    zones: int
    tables: HashTables
    settings: SearchSettings


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need an integer ``vec_id`` and an ``embedding``. The output has ``query_id``,
    ``rank``, ``vec_id`` and ``score``, the exact distance in double precision. Ties go to the
    smaller id, and a query never matches its own id. Queries with fewer than ``k`` candidates fall
    back to brute-force search, so they get ``k`` results whenever enough vectors exist.

    A row is skipped if its id is null, or if its vector is null, is all zeros, has a null or
    non-finite component, or doesn't have the most common dimension in ``vectors``. Duplicate
    vectors count as separate neighbours. Queries are deduplicated by id, keeping the smallest
    vector. Other columns are ignored. Empty input returns an empty result.
    """
    return search(build_index(vectors, k, settings), queries, k)


def build_index(
    vectors: DataFrame, k: int, settings: SearchSettings = SearchSettings()
) -> VectorIndex:
    """Build a reusable index of the valid ``vectors``, tuned for about ``k`` neighbours."""
    vectors = _filter_valid_vectors(vectors)
    dimension_counts = vectors.groupBy(size("embedding").alias("length")).count()
    dimension, num_vectors = dimension_counts.orderBy(
        desc("count"), "length"
    ).first() or (1, 0)
    vectors = vectors.filter(size("embedding") == dimension)

    sample = bounded_sample(vectors, "vec_id", settings.sample_rows).toArrow()
    tables = HashTables.draw(
        dimension, settings.tables, settings.functions, settings.probes, settings.seed
    ).calibrated(as_matrix(sample["embedding"]), k, settings.recall)

    num_zones = _zone_count(num_vectors, settings)
    numbered = vectors.withColumn("row", monotonically_increasing_id())
    bucketed = materialize_as_parquet(
        with_bucket_assignments(numbered, tables.buckets, num_zones)
    )
    return VectorIndex(bucketed, num_vectors, dimension, num_zones, tables, settings)


def search(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Query a prebuilt index. See ``find_nearest_neighbours`` for the output."""
    valid_queries = _filter_valid_vectors(queries).filter(
        size("embedding") == index.length
    )
    deduplicated = valid_queries.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    bucketed_queries = materialize_as_parquet(
        with_bucket_assignments(deduplicated, index.tables.probe_sequences, index.zones)
    )

    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    find_nearest = partial(
        nearest_in_buckets,
        k=k,
        shard_rows=min(index.settings.shard_rows, index.count // parallelism + 1),
        block_queries=index.settings.block_queries,
    )
    approx_results = materialize_as_parquet(find_nearest(index.rows, bucketed_queries))

    complete_ids = approx_results.filter(col("rank") == k).select("query_id")
    fallback_queries = materialize_as_parquet(
        bucketed_queries.drop("visits").join(
            complete_ids.toDF("vec_id"), "vec_id", "anti"
        )
    )
    if fallback_queries.isEmpty():
        return approx_results
    exact_results = find_nearest(
        with_single_bucket(index.rows), with_single_bucket(fallback_queries)
    )
    return approx_results.join(complete_ids, "query_id", "semi").unionByName(
        exact_results
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("embedding", lambda component: component != 0)
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _zone_count(num_vectors: int, settings: SearchSettings) -> int:
    """Return the number of zones at which the average zone fills half a shard.

    Zoning replicates each vector once per table. If there are no more shards than tables, it is
    cheaper to use a single zone and send each query to all of its shards.
    """
    num_shards = math.ceil(num_vectors / settings.shard_rows)
    return 2 * num_shards * settings.tables if num_shards > settings.tables else 1
