"""Test approximate nearest neighbour search against a brute-force search."""

import math
from collections import defaultdict
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from lakeward.llm import bucket_search, queries
from lakeward.llm.neighbours import (
    SearchSettings,
    build_index,
    find_nearest_neighbours,
    search,
)
from lakeward.llm.stable_hashing import HashTables
from lakeward.workspace import create_small_dataframe
from tests.llm.corpus import read_table_rows, with_clashing_columns
from tests.support import assert_rows_equal, collect_rows

VECTOR_SCHEMA = "vec_id int, embedding array<double>"


def assert_recall(spark, corpus_dir):
    vectors = {
        row["vec_id"]: vector
        for row in read_table_rows(corpus_dir, "embeddings")
        if any(vector := row["embedding"] or [])
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    neighbours_by_query = defaultdict(list)
    for row in sorted(queries.nearest_embeddings(spark, corpus_dir).collect()):
        distance = math.dist(vectors[row.query_id], vectors[row.vec_id])
        assert row.score == pytest.approx(distance, rel=1e-12)
        neighbours_by_query[row.query_id].append((row.score, row.vec_id))
        assert row.rank == len(neighbours_by_query[row.query_id])
    assert set(neighbours_by_query) == {n for n in vectors if n % 100 == 0}

    hits = []
    for query_id, neighbours in neighbours_by_query.items():
        exact = sorted(
            (math.dist(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        assert neighbours == sorted(neighbours) and len(neighbours) == len(exact[:10])
        hits += [n in {vec_id for _, vec_id in neighbours} for _, n in exact[:10]]
    assert sum(hits) >= 0.9 * len(hits)


def make_clustered_vectors(n_clusters, cluster_size):
    rng = np.random.default_rng(1)
    centres = np.repeat(rng.normal(size=(n_clusters, 16)), cluster_size, axis=0)
    return rng.permutation(centres + rng.normal(scale=0.1, size=centres.shape))


def test_recall_and_exact_scores(spark, corpus):
    assert_recall(spark, corpus)


def test_recall_on_larger_dataset(spark, data_dir):
    assert_recall(spark, str(data_dir / "sf0.1"))


def test_probes_are_lowest_cost_perturbations_in_order():
    tables = HashTables.draw(length=4, tables=1, functions=5, probes=20, seed=2)
    query = np.array([[0.3, -1.2, 0.7, 2.0]])
    bucket_offsets = (query[0] @ tables.directions[:, 0] + tables.shifts[0]) % 1

    def compute_cost(perturbation):
        return sum(
            {0: 0, -1: x, 1: 1 - x}[step] ** 2
            for step, x in zip(perturbation, bucket_offsets)
        )

    best_perturbations = np.array(
        sorted(product([-1, 0, 1], repeat=5), key=compute_cost)[:20]
    )
    expected = tables.buckets(query)[0] + best_perturbations @ tables.multipliers[0]
    assert (tables.probe_sequences(query)[0, 0] == expected).all()


def test_clustered_vectors_need_few_candidates():
    vectors = make_clustered_vectors(100, 20)
    tables = HashTables.draw(16, 24, 12, 64, seed=0).calibrated(
        vectors, k=10, recall=0.98
    )
    is_candidate = np.isin(
        tables.buckets(vectors), tables.probe_sequences(vectors[-1:])
    ).any(axis=1)
    assert 10 < is_candidate.sum() < 100


def test_result_is_independent_of_shard_and_block_size(spark):
    rows = [
        *enumerate(make_clustered_vectors(20, 10).tolist()),
        (None, [1.0] * 16),
        (900, [1.0]),
    ]
    df = create_small_dataframe(spark, rows + rows[:2], VECTOR_SCHEMA)
    vectors = with_clashing_columns(df)
    settings = SearchSettings(tables=8, probes=8)
    expected = collect_rows(find_nearest_neighbours(vectors, vectors, 3, settings))
    assert len(expected) == 600
    sharded_settings = replace(settings, shard_rows=15, block_queries=70)
    assert_rows_equal(
        find_nearest_neighbours(vectors, vectors, 3, sharded_settings), expected
    )


def test_large_index_assigns_each_vector_to_one_zone_per_table(spark):
    df = create_small_dataframe(
        spark, enumerate(make_clustered_vectors(50, 20).tolist()), VECTOR_SCHEMA
    )
    index = build_index(df, 3, SearchSettings(tables=4, probes=8, shard_rows=50))
    assert index.zones > 100
    assert index.rows.agg(count("*"), F.max(size("visits"))).first() == (1000, 4)

    large_k_neighbours = search(index, df.filter("vec_id = 7"), 500).collect()
    vectors = make_clustered_vectors(50, 20)
    expected_ids = np.argsort(np.linalg.norm(vectors - vectors[7], axis=1))[1:501]
    assert [row.vec_id for row in sorted(large_k_neighbours)] == expected_ids.tolist()


def test_skewed_bucket_is_split_into_bounded_shards(spark, monkeypatch):
    original_rerank = bucket_search._best_in_shard

    def rerank_with_size_check(shard, block, k):
        assert len(shard) <= 2 * 40
        return original_rerank(shard, block, k)

    monkeypatch.setattr(bucket_search, "_best_in_shard", rerank_with_size_check)
    df = create_small_dataframe(
        spark,
        enumerate([[1.0] * 16] * 200 + make_clustered_vectors(20, 20).tolist()),
        VECTOR_SCHEMA,
    )
    settings = SearchSettings(tables=4, probes=8, shard_rows=40)
    neighbours_df = find_nearest_neighbours(df, df.filter("vec_id = 1"), 3, settings)
    assert_rows_equal(neighbours_df, [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 3, 0.0)])
