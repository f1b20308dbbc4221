"""Test SimHash near-duplicate detection against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from lakeward.llm import byte_index, queries
from lakeward.llm.simhash import drop_near_duplicates
from lakeward.workspace import create_small_dataframe
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    random_text,
    tokenize_on_whitespace,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows, settings


def compute_simhash(text):
    words = tokenize_on_whitespace(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_components_match_brute_force(spark, corpus):
    fingerprints = {
        row["doc_id"]: compute_simhash(row["text"]) for row in read_table_rows(corpus)
    }
    component_ids = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert_rows_equal(queries.simhash_components(spark, corpus), expected)


@pytest.mark.parametrize(
    ("distance", "block_size"), [(1, 4096), (3, 4096), (3, 5), (6, 50)]
)
def test_index_preserves_connectivity_when_segments_are_tiled(
    spark, monkeypatch, distance, block_size
):
    monkeypatch.setattr(byte_index, "TALLY_STEP", 500)
    rng, values = Random(distance), set()
    for size in [2] * 200 + [150]:
        centre = rng.getrandbits(64)
        bit_flips = [
            rng.sample(range(64), distance + rng.randrange(2)) for _ in range(size - 1)
        ]
        values |= {
            centre,
            *(centre ^ sum(1 << bit for bit in bits) for bits in bit_flips),
        }
    fingerprints = {value - (value >> 63 << 64): value for value in values}

    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    edges = collect_rows(
        byte_index.find_spanning_edges(fingerprints_df, distance, block_size)
    )
    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert find_connected_components(fingerprints, edges) == expected


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = random_text(1, 3000)
    other_text = random_text(2, 50)
    rows = [
        (None, text),
        (9, text),
        (4, f"{text} more"),
        (4, f"{text} more"),
        (9, other_text),
    ]
    rows += [(None, "no id at all"), (7, None), (8, "")]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            "Exchange"
            not in get_physical_plan(deduplicated_df).partition("SortMergeJoin")[0]
        )
    actual = deduplicated_df.collect()
    assert_rows_equal(
        [row[:2] for row in actual],
        [rows[2], (9, other_text), (None, "no id at all"), (7, None)],
    )
    assert preserves_clashing_columns(actual)


def test_skewed_duplicates_are_partially_aggregated_before_shuffle(spark):
    docs_df = spark.range(3000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "string(if(id % 3 = 0, 0, id)) AS text",
        "id AS row",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    plan = get_physical_plan(deduplicated_df)
    assert (
        "Window" not in plan and "partial_min_by" in plan.partition("Exchange hash")[2]
    )
    assert_rows_equal(
        deduplicated_df,
        [(None, "0", 0), *[(n, str(n), n) for n in range(3000) if n % 3]],
    )
