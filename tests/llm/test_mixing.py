"""Test source mixing targets against a reference implementation, and samples against their targets."""

from collections import Counter, defaultdict
from itertools import cycle
from statistics import mean

import pytest
from pyspark.sql.functions import col

from lakeward.llm import queries
from lakeward.llm.mixing import allocate_copies, mix
from lakeward.workspace import create_small_dataframe
from tests.llm.corpus import (
    preserves_clashing_columns,
    tokenize_on_whitespace,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

WEIGHT_SCHEMA = "source string, weight int"


def compute_expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_sampled_size_is_close_to_target_for_each_source(spark, corpus):
    docs = {
        d["doc_id"]: (d["source"], len(tokenize_on_whitespace(d["text"])))
        for d in read_table_rows(corpus)
    }
    sizes_by_source = defaultdict(list)
    sampled_sizes = Counter()
    for source, size in docs.values():
        sizes_by_source[source].append(size)
    targets = compute_expected_targets(
        {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    )

    rows = queries.source_mix(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        source, size = docs[row.doc_id]
        assert (row.size, row.source_size) == (size, sum(sizes_by_source[source]))
        assert row.target == pytest.approx(targets[source])
        assert row.taken == row.copies * size <= 3 * size
        assert not size or abs(row.copies - row.target / row.source_size) < 1
        sampled_sizes[source] += row.taken
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= 0.6 * max(sizes_by_source[source])


def test_sample_has_fixed_size_and_unequal_probabilities(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "'a' AS source", "10 AS size")
    weights = create_small_dataframe(spark, [("a", 1)], WEIGHT_SCHEMA)

    def allocate(df):
        return allocate_copies(df, weights, share=1.5, preference=col("doc_id") % 2)

    allocated_df = allocate(docs)
    rows = allocated_df.collect()
    assert Counter(row.copies for row in rows) == {1: 3000, 2: 3000}
    assert mean(row.copies for row in rows if row.doc_id % 2) == pytest.approx(
        1.625, abs=0.025
    )
    assert "Python" not in get_physical_plan(allocated_df)
    assert_rows_equal(allocate(docs.repartition(5)), rows)


def test_upsamples_rows_unchanged_up_to_cap(spark):
    rows = [
        (None, None, 5),
        (None, None, 5),
        (1, None, None),
        (2, "big", 970),
        (3, "other", 0),
    ]
    docs = with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id long, source string, copies int")
    )
    mixed_df = mix(
        docs,
        create_small_dataframe(spark, [(None, 1), ("big", 1)], WEIGHT_SCHEMA),
        col("copies"),
    )
    actual = mixed_df.collect()
    assert_rows_equal([row[:3] for row in actual], [rows[0]] * 6 + [rows[3]])
    assert mixed_df.columns == docs.columns and preserves_clashing_columns(actual)
