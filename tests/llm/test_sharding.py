"""Test that Hilbert shards are balanced, complete and clustered in every dimension."""

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from lakeward.llm import queries
from lakeward.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_ranges,
    write_shards,
)
from lakeward.workspace import create_small_dataframe
from tests.llm.corpus import (
    preserves_clashing_columns,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_rows


def assert_balanced_contiguous_shards(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.slot for row in sorted_rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_assigns_each_document_to_one_shard_slot(spark, corpus):
    rows = queries.hilbert_shards(spark, corpus).collect()
    assert_balanced_contiguous_shards(rows, 16)
    texts = {
        row["doc_id"]: (row["text"] or "").encode() for row in read_table_rows(corpus)
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)


def test_written_shards_support_pruning_on_both_dimensions(spark, tmp_path):
    grid_df = spark.range(1024).selectExpr(
        "id doc_id", "exp(id % 32) x", "chr(65 + id div 32) y"
    )
    write_shards(assign_shards(grid_df, ["x", "y"], 16), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(written_df.select(grid_df.columns), collect_rows(grid_df))
    ranges = shard_ranges(written_df, ["x", "y"]).collect()
    assert sum(row.x.low <= 1000 <= row.x.high for row in ranges) == 4
    assert sum(row.y.low <= "K" <= row.y.high for row in ranges) == 4


def test_skewed_cell_is_distributed_across_partitions_and_sharded_by_weight(spark):
    docs_df = spark.range(4000).selectExpr(
        "id AS doc_id", "'hot' AS source", "id % 100 + 1 AS size"
    )
    sharded_df = assign_shards(docs_df, ["source"], 5, weight=col("size"))
    weights, partition_counts = Counter(), Counter()
    for shard, size, partition_id in collect_rows(
        sharded_df, "shard", "size", spark_partition_id()
    ):
        weights[shard] += size
        partition_counts[partition_id] += 1
    assert all(abs(weights[shard] - weights.total() / 5) <= 100 for shard in range(5))
    assert max(partition_counts.values()) < 1000


def test_handles_duplicates_nulls_and_column_name_collisions(spark):
    duplicate_rows = [(1, "a", 7), (None, None, 7)] * 5
    docs_df = create_small_dataframe(
        spark, duplicate_rows, "doc_id long, lang string, slot int"
    )
    rows = assign_shards(with_clashing_columns(docs_df), ["lang", "value"], 4).collect()
    assert_balanced_contiguous_shards(rows, 4)
    assert len(rows) == 10 and preserves_clashing_columns(rows)
