"""Test bitmap-based line deduplication against an in-memory reference implementation."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from lakeward.llm import line_dedup, queries
from lakeward.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    ascii_lower,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import LARGE_CLUSTER_CONFIG, assert_rows_equal, settings


def remove_shared_lines(rows, min_length=40, min_documents=5):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= min_length:
                doc_ids_by_line[normalize(line)].add(doc_id)
    max_doc_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_line_dedup_matches_reference_implementation(spark, corpus):
    deduped_rows = remove_shared_lines(
        [(row["doc_id"], row["text"]) for row in read_table_rows(corpus)]
    )
    expected = [
        (*fields, sha256(text.encode()).hexdigest()) for *fields, text in deduped_rows
    ]
    assert_rows_equal(queries.shared_line_removal(spark, corpus), expected)


@pytest.mark.parametrize(("ranges", "batch_rows"), [("40", "10000"), ("3", "4")])
def test_deduplicates_lines_across_partitions_and_batches(spark, ranges, batch_rows):
    rng = Random(6)
    rows = [
        (n, "\n".join(["hot", *map(str, rng.choices(range(40), k=3))]))
        for n in range(70)
    ]
    docs = documents(spark, rows + rows[:9])
    spark_conf = {
        "spark.sql.shuffle.partitions": ranges,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with settings(spark, spark_conf):
        bitmaps = build_keep_bitmaps(docs, min_length=1)
    deduped_df = apply_bitmaps(docs, bitmaps).select(
        "doc_id", "n_lines", "n_dropped", "text"
    )
    assert_rows_equal(deduped_df, remove_shared_lines(rows + rows[:9], min_length=1))


def test_bitmaps_are_compact_and_handle_null_or_duplicate_ids(spark):
    rows = [
        (None, "menu\n" * 50_000 + "end"),
        (1, "menu"),
        (1, "a\nmenu"),
        (2, "menu"),
        (3, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    bitmaps = build_keep_bitmaps(docs, min_length=4, min_documents=3)
    assert max(len(row.bitmap) for row in bitmaps.collect()) < 50
    deduped_rows = apply_bitmaps(docs, bitmaps).collect()
    assert_rows_equal(
        [row[:2] for row in deduped_rows], [(None, "end"), (1, ""), (1, "a"), *rows[3:]]
    )
    assert preserves_clashing_columns(deduped_rows)


def test_heavily_duplicated_row_is_distributed_across_tasks(spark, monkeypatch):
    original_stream_range = line_dedup._stream_range

    def stream_with_size_check(batches, min_documents):
        batches = list(batches)
        assert sum(map(len, batches)) < 900
        return original_stream_range(batches, min_documents)

    monkeypatch.setattr(line_dedup, "_stream_range", stream_with_size_check)
    docs = spark.range(9000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id",
        "if(id % 3 = 0 OR id < 8, 'menu', string(id)) AS text",
    )
    with settings(spark, LARGE_CLUSTER_CONFIG):
        bitmaps = build_keep_bitmaps(docs, min_length=1)
    assert_rows_equal(
        bitmaps.select("document.doc_id", "n_dropped"),
        [(n, 1) for n in (0, 1, 2, 4, 5)],
    )
