"""Test the automaton's benchmark matches against a brute-force n-gram lookup."""

from collections import defaultdict
from hashlib import sha256

from lakeward.llm import queries
from lakeward.llm.decontamination import drop_contaminated, find_overlaps
from lakeward.workspace import create_small_dataframe
from tests.llm.corpus import (
    QUESTION,
    documents,
    preserves_clashing_columns,
    tokenize_words,
    random_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows


def test_contamination_matches_brute_force_ngram_lookup(spark, corpus):
    item_ids_by_ngram = defaultdict(set)
    for item in read_table_rows(corpus, "benchmark"):
        words = tuple(tokenize_words(item["text"]))
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[words[start : start + 13]].add(str(item["item_id"]))

    expected = []
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for row in read_table_rows(corpus):
        words = tuple(tokenize_words(row["text"]))
        matched_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        digest = sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        expected.append(
            (
                row["doc_id"],
                len(words),
                len(matched_positions),
                len(item_ids),
                digest,
                is_contaminated,
            )
        )
    assert_rows_equal(queries.benchmark_contamination(spark, corpus), expected)


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 É… said: WHAT is\n\nthe capital, of Perú? No idea. (Lima!) Limassol"
    items = [("q1", "What is the capital of Perú", "Lima"), (None, "no idea", None)]
    benchmark = create_small_dataframe(
        spark, items, "item_id string, question string, answer string"
    )
    docs = documents(spark, [(1, text), (2, "Lima or Lima")])
    first, second = find_overlaps(
        docs, benchmark, text_columns=["question", "answer"]
    ).collect()
    assert [text[span.start : span.end] for span in first.spans] == [
        "WHAT is\n\nthe capital, of Perú? No idea. (Lima"
    ]
    assert first.item_ids == ["q1"]
    assert_rows_equal(second.spans, [(0, 1, 0, 4), (2, 3, 8, 12)], ordered=True)


def test_chunked_benchmark_scan_matches_single_scan(spark, odd_corpus):
    tables = [
        queries.read_corpus_table(spark, odd_corpus, name)
        for name in ("documents", "benchmark")
    ]
    chunked_df = find_overlaps(*tables, max_benchmark_bytes=150).drop("text")
    assert_rows_equal(chunked_df, collect_rows(find_overlaps(*tables).drop("text")))


def test_drops_documents_at_five_percent_overlap_in_single_scan(spark):
    rows = [
        (None, f"{QUESTION} {random_text(1, 570)}"),
        *[(1, f"{QUESTION} {random_text(1, 571)}")] * 2,
    ]
    benchmark = create_small_dataframe(
        spark, [(1, QUESTION)], "item_id long, text string"
    )
    clean_df = drop_contaminated(
        with_clashing_columns(documents(spark, rows)), benchmark
    )
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)
    actual = clean_df.collect()
    assert [row[:2] for row in actual] == rows[1:] and preserves_clashing_columns(
        actual
    )
