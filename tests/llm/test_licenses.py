"""Test diagonal-voting license detection against a brute-force search and on edited notices."""

from lakeward.llm import queries
from lakeward.llm.license_templates import NOTICES, Template
from lakeward.llm.licenses import find_licenses
from tests.llm.corpus import (
    documents,
    tokenize_words,
    random_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_rows

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def test_license_mentions_match_brute_force_search(spark, corpus):
    expected = []
    for row in read_table_rows(corpus):
        words = tokenize_words(row["text"])
        label_by_offset = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
        }
        offset_bounds = min(label_by_offset, default=None), max(
            label_by_offset, default=None
        )
        labels = ",".join(sorted(set(label_by_offset.values())))
        expected.append(
            (row["doc_id"], len(words), len(label_by_offset), *offset_bounds, labels)
        )
    actual = queries.license_mentions(spark, corpus).collect()
    assert_rows_equal([row[:6] for row in actual], expected)
    for row in actual:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (0.8 <= row.score <= 1) if row.labels else row.score == 0


def test_detects_edited_but_not_reordered_notices(spark):
    words = tokenize_words(NOTICES[0].text)
    n_words = len(words)
    variants = [
        words,
        [
            *words[:10],
            "kindly",
            "indeed",
            *words[10:25],
            *words[26:40],
            "changed",
            *words[41:],
        ],
        words + words,
        words[: n_words // 2],
        [
            word
            for i in range(0, n_words, 8)
            for word in words[i + 4 : i + 8] + words[i : i + 4]
        ],
    ]
    rows = [
        (n, f"{random_text(1, 30)} {' '.join(v)} {random_text(2, 30)}")
        for n, v in enumerate(variants)
    ]
    docs = documents(spark, [*rows, (5, " ".join(words[3:]))])
    spans_df = find_licenses(docs).selectExpr("doc_id", "inline(spans)")
    assert_rows_equal(
        spans_df.select("doc_id", "label", "first_word", "end_word", "similarity"),
        [
            (0, "mit", 30, 30 + n_words, 1.0),
            (1, "mit", 30, 31 + n_words, 1 - 4 / n_words),
            (2, "mit", 30, 30 + n_words, 1.0),
            (2, "mit", 30 + n_words, 30 + 2 * n_words, 1.0),
            (5, "mit", 0, n_words - 3, 1 - 3 / n_words),
        ],
    )


def test_scans_rows_independently_and_allows_overlapping_mentions(spark):
    docs = with_clashing_columns(
        documents(spark, [(None, "do do do")] * 2 + [(None, None)])
    )
    result_df = find_licenses(docs, [Template("twice", "made-up", "Do, do")])
    assert_rows_equal(
        collect_rows(result_df, "n_words", "spans.first_word"),
        [(3, [0, 1]), (3, [0, 1]), (0, [])],
    )
