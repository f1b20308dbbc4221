"""Test language identification on held-out documents and on mixtures with known proportions."""

import zlib

import pytest

from lakeward.llm import queries
from lakeward.llm.language import drop_unidentified, fit_languages, identify_languages
from lakeward.workspace import create_small_dataframe
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    random_text,
    read_table_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_rows

# Synthetic languages with different alphabets.
LETTERS = {"aa": "etaoinsh", "bb": "eaüzgkbw", "cc": "абвгдеиж"}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text(n, 500, alphabet))
        for lang, alphabet in LETTERS.items()
        for n in range(5)
    ]
    rows += [(None, "xxx"), ("dd", None), ("dd", "123"), ("und", "yyy")]
    return fit_languages(
        create_small_dataframe(spark, rows, "lang string, text string")
    )


def test_only_texts_without_letters_are_undetermined(spark, corpus):
    texts = {row["doc_id"]: row["text"] or "" for row in read_table_rows(corpus)}
    predictions = queries.language_mixtures(spark, corpus).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(texts)
    for row in predictions:
        assert row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        assert (row.lang_pred != "und") == any(map(str.isalpha, texts[row.doc_id]))


def test_held_out_accuracy(spark, sample_corpus):
    labels = {row["doc_id"]: row["lang"] for row in read_table_rows(sample_corpus)}
    predictions = (
        queries.language_mixtures(spark, sample_corpus).filter("held_out").collect()
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in predictions)
        >= 0.98 * len(predictions)
        > 100
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, random_text(n, 20), "leak" if is_held_out(n) else "aa", None, 0)
        for n in range(30)
    ]
    predictions_df = queries.language_mixtures(
        spark, str(write_corpus(tmp_path, {"documents": rows}))
    )
    assert set(collect_rows(predictions_df, "lang_pred")) == {("aa",)}


def test_recovers_language_proportions_and_ignores_loanwords(spark, model):
    def make_text(**word_counts):
        return " ".join(
            random_text("new", count, LETTERS[lang])
            for lang, count in word_counts.items()
        )

    rows = [(1, make_text(aa=200, bb=500, cc=300)), (2, f"{make_text(aa=500)} ez")]
    mixed_doc, loanword_doc = identify_languages(
        documents(spark, rows), model
    ).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert [component.lang for component in mixed_doc.languages] == ["bb", "cc", "aa"]
    assert [component.share for component in mixed_doc.languages] == pytest.approx(
        [0.5, 0.3, 0.2], abs=0.03
    )
    assert (mixed_doc.lang_pred, mixed_doc.score) == tuple(mixed_doc.languages[0])
    assert [component.lang for component in loanword_doc.languages] == ["aa"]


def test_drops_texts_with_unidentified_language(spark, model):
    valid_rows = [(None, random_text(9, 8, LETTERS["bb"]).upper())] * 2
    docs = documents(
        spark, [*valid_rows, (1, "漢字だけの文章"), (2, "1 2 3"), (3, None), (4, "")]
    )
    actual = drop_unidentified(with_clashing_columns(docs), model).collect()
    assert [row[:2] for row in actual] == valid_rows and preserves_clashing_columns(
        actual
    )

    empty_model = fit_languages(
        create_small_dataframe(spark, [], "lang string, text string")
    )
    assert drop_unidentified(docs, empty_model).count() == 3
    assert set(collect_rows(identify_languages(docs, empty_model), "lang_pred")) == {
        ("und",)
    }
