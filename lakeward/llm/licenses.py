"""Finds license names and notices in documents by diagonal voting.

Every word n-gram of a document is hashed and joined to the n-grams of the templates. A match at
word i of the document and word j of a template votes for the diagonal i - j, the offset where that
template would start. An insertion or deletion shifts later votes to a neighbouring diagonal, so
nearby diagonals are merged. Candidates with enough votes are then aligned with the template.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    get,
    greatest,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    xxhash64,
)

from lakeward.llm.frames import batch_udf, with_struct_fields
from lakeward.llm.license_templates import STANDARD_TEMPLATES, Template
from lakeward.llm.words import normalised_words, split_normalised, text_or_empty
from lakeward.operators.relational import aggregate, union_by_name
from lakeward.workspace import materialize_as_parquet, create_small_dataframe

# Limits the total size of the templates, because they are broadcast.
MAX_TEMPLATE_WORDS = 500_000


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    *,
    gram_words: int = 4,
    words_per_edit: int = 5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and ``spans`` that match a template, in text order.

    A span has ``first_word`` (zero-based), ``end_word`` (exclusive), ``template``, ``label`` and
    ``similarity``. Case and ASCII punctuation are ignored. One substitution, insertion or deletion
    is allowed per ``words_per_edit`` template words, provided an n-gram of ``gram_words`` words is
    guaranteed to stay intact. Short names therefore match only exactly, and every occurrence of
    them is reported.

    A null or empty text has no words. Each row is scanned independently and in full, regardless of
    id and length, so duplicate rows give duplicate results. Other columns are ignored. Empty input
    gives empty output. The text is read once, and only the context around votes is shuffled.
    """
    patterns, ngram_lengths = _compile_templates(
        docs.sparkSession, templates, gram_words, words_per_edit
    )
    votes = materialize_as_parquet(_cast_votes(docs, patterns, ngram_lengths))
    candidates = _merge_diagonals(votes.filter("template IS NOT NULL"))
    spans = _verify_candidates(
        candidates.join(broadcast(patterns), "template").filter("votes >= min_votes")
    )

    documents = (
        votes.filter("opens_document").select("row", "doc_id", "n_words").distinct()
    )
    return documents.join(spans, "row", "left").select(
        "doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )


def _compile_templates(
    spark: SparkSession,
    templates: Sequence[Template],
    gram_words: int,
    words_per_edit: int,
) -> tuple[DataFrame, list[int]]:
    """Return the tokenised templates with their match thresholds, and the n-gram lengths in use.

    An edit affects at most k n-grams of length k, which gives the minimum votes for a match.
    """
    tokenised = [
        [word.decode() for word in split_normalised(template.text)]
        for template in templates
    ]
    if not (
        tokenised and all(tokenised) and sum(map(len, tokenised)) <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Each template needs a word, and all may have {MAX_TEMPLATE_WORDS}"
        )
    min_length = min(map(len, tokenised))
    rows = []
    ngram_lengths = set()
    for template, words in zip(templates, tokenised):
        k = gram_words if len(words) >= gram_words else min_length
        num_ngrams = len(words) - k + 1
        max_edits = min(len(words) // words_per_edit, (num_ngrams - 1) // k)
        rows.append(
            (
                template.name,
                template.label,
                words,
                k,
                max_edits,
                num_ngrams - k * max_edits,
            )
        )
        ngram_lengths.add(k)
    schema = "template string, label string, words array<string>, k int, edits int, min_votes int"
    return create_small_dataframe(spark, rows, schema), sorted(ngram_lengths)


def _ngram_hash(k: int) -> Column:
    """Hash the ``k`` elements of ``words`` starting at ``position``."""
    return xxhash64(
        lit(k), *[get("words", col("position") + offset) for offset in range(k)]
    )


def _cast_votes(
    docs: DataFrame, patterns: DataFrame, ngram_lengths: Sequence[int]
) -> DataFrame:
    """Return a row per vote with its diagonal's context, plus rows marking each document's start."""
    template_words = patterns.select("*", posexplode("words").alias("position", "word"))
    index = union_by_name(
        *[
            template_words.filter(col("k") == k).withColumn("hash", _ngram_hash(k))
            for k in ngram_lengths
        ]
    ).filter("position + k <= size(words)")
    index = index.selectExpr(
        "hash", "template", "position AS offset", "size(words) AS n", "edits"
    )

    tokenised = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        normalised_words(text_or_empty()).alias("words"),
    )
    ngrams = tokenised.select(
        "*", posexplode_outer("words").alias("position", "word")
    ).withColumn("hash", explode(array(*map(_ngram_hash, ngram_lengths))))
    is_document_start = coalesce("position", lit(0)) == 0
    diagonal = col("position") - col("offset")
    max_edits = col("edits")
    context_start = greatest(diagonal - max_edits, lit(0))
    context_text = array_join(
        F.slice("words", context_start + 1, col("n") + 2 * max_edits), " "
    )
    return (
        ngrams.join(broadcast(index), "hash", "left")
        .filter(is_document_start | col("template").isNotNull())
        .select(
            "row",
            "doc_id",
            size("words").cast("long").alias("n_words"),
            is_document_start.alias("opens_document"),
            "template",
            max_edits.alias("drift"),
            diagonal.alias("diagonal"),
            struct(context_start.alias("first"), context_text.alias("text")).alias(
                "context"
            ),
        )
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Count votes per diagonal, then sum them over neighbouring diagonals within the edit limit."""
    diagonals = votes.groupBy("row", "template", "drift", "diagonal", "context").count()
    diagonal_window = Window.partitionBy("row", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col("drift")
    banded = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", count_if("apart").over(diagonal_window)
    )
    return aggregate(
        banded,
        ["row", "template", "band"],
        votes=F.sum("count"),
        context=max_by("context", struct("count", -col("diagonal"))),
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the ``spans`` within their template's edit limit, grouped by document ``row``."""
    align_udf = batch_udf(_align, "distance int, start long, end long")
    aligned = with_struct_fields(candidates, align_udf("words", "context.text"))
    span = struct(
        (col("context.first") + col("start")).alias("first_word"),
        (col("context.first") + col("end")).alias("end_word"),
        "template",
        "label",
        (1 - col("distance") / size("words")).alias("similarity"),
    )
    matches = aligned.filter("distance <= edits")
    return aggregate(matches, ["row"], spans=sort_array(collect_set(span)))


def _align(template: Sequence[str], context: str) -> tuple[int, int, int]:
    """Return the word edit distance, start and end of the ``context`` span closest to ``template``.

    Each dynamic programming cell stores its distance times ``edit_cost`` plus its span's start.
    """
    words = np.array(context.split(" "), object)
    edit_cost = len(words) + 1
    costs = np.arange(edit_cost)
    insertion_costs = costs * edit_cost
    for word in template:
        substitution_costs = costs[:-1] + edit_cost * (words != word)
        costs = costs + edit_cost
        costs[1:] = np.minimum(costs[1:], substitution_costs)
        costs = np.minimum.accumulate(costs - insertion_costs) + insertion_costs
    end = len(words) - int(costs[::-1].argmin())
    return *divmod(int(costs[end]), edit_cost), end
