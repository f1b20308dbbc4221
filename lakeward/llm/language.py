"""Identifies one or more languages in a document, and their proportions.

Each language is modelled as a distribution over character n-grams, and each document as a mixture
of languages. Expectation-maximisation estimates the proportions. A language is included only if it
raises the likelihood by more than a penalty, so a few loan words don't make a text bilingual.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakeward.llm.frames import batch_udf, with_struct_fields
from lakeward.llm.words import text_or_empty

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang string, share double>>"
)

NGRAM_LENGTHS = (2, 3)
# N-grams hash into 2**BUCKET_BITS buckets, so a language takes 512 KiB regardless of corpus size.
BUCKET_BITS = 17
MAX_LANGUAGES = 512
# Interpolation weight of the pooled distribution in each language's distribution.
SMOOTHING = 0.01
# Expectation-maximisation has converged when no proportion changes by more than this.
TOLERANCE = 1e-3
MAX_ITERATIONS = 100

_GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_SEPARATOR = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages`` and their n-gram bucket probabilities; 0 for buckets unseen in training."""

    languages: tuple[str, ...]
    likelihoods: np.ndarray


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of ``text`` per ``lang``, pre-aggregated in each task.

    Rows whose language is null or ``und``, or whose text has no letters, are ignored. Duplicate
    rows are counted each time. If no usable rows remain, the model has no languages.
    """
    examples = labelled.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter(col("lang") != UNDETERMINED)
    if examples.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    broadcast_letters = labelled.sparkSession.sparkContext.broadcast(
        _build_letter_table()
    )
    ngram_counts = (
        examples.mapInArrow(
            lambda batches: _count_ngrams(batches, broadcast_letters.value),
            "lang string, gram long, n long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = pc.unique(ngram_counts["lang"]).sort()
    count_matrix = np.zeros((2**BUCKET_BITS, len(languages)))
    count_matrix[ngram_counts["gram"], pc.index_in(ngram_counts["lang"], languages)] = (
        ngram_counts["n"]
    )

    frequencies = count_matrix / count_matrix.sum(axis=0)
    pooled = frequencies.sum(axis=1, keepdims=True) / max(len(languages), 1)
    smoothed = (1 - SMOOTHING) * frequencies + SMOOTHING * pooled
    return LanguageModel(tuple(languages.to_pylist()), smoothed.astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, penalty: float = 4.0
) -> DataFrame:
    """Add ``languages`` by descending share, and the top one as ``lang_pred`` and ``score``.

    Each additional language must raise the log-likelihood by ``penalty`` times the logarithm of the
    number of n-grams. Out-of-vocabulary n-grams count towards no language, so text in an unknown
    script scores near 0. Ties go to the language that sorts first.

    A text that is null or has no letters is ``und`` with score 0, as is every text if the model has
    no languages. Each row is scored independently on its full text, regardless of id and length.
    Other columns are preserved unless an output column has the same name. Empty input gives empty
    output.
    """
    return with_struct_fields(docs, _prediction_column(docs, model, penalty))


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.25,
    penalty: float = 4.0,
) -> DataFrame:
    """Keep only the rows whose top language has a share above ``min_score``, unchanged.

    Texts without letters are always dropped. If the model has no languages, all others are kept.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    return docs.filter(_prediction_column(docs, model, penalty)["score"] > min_score)


def _prediction_column(docs: DataFrame, model: LanguageModel, penalty: float) -> Column:
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (_build_letter_table(), model.likelihoods)
    )
    languages = model.languages

    def predict(text: str) -> tuple:
        letter_table, likelihoods = broadcast_tables.value
        ngrams = _hash_ngrams(text, letter_table)
        if not (len(ngrams) and languages):
            return UNDETERMINED, 0.0, []
        buckets, counts = np.unique(ngrams, return_counts=True)
        in_vocabulary = likelihoods[buckets, 0] > 0
        if not in_vocabulary.any():
            return languages[0], 0.0, []
        ngram_likelihoods = likelihoods[buckets[in_vocabulary]].astype(float)
        counts = counts[in_vocabulary]
        lang_indices, proportions = _select_languages(
            ngram_likelihoods, counts, penalty
        )
        shares = np.minimum(proportions * (counts.sum() / len(ngrams)), 1.0)
        predictions = [
            (languages[lang_indices[i]], shares[i])
            for i in np.argsort(-shares, kind="stable")
        ]
        return *predictions[0], predictions

    return batch_udf(predict, PREDICTION_SCHEMA)(text_or_empty())


def _select_languages(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the language indices with the best penalised likelihood, and their proportions.

    Languages are ranked by their proportion in the full mixture. The top k are refitted for
    increasing k, until even the full mixture's likelihood couldn't offset the penalty for one more.
    """
    language_penalty = penalty * math.log(counts.sum() + 1)
    proportions, upper_bound = _fit_mixture(likelihoods, counts)
    ranking = np.argsort(-proportions, kind="stable")

    best_mixture, best_score = None, -math.inf
    for k in range(1, len(ranking) + 1):
        if upper_bound - language_penalty * k <= best_score:
            break
        proportions, log_likelihood = _fit_mixture(likelihoods[:, ranking[:k]], counts)
        if log_likelihood - language_penalty * k > best_score:
            best_mixture = (ranking[:k], proportions)
            best_score = log_likelihood - language_penalty * k
    return best_mixture


def _fit_mixture(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run expectation-maximisation and return each column's proportion and the log-likelihood."""
    frequencies = counts / counts.sum()
    proportions = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(MAX_ITERATIONS):
        previous = proportions
        proportions = previous * (
            (frequencies / (likelihoods @ previous)) @ likelihoods
        )
        if abs(proportions - previous).max() < TOLERANCE:
            break
    return proportions, float(counts @ np.log(likelihoods @ proportions))


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lower-cases letters and maps the rest to a separator."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else _WORD_SEPARATOR for c in characters),
        np.uint32,
    )


def _hash_ngrams(text: str, letter_table: np.ndarray) -> np.ndarray:
    """Hash all letter n-grams in ``text`` into buckets, with a single separator around each word."""
    symbols = letter_table.take(np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"))
    is_letter = symbols != _WORD_SEPARATOR
    symbols = symbols[np.concatenate(([True], is_letter[1:] | is_letter[:-1]))]

    buckets = []
    hashes = symbols * _GOLDEN_RATIO_MULTIPLIER
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        if length in NGRAM_LENGTHS:
            buckets.append(hashes >> (32 - BUCKET_BITS))
        hashes = (hashes[:-1] + symbols[length:]) * _GOLDEN_RATIO_MULTIPLIER
    return np.concatenate(buckets)


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], letter_table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(2**BUCKET_BITS, np.int64))
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            np.add.at(
                counts_by_lang[lang.as_py()],
                _hash_ngrams(text.as_py(), letter_table),
                1,
            )
    for lang, counts in counts_by_lang.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "gram": buckets,
                "n": counts[buckets],
            }
        )
