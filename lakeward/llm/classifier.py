"""A small document classifier: logistic regression on text statistics and learned keywords."""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    col,
    count,
    explode,
    log,
    log1p,
    struct,
    when,
    zeroifnull,
)

from lakeward.llm.frames import batch_udf, bounded_sample
from lakeward.llm.words import normalised_words, split_normalised, text_or_empty
from lakeward.workspace import materialize_as_parquet

# The fraction of a text in each of these character classes is a feature.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
)
# Minimum log-likelihood ratio between a keyword and a label; 1 word in 100,000 reaches it by chance.
MIN_G_STATISTIC = 19.5
# Per label, this many of a text's most positive keywords are features, and as many negative ones.
NUM_TOP_KEYWORDS = 3
RIDGE_PENALTY = 0.5
NEWTON_STEPS = 25

_CHARACTER_CLASS_MASKS = np.array(
    [
        [chr(code) in char_class for code in range(256)]
        for char_class in CHARACTER_CLASSES
    ],
    float,
)

KeywordWeights = Mapping[bytes, float]
"""Maps each keyword to the change in one label's log-odds when the word is present."""


@dataclass(frozen=True)
class Classifier:
    """A fitted model with keywords, a row of ``weights`` and a training base rate per label."""

    labels: tuple[str, ...]
    cues: tuple[KeywordWeights, ...]
    weights: np.ndarray
    base_rates: tuple[float, ...]

    def log_odds(self, text: Column) -> Column:
        """Return a struct with the log-odds of each label for a non-null ``text``."""
        schema = ", ".join(f"`{label}` double" for label in self.labels)
        predict = batch_udf(
            lambda value: tuple(self.weights @ _extract_features(value, self.cues)),
            schema,
        )
        return predict(text)


def fit_classifier(
    docs: DataFrame,
    labelled: DataFrame,
    labels: Sequence[str],
    *,
    max_training_rows: int = 20_000,
    max_cues: int = 2000,
) -> Classifier:
    """Fit a classifier to the 0/1 columns ``labels`` of ``labelled``, joined on ``doc_id``.

    At most ``max_training_rows`` labelled documents are sampled by a hash of their id, and the
    model keeps at most ``max_cues`` keywords. Null labels and ids are ignored. A label without
    training examples gets log-odds of 0 for every text.
    """
    label_array = array(*[col(label).cast("double") for label in labels]).alias(
        "answers"
    )
    sampled_labels = bounded_sample(
        labelled.select("doc_id", label_array), "doc_id", max_training_rows
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    examples = materialize_as_parquet(texts.join(broadcast(sampled_labels), "doc_id"))

    label_columns = [col("answers")[i] for i in range(len(labels))]
    base_rates = examples.agg(
        *[(zeroifnull(F.sum(c)) + 1) / (count(c) + 2) for c in label_columns]
    ).first()
    keywords = _select_keywords(examples, base_rates, max_cues)
    features_udf = batch_udf(partial(_extract_features, cues=keywords), "array<double>")
    feature_rows = materialize_as_parquet(
        examples.select("doc_id", "answers", features_udf("text").alias("row"))
    )
    # Sample again, because duplicate ids can fan the join out beyond the row limit.
    sample = bounded_sample(feature_rows, "doc_id", max_training_rows).toArrow()

    def to_matrix(column: str, width: int) -> np.ndarray:
        values = sample[column].combine_chunks().flatten()
        return values.to_numpy(zero_copy_only=False).reshape(len(sample), width)

    features = to_matrix("row", len(_extract_features("", keywords)))
    weights = [
        _fit_logistic_regression(
            features[~np.isnan(targets)], targets[~np.isnan(targets)]
        )
        for targets in to_matrix("answers", len(labels)).T
    ]
    return Classifier(tuple(labels), keywords, np.array(weights), tuple(base_rates))


def _select_keywords(
    examples: DataFrame, base_rates: Sequence[float], max_keywords: int
) -> tuple[KeywordWeights, ...]:
    """Select the words significantly associated with each label, using a G-test."""
    label_columns = [col("answers")[i] for i in range(len(base_rates))]

    def g_test_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    def score_association(label: Column, base_rate: float) -> Column:
        positives = F.sum(label)
        negatives = F.sum(1 - label)
        total = count(label)
        g_statistic = g_test_term(positives, total * base_rate) + g_test_term(
            negatives, total * (1 - base_rate)
        )
        log_odds_shift = log1p(positives / base_rate) - log1p(
            negatives / (1 - base_rate)
        )
        return struct(g_statistic.alias("association"), log_odds_shift.alias("shift"))

    words = explode(array_distinct(normalised_words(col("text")))).alias("word")
    top_keywords = (
        examples.select(words, "answers")
        .groupBy("word")
        .agg(array(*map(score_association, label_columns, base_rates)).alias("ties"))
        .filter(array_max("ties.association") >= MIN_G_STATISTIC)
        .orderBy(array_max("ties.association").desc(), "word")
        .take(max_keywords)
    )
    return tuple(
        {
            word.encode(): label_stats[i].shift
            for word, label_stats in top_keywords
            if label_stats[i].association >= MIN_G_STATISTIC
        }
        for i in range(len(base_rates))
    )


def _extract_features(text: str, cues: Sequence[KeywordWeights]) -> np.ndarray:
    """Return an intercept, roughly unit-scale text statistics and each label's top keyword weights."""
    encoded = text.encode()
    words = split_normalised(text)
    lines = text.split("\n")
    vocabulary = set(words)
    char_class_counts = _CHARACTER_CLASS_MASKS @ np.bincount(
        np.frombuffer(encoded, np.uint8), minlength=256
    )
    features = [
        1.0,
        math.log1p(len(words)) - 5,
        4 * math.log((len(encoded) + 6) / (len(words) + 1) / 6),
        5 * (1 - (len(vocabulary) + 1) / (len(words) + 1)) ** 2,
        5 * (1 - len(set(lines)) / len(lines)),
        *10 * np.sqrt(char_class_counts / max(len(encoded), 1)),
    ]
    for keyword_weights in cues:
        matched_weights = [
            keyword_weights[word] for word in vocabulary if word in keyword_weights
        ]
        sorted_weights = sorted(matched_weights + [0.0] * NUM_TOP_KEYWORDS)
        features += (
            sorted_weights[:NUM_TOP_KEYWORDS] + sorted_weights[-NUM_TOP_KEYWORDS:]
        )
    return np.array(features)


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit ridge-penalised weights by Newton's method, halving any step that increases the loss."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits).sum()
            - targets @ logits
            + RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - targets) + RIDGE_PENALTY * weights
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights) + 1e-9:
            step /= 2
        weights -= step
        if abs(step).max() < 1e-6:
            break
    return weights
