"""Score documents from their text and site-level priors, using hierarchical empirical Bayes.

The corpus has an overall rate of good documents. Host rates vary around the corpus rate, and path
rates around their host's rate. The variance between hosts and between paths is estimated from the
corpus, and determines how strongly a sparse site is shrunk towards its parent level. A document's
prior is its path's rate, which is updated with the classifier's likelihood ratio.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    tanh,
    try_parse_url,
)

from lakeward.llm.classifier import Classifier
from lakeward.llm.words import text_or_empty
from lakeward.operators.relational import aggregate
from lakeward.workspace import materialize_as_parquet

# Prior strength ranges from one document to this cap, used when between-site variance is zero.
MAX_STRENGTH = 1e12
# Keep priors away from 0 and 1 so that a document's own text can always outweigh them.
MIN_RATE = 1e-4


class Priors(NamedTuple):
    """The corpus-wide rate and the host and path prior strengths, as document pseudo-counts."""

    rate: float
    host_strength: float
    path_strength: float


def parse_url_site(url: Column) -> tuple[Column, Column]:
    """Extract the host (without ``www.``) and top-level directory of ``url``; null if malformed."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_documents(
    docs: DataFrame, classifier: Classifier, site: Sequence[Column]
) -> DataFrame:
    """Return ``doc_id``, the ``host`` and ``path`` from ``site``, and one score struct per label.

    Each struct holds probabilities for its label: ``text`` from the classifier alone, ``host`` and
    ``path`` from the other documents at that level, and ``posterior`` from all of them combined.
    Rates are leave-one-out to avoid double counting: a document is excluded from its path's rate,
    and a path from its host's.

    Text is never truncated, and null text is treated as empty. A null host or path forms its own
    group. Every row is counted and scored regardless of its id. Other columns are ignored. Empty
    input returns an empty result.
    """
    host, path = site
    site_key = struct(struct(host.alias("name")).alias("host"), path.alias("path"))
    predictions = materialize_as_parquet(
        docs.select(
            "doc_id",
            site_key.alias("site"),
            classifier.log_odds(text_or_empty()).alias("log_odds"),
        )
    )
    label_stats, scores = [], []
    for i, (label, base_rate) in enumerate(
        zip(classifier.labels, classifier.base_rates)
    ):
        log_odds = col("log_odds")[label]
        stats_col = f"company_{i}"
        path_totals = materialize_as_parquet(
            _aggregate_path_totals(predictions, _sigmoid(log_odds))
        )
        priors = estimate_priors(path_totals)
        label_stats.append(
            _with_host_rates(path_totals, priors).toDF("site", stats_col)
        )
        scores.append(
            _score_struct(log_odds, base_rate, col(stats_col), priors).alias(label)
        )
    # Spark splits a skewed site key in a single join, but not in a chain of joins on the same key.
    site_stats = materialize_as_parquet(
        reduce(lambda left, right: left.join(right, "site"), label_stats)
    )
    scored = predictions.join(site_stats, "site", "left")
    return scored.select(
        "doc_id", col("site.host.name").alias("host"), "site.path", *scores
    )


def estimate_priors(path_totals: DataFrame) -> Priors:
    """Estimate priors from the host, path and document variance components.

    Uses the method of moments for a nested design. ``path_totals`` has one row per ``site``, with
    the count (``n``), sum (``total``) and sum of squares (``squares``) of its probabilities.
    """
    host_totals = path_totals.groupBy("site.host").agg(
        expr("count(*) AS paths"),
        expr("sum(n) AS n"),
        expr("sum(n * n) AS path_pairs"),
        expr("sum(total) AS total"),
        expr("sum(squares) AS squares"),
        expr("sum(total * total / n) AS path_squares"),
    )
    sums = host_totals.selectExpr(
        "count(*) AS hosts",
        *[f"sum({name}) AS {name}" for name in host_totals.columns[1:]],
        "sum(n * n) AS host_pairs",
        "sum(path_pairs / n) AS path_pairs_by_host",
        "sum(total * total / n) AS host_squares",
    ).first()
    if not sums.hosts:
        return Priors(0.5, MAX_STRENGTH, MAX_STRENGTH)

    def estimate_variance(sum_of_squares: float, divisor: float) -> float:
        return max(sum_of_squares / divisor, 0.0) if divisor > 1e-6 else 0.0

    residual_var = estimate_variance(
        sums.squares - sums.path_squares, sums.n - sums.paths
    )
    path_var = estimate_variance(
        sums.path_squares
        - sums.host_squares
        - (sums.paths - sums.hosts) * residual_var,
        sums.n - sums.path_pairs_by_host,
    )
    explained = (sums.hosts - 1) * residual_var + path_var * (
        sums.path_pairs_by_host - sums.path_pairs / sums.n
    )
    host_var = estimate_variance(
        sums.host_squares - sums.total**2 / sums.n - explained,
        sums.n - sums.host_pairs / sums.n,
    )

    def estimate_strength(group_var: float) -> float:
        return (
            min(max(residual_var / group_var, 1.0), MAX_STRENGTH)
            if group_var
            else MAX_STRENGTH
        )

    return Priors(
        sums.total / sums.n, estimate_strength(host_var), estimate_strength(path_var)
    )


def _aggregate_path_totals(predictions: DataFrame, prob: Column) -> DataFrame:
    count = F.count("*").cast("double")
    return aggregate(
        predictions, ["site"], n=count, total=F.sum(prob), squares=F.sum(prob**2)
    )


def _with_host_rates(path_totals: DataFrame, priors: Priors) -> DataFrame:
    """Return each site's totals and its host's posterior rate, given the host's other paths.

    A path's weight in the host rate is bounded by ``priors.path_strength``, regardless of its size.
    """
    shrinkage = priors.path_strength / (col("n") + priors.path_strength)
    weight = col("n") * shrinkage
    weighted_total = col("total") * shrinkage
    host_totals = materialize_as_parquet(
        aggregate(
            path_totals,
            ["site.host"],
            host_n=F.sum(weight),
            host_total=F.sum(weighted_total),
        )
    )
    rate = _beta_posterior_mean(
        col("host_total") - weighted_total,
        col("host_n") - weight,
        priors.rate,
        priors.host_strength,
    )
    joined = path_totals.join(host_totals, col("site.host") == col("host"))
    return joined.select(
        "site", struct("n", "total", rate.alias("host_rate")).alias("company")
    )


def _score_struct(
    log_odds: Column, base_rate: float, site_stats: Column, priors: Priors
) -> Column:
    text_prob = _sigmoid(log_odds)
    host_rate = site_stats["host_rate"]
    path_rate = _beta_posterior_mean(
        site_stats["total"] - text_prob,
        site_stats["n"] - 1,
        host_rate,
        priors.path_strength,
    )
    posterior = _sigmoid(log_odds - _logit(lit(base_rate)) + _logit(path_rate))
    return struct(
        text_prob.alias("text"),
        host_rate.alias("host"),
        path_rate.alias("path"),
        posterior.alias("posterior"),
    )


def _beta_posterior_mean(
    total: Column, count: Column, prior_mean: Column | float, strength: float
) -> Column:
    """Return the posterior mean under a beta prior with the given mean and strength."""
    return (total + strength * prior_mean) / (count + strength)


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def _logit(rate: Column) -> Column:
    clamped = least(greatest(rate, lit(MIN_RATE)), lit(1 - MIN_RATE))
    return log(clamped / (1 - clamped))
