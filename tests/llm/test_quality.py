"""Test the quality classifier on held-out labels, and the priors on sites with known rates."""

from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, struct

from lakeward.llm import queries
from lakeward.llm.quality import estimate_priors, score_documents, parse_url_site
from lakeward.workspace import create_small_dataframe
from tests.llm.corpus import read_table_rows, with_clashing_columns
from tests.support import LARGE_CLUSTER_CONFIG, settings

# Stub classifier that parses the document text as its log-odds.
STUB_CLASSIFIER = SimpleNamespace(
    labels=("good",),
    base_rates=(0.5,),
    log_odds=lambda text: struct(text.cast("double").alias("good")),
)


def test_every_document_has_valid_probabilities(spark, corpus):
    rows = queries.document_quality(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        row["doc_id"] for row in read_table_rows(corpus)
    )
    assert all(
        row.keep is not None and 0 <= value <= 1 for row in rows for value in row[2:7]
    )


def test_held_out_accuracy(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    held_out_df = queries.document_quality(spark, corpus_dir).where("held_out")
    rows_by_id = {row.doc_id: row for row in held_out_df.collect()}
    labels = [
        row
        for row in read_table_rows(corpus_dir, "labels")
        if row["doc_id"] in rows_by_id
    ]
    for label_col, score_col in (("quality", "score"), ("toxic", "toxicity")):
        for outcome in (0, 1):
            predictions = [
                round(rows_by_id[r["doc_id"]][score_col])
                for r in labels
                if r[label_col] == outcome
            ]
            assert predictions.count(outcome) >= 0.7 * len(predictions) > 30
        n_correct = sum(
            round(rows_by_id[row["doc_id"]][score_col]) == row[label_col]
            for row in labels
        )
        assert n_correct >= 0.95 * len(labels)


def test_recovers_prior_strengths_from_corpus(spark):
    rng, path_stats = Random(3), []
    for host in range(400):
        host_rate = rng.gauss(0.5, 0.1)
        for path in range(rng.randint(1, 6)):
            path_rate = rng.gauss(host_rate, 0.05)
            values = [rng.gauss(path_rate, 0.2) for _ in range(rng.randint(1, 60))]
            path_stats.append(
                ((host, path), len(values), sum(values), sum(v * v for v in values))
            )
    schema = "site struct<host int, path int>, n double, total double, squares double"
    priors = estimate_priors(create_small_dataframe(spark, path_stats, schema))
    assert priors == pytest.approx((0.5, 0.2**2 / 0.1**2, 0.2**2 / 0.05**2), rel=0.2)


def test_ambiguous_text_uses_most_specific_available_site_prior(spark):
    rng, rows = Random(4), []
    for site_id in range(12):
        for path, shift in (("a", 0.6), ("b", -0.6)):
            mean_log_odds = shift + (1.2 if site_id % 2 else -1.2)
            url = f"https://site{site_id}.example/{path}/page"
            rows += [(None, str(rng.gauss(mean_log_odds, 2)), url) for _ in range(80)]
    ambiguous_doc_urls = {
        1: "https://WWW.site1.example/a/x?y=1",
        2: "https://site1.example/b/x",
        3: "https://site1.example/new/x",
        4: "https://site0.example/new/x",
        5: "https://unknown.example/",
        6: "not an address",
    }
    rows += [(n, "0", url) for n, url in ambiguous_doc_urls.items()] + [
        (7, "9", "https://site0.example/b/x")
    ]
    docs = with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string, url string")
    )
    scored_rows = score_documents(
        docs, STUB_CLASSIFIER, parse_url_site(col("url"))
    ).collect()
    posteriors = {row.doc_id: row.good.posterior for row in scored_rows}
    assert len(scored_rows) == len(rows)
    assert (
        posteriors[1] > posteriors[2] > 0.5
        and posteriors[3] > 0.55
        and posteriors[4] < 0.45
    )
    assert (
        posteriors[5] == pytest.approx(posteriors[6])
        and abs(posteriors[5] - 0.5) < 0.03
    )
    assert posteriors[7] > 0.99


def test_skewed_site_is_split_across_partitions_with_multiple_labels(spark):
    multilabel_classifier = SimpleNamespace(
        labels=("good", "rude"),
        base_rates=(0.5, 0.5),
        log_odds=lambda text: struct(
            *[text.cast("double").alias(label) for label in ("good", "rude")]
        ),
    )
    docs = spark.range(90_000, numPartitions=24).selectExpr(
        "id AS doc_id", "sin(id) AS text"
    )
    host = expr("if(doc_id % 3 = 0, 0, doc_id % 5000)")
    spark_conf = {
        **LARGE_CLUSTER_CONFIG,
        "spark.sql.files.minPartitionNum": "24",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, spark_conf):
        scored_df = score_documents(docs, multilabel_classifier, [host, lit("")])
        partition_sizes = (
            scored_df.withColumn("task", spark_partition_id())
            .toPandas()
            .task.value_counts()
        )
    assert partition_sizes.sum() == 90_000 and partition_sizes.max() < 9000
