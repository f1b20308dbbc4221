"""Predefined jobs that run each corpus operator on a directory of tables and summarise its output.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id,
text), ``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding), each stored as
NAME.parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    sort_array,
    transform,
)

from lakeward.llm import (
    classifier,
    decontamination,
    language,
    licenses,
    line_dedup,
    mixing,
    neighbours,
    quality,
    secret_scan,
    sharding,
    simhash,
)
from lakeward.llm.license_templates import COMMON_NAMES
from lakeward.llm.secret_rules import GENERIC_RULES
from lakeward.llm.words import text_or_empty, word_count
from lakeward.sources.tables import table_path
from lakeward.workspace import materialize_as_parquet

NUM_SHARDS = 16
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SOURCE_WEIGHTS = (5, 2, 1)
NUM_NEIGHBOURS = 10
QUERY_ID_MODULUS = 100


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read all columns of the Parquet table ``table_name``."""
    return spark.read.parquet(table_path(source_dir, table_name))


def hilbert_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards of equal row count, clustered by metadata."""
    metadata = read_corpus_table(spark, source_dir, "documents").select(
        "doc_id",
        *SHARD_DIMENSIONS,
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(metadata, SHARD_DIMENSIONS, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, source_dir, "documents"),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_HAMMING_DISTANCE,
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each document's 13-gram overlap with the benchmark and the items it matches."""
    overlaps = decontamination.find_overlaps(
        read_corpus_table(spark, source_dir, "documents"),
        read_corpus_table(spark, source_dir, "benchmark"),
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_mixtures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's main language with a model trained without the 20% holdout set."""
    docs = read_corpus_table(spark, source_dir, "documents")
    model = language.fit_languages(docs.filter(~_is_held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        array_join("languages.lang", ",").alias("languages"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix the same size as the corpus."""
    docs = read_corpus_table(spark, source_dir, "documents")
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = materialize_as_parquet(docs.select("doc_id", "source", size))
    allocated = mixing.allocate_copies(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, and a ``keep`` flag.

    The documents have no URL, so ``source`` is used as the host and ``lang`` as the path, as on a
    site with one directory per language. Labels in the 20% holdout set are excluded from training.
    """
    docs = read_corpus_table(spark, source_dir, "documents")
    train_labels = read_corpus_table(spark, source_dir, "labels").filter(
        ~_is_held_out()
    )
    model = classifier.fit_classifier(docs, train_labels, ["quality", "toxic"])
    return quality.score_documents(docs, model, [col("source"), col("lang")]).select(
        "doc_id",
        expr("quality.posterior >= 0.5 AND toxic.posterior <= 0.5").alias("keep"),
        col("quality.posterior").alias("score"),
        col("quality.text").alias("text_score"),
        col("quality.host").alias("host_score"),
        col("quality.path").alias("path_score"),
        col("toxic.posterior").alias("toxicity"),
        _is_held_out().alias("held_out"),
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, source_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.find_nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)


def license_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return license labels per document. Base columns cover only the three most common names."""
    matches = licenses.find_licenses(read_corpus_table(spark, source_dir, "documents"))
    common_names = [template.name for template in COMMON_NAMES]
    base_spans = F.filter("spans", lambda span: span.template.isin(common_names))

    def format_labels(spans_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_col}.label")), ",")

    return matches.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
    )


def shared_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the long duplicate lines dropped from each document and checksum the remaining text."""
    docs = read_corpus_table(spark, source_dir, "documents")
    deduplicated = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    checksum = sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", checksum)


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's secret spans. The counts and checksum cover only the generic rules."""
    scanned = secret_scan.find_secrets(
        read_corpus_table(spark, source_dir, "documents")
    )
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return scanned.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def _is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
