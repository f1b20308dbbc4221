"""Build training shards from raw documents in five stages, materializing each stage's output.

All stages except the last return input rows unmodified, including any extra columns. Texts are
evaluated without truncation, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.llm import decontamination, language, mixing, sharding, simhash
from lakeward.llm.queries import (
    MAX_HAMMING_DISTANCE,
    SHARD_DIMENSIONS,
    NUM_SHARDS,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    read_corpus_table,
)
from lakeward.llm.words import text_or_empty, word_count
from lakeward.workspace import materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier and drop texts that are null, have no letters or are unidentified.

    Rows don't need a ``lang`` or id to be retained, and duplicate rows get the same result. If no
    row has a ``lang``, only texts without letters are dropped.
    """
    return language.drop_unidentified(docs, language.fit_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    Identical rows count as duplicates, as do all texts without words. Null ids sort last.
    """
    return simhash.drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_HAMMING_DISTANCE
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts are retained, and duplicate rows get the same result.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights.

    The null source sorts last. Texts without words are excluded, and duplicate rows are sampled
    the same number of times.
    """
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix(docs, weights, word_count(text_or_empty()))


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` columns. Duplicate rows get separate slots.

    Null metadata sorts first, and ties are broken by a hash of the id. Existing columns with these
    names are overwritten.
    """
    return sharding.assign_shards(docs, SHARD_DIMENSIONS, NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
