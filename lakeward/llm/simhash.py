"""Cluster and deduplicate near-duplicate documents using SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, min_by, struct, to_json

from lakeward.llm.byte_index import find_spanning_edges
from lakeward.llm.frames import batch_udf, document_key, unique_column_name
from lakeward.llm.words import text_or_empty
from lakeward.operators.components import connected_components
from lakeward.workspace import materialize_as_parquet

HASH_SEED = 42
SHINGLES_PER_STEP = 65_535


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of non-null ``text``: the bitwise majority of its shingles' XXH64.

    Words are split on ASCII whitespace, and A-Z are lowercased. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    return batch_udf(partial(_simhash, shingle_words=shingle_words), "long")(
        text.cast("binary")
    )


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` per row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. Each
    connected component is identified by its smallest id, and that document is marked ``is_first``.
    Fingerprints are deduplicated before the search, so many exact copies cost only one entry.

    Text is never truncated. Null and empty texts have fingerprint 0 and are linked like any other.
    A null id is first only if the component has no non-null id, and ties on id are broken by text
    hash. Duplicate rows each get the same result. Other columns are ignored. Empty input produces
    empty output.
    """
    fingerprints = materialize_as_parquet(
        docs.select(
            document_key().alias("key"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    min_key = min_by("key", struct(isnull("key.doc_id"), "key")).alias("key")
    distinct_df = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(min_key)
    )

    components = connected_components(find_spanning_edges(distinct_df, max_distance))
    members = materialize_as_parquet(
        distinct_df.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    leaders = materialize_as_parquet(members.groupBy("component").agg(min_key)).toDF(
        "component", "leader"
    )
    member_leaders = members.join(leaders, "component").select("fingerprint", "leader")
    leader_lookup = materialize_as_parquet(
        distinct_df.join(member_leaders, "fingerprint", "left").select(
            "fingerprint", coalesce("leader", "key").alias("leader")
        )
    )
    return fingerprints.join(leader_lookup, "fingerprint").select(
        "key.*",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("key") == col("leader")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one full row for the first document of each group from ``near_duplicate_groups``.

    The texts are joined only to the keys of dropped or duplicated documents, which are often few
    enough for Spark to broadcast. Among rows with the same id and text, the other columns break
    the tie, and partial aggregation means each task shuffles only one of them.
    """
    key_col = unique_column_name(docs, "key")
    groups = near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    key_counts = groups.groupBy(
        struct("doc_id", "text_hash").alias(key_col), "is_first"
    ).count()
    duplicate_keys = materialize_as_parquet(
        key_counts.filter("NOT is_first OR count > 1")
    )

    keyed_df = docs.withColumn(
        key_col, document_key().cast(duplicate_keys.schema[key_col].dataType)
    )
    unique_df = keyed_df.join(duplicate_keys, key_col, "anti").drop(key_col)
    repeated_leaders = duplicate_keys.filter("is_first")
    if repeated_leaders.isEmpty():
        return unique_df
    return unique_df.union(
        _deduplicate_documents(
            keyed_df.join(
                materialize_as_parquet(repeated_leaders), key_col, "semi"
            ).drop(key_col)
        )
    )


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    tiebreaker = to_json(struct(docs.colRegex("`(?!text$).*`")))
    deduplicated_df = docs.groupBy(document_key()).agg(
        min_by(struct("*"), tiebreaker).alias("row")
    )
    return deduplicated_df.select("row.*")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(shingle_size)])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )

    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
