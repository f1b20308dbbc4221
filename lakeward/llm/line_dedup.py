"""Deduplicates lines that many documents share, such as menus and disclaimers.

Only line hashes are sorted: range-partitioned by hash, then ordered by document and position. Each
task streams its partition, keeps each hash's first document and marks the rest as duplicates. The
result is a small compressed bitmap per document, which can be stored and applied to the text later.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc_nulls_last,
    flatten,
    inline,
    lit,
    regexp_count,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)

from lakeward.llm.arrays import run_starts
from lakeward.llm.frames import batch_udf, document_key, unique_column_name
from lakeward.llm.words import text_or_empty
from lakeward.operators.relational import aggregate
from lakeward.workspace import materialize_as_parquet


def build_keep_bitmaps(
    docs: DataFrame, *, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``n_dropped`` and a ``bitmap`` of lines to keep for each ``document`` that loses lines.

    Lines are split on line feeds, and compared after trimming ASCII whitespace and lower-casing A
    to Z. A line of at least ``min_length`` code points that appears in at least ``min_documents``
    documents is kept only in the one with the largest id, which retains all its occurrences. The
    bitmap is deflate-compressed, has one bit per line, and ends at the last dropped line.

    Rows with the same id count as one document, and null is the smallest id. A null or empty text
    is one empty line, and lines are compared in full regardless of length. Other columns are
    ignored. Empty input gives empty output.
    """
    hash_lines = batch_udf(
        partial(_hash_lines, min_length=min_length),
        "array<struct<hash binary, lines array<int>>>",
    )
    occurrences = materialize_as_parquet(
        docs.select(
            document_key().alias("document"),
            spark_partition_id().alias("origin"),
            inline(hash_lines(text_or_empty().cast("binary"))),
        )
    )
    dropped_lines = aggregate(
        _find_duplicate_occurrences(occurrences, min_documents),
        ["document"],
        lines=flatten(collect_set("lines")),
    )
    return dropped_lines.select(
        "document",
        size("lines").cast("long").alias("n_dropped"),
        batch_udf(_encode_bitmap, "binary")("lines").alias("bitmap"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of each ``text``, and add ``n_lines`` (before filtering) and ``n_dropped``.

    A text without a bitmap is unchanged, even if null. A text that loses every line becomes empty.
    Duplicate rows are filtered identically. Other columns are preserved unless an output column has
    the same name.
    """
    temp_col = unique_column_name(docs, "cut")
    bitmap_struct = col(temp_col)
    joined = docs.join(
        bitmaps.select(struct("*").alias(temp_col)),
        document_key() == bitmap_struct["document"],
        "left",
    )
    output_columns = {
        "text": batch_udf(_filter_lines, "string")(
            col("text").cast("string"), bitmap_struct["bitmap"]
        ),
        "n_lines": regexp_count(text_or_empty(), lit("\n")).cast("long") + 1,
        "n_dropped": coalesce(bitmap_struct["n_dropped"], lit(0)),
    }
    return joined.withColumns(output_columns).drop(temp_col)


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Return the occurrences of each frequent hash, except in the document with the largest id.

    The range partition key includes the document id and source partition, so a very common line is
    spread over many tasks, even within one heavily duplicated id. A batch's first and last hash may
    continue in other batches, so their first few documents are flagged ``open``. Only those rows
    are resolved afterwards, by an aggregation.
    """
    doc_id_desc = desc_nulls_last("document.doc_id")
    sorted_occurrences = (
        occurrences.repartitionByRange("hash", doc_id_desc, "origin")
        .drop("origin")
        .sortWithinPartitions("hash", doc_id_desc, col("lines")[0])
        .withColumns({"holder": xxhash64("document.doc_id"), "open": lit(False)})
    )
    flag_duplicates = partial(_stream_range, min_documents=min_documents)
    flagged = materialize_as_parquet(
        sorted_occurrences.mapInArrow(flag_duplicates, sorted_occurrences.schema)
    )

    unresolved = flagged.filter("open")
    doc_counts = aggregate(
        unresolved,
        ["hash"],
        holders=count_distinct("holder"),
        keeper=F.max("document.doc_id"),
    )
    frequent_hashes = materialize_as_parquet(
        doc_counts.filter(col("holders") >= min_documents)
    )
    boundary_duplicates = unresolved.join(frequent_hashes, "hash").filter(
        "document.doc_id IS DISTINCT FROM keeper"
    )
    return flagged.filter("NOT open").unionByName(
        boundary_duplicates.select(*flagged.columns)
    )


def _stream_range(
    batches: Iterable[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed duplicates, and unresolved rows at batch boundaries flagged ``open``."""
    for batch in batches:
        is_new_hash = run_starts(batch["hash"].to_numpy(zero_copy_only=False))
        is_new_doc = is_new_hash | run_starts(batch["holder"].to_numpy())
        run_ids = np.cumsum(is_new_hash) - 1
        cumulative_docs = np.cumsum(is_new_doc)
        doc_rank = cumulative_docs - cumulative_docs[is_new_hash][run_ids]
        is_frequent = np.bincount(run_ids[is_new_doc])[run_ids] >= min_documents

        is_unresolved = ((run_ids == 0) | (run_ids == run_ids[-1])) & (
            doc_rank < min_documents
        )
        flagged = batch.drop_columns("open").append_column(
            batch.schema.field("open"), is_unresolved
        )
        yield flagged.filter(is_unresolved | (is_frequent & (doc_rank > 0)))


def _hash_lines(text: bytes, min_length: int) -> list[tuple[bytes, list[int]]]:
    """Return the 128-bit hash and line numbers of each distinct line of at least ``min_length``."""
    lines_by_hash = {}
    for line_number, line in enumerate(text.lower().split(b"\n")):
        normalised = line.strip()
        if len(normalised.decode(errors="replace")) >= min_length:
            lines_by_hash.setdefault(xxhash.xxh3_128_digest(normalised), []).append(
                line_number
            )
    return list(lines_by_hash.items())


def _encode_bitmap(dropped: Sequence[int]) -> bytes:
    keep_mask = np.ones((max(dropped) // 8 + 1) * 8, bool)
    keep_mask[dropped] = False
    return zlib.compress(np.packbits(keep_mask), wbits=-zlib.MAX_WBITS)


def _filter_lines(text: str | None, bitmap: bytes | None) -> str | None:
    if text is None or bitmap is None:
        return text
    keep_mask = np.unpackbits(
        np.frombuffer(zlib.decompress(bitmap, -zlib.MAX_WBITS), np.uint8)
    )
    lines = text.split("\n")
    return "\n".join([*compress(lines, keep_mask), *lines[len(keep_mask) :]])
