"""Finds benchmark questions and answers in documents, using a single Aho-Corasick automaton.

Every word n-gram of the benchmark is a pattern. Each document is normalised in the same way and
scanned once, regardless of the number of patterns and without a shuffle. Each word is encoded as
one byte of its hash, which keeps the automaton several times smaller than a character-level one.
Each match is then verified against the actual words.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from lakeward.functions.evaluation import with_pushdown_barrier
from lakeward.llm.frames import batch_udf, unique_column_name, with_struct_fields
from lakeward.llm.words import WORD_PATTERN, split_normalised, text_or_empty
from lakeward.operators.relational import aggregate, union_by_name
from lakeward.workspace import materialize_as_parquet

OVERLAP_SCHEMA = """
    n_words long, n_hit long, item_ids array<string>,
    spans array<struct<first_word long, end_word long, start long, end long>>
"""
# A byte of benchmark text takes about 120 bytes in the automaton of each Python worker.
MAX_BENCHMARK_BYTES = 2 * 2**20

ItemIdsByNgram = dict[bytes, tuple[str, ...]]
"""Maps each n-gram, as space-joined words, to the ids of the items that contain it."""


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_columns: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to each document.

    ``benchmark`` has an ``item_id`` and the ``text_columns``, such as a question and an answer.
    Each text contributes all its n-grams of ``window`` words, or the whole text if it is shorter. A
    document's word matches if an occurrence of any n-gram covers it. ``spans`` are the ranges of
    matched words, as end-exclusive word and code point offsets into the original text. ``item_ids``
    are sorted as strings. A document is contaminated if it has matches and they cover at least
    ``min_percent`` of its words.

    A benchmark larger than ``max_benchmark_bytes`` is split into shards of about that size, which
    are broadcast and matched sequentially, with the same result. Only the matches are materialised
    between scans, and they are joined back to the documents once.

    Null and empty texts have no words, in either input. An item with a null id still matches but
    isn't listed. Each row is evaluated independently and in full, regardless of id and length. An
    empty benchmark matches nothing. Other columns are preserved unless an output column has the
    same name. Empty input gives empty output.
    """
    scanned, overlap_col = _scan(
        docs, benchmark, text_columns, window, max_benchmark_bytes
    )
    flagged_overlap = col(overlap_col).withField(
        "contaminated", _is_contaminated(col(overlap_col), min_percent)
    )
    return with_struct_fields(scanned, flagged_overlap).drop(overlap_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that ``find_overlaps`` flags with ``options``, leaving the rest unchanged."""
    nested_docs = docs.select("text", struct("*").alias("document"))
    flagged_docs = find_overlaps(nested_docs, benchmark, **options)
    return flagged_docs.filter("NOT contaminated").select("document.*")


def _is_contaminated(overlap: Column, min_percent: int) -> Column:
    return (overlap["n_hit"] > 0) & (
        100 * overlap["n_hit"] >= min_percent * overlap["n_words"]
    )


def _scan(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str],
    window: int,
    max_bytes: int,
) -> tuple[DataFrame, str]:
    """Return the documents with an overlap struct column added, and the name of that column."""
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*text_columns)).alias("text")
    ).filter("text IS NOT NULL")
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0]
    num_shards = math.ceil((total_bytes or 1) / max_bytes)
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    *prior_shards, last_shard = (texts.filter(shard_id == i) for i in range(num_shards))

    overlap_col = unique_column_name(docs, "overlap")
    if not prior_shards:
        return (
            docs.withColumn(overlap_col, _overlap_column(last_shard, window)),
            overlap_col,
        )
    matches = union_by_name(
        *[_find_matching_texts(docs, shard, window) for shard in prior_shards]
    )
    prior_overlaps = aggregate(matches, ["digest"], overlaps=collect_set("overlap"))
    joined = docs.join(
        materialize_as_parquet(prior_overlaps.select(struct("*").alias(overlap_col))),
        _text_digest() == col(overlap_col)["digest"],
        "left",
    )
    return (
        joined.withColumn(
            overlap_col,
            _overlap_column(last_shard, window, col(overlap_col)["overlaps"]),
        ),
        overlap_col,
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _find_matching_texts(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return the ``digest`` and ``overlap`` of each text that contains an n-gram of ``items``."""
    scanned = docs.select(
        "text", with_pushdown_barrier(_overlap_column(items, window)).alias("overlap")
    )
    matches = scanned.filter("overlap.n_hit > 0")
    return materialize_as_parquet(
        matches.select(_text_digest().alias("digest"), "overlap")
    )


def _overlap_column(
    items: DataFrame, window: int, prior_overlaps: Column | None = None
) -> Column:
    """Return each text's overlap with ``items``, merged with the ``prior_overlaps`` array."""
    patterns = _build_automaton(items.distinct().collect(), window)
    broadcast_patterns = items.sparkSession.sparkContext.broadcast(patterns)
    overlap_udf = batch_udf(
        lambda text, prior=(): _compute_overlap(
            text, *broadcast_patterns.value, prior or ()
        ),
        OVERLAP_SCHEMA,
    )
    return (
        overlap_udf(text_or_empty())
        if prior_overlaps is None
        else overlap_udf(text_or_empty(), prior_overlaps)
    )


def _encode_words(words: Sequence[bytes]) -> str:
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    return hashes.astype(np.uint8).tobytes().decode("latin-1")


def _build_automaton(
    items: Iterable[tuple[str | None, str]], window: int
) -> tuple[ahocorasick.Automaton, ItemIdsByNgram]:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    ids_by_ngram = defaultdict(list)
    for item_id, text in items:
        words = split_normalised(text)
        symbols = _encode_words(words)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            automaton.add_word(symbols[start : start + window])
            ids_by_ngram[b" ".join(words[start : start + window])] += (
                [] if item_id is None else [item_id]
            )
    automaton.make_automaton()
    return automaton, {
        ngram: tuple(item_ids) for ngram, item_ids in ids_by_ngram.items()
    }


def _compute_overlap(
    text: str,
    automaton: ahocorasick.Automaton,
    ids_by_ngram: ItemIdsByNgram,
    prior_overlaps: Sequence[dict],
) -> tuple:
    """Scan ``text`` with ``automaton`` and merge in the ``prior_overlaps`` from earlier shards."""
    words = split_normalised(text)
    matched_ngrams = set()
    intervals = [
        (span["first_word"], span["end_word"])
        for overlap in prior_overlaps
        for span in overlap["spans"]
    ]
    for last, length in automaton.iter(_encode_words(words)) if ids_by_ngram else ():
        start, end = last + 1 - length, last + 1
        if (ngram := b" ".join(words[start:end])) in ids_by_ngram:
            intervals.append((start, end))
            matched_ngrams.add(ngram)

    merged = _merge_intervals(intervals)
    num_matched_words = sum(end - start for start, end in merged)
    item_ids = set().union(
        *map(ids_by_ngram.get, matched_ngrams),
        *[overlap["item_ids"] for overlap in prior_overlaps],
    )
    return (
        len(words),
        num_matched_words,
        sorted(item_ids),
        _add_char_offsets(merged, text),
    )


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _add_char_offsets(
    intervals: Sequence[Sequence[int]], text: str
) -> list[tuple[int, int, int, int]]:
    """Add each word interval's start and end character offsets in the original ``text``."""
    boundaries = {i for start, end in intervals for i in (start, end - 1)}
    indexed_matches = zip(
        range(max(boundaries, default=-1) + 1), re.finditer(WORD_PATTERN, text)
    )
    word_matches = {i: match for i, match in indexed_matches if i in boundaries}
    return [
        (start, end, word_matches[start].start(), word_matches[end - 1].end())
        for start, end in intervals
    ]
