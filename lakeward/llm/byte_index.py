"""Finds 64-bit fingerprints within a small Hamming distance, using an inverted index of bytes.

Fingerprints at most d bits apart match in at least 8 - d of their 8 bytes. The index has a posting
list of fingerprints for each (position, byte). Scanning those lists counts the bytes that each
pair shares; pairs that reach 8 - d are then verified by their exact Hamming distance.

A global index would have only 2,048 posting lists, each growing with the corpus, so the index is
split into segments. A pair that shares 5 bytes shares 3 in its upper or its lower half, so a
segment holds the fingerprints that match in 3 such anchor bytes, and indexes the other 5. This
misses no pairs, and gives 2**27 segments with a few postings per list at 10 billion fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lakeward.llm.arrays import (
    expand_ranges,
    union_roots,
    run_starts,
    align_batches_by_key,
)
from lakeward.workspace import materialize_as_parquet

BYTES = 8
# Number of postings a task scans at a time, which bounds its memory use.
TALLY_STEP = 1_000_000


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = 4096
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the connected components of pairs within ``max_distance`` bits.

    ``fingerprints`` must have distinct values in ``fingerprint``. A task emits one edge per linked
    fingerprint instead of every matching pair. A segment of more than ``block_size`` fingerprints
    is split into blocks, and each pair of blocks is indexed as a separate tile, in any task.
    """
    if not 0 <= max_distance <= BYTES - 2:
        raise ValueError(f"max_distance must be from 0 to {BYTES - 2}")
    anchors = (BYTES - max_distance + 1) // 2
    tiles = _build_tiles(fingerprints, _anchor_masks(anchors), block_size)
    link_partition = partial(_link_tiles, max_distance=max_distance, anchors=anchors)
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return sorted_tiles.mapInArrow(link_partition, "a long, b long")


def _anchor_masks(anchors: int) -> list[int]:
    """Return a bit mask for each combination of ``anchors`` bytes in one half of a fingerprint."""
    return [
        int.from_bytes(
            bytes(0xFF * (i in positions) for i in range(BYTES)), signed=True
        )
        for half in (range(BYTES // 2), range(BYTES // 2, BYTES))
        for positions in combinations(half, anchors)
    ]


def _build_tiles(
    fingerprints: DataFrame, masks: list[int], block_size: int
) -> DataFrame:
    entries = fingerprints.select(
        "fingerprint", explode(lit(masks).cast("array<long>")).alias("mask")
    ).withColumn("segment", expr("xxhash64(mask, fingerprint & mask)"))
    block_counts = entries.groupBy("segment").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    skewed_segments = materialize_as_parquet(block_counts.filter("blocks > 1"))

    num_blocks = coalesce("blocks", lit(1))
    block_pairs = entries.join(skewed_segments, "segment", "left").select(
        "*",
        pmod(xxhash64("fingerprint"), num_blocks).alias("own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other"),
    )
    tile_id = xxhash64("segment", least("own", "other"), greatest("own", "other"))
    return block_pairs.select(tile_id.alias("tile"), "mask", "fingerprint")


def _link_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int, anchors: int
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_by_key(batches, "tile"):
        tiles, masks, fingerprints = (column.to_numpy() for column in batch.columns)
        roots = np.arange(len(fingerprints))
        for left, right, shared_bytes in _count_shared_bytes(
            tiles, masks, fingerprints
        ):
            is_candidate = anchors + shared_bytes >= BYTES - max_distance
            left = left[is_candidate]
            right = right[is_candidate]
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = union_roots(roots, left[is_match], right[is_match])
        is_linked = fingerprints[roots] != fingerprints
        yield pa.record_batch(
            {"a": fingerprints[roots[is_linked]], "b": fingerprints[is_linked]}
        )


def _count_shared_bytes(
    tiles: np.ndarray, masks: np.ndarray, fingerprints: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row pairs that share a posting list in their tile, and how many lists they share."""
    num_rows = len(fingerprints)
    rows, positions = np.nonzero(masks.view(np.uint8).reshape(num_rows, BYTES) == 0)
    byte_values = fingerprints.view(np.uint8).reshape(num_rows, BYTES)[rows, positions]
    index_keys = (
        np.cumsum(run_starts(tiles))[rows] * BYTES + positions
    ) * 256 + byte_values

    order = np.argsort(index_keys, kind="stable")
    postings = rows[order]
    scan_starts = (np.argsort(order) + 1).reshape(num_rows, -1)
    scan_lengths = (
        np.searchsorted(index_keys[order], index_keys, "right").reshape(num_rows, -1)
        - scan_starts
    )

    postings_per_row = scan_lengths.sum(axis=1)
    split_points = np.flatnonzero(
        run_starts(np.cumsum(postings_per_row) // TALLY_STEP)
    )[1:]
    for probes in np.split(np.arange(num_rows), split_points):
        candidates = postings[
            expand_ranges(scan_starts[probes].ravel(), scan_lengths[probes].ravel())
        ]
        pairs, shared_bytes = np.unique(
            np.repeat(probes, postings_per_row[probes]) * num_rows + candidates,
            return_counts=True,
        )
        yield pairs // num_rows, pairs % num_rows, shared_bytes
