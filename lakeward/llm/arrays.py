"""NumPy helpers for the work within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of numbers, all of one length, as the rows of a matrix of doubles."""
    values = np.asarray(pc.list_flatten(lists), float)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the ranges with these ``starts`` and ``lengths``, range after range."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by the integer ``key`` so that no key spans two of them."""
    held = []
    for batch in batches:
        rows = pa.concat_batches([*held, batch])
        keys = rows[key].to_numpy()
        last_run = int(np.searchsorted(keys, keys[-1]))
        if last_run:
            yield rows.slice(0, last_run)
        held = [rows.slice(last_run)]
    yield from held


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Each item's lowest fellow, after linking the items ``left`` to ``right``."""
    roots = roots.copy()
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((higher := roots[roots]) != roots).any():
            roots = higher
    return roots
