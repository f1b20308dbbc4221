"""Discover datasets in a lake, including those written by external tools.

Traversal stops at each dataset's root, so the cost scales with dataset count rather than size.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from pathlib import PurePosixPath

from lakeward.sources.dataset import Dataset
from lakeward.sources.formats import FORMATS
from lakeward.sources.journal import JOURNAL_FOLDERS
from lakeward.sources.storage import Storage

_COMPRESSION_SUFFIXES = (".gz", ".bz2", ".zst", ".lz4", ".snappy", ".deflate")


def find_datasets(storage: Storage) -> list[Dataset]:
    """Return the datasets in all zones, ordered by path.

    A dataset is a file or folder with a supported format extension, or a folder of optionally
    partitioned part files. Datasets with invalid names are skipped with a warning.
    """
    zones = [
        name
        for name, is_folder in _list_visible_entries(storage, "").items()
        if is_folder
    ]
    datasets = []
    for path, file_format in (
        entry for zone in zones for entry in _walk(storage, zone)
    ):
        try:
            datasets.append(Dataset(*path.split("/", 1), file_format=file_format))
        except ValueError as error:
            warnings.warn(f"Left out of the lake's datasets: {error}", stacklevel=2)
    return datasets


def _walk(storage: Storage, folder: str) -> Iterator[tuple[str, str]]:
    for name, is_folder in _list_visible_entries(storage, folder).items():
        path = f"{folder}/{name}"
        if path in JOURNAL_FOLDERS:
            continue
        if file_format := _infer_format_from_name(name) or (
            is_folder and _infer_format_from_parts(storage, path)
        ):
            yield path, file_format
        elif is_folder:
            yield from _walk(storage, path)


def _infer_format_from_parts(
    storage: Storage, folder: str, in_partition: bool = False
) -> str | None:
    for name, is_folder in _list_visible_entries(storage, folder).items():
        if is_folder and "=" in name:
            return _infer_format_from_parts(
                storage, f"{folder}/{name}", in_partition=True
            )
        if not is_folder and (in_partition or name.startswith("part-")):
            return _infer_format_from_name(name)
    return None


def _infer_format_from_name(name: str) -> str | None:
    suffixes = [
        s[1:].lower()
        for s in PurePosixPath(name).suffixes
        if s not in _COMPRESSION_SUFFIXES
    ]
    extension = "json" if suffixes[-1:] == ["jsonl"] else "".join(suffixes[-1:])
    return extension if extension in FORMATS else None


def _list_visible_entries(storage: Storage, folder: str) -> dict[str, bool]:
    entries = storage.entries(folder)
    return {name: entries[name] for name in entries if not name.startswith(("_", "."))}
