"""Dataset commit records and the protocol for publishing committed writes.

A dataset's folder contains only its current files, so any tool can read it. Spark writes each load
to a staging folder under ``_lake``. The load is committed by a small record there that references
it, and its files are then moved into the dataset folder. If a job fails before the commit, the
previous version stays current; if it fails afterwards, the next writer completes the moves.

Replaced files are deleted only if the current run created them. Files from earlier runs are
archived under ``_superseded``, outside all zones, and must be cleaned up by the lake's operator.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql.types import StructType

from lakeward.sources.storage import Storage, generate_unique_name

CONTROL_FOLDER = "_lake"
ARCHIVE_FOLDER = "_superseded"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Load:
    """Idempotency key that ensures a load is applied to a dataset only once.

    A one-off load needs only a ``name``. Micro-batches of a stream share a name and must be applied
    in ``sequence`` order, because only the highest sequence number is stored.
    """

    name: str
    sequence: int = 0


@dataclass(frozen=True)
class Version:
    """Metadata for a dataset version. Version 0 means the lake has never written the dataset.

    Attributes:
        row_count: Number of stored rows, including ``change_rows``.
        loads: Last applied sequence number for each load name.
        source_writes: Write ID of each source dataset at the time of this write.
        replaced: Partition folders overwritten by this write, or ``None`` for a full overwrite.
        upsert: Optional rule for merging rows with the same key.
        change_rows: Number of rows added by upserts since the last full overwrite.
        splits_by_line: Whether the data is CSV with one line per record, making files splittable.
    """

    number: int = 0
    write_id: str = ""
    written_at: str = ""
    row_count: int = 0
    schema_json: dict[str, Any] = field(default_factory=dict)
    partition_by: str | None = None
    tags: dict[str, Any] = field(default_factory=dict)
    transformation: str | None = None
    loads: dict[str, int] = field(default_factory=dict)
    source_writes: dict[str, str] = field(default_factory=dict)
    replaced: list[str] | None = None
    upsert: dict[str, Any] | None = None
    change_rows: int = 0
    splits_by_line: bool = False

    @property
    def schema(self) -> StructType:
        """The schema this version was written with."""
        return StructType.fromJson(self.schema_json)

    def includes(self, load: Load | None) -> bool:
        """Return whether ``load`` has already been applied."""
        return load is not None and self.loads.get(load.name, -1) >= load.sequence

    def with_load(self, load: Load | None) -> Version:
        """Return this version with ``load`` marked as applied."""
        return (
            replace(self, loads={**self.loads, load.name: load.sequence})
            if load
            else self
        )


def parse_partition_value(folder: str) -> str | None:
    """Extract the partition value from a Hive-style folder name such as ``month_year=2024-01``."""
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else unquote(value)


class DatasetFiles:
    """Stages, commits and archives the files of the dataset at ``path`` during one job run."""

    def __init__(self, storage: Storage, path: str) -> None:
        self._storage = storage
        self._path = path
        self._control = f"{CONTROL_FOLDER}/{path}"
        self._archive = f"{ARCHIVE_FOLDER}/{path}"
        self._made_in_this_run: set[str] = set()

    def current_version(self) -> Version:
        """Return the latest committed version."""
        latest_record = self._storage.last_match(f"{self._control}/version-*.json")
        if latest_record is None:
            return Version()
        return Version(
            **json.loads(self._storage.read_text(f"{self._control}/{latest_record}"))
        )

    def locations(self, version: Version) -> dict[str, list[str]]:
        """Map each base path of ``version`` to its partition paths, or to itself if unpartitioned.

        The dataset folder is the only base path, except while a committed write is being published.
        """
        staging_path = self._staged(version.write_id)
        incoming_path = self._arriving(version)
        if not self._storage.exists(staging_path):
            excluded_partitions = {self._path: [], incoming_path: []}
        elif version.replaced is None:
            excluded_partitions = {staging_path: []}
        else:
            excluded_partitions = {self._path: version.replaced, staging_path: []}

        def list_data_paths(base: str) -> list[str]:
            if not version.partition_by:
                return [base]
            names = self._storage.subfolders(base)
            return [
                f"{base}/{name}"
                for name in names
                if name not in excluded_partitions[base]
            ]

        return {
            base: list_data_paths(base)
            for base in excluded_partitions
            if self._storage.exists(base)
        }

    def archived(self) -> list[str]:
        """Return the URIs of the archive folders containing superseded files from earlier runs."""
        names = self._storage.subfolders(self._archive)
        return [self._storage.uri(f"{self._archive}/{name}") for name in names]

    @contextmanager
    def staging(self) -> Iterator[tuple[str, str]]:
        """Yield a new write ID and its staging URI. Staged files are deleted if the block raises."""
        write_id = generate_unique_name()
        staging_path = self._staged(write_id)
        self._made_in_this_run.add(staging_path)
        try:
            yield write_id, self._storage.uri(staging_path)
        except Exception:
            self._retire(staging_path, write_id)
            raise

    def commit(self, version: Version) -> None:
        """Make ``version`` the current one, unless another writer has come in between."""
        record_path = self._record(version.number)
        expected_number = self.current_version().number + 1
        payload = json.dumps(asdict(version), default=str)
        if version.number != expected_number or not self._storage.create_text(
            record_path, payload
        ):
            raise RuntimeError(
                f"{self._path} was changed by another writer; run the job again"
            )
        self._made_in_this_run.add(record_path)

    def put_in_place(self, version: Version) -> None:
        """Move a committed version's files into the dataset folder. Call again if interrupted."""
        if self._record(version.number) not in self._made_in_this_run:
            self._made_in_this_run.clear()
        staging_path = self._staged(version.write_id)
        incoming_path = self._arriving(version)
        if self._storage.exists(staging_path):
            if version.replaced is None:
                self._retire(self._path, version.write_id)
                self._move(staging_path, self._path)
            else:
                for name in version.replaced:
                    self._retire(f"{self._path}/{name}", version.write_id)
                self._move(staging_path, incoming_path)
        if self._storage.exists(incoming_path):
            self._move_contents(incoming_path, self._path)
            self._retire(incoming_path, version.write_id)
        self._retire(self._record(version.number - 1), version.write_id)

    def retire_abandoned(self) -> None:
        """Clean up orphaned staging folders left by uncommitted writes."""
        for name in self._storage.subfolders(self._control):
            if name.startswith("staged-"):
                self._retire(f"{self._control}/{name}", name.removeprefix("staged-"))

    def _move_contents(self, source: str, target: str) -> None:
        for name, is_folder in self._storage.entries(source).items():
            if is_folder and self._storage.exists(f"{target}/{name}"):
                self._move_contents(f"{source}/{name}", f"{target}/{name}")
            elif name != "_SUCCESS":
                self._storage.move(f"{source}/{name}", f"{target}/{name}")

    def _move(self, source: str, target: str) -> None:
        self._storage.move(source, target)
        if source in self._made_in_this_run:
            self._made_in_this_run.remove(source)
            self._made_in_this_run.add(target)

    def _retire(self, path: str, write_id: str) -> None:
        """Delete ``path`` if this run created it or its parent folder; otherwise archive it."""
        parent, _, name = path.rpartition("/")
        if self._made_in_this_run & {path, parent}:
            self._storage.remove(path)
            self._made_in_this_run.discard(path)
        elif self._storage.exists(path):
            self._storage.move(path, f"{self._archive}/{write_id}/{name}")

    def _record(self, version_number: int) -> str:
        return f"{self._control}/version-{version_number:012d}.json"

    def _staged(self, write_id: str) -> str:
        return f"{self._control}/staged-{write_id}"

    def _arriving(self, version: Version) -> str:
        return f"{self._control}/arriving-{version.write_id}"
