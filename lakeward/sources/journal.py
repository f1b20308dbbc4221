"""Record lake metadata as JSON documents in the govern zones.

Every document has a unique file name, so similar dataset names or two runs in the same second
cannot cause overwrites.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.storage import Storage, generate_unique_name
from lakeward.sources.versions import Version

SECTIONS = ("metadata", "lineage", "quality")
JOURNAL_FOLDERS = (
    *[f"{Zone.METADATA}/{name}" for name in (*SECTIONS, "runs")],
    f"{Zone.SECURITY}/access_records",
)


def utc_now() -> str:
    """Return the current UTC time in the ISO 8601 format used by journal documents."""
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")


class Journal:
    """Writes catalog entries, lineage edges, quality runs, audit records and run progress."""

    def __init__(self, storage: Storage) -> None:
        self._storage = storage

    def record_write(self, dataset: Dataset, version: Version) -> None:
        """Write a version's catalog entry and one lineage edge per source. This is idempotent."""
        stem = f"{dataset.zone}/{_file_stem(dataset.name)}-{version.write_id}"
        if self._storage.exists(f"{Zone.METADATA}/metadata/{stem}.json"):
            return
        catalog_entry = {
            "source_bucket": dataset.zone,
            "object_name": dataset.name,
            "uploaded_at": version.written_at,
            "format": dataset.file_format,
            "rows": version.row_count,
            "columns": version.schema.names,
            "column_types": {f.name: f.dataType.simpleString() for f in version.schema},
        }
        for position, source in enumerate(version.source_writes, start=1):
            edge = {
                "timestamp": version.written_at,
                "source": _to_object_ref(source),
                "target": _to_object_ref(dataset.path),
                "transformation": version.transformation,
            }
            self._store(f"{Zone.METADATA}/lineage/{stem}-{position}", edge)
        self._store(
            f"{Zone.METADATA}/metadata/{stem}", {**version.tags, **catalog_entry}
        )

    def record_quality_run(
        self,
        dataset_name: str,
        row_count: int,
        checks: Sequence[Mapping[str, Any]],
        validated_dataset: Dataset | None = None,
    ) -> None:
        """Append a validation run to the quality history, linked to ``validated_dataset`` if set."""
        run = {
            "dataset": dataset_name,
            "source_bucket": validated_dataset and validated_dataset.zone,
            "object_name": validated_dataset and validated_dataset.name,
            "timestamp": utc_now(),
            "row_count": row_count,
            "checks": checks,
        }
        self._store(
            f"{Zone.METADATA}/quality/{_file_stem(dataset_name)}-{generate_unique_name()}",
            run,
        )

    def record_access(self, dataset: Dataset, user_name: str, **details: Any) -> None:
        """Write an audit record for a dataset read by ``user_name``."""
        audit_record = {
            **details,
            "timestamp": utc_now(),
            "user_name": user_name,
            "dataset": _to_object_ref(dataset.path),
        }
        self._store(
            f"{Zone.SECURITY}/access_records/{generate_unique_name()}", audit_record
        )

    def record_finished(self, run_id: str, stage: str) -> None:
        """Mark a run's stage as complete, meaning all its datasets are written and cataloged."""
        self._store(_stage_stem(run_id, stage), {"timestamp": utc_now()})

    def has_finished(self, run_id: str, stage: str) -> bool:
        """Return whether the stage is complete and can be skipped when the run restarts."""
        return self._storage.exists(f"{_stage_stem(run_id, stage)}.json")

    def _store(self, stem: str, document: Mapping[str, Any]) -> None:
        self._storage.create_text(f"{stem}.json", json.dumps(document, default=str))


def _to_object_ref(path: str) -> dict[str, str]:
    bucket, _, name = path.partition("/")
    return {"bucket": bucket, "object": name}


def _stage_stem(run_id: str, stage: str) -> str:
    return f"{Zone.METADATA}/runs/{quote(run_id, safe='')}-{stage}"


def _file_stem(name: str) -> str:
    return re.sub(r"[\W_]+", "-", name)
