"""Declarative definitions of data lake datasets."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import KW_ONLY, dataclass, field
from pathlib import PurePosixPath
from typing import Any

from lakeward.operators.changes import Upsert
from lakeward.sources.formats import normalize_format

# Path segments that Spark won't treat as hidden or as globs, and that can't escape the lake root.
_NAME_PART_PATTERN = r"[^\W_][\w .,+&@()'-]*"

# Data classification levels, from least to most restrictive.
DATA_CLASSES = ("public", "internal", "confidential", "restricted")


class Zone:
    """Zone names. Each zone is a directory under the lake root."""

    RAW = "raw-ingestion-zone"
    PROCESS = "process-zone"
    ACCESS = "access-zone"
    METADATA = "govern-zone-metadata"
    SECURITY = "govern-zone-security"


@dataclass(frozen=True)
class Dataset:
    """A table in a zone, identified by the zone and a name such as ``sales/transactions.csv``.

    Attributes:
        tags: Free-form facts that are catalogued with every write.
        sources: The datasets it is made from; every write logs a lineage edge from each.
        transformation: What those edges say was done.
        schema: DDL to read it with, instead of the schema it was written with.
        partition_by: A column with a bounded number of values, none of them empty text.
        upsert: The rule by which ``Lake.upsert`` applies changes to it.
        file_format: One of ``FORMATS`` in any case; by default the name's extension.
    """

    zone: str
    name: str
    _: KW_ONLY
    tags: Mapping[str, Any] = field(default_factory=dict, compare=False)
    sources: tuple[Dataset, ...] = field(default=(), compare=False)
    transformation: str | None = field(default=None, compare=False)
    schema: str | None = field(default=None, compare=False)
    partition_by: str | None = field(default=None, compare=False)
    upsert: Upsert | None = field(default=None, compare=False)
    file_format: str = field(default="", compare=False)

    def __post_init__(self) -> None:
        if not re.fullmatch(
            rf"{_NAME_PART_PATTERN}(?:/{_NAME_PART_PATTERN})+", self.path
        ):
            raise ValueError(f"{self.path!r} is not a usable dataset name")
        extension = PurePosixPath(self.name).suffix.removeprefix(".")
        object.__setattr__(
            self, "file_format", normalize_format(self.file_format or extension)
        )

    @property
    def path(self) -> str:
        """The dataset path, relative to the lake root."""
        return f"{self.zone}/{self.name}"

    @property
    def stewardship(self) -> dict[str, Any]:
        """The owner and classification tags, inherited from the most restricted source if unset."""
        source_tags = [source.stewardship for source in self.sources]
        inherited = max(source_tags, key=_classification_rank, default={})
        override_keys = self.tags.keys() & {"data_owner", "data_classification"}
        return {**inherited, **{key: self.tags[key] for key in sorted(override_keys)}}

    @property
    def catalog_tags(self) -> dict[str, Any]:
        """The tags recorded in the catalog on every write."""
        return {**self.tags, **self.stewardship}


def _classification_rank(tags: Mapping[str, Any]) -> int:
    classification = str(tags.get("data_classification")).lower()
    return DATA_CLASSES.index(classification) if classification in DATA_CLASSES else -1
