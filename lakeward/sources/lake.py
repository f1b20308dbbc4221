"""Read and write datasets organized into zones under one root, cataloging every write."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from contextlib import ExitStack
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from lakeward.operators.changes import Upsert
from lakeward.operators.relational import union_by_name
from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.folders import scan_internal_documents
from lakeward.sources.formats import (
    READ_OPTIONS,
    WRITE_OPTIONS,
    column_named,
    is_single_line_csv,
    read_external_files,
)
from lakeward.sources.journal import SECTIONS, Journal, utc_now
from lakeward.sources.storage import Storage
from lakeward.sources.versions import DatasetFiles, Load, Version, parse_partition_value
from lakeward.workspace import run_concurrently

Partitions = Collection[str | None]

# After a merge, every task holds rows from every partition. Above this partition count, rows are
# rebalanced before writing to avoid small files; Spark splits any large partitions.
_MAX_FILES_PER_TASK = 8


def get_partition_values(df: DataFrame, dataset: Dataset) -> set[str | None]:
    """Return the distinct values of the dataset's partition column in ``df``, as strings."""
    values = df.select(col(dataset.partition_by).cast("string")).distinct()
    return {row[0] for row in values.collect()}


class Lake:
    """Reads and writes the datasets under ``root``, which can be any path or URI Spark can access.

    A write stages its rows, commits them, moves them into the dataset's folder, and finally records
    metadata in the govern zone. Each dataset supports one writer at a time. After a dataset is
    overwritten, DataFrames previously read from it must be reloaded.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.storage = Storage(spark, root)
        self.journal = Journal(self.storage)
        self._handled: dict[Dataset, DatasetFiles] = {}

    def version(self, dataset: Dataset) -> Version:
        """Return the dataset's current version, whose number is 0 before the first write."""
        return self._files(dataset).current_version()

    def exists(self, dataset: Dataset) -> bool:
        """Return whether the dataset exists in storage or has a committed version."""
        return self.storage.exists(dataset.path) or self.version(dataset).number > 0

    def is_stale(self, dataset: Dataset) -> bool:
        """Return whether the dataset is missing or the lake has since written one of its sources."""
        version = self.version(dataset)
        return not version.number or version.source_writes != self._source_writes(
            dataset
        )

    def partitions(self, dataset: Dataset) -> set[str | None]:
        """Return the stored partition values as strings."""
        locations = self._files(dataset).locations(self.version(dataset))
        return {
            parse_partition_value(folder)
            for folders in locations.values()
            for folder in folders
        }

    def read(self, dataset: Dataset, partitions: Partitions | None = None) -> DataFrame:
        """Read the dataset's current rows, optionally limited to ``partitions``.

        An externally written file or folder of part files at the dataset's path is read as is.
        """
        version = self.version(dataset)
        if version.number:
            df = self._scan(dataset, version, partitions)
            return Upsert(**version.upsert).resolve(df) if version.change_rows else df
        if not self.storage.exists(dataset.path):
            raise FileNotFoundError(
                f"{dataset.path} is not in the lake at {self.storage.root}"
            )
        uri = self.storage.uri(dataset.path)
        return read_external_files(self.spark, uri, dataset.file_format, dataset.schema)

    def documents(self) -> DataFrame:
        """Read the catalog, lineage and quality documents written by the lake."""
        return scan_internal_documents(
            self.spark, self.storage.uri(Zone.METADATA), SECTIONS
        )

    def write(self, df: DataFrame, dataset: Dataset) -> Version:
        """Overwrite the dataset with ``df``, creating its zone if needed."""
        self._refuse_own_input(df, dataset)
        return self._publish(dataset, self._stage(df, dataset, self.recover(dataset)))

    def write_all(self, dataframes: Mapping[Dataset, DataFrame]) -> list[Version]:
        """Overwrite several datasets concurrently. If staging any of them fails, none is committed."""
        with ExitStack() as stack:
            write_tasks = []
            for dataset, df in dataframes.items():
                self._refuse_own_input(df, dataset)
                base = self.recover(dataset)
                staging_target = stack.enter_context(self._files(dataset).staging())
                write_tasks.append(
                    partial(self._fill, *staging_target, df, dataset, base)
                )
            staged_versions = run_concurrently(self.spark, *write_tasks)
        publish_tasks = [
            partial(self._publish, *pair) for pair in zip(dataframes, staged_versions)
        ]
        return run_concurrently(self.spark, *publish_tasks)

    def append(
        self, df: DataFrame, dataset: Dataset, load: Load | None = None
    ) -> Version:
        """Append rows without modifying existing data. Replaying a ``load`` is a no-op."""
        return self.replace_partitions(df, dataset, (), load)

    def replace_partitions(
        self,
        df: DataFrame,
        dataset: Dataset,
        partitions: Partitions,
        load: Load | None = None,
    ) -> Version:
        """Overwrite the given ``partitions`` with ``df``. Replaying a ``load`` is a no-op."""
        base = self.recover(dataset)
        if base.includes(load):
            return base
        staged_version = self._stage_beside(df, dataset, base, partitions)
        return self._publish(dataset, staged_version.with_load(load))

    def merge(
        self,
        changes: DataFrame,
        dataset: Dataset,
        merge_fn: Callable[[DataFrame], DataFrame],
        load: Load | None = None,
    ) -> Version:
        """Apply ``merge_fn`` to the union of existing rows and ``changes``, and write the result.

        Only partitions affected by ``changes`` are read and rewritten, so ``merge_fn`` must not
        move rows between partitions. Replaying a ``load`` is a no-op; ``load`` can be omitted
        if ``merge_fn`` already deduplicates rows.
        """
        base = self.recover(dataset)
        if base.includes(load):
            return base
        affected_partitions = (
            get_partition_values(changes, dataset) if dataset.partition_by else None
        )
        combined_df = (
            self._scan(dataset, base, affected_partitions).unionByName(changes)
            if base.number
            else changes
        )
        merged_df = merge_fn(combined_df)
        if affected_partitions is None:
            return self._publish(
                dataset, self._stage(merged_df, dataset, base).with_load(load)
            )
        if len(affected_partitions) > _MAX_FILES_PER_TASK:
            merged_df = merged_df.hint("rebalance", dataset.partition_by)
        staged_version = self._stage_beside(
            merged_df, dataset, base, affected_partitions
        )
        return self._publish(dataset, staged_version.with_load(load))

    def upsert(
        self, changes: DataFrame, dataset: Dataset, load: Load | None = None
    ) -> Version:
        """Apply ``changes`` using the dataset's ``upsert`` rule, at a cost proportional to their size.

        Uses merge-on-read: changes are appended and ``read`` resolves them. The dataset is fully
        rewritten only once pending changes make up half the stored rows, which caps amortized write
        amplification at 3x. Call ``compact`` before external tools read the dataset.
        """
        base = self.recover(dataset)
        if base.includes(load) or 2 * base.change_rows >= base.row_count:
            return self.merge(changes, dataset, dataset.upsert.resolve, load)
        staged_version = self._stage_beside(
            dataset.upsert.resolve(changes), dataset, base, ()
        )
        change_rows = base.change_rows + staged_version.row_count - base.row_count
        return self._publish(
            dataset, replace(staged_version, change_rows=change_rows).with_load(load)
        )

    def compact(self, dataset: Dataset) -> Version:
        """Rewrite the dataset to resolve pending upserts and compact small files.

        Datasets tagged ``append_only`` are rejected, as streaming readers would reprocess the rows.
        """
        base = self.recover(dataset)
        if base.tags.get("append_only"):
            raise ValueError(
                f"{dataset.path} is read as a stream, so its files must stay"
            )
        stored_dataset = replace(
            dataset, partition_by=base.partition_by, tags=base.tags
        )
        compacted_version = self._stage(self.read(dataset), stored_dataset, base)
        lineage = {
            "source_writes": base.source_writes,
            "transformation": base.transformation,
        }
        return self._publish(dataset, replace(compacted_version, **lineage))

    def recover(self, dataset: Dataset) -> Version:
        """Complete or discard an interrupted write, and return the current version.

        Called at the start of every write. Read-modify-write jobs should call it before reading
        the dataset.
        """
        files = self._files(dataset)
        version = files.current_version()
        if version.number:
            files.put_in_place(version)
            self.journal.record_write(dataset, version)
        elif self.storage.exists(dataset.path):
            raise FileExistsError(
                f"{dataset.path} is from another tool; it isn't replaced"
            )
        files.retire_abandoned()
        return version

    def superseded_folders(self, dataset: Dataset) -> list[str]:
        """List archived folders from earlier runs, for cleanup by an operator or lifecycle rule."""
        return self._files(dataset).archived()

    def _files(self, dataset: Dataset) -> DatasetFiles:
        return self._handled.setdefault(
            dataset, DatasetFiles(self.storage, dataset.path)
        )

    def _source_writes(self, dataset: Dataset) -> dict[str, str]:
        """Map source paths to their current write IDs. Sources not in this lake get no lineage."""
        existing_sources = filter(self.exists, dataset.sources)
        return {
            source.path: self.version(source).write_id for source in existing_sources
        }

    def _scan(
        self, dataset: Dataset, version: Version, partitions: Partitions | None
    ) -> DataFrame:
        schema = (
            StructType.fromDDL(dataset.schema) if dataset.schema else version.schema
        )
        scans = []
        for base_path, folders in self._files(dataset).locations(version).items():
            paths = [
                self.storage.uri(folder)
                for folder in folders
                if partitions is None or parse_partition_value(folder) in partitions
            ]
            options = {
                **READ_OPTIONS[dataset.file_format],
                "basePath": self.storage.uri(base_path),
            }
            if version.splits_by_line:
                options["multiLine"] = "false"
            scans.append(
                self.spark.read.load(paths, dataset.file_format, schema, **options)
            )
        if not scans:
            raise FileNotFoundError(
                f"The files of {dataset.path} have been taken out of the lake"
            )
        return union_by_name(*scans).select(*map(column_named, schema.names))

    def _stage(self, df: DataFrame, dataset: Dataset, base: Version) -> Version:
        with self._files(dataset).staging() as staging_target:
            return self._fill(*staging_target, df, dataset, base)

    def _fill(
        self, write_id: str, uri: str, df: DataFrame, dataset: Dataset, base: Version
    ) -> Version:
        """Write ``df`` to ``uri`` and return the version after ``base``, holding only those rows."""
        source_writes = self._source_writes(dataset)
        observation = Observation()
        data_fields = [
            field for field in df.schema if field.name != dataset.partition_by
        ]
        single_line_count = count_if(
            is_single_line_csv(data_fields, dataset.file_format)
        ).alias("lines")
        df.observe(observation, count("*").alias("rows"), single_line_count).write.save(
            uri,
            dataset.file_format,
            partitionBy=dataset.partition_by,
            **WRITE_OPTIONS[dataset.file_format],
        )
        metrics = observation.get
        return Version(
            number=base.number + 1,
            write_id=write_id,
            written_at=utc_now(),
            row_count=metrics["rows"],
            schema_json=df.schema.jsonValue(),
            partition_by=dataset.partition_by,
            tags=dataset.catalog_tags,
            transformation=dataset.transformation,
            loads=base.loads,
            source_writes=source_writes,
            upsert=dataset.upsert and asdict(dataset.upsert),
            splits_by_line=dataset.file_format == "csv"
            and metrics["lines"] == metrics["rows"],
        )

    def _stage_beside(
        self,
        df: DataFrame,
        dataset: Dataset,
        base: Version,
        replaced_partitions: Partitions,
    ) -> Version:
        """Stage a version that adds ``df`` to ``base`` and drops its ``replaced_partitions``."""
        if not base.number:
            return self._stage(df, dataset, base)
        if _column_types(df.schema) != _column_types(base.schema):
            raise ValueError(
                f"{dataset.path} holds {base.schema.simpleString()}, "
                f"but the load has {df.schema.simpleString()}"
            )
        existing_folders = (
            self.storage.subfolders(dataset.path) if replaced_partitions else []
        )
        replaced_folders = [
            name
            for name in existing_folders
            if parse_partition_value(name) in replaced_partitions
        ]
        aligned_df = df.select(*map(column_named, base.schema.names))
        staged_version, replaced_row_count = run_concurrently(
            self.spark,
            partial(self._stage, aligned_df, dataset, base),
            lambda: (
                self._scan(dataset, base, replaced_partitions).count()
                if replaced_folders
                else 0
            ),
        )
        return replace(
            staged_version,
            replaced=replaced_folders,
            row_count=base.row_count - replaced_row_count + staged_version.row_count,
            splits_by_line=base.splits_by_line and staged_version.splits_by_line,
        )

    def _publish(self, dataset: Dataset, version: Version) -> Version:
        files = self._files(dataset)
        files.commit(version)
        files.put_in_place(version)
        self.journal.record_write(dataset, version)
        return version

    def _refuse_own_input(self, df: DataFrame, dataset: Dataset) -> None:
        """Reject a write that overwrites its own input, because retries would not be idempotent."""
        if any(self.storage.is_under(uri, dataset.path) for uri in df.inputFiles()):
            raise ValueError(
                f"Refusing to overwrite {dataset.path}, which the same write reads"
            )


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
