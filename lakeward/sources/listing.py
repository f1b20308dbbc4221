"""Distributed file listing and checksum computation.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, and can't load a file
larger than 2 GB. An inventory must cover every file, so these functions use ``pyarrow.fs`` instead.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    substr,
    timestamp_micros,
    udf,
    xxhash64,
)

from lakeward.functions.dates import to_utc_timestamp_ntz
from lakeward.operators.relational import union_by_name
from lakeward.sources.storage import Storage
from lakeward.workspace import checkpoint_and_measure, create_small_dataframe

_ENTRY_SCHEMA = (
    "path string, is_folder boolean, file_size bigint, modified_nanos bigint"
)
_BATCH_ROWS = 10_000
_READ_BYTES = 8 * 1024 * 1024


def list_files(
    spark: SparkSession, folder: str, subfolders: Sequence[str] = ("",)
) -> DataFrame:
    """Recursively list the files in a zone folder, optionally limited to ``subfolders``.

    Returns the ``landing_files`` metadata columns plus ``file_size``. A rewritten file gets a new ID.
    """
    fs, root = get_executor_file_system(Storage(spark, folder))
    modified_at = timestamp_micros(expr("modified_nanos div 1000"))
    return _walk(
        spark, fs, [f"{root}/{name}".rstrip("/") for name in subfolders]
    ).select(
        xxhash64("path", "modified_nanos", "file_size").alias("file_id"),
        lit(root.rpartition("/")[2]).alias("bucket_name"),
        substr("path", lit(len(root) + 2)).alias("object_name"),
        to_utc_timestamp_ntz(modified_at).alias("uploaded_at"),
        "file_size",
    )


def list_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """List all files in a zone folder, using the ``inventory.describe_uploads`` schema.

    ``file_hash`` is computed only when referenced, by reading each file in chunks on an executor.
    """
    fs, root = get_executor_file_system(Storage(spark, folder))

    def compute_checksum(object_name: str) -> str:
        digest = hashlib.sha256()
        with fs.open_input_stream(f"{root}/{object_name}", compression=None) as stream:
            while chunk := stream.read(_READ_BYTES):
                digest.update(chunk)
        return digest.hexdigest()

    file_hash = udf(compute_checksum, "string", useArrow=True)("object_name")
    return repartition_listing(list_files(spark, folder)).withColumn(
        "file_hash", file_hash
    )


def repartition_listing(files_df: DataFrame) -> DataFrame:
    """Repartition a listing across all cores, since each small row triggers a costly file read."""
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "object_name"
    )


def get_executor_file_system(storage: Storage) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and root path that executors use to access ``storage``."""
    if storage.root.startswith("file:"):
        return LocalFileSystem(), storage.root_path
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", storage.root))


def _walk(spark: SparkSession, fs: FileSystem, roots: Sequence[str]) -> DataFrame:
    """List files breadth-first, distributing each level's folders across the cluster."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = fs.get_file_info(FileSelector(folder, allow_not_found=True))
            columns = {
                "path": pa.array([e.path for e in entries], pa.string()),
                "is_folder": pa.array(
                    [e.type == FileType.Directory for e in entries], pa.bool_()
                ),
                "file_size": pa.array([e.size for e in entries], pa.int64()),
                "modified_nanos": pa.array([e.mtime_ns for e in entries], pa.int64()),
            }
            yield from pa.table(columns).to_batches(_BATCH_ROWS)

    folders_df = create_small_dataframe(spark, zip(roots), "path string")
    folder_count = len(roots)
    file_dfs = []
    while folder_count:
        num_partitions = min(folder_count, spark.sparkContext.defaultParallelism)
        entries_df, metrics = checkpoint_and_measure(
            folders_df.repartition(num_partitions).mapInArrow(
                list_folders, _ENTRY_SCHEMA
            ),
            folders=count_if("is_folder"),
        )
        file_dfs.append(entries_df.filter(~col("is_folder")))
        folders_df = entries_df.filter("is_folder").select("path")
        folder_count = metrics["folders"]
    return union_by_name(*file_dfs)
