"""Read folders of text files into the ``landing_files`` or ``govern_documents`` schema.

Files come from a full listing and are read on the executors, so empty files and names starting
with ``_`` or ``.`` are included, and record-oriented files can be of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StructType

from lakeward.functions.dates import to_utc_timestamp_ntz
from lakeward.sources.listing import (
    repartition_listing,
    list_files,
    get_executor_file_system,
)
from lakeward.sources.storage import Storage

# Approximate chunk size for splitting record-oriented files.
PIECE_BYTES = 8 * 2**20
# Size limit for a single value. Larger documents are reported and larger records are split.
MAX_VALUE_BYTES = 256 * 2**20

_CONTROL_FILE = r"(^|/)(\.[^/]+\.crc|_SUCCESS|_[^/]+\.draft)\z"

FileSplitter = Callable[[pa.NativeFile, int], Iterator[bytes | None]]
"""A callable that takes an open file and its size and yields independently parseable chunks."""


def whole_document(stream: pa.NativeFile, size: int) -> Iterator[bytes | None]:
    """Yield the whole file as a single chunk, or None if it exceeds ``MAX_VALUE_BYTES``."""
    yield stream.read() if size <= MAX_VALUE_BYTES else None


def make_file_splitter(
    find_record_boundary: Callable[[bytes], int], header: bytes = b""
) -> FileSplitter:
    """Build a record-boundary splitter that prepends ``header`` to chunks after the first."""

    def split_file(stream: pa.NativeFile, size: int) -> Iterator[bytes]:
        prefix, buffer = b"", stream.read(PIECE_BYTES)
        while block := stream.read(PIECE_BYTES):
            if end := find_record_boundary(buffer) or _get_fallback_split_offset(
                buffer
            ):
                yield prefix + buffer[:end]
                prefix = header if buffer[:end].strip(b"\r\n") else prefix
            buffer = buffer[end:] + block
        yield prefix + buffer

    return split_file


def end_of_lines(text: bytes) -> int:
    """Return the offset just past the last newline in ``text``, or 0 if there is none."""
    return text.rfind(b"\n") + 1


def read_file_bodies(
    files: DataFrame, folder: str, splitter: FileSplitter = whole_document
) -> DataFrame:
    """Add a ``body`` column to the ``list_files`` result for ``folder``, with one row per chunk."""
    file_system, root = get_executor_file_system(Storage(files.sparkSession, folder))

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, bodies, buffered_bytes = [], [], 0
            for row_index, (name, size) in enumerate(
                zip(batch["object_name"], batch["file_size"])
            ):
                with file_system.open_input_stream(
                    f"{root}/{name}", compression=None
                ) as stream:
                    for chunk in splitter(stream, size.as_py()):
                        row_indices.append(row_index)
                        bodies.append(
                            None if chunk is None else chunk.decode(errors="replace")
                        )
                        buffered_bytes += len(chunk or b"")
                        if buffered_bytes >= PIECE_BYTES:
                            yield _append_body_column(batch, row_indices, bodies)
                            row_indices, bodies, buffered_bytes = [], [], 0
            yield _append_body_column(batch, row_indices, bodies)

    schema = StructType(list(files.schema)).add("body", "string")
    return repartition_listing(files).mapInArrow(read_batches, schema).drop("file_size")


def read_documents(
    spark: SparkSession, folder: str, subfolders: Sequence[str] = ("",)
) -> DataFrame:
    """Recursively read JSON documents from a govern zone folder. A missing folder yields no rows.

    ``.jsonl`` and ``.txt`` files contain one document per line. Any other file is a single
    document. Checksum files, success markers and drafts left by writers are skipped.
    """
    files = list_files(spark, folder, subfolders).filter(
        ~col("object_name").rlike(_CONTROL_FILE)
    )
    is_line_delimited = col("object_name").rlike(r"\.(jsonl|txt)\z")
    whole_files = read_file_bodies(files.filter(~is_line_delimited), folder)
    lines = split(regexp_replace("body", r"\n\z", ""), "\n")
    jsonl_chunks = read_file_bodies(
        files.filter(is_line_delimited), folder, make_file_splitter(end_of_lines)
    )
    return _as_documents(
        whole_files.unionByName(jsonl_chunks.withColumn("body", explode(lines)))
    )


def scan_internal_documents(
    spark: SparkSession, folder: str, subfolders: Sequence[str]
) -> DataFrame:
    """Read ``.json`` documents written by this library using Spark's much faster native file scan.

    The scan skips empty and hidden files, which the library never writes.
    """
    storage = Storage(spark, folder)
    scan = partial(spark.read.text, wholetext=True, recursiveFileLookup=True)
    files = scan(
        [storage.uri(n) for n in subfolders if storage.exists(n)],
        pathGlobFilter="*.json",
    )
    encoded_path = regexp_replace("_metadata.file_path", r"^[^:/]+:(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return _as_documents(
        files.select(
            substr(path, lit(len(storage.root_path) + 2)).alias("object_name"),
            to_utc_timestamp_ntz(col("_metadata.file_modification_time")).alias(
                "uploaded_at"
            ),
            col("value").alias("body"),
        )
    )


def _as_documents(files: DataFrame) -> DataFrame:
    return files.select(
        xxhash64("object_name", "body").alias("document_id"),
        col("object_name").alias("doc_path"),
        col("uploaded_at").alias("stored_at"),
        "body",
    )


def _get_fallback_split_offset(text: bytes) -> int:
    """Return a forced split offset for text with no complete record, or 0 below the size limit."""
    return 0 if len(text) < MAX_VALUE_BYTES else end_of_lines(text) or len(text)


def _append_body_column(
    batch: pa.RecordBatch, rows: list[int], bodies: list[str | None]
) -> pa.RecordBatch:
    selected_rows = batch.take(pa.array(rows, pa.int32()))
    return selected_rows.append_column("body", pa.array(bodies, pa.string()))
