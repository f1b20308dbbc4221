"""Supported file formats, with reader and writer options for lossless round trips."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, nanvl, regexp_count
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

FORMATS = ("csv", "json", "parquet", "xml")

# XML files and CSV files with quoted line breaks are each read by a single task. Limiting the
# records per file keeps those tasks short regardless of dataset size.
UNSPLITTABLE_FILE_RECORDS = 1_000_000

# The CSV parser strips this character from the start of a task's first line, even mid-file.
_BYTE_ORDER_MARK = "\ufeff"

# Quotes are escaped by doubling. Without charToEscapeQuoteEscaping, reads drop a NUL next to a quote.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_ISO_TIMESTAMPS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "maxRecordsPerFile": str(UNSPLITTABLE_FILE_RECORDS),
    },
    "json": _ISO_TIMESTAMPS,
    # High-cardinality IDs and names overflow Parquet's dictionaries and compress poorly with Snappy.
    "parquet": {"compression": "zstd"},
    "xml": {
        **_ISO_TIMESTAMPS,
        "rowTag": "row",
        "maxRecordsPerFile": str(UNSPLITTABLE_FILE_RECORDS),
    },
}

READ_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "mode": "FAILFAST",
        "multiLine": "true",
        "enforceSchema": "false",
        # Nulls are written as empty fields and empty strings as "". The reader distinguishes them
        # only if nullValue is a sentinel that never occurs in the data.
        "nullValue": uuid.uuid4().hex,
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
    "xml": {"mode": "FAILFAST", "rowTag": "row", "ignoreSurroundingSpaces": "false"},
}


def normalize_format(name: str) -> str:
    """Return the lowercase format name, raising ``ValueError`` if it is unsupported."""
    if name.lower() not in FORMATS:
        raise ValueError(
            f"Unknown file format {name!r}; use one of {', '.join(FORMATS)}"
        )
    return name.lower()


def get_external_read_options(file_format: str) -> dict[str, str]:
    """Return reader options for external files, whose line endings must be auto-detected."""
    options = READ_OPTIONS[normalize_format(file_format)]
    return {name: value for name, value in options.items() if name != "lineSep"}


def read_external_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read files from external tools, converting NaN (their usual missing value marker) to null.

    For CSV, ``schema`` is matched to the header by name. Without a schema, types are inferred at
    the cost of an extra pass. ``options`` are passed to Spark's reader, e.g. ``rowTag`` for XML or
    ``mode`` to tolerate malformed records. Large CSV files are split across tasks unless a quoted
    field contains a line break; set ``multiLine`` explicitly to skip the scan that checks for this.
    """
    file_format = normalize_format(file_format)
    read_options = get_external_read_options(file_format)
    if (
        file_format == "csv"
        and "multiLine" not in options
        and _can_split_by_line(spark, path)
    ):
        read_options["multiLine"] = "false"
    read_options |= options
    load = partial(spark.read.load, path, file_format, **read_options)
    if schema is None:
        df = load(inferSchema=True)
    elif file_format == "csv":
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        ordered_fields = [
            declared_schema[f.name] if f.name in declared_schema.names else f
            for f in load().schema
        ]
        df = load(StructType(ordered_fields))
    else:
        df = load(schema)
    float_fields = [
        f for f in df.schema if isinstance(f.dataType, FloatType | DoubleType)
    ]
    return df.withColumns(
        {
            f.name: nanvl(column_named(f.name), lit(None).cast(f.dataType))
            for f in float_fields
        }
    )


def is_single_line_csv(fields: Sequence[StructField], file_format: str) -> Column:
    """Return a predicate for whether a row of ``fields`` round-trips as CSV without ``multiLine``.

    Column names and values must not contain a line break or byte order mark. Single-column rows
    are excluded because they can produce blank lines, which the reader skips.
    """
    if file_format != "csv" or len(fields) < 2:
        return lit(False)
    names = lit("".join(field.name for field in fields))
    text_columns = [
        f.name for f in fields if isinstance(f.dataType, StringType | BinaryType)
    ]
    values = concat_ws(
        "", *[column_named(name).cast("string") for name in text_columns]
    )
    unsafe_chars = ("\n", "\r", _BYTE_ORDER_MARK)
    return ~reduce(
        or_, [text.contains(char) for text in (names, values) for char in unsafe_chars]
    )


def quoted_name(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that it can contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return the column with this exact name, treating dots and backticks literally."""
    return col(quoted_name(name))


def _can_split_by_line(spark: SparkSession, path: str) -> bool:
    """Return whether splitting yields more tasks than files and every line is a complete record."""
    lines = spark.read.text(path)
    if lines.rdd.getNumPartitions() <= len(lines.inputFiles()):
        return False
    has_unclosed_quote = regexp_count("value", lit('"')) % 2 == 1
    return lines.filter(
        has_unclosed_quote | col("value").startswith(_BYTE_ORDER_MARK)
    ).isEmpty()
