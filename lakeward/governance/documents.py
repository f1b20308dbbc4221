"""Parse the govern zone's JSON documents into DataFrames.

``parse_documents`` decodes each document once. The other functions take its result, so a job that
needs several of them can persist it. Unparseable documents are skipped and can be listed; they
never supersede an earlier document or fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    exists,
    isnull,
    lit,
    map_entries,
    map_filter,
    regexp_extract,
    schema_of_variant,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType, TimestampNTZType

from lakeward.functions.evaluation import with_pushdown_barrier
from lakeward.functions.json_text import decode_object, decode_value, encode_object
from lakeward.functions.text import (
    DATE_PATTERN,
    FRACTION_PATTERN,
    TIME_PATTERN,
    parse_value,
)
from lakeward.governance.quality import explode_checks
from lakeward.operators.relational import all_not_null, get_latest_records
from lakeward.sources import schemas
from lakeward.sources.journal import SECTIONS

UNKNOWN = "unknown"
EDGE_COLUMNS = ("source_bucket", "source_object", "target_bucket", "target_object")

# Combined schema of the three document types. Nested values stay JSON text until they are needed.
_DOCUMENT_SCHEMA = (
    "source_bucket string, object_name string, description string, data_classification string, "
    "format string, rows variant, columns string, "
    "source string, target string, transformation string, "
    "dataset string, timestamp string, row_count variant, checks string"
)
_CHECKS_SCHEMA = (
    "array<struct<check string, column string, passed boolean, details string>>"
)

# System-generated keys of a metadata document; all other keys are free-form tags.
_SYSTEM_KEYS = (
    "source_bucket",
    "object_name",
    "uploaded_at",
    "format",
    "rows",
    "columns",
    "column_types",
)


def parse_documents(documents: DataFrame, *sections: str) -> DataFrame:
    """Add each document's ``section`` and its decoded ``content``, which is null if unparseable.

    Documents outside ``sections`` (all three by default) are filtered out. Only metadata documents
    keep their ``body``, which is needed for their free-form tags.
    """
    section = regexp_extract("doc_path", f"^({'|'.join(sections or SECTIONS)})/", 1)
    return (
        documents.withColumn("section", section)
        .filter(col("section") != "")
        .withColumn(
            "content",
            with_pushdown_barrier(decode_object(col("body"), _DOCUMENT_SCHEMA)),
        )
        .withColumn("body", when(col("section") == "metadata", col("body")))
    )


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Return documents that yield no record, with the ``problem``: unreadable or incomplete."""
    section = col("section")
    is_incomplete_edge = exists(
        array(*_extract_edge_columns()), lambda name: name.isNull()
    )
    is_incomplete_run = ~all_not_null("content.dataset", "content.timestamp")
    problem = when(isnull("content"), "unreadable").when(
        ((section == "lineage") & is_incomplete_edge)
        | ((section == "quality") & is_incomplete_run),
        "incomplete",
    )
    return parsed.select(
        "section", "document_id", "doc_path", "stored_at", problem.alias("problem")
    ).filter(all_not_null("problem"))


def extract_catalog_records(parsed: DataFrame) -> DataFrame:
    """Return one row per metadata document, with its ``body``. Missing names become ``unknown``."""
    return _filter_readable(parsed, "metadata").select(
        coalesce("content.source_bucket", lit(UNKNOWN)).alias("source_bucket"),
        coalesce("content.object_name", lit(UNKNOWN)).alias("object_name"),
        "document_id",
        "stored_at",
        "content.description",
        "content.data_classification",
        col("content.format").alias("file_format"),
        _parse_json_integer(col("content.rows")).alias("row_count"),
        decode_value("content.columns", "array<string>").alias("column_names"),
        "body",
    )


def current_catalog(records: DataFrame) -> DataFrame:
    """Return the latest stored record per dataset, decoding ``tags`` only for those records."""
    latest_records = get_latest_records(
        records, ["source_bucket", "object_name"], ["stored_at", "document_id"]
    )
    body_map = decode_value("body", "map<string,string>")
    tags = map_filter(body_map, lambda key, _: ~key.isin(*_SYSTEM_KEYS))
    return latest_records.withColumn("tags", tags).drop("body")


def catalog_entries(parsed: DataFrame) -> DataFrame:
    """Convert metadata documents to the ``catalog_entries`` table schema.

    ``uploaded_at`` falls back to ``stored_at`` if it is missing or unparseable.
    """
    tags_type = StructType.fromDDL(schemas.CATALOG_ENTRIES)["tags"].dataType
    details = decode_value("body", "uploaded_at string, column_types string")
    column_types = map_entries(
        decode_value(details["column_types"], "map<string,string>")
    )
    return _filter_readable(parsed, "metadata").select(
        col("document_id").alias("entry_id"),
        "content.source_bucket",
        "content.object_name",
        coalesce(_time(details["uploaded_at"]), "stored_at").alias("uploaded_at"),
        col("content.format").alias("file_format"),
        _parse_json_integer(col("content.rows")).alias("row_count"),
        column_types.cast("array<struct<column_name string, data_type string>>").alias(
            "column_types"
        ),
        decode_value("body", tags_type).alias("tags"),
    )


def lineage_records(parsed: DataFrame) -> DataFrame:
    """Return one row per lineage document with a fully specified source and target."""
    return (
        _filter_readable(parsed, "lineage")
        .select(
            *_extract_edge_columns(),
            col("stored_at").alias("logged_at"),
            "content.transformation",
            col("document_id").alias("record_id"),
        )
        .filter(all_not_null(*EDGE_COLUMNS))
    )


def quality_runs(parsed: DataFrame) -> DataFrame:
    """Convert complete quality documents to the ``quality_runs`` table schema.

    ``object_name``, when present, is used as the dataset name to match the catalog and lineage.
    ``checked_at`` falls back to ``stored_at`` if the timestamp is unparseable.
    """
    resolved_columns = {
        "dataset": coalesce("object_name", "dataset"),
        "checked_at": coalesce("checked_at", "stored_at"),
    }
    return (
        _extract_raw_runs(parsed)
        .withColumns(resolved_columns)
        .drop("object_name", "stored_at")
    )


def build_quality_report(parsed: DataFrame) -> DataFrame:
    """Return one row per complete check in the quality documents of all past runs."""
    checks = explode_checks(_extract_raw_runs(parsed)).withColumnRenamed(
        "run_id", "document_id"
    )
    return checks.filter(all_not_null("check_type", "column_name", "passed", "details"))


def serialize_quality_runs(runs: DataFrame) -> DataFrame:
    """Serialize each quality run to a JSON ``body`` that round-trips without loss."""

    def to_document_check(check: Column) -> Column:
        renamed = struct(
            check["check_type"].alias("check"),
            check["column_name"].alias("column"),
            check["passed"].alias("passed"),
            check["details"].alias("details"),
        )
        return when(check.isNotNull(), renamed)

    body = encode_object(
        "dataset",
        col("checked_at").alias("timestamp"),
        "row_count",
        transform("checks", to_document_check).alias("checks"),
    )
    check_count = coalesce(array_size("checks"), lit(0))
    return runs.select("run_id", check_count.alias("check_count"), body.alias("body"))


def _filter_readable(parsed: DataFrame, section: str) -> DataFrame:
    return parsed.filter((col("section") == section) & all_not_null("content"))


def _extract_raw_runs(parsed: DataFrame) -> DataFrame:
    checks_type = StructType.fromDDL(schemas.QUALITY_RUNS)["checks"].dataType
    return (
        _filter_readable(parsed, "quality")
        .filter(all_not_null("content.dataset", "content.timestamp"))
        .select(
            col("document_id").alias("run_id"),
            "content.dataset",
            _time(col("content.timestamp")).alias("checked_at"),
            _parse_json_integer(col("content.row_count")).alias("row_count"),
            decode_value("content.checks", _CHECKS_SCHEMA)
            .cast(checks_type)
            .alias("checks"),
            "content.object_name",
            "stored_at",
        )
    )


def _time(text: Column) -> Column:
    return parse_value(
        text, TimestampNTZType(), f"{DATE_PATTERN}T{TIME_PATTERN}{FRACTION_PATTERN}"
    )


def _extract_edge_columns() -> list[Column]:
    return [
        decode_value(f"content.{endpoint}", "bucket string, object string")[
            field
        ].alias(f"{endpoint}_{field}")
        for endpoint in ("source", "target")
        for field in ("bucket", "object")
    ]


def _parse_json_integer(value: Column) -> Column:
    """Parse a JSON integer, returning null for any other value, including quoted digits."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
