"""Parse landing CSV, JSON Lines and XML files without failing the load on malformed records.

The functions take uploads with the ``landing_files`` schema. The three parsers return each record's
``SOURCE_FILE_COLUMNS`` and typed columns, plus ``problem`` and ``raw_text``, which are null for
valid records. The parsers do not shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    btrim,
    coalesce,
    col,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import FractionalType, StructField, StructType, TimestampNTZType

from lakeward.functions.csv_text import csv_fields, split_csv_records
from lakeward.functions.evaluation import with_pushdown_barrier
from lakeward.functions.json_text import decode_object
from lakeward.functions.text import (
    BOOLEAN_PATTERN,
    DATE_PATTERN,
    NUMBER_PATTERN,
    TIME_PATTERN,
    matches_pattern,
    parse_value,
)
from lakeward.operators.relational import aggregate

NOT_A_NUMBER = "NaN"

# Candidate types for schema inference, narrowest first, mapped to their value patterns.
INFERRED_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "double": NUMBER_PATTERN,
    "boolean": BOOLEAN_PATTERN,
}

SOURCE_FILE_COLUMNS = ("file_id", "bucket_name", "object_name", "uploaded_at")

_XML_BATCH_ROWS = 10_000
_XML_WHITESPACE = " \t\r\n"


def parse_csv(uploads: DataFrame, schema: str) -> DataFrame:
    """Parse CSV into one row per data record, mapping fields to ``schema`` by position.

    The header is skipped. Empty fields become null, as does NaN in fractional columns. ``problem``
    is set for records with the wrong field count or a value that is invalid for its type.
    """
    fields = StructType.fromDDL(schema).fields
    records = (
        uploads.select(
            *SOURCE_FILE_COLUMNS,
            posexplode(split_csv_records(col("body"))).alias("place", "raw_text"),
        )
        .filter(col("place") > 0)
        .withColumn("texts", with_pushdown_barrier(csv_fields(col("raw_text"))))
    )
    typed_columns = []
    error_reason = when(size("texts") != len(fields), "wrong number of fields")
    for position, field in enumerate(fields):
        raw_value = get("texts", position)
        null_tokens = (
            ("", NOT_A_NUMBER) if isinstance(field.dataType, FractionalType) else ("",)
        )
        has_value = ~raw_value.isin(*null_tokens)
        typed_columns.append(
            when(has_value, parse_value(raw_value, field.dataType)).alias(field.name)
        )
        error_reason = error_reason.when(
            has_value & isnull(field.name), f"invalid {field.name}"
        )
    return _with_problem_columns(
        records.select("*", *typed_columns), fields, error_reason
    )


def parse_json_lines(uploads: DataFrame, schema: str) -> DataFrame:
    """Parse each non-blank line into a row, setting ``problem`` unless it is a single JSON object.

    A value that is invalid for its type becomes null without affecting the rest of the record.
    """
    fields = StructType.fromDDL(schema).fields
    string_schema = ", ".join(f"`{field.name}` string" for field in fields)
    lines = (
        uploads.select(
            *SOURCE_FILE_COLUMNS, explode(split("body", r"\r?\n")).alias("raw_text")
        )
        .filter(col("raw_text").rlike(r"[^ \t]"))
        .withColumn(
            "texts",
            with_pushdown_barrier(decode_object(col("raw_text"), string_schema)),
        )
    )
    error_reason = when(isnull("texts"), "not a JSON object")
    return _with_problem_columns(
        lines.select("*", *_cast_fields(col("texts"), fields)), fields, error_reason
    )


def parse_xml(
    uploads: DataFrame, schema: str, row_tag: str, key_attribute: str = "id"
) -> DataFrame:
    """Return one row per ``row_tag`` child of the root, or one error row per unparseable document.

    The first ``schema`` column maps to the element's ``key_attribute`` and the rest to its children.
    Names must match exactly, including namespace prefixes. Values are trimmed and become null if
    empty or invalid for their type. ``position`` is the 1-based row index within the document.

    Spark's built-in parser is unsuitable because it doesn't validate content after the root element
    and strips namespace prefixes. Python workers extract the raw strings, and Spark casts them.
    """
    fields = StructType.fromDDL(schema).fields
    documents = uploads.select(*SOURCE_FILE_COLUMNS, "body")
    output_template = documents.selectExpr(
        *SOURCE_FILE_COLUMNS, "body AS raw_text", "int(NULL) AS position"
    ).withColumn("texts", lit(None).cast("array<string>"))
    names = [key_attribute, *[field.name for field in fields[1:]]]
    records = documents.mapInArrow(
        partial(_parse_xml_batches, row_tag=row_tag, names=names),
        output_template.schema,
    )

    trimmed_columns = [
        nullif(btrim(get("texts", index), lit(_XML_WHITESPACE)), lit("")).alias(
            field.name
        )
        for index, field in enumerate(fields)
    ]
    error_reason = when(isnull("raw_text"), "too large to read").otherwise(
        "not well-formed XML"
    )
    typed_records = records.select("*", *_cast_fields(struct(*trimmed_columns), fields))
    return _with_problem_columns(
        typed_records, fields, when(isnull("texts"), error_reason), "position"
    )


def infer_csv_schema(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each file.

    Scans all records, skipping those whose field count differs from the header's.
    """
    records = (
        uploads.select(
            "file_id",
            with_pushdown_barrier(split_csv_records(col("body"))).alias("records"),
        )
        .withColumn("width", array_size(csv_fields(get("records", 0))))
        .select("file_id", "width", posexplode("records").alias("place", "record"))
        .withColumn("texts", with_pushdown_barrier(csv_fields(col("record"))))
        .filter(size("texts") == col("width"))
    )
    cells = records.select(
        "file_id", "place", posexplode("texts").alias("offset", "text")
    )

    raw_value = col("text")
    is_header = col("place") == 0
    is_missing = raw_value.isin("", NOT_A_NUMBER)
    value = when(~is_header & ~is_missing, raw_value)
    candidate_types = [
        when(bool_and(matches_pattern(value, pattern)), type_name)
        for type_name, pattern in INFERRED_TYPE_PATTERNS.items()
    ]
    return aggregate(
        cells,
        ["file_id", (col("offset") + 1).alias("column_position")],
        column_name=F.max(when(is_header, raw_value)),
        data_type=coalesce(*candidate_types, lit("string")),
        missing_count=count_if(~is_header & is_missing),
    )


def _cast_fields(raw_values: Column, fields: Sequence[StructField]) -> list[Column]:
    """Cast a struct of JSON or XML strings to typed columns. Timestamps use the ``T`` separator."""
    patterns = {TimestampNTZType(): f"{DATE_PATTERN}(?:T{TIME_PATTERN})?"}
    return [
        parse_value(
            raw_values[field.name], field.dataType, patterns.get(field.dataType)
        ).alias(field.name)
        for field in fields
    ]


def _with_problem_columns(
    records: DataFrame,
    fields: Sequence[StructField],
    error_reason: Column,
    *extra_columns: str,
) -> DataFrame:
    return records.withColumn("problem", error_reason).select(
        *SOURCE_FILE_COLUMNS,
        *[field.name for field in fields],
        *extra_columns,
        "problem",
        when(isnotnull("problem"), col("raw_text")).alias("raw_text"),
    )


def _parse_xml_batches(
    batches: Iterable[pa.RecordBatch], row_tag: str, names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Flatten each document into one row per row element, or one raw text row if parsing fails."""
    for batch in batches:
        rows = []
        for doc_index, body in enumerate(value.as_py() for value in batch["body"]):
            elements = (
                None if body is None else _parse_xml_document(body, row_tag, names)
            )
            if elements is None:
                rows.append((doc_index, body, None, None))
            else:
                rows += [
                    (doc_index, None, *indexed_element)
                    for indexed_element in enumerate(elements, start=1)
                ]
            if len(rows) >= _XML_BATCH_ROWS or (rows and doc_index == len(batch) - 1):
                doc_indices, bodies, positions, raw_values = zip(*rows)
                source_metadata = batch.drop_columns("body").take(pa.array(doc_indices))
                yield (
                    source_metadata.append_column(
                        "raw_text", pa.array(bodies, pa.string())
                    )
                    .append_column("position", pa.array(positions, pa.int32()))
                    .append_column("texts", pa.array(raw_values, pa.list_(pa.string())))
                )
                rows = []


def _parse_xml_document(
    body: str, row_tag: str, names: Sequence[str]
) -> list[list[str]] | None:
    """Return each row element's attribute and child values in ``names``, or None if malformed."""
    child_indices = {name: index for index, name in enumerate(names) if index}
    elements, path = [], []

    def handle_start_element(name: str, attributes: dict[str, str]) -> None:
        path.append(name)
        if len(path) == 2 and name == row_tag:
            elements.append([attributes.get(names[0], ""), *[""] * len(child_indices)])

    def handle_character_data(text: str) -> None:
        if len(path) == 3 and path[1] == row_tag and path[2] in child_indices:
            elements[-1][child_indices[path[2]]] += text

    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.CharacterDataHandler = (
        handle_start_element,
        handle_character_data,
    )
    parser.EndElementHandler = lambda _: path.pop()
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return None
    return elements
