"""DataFrame helpers for operators that preserve the caller's columns."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, shiftrightunsigned, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakeward.functions.evaluation import with_pushdown_barrier
from lakeward.llm.words import text_or_empty


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once per row and add or replace a column for each of its fields."""
    temp_col = unique_column_name(df, "result")
    with_struct = df.select("*", with_pushdown_barrier(struct_col).alias(temp_col))
    fields = {
        name: col(temp_col)[name]
        for name in with_struct.schema[temp_col].dataType.names
    }
    return with_struct.withColumns(fields).drop(temp_col)


def document_key() -> Column:
    """Return a join key that matches results to documents, even with null or duplicate ids."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def batch_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap the row-level ``function`` in an Arrow UDF that decodes only one row at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = (function(*[value.as_py() for value in row]) for row in zip(*columns))
        return pa.array(results, arrow_type, size=len(columns[0]))

    return arrow_udf(apply, return_type)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a pseudo-random number strictly between 0 and 1 that depends only on ``columns``."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, chosen by a hash of ``key``."""
    candidates = df.where(
        deterministic_uniform(key) < 2 * max_rows / max(df.count(), 1)
    )
    return candidates.orderBy(deterministic_uniform(key), *df.columns).limit(max_rows)
