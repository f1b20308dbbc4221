"""Split a column of CSV text into records and fields.

``from_csv`` parses one record with a fixed number of fields, so it can't handle whole files with
an unknown column count. All quantifiers are possessive, which avoids backtracking and stack
overflows regardless of field length.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf"(?:{_QUOTED})?+{_UNQUOTED}"
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"

# In a partially read file, an unterminated quote may be closed in a later chunk.
_CLOSED_FIELD = rf'(?:{_QUOTED}|(?!")){_UNQUOTED}'
_COMPLETE_RECORDS = re.compile(
    rf"(?:{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\r?\n)*+".encode()
)


def end_of_csv_records(start_of_file: bytes) -> int:
    """Return the byte offset after the last complete record, which is a safe split point."""
    return _COMPLETE_RECORDS.match(start_of_file).end()


def split_csv_records(content: Column) -> Column:
    """Split file content into records on LF or CRLF line endings, skipping empty lines.

    A line break inside a quoted field doesn't end its record.
    """
    return array_remove(regexp_extract_all(content, lit(_RECORD), 1), "")


def csv_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(rf"({_FIELD}),"), 1)
    unquoted_fields = transform(fields, _unquote)
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED}\z"), unescaped).otherwise(field)
