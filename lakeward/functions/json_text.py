"""Strict JSON decoding and lossless JSON encoding."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

# By default, the parser treats very long strings, long numbers and deep nesting as malformed JSON.
_UNLIMITED_SIZE_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
_STRICT_READ_OPTIONS = {
    **_UNLIMITED_SIZE_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"
_LOSSLESS_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def decode_object(text: Column, fields: str) -> Column:
    """Parse ``text`` into a struct of ``fields`` (DDL); null unless it is exactly one JSON object.

    Declare the fields as ``string`` or ``variant``, which accept any JSON value. A type mismatch
    is indistinguishable from malformed JSON.

    ``from_json`` stops after the first value and would accept ``{"a": 1} and more``. The text is
    therefore parsed as the first element of an array whose second element must be a sentinel. Both
    use a random field name, so the input can't close the array early or spoof the sentinel.
    """
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['), text, lit(f',{{"{_SENTINEL_FIELD}":true}}]}}')
    )
    schema = f"{_SENTINEL_FIELD} array<struct<{fields}, {_SENTINEL_FIELD} boolean>>, unparsed string"
    # Bind the envelope to a lambda argument so it is parsed once instead of once per reference.
    return transform(
        array(from_json(wrapped_json, schema, _STRICT_READ_OPTIONS)),
        _extract_single_object,
    )[0]


def decode_value(text: Column | str, schema: StructType | str) -> Column:
    """Parse known-valid JSON using ``schema``. Values that don't match the schema become null."""
    return from_json(text, schema, _UNLIMITED_SIZE_OPTIONS)


def encode_object(*fields: Column | str) -> Column:
    """Serialize ``fields`` as a JSON object, preserving nulls and microsecond precision."""
    return to_json(struct(*fields), _LOSSLESS_WRITE_OPTIONS)


def _extract_single_object(envelope: Column) -> Column:
    objects = envelope[_SENTINEL_FIELD]
    is_valid = (
        (size(objects) == 2)
        & get(objects, 1)[_SENTINEL_FIELD]
        & envelope["unparsed"].isNull()
    )
    return when(is_valid, get(objects, 0).dropFields(_SENTINEL_FIELD))
