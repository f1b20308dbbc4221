"""Case conversion and strict parsing of source strings into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    initcap,
    lit,
    regexp_extract_all,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Required value formats for source files.
INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
BOOLEAN_PATTERN = r"(?i:true|false)"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
FRACTION_PATTERN = r"(?:\.[0-9]{1,6})?"


def title_case(text: Column) -> Column:
    """Capitalise each run of letters: ``home-GARDEN`` gives ``Home-Garden``, ``3d`` gives ``3D``.

    ``initcap`` alone treats only spaces as word boundaries.
    """
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    cased_tokens = transform(
        tokens,
        lambda token: when(token.rlike(r"^\p{L}"), initcap(token)).otherwise(token),
    )
    return array_join(cased_tokens, "")


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches the regular expression ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_value(
    text: Column, data_type: DataType, pattern: str | None = None
) -> Column:
    """Cast ``text`` if it matches ``pattern`` (default: the type's pattern), else return null.

    A plain cast is too lenient: it trims whitespace, drops excess decimal places, and parses
    ``yes`` as true and ``2023`` as a date.
    """
    if isinstance(data_type, StringType):
        return text
    return when(
        matches_pattern(text, pattern or _pattern_for_type(data_type)),
        text.try_cast(data_type),
    )


def _pattern_for_type(data_type: DataType) -> str:
    match data_type:
        case IntegralType():
            return INTEGER_PATTERN
        case DecimalType(precision=precision, scale=scale):
            fraction_pattern = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
            return rf"-?[0-9]{{1,{max(precision - scale, 1)}}}{fraction_pattern}"
        case FractionalType():
            return NUMBER_PATTERN
        case BooleanType():
            return BOOLEAN_PATTERN
        case DateType():
            return DATE_PATTERN
        case TimestampNTZType():
            return rf"{DATE_PATTERN}(?: {TIME_PATTERN}{FRACTION_PATTERN})?"
    raise ValueError(f"Delivered text can't be read as {data_type.simpleString()}")
