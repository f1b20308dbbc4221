"""Word tokenisation shared by Spark expressions and Python code running on executors.

Only A-Z are lowercased and only ASCII characters act as delimiters, so results do not depend on
the Unicode tables of a particular Java or Python version.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    translate,
)

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_NORMALISATION_TABLE = bytes(
    code if re.match(WORD_PATTERN, chr(code)) else ord(" ") for code in range(256)
).lower()


def text_or_empty() -> Column:
    """Return the ``text`` column as a string, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the tokens in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text, lit(WHITESPACE_TOKEN_PATTERN)).cast("long")


def normalised_words(text: Column) -> Column:
    """Tokenise ``text`` into lowercase words, dropping ASCII punctuation."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def split_normalised(text: str) -> list[bytes]:
    """Return the same tokens as ``normalised_words``, as UTF-8 bytes."""
    return text.encode().translate(_NORMALISATION_TABLE).split()
