"""Column masking based on data classification.

Identifiers are tokenized so that they can still be counted and used as join keys. All other
protected columns are set to null: a mask that preserves a value's length or domain leaks data.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, sha2, unhex

from lakeward.governance.policy import CLASSIFICATIONS, Classification
from lakeward.sources.formats import column_named
from lakeward.workspace import create_small_dataframe

IDENTIFIER_TAG = "personal_identifiers"

# The block size of SHA-256 in bytes, and the inner and outer padding bytes of HMAC (RFC 2104).
_BLOCK_SIZE = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def get_classification(name: str) -> Classification:
    """Look up a classification case-insensitively. Unknown names raise rather than fail open."""
    if name.lower() not in CLASSIFICATIONS:
        raise ValueError(
            f"Unknown data class {name!r}; use one of {', '.join(CLASSIFICATIONS)}"
        )
    return CLASSIFICATIONS[name.lower()]


@cache
def process_secret() -> str:
    """Return a random secret that is cached for the life of the process and never persisted."""
    return secrets.token_hex(32)


def mask_columns(
    df: DataFrame,
    classification: str,
    column_tags: Mapping[str, str] | None = None,
    secret: bytes | None = None,
) -> DataFrame:
    """Mask the columns that the classification protects, by name or by tag in ``column_tags``.

    ``secret`` is required if there are identifiers to tokenize.
    """
    masks = get_classification(classification).masks
    tags = column_tags or {}
    if missing_columns := sorted(tags.keys() - set(df.columns)):
        raise ValueError(
            f"Tagged columns {missing_columns} don't exist; a typo would leave data unmasked"
        )
    masked_columns = {}
    for field in df.schema:
        tag = tags.get(field.name)
        if tag == IDENTIFIER_TAG and tag in masks:
            if not secret:
                raise ValueError(f"A secret is needed to turn {field.name} into tokens")
            masked_columns[field.name] = hmac_token(
                df.sparkSession, column_named(field.name), secret
            )
        elif tag in masks or field.name.lower() in masks:
            masked_columns[field.name] = lit(None).cast(field.dataType)
    return df.withColumns(masked_columns)


def hmac_token(spark: SparkSession, value: Column, secret: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA256 of the value cast to a string, or null for null input.

    The key is passed as data rather than as a literal to keep it out of query plans and logs.
    """
    key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK_SIZE else secret
    key_block = key.ljust(_BLOCK_SIZE, b"\0")
    padded_keys = [
        bytes(byte ^ pad for byte in key_block) for pad in (_INNER_PAD, _OUTER_PAD)
    ]
    keys_df = create_small_dataframe(
        spark, [padded_keys], "inner_key binary, outer_key binary"
    )
    inner_key, outer_key = (keys_df.select(name).scalar() for name in keys_df.columns)
    inner_digest = unhex(
        sha2(concat(inner_key, value.cast("string").cast("binary")), 256)
    )
    return sha2(concat(outer_key, inner_digest), 256)
