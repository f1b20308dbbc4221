"""Secret detection rules and their checksum validators."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

BASE62_DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase
# Bech32 alphabet and checksum generator, from BIP 173.
BECH32_DIGITS = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


class Rule(NamedTuple):
    """A detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of ``keywords``. Keyword matching is
    case-insensitive and treats all hexadecimal digits as equal. The ``value`` capture group must
    have at least ``min_length`` characters and pass ``checksum``, if one is set.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 0
    checksum: Callable[[str], bool] | None = None


def has_crc32_suffix(token: str) -> bool:
    """Return whether the last six characters are the base62-encoded CRC-32 of the rest."""
    expected_crc = reduce(
        lambda acc, digit: 62 * acc + BASE62_DIGITS.index(digit), token[-6:], 0
    )
    return expected_crc == zlib.crc32(token[:-6].encode())


def has_bech32_checksum(key: str) -> bool:
    """Return whether ``key`` (a prefix, the separator ``1`` and data) has a valid Bech32 checksum."""
    prefix, _, data = key.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    expanded = [
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
    ]
    remainder = 1
    for value in [*expanded, *map(BECH32_DIGITS.index, data)]:
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, term in enumerate(BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def has_luhn_digit(number: str) -> bool:
    """Return whether ``number`` ends in a valid Luhn check digit, ignoring non-digits."""
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (sum(digits[::2]) + sum(doubled)) % 10 == 0


# Secrets detected by pattern alone.
GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_length=8,
    ),
    Rule("access", ("AKIA",), r"(?P<value>AKIA[A-Z0-9]+)", min_length=16),
    Rule("hex", ("0" * 32,), r"(?P<value>[0-9a-f]+)", min_length=32),
)

# Secrets in published formats.
FORMAT_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_(?P<value>[A-Za-z0-9]{36})\b",
        checksum=has_crc32_suffix,
    ),
    Rule(
        "npm",
        ("npm_",),
        r"\bnpm_(?P<value>[A-Za-z0-9]{36})\b",
        checksum=has_crc32_suffix,
    ),
    Rule(
        "age",
        ("AGE-SECRET-KEY-1",),
        r"(?P<value>AGE-SECRET-KEY-1[AC-HJ-NP-Z02-9]{58})\b",
        checksum=has_bech32_checksum,
    ),
    Rule(
        "card",
        ("card:", "card=", "card ", "card_n"),
        r"(?i:card(?:[ _](?:number|no\.?))?)[ :=]{1,3}(?P<value>\d(?:[ -]?\d){12,18})\b",
        checksum=has_luhn_digit,
    ),
    Rule(
        "pem",
        ("-----BEGIN ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?P<value>[A-Za-z0-9+/=\s]+)"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
        min_length=32,
    ),
)

STANDARD_RULES = GENERIC_RULES + FORMAT_RULES
