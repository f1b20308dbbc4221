"""Detect and redact credentials in documents, in a single pass with no shuffle.

A single Aho-Corasick automaton matches the keywords of all rules. Each rule's regex runs only where
one of its keywords starts, and matches are then validated against the rule's checksum, if any.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Sequence

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeward.llm.frames import batch_udf
from lakeward.llm.secret_rules import STANDARD_RULES, Rule
from lakeward.llm.words import text_or_empty

SPANS_SCHEMA = "array<struct<kind string, start long, end long, validated boolean>>"

Span = tuple[str, int, int, bool]

# Map every hexadecimal digit to "0" so that a long hex string matches as an ordinary keyword.
_NORMALISATION_TABLE = bytes(
    ord("0") if chr(code) in string.hexdigits else code for code in range(256)
).lower()


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = STANDARD_RULES) -> DataFrame:
    """Add ``secrets``: spans with ``kind``, ``start``, ``end`` and ``validated`` (by a checksum).

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start, then by rule
    order. Matches of the same kind are leftmost and non-overlapping. A match that is too short or
    fails its checksum is dropped, and scanning resumes after it. Different kinds may overlap.

    Null or empty text yields no spans. Each row is scanned independently and in full, regardless of
    its id or length. Other columns are preserved, but an existing ``secrets`` column is
    overwritten. Empty input returns an empty result.
    """
    return docs.withColumn(
        "secrets", batch_udf(_build_scanner(rules), SPANS_SCHEMA)(text_or_empty())
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Replace each span that ``find_secrets`` detects in ``text`` with ``[kind]``.

    Overlapping spans are merged and take the first span's kind. Nulls are preserved.
    """
    scan = _build_scanner(rules)

    def redact(text: str | None) -> str | None:
        if text is None:
            return None
        parts, cursor = [], 0
        for kind, start, end, _ in scan(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    return docs.withColumn(
        "text", batch_udf(redact, "string")(col("text").cast("string"))
    )


def _normalise_text(text: str) -> str:
    """Normalise ``text`` for keyword matching, preserving code point offsets."""
    return text.encode("ascii", "replace").translate(_NORMALISATION_TABLE).decode()


def _build_scanner(rules: Sequence[Rule]) -> Callable[[str], list[Span]]:
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    automaton = ahocorasick.Automaton()
    for rule_id, rule in enumerate(rules):
        for keyword in map(_normalise_text, rule.keywords):
            automaton.add_word(
                keyword, {*automaton.get(keyword, ()), (rule_id, len(keyword))}
            )
    if not len(automaton):
        raise ValueError("A scan needs a rule with a keyword")
    automaton.make_automaton()

    def scan(text: str) -> list[Span]:
        matches, resume_at = [], [0] * len(rules)
        for end_index, hits in automaton.iter(_normalise_text(text)):
            for rule_id, keyword_length in hits:
                start = end_index + 1 - keyword_length
                if start >= resume_at[rule_id] and (
                    match := patterns[rule_id].match(text, start)
                ):
                    resume_at[rule_id] = match.end()
                    if _is_valid_match(rules[rule_id], match["value"]):
                        matches.append((start, rule_id, match.end()))
        return [
            (rules[rule_id].kind, start, end, rules[rule_id].checksum is not None)
            for start, rule_id, end in sorted(matches)
        ]

    return scan


def _is_valid_match(rule: Rule, value: str) -> bool:
    return len(value) >= rule.min_length and (
        rule.checksum is None or rule.checksum(value)
    )
