"""Test the keyword-based secret scan against reference regexes. All credentials here are fake."""

import re
import zlib
from hashlib import sha256
from random import Random

from lakeward.llm import queries
from lakeward.llm.secret_rules import BASE62_DIGITS, GENERIC_RULES, has_bech32_checksum
from lakeward.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def find_expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def with_crc32(payload):
    crc = zlib.crc32(payload.encode())
    return payload + "".join(
        BASE62_DIGITS[crc // 62**exponent % 62] for exponent in reversed(range(6))
    )


def test_generic_spans_match_reference_regexes(spark, corpus):
    expected = []
    for row in read_table_rows(corpus):
        spans = find_expected_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows_equal(queries.secret_spans(spark, corpus), expected)


def test_keyword_scan_has_no_false_negatives_on_fuzzed_text(spark):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "APIKEY",
        "secre",
        "AKIA",
        "akia",
        "0a" * 8,
        "9" * 12,
    ]
    fragments += [*"=:= '\"Fé😀K\n"]
    rng = Random(7)
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(3000)]
    actual = find_secrets(documents(spark, rows), GENERIC_RULES).collect()
    assert sum(len(row.secrets) for row in actual) > 1000
    assert all(
        [span[:3] for span in row.secrets] == find_expected_spans(row.text)
        for row in actual
    )


def test_detects_only_tokens_with_valid_checksum(spark):
    token = with_crc32("MadeUpForThisTest".ljust(30, "x"))
    valid_secrets = [f"ghp_{token}", f"npm_{token}", "Card no. 4111 1111 1111 1111"]
    texts = [
        *valid_secrets,
        *[text[:-1] + "7" for text in valid_secrets],
        f"xghp_{token}",
    ]
    secrets_df = find_secrets(documents(spark, enumerate(texts))).selectExpr(
        "doc_id", "inline(secrets)"
    )
    kinds = ["github", "npm", "card"]
    assert_rows_equal(
        secrets_df,
        [(n, kind, 0, len(valid_secrets[n]), True) for n, kind in enumerate(kinds)],
    )


def test_bech32_checksum_on_published_test_vectors():
    assert has_bech32_checksum("A12UEL5L")
    assert has_bech32_checksum("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
    assert not has_bech32_checksum("A12UEL5A")


def test_redaction_removes_all_detectable_secrets(spark):
    private_key = f"-----BEGIN RSA PRIVATE KEY-----\n{'MadeUp' * 9}\n-----END RSA PRIVATE KEY-----"
    rows = [
        *[(None, f'é token = "{"ab" * 20}" and {private_key}.')] * 2,
        (1, None),
        (2, ""),
    ]
    redacted_df = redact_secrets(with_clashing_columns(documents(spark, rows)))
    assert collect_rows(redacted_df, "text") == [
        *[('é [assign]" and [pem].',)] * 2,
        (None,),
        ("",),
    ]
    rescanned = find_secrets(redacted_df).collect()
    assert not any(row.secrets for row in rescanned) and preserves_clashing_columns(
        rescanned
    )
