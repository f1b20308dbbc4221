"""Test column expressions on boundary values and against Python reference implementations."""

import csv
import io
import json
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, transform
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    TimestampNTZType,
)

from lakeward.functions import dates, numbers
from lakeward.functions.csv_text import csv_fields, split_csv_records
from lakeward.functions.json_text import decode_object
from lakeward.functions.labels import band, map_values
from lakeward.functions.text import parse_value, title_case
from lakeward.retail import rules
from lakeward.workspace import create_small_dataframe
from tests.support import at


@pytest.fixture(scope="module")
def apply(spark):
    """Return a helper that evaluates ``expression(column)`` on a list of values of one type."""

    def evaluate(expression, values, data_type="string"):
        df = create_small_dataframe(spark, zip(values), f"value {data_type}")
        return [row[0] for row in df.select(expression(col("value"))).collect()]

    return evaluate


@pytest.mark.parametrize(
    ("bands", "labels"),
    [
        (
            rules.AMOUNT_CATEGORIES,
            {
                "-1": "Low",
                "19.99": "Low",
                "20": "Medium",
                "49.99": "Medium",
                "50": "High",
            },
        ),
        (
            rules.PRICE_TIERS,
            {"19.99": "Budget", "20": "Standard", "50": "Premium", None: "Premium"},
        ),
        (
            rules.TENURE_SEGMENTS,
            {
                "89": "New",
                "90": "Regular",
                "364": "Regular",
                "365": "Loyal",
                None: "Loyal",
            },
        ),
        (
            rules.RFM_BANDS.recency,
            {
                "-1": "3-Recent",
                "10": "3-Recent",
                "11": "2-Moderate",
                "20": "2-Moderate",
            },
        ),
        (rules.RFM_BANDS.recency, {"21": "1-Inactive", None: "1-Inactive"}),
        (
            rules.RFM_BANDS.frequency,
            {"9": "1-Rare", "10": "2-Regular", "14": "2-Regular", "15": "3-Frequent"},
        ),
        (
            rules.RFM_BANDS.monetary,
            {
                "499.99": "1-Low",
                "500": "2-Medium",
                "799.99": "2-Medium",
                "800": "3-High",
            },
        ),
        (
            replace(rules.PRICE_TIERS, null_label="Unpriced"),
            {None: "Unpriced", "50": "Premium"},
        ),
    ],
)
def test_band_labels_at_threshold_boundaries(apply, bands, labels):
    values = [text and Decimal(text) for text in labels]
    assert apply(lambda value: band(value, bands), values, "decimal(18,2)") == list(
        labels.values()
    )


def test_map_values_matches_exactly_and_optionally_keeps_unmapped_values(apply):
    values = ["USA", "usa", " USA", "", None]
    aliases = rules.COUNTRY_ALIASES
    assert apply(lambda v: map_values(v, aliases), values) == [
        "United States",
        None,
        None,
        None,
        None,
    ]
    assert apply(lambda v: map_values(v, aliases, True), values) == [
        "United States",
        *values[1:],
    ]


def test_title_case_treats_non_letters_as_word_boundaries(apply):
    texts = ["home-GARDEN", "men's wear", "3d tv", " a\tb ", ""]
    texts += ["CAFÉ & tea", "посУДА", "文具", "ΟΔΟΣ"]
    assert apply(title_case, [*texts, None]) == [*map(str.title, texts), None]


def test_title_case_preserves_cased_symbols(apply):
    assert apply(title_case, ["ⅷ Ⅷ", "Ⓐⓐ"]) == ["ⅷ Ⅷ", "Ⓐⓐ"]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.datetimes(), min_size=20), st.datetimes())
def test_days_since_floors_like_timedelta(apply, timestamps, as_of):
    actual = apply(lambda ts: dates.days_since(ts, as_of), timestamps, "timestamp_ntz")
    assert actual == [(as_of - ts).days for ts in timestamps]


def test_days_since_ignores_daylight_saving(apply):
    as_of = at("2023-03-13 02:30")
    timestamps = [as_of - timedelta(days=days) for days in (10.5, -0.5, 1, 0.999, 2, 0)]
    actual = apply(lambda ts: dates.days_since(ts, as_of), timestamps, "timestamp_ntz")
    assert actual == [10, -1, 1, 0, 2, 0]


def test_date_parts_week_starts_on_monday(apply):
    timestamps = [at("2024-01-01"), at("2024-01-07 23:59"), at("2024-02-29"), None]
    parts = apply(
        lambda ts: array(*dates.date_parts(ts).values()), timestamps, "timestamp_ntz"
    )
    assert parts == [[2024, 1, 1, 0], [2024, 1, 7, 6], [2024, 2, 29, 3], [None] * 4]
    assert apply(dates.month_key, timestamps, "timestamp_ntz") == [
        "2024-01",
        "2024-01",
        "2024-02",
        None,
    ]


def test_invalid_timestamp_raises_only_in_strict_mode(apply):
    assert apply(dates.parse_timestamp, ["2024-01-02", None]) == [
        at("2024-01-02"),
        None,
    ]
    assert apply(lambda text: dates.parse_timestamp(text, strict=False), ["soon"]) == [
        None
    ]
    with pytest.raises(PySparkException, match="Unreadable timestamp: soon"):
        apply(dates.parse_timestamp, ["soon"])


def test_division_by_zero_is_null(apply):
    actual = apply(
        lambda denominator: numbers.percent(lit(1), denominator), [0, 4, None], "int"
    )
    assert actual == [None, 25, None]


def test_money_mean_returns_identical_doubles_for_equal_means(apply):
    def mean_of_equal_sales(count):
        return numbers.money_mean(count * Decimal("0.10"), count)

    assert set(apply(mean_of_equal_sales, range(1, 100), "bigint")) == {0.1}


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            LongType(),
            {"-7": -7, "007": 7, "9223372036854775807": 2**63 - 1},
            ["9223372036854775808", " 1", "1\n", "1.0", "1e3", "٣", ""],
        ),
        (
            DecimalType(18, 2),
            {
                "5": Decimal(5),
                "-0.5": Decimal("-0.5"),
                "9" * 16 + ".99": Decimal("9" * 16 + ".99"),
            },
            ["1.234", "1.", ".5", "+1", "1" * 17, "1,50", "NaN"],
        ),
        (DoubleType(), {"-1.25": -1.25}, ["Infinity", "1d"]),
        (BooleanType(), {"TRUE": True, "false": False}, ["yes", "1", "t"]),
        (DateType(), {"2024-02-29": at("2024-02-29").date()}, ["2023-02-29", "2023"]),
        (
            TimestampNTZType(),
            {
                "2024-02-29": at("2024-02-29"),
                "2023-03-12 02:30:00.5": at("2023-03-12 02:30:00.5"),
            },
            [
                "2023-1-2",
                "2023-01-02 24:00:00",
                "2023-01-02 10:00",
                "2023-01-02 00:00:00.1234567",
            ],
        ),
    ],
)
def test_parse_value_enforces_format_for_each_type(apply, data_type, accepted, refused):
    actual = apply(lambda text: parse_value(text, data_type), [*accepted, *refused])
    assert actual == [*accepted.values(), *[None] * len(refused)]


def split_csv(body):
    return transform(split_csv_records(body), csv_fields)


def test_csv_round_trip(apply):
    rng = Random(3)

    def generate_field():
        return "".join(rng.choices('ab ,"\n\r\\é😀', k=rng.randrange(5)))

    files = [
        [[generate_field() for _ in range(rng.randint(1, 4))] for _ in range(6)]
        for _ in range(200)
    ]
    bodies = []
    for records in files:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting).writerows(records)
        bodies.append(
            rng.choice(["", "\n"]) + buffer.getvalue()[: rng.choice([None, -2])]
        )
    assert apply(split_csv, bodies) == files


def test_parses_large_and_empty_csv_without_stack_overflow(apply):
    field = 'a"\n,' * 200_000
    num_extra_fields = 50_000
    body = '"' + field.replace('"', '""') + '"' + ",x" * num_extra_fields
    assert apply(split_csv, [body, "", "\r\n\n"]) == [
        [[field, *["x"] * num_extra_fields]],
        [],
        [],
    ]


def test_decode_object_requires_exactly_one_valid_json_object(apply):
    valid = [
        '{"a": "x"}',
        ' {\n"a": "\\u00e9\\ud83d\\ude00"}\r\n',
        "{}",
        '{"A":"x","b":[1,{}]}',
    ]
    # Synthetic, deliberately malformed input.
    corrupt = [
        *(
            '{"a": "x"} x',
            '{"a": "x"}{}',
            '{"a": "x"},{}',
            '{"a": "x"}]}',
            '[{"a": "x"}]',
        ),
        *(
            '{"a": "x"',
            "{'a': 'x'}",
            '{"a": "x",}',
            '{"b": NaN}',
            '{"b": tru, "a": "x"}',
        ),
        *('{"b": "\\q"}', '{"b": "\t"}', '{"b": 01}', "null", '"a"', "", None),
    ]
    actual = apply(lambda text: decode_object(text, "a string"), valid + corrupt)
    assert actual == [(json.loads(text).get("a"),) for text in valid] + [None] * len(
        corrupt
    )


def test_decode_object_matches_strict_parser_on_fuzzed_json(apply):
    # Synthetic fragments used to build deliberately malformed input.
    fragments = [
        '{"a":"x"}',
        '{"b":[1,{}]}',
        '],"x":[',
        '],"objects":[',
        '{"c":',
        '"',
        *"{}[],: ",
    ]
    rng = Random(8)
    concatenated = [
        "".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(3000)
    ]
    texts = sorted(
        {text[:end] for text in concatenated for end in (None, rng.randrange(30))}
    )
    texts += [f'{{"a":"x"}}{fragment}{{"a":"y"}}' for fragment in fragments]

    def parse_strict(text):
        try:
            return (json.loads(text).get("a"),)
        except (ValueError, AttributeError):
            return None

    assert apply(lambda text: decode_object(text, "a string"), texts) == list(
        map(parse_strict, texts)
    )


def test_decode_object_handles_large_and_deeply_nested_json(apply):
    length = 21_000_000
    text = f'{{"n": {"9" * 2000}, "deep": {"[" * 2000}{"]" * 2000}, "a": "{"x" * length}"}}'
    assert apply(
        lambda body: F.length(decode_object(body, "a string")["a"]), [text]
    ) == [length]
