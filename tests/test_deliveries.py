"""Test file ingestion against Python's standard library parsers. The files here are synthetic."""

import csv
import hashlib
import io
import json
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeward import Zone
from lakeward.plans import deliveries
from lakeward.queries import deliveries as jobs
from lakeward.queries.incremental import restate_product_marts
from lakeward.queries.marts_sql import SALES_BY_CATEGORY
from lakeward.sources import folders
from lakeward.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    at,
    connect_duckdb,
    collect_rows,
    table,
    write_tables,
)

HEADER = "transaction_id,customer_id,transaction_date,product_id,amount,payment_method"
FILES = {
    "sales/sound.csv": (
        f'\n{HEADER}\r\n1,"C,1",2024-01-02, P1 ,NaN,NA\r\n\r\n-2,"",,"a\n""b""",5.5,\r\n'
    ),
    "sales/deep/more.csv": f"{HEADER}\n,,,,,\n7,C,2024-02-29 23:59:59.123456,P,-1,cash",
    "sales/faulty.csv": "\n".join(
        [
            HEADER,
            HEADER,
            " ",
            "1,C,2024-01-02,P,5",
            "1,C,2024-01-02,P,5,cash,",
            "NaN,C,2024-01-02,P,5,cash",
            "9223372036854775808,C,2024-01-02,P,5,cash",
            "1,C,2023-02-29,P,5,cash",
            "1,C,2024-01-02T10:00:00,P,5,cash",
            "1,C,2024-01-02,P,5.123,cash",
            "1,C,2024-01-02,P, 5,cash",
        ]
    ),
    "sales/_hidden/.quiet.csv": f"{HEADER}\n8,,,,,",
    "sales/header.csv": HEADER + "\n",
    "sales/empty.csv": "",
    "sales/upper.CSV": f"{HEADER}\n1,,,,,",
    "Sales/other.csv": 'a,"b,c",,a,e\n1,1.5,TRUE,,1234567890123456789\n-2,3,false,NaN,1\n1,2\n',
    "inventory/p.csv": "id,name,category,price,in_stock\nP,Kite,toys,5,True\nP,Kite,toys,5,yes\n",
    "crm/lines.jsonl": "\n".join(
        [
            '{"customer_id": " C\\u00e9 ", "signup_date": "2024-01-02T03:04:05"}\r',
            '{"nested": {"email": "n"}}',
            " \t",
            '{"customer_id": "cut',
            '{"Customer_Id": "C", "first_name": "", "email": null, "signup_date": "2024-02-30"}',
            '{"signup_date": "2024-01-02 03:04:05", "last_name": "a\u2028b"}',
            '[{"customer_id": "C"}]',
            '{"customer_id": "C"} trailing',
            "{}",
        ]
    ),
    "inventory/sound.xml": """<?xml version="1.0" encoding="UTF-8"?>
        <products><!-- <product id="hidden"/> -->
          <product id=" P1 "><product_name> A &amp; <![CDATA[<B>]]>&#x21;
            </product_name><category>toys</category><price> 5.5 </price><in_stock>TRUE</in_stock>
          </product>
          <product id=""><Category>x</Category><price>5,50</price><in_stock>yes</in_stock></product>
          <product/><Product id="other"/><group><product id="nested"/></group>
        </products>""",
    "inventory/prefixed.xml": """<products xmlns="urn:a" xmlns:v="urn:b">
        <product id="P" v:id="Q"><price>1.00</price><v:price>9.00</v:price></product>
        <v:product id="R"/></products>""",
    "inventory/empty.xml": "",
    "inventory/none.xml": "<products/>",
    "inventory/cut.xml": '<products><product id="P1"/><product id="P2">',
    "inventory/two_roots.xml": '<products><product id="P1"/></products><products/>',
    "inventory/entity.xml": '<products><product id="&nbsp;"/></products>',
}
MONEY_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "boolean": "(?i)true|false",
}
DATE_PATTERN = r"\d{4}-\d\d-\d\d"


class InvalidValueError(ValueError):
    """Raised when a value does not match its expected format or cannot be converted."""


def parse_strict(text, pattern, convert):
    if not text:
        return None
    try:
        if re.fullmatch(pattern, text):
            return convert(text)
    except (ValueError, OverflowError):
        pass
    raise InvalidValueError(text)


def parse_or_none(text, pattern, convert):
    try:
        return parse_strict(text, pattern, convert)
    except InvalidValueError:
        return None


def int64(text):
    return int.from_bytes(int(text).to_bytes(8, signed=True), signed=True)


def is_true(text):
    return text.lower() == "true"


def records_of(body):
    return [record for record in csv.reader(io.StringIO(body, newline="")) if record]


def read_sale(number, buyer, day, product, amount, payment):
    return (
        parse_strict(number, r"-?[0-9]+", int64),
        buyer or None,
        parse_strict(
            day,
            DATE_PATTERN + r"( \d\d:\d\d:\d\d(\.\d{1,6})?)?",
            datetime.fromisoformat,
        ),
        product or None,
        None if amount == "NaN" else parse_strict(amount, MONEY_PATTERN, Decimal),
        payment or None,
    )


def read_product(product, name, category, price, in_stock):
    parsed_price = (
        None if price == "NaN" else parse_strict(price, MONEY_PATTERN, Decimal)
    )
    string_fields = [text or None for text in (product, name, category)]
    return (
        *string_fields,
        parsed_price,
        parse_strict(in_stock, "(?i)true|false", is_true),
    )


def read_csv(body, parse_record):
    """Yield the parsed values of each CSV record, or None if the record is invalid."""
    for record in records_of(body)[1:]:
        try:
            yield parse_record(*record)
        except (InvalidValueError, TypeError):
            yield None


def read_json_lines(body):
    for line in re.split(r"\r?\n", body):
        if not line.strip(" \t"):
            continue
        try:
            record = json.loads(line)
            string_fields = [
                record.get(key)
                for key in ("customer_id", "first_name", "last_name", "email")
            ]
        except (ValueError, AttributeError):
            yield None
            continue
        signup_date = parse_or_none(
            record.get("signup_date"), DATE_PATTERN + r"(T\d\d:\d\d:\d\d)?", at
        )
        yield *string_fields, signup_date, record.get("country")


def read_xml(body):
    def find_children(element, name):
        return [child for child in element.childNodes if child.nodeName == name]

    def get_child_text(element, name):
        parts = [
            part.data
            for child in find_children(element, name)
            for part in child.childNodes
        ]
        return "".join(parts).strip(" \t\r\n") or None

    try:
        products = find_children(minidom.parseString(body).documentElement, "product")
    except ExpatError:
        return [None]
    return [
        (
            product.getAttribute("id").strip(" \t\r\n") or None,
            get_child_text(product, "product_name"),
            get_child_text(product, "category"),
            parse_or_none(get_child_text(product, "price"), MONEY_PATTERN, Decimal),
            parse_or_none(
                get_child_text(product, "in_stock"), "(?i)true|false", is_true
            ),
        )
        for product in products
    ]


READERS = {
    r"sales/.*\.csv": lambda body: read_csv(body, read_sale),
    r"inventory/.*\.csv": lambda body: read_csv(body, read_product),
    r"inventory/.*\.xml": read_xml,
    r"crm/.*\.jsonl": read_json_lines,
}


def read_matching_files(input_dir, pattern):
    files = pq.read_table(input_dir / "landing_files.parquet").to_pylist()
    return [
        (f["file_id"], f["body"])
        for f in files
        if re.fullmatch(pattern, f["object_name"])
    ]


def parse_matching_files(input_dir, pattern):
    reader = READERS[pattern]
    return [
        (file_id, record)
        for file_id, body in read_matching_files(input_dir, pattern)
        for record in reader(body)
    ]


@pytest.fixture(scope="module")
def made_up_dir(spark, tmp_path_factory):
    rows = [
        (file_id, Zone.RAW, name, at("2024-01-01"), FILES[name])
        for file_id, name in enumerate(FILES)
    ]
    return write_tables(tmp_path_factory.mktemp("files"), {"landing_files": rows})


@pytest.fixture(scope="module", params=["made up", "sf0.1"])
def source_dir(request, made_up_dir, data_dir):
    return made_up_dir if request.param == "made up" else data_dir / request.param


@pytest.fixture
def zone_folder(lake):
    raw_dir = Path(lake.storage.root_path, Zone.RAW)
    for name, body in FILES.items():
        (raw_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / name).write_bytes(body.encode())
    return raw_dir


@pytest.mark.parametrize(
    ("job", "pattern"),
    [
        (jobs.load_csv_drops, r"sales/.*\.csv"),
        (jobs.load_product_csv_drops, r"inventory/.*\.csv"),
        (jobs.load_xml_drops, r"inventory/.*\.xml"),
    ],
)
def test_valid_records_are_loaded(spark, source_dir, job, pattern):
    expected = [
        (file_id, *record)
        for file_id, record in parse_matching_files(source_dir, pattern)
        if record
    ]
    assert expected
    assert_rows_equal(job(spark, str(source_dir)), expected)


def test_corrupt_json_lines_are_flagged_without_affecting_valid_lines(
    spark, source_dir
):
    lines = parse_matching_files(source_dir, r"crm/.*\.jsonl")
    expected = [
        (file_id, *(record or [None] * 6), record is None) for file_id, record in lines
    ]
    assert_rows_equal(jobs.load_json_drops(spark, str(source_dir)), expected)


def test_rejected_records_are_reported_per_file(spark, source_dir):
    expected = Counter(
        file_id
        for pattern in READERS
        for file_id, r in parse_matching_files(source_dir, pattern)
        if not r
    )
    actual_df = (
        jobs.delivery_problems(spark, str(source_dir))
        .groupBy("file_id")
        .sum("record_count")
    )
    assert_rows_equal(actual_df, expected.items())


def test_csv_schema_is_inferred_from_all_records(spark, source_dir):
    def infer_type(values):
        matching_types = (
            t
            for t, pattern in TYPE_PATTERNS.items()
            if all(re.fullmatch(pattern, v) for v in values)
        )
        return next(matching_types, "string") if values else "string"

    expected = []
    for file_id, body in read_matching_files(source_dir, r".*\.csv"):
        records = records_of(body)
        columns = zip(*[record for record in records if len(record) == len(records[0])])
        for position, (name, *raw_values) in enumerate(columns, start=1):
            values = [text for text in raw_values if text not in ("", "NaN")]
            expected.append(
                (
                    file_id,
                    position,
                    name,
                    infer_type(values),
                    len(raw_values) - len(values),
                )
            )
    assert_rows_equal(jobs.infer_csv_schema(spark, str(source_dir)), expected)


def test_rejected_records_include_raw_text_and_reason(lake, zone_folder):
    deliveries.load_drops(lake, deliveries.SALES_CSV, str(zone_folder))
    reasons = dict(
        collect_rows(lake.read(deliveries.SALES_CSV.rejected), "raw_text", "problem")
    )
    assert reasons["1,C,2024-01-02,P,5"] == "wrong number of fields"
    assert reasons["1,C,2023-02-29,P,5,cash"] == "invalid transaction_date"
    assert reasons["1,C,2024-01-02,P,5.123,cash"] == "invalid amount"


@pytest.mark.parametrize("feed", deliveries.FEEDS, ids=lambda feed: feed.accepted.name)
def test_chunked_directory_load_matches_table_load(
    spark, lake, made_up_dir, zone_folder, monkeypatch, feed
):
    def load_and_collect(source):
        deliveries.load_drops(lake, feed, source)
        datasets = (feed.accepted, feed.rejected)
        return [
            collect_rows(lake.read(dataset).drop("file_id", "uploaded_at"))
            for dataset in datasets
        ]

    monkeypatch.setattr(folders, "PIECE_BYTES", 1)
    table_results = load_and_collect(
        read_table(spark, str(made_up_dir), "landing_files")
    )
    for actual, expected in zip(load_and_collect(str(zone_folder)), table_results):
        assert_rows_equal(actual, expected)


def test_oversized_document_is_rejected_without_failing_load(
    lake, zone_folder, monkeypatch
):
    monkeypatch.setattr(folders, "MAX_VALUE_BYTES", 300)
    feed = deliveries.PRODUCTS_XML
    deliveries.load_drops(lake, feed, str(zone_folder))
    reasons = dict(collect_rows(lake.read(feed.rejected), "object_name", "problem"))
    assert reasons["inventory/sound.xml"] == "too large to read"
    assert collect_rows(lake.read(feed.accepted), "product_id", "price") == [("P", 1)]


def test_incremental_load_keeps_only_latest_upload_per_file(spark, source_dir):
    uploads = pq.read_table(source_dir / "landing_files.parquet").to_pylist()
    uploads.sort(key=lambda file: (file["uploaded_at"], file["file_id"]))
    latest_ids = {
        *{(f["bucket_name"], f["object_name"]): f["file_id"] for f in uploads}.values()
    }
    records = parse_matching_files(source_dir, r"sales/.*\.csv")
    expected = [
        (file_id, *record)
        for file_id, record in records
        if record and file_id in latest_ids
    ]
    assert_rows_equal(jobs.load_new_drops(spark, str(source_dir)), expected)


def test_restated_marts_match_full_rebuild_from_latest_products(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    uploads = pq.read_table(input_dir / "landing_files.parquet").to_pylist()
    sort_keys = {
        file["file_id"]: (file["uploaded_at"], file["file_id"]) for file in uploads
    }
    records = sorted(
        parse_matching_files(input_dir, r"inventory/.*\.xml"),
        key=lambda item: sort_keys[item[0]],
    )
    latest_by_id = {record[0]: record for _, record in records if record and record[0]}
    raw_products = pq.read_table(input_dir / "raw_products.parquet")
    products = [
        row for row in raw_products.to_pylist() if row["product_id"] not in latest_by_id
    ]
    products += [
        dict(zip(raw_products.column_names, record)) for record in latest_by_id.values()
    ]

    with connect_duckdb(input_dir) as connection:
        connection.from_arrow(pa.Table.from_pylist(products)).create_view(
            "raw_products"
        )
        rebuilt = connection.sql(
            f"SELECT * EXCLUDE average_sale FROM ({SALES_BY_CATEGORY})"
        )
        assert_rows_equal(
            restate_product_marts(spark, str(input_dir)), rebuilt.fetchall()
        )


def test_manifest_includes_hidden_empty_and_binary_files(lake, zone_folder):
    (zone_folder / "sales/_done").touch()
    (zone_folder / ".photo.gz").write_bytes(bytes(range(256)))
    deliveries.store_file_manifest(lake, str(zone_folder))
    contents = {
        str(file.relative_to(zone_folder)): file.read_bytes()
        for file in zone_folder.rglob("*")
        if file.is_file()
    }
    assert_rows_equal(
        lake.read(deliveries.FILE_MANIFEST).drop("uploaded_at"),
        [
            (Zone.RAW, name, len(content), hashlib.sha256(content).hexdigest(), 1, None)
            for name, content in contents.items()
        ],
    )


def test_zone_inventory_flags_empty_prefixes(lake):
    columns = ("prefix", "object_count", "total_bytes", "is_empty")
    empty_prefix_rows = [
        (prefix, 0, 0, True) for prefix in ("sales/", "crm/", "inventory/")
    ]
    assert_rows_equal(
        deliveries.build_zone_inventory(lake).select(*columns), empty_prefix_rows
    )

    sales_dir = Path(lake.storage.root_path, Zone.RAW, "sales/2024")
    sales_dir.mkdir(parents=True)
    (sales_dir / "_done").touch()
    (sales_dir / "a.csv").write_bytes("é".encode())
    actual_df = deliveries.build_zone_inventory(lake).select(*columns)
    assert_rows_equal(actual_df, [("sales/", 2, 2, False), *empty_prefix_rows[1:]])


def test_large_files_are_parsed_without_truncation(spark):
    num_records = 100_000
    bodies = {
        deliveries.SALES_CSV: HEADER + '\n1,"C,1",2024-01-02,P,5,cash' * num_records,
        deliveries.CUSTOMERS_JSON: '{"customer_id": "C"}\n' * num_records,
        deliveries.PRODUCTS_XML: "<products>"
        + '<product id="P"/>' * num_records
        + "</products>",
    }
    for feed, body in bodies.items():
        upload = (
            1,
            Zone.RAW,
            f"{feed.domain}/large.{feed.extension}",
            at("2024-01-01"),
            body,
        )
        records_df = feed.records(table(spark, "landing_files", [upload]))
        assert records_df.filter("problem IS NULL").count() == num_records
