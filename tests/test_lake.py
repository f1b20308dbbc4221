"""Tests for dataset writes, appends, merges and upserts, and their catalog records."""

import csv
import json
from dataclasses import replace
from decimal import Decimal
from itertools import count
from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from lakeward import Dataset, Lake, Load, Upsert, Zone
from lakeward.operators.relational import aggregate
from lakeward.plans.govern import read_current_catalog
from lakeward.sources.formats import read_external_files
from lakeward.sources.storage import Storage
from lakeward.sources.versions import DatasetFiles
from lakeward.workspace import create_small_dataframe
from tests.support import Stopped, assert_rows_equal, at, collect_rows, settings

UNPARTITIONED = Dataset(Zone.PROCESS, "sales/plain.parquet")
BY_MONTH = Dataset(Zone.PROCESS, "sales/by_month.parquet", partition_by="month")
JOB_FAILURE_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def sales(spark):
    return lambda *rows: create_small_dataframe(
        spark, rows, "month string, amount bigint"
    )


def add_up(rows):
    return aggregate(rows, ["month"], amount=F.sum("amount"))


def with_failing_column(rows):
    return rows.repartition(2).withColumn(
        "amount", raise_error(lit("lost")).cast("bigint")
    )


def list_data_files(lake, dataset):
    return sorted(Path(lake.storage.root_path, dataset.path).rglob("part-*"))


def read_as_external_tool(lake, dataset):
    """Read the dataset's Parquet files directly, bypassing the lake's metadata."""
    reader = lake.spark.read.schema("month string, amount bigint")
    return reader.parquet(lake.storage.uri(dataset.path)).select("month", "amount")


@pytest.mark.parametrize("unsplittable", ["\n\r\ufeff", "\ufeff", ""])
def test_csv_round_trip_preserves_values(spark, lake, unsplittable):
    rng = Random(11)
    tokens = [*'a ,"\\\t#\0😀', *unsplittable, "NA", "null", "NaN"]

    def random_text():
        return rng.choice([None, "".join(rng.choices(tokens, k=rng.randrange(4)))])

    timestamps = [
        None,
        at("2023-03-12 02:30:00.000001"),
        at("0001-01-01"),
        at("1582-10-10"),
    ]
    rows = [
        (
            random_text(),
            rng.choice(timestamps),
            rng.choice([None, Decimal("-0.10")]),
            random_text(),
        )
        for _ in range(3000)
    ]
    dataset = Dataset(Zone.RAW, "crm/anything.csv")
    schema = "first string, time timestamp_ntz, money decimal(18,2), last string"
    version = lake.write(create_small_dataframe(spark, rows, schema), dataset)
    assert version.splits_by_line == (not unsplittable)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert_rows_equal(lake.read(dataset), rows)


def test_stored_csv_is_splittable_until_multiline_value_is_appended(spark, lake, sales):
    dataset = Dataset(Zone.RAW, "sales/large.csv")
    rows = [("01", n) for n in range(9000)]
    lake.write(sales(*rows).coalesce(1), dataset)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert lake.read(dataset).rdd.getNumPartitions() > 3
        for row in [("two\nlines", 1), ("02", 2)]:
            lake.append(sales(row), dataset)
            rows.append(row)
            assert_rows_equal(lake.read(dataset), rows)


def test_single_column_csv_is_not_splittable(spark, lake):
    names_df = create_small_dataframe(spark, zip(["a", " "]), "name string")
    dataset = Dataset(Zone.RAW, "crm/names.csv")
    assert not lake.write(names_df, dataset).splits_by_line
    assert_rows_equal(lake.read(dataset), collect_rows(names_df))


def test_csv_has_header_and_escapes_quotes_by_doubling(spark, lake):
    dataset = Dataset(Zone.RAW, "crm/quoted.csv")
    df = create_small_dataframe(spark, [('say "hi" \\', " a ")], "x string, y string")
    lake.write(df.coalesce(1), dataset)
    (file,) = list_data_files(lake, dataset)
    assert '""hi""' in file.read_text()
    assert list(csv.reader(file.read_text().splitlines())) == [
        ["x", "y"],
        ['say "hi" \\', " a "],
    ]


@pytest.mark.parametrize("file_format", ["CSV", "Parquet", "json", "xml"])
@pytest.mark.parametrize(
    "rows", [[], [(1, " <é&> ", at("2024-01-01 10:00:00.123456")), (2, None, None)]]
)
def test_each_format_round_trips(spark, lake, file_format, rows):
    dataset = Dataset(Zone.RAW, "sales/data", file_format=file_format)
    lake.write(
        create_small_dataframe(spark, rows, "id int, text string, time timestamp_ntz"),
        dataset,
    )
    assert_rows_equal(lake.read(dataset), rows)


@pytest.mark.parametrize(
    "name", ["a.xlsx", "../a.csv", "a//b.csv", "_a.csv", "a*.csv", "a=b.csv"]
)
def test_rejects_unknown_formats_and_unsafe_names(name):
    with pytest.raises(ValueError):
        Dataset(Zone.RAW, name)


def test_reading_missing_dataset_raises(lake):
    assert not lake.exists(UNPARTITIONED)
    with pytest.raises(FileNotFoundError):
        lake.read(UNPARTITIONED)


def test_write_overwrites_dataset_and_catalog_record(lake, sales):
    tags = {"rows": "many", "format": "guess", "team": "Sales", "keys": ["month"]}
    lake.write(sales(("01", 1), ("02", 2)), UNPARTITIONED)
    lake.write(sales(("03", 3)), replace(UNPARTITIONED, tags=tags))
    assert collect_rows(lake.read(UNPARTITIONED)) == [("03", 3)]
    assert collect_rows(
        read_current_catalog(lake), "file_format", "row_count", "column_names", "tags"
    ) == [("parquet", 1, ["month", "amount"], {"team": "Sales", "keys": '["month"]'})]
    assert tags["rows"] == "many"


def test_similar_names_have_separate_catalog_records(lake, sales):
    names = ["a/b.parquet", "a_b.parquet"]
    lake.write_all({Dataset(Zone.RAW, name): sales() for name in names})
    assert_rows_equal(read_current_catalog(lake).select("object_name"), zip(names))


def test_failed_write_leaves_data_and_catalog_unchanged(lake, sales):
    lake.write(sales(("01", 1)), UNPARTITIONED)
    with pytest.raises(JOB_FAILURE_ERRORS):
        lake.merge(
            with_failing_column(sales(("01", 5))), UNPARTITIONED, add_up, Load("second")
        )
    assert collect_rows(lake.read(UNPARTITIONED)) == [("01", 1)]
    assert lake.documents().count() == 1
    lake.merge(sales(("01", 5)), UNPARTITIONED, add_up, Load("second"))
    assert collect_rows(lake.read(UNPARTITIONED)) == [("01", 6)]


def test_write_all_publishes_nothing_if_any_write_fails(lake, sales):
    with pytest.raises(JOB_FAILURE_ERRORS):
        lake.write_all(
            {
                UNPARTITIONED: sales(("01", 1)),
                BY_MONTH: with_failing_column(sales(("01", 1))),
            }
        )
    assert not lake.exists(UNPARTITIONED) and not lake.exists(BY_MONTH)
    assert list_data_files(lake, UNPARTITIONED) == []
    assert lake.documents().isEmpty()


def test_write_cannot_overwrite_its_own_input(lake, sales):
    lake.write(sales(("01", 1)), UNPARTITIONED)
    with pytest.raises(ValueError, match="same write reads"):
        lake.write(add_up(lake.read(UNPARTITIONED)), UNPARTITIONED)
    lake.write(
        lake.read(UNPARTITIONED),
        Dataset(Zone.PROCESS, "sales/plain", file_format="parquet"),
    )


def test_append_is_idempotent_per_load(lake, sales):
    for load in (
        Load("b"),
        Load("a"),
        Load("b"),
        Load("s", 0),
        Load("s", 1),
        Load("s", 0),
    ):
        version = lake.append(sales(("01", 1), (None, 2)), BY_MONTH, load)
    assert_rows_equal(lake.read(BY_MONTH), [("01", 1), (None, 2)] * 4)
    assert (version.number, version.row_count) == (4, 8)


def test_append_rejects_schema_mismatch(lake, sales):
    lake.write(sales(("01", 1)), UNPARTITIONED)
    with pytest.raises(ValueError, match="the load has"):
        lake.append(
            sales(("01", 1)).withColumn("amount", lit("x")), UNPARTITIONED, Load("bad")
        )


def test_merge_rewrites_only_affected_partitions(lake, sales):
    lake.merge(
        sales(("01", 1), ("a/b=c %", 2), (None, 3)), BY_MONTH, add_up, Load("first")
    )
    unaffected_files = lake.read(BY_MONTH, ["01"]).inputFiles()
    for _ in range(2):
        changes_df = sales(("a/b=c %", 10), (None, 10), ("04", 10))
        version = lake.merge(changes_df, BY_MONTH, add_up, Load("second"))
    assert_rows_equal(
        lake.read(BY_MONTH), [("01", 1), ("a/b=c %", 12), (None, 13), ("04", 10)]
    )
    assert lake.read(BY_MONTH, ["01"]).inputFiles() == unaffected_files
    assert version.row_count == 4
    assert_rows_equal(
        read_as_external_tool(lake, BY_MONTH), collect_rows(lake.read(BY_MONTH))
    )


def test_merge_writes_one_file_per_small_partition(lake, sales):
    rows = [(str(n % 12), n) for n in range(240)]
    lake.merge(sales(*rows), BY_MONTH, lambda merged_df: merged_df.repartition(8))
    assert_rows_equal(lake.read(BY_MONTH), rows)
    assert len(list_data_files(lake, BY_MONTH)) == 12


def test_retried_load_restores_missing_catalog_record(lake, sales, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(lake.journal, "record_write", lambda *_: None)
        lake.append(sales(("01", 1)), UNPARTITIONED, Load("only"))
    for _ in range(2):
        lake.append(sales(("01", 1)), UNPARTITIONED, Load("only"))
    assert [json.loads(row.body)["rows"] for row in lake.documents().collect()] == [1]


def test_second_writer_cannot_commit_same_version(lake, sales):
    version = lake.write(sales(), UNPARTITIONED)
    with pytest.raises(RuntimeError, match="another writer"):
        DatasetFiles(lake.storage, UNPARTITIONED.path).commit(version)


def test_external_file_is_readable_but_cannot_be_overwritten(lake, sales):
    dataset = Dataset(Zone.RAW, "sales/export.csv")
    file = Path(lake.storage.root_path, dataset.path)
    file.parent.mkdir(parents=True)
    file.write_bytes(b"id,price,ok,land\r\n1,2.5,True,NA\r\n2,NaN,False,\r\n")
    assert collect_rows(lake.read(dataset)) == [
        (1, 2.5, True, "NA"),
        (2, None, False, None),
    ]
    with pytest.raises(FileExistsError):
        lake.write(sales(), dataset)


def test_external_xml_is_read_by_row_tag(spark, tmp_path):
    (tmp_path / "a.xml").write_text(
        '<all><item id="7"><name>A &amp; B</name></item></all>'
    )
    items_df = read_external_files(
        spark, str(tmp_path), "XML", "_id int, name string", rowTag="item"
    )
    assert collect_rows(items_df) == [(7, "A & B")]


def test_overwrite_exposes_only_current_rows_and_archives_earlier_runs(
    spark, lake, sales
):
    for amount in (1, 2):
        lake.write(sales(("01", amount)), UNPARTITIONED)
    assert collect_rows(spark.read.parquet(lake.storage.uri(UNPARTITIONED.path))) == [
        ("01", 2)
    ]
    assert lake.superseded_folders(UNPARTITIONED) == []

    Lake(spark, lake.storage.root).write(sales(("01", 3)), UNPARTITIONED)
    assert collect_rows(read_as_external_tool(lake, UNPARTITIONED)) == [("01", 3)]
    lake.write(sales(("01", 4)), UNPARTITIONED)
    archived_paths = [
        f"{folder}/plain.parquet" for folder in lake.superseded_folders(UNPARTITIONED)
    ]
    assert_rows_equal(spark.read.parquet(*archived_paths), [("01", 2), ("01", 3)])


def test_write_interrupted_between_moves_is_readable_and_recoverable(
    spark, lake, sales, monkeypatch
):
    lake.write(sales(("01", 0), ("02", 0)), BY_MONTH)
    original_move = Storage.move
    expected = [("02", 0)]
    for fail_at in range(1, 6):

        def move_or_fail(
            storage, source, target, call_counter=count(1), failing_call=fail_at
        ):
            if next(call_counter) == failing_call:
                raise Stopped
            original_move(storage, source, target)

        changes_df = sales(("01", fail_at), ("02", fail_at)).coalesce(1)
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(Storage, "move", move_or_fail)
            Lake(spark, lake.storage.root).replace_partitions(
                changes_df, BY_MONTH, ["01"]
            )
        expected.append(("02", fail_at))
        assert_rows_equal(lake.read(BY_MONTH), [*expected, ("01", fail_at)])
        lake.recover(BY_MONTH)
        assert_rows_equal(
            read_as_external_tool(lake, BY_MONTH), [*expected, ("01", fail_at)]
        )


def test_upsert_write_amplification_is_at_most_2x_over_ten_batches(lake, sales):
    dataset = replace(UNPARTITIONED, upsert=Upsert(["month"], ["amount"]))
    rows_written, rows_stored, expected = 0, 0, {}
    for batch in range(10):
        rows = [(str(key), batch) for key in range(95 * batch, 95 * batch + 100)]
        version = lake.upsert(sales(*rows), dataset, Load("stream", batch))
        rows_written += version.row_count - (rows_stored if version.change_rows else 0)
        rows_stored = version.row_count
        expected = expected | dict(rows)
    assert rows_written <= 2 * 1000 and version.change_rows
    assert_rows_equal(lake.read(UNPARTITIONED), expected.items())
    assert (
        len(lake.storage.entries(f"_lake/{UNPARTITIONED.path}"))
        == len(version.loads)
        == 1
    )
    lake.compact(UNPARTITIONED)
    assert_rows_equal(read_as_external_tool(lake, UNPARTITIONED), expected.items())


@pytest.mark.parametrize(
    ("note", "is_split"), [('"a ""b"", c"', True), ('"two\nlines"', False)]
)
def test_large_external_csv_is_split_unless_multiline(spark, tmp_path, note, is_split):
    (tmp_path / "a.csv").write_text("id,note,gap\n" + f'1,{note},\n2,x,""\n' * 5000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        rows = read_external_files(
            spark, str(tmp_path), "csv", "id int, note string, gap string"
        )
        assert (rows.rdd.getNumPartitions() > 1) == is_split
        assert_rows_equal(
            rows, [(1, note[1:-1].replace('""', '"'), None), (2, "x", "")] * 5000
        )


def test_large_external_csv_preserves_byte_order_marks_in_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,id\n" + "\ufeffx,1\n" * 9000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        rows = read_external_files(spark, str(tmp_path), "csv", "name string, id int")
        assert_rows_equal(rows, [("\ufeffx", 1)] * 9000)


def test_compact_rejects_append_only_dataset(lake, sales):
    lake.append(sales(("01", 1)), replace(UNPARTITIONED, tags={"append_only": True}))
    with pytest.raises(ValueError, match="stream"):
        lake.compact(UNPARTITIONED)
