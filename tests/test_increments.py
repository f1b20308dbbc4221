"""Test that reruns on an existing lake ingest new data and update the marts and governance records."""

import json
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakeward import Lake, Zone
from lakeward.plans import datasets, deliveries, increments, refresh, zones
from lakeward.queries import incremental, incremental_sql
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_customer,
    product,
    collect_rows,
    run_with_injected_failures,
    make_sale,
    table,
    write_tables,
)

INCREMENTAL_JOBS = [
    incremental.run_lake_incrementally,
    incremental.stream_ingest_transactions,
    incremental.stream_upsert_transactions,
    incremental.stream_sales_by_category,
    incremental.stream_customer_rfm,
    incremental.stream_quality_monitor,
    incremental.stream_denied_access_alerts,
    incremental.refresh_month_partitions,
    incremental.refresh_sales_by_category,
    incremental.upsert_customers,
    incremental.customer_history,
]
# The customers and their addresses are synthetic.
ERASED_EMAIL = "gone@mail.example"
SOURCE_TABLES = {
    "raw_transactions": [make_sale(1, "C1"), make_sale(2, "C2", product="P2")],
    "raw_customers": [make_customer("C1"), make_customer("C2", email=ERASED_EMAIL)],
    "raw_products": [product("P1"), product("P2", "books"), product("P2", "books")],
}


def make_crm_update(update_id, day, is_deleted=False):
    return (
        update_id,
        *make_customer("C2", email=ERASED_EMAIL),
        is_deleted,
        at(day),
        at("2024-02-01"),
    )


def make_upload(file_id, name, day, body):
    return file_id, Zone.RAW, name, at(day), body


def read_stored_emails(lake, *folders):
    root = Path(lake.storage.root_path)
    tables = [
        pq.read_table(f)
        for folder in folders
        for f in (root / folder).rglob("part-*.parquet")
    ]
    return {
        email
        for tbl in tables
        if "email" in tbl.schema.names
        for email in tbl["email"].to_pylist()
    }


def get_version_numbers(lake, target_datasets):
    return [lake.version(dataset).number for dataset in target_datasets]


@pytest.fixture(scope="module")
def second_runs(spark, tmp_path_factory):
    """Run each job on a subset of the rows, then on the full tables split into different files."""
    growing_tables = (
        "raw_transactions",
        "access_requests",
        "crm_updates",
        "raw_customers",
        "raw_products",
    )
    initial_tables = {
        **EDGE_CASE_TABLES,
        **{name: EDGE_CASE_TABLES[name][::2] for name in growing_tables},
    }
    initial_dir = write_tables(tmp_path_factory.mktemp("before"), initial_tables)
    full_dir = write_tables(tmp_path_factory.mktemp("whole"), EDGE_CASE_TABLES)
    split_dir = tmp_path_factory.mktemp("after")
    lakes_dir = tmp_path_factory.mktemp("lakes")
    for file in full_dir.iterdir():
        (split_dir / file.name).mkdir()
        pq.write_table(
            pq.read_table(file).slice(0, 3), split_dir / file.name / "a.parquet"
        )
        pq.write_table(
            pq.read_table(file).slice(3), split_dir / file.name / "b.parquet"
        )

    def run_twice(job):
        lake_root = str(lakes_dir / job.__name__)
        sql = getattr(incremental_sql, job.__name__.upper())
        job(spark, str(initial_dir), lake_root)
        assert_matches_sql(job(spark, str(split_dir), lake_root), sql, full_dir)

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {job: pool.submit(run_twice, job) for job in INCREMENTAL_JOBS}


@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_incremental_job_matches_full_rebuild_after_new_data(second_runs, job):
    second_runs[job].result()


def test_streamed_sale_and_erasure_propagate_to_marts(spark, lake, tmp_path):
    write_tables(tmp_path, SOURCE_TABLES)
    zones.run_lake(lake, datasets.make_source_reader(spark, str(tmp_path)), "first")
    initial_files = set(lake.read(datasets.TRANSACTIONS).inputFiles())

    sales = [
        *SOURCE_TABLES["raw_transactions"],
        make_sale(3, "C2", received="2024-01-20"),
    ]
    erasure = [make_crm_update(1, "2024-01-20", is_deleted=True)]
    write_tables(
        tmp_path, {**SOURCE_TABLES, "raw_transactions": sales, "crm_updates": erasure}
    )
    mart_df = incremental.run_lake_incrementally(
        spark, str(tmp_path), lake.storage.root
    )
    expected = [("C1", 1, "c@mail.example"), ("C2", 2, None)]
    assert_rows_equal(
        mart_df.select("customer_id", "transaction_count", "email"), expected
    )
    assert initial_files < set(lake.read(datasets.TRANSACTIONS).inputFiles())
    assert ERASED_EMAIL not in read_stored_emails(lake, Zone.PROCESS, Zone.ACCESS)
    for dataset in increments.PRODUCT_MARTS:
        rebuilt_df = datasets.make_source_reader(spark, str(tmp_path))(dataset)
        assert_rows_equal(lake.read(dataset), collect_rows(rebuilt_df))

    versions_before_rerun = get_version_numbers(lake, datasets.CORE_DATASETS)
    incremental.run_lake_incrementally(spark, str(tmp_path), lake.storage.root)
    assert get_version_numbers(lake, datasets.CORE_DATASETS) == versions_before_rerun


def test_incremental_run_recovers_from_failure_after_each_write(
    spark, lake, tmp_path, monkeypatch
):
    sales = [
        *SOURCE_TABLES["raw_transactions"],
        make_sale(3, "C2", received="2024-01-20"),
    ]
    write_tables(tmp_path, {**SOURCE_TABLES, "raw_transactions": sales})

    def run():
        return incremental.run_lake_incrementally(
            spark, str(tmp_path), lake.storage.root
        )

    run_with_injected_failures(run, monkeypatch, points=["after"])
    assert_matches_sql(run(), incremental_sql.RUN_LAKE_INCREMENTALLY, tmp_path)


def test_erased_email_stays_purged_from_files_after_late_update(spark, lake):
    lake.write(
        table(spark, "raw_customers", SOURCE_TABLES["raw_customers"]),
        datasets.RAW_CUSTOMERS,
    )
    for update in (
        make_crm_update(1, "2024-01-05"),
        make_crm_update(3, "2024-01-20", True),
        make_crm_update(2, "2024-01-10"),
    ):
        reopened_lake = Lake(spark, lake.storage.root)
        updates_df = table(spark, "crm_updates", [update])
        refresh.upsert_customers(reopened_lake, updates_df)
        refresh.extend_customer_history(reopened_lake, updates_df)
    assert read_stored_emails(lake, Zone.PROCESS) == {"c@mail.example", None}


def test_product_files_restate_historical_sales(spark, lake, tmp_path):
    def make_products_xml(*categories):
        records = [
            f'<product id="P2"><category>{name}</category></product>'
            for name in categories
        ]
        return f"<products>{''.join(records)}<product/></products>"

    files = [
        make_upload(
            1,
            "inventory/new.xml",
            "2024-01-09",
            make_products_xml("garden", "home office"),
        ),
        make_upload(
            2, "inventory/cut.xml", "2024-01-10", make_products_xml("lost")[:-3]
        ),
        make_upload(
            3, "inventory/late.xml", "2024-01-01", make_products_xml("outdated")
        ),
    ]
    source_dir = str(write_tables(tmp_path, {**SOURCE_TABLES, "landing_files": files}))
    mart_df = incremental.restate_product_marts(spark, source_dir, lake.storage.root)
    expected = [("Toys", "2024-01", 10, 1, 1), ("Home Office", "2024-01", 10, 1, 1)]
    assert_rows_equal(mart_df, expected)
    assert_rows_equal(
        lake.read(datasets.SALES_BY_CATEGORY_CSV).drop("average_sale"), expected
    )
    performance_df = lake.read(datasets.PRODUCT_PERFORMANCE).select(
        "product_id", "category"
    )
    assert_rows_equal(performance_df, [("P1", "Toys"), ("P2", "Home Office")])
    assert collect_rows(lake.read(increments.QUARANTINED_PRODUCT_FILES), "file_id") == [
        (2,)
    ]

    versions_before_rerun = get_version_numbers(lake, datasets.CORE_DATASETS)
    incremental.restate_product_marts(spark, source_dir, lake.storage.root)
    assert get_version_numbers(lake, datasets.CORE_DATASETS) == versions_before_rerun


def test_csv_copy_reuses_mart_when_up_to_date(spark, lake, tmp_path, monkeypatch):
    derived_datasets = []

    def derive_spy(dataset, read):
        derived_datasets.append(dataset)
        return datasets.derive(dataset, read)

    monkeypatch.setattr(zones, "derive", derive_spy)
    mart = datasets.SALES_BY_CATEGORY
    csv_copy = datasets.SALES_BY_CATEGORY_CSV
    zones.ingest_raw_zone(
        lake,
        datasets.make_source_reader(spark, str(write_tables(tmp_path, SOURCE_TABLES))),
    )
    zones.refresh_stale_datasets(lake, [csv_copy, mart])
    assert mart in derived_datasets and csv_copy not in derived_datasets
    assert_rows_equal(lake.read(csv_copy), collect_rows(lake.read(mart)))

    lake.write(
        table(spark, "raw_products", [product("P1", "garden")]), datasets.RAW_PRODUCTS
    )
    zones.refresh_stale_datasets(lake, [csv_copy])
    assert collect_rows(lake.read(csv_copy), "product_category") == [("Garden",)]


def test_parquet_datasets_use_zstd_compression(spark, tmp_path):
    Lake(spark, str(tmp_path)).write(
        spark.range(3, numPartitions=1), datasets.TRANSACTIONS
    )
    (file,) = (tmp_path / datasets.TRANSACTIONS.path).glob("part-*")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_reuploaded_file_replaces_only_its_own_records(lake, tmp_path):
    def upload_file(name, day, *lines):
        file = tmp_path / "drops/sales" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join(lines))
        os.utime(file, (0, at(day).timestamp()))

    feed = deliveries.SALES_CSV
    landing_dir = str(tmp_path / "drops")
    accepted, rejected = map(
        deliveries.of_latest_uploads, (feed.accepted, feed.rejected)
    )
    upload_file("a.csv", "2023-11-05", "header", "1,,,,,")
    upload_file("b.csv", "2023-12-05", "header", "2,,,,,", "bad")
    upload_file("c.csv", "2023-12-06", "header", "3,,,,,", "worse")
    upload_file("d.csv", "2023-12-07", "header", "4,,,,,")
    deliveries.load_new_drops(lake, landing_dir)
    november_files = lake.read(accepted, ["2023-11"]).inputFiles()

    upload_file("b.csv", "2024-01-05", "header", "5,,,,,")
    upload_file("d.csv", "2024-01-05")
    for _ in range(2):
        deliveries.load_new_drops(lake, landing_dir)
    assert_rows_equal(lake.read(accepted).select("transaction_id"), [(1,), (3,), (5,)])
    assert collect_rows(lake.read(rejected), "raw_text") == [("worse",)]
    assert lake.read(accepted, ["2023-11"]).inputFiles() == november_files
    entries = [json.loads(row.body) for row in lake.documents().collect()]
    assert sorted(e["rows"] for e in entries if e["object_name"] == accepted.name) == [
        3,
        4,
    ]
