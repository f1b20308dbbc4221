"""Test that streaming and incremental loads match a full rebuild despite reordering and failures."""

from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from lakeward import Load
from lakeward.plans import govern, records, refresh
from lakeward.plans.datasets import RAW_CUSTOMERS, RAW_TRANSACTIONS
from lakeward.queries import catalog_sql, incremental_sql, lineage_sql, marts_sql
from lakeward.queries.common import loads_between, read_policy
from lakeward.queries.incremental import stream_upsert_transactions
from lakeward.queries.marts import clean_products
from lakeward.retail import cleaning, crm
from lakeward.sources import schemas
from lakeward.sources.tables import read_table, table_path
from lakeward.sources.versions import CONTROL_FOLDER
from lakeward.streaming import alerts, marts, quality, transactions
from lakeward.streaming.runner import (
    read_file_stream,
    deliver_and_process,
    make_inbox_dataset,
)
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    collect_rows,
    run_with_injected_failures,
    make_sale,
    table,
    write_tables,
)


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES)


def split_into_shuffled_batches(spark, table_name, parts=3):
    """Split a table's rows into random batches, ignoring their arrival order."""
    rows = Random(5).sample(
        EDGE_CASE_TABLES[table_name], len(EDGE_CASE_TABLES[table_name])
    )
    return [
        table(spark, table_name, rows[offset::parts]).coalesce(1)
        for offset in range(parts)
    ]


def replay(lake, job, batches):
    for batch_df in batches:
        deliver_and_process(lake, make_inbox_dataset("test"), job, batch_df)


@pytest.fixture
def run_stream(spark, lake, tmp_path, monkeypatch):
    """Run a job on out-of-order batches, inject failures in the second, and restart with no new data."""

    def run(job, table_name="raw_transactions"):
        inbox = str(tmp_path / "inbox")
        batches = split_into_shuffled_batches(spark, table_name)

        def process_available():
            job(
                lake, read_file_stream(spark, inbox, batches[0].schema)
            ).awaitTermination()

        for index, batch_df in enumerate([*batches, batches[0].limit(0)]):
            batch_df.write.mode("append").parquet(inbox)
            (
                run_with_injected_failures(process_available, monkeypatch)
                if index == 1
                else process_available()
            )
        process_available()

    return run


def test_stream_ingests_rows_exactly_once(lake, run_stream):
    run_stream(transactions.land_transactions)
    assert_rows_equal(lake.read(RAW_TRANSACTIONS), EDGE_CASE_TABLES["raw_transactions"])
    assert govern.read_current_catalog(lake).first().row_count == len(
        EDGE_CASE_TABLES["raw_transactions"]
    )


def test_stream_upserts_transactions(lake, source_dir, run_stream):
    run_stream(transactions.upsert_transactions)
    current_df = lake.read(transactions.CURRENT_TRANSACTIONS)
    assert_matches_sql(
        current_df, incremental_sql.STREAM_UPSERT_TRANSACTIONS, source_dir
    )
    null_id_rows = [
        row for row in EDGE_CASE_TABLES["raw_transactions"] if row[0] is None
    ]
    assert_rows_equal(lake.read(transactions.TRANSACTIONS_WITHOUT_ID), null_id_rows)


def test_streaming_category_totals_match_sql(spark, lake, source_dir, run_stream):
    run_stream(
        partial(
            marts.track_category_sales, products=clean_products(spark, str(source_dir))
        )
    )
    totals_df = lake.read(marts.DAILY_CATEGORY_SALES)
    assert_matches_sql(totals_df, incremental_sql.STREAM_SALES_BY_CATEGORY, source_dir)


def test_streaming_rfm_segments_match_sql(lake, source_dir, run_stream):
    run_stream(marts.track_customer_rfm)
    assert_matches_sql(
        marts.current_rfm(lake), incremental_sql.STREAM_CUSTOMER_RFM, source_dir
    )


def test_streaming_quality_counts_match_sql(lake, source_dir, run_stream):
    run_stream(quality.monitor_quality)
    daily_quality_df = lake.read(quality.DAILY_QUALITY)
    assert_matches_sql(
        daily_quality_df, incremental_sql.STREAM_QUALITY_MONITOR, source_dir
    )


def test_streaming_alerts_match_sql(spark, lake, source_dir, run_stream):
    policy = read_policy(spark, str(source_dir))
    run_stream(partial(alerts.alert_on_denied_bursts, policy=policy), "access_requests")
    alerts_df = alerts.read_alerts(lake)
    assert not alerts_df.isEmpty()
    assert_matches_sql(
        alerts_df, incremental_sql.STREAM_DENIED_ACCESS_ALERTS, source_dir
    )


def test_late_request_merges_bursts_across_month_boundary(spark, lake, source_dir):
    def make_denied_requests(*timestamps):
        rows = [
            (int(at(t).timestamp()), at(t), "ann", None, None, None, "read", 0)
            for t in timestamps
        ]
        return table(spark, "access_requests", rows)

    start = "2024-01-31 23:41"
    end = "2024-02-01 00:21"
    short_bursts_df = make_denied_requests(
        start, "2024-01-31 23:51", "2024-02-01 00:11", end
    )
    late_df = make_denied_requests("2024-02-01 00:01", end, "2024-02-01 00:31:01")
    job = partial(
        alerts.alert_on_denied_bursts, policy=read_policy(spark, str(source_dir))
    )
    replay(lake, job, [short_bursts_df, late_df])
    assert collect_rows(alerts.read_alerts(lake)) == [("ann", at(start), at(end), 5)]


def test_batch_does_not_rewrite_earlier_alert_partitions(spark, lake, source_dir):
    def make_burst(month):
        timestamps = [at(f"2023-{month}-15 10:0{minute}") for minute in range(5)]
        rows = [
            (int(t.timestamp()), t, "ann", None, None, None, "read", 0)
            for t in timestamps
        ]
        return table(spark, "access_requests", rows)

    job = partial(
        alerts.alert_on_denied_bursts, policy=read_policy(spark, str(source_dir))
    )
    replay(lake, job, [make_burst(10)])
    october_files = set(lake.read(alerts.ALERTS).inputFiles())
    replay(lake, job, [make_burst(11)])
    assert october_files < set(lake.read(alerts.ALERTS).inputFiles())


def test_quality_monitor_stores_only_new_ids_and_earlier_arrivals(spark, lake):
    first_batch = [
        make_sale(transaction_id, received="2024-01-10") for transaction_id in range(20)
    ]
    second_batch = [make_sale(1, received="2024-01-05"), make_sale(2), make_sale(99)]
    batches = [
        table(spark, "raw_transactions", rows) for rows in (first_batch, second_batch)
    ]
    replay(lake, quality.monitor_quality, batches)
    state_df = lake.read(quality.FIRST_DELIVERIES)
    assert_rows_equal(
        state_df.filter("batch = 1").select("transaction_id"), [(1,), (99,)]
    )
    assert state_df.count() == 22


def test_rfm_batch_publishes_only_changed_customers(spark, lake):
    first_batch = [make_sale(1, "ann"), make_sale(2, "bo")]
    second_batch = [make_sale(3, "bo")]
    batches = [
        table(spark, "raw_transactions", rows) for rows in (first_batch, second_batch)
    ]
    replay(lake, marts.track_customer_rfm, batches)
    changes_df = lake.read(marts.RFM_CHANGES).select(
        "batch", "customer_id", "transaction_count"
    )
    assert_rows_equal(changes_df, [(0, "ann", 1), (0, "bo", 1), (1, "bo", 2)])
    checkpoint_dir = f"{CONTROL_FOLDER}/{marts.RFM_CHANGES.path}/progress"
    assert "RocksDBStateStoreProvider" in lake.storage.read_text(
        f"{checkpoint_dir}/offsets/0"
    )


def test_lost_checkpoint_fails_instead_of_skipping_rows(spark, lake):
    batch_df = table(spark, "raw_transactions", [make_sale()])
    lake.append(batch_df, RAW_TRANSACTIONS, Load("stream", 7))
    with pytest.raises(StreamingQueryException, match="later batches"):
        replay(lake, transactions.land_transactions, [batch_df])


def test_csv_stream_stays_active_with_processing_time_trigger(spark, lake, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    stream_df = read_file_stream(spark, str(inbox), schemas.TRANSACTIONS, "CSV")
    header = ",".join(stream_df.columns)
    (inbox / "a.csv").write_text(f"{header}\n1,C1,2024-01-15,P1,10,cash,2024-01-16\n")
    query = transactions.land_transactions(lake, stream_df, interval="100 milliseconds")
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert collect_rows(lake.read(RAW_TRANSACTIONS)) == [make_sale()]


def test_multi_file_table_is_ingested_once(spark, lake, source_dir, tmp_path):
    for batch_df in split_into_shuffled_batches(spark, "raw_transactions"):
        batch_df.write.mode("append").parquet(
            table_path(str(tmp_path), "raw_transactions")
        )
    for _ in range(2):
        current_df = stream_upsert_transactions(spark, str(tmp_path), lake.storage.root)
    assert_matches_sql(
        current_df, incremental_sql.STREAM_UPSERT_TRANSACTIONS, source_dir
    )
    assert lake.version(transactions.CURRENT_TRANSACTIONS).number == 2


def test_load_updates_only_affected_month_partitions(spark, lake, monkeypatch):
    history_rows = [make_sale(1, sold="2023-11-05"), make_sale(2, sold="2023-12-05")]
    late_rows = [
        make_sale(3, sold="2023-12-31"),
        make_sale(3, sold="2023-12-31"),
        make_sale(4, sold=None),
    ]
    refresh.add_transactions(
        lake, table(spark, "raw_transactions", history_rows), Load("history")
    )
    november_files = lake.read(refresh.TRANSACTIONS_BY_MONTH, ["2023-11"]).inputFiles()

    late_df = table(spark, "raw_transactions", late_rows)
    load_late_rows = partial(refresh.add_transactions, lake, late_df, Load("late"))
    run_with_injected_failures(load_late_rows, monkeypatch)
    load_late_rows()
    rebuilt_df = cleaning.clean_transactions(
        table(spark, "raw_transactions", history_rows + late_rows)
    )
    assert_rows_equal(
        lake.read(refresh.TRANSACTIONS_BY_MONTH).select(rebuilt_df.columns),
        collect_rows(rebuilt_df),
    )
    assert (
        lake.read(refresh.TRANSACTIONS_BY_MONTH, ["2023-11"]).inputFiles()
        == november_files
    )
    assert govern.read_current_catalog(lake).first().row_count == 5


def test_category_mart_refresh_is_order_independent(
    spark, lake, source_dir, monkeypatch
):
    history_df = read_table(spark, str(source_dir), "raw_transactions")
    batches = loads_between(
        history_df, "received_at", at("2024-01-31"), at("2024-02-01")
    )
    products_df = clean_products(spark, str(source_dir))

    def apply_batch(batch_number):
        refresh.refresh_sales_by_category(
            lake, batches[batch_number - 1], Load(str(batch_number)), products_df
        )

    apply_batch(3)
    run_with_injected_failures(partial(apply_batch, 1), monkeypatch)
    for batch_number in (2, 3, 1):
        apply_batch(batch_number)
    mart_df = lake.read(refresh.SALES_BY_CATEGORY_BY_MONTH).drop("last_received_at")
    assert_matches_sql(mart_df, marts_sql.SALES_BY_CATEGORY, source_dir)


def test_customer_upsert_is_order_independent(spark, lake, source_dir, monkeypatch):
    lake.write(read_table(spark, str(source_dir), "raw_customers"), RAW_CUSTOMERS)
    batches = split_into_shuffled_batches(spark, "crm_updates")
    for updates_df in batches:
        run_with_injected_failures(
            partial(refresh.upsert_customers, lake, updates_df), monkeypatch
        )
    refresh.upsert_customers(lake, batches[0])
    state_df = lake.read(refresh.MAINTAINED_CUSTOMERS)
    assert_matches_sql(
        crm.current_customers(state_df), incremental_sql.UPSERT_CUSTOMERS, source_dir
    )
    assert set(collect_rows(state_df.filter("is_deleted"), *crm.PII_COLUMNS)) == {
        (None,) * 5
    }


def test_catalog_upsert_is_order_independent(spark, lake, source_dir):
    batches = split_into_shuffled_batches(spark, "catalog_entries")
    for entries_df in (*batches, batches[1]):
        records.upsert_catalog(lake, entries_df)
    assert_matches_sql(
        lake.read(records.CURRENT_CATALOG), catalog_sql.UPSERT_CATALOG, source_dir
    )


def test_lineage_upsert_is_order_independent(spark, lake, source_dir):
    first_df, second_df = split_into_shuffled_batches(
        spark, "govern_documents", parts=2
    )
    records.upsert_lineage_documents(lake, first_df)
    records.upsert_logged_edges(
        lake, read_table(spark, str(source_dir), "lineage_edges")
    )
    for documents_df in (second_df, first_df):
        records.upsert_lineage_documents(lake, documents_df)
    edges_df = lake.read(records.CURRENT_EDGES).drop("record_id", "from_document")
    assert_matches_sql(edges_df, lineage_sql.RECORD_LINEAGE, source_dir)
    rejected_sql = (
        f"SELECT * FROM ({catalog_sql.REJECTED_DOCUMENTS}) WHERE section = 'lineage'"
    )
    assert_matches_sql(lake.read(records.REJECTED_LINEAGE), rejected_sql, source_dir)
