"""Replay historical source data through the streaming and incremental jobs.

The history is applied in batches to simulate live ingestion. When rerun on the same lake, a job
ingests only unprocessed rows. Each job returns the final stored state.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from lakeward.functions.dates import timestamp_literal
from lakeward.functions.numbers import sum_money
from lakeward.operators.relational import aggregate
from lakeward.plans import datasets, increments, refresh, zones
from lakeward.plans.datasets import (
    RAW_CUSTOMERS,
    RAW_PRODUCTS,
    RAW_TRANSACTIONS,
    make_source_reader,
)
from lakeward.queries.common import in_two_loads, loads_between, open_lake, read_policy
from lakeward.queries.marts import clean_products
from lakeward.retail import crm
from lakeward.sources.dataset import Dataset
from lakeward.sources.lake import Lake
from lakeward.sources.tables import read_table
from lakeward.streaming import alerts, marts, quality, transactions
from lakeward.streaming.runner import (
    Job,
    deliver_and_process,
    make_inbox_dataset,
    start_job,
    find_undelivered_rows,
)
from lakeward.streaming.transactions import SALES_INBOX, land_transactions


def stream_ingest_transactions(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream transactions into the raw zone exactly once, restarting the query halfway."""
    lake = open_lake(spark, lake_root)
    for batch_df in in_two_loads(_pending_sales(lake, source_dir), "received_at"):
        deliver_and_process(lake, SALES_INBOX, land_transactions, batch_df)
    return lake.read(RAW_TRANSACTIONS)


def stream_upsert_transactions(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert streamed transactions, keeping the latest version of each."""
    lake = open_lake(spark, lake_root)
    _stream_sales(
        lake, source_dir, _sales_inbox("upserts"), transactions.upsert_transactions
    )
    return lake.read(transactions.CURRENT_TRANSACTIONS)


def stream_sales_by_category(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Aggregate streamed transactions into daily totals per product category."""
    lake = open_lake(spark, lake_root)
    products = clean_products(spark, source_dir)
    inbox = _sales_inbox("category_sales")
    mart = marts.DAILY_CATEGORY_SALES

    def recompute_mart() -> None:
        marts.recompute_category_sales(lake, lake.read(inbox), products)

    job = partial(marts.track_category_sales, products=products)
    with increments.following_categories(lake, mart, products, recompute_mart):
        _stream_sales(lake, source_dir, inbox, job)
    return lake.read(mart)


def stream_customer_rfm(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Compute each customer's running totals and RFM segment from streamed transactions."""
    lake = open_lake(spark, lake_root)
    _stream_sales(
        lake, source_dir, _sales_inbox("customer_rfm"), marts.track_customer_rfm
    )
    return marts.current_rfm(lake)


def stream_quality_monitor(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Run quality checks on streamed transactions and return one result per received date."""
    lake = open_lake(spark, lake_root)
    _stream_sales(
        lake, source_dir, _sales_inbox("quality_monitor"), quality.monitor_quality
    )
    return lake.read(quality.DAILY_QUALITY)


def stream_denied_access_alerts(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream the access request log and alert on bursts of denied requests."""
    lake = open_lake(spark, lake_root)
    requests = read_table(spark, source_dir, "access_requests")
    inbox = make_inbox_dataset("access_alerts")
    job = partial(alerts.alert_on_denied_bursts, policy=read_policy(spark, source_dir))
    for batch_df in in_two_loads(
        find_undelivered_rows(lake, inbox, job, requests, "requested_at"), "request_id"
    ):
        deliver_and_process(lake, inbox, job, batch_df)
    return alerts.read_alerts(lake)


def refresh_month_partitions(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    new_since: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Backfill monthly partitions, add the newer transactions and return a summary per month."""
    lake = open_lake(spark, lake_root)
    job = _as_job(refresh.TRANSACTIONS_BY_MONTH, refresh.add_transactions)
    _stream_sales(lake, source_dir, refresh.MONTHS_INBOX, job, new_since)
    return aggregate(
        lake.read(refresh.TRANSACTIONS_BY_MONTH),
        ["month_year"],
        row_count=count("*"),
        total_amount=sum_money("amount"),
        added_rows=count_if(col("received_at") >= timestamp_literal(new_since)),
    )


def refresh_sales_by_category(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    day: datetime = datetime(2024, 1, 31),
) -> DataFrame:
    """Build the category mart in three batches: sales received before, on and after ``day``."""
    lake = open_lake(spark, lake_root)
    products = clean_products(spark, source_dir)
    inbox = refresh.CATEGORY_INBOX
    mart = refresh.SALES_BY_CATEGORY_BY_MONTH

    def recompute_mart() -> None:
        refresh.restate_sales_by_category(lake, lake.read(inbox), products)

    job = _as_job(mart, partial(refresh.refresh_sales_by_category, products=products))
    starts = (day, day + timedelta(days=1))
    with increments.following_categories(lake, mart, products, recompute_mart):
        _stream_sales(lake, source_dir, inbox, job, *starts)
    batch_flags = [
        (col("last_received_at") >= timestamp_literal(ts)).cast("int") for ts in starts
    ]
    return (
        lake.read(mart)
        .withColumn("last_load", sum(batch_flags, lit(1)))
        .drop("last_received_at")
    )


def upsert_customers(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Apply CRM upserts and deletes to the stored customers and return the current records.

    Also refreshes the cleaned customers and the customer mart if they exist in the lake.
    """
    lake = open_lake(spark, lake_root)
    increments.land_changed_extracts(
        lake, make_source_reader(spark, source_dir), [RAW_CUSTOMERS]
    )
    for updates in _crm_batches(spark, source_dir):
        refresh.upsert_customers(lake, updates)
    downstream_datasets = (datasets.CUSTOMERS, datasets.CUSTOMER_SUMMARY)
    zones.refresh_stale_datasets(lake, filter(lake.exists, downstream_datasets))
    return crm.current_customers(lake.read(refresh.MAINTAINED_CUSTOMERS))


def customer_history(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain and return each customer's SCD Type 2 history since its last deletion."""
    lake = open_lake(spark, lake_root)
    increments.land_changed_extracts(
        lake, make_source_reader(spark, source_dir), [RAW_CUSTOMERS]
    )
    for updates in _crm_batches(spark, source_dir):
        refresh.extend_customer_history(lake, updates)
    return crm.history(lake.read(refresh.CUSTOMER_HISTORY))


def run_lake_incrementally(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Propagate new sales and CRM changes to all marts and return the customer mart."""
    lake = open_lake(spark, lake_root)
    read_source = make_source_reader(spark, source_dir)
    increments.land_changed_extracts(lake, read_source, [RAW_CUSTOMERS, RAW_PRODUCTS])
    sales_batches = in_two_loads(_pending_sales(lake, source_dir), "received_at")
    update_batches = _crm_batches(spark, source_dir)
    for new_sales, new_updates in zip(sales_batches, update_batches, strict=True):
        increments.run_incremental_load(lake, new_sales, new_updates)
    return lake.read(datasets.CUSTOMER_SUMMARY).select(
        "customer_id",
        *("transaction_count", "total_spend", "last_purchase_date"),
        *("first_name", "last_name", "email", "customer_segment"),
    )


def restate_product_marts(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the product marts, apply the XML product updates and return the category mart."""
    lake = open_lake(spark, lake_root)
    read_source = make_source_reader(spark, source_dir)
    increments.land_changed_extracts(
        lake, read_source, [RAW_TRANSACTIONS, RAW_PRODUCTS]
    )
    zones.refresh_stale_datasets(lake, increments.PRODUCT_MARTS)
    for uploads in in_two_loads(
        read_table(spark, source_dir, "landing_files"), "file_id"
    ):
        increments.restate_products(lake, uploads)
    return lake.read(datasets.SALES_BY_CATEGORY).drop("average_sale")


def _sales_inbox(name: str) -> Dataset:
    return make_inbox_dataset(name, RAW_TRANSACTIONS)


def _stream_sales(
    lake: Lake, source_dir: str, inbox: Dataset, job: Job, *starts: datetime
) -> None:
    """Run a job on its unprocessed sales, split at ``starts`` or into two batches by default."""
    history_df = read_table(lake.spark, source_dir, "raw_transactions")
    pending_df = find_undelivered_rows(lake, inbox, job, history_df, "received_at")
    split_batches = loads_between if starts else in_two_loads
    for batch_df in split_batches(pending_df, "received_at", *starts):
        deliver_and_process(lake, inbox, job, batch_df)


def _pending_sales(lake: Lake, source_dir: str) -> DataFrame:
    sales = read_table(lake.spark, source_dir, "raw_transactions")
    return find_undelivered_rows(
        lake, SALES_INBOX, land_transactions, sales, "received_at", RAW_TRANSACTIONS
    )


def _crm_batches(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return in_two_loads(read_table(spark, source_dir, "crm_updates"), "received_at")


def _as_job(dataset: Dataset, process_batch: Callable[..., None]) -> Job:
    return lambda lake, stream: start_job(
        lake, dataset, stream, partial(process_batch, lake)
    )
