"""Streaming jobs that ingest raw transactions and upsert the latest version of each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from lakeward.operators.changes import Upsert
from lakeward.plans.datasets import (
    PRODUCTS,
    RAW_TRANSACTIONS,
    TRANSACTION_PRODUCT_VIEW,
    TRANSACTIONS,
)
from lakeward.retail import cleaning
from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.lake import Lake
from lakeward.sources.versions import Load
from lakeward.streaming.runner import make_inbox_dataset, start_job
from lakeward.workspace import run_concurrently

# Sort columns, in priority order, for picking the current row among those with the same ID.
VERSION_ORDER = (
    "received_at",
    "amount",
    "transaction_date",
    "customer_id",
    "product_id",
    "payment_method",
)

SALES_INBOX = make_inbox_dataset("landing", RAW_TRANSACTIONS)
CURRENT_TRANSACTIONS = Dataset(
    Zone.PROCESS,
    "sales/current_transactions.parquet",
    upsert=Upsert(["transaction_id"], VERSION_ORDER, summed=["delivery_count"]),
    tags={
        **RAW_TRANSACTIONS.stewardship,
        "description": "The current version of each sale",
        "primary_keys": ["transaction_id"],
    },
)
TRANSACTIONS_WITHOUT_ID = Dataset(
    Zone.PROCESS,
    "quarantine/transactions_without_id.parquet",
    tags={
        **RAW_TRANSACTIONS.stewardship,
        "description": "Streamed sales that can't be upserted because they have no id",
    },
)


def land_transactions(
    lake: Lake, stream: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append every incoming row to the raw transactions, unchanged and exactly once.

    If the process zone is up to date, the rows are also cleaned and appended there for the next
    access stage run. If it is stale, or the job fails between writes, the process stage loads them.
    """
    processed_datasets = (TRANSACTIONS, TRANSACTION_PRODUCT_VIEW)

    def apply_batch(batch_df: DataFrame, load: Load) -> None:
        is_replay = lake.version(RAW_TRANSACTIONS).includes(load)
        should_process = not is_replay and not any(
            map(lake.is_stale, processed_datasets)
        )
        lake.append(batch_df, RAW_TRANSACTIONS, load)
        if should_process:
            cleaned_df = cleaning.clean_transactions(batch_df)
            lake.append(cleaned_df, TRANSACTIONS)
            enriched_df = cleaning.transaction_product_view(
                cleaned_df, lake.read(PRODUCTS)
            )
            lake.append(enriched_df, TRANSACTION_PRODUCT_VIEW)

    return start_job(lake, RAW_TRANSACTIONS, stream, apply_batch, interval)


def upsert_transactions(
    lake: Lake, stream: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest row per ID by ``VERSION_ORDER``, accumulating its ``delivery_count``."""
    has_id = col("transaction_id").isNotNull()

    def apply_batch(batch_df: DataFrame, load: Load) -> None:
        updates_df = batch_df.filter(has_id).withColumn(
            "delivery_count", lit(1).cast("bigint")
        )
        run_concurrently(
            lake.spark,
            lambda: lake.upsert(updates_df, CURRENT_TRANSACTIONS, load),
            lambda: lake.append(
                batch_df.filter(~has_id), TRANSACTIONS_WITHOUT_ID, load
            ),
        )

    return start_job(lake, CURRENT_TRANSACTIONS, stream, apply_batch, interval)
