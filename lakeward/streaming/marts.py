"""Category totals and RFM segments, updated incrementally from the transaction stream.

Each batch is partially aggregated before the shuffle, so a skewed customer or product key
contributes only one row per task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from lakeward.functions.numbers import sum_money
from lakeward.operators.changes import Upsert
from lakeward.operators.relational import aggregate
from lakeward.plans.datasets import RAW_TRANSACTIONS
from lakeward.retail import marts
from lakeward.retail.rules import RECENCY_AS_OF
from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.lake import Lake
from lakeward.sources.versions import Load
from lakeward.streaming.runner import start_job
from lakeward.workspace import checkpoint

DAILY_CATEGORY_SALES = Dataset(
    Zone.ACCESS,
    "analytics/daily_sales_by_category.parquet",
    tags={
        **RAW_TRANSACTIONS.stewardship,
        "description": "Sales per day and category, kept current from the stream",
    },
)
RFM_CHANGES = Dataset(
    Zone.ACCESS,
    "analytics/rfm_changes.parquet",
    tags={
        **RAW_TRANSACTIONS.stewardship,
        "description": "For each batch, the totals and RFM segment of the buyers it changed",
        "append_only": True,
    },
)
CURRENT_RFM = Dataset(
    Zone.ACCESS,
    "analytics/current_rfm.parquet",
    upsert=Upsert(["customer_id"], ["batch"]),
    sources=(RFM_CHANGES,),
    transformation="Kept the last change of each buyer",
    tags={
        "description": "The totals and RFM segment of each buyer, kept current from the stream"
    },
)

# Per-customer state won't fit on the JVM heap. Use RocksDB unless the session sets a provider.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONFIG = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_RFM_COLUMNS = ("last_purchase_date", "transaction_count", "total_spend", "rfm_segment")


def track_category_sales(
    lake: Lake, stream: DataFrame, products: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily sales by category of the cleaned ``products``, including late-arriving sales.

    Each batch is aggregated by product before the join. Spark doesn't optimize skewed joins in
    streaming queries, so joining the stream directly would send all rows of a hot key to one task.
    """
    group_keys = ["sale_date", "product_category"]

    def merge_totals(totals_df: DataFrame) -> DataFrame:
        return aggregate(
            totals_df,
            group_keys,
            total_sales=sum_money("total_sales"),
            transaction_count=F.sum("transaction_count"),
        )

    def apply_batch(batch_df: DataFrame, load: Load) -> None:
        lake.merge(
            _aggregate_daily_sales(batch_df, products),
            DAILY_CATEGORY_SALES,
            merge_totals,
            load,
        )

    return start_job(lake, DAILY_CATEGORY_SALES, stream, apply_batch, interval)


def recompute_category_sales(
    lake: Lake, history_df: DataFrame, products: DataFrame
) -> None:
    """Rebuild the totals from the full sales history after product categories change."""
    lake.write(_aggregate_daily_sales(history_df, products), DAILY_CATEGORY_SALES)


def track_customer_rfm(
    lake: Lake,
    stream: DataFrame,
    as_of: datetime = RECENCY_AS_OF,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the customers updated by each batch, with their RFM segment at ``as_of``.

    The change feed is append-only, so lagging consumers miss no updates; ``current_rfm`` returns the
    latest row per customer. Running totals use a streaming aggregation, backed by RocksDB by default.
    """
    conf = stream.sparkSession.conf
    if conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        for key, value in _ROCKSDB_STATE_CONFIG.items():
            conf.set(key, value)
    rfm_df = marts.with_rfm_scores(marts.buyer_totals(stream, as_of))

    def apply_batch(batch_df: DataFrame, load: Load) -> None:
        # Spark commits state as a batch is consumed, so materialize it once even on replay.
        updates_df = checkpoint(
            batch_df.withColumn("batch", lit(load.sequence).cast("bigint"))
        )
        lake.append(updates_df, RFM_CHANGES, load)
        lake.upsert(updates_df, CURRENT_RFM, load)

    changes_df = rfm_df.select("customer_id", *_RFM_COLUMNS)
    return start_job(lake, RFM_CHANGES, changes_df, apply_batch, interval, "update")


def current_rfm(lake: Lake) -> DataFrame:
    """Return the latest published RFM record for each customer."""
    return lake.read(CURRENT_RFM).drop("batch")


def _aggregate_daily_sales(sales_df: DataFrame, products: DataFrame) -> DataFrame:
    totals_df = marts.category_totals(
        sales_df, products, col("transaction_date").cast("date")
    )
    return totals_df.withColumnRenamed("period", "sale_date")
