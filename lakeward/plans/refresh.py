"""Incrementally refresh stored datasets from incoming batches.

Loads are idempotent and can be restarted after a failure at any point. The result always matches a
full rebuild from all loads so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct

from lakeward.operators import slices
from lakeward.operators.relational import (
    all_not_null,
    union_by_name,
    aggregate_non_null_keys,
)
from lakeward.plans.datasets import CRM_UPDATES, RAW_CUSTOMERS, RAW_TRANSACTIONS
from lakeward.plans.increments import land_crm_updates
from lakeward.retail import cleaning, crm, marts
from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.lake import Lake, Partitions
from lakeward.sources.versions import Load
from lakeward.streaming.runner import make_inbox_dataset
from lakeward.workspace import checkpoint_and_measure

MONTHS_INBOX = make_inbox_dataset("month_partitions", RAW_TRANSACTIONS)
CATEGORY_INBOX = make_inbox_dataset("category_months", RAW_TRANSACTIONS)

TRANSACTIONS_BY_MONTH = Dataset(
    Zone.PROCESS,
    "sales/transactions_by_month.parquet",
    partition_by="month_year",
    sources=(MONTHS_INBOX,),
    transformation="Cleaned a delivery and added it to its months",
    tags={
        "description": "Sales in standard form, stored by month",
        "update_frequency": "Daily",
    },
)
CATEGORY_LINES_BY_MONTH = Dataset(
    Zone.PROCESS,
    "integrated/category_lines_by_month.parquet",
    partition_by="month_year",
    sources=(CATEGORY_INBOX,),
    transformation="Gave a delivery's sales their category and added them to their months",
    tags={
        "description": "What the category mart needs of each sale",
        "update_frequency": "Daily",
    },
)
SALES_BY_CATEGORY_BY_MONTH = Dataset(
    Zone.ACCESS,
    "analytics/sales_by_category_by_month.parquet",
    partition_by="month_year",
    sources=(CATEGORY_LINES_BY_MONTH,),
    transformation="Restated the months that a delivery touched",
    tags={"description": "Sales per category and month", "refresh_frequency": "Daily"},
)
MAINTAINED_CUSTOMERS = Dataset(
    Zone.PROCESS,
    "crm/maintained_customers.parquet",
    upsert=crm.LATEST_CHANGE,
    sources=(RAW_CUSTOMERS, CRM_UPDATES),
    transformation="Applied the CRM's changes and erasures",
    tags={
        "description": "Customers after all CRM changes, with a bare marker for each erasure",
        "update_frequency": "Weekly",
    },
)
CUSTOMER_HISTORY = Dataset(
    Zone.PROCESS,
    "crm/customer_history.parquet",
    sources=(RAW_CUSTOMERS, CRM_UPDATES),
    transformation="Turned the CRM's changes into versions with validity periods",
    tags={
        "description": "Each customer's versions, with a bare marker for its last erasure",
        "update_frequency": "Weekly",
    },
)


def add_transactions(lake: Lake, delivery: DataFrame, load: Load) -> None:
    """Clean a batch of raw transactions and append it to the matching month partitions.

    Existing files are never rewritten, so late-arriving sales don't force a partition rewrite.
    """
    cleaned = cleaning.clean_transactions(
        delivery.withColumn("arrival", col("received_at"))
    )
    with_month = cleaning.with_month(
        cleaned.withColumnRenamed("arrival", "received_at")
    )
    lake.append(with_month, TRANSACTIONS_BY_MONTH, load)


def refresh_sales_by_category(
    lake: Lake, delivery: DataFrame, load: Load, products: DataFrame
) -> None:
    """Recompute the category mart's month partitions affected by a batch.

    Distinct counts are not additive across loads, so the few sale-level columns the mart needs are
    stored by month and each affected month is re-aggregated from them.
    """
    month_counts = _count_sales_by_month(delivery)
    lake.append(
        _category_lines(delivery, products, month_counts), CATEGORY_LINES_BY_MONTH, load
    )
    lake.replace_partitions(
        _category_mart(lake, month_counts),
        SALES_BY_CATEGORY_BY_MONTH,
        month_counts,
        load,
    )


def restate_sales_by_category(
    lake: Lake, all_sales: DataFrame, products: DataFrame
) -> None:
    """Rebuild every month from the full sales history after category changes in ``products``."""
    month_counts = _count_sales_by_month(all_sales)
    lake.write(
        _category_lines(all_sales, products, month_counts), CATEGORY_LINES_BY_MONTH
    )
    lake.write(_category_mart(lake), SALES_BY_CATEGORY_BY_MONTH)


def upsert_customers(lake: Lake, updates: DataFrame) -> None:
    """Land a batch of CRM updates, possibly late or duplicated, and apply it to the extract.

    Regular changes are written alongside existing rows. A new erasure triggers a full rewrite,
    since no file in the dataset may retain the erased attributes. A new extract also triggers one.
    """
    land_crm_updates(lake, updates)
    changes = crm.to_change_records(updates)
    if _has_new_extract(lake, MAINTAINED_CUSTOMERS):
        _merge_with_extract(
            lake, changes, MAINTAINED_CUSTOMERS, crm.LATEST_CHANGE.resolve
        )
        return
    applied_versions = lake.read(MAINTAINED_CUSTOMERS).select(
        "customer_id", struct(*crm.CHANGE_ORDER).alias("applied")
    )
    new_changes = (
        crm.LATEST_CHANGE.resolve(changes)
        .join(
            applied_versions.filter(all_not_null("applied.update_id")),
            "customer_id",
            "left",
        )
        .filter(isnull("applied") | (struct(*crm.CHANGE_ORDER) > col("applied")))
    )
    new_changes, metrics = checkpoint_and_measure(
        new_changes.drop("applied"), rows=count("*"), erasures=count_if("is_deleted")
    )
    if metrics["erasures"]:
        lake.merge(new_changes, MAINTAINED_CUSTOMERS, crm.LATEST_CHANGE.resolve)
    elif metrics["rows"]:
        lake.upsert(new_changes, MAINTAINED_CUSTOMERS)


def extend_customer_history(lake: Lake, updates: DataFrame) -> None:
    """Land CRM updates and merge them into the SCD Type 2 history, seeded from the extract."""
    land_crm_updates(lake, updates)
    open_versions = crm.to_change_records(updates).withColumn(
        "valid_to", lit(None).cast("timestamp_ntz")
    )
    _merge_with_extract(lake, open_versions, CUSTOMER_HISTORY, crm.with_validity)


def _count_sales_by_month(sales: DataFrame) -> dict[str, int]:
    counts = aggregate_non_null_keys(
        cleaning.with_month(sales), ["month_year"], sales=count("*")
    )
    return dict(sorted(counts.collect()))


def _category_lines(
    sales: DataFrame, products: DataFrame, month_counts: dict[str, int]
) -> DataFrame:
    """Return category lines in size-bounded partitions, since each write task sorts by month."""
    lines = marts.category_lines(
        sales.filter(all_not_null("transaction_date")), products
    )
    projected = lines.select(
        *marts.CATEGORY_MONTH, "transaction_id", "amount", "copies", "received_at"
    )
    return slices.repartition_large_groups(projected, "month_year", month_counts)


def _category_mart(lake: Lake, months: Partitions | None = None) -> DataFrame:
    lines = lake.read(CATEGORY_LINES_BY_MONTH, months)
    return marts.sales_by_category(
        lines, lines.count(), last_received_at=F.max("received_at")
    )


def _has_new_extract(lake: Lake, target: Dataset) -> bool:
    source_write_id = lake.recover(target).source_writes.get(RAW_CUSTOMERS.path)
    return source_write_id != lake.version(RAW_CUSTOMERS).write_id


def _merge_with_extract(
    lake: Lake,
    changes: DataFrame,
    target: Dataset,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite ``target`` by applying ``merge_fn`` to the extract and the stored and new changes."""
    extract = crm.initial_state(lake.read(RAW_CUSTOMERS))

    def combine_with_extract(df: DataFrame) -> DataFrame:
        return merge_fn(
            union_by_name(
                df.filter(all_not_null("update_id")).select(extract.columns), extract
            )
        )

    lake.merge(changes, target, combine_with_extract)
