"""Propagate streamed sales, CRM updates and product files to the published marts.

New data is landed first, then stale datasets are rebuilt from their sources. A job can safely be
rerun after an interruption at any point, and is a no-op when there is no new data.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from lakeward.operators.changes import Upsert, has_same_rows
from lakeward.plans import deliveries, zones
from lakeward.plans.datasets import (
    ACCESS_DATASETS,
    CRM_UPDATES,
    PRODUCT_PERFORMANCE,
    PRODUCT_UPDATES,
    RAW_PRODUCTS,
    SALES_BY_CATEGORY,
    SALES_BY_CATEGORY_CSV,
    Reader,
)
from lakeward.retail.marts import product_categories
from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.lake import Lake
from lakeward.streaming.runner import deliver_and_process
from lakeward.streaming.transactions import SALES_INBOX, land_transactions
from lakeward.workspace import (
    repartition_small_scan,
    materialize_as_parquet,
    run_concurrently,
)

PRODUCT_MARTS = (SALES_BY_CATEGORY, SALES_BY_CATEGORY_CSV, PRODUCT_PERFORMANCE)

APPLIED_PRODUCT_FILES = Dataset(
    Zone.METADATA,
    "manifests/applied_product_files.parquet",
    tags={"description": "The uploads whose products have been applied"},
)
QUARANTINED_PRODUCT_FILES = Dataset(
    Zone.PROCESS,
    "quarantine/product_updates.parquet",
    upsert=Upsert(["file_id"], ["uploaded_at"]),
    tags={**PRODUCT_UPDATES.tags, "description": "Product files that couldn't be read"},
)


def land_changed_extracts(
    lake: Lake, read_extract: Reader, datasets: Collection[Dataset]
) -> None:
    """Land the raw ``datasets`` that are missing or differ from their source extract."""

    def is_up_to_date(dataset: Dataset) -> bool:
        return lake.exists(dataset) and has_same_rows(
            read_extract(dataset), lake.read(dataset)
        )

    lake.write_all(
        {
            d: repartition_small_scan(read_extract(d))
            for d in datasets
            if not is_up_to_date(d)
        }
    )


def land_crm_updates(lake: Lake, updates: DataFrame) -> None:
    """Append CRM updates to the raw zone unchanged, skipping update IDs that already exist."""
    if lake.recover(CRM_UPDATES).number:
        updates = materialize_as_parquet(
            updates.join(lake.read(CRM_UPDATES), "update_id", "anti")
        )
        if updates.isEmpty():
            return
    lake.append(updates, CRM_UPDATES)


def run_incremental_load(lake: Lake, new_sales: DataFrame, updates: DataFrame) -> None:
    """Stream in ``new_sales``, land the CRM ``updates`` and refresh all stale marts.

    Sales are appended to the process zone. The customer dataset is rewritten if it changed, so no
    file in the process or access zone retains the attributes of an erased customer.
    """
    run_concurrently(
        lake.spark,
        lambda: deliver_and_process(lake, SALES_INBOX, land_transactions, new_sales),
        lambda: land_crm_updates(lake, updates),
    )
    zones.refresh_stale_datasets(lake, ACCESS_DATASETS)


@contextmanager
def following_categories(
    lake: Lake, mart: Dataset, products: DataFrame, restate: Callable[[], None]
) -> Iterator[None]:
    """Wrap a block that adds sales to ``mart``, then call ``restate`` if the categories changed.

    Earlier sales were aggregated under the categories at the time, so a snapshot of those is kept
    for change detection.
    """
    tags = {
        **RAW_PRODUCTS.stewardship,
        "description": f"The categories behind {mart.name}",
    }
    snapshot = Dataset(Zone.PROCESS, f"inventory/categories/{mart.name}", tags=tags)
    categories = product_categories(products)
    if not lake.exists(snapshot):
        lake.write(categories, snapshot)
    yield
    if not has_same_rows(categories, lake.read(snapshot)):
        restate()
        lake.write(categories, snapshot)


def restate_products(lake: Lake, uploads: DataFrame | str) -> None:
    """Upsert records from new product XML files, and restate the marts that depend on products."""
    feed = deliveries.PRODUCTS_XML
    files = feed.files(deliveries.listed(lake.spark, uploads))
    if lake.recover(APPLIED_PRODUCT_FILES).number:
        files = files.join(lake.read(APPLIED_PRODUCT_FILES), "file_id", "anti")
    files = materialize_as_parquet(files)
    if not files.isEmpty():
        records = materialize_as_parquet(feed.records_of(files, uploads))
        lake.upsert(deliveries.accepted_records(records), PRODUCT_UPDATES)
        lake.upsert(deliveries.rejected_records(records), QUARANTINED_PRODUCT_FILES)
        lake.append(files.select("file_id"), APPLIED_PRODUCT_FILES)
    zones.refresh_stale_datasets(lake, PRODUCT_MARTS)
