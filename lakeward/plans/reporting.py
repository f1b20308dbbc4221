"""The reporting stage and other analyses that publish datasets to the access zone."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from lakeward.plans.datasets import (
    CUSTOMER_SUMMARY,
    PRODUCT_PERFORMANCE,
    PRODUCTS,
    SALES_BY_CATEGORY,
    TRANSACTIONS,
    Reader,
)
from lakeward.retail import estimates, marts, reports
from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.lake import Lake
from lakeward.workspace import run_concurrently

# Maps each report name to its builder function and source mart.
REPORTS = {
    "category_trends": (reports.category_trends, SALES_BY_CATEGORY),
    "segment_analysis": (reports.segment_analysis, CUSTOMER_SUMMARY),
    "top_products": (reports.top_products, PRODUCT_PERFORMANCE),
    "lifetime_value": (reports.lifetime_value, CUSTOMER_SUMMARY),
    "category_efficiency": (reports.category_efficiency, PRODUCT_PERFORMANCE),
    "rfm_distribution": (reports.rfm_distribution, CUSTOMER_SUMMARY),
}

BUYER_SKETCHES = Dataset(
    Zone.ACCESS,
    "analytics/buyer_sketches.parquet",
    sources=(TRANSACTIONS, PRODUCTS),
    transformation="Sketched the buyers of each category and month",
    tags={"description": "Buyer sketches that can be combined over any months"},
)


def report_dataset(name: str) -> Dataset:
    """Return the output dataset for the report ``name``."""
    _, mart = REPORTS[name]
    title = name.replace("_", " ")
    return Dataset(
        Zone.ACCESS,
        f"reports/{name}.parquet",
        sources=(mart,),
        transformation=f"Made the {title} report",
        tags={"description": f"The {title} report"},
    )


def run_reporting_stage(lake: Lake) -> DataFrame:
    """Publish all reports from the stored marts and return the resulting recommendations."""

    def publish_report(name: str) -> None:
        build_report, mart = REPORTS[name]
        lake.write(build_report(lake.read(mart)), report_dataset(name))

    run_concurrently(lake.spark, *[partial(publish_report, name) for name in REPORTS])
    return reports.recommendations(
        lake.read(report_dataset("category_efficiency")),
        lake.read(report_dataset("lifetime_value")),
    )


def publish_buyer_sketches(lake: Lake, read: Reader | None = None) -> None:
    """Write buyer sketches so that ``estimates.category_reach`` can avoid scanning the sales."""
    lines = marts.category_lines(*map(read or lake.read, BUYER_SKETCHES.sources))
    lake.write(estimates.buyer_sketches(lines), BUYER_SKETCHES)
