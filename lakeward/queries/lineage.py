"""Jobs that record and traverse dataset lineage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeward.governance import lineage
from lakeward.governance.quality import find_failing_datasets
from lakeward.plans import records
from lakeward.plans.datasets import CUSTOMER_SUMMARY, RAW_CUSTOMERS
from lakeward.queries.common import GOVERNANCE_AS_OF, open_lake
from lakeward.sources.tables import read_table


def record_lineage(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert edges from the log, then from the lineage documents, and return the current edges."""
    lake = open_lake(spark, lake_root)
    records.upsert_logged_edges(lake, read_table(spark, source_dir, "lineage_edges"))
    records.upsert_lineage_documents(
        lake, read_table(spark, source_dir, "govern_documents")
    )
    return lake.read(records.CURRENT_EDGES).drop("record_id", "from_document")


def trace_lineage(
    spark: SparkSession,
    source_dir: str,
    bucket: str = CUSTOMER_SUMMARY.zone,
    name: str = CUSTOMER_SUMMARY.name,
) -> DataFrame:
    """Return all edges upstream of a dataset, furthest upstream first."""
    return lineage.trace_upstream(_edges(spark, source_dir), bucket, name)


def lineage_impact(
    spark: SparkSession,
    source_dir: str,
    bucket: str = RAW_CUSTOMERS.zone,
    name: str = RAW_CUSTOMERS.name,
) -> DataFrame:
    """Return all datasets downstream of a source, with their owners."""
    entries = read_table(spark, source_dir, "catalog_entries")
    return lineage.find_downstream_impact(
        _edges(spark, source_dir), entries, bucket, name
    )


def lineage_origins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the root sources of each published dataset."""
    return lineage.find_root_sources(_edges(spark, source_dir))


def lineage_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find groups of datasets with circular dependencies."""
    return lineage.find_cycles(_edges(spark, source_dir))


def lineage_rebuild_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group datasets into topologically ordered waves, so each is rebuilt after its sources."""
    return lineage.compute_rebuild_order(_edges(spark, source_dir))


def inherited_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each dataset's classification with the one required by its upstream sources."""
    entries = read_table(spark, source_dir, "catalog_entries")
    return lineage.propagate_classification(_edges(spark, source_dir), entries)


def quality_failure_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find published datasets downstream of a dataset whose latest quality run failed."""
    failing_datasets = find_failing_datasets(
        read_table(spark, source_dir, "quality_runs")
    )
    return lineage.find_failure_impact(_edges(spark, source_dir), failing_datasets)


def stale_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find datasets that need a rebuild because an upstream dataset is newer."""
    entries = read_table(spark, source_dir, "catalog_entries")
    return lineage.find_stale_datasets(_edges(spark, source_dir), entries)


def unused_datasets(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = GOVERNANCE_AS_OF,
    idle_days: int = 90,
) -> DataFrame:
    """Find deprecation candidates: datasets with no direct or downstream reads in ``idle_days``."""
    entries = read_table(spark, source_dir, "catalog_entries")
    requests = read_table(spark, source_dir, "access_requests")
    return lineage.find_unused_datasets(
        _edges(spark, source_dir), entries, requests, as_of, idle_days
    )


def _edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.filter_complete_edges(read_table(spark, source_dir, "lineage_edges"))
