"""Build and monitor the dataset catalog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeward.governance import catalog, documents, gaps
from lakeward.governance.lineage import filter_complete_edges
from lakeward.plans import govern, records
from lakeward.queries.common import GOVERNANCE_AS_OF, in_two_loads, open_lake
from lakeward.sources.tables import read_table


def metadata_catalog(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the current catalog with its tags and skipped documents; return it without tags."""
    lake = open_lake(spark, lake_root)
    govern.publish_catalog(lake, read_table(spark, source_dir, "govern_documents"))
    return lake.read(govern.CATALOG_LISTING).drop("tags")


def load_catalog_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse metadata documents into the ``catalog_entries`` schema used by the catalog monitors."""
    stored_documents = read_table(spark, source_dir, "govern_documents")
    return documents.catalog_entries(
        documents.parse_documents(stored_documents, "metadata")
    )


def rejected_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the paths of malformed or incomplete governance documents."""
    parsed = documents.parse_documents(
        read_table(spark, source_dir, "govern_documents")
    )
    return documents.rejected_documents(parsed)


def upsert_catalog(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert catalog entries batch by batch and return the updated catalog."""
    lake = open_lake(spark, lake_root)
    for entries in in_two_loads(
        read_table(spark, source_dir, "catalog_entries"), "entry_id"
    ):
        records.upsert_catalog(lake, entries)
    return lake.read(records.CURRENT_CATALOG)


def schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect column additions, removals and type changes between consecutive writes."""
    return catalog.detect_schema_drift(read_table(spark, source_dir, "catalog_entries"))


def dataset_freshness(
    spark: SparkSession, source_dir: str, as_of: datetime = GOVERNANCE_AS_OF
) -> DataFrame:
    """Check each dataset's latest write against its declared update frequency."""
    return catalog.dataset_freshness(
        read_table(spark, source_dir, "catalog_entries"), as_of
    )


def row_count_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect writes whose row count deviates sharply from the dataset's recent baseline."""
    return catalog.detect_row_count_anomalies(
        read_table(spark, source_dir, "catalog_entries")
    )


def governance_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find datasets missing a catalog entry, lineage, owner, classification or quality checks."""
    return gaps.find_governance_gaps(
        read_table(spark, source_dir, "catalog_entries"),
        filter_complete_edges(read_table(spark, source_dir, "lineage_edges")),
        read_table(spark, source_dir, "quality_runs"),
    )


def sensitive_column_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find datasets with contact PII columns and flag those that are underclassified."""
    return catalog.scan_sensitive_columns(
        read_table(spark, source_dir, "catalog_entries")
    )
