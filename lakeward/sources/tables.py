"""Readers for source tables, each stored as a Parquet file or folder named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.sources import schemas

TABLE_SCHEMAS = {
    "raw_transactions": schemas.TRANSACTIONS,
    "raw_customers": schemas.CUSTOMERS,
    "raw_products": schemas.PRODUCTS,
    "crm_updates": schemas.CRM_UPDATES,
    "landing_files": schemas.LANDING_FILES,
    "govern_documents": schemas.GOVERN_DOCUMENTS,
    "catalog_entries": schemas.CATALOG_ENTRIES,
    "lineage_edges": schemas.LINEAGE_EDGES,
    "quality_runs": schemas.QUALITY_RUNS,
    "access_requests": schemas.ACCESS_REQUESTS,
    "zone_policies": schemas.ZONE_POLICIES,
    "policy_roles": schemas.POLICY_ROLES,
}


def table_path(source_dir: str, table_name: str) -> str:
    """Return the path of a source table."""
    return f"{source_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(source_dir, table_name)
    )
