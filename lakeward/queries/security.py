"""Masking, retention and access reports based on the security policy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeward.governance import access, retention
from lakeward.governance.masking import process_secret
from lakeward.plans import security
from lakeward.plans.datasets import RAW_CUSTOMERS, RAW_TRANSACTIONS, make_source_reader
from lakeward.plans.deliveries import CUSTOMERS_JSON
from lakeward.queries.common import GOVERNANCE_AS_OF, open_lake, read_policy
from lakeward.retail import crm
from lakeward.retail.rules import TRANSACTION_COLUMN_TAGS
from lakeward.sources.tables import read_table

SECRET_SETTING = "spark.lakeward.masking.secret"


def mask_confidential(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish and return customers with contact fields masked per their data classification."""
    lake = open_lake(spark, lake_root)
    reader = make_source_reader(spark, source_dir)
    classification = RAW_CUSTOMERS.tags["data_classification"]
    return lake.read(
        security.publish_masked(lake, RAW_CUSTOMERS, classification, read=reader)
    )


def mask_restricted(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Publish and return transactions with financial data masked and customer IDs tokenised.

    ``secret`` defaults to the session's ``SECRET_SETTING``. A persistent lake requires a secret so
    that tokens stay stable across runs. A trial run without ``lake_root`` falls back to a random
    secret.
    """
    secret = secret or spark.conf.get(SECRET_SETTING, "")
    if lake_root and not secret:
        raise ValueError(
            f"Give a secret or set {SECRET_SETTING}, or tokens would change each run"
        )
    lake = open_lake(spark, lake_root)
    reader = make_source_reader(spark, source_dir)
    secret_key = (secret or process_secret()).encode()
    masked_dataset = security.publish_masked(
        lake,
        RAW_TRANSACTIONS,
        "Restricted",
        TRANSACTION_COLUMN_TAGS,
        secret_key,
        reader,
    )
    return lake.read(masked_dataset).drop("received_at")


def dataset_controls(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Store the full policy and return the controls it requires for each catalogued dataset."""
    lake = open_lake(spark, lake_root)
    security.store_policy(lake, read_policy(spark, source_dir))
    return security.dataset_controls(
        lake, read_table(spark, source_dir, "catalog_entries")
    )


def erasure_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find erased customers whose data remains in the raw extract or in CRM landing files."""
    return crm.erasure_audit(
        read_table(spark, source_dir, "crm_updates"),
        read_table(spark, source_dir, "raw_customers"),
        CUSTOMERS_JSON.records(read_table(spark, source_dir, "landing_files")),
    )


def dataset_retention(
    spark: SparkSession, source_dir: str, as_of: datetime = GOVERNANCE_AS_OF
) -> DataFrame:
    """Check each catalogued dataset against its zone's retention period."""
    entries = read_table(spark, source_dir, "catalog_entries")
    zone_policies = read_table(spark, source_dir, "zone_policies")
    return retention.dataset_retention(entries, zone_policies, as_of)


def row_retention(
    spark: SparkSession, source_dir: str, as_of: datetime = GOVERNANCE_AS_OF
) -> DataFrame:
    """Count expired and retained transaction rows per zone and month received."""
    return retention.row_retention(
        read_table(spark, source_dir, "raw_transactions"), as_of
    )


def effective_permissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each member's read, write and delete permissions per zone, with the granting roles."""
    return access.effective_permissions(read_policy(spark, source_dir))


def policy_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find undefined, empty and unused roles, and logged members or buckets not in the policy."""
    requests = read_table(spark, source_dir, "access_requests")
    return access.find_policy_gaps(read_policy(spark, source_dir), requests)


def audit_access(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Store and return every logged request, marked as allowed or denied."""
    lake = open_lake(spark, lake_root)
    requests = read_table(spark, source_dir, "access_requests")
    security.audit_access(lake, requests, read_policy(spark, source_dir))
    return lake.read(security.AUDITED_REQUESTS)


def restricted_access_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all requests for datasets that were classified as restricted at request time."""
    requests = read_table(spark, source_dir, "access_requests")
    return access.find_restricted_requests(
        requests, read_table(spark, source_dir, "catalog_entries")
    )


def zone_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly usage per zone and member group."""
    return access.summarize_zone_usage(read_table(spark, source_dir, "access_requests"))
