"""Jobs that validate the source tables and report on data quality run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from lakeward.functions.numbers import sum_money
from lakeward.governance import checks, documents, quality
from lakeward.operators.relational import union_by_name
from lakeward.plans import govern, records, validation
from lakeward.plans.datasets import (
    CLEANED_DATASETS,
    MARTS,
    SOURCE_TABLES,
    make_source_reader,
)
from lakeward.queries.common import open_lake, build_lake
from lakeward.retail import crm, reconciliation
from lakeward.sources.tables import read_table
from lakeward.workspace import create_small_dataframe

_OUTCOME_COLUMNS = (
    "dataset string, check_type string, column_name string, "
    "row_count bigint, passed boolean, details string"
)


def validate_datasets(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Validate the three cleaned datasets, record each run and return all check results."""
    lake = open_lake(spark, lake_root)
    runs = validation.validate_datasets(lake, make_source_reader(spark, source_dir))
    names = {dataset: name for dataset, (name, _) in validation.VALIDATIONS.items()}
    check_results = [
        (
            names[dataset],
            check.check,
            check.column,
            run.row_count,
            check.passed,
            check.details,
        )
        for dataset, run in runs.items()
        for check in run.checks
    ]
    return create_small_dataframe(spark, check_results, _OUTCOME_COLUMNS)


def quarantine_transactions(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write valid and invalid transactions separately; return invalid rows with failed rules."""
    lake = open_lake(spark, lake_root)
    validation.quarantine_transactions(
        lake, read_table(spark, source_dir, "raw_transactions")
    )
    return lake.read(validation.QUARANTINED_TRANSACTIONS)


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orphaned customer and product foreign keys and summarize the affected transactions."""
    dimensions = {
        "customer_id": read_table(spark, source_dir, "raw_customers"),
        "product_id": read_table(spark, source_dir, "raw_products"),
    }
    return checks.find_orphan_keys(
        read_table(spark, source_dir, "raw_transactions"),
        dimensions,
        row_count=count("*"),
        total_amount=sum_money("amount"),
        first_received_at=F.min("received_at"),
    )


def duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customers with duplicate IDs or shared emails for the CRM owner to merge."""
    return crm.find_duplicate_groups(read_table(spark, source_dir, "raw_customers"))


def revenue_reconciliation(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Reconcile each mart's revenue with the raw total, given expected exclusions and duplicates.

    Uses the marts as stored in the lake. If any mart is missing, the lake is built first.
    """
    lake = open_lake(spark, lake_root)
    if not all(map(lake.exists, MARTS)):
        lake = build_lake(spark, source_dir, lake.storage.root)
    return reconciliation.revenue_reconciliation(
        *map(make_source_reader(spark, source_dir), CLEANED_DATASETS),
        *map(lake.read, MARTS),
    )


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile null and approximate distinct counts per raw column to help choose quality rules."""
    profiles = [
        checks.compute_column_profile(read_table(spark, source_dir, table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name in SOURCE_TABLES.values()
    ]
    return union_by_name(*profiles)


def quality_report(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish and return all checks from the quality documents, recording skipped documents."""
    lake = open_lake(spark, lake_root)
    govern.publish_quality_report(
        lake, read_table(spark, source_dir, "govern_documents")
    )
    return lake.read(govern.QUALITY_REPORT)


def load_quality_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse quality documents into the ``quality_runs`` schema for reports that use that table."""
    parsed = documents.parse_documents(
        read_table(spark, source_dir, "govern_documents"), "quality"
    )
    return documents.quality_runs(parsed)


def quality_pass_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the historical pass rate per dataset and check type."""
    return quality.pass_rates(
        quality.explode_checks(read_table(spark, source_dir, "quality_runs"))
    )


def failed_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all failed checks in the run history, with their details."""
    return quality.failed_checks(
        quality.explode_checks(read_table(spark, source_dir, "quality_runs"))
    )


def open_quality_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return currently failing rules with their failure start time and failed run count."""
    return quality.find_open_failures(read_table(spark, source_dir, "quality_runs"))


def export_quality_documents(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write every quality run as a JSON document in the govern zone, and return the documents."""
    runs = read_table(spark, source_dir, "quality_runs")
    return records.export_quality_runs(open_lake(spark, lake_root), runs)
