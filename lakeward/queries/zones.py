"""Jobs that run the lake's pipeline stages and return a summary of their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, isnull, lit

from lakeward.functions.numbers import sum_money
from lakeward.governance import documents, lineage
from lakeward.governance.catalog import DATASET_KEYS
from lakeward.operators.relational import aggregate, union_by_name
from lakeward.plans import datasets, govern, reporting, zones
from lakeward.plans.datasets import make_source_reader
from lakeward.queries.common import open_lake, build_lake, read_policy
from lakeward.sources.lake import Lake
from lakeward.sources.storage import generate_unique_name
from lakeward.sources.tables import read_table
from lakeward.workspace import create_small_dataframe

_SOURCE_TAGS = (
    "source_system",
    "data_owner",
    "update_frequency",
    "data_classification",
)
_REVENUE_COLUMNS = {
    datasets.SALES_BY_CATEGORY: "total_sales",
    datasets.SALES_BY_CATEGORY_CSV: "total_sales",
    datasets.CUSTOMER_SUMMARY: "total_spend",
    datasets.PRODUCT_PERFORMANCE: "total_revenue",
}


def ingest_raw_zone(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest the extracts; return catalog entries with row and null counts of the stored data."""
    lake = open_lake(spark, lake_root)
    zones.ingest_raw_zone(lake, make_source_reader(spark, source_dir))

    profiles = []
    for dataset in datasets.RAW_DATASETS:
        df = lake.read(dataset)
        null_cells = sum(count_if(isnull(column)) for column in df.columns)
        name = lit(dataset.name)
        profiles.append(
            aggregate(
                df, [], object_name=name, row_count=count("*"), null_cells=null_cells
            )
        )
    catalog_entries = (
        govern.read_current_catalog(lake)
        .filter(col("source_bucket") == datasets.RAW_TRANSACTIONS.zone)
        .select(
            "object_name",
            *[col("tags")[t].alias(t) for t in _SOURCE_TAGS],
            "column_names",
        )
    )
    return catalog_entries.join(union_by_name(*profiles), "object_name")


def build_process_zone(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest the extracts and build the process zone; return row and check counts per dataset."""
    lake = open_lake(spark, lake_root)
    zones.ingest_raw_zone(lake, make_source_reader(spark, source_dir))
    quality_runs = zones.build_process_zone(lake)
    check_counts = {
        dataset: (len(run.checks), len(run.failures))
        for dataset, run in quality_runs.items()
    }
    rows = [
        (
            dataset.name,
            lake.version(dataset).row_count,
            *check_counts.get(dataset, (0, 0)),
        )
        for dataset in datasets.PROCESS_DATASETS
    ]
    schema = "object_name string, row_count bigint, checks_run int, checks_failed int"
    return create_small_dataframe(spark, rows, schema)


def build_access_zone(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build the zones and publish the marts; return row count and revenue per published dataset."""
    lake = build_lake(spark, source_dir, lake_root)
    mart_summaries = [
        aggregate(
            lake.read(dataset),
            [],
            object_name=lit(dataset.name),
            row_count=count("*"),
            revenue=sum_money(revenue_column),
            refresh_frequency=lit(dataset.tags["refresh_frequency"]),
        )
        for dataset, revenue_column in _REVENUE_COLUMNS.items()
    ]
    return union_by_name(*mart_summaries)


def run_govern_zone(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the governance reports and store the policy; return the findings per section."""
    stored_documents = read_table(spark, source_dir, "govern_documents")
    policy = read_policy(spark, source_dir)
    return govern.run_govern_stage(
        open_lake(spark, lake_root), stored_documents, policy
    )


def business_insights(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the marts and their reports; return the top categories and customer segment."""
    return reporting.run_reporting_stage(build_lake(spark, source_dir, lake_root))


def govern_lake_run(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build the lake; return each dataset's recorded owner, classification and quality failures."""
    entries, edges, runs = govern.read_governance_records(
        build_lake(spark, source_dir, lake_root)
    )
    core_paths = [dataset.path for dataset in datasets.CORE_DATASETS]
    health_df = lineage.summarize_dataset_health(edges, entries, runs)
    return health_df.filter(concat_ws("/", *DATASET_KEYS).isin(core_paths)).drop(
        "source_bucket"
    )


def run_lake_end_to_end(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    pause_after: str = "process",
) -> DataFrame:
    """Run all stages, pausing and resuming once; return lineage edges with source row counts."""
    lake = open_lake(spark, lake_root)
    reader = make_source_reader(spark, source_dir)
    run_id = generate_unique_name()
    zones.run_lake(lake, reader, run_id, until=pause_after)
    zones.run_lake(Lake(spark, lake.storage.root), reader, run_id)

    parsed = documents.parse_documents(lake.documents())
    source_counts = documents.current_catalog(
        documents.extract_catalog_records(parsed)
    ).select(
        "source_bucket",
        col("object_name").alias("source_object"),
        col("row_count").alias("source_rows"),
    )
    return (
        lineage.current_edges(documents.lineage_records(parsed))
        .join(source_counts, ["source_bucket", "source_object"], "left")
        .select(*documents.EDGE_COLUMNS, "source_rows")
    )
