"""Jobs that ingest and audit landing files and exchange CSV with external tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lakeward.operators.relational import aggregate, union_by_name
from lakeward.plans import deliveries
from lakeward.plans.datasets import RAW_CUSTOMERS
from lakeward.plans.deliveries import Feed
from lakeward.queries.common import in_two_loads, open_lake
from lakeward.sources import drops, inventory
from lakeward.sources.lake import Lake
from lakeward.sources.tables import read_table


def load_csv_drops(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest the sales CSV files and return the accepted records."""
    return _load_feed(open_lake(spark, lake_root), source_dir, deliveries.SALES_CSV)


def load_product_csv_drops(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest the product CSV files and return the accepted records."""
    return _load_feed(open_lake(spark, lake_root), source_dir, deliveries.PRODUCTS_CSV)


def load_xml_drops(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest the product XML files and return the products from valid files."""
    return _load_feed(open_lake(spark, lake_root), source_dir, deliveries.PRODUCTS_XML)


def load_json_drops(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest the CRM JSON files and return all records, flagging corrupt ones."""
    lake = open_lake(spark, lake_root)
    feed = deliveries.CUSTOMERS_JSON
    valid_df = _load_feed(lake, source_dir, feed).withColumn("is_corrupt", lit(False))
    corrupt_df = lake.read(feed.rejected).select(
        "file_id", lit(True).alias("is_corrupt")
    )
    return valid_df.unionByName(corrupt_df, allowMissingColumns=True)


def load_new_drops(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest new uploads for all feeds and return the sales from each file's latest upload."""
    lake = open_lake(spark, lake_root)
    for uploads in in_two_loads(
        read_table(spark, source_dir, "landing_files"), "file_id"
    ):
        deliveries.load_new_drops(lake, uploads)
    return _typed_records(
        lake.read(deliveries.of_latest_uploads(deliveries.SALES_CSV.accepted))
    )


def delivery_problems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rejected records by file and error type, for reporting back to the sender."""
    files_by_feed = deliveries.route_to_feeds(
        read_table(spark, source_dir, "landing_files")
    )
    rejected = [
        deliveries.rejected_records(feed.parse(files))
        for feed, files in files_by_feed.items()
    ]
    group_keys = ["file_id", "object_name", "problem"]
    return aggregate(union_by_name(*rejected), group_keys, record_count=count("*"))


def infer_csv_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the type and count the missing values of each column in each landing CSV file."""
    uploads = read_table(spark, source_dir, "landing_files")
    return drops.infer_csv_schema(uploads.filter(col("object_name").endswith(".csv")))


def csv_round_trip(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the customers as CSV, overwrite the output with the same data, and read it back."""
    lake = open_lake(spark, lake_root)
    customers = read_table(spark, source_dir, "raw_customers")
    lake.write(customers, RAW_CUSTOMERS)
    lake.write(customers, RAW_CUSTOMERS)
    return lake.read(RAW_CUSTOMERS)


def zone_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize objects by bucket and expected prefix, flagging empty prefixes."""
    uploads = read_table(spark, source_dir, "landing_files")
    return inventory.zone_inventory(inventory.describe_uploads(uploads))


def file_manifest(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return a manifest with the size and SHA-256 hash of each landing file."""
    lake = open_lake(spark, lake_root)
    deliveries.store_file_manifest(lake, read_table(spark, source_dir, "landing_files"))
    return lake.read(deliveries.FILE_MANIFEST)


def _load_feed(lake: Lake, source_dir: str, feed: Feed) -> DataFrame:
    deliveries.load_drops(
        lake, feed, read_table(lake.spark, source_dir, "landing_files")
    )
    return _typed_records(lake.read(feed.accepted))


def _typed_records(accepted_df: DataFrame) -> DataFrame:
    """Drop ingestion metadata, keeping the file ID followed by the data columns."""
    return accepted_df.drop(*drops.SOURCE_FILE_COLUMNS[1:], "position", "upload_month")
