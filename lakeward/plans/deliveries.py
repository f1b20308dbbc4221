"""Ingest the files delivered by stores and franchises.

Each job takes a DataFrame of uploads or a bucket directory. Valid records are written to a typed
dataset. Invalid records are quarantined with their source file, raw text and rejection reason.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when

from lakeward.functions.csv_text import end_of_csv_records
from lakeward.functions.dates import month_key
from lakeward.operators.changes import Upsert
from lakeward.plans.datasets import RAW_CUSTOMERS, RAW_PRODUCTS, RAW_TRANSACTIONS
from lakeward.sources import drops, inventory, schemas
from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.folders import (
    FileSplitter,
    end_of_lines,
    make_file_splitter,
    whole_document,
    read_file_bodies,
)
from lakeward.sources.lake import Lake, get_partition_values
from lakeward.sources.listing import list_files, list_uploads
from lakeward.workspace import (
    repartition_small_scan,
    materialize_as_parquet,
    cached,
    run_concurrently,
)

Uploads = DataFrame | str

FILE_KEY_COLUMNS = ["bucket_name", "object_name"]
UPLOAD_ORDER = ["uploaded_at", "file_id"]

FILE_MANIFEST = Dataset(
    Zone.METADATA,
    "manifests/files.parquet",
    tags={"description": "Size and SHA-256 of every delivered file"},
)
LOADED_UPLOADS = Dataset(
    Zone.METADATA,
    "manifests/loaded_uploads.parquet",
    upsert=Upsert(FILE_KEY_COLUMNS, UPLOAD_ORDER),
    tags={"description": "The upload of each delivered file whose records are stored"},
)


@dataclass(frozen=True)
class Feed:
    """A feed of files with the same record type and directory as ``extract``."""

    extract: Dataset
    extension: str
    parse: Callable[[DataFrame], DataFrame]
    cutter: FileSplitter = whole_document

    @property
    def domain(self) -> str:
        """The top-level directory containing the feed's files."""
        return self.extract.name.partition("/")[0]

    @property
    def accepted(self) -> Dataset:
        """The dataset of valid records from all of the feed's uploads."""
        return self._dataset(f"{self.domain}/{self.extension}", "Records delivered")

    @property
    def rejected(self) -> Dataset:
        """The quarantine dataset of invalid records from all of the feed's uploads."""
        return self._dataset(
            f"quarantine/{self.domain}_{self.extension}", "Bad records"
        )

    def claims(self, path: Column) -> Column:
        """Check whether ``path`` matches the feed's directory and file extension."""
        return path.startswith(f"{self.domain}/") & path.endswith(f".{self.extension}")

    def files(self, uploads: DataFrame) -> DataFrame:
        """Filter ``uploads`` to the files that belong to this feed."""
        return uploads.filter(self.claims(col("object_name")))

    def records(self, uploads: DataFrame) -> DataFrame:
        """Parse this feed's files in ``uploads``, returning both valid and invalid records."""
        return self.parse(self.files(uploads))

    def records_of(self, files: DataFrame, uploads: Uploads) -> DataFrame:
        """Like ``records``, but parse only ``files``, a subset of the output of ``listed``."""
        if isinstance(uploads, DataFrame):
            return self.records(
                uploads.join(files.select("file_id"), "file_id", "semi")
            )
        return self.parse(read_file_bodies(self.files(files), uploads, self.cutter))

    def _dataset(self, stem: str, description_prefix: str) -> Dataset:
        description = (
            f"{description_prefix} in {self.extension} files under {self.domain}/"
        )
        tags = {**self.extract.stewardship, "description": description}
        return Dataset(Zone.PROCESS, f"{stem}_drops.parquet", tags=tags)


_CSV_SPLITTER = make_file_splitter(end_of_csv_records, header=b"continued\n")

SALES_CSV = Feed(
    RAW_TRANSACTIONS,
    "csv",
    partial(drops.parse_csv, schema=schemas.SALE_COLUMNS),
    _CSV_SPLITTER,
)
PRODUCTS_CSV = Feed(
    RAW_PRODUCTS,
    "csv",
    partial(drops.parse_csv, schema=schemas.PRODUCTS),
    _CSV_SPLITTER,
)
PRODUCTS_XML = Feed(
    RAW_PRODUCTS,
    "xml",
    partial(drops.parse_xml, schema=schemas.PRODUCTS, row_tag="product"),
)
CUSTOMERS_JSON = Feed(
    RAW_CUSTOMERS,
    "jsonl",
    partial(drops.parse_json_lines, schema=schemas.CUSTOMERS),
    make_file_splitter(end_of_lines),
)
FEEDS = (SALES_CSV, PRODUCTS_CSV, PRODUCTS_XML, CUSTOMERS_JSON)


def of_latest_uploads(dataset: Dataset) -> Dataset:
    """Return the incremental counterpart of a feed's dataset, maintained by ``load_new_drops``."""
    name = dataset.name.replace("_drops.", "_latest_drops.")
    return replace(dataset, name=name, partition_by="upload_month")


def listed(spark: SparkSession, uploads: Uploads) -> DataFrame:
    """List upload IDs, names and timestamps without reading file contents."""
    return (
        uploads.drop("body")
        if isinstance(uploads, DataFrame)
        else list_files(spark, uploads)
    )


def route_to_feeds(uploads: DataFrame) -> dict[Feed, DataFrame]:
    """Route uploads to their feeds by object name in a single table scan."""
    feed_cases = [
        when(feed.claims(col("object_name")), i) for i, feed in enumerate(FEEDS)
    ]
    labelled_df = uploads.withColumn("feed", coalesce(*feed_cases)).filter(
        isnotnull("feed")
    )
    routed_df = materialize_as_parquet(labelled_df, partition_by="feed")
    return {
        feed: routed_df.filter(col("feed") == i).drop("feed")
        for i, feed in enumerate(FEEDS)
    }


def accepted_records(records: DataFrame) -> DataFrame:
    """Return the valid parsed records with their source file columns."""
    return records.filter(isnull("problem")).drop("problem", "raw_text")


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid records with their source file, rejection reason and raw text."""
    return records.filter(isnotnull("problem")).select(
        *drops.SOURCE_FILE_COLUMNS, "problem", "raw_text"
    )


def load_drops(lake: Lake, feed: Feed, uploads: Uploads) -> None:
    """Parse all of the feed's uploads once, and overwrite its accepted and rejected datasets."""
    if isinstance(uploads, DataFrame):
        parsed_df = feed.records(repartition_small_scan(uploads))
    else:
        parsed_df = feed.records_of(listed(lake.spark, uploads), uploads)
    with cached(parsed_df) as records:
        lake.write_all(
            {
                feed.accepted: accepted_records(records),
                feed.rejected: rejected_records(records),
            }
        )


def load_new_drops(lake: Lake, uploads: Uploads) -> None:
    """Incrementally load each feed's files that are new or re-uploaded since the last load.

    A file's latest upload replaces its earlier records, leaving other files' records unchanged.
    The manifest is updated last, so an interrupted load can be retried idempotently.
    """
    new_uploads = LOADED_UPLOADS.upsert.resolve(listed(lake.spark, uploads))
    if lake.recover(LOADED_UPLOADS).number:
        loaded_uploads = lake.read(LOADED_UPLOADS).select(
            *FILE_KEY_COLUMNS, struct(*UPLOAD_ORDER).alias("last")
        )
        is_newer = isnull("last") | (struct(*UPLOAD_ORDER) > col("last"))
        new_uploads = (
            new_uploads.join(loaded_uploads, FILE_KEY_COLUMNS, "left")
            .filter(is_newer)
            .drop("last")
        )
    new_uploads = materialize_as_parquet(new_uploads)
    if lake.exists(LOADED_UPLOADS) and new_uploads.isEmpty():
        return

    def load_feed(feed: Feed) -> None:
        records = materialize_as_parquet(feed.records_of(new_uploads, uploads))
        _replace_file_records(
            lake,
            of_latest_uploads(feed.accepted),
            new_uploads,
            accepted_records(records),
        )
        _replace_file_records(
            lake,
            of_latest_uploads(feed.rejected),
            new_uploads,
            rejected_records(records),
        )

    run_concurrently(lake.spark, *[partial(load_feed, feed) for feed in FEEDS])
    lake.upsert(new_uploads.select(*FILE_KEY_COLUMNS, *UPLOAD_ORDER), LOADED_UPLOADS)


def build_zone_inventory(lake: Lake, zone: str = Zone.RAW) -> DataFrame:
    """Inventory each expected prefix in a zone's directory, which may be empty or missing."""
    files = list_uploads(lake.spark, lake.storage.uri(zone))
    return inventory.zone_inventory(files, buckets=[zone])


def store_file_manifest(lake: Lake, uploads: Uploads) -> None:
    """Write the size and checksum of every file, regardless of format, to the govern zone."""
    if isinstance(uploads, DataFrame):
        file_metadata = inventory.describe_uploads(uploads)
    else:
        file_metadata = list_uploads(lake.spark, uploads)
    lake.write(inventory.build_file_manifest(file_metadata), FILE_MANIFEST)


def _replace_file_records(
    lake: Lake, dataset: Dataset, files: DataFrame, records: DataFrame
) -> None:
    """Replace the rows from ``files`` with ``records``, rewriting only partitions that held them."""
    output_df = records.withColumn("upload_month", month_key(col("uploaded_at")))
    months = ()
    if lake.recover(dataset).number:
        months = get_partition_values(
            lake.read(dataset).join(files, FILE_KEY_COLUMNS, "semi"), dataset
        )
        output_df = output_df.unionByName(
            lake.read(dataset, months).join(files, FILE_KEY_COLUMNS, "anti")
        )
    lake.replace_partitions(output_df, dataset, months)
