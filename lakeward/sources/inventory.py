"""Report bucket contents as an inventory per expected prefix and a manifest per file.

Both reports take upload metadata, produced by ``describe_uploads`` for an uploads table or by
``lakeward.sources.listing.list_uploads`` for a zone folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lead,
    lit,
    octet_length,
    row_number,
    sha2,
    struct,
    when,
)

from lakeward.functions.numbers import sum_counts
from lakeward.operators.relational import aggregate, get_latest_records
from lakeward.workspace import create_small_dataframe

EXPECTED_PREFIXES = ("sales/", "crm/", "inventory/")

_OBJECT_KEY = ["bucket_name", "object_name"]
_UPLOAD_ORDER = ["uploaded_at", "file_id"]
_MANIFEST_COLUMNS = [
    "uploaded_at",
    "file_size",
    "file_hash",
    "upload_count",
    "content_changed",
]


def describe_uploads(uploads: DataFrame) -> DataFrame:
    """Replace ``body`` with ``file_size`` and ``file_hash`` to avoid shuffling file contents."""
    metadata_columns = {
        "file_size": octet_length("body").cast("bigint"),
        "file_hash": sha2("body", 256),
    }
    return uploads.withColumns(metadata_columns).drop("body")


def zone_inventory(
    uploads: DataFrame,
    prefixes: Sequence[str] = EXPECTED_PREFIXES,
    buckets: Sequence[str] = (),
) -> DataFrame:
    """Return the count and total size of current objects per bucket and prefix.

    Buckets listed in ``buckets`` are included even if they have no uploads.
    """

    def summarize_prefix(prefix: str) -> Column:
        has_prefix = col("object_name").startswith(prefix)
        return struct(
            lit(prefix).alias("prefix"),
            count_if(has_prefix).alias("object_count"),
            sum_counts(when(has_prefix, col("file_size"))).alias("total_bytes"),
            F.max(when(has_prefix, col("uploaded_at"))).alias("last_uploaded_at"),
            (count_if(has_prefix) == 0).alias("is_empty"),
        )

    latest_uploads = get_latest_records(
        uploads.select(*_OBJECT_KEY, *_UPLOAD_ORDER, "file_size"),
        _OBJECT_KEY,
        _UPLOAD_ORDER,
    )
    if buckets:
        expected_buckets = create_small_dataframe(
            uploads.sparkSession, zip(buckets), "bucket_name string"
        )
        latest_uploads = latest_uploads.unionByName(
            expected_buckets, allowMissingColumns=True
        )
    bucket_stats = aggregate(
        latest_uploads,
        ["bucket_name"],
        prefixes=array(*map(summarize_prefix, prefixes)),
    )
    return bucket_stats.select("bucket_name", inline("prefixes"))


def build_file_manifest(uploads: DataFrame) -> DataFrame:
    """Return each object's current size and SHA-256, and whether its latest upload changed it."""
    # Spark applies the window group limit before the shuffle, so even a frequently re-uploaded
    # object shuffles at most two rows per task.
    recency_window = Window.partitionBy(_OBJECT_KEY).orderBy(*map(desc, _UPLOAD_ORDER))
    upload_rank = col("age")
    last_two_uploads = uploads.withColumn(
        "age", row_number().over(recency_window)
    ).filter(upload_rank <= 2)
    content_changed = col("file_hash") != lead("file_hash").over(recency_window)
    return (
        last_two_uploads.withColumn("content_changed", content_changed)
        .filter(upload_rank == 1)
        .join(aggregate(uploads, _OBJECT_KEY, upload_count=count("*")), _OBJECT_KEY)
        .select(*_OBJECT_KEY, *_MANIFEST_COLUMNS)
        .withColumnRenamed("bucket_name", "source_bucket")
    )
