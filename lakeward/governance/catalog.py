"""Monitor the data catalog, which records one entry per dataset write."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    coalesce,
    col,
    get,
    greatest,
    isnull,
    lit,
    lower,
    make_dt_interval,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lakeward.functions.dates import days_since, timestamp_literal
from lakeward.functions.labels import map_values
from lakeward.functions.numbers import array_median
from lakeward.governance.documents import UNKNOWN
from lakeward.governance.policy import CLASSIFICATIONS, CONTACT_FIELDS
from lakeward.operators.history import with_preceding
from lakeward.operators.relational import (
    all_not_null,
    get_latest_records,
    aggregate_non_null_keys,
)

DATASET_KEYS = ("source_bucket", "object_name")
WRITE_ORDER = ("uploaded_at", "entry_id")

# Freshness SLA: maximum days between writes for each declared update frequency.
FREQUENCY_DAYS = {"daily": 1, "weekly": 7}


def get_latest_entries(entries: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the keys, upload time, id and ``columns`` of each dataset's latest entry.

    Entries with a null dataset key are ignored.
    """
    valid_entries = entries.filter(all_not_null(*DATASET_KEYS)).select(
        *DATASET_KEYS, *WRITE_ORDER, *columns
    )
    return get_latest_records(valid_entries, DATASET_KEYS, WRITE_ORDER)


def get_last_write_times(entries: DataFrame) -> DataFrame:
    """Return the latest ``uploaded_at`` for each dataset with non-null keys."""
    return aggregate_non_null_keys(
        entries, DATASET_KEYS, uploaded_at=F.max("uploaded_at")
    )


def flatten_entries(entries: DataFrame) -> DataFrame:
    """Flatten entries to the stored catalog schema, filling null dataset keys with ``UNKNOWN``."""
    return entries.select(
        *[coalesce(name, lit(UNKNOWN)).alias(name) for name in DATASET_KEYS],
        "entry_id",
        "uploaded_at",
        "file_format",
        "row_count",
        array_size("column_types").alias("column_count"),
        "tags.data_owner",
        "tags.data_classification",
    )


def detect_schema_drift(entries: DataFrame) -> DataFrame:
    """Detect added columns, removed columns and type changes between consecutive writes.

    If a schema has duplicate column names, the first occurrence is used.
    """
    writes = entries.filter(all_not_null(*DATASET_KEYS, "column_types")).select(
        *DATASET_KEYS, *WRITE_ORDER, "column_types"
    )
    old_schema = get("preceding", 0)
    new_schema = col("column_types")
    exploded_df = (
        with_preceding(writes, DATASET_KEYS, WRITE_ORDER, "column_types", count=1)
        .filter(old_schema != new_schema)
        .select("*", posexplode(array(old_schema, new_schema)).alias("side", "items"))
        .select("*", posexplode("items").alias("place", "item"))
    )
    position_and_type = struct("place", "item.data_type")
    comparison_df = aggregate_non_null_keys(
        exploded_df,
        [*WRITE_ORDER, *DATASET_KEYS, "item.column_name"],
        old=F.min(when(col("side") == 0, position_and_type)),
        new=F.min(when(col("side") == 1, position_and_type)),
    )
    old_type = col("old.data_type")
    new_type = col("new.data_type")
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(~old_type.eqNullSafe(new_type), "retyped")
    )
    return comparison_df.select(
        "entry_id",
        "column_name",
        *DATASET_KEYS,
        "uploaded_at",
        change_type.alias("change_type"),
        old_type.alias("old_type"),
        new_type.alias("new_type"),
    ).filter(all_not_null("change_type"))


def detect_row_count_anomalies(
    entries: DataFrame, window_size: int = 5, min_history: int = 2, factor: float = 2.0
) -> DataFrame:
    """Find writes whose row count deviates from the trailing median by more than ``factor`` times.

    Using the median prevents a single outlier from skewing the baseline for later writes.
    """
    writes = entries.filter(all_not_null(*DATASET_KEYS, "row_count")).select(
        "entry_id", *DATASET_KEYS, "uploaded_at", "row_count"
    )
    row_count = col("row_count")
    baseline = col("baseline")
    direction = when(row_count < baseline / factor, "drop").when(
        row_count > baseline * factor, "jump"
    )
    return (
        with_preceding(
            writes, DATASET_KEYS, WRITE_ORDER, "row_count", count=window_size
        )
        .filter(size("preceding") >= min_history)
        .select(*writes.columns, array_median(col("preceding")).alias("baseline"))
        .withColumn("direction", direction)
        .filter(all_not_null("direction"))
    )


def dataset_freshness(
    entries: DataFrame,
    as_of: datetime,
    frequency_days: Mapping[str, int] = FREQUENCY_DAYS,
) -> DataFrame:
    """Compute due times and days overdue for datasets with a known update or refresh frequency."""
    frequency = lower(coalesce("tags.update_frequency", "tags.refresh_frequency"))
    refresh_interval = make_dt_interval(map_values(col("frequency"), frequency_days))
    due_at = col("uploaded_at") + refresh_interval
    return (
        get_latest_entries(entries, frequency.alias("frequency"))
        .filter(col("frequency").isin(*frequency_days))
        .select(
            *DATASET_KEYS,
            "frequency",
            "uploaded_at",
            due_at.alias("due_at"),
            (due_at < timestamp_literal(as_of)).alias("is_overdue"),
            greatest(days_since(due_at, as_of), lit(0)).alias("days_overdue"),
        )
    )


def required_controls(
    entries: DataFrame, classifications: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return each dataset's access restriction, encryption, masking and audit requirements.

    Controls are looked up in ``classifications`` by the dataset's current classification, if
    listed. A zone-level encryption requirement applies to every dataset in that zone.
    """
    latest_entries = get_latest_entries(
        entries, lower("tags.data_classification").alias("tagged")
    )
    encrypted_zones = zones.filter("encryption = 'required'").selectExpr(
        "bucket_name AS source_bucket", "encryption AS zone_encryption"
    )
    return (
        latest_entries.join(
            classifications, col("tagged") == col("classification"), "left"
        )
        .join(encrypted_zones, "source_bucket", "left")
        .selectExpr(
            *DATASET_KEYS,
            "classification",
            "access_restriction",
            "coalesce(zone_encryption, encryption) AS encryption",
            "coalesce(mask_fields, array()) AS mask_fields",
            "audit_required IS TRUE AS audit_required",
        )
    )


def scan_sensitive_columns(entries: DataFrame) -> DataFrame:
    """Find datasets whose latest schema contains contact fields.

    A dataset is flagged as underclassified if its classification doesn't require masking.
    """
    column_names = transform("column_types.column_name", lambda name: lower(name))
    sensitive_columns = sort_array(
        array_intersect(column_names, lit(list(CONTACT_FIELDS)))
    )
    masked_classifications = [
        name for name, rule in CLASSIFICATIONS.items() if rule.masks
    ]
    is_protected = coalesce(
        col("classification").isin(masked_classifications), lit(False)
    )
    latest_entries = get_latest_entries(
        entries,
        sensitive_columns.alias("sensitive_columns"),
        lower("tags.data_classification").alias("classification"),
    )
    return latest_entries.filter(array_size("sensitive_columns") > 0).select(
        *DATASET_KEYS,
        "sensitive_columns",
        "classification",
        (~is_protected).alias("is_underclassified"),
    )
