"""Find datasets that lack catalog, lineage or quality check coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, explode, isnotnull, lit

from lakeward.functions.labels import matching_labels
from lakeward.governance.catalog import DATASET_KEYS, get_latest_entries
from lakeward.operators.relational import union_by_name, aggregate_non_null_keys
from lakeward.sources.dataset import Zone

# Bucket and object name that some jobs log instead of their actual sources.
PLACEHOLDER = "multiple"

_FLAG_COLUMNS = (
    "catalogued",
    "owned",
    "classified",
    "in_lineage",
    "fed",
    "fed_by_placeholder",
    "checked",
)


def find_governance_gaps(
    entries: DataFrame, edge_records: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return one row per dataset and governance ``gap``.

    All three inputs are converted to per-dataset flags, unioned and aggregated once. A join per
    gap would reshuffle the datasets each time.
    """
    latest_entries = get_latest_entries(
        entries, "tags.data_owner", "tags.data_classification"
    )
    true_lit = lit(True)
    flag_rows = union_by_name(
        _select_dataset_flags(
            latest_entries,
            *DATASET_KEYS,
            catalogued=true_lit,
            owned=isnotnull("data_owner"),
            classified=isnotnull("data_classification"),
        ),
        _select_dataset_flags(
            edge_records, "source_bucket", "source_object", in_lineage=true_lit
        ),
        _select_dataset_flags(
            edge_records,
            "target_bucket",
            "target_object",
            in_lineage=true_lit,
            fed=true_lit,
            fed_by_placeholder=_is_placeholder("source_bucket", "source_object"),
        ),
        _select_dataset_flags(runs, lit(Zone.PROCESS), "dataset", checked=true_lit),
    )
    key_columns = ("bucket_name", "object_name")
    dataset_flags = aggregate_non_null_keys(
        flag_rows, key_columns, **{flag: bool_or(flag) for flag in _FLAG_COLUMNS}
    )

    catalogued = col("catalogued")
    bucket = col("bucket_name")
    gap_conditions = {
        "uncatalogued": col("in_lineage")
        & ~catalogued
        & ~_is_placeholder(*key_columns),
        "no_lineage": catalogued & bucket.isin(Zone.PROCESS, Zone.ACCESS) & ~col("fed"),
        "placeholder_source": col("fed_by_placeholder"),
        "no_owner": catalogued & ~col("owned"),
        "unclassified": catalogued & ~col("classified"),
        "never_checked": catalogued & (bucket == Zone.PROCESS) & ~col("checked"),
    }
    return dataset_flags.select(
        *key_columns, explode(matching_labels(gap_conditions)).alias("gap")
    )


def _select_dataset_flags(
    df: DataFrame, bucket_col: Column | str, object_col: str, **flags: Column
) -> DataFrame:
    flag_exprs = [flags.get(flag, lit(False)) for flag in _FLAG_COLUMNS]
    return df.select(bucket_col, object_col, *flag_exprs).toDF(
        "bucket_name", "object_name", *_FLAG_COLUMNS
    )


def _is_placeholder(bucket_col: str, object_col: str) -> Column:
    return (col(bucket_col) == PLACEHOLDER) & (col(object_col) == PLACEHOLDER)
