"""CRM change data capture (CDC): current customers, SCD Type 2 history, erasures and duplicates.

A state table has the customer columns, then ``changed_at``, ``update_id`` and ``is_deleted``. An
erased customer remains as an id-only tombstone, so a late-arriving older change can't restore it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from lakeward.operators.changes import Upsert
from lakeward.operators.components import connected_components
from lakeward.operators.ranking import with_row_number
from lakeward.operators.relational import (
    aggregate,
    all_not_null,
    get_latest_records,
    union_by_name,
    aggregate_non_null_keys,
)
from lakeward.workspace import materialize_as_parquet

PII_COLUMNS = ("first_name", "last_name", "email", "signup_date", "country")
CHANGE_ORDER = ("changed_at", "update_id")

# The latest change replaces all rows for a customer. Unchanged rows are kept, even duplicates.
LATEST_CHANGE = Upsert(["customer_id"], CHANGE_ORDER, has_extract=True)

_CUSTOMER_ID_PATTERN = r'"customer_id" *: *"([^"]*)"'


def initial_state(customers: DataFrame) -> DataFrame:
    """Build the initial state table from a full extract, with no changes applied."""
    return customers.withColumns(
        {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("bigint"),
            "is_deleted": lit(False),
        }
    )


def to_change_records(updates: DataFrame) -> DataFrame:
    """Convert updates with a non-null customer id to state rows, nulling PII for erasures."""
    pii_cols = [when(~col("is_deleted"), col(name)).alias(name) for name in PII_COLUMNS]
    return updates.filter(all_not_null("customer_id")).select(
        "customer_id", *pii_cols, *CHANGE_ORDER, "is_deleted"
    )


def current_customers(state: DataFrame) -> DataFrame:
    """Return customers that have not been erased, with their last change timestamp."""
    return state.filter(~col("is_deleted")).drop("update_id", "is_deleted")


def apply_updates(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the customer extract with all ``updates`` applied."""
    state = LATEST_CHANGE.resolve(
        union_by_name(initial_state(customers), to_change_records(updates))
    )
    return current_customers(state).select(*customers.columns)


def drop_erased_customers(state: DataFrame) -> DataFrame:
    """Drop rows that precede their customer's latest erasure."""
    change_order = struct(*CHANGE_ORDER)
    erasures = aggregate_non_null_keys(
        state.filter("is_deleted"), ["customer_id"], last=F.max(change_order)
    )
    joined = state.join(materialize_as_parquet(erasures), "customer_id", "left")
    return joined.filter(isnull("last") | (change_order >= col("last"))).drop("last")


def with_validity(state: DataFrame) -> DataFrame:
    """Return each customer's versions since the latest erasure, with a ``valid_to`` timestamp.

    Changes with the same timestamp are deduplicated to the latest one. The next version is found by
    numbering timestamps with a range-partitioned sort, which avoids skew from hot customer ids.
    """
    retained = drop_erased_customers(state.filter(all_not_null("customer_id")))
    version_key = ["customer_id", "changed_at"]
    is_change = isnotnull("update_id") & ~col("is_deleted")
    latest_changes = get_latest_records(
        retained.filter(is_change), version_key, ["update_id"]
    )
    versions = materialize_as_parquet(
        union_by_name(latest_changes, retained.filter(~is_change).distinct())
    )
    numbered = with_row_number(
        versions.select(version_key).distinct(), "customer_id", version_key[1:], "step"
    )
    next_versions = numbered.selectExpr(
        "customer_id", "step - 1 AS step", "changed_at AS valid_to"
    )
    end_times = numbered.join(next_versions, ["customer_id", "step"]).select(
        struct(*version_key).alias("moment"), "valid_to"
    )
    return versions.join(end_times, struct(*version_key) == col("moment"), "left").drop(
        "moment"
    )


def history(versions: DataFrame) -> DataFrame:
    """Convert the output of ``with_validity`` to SCD Type 2 rows, excluding tombstones."""
    return versions.filter(~col("is_deleted")).select(
        "customer_id",
        *PII_COLUMNS,
        "update_id",
        col("changed_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def erasure_audit(
    updates: DataFrame, customers: DataFrame, raw_records: DataFrame
) -> DataFrame:
    """Find customers whose latest change is an erasure but who remain in the extract or raw files.

    ``raw_records`` are the parsed records of delivered CRM files. A corrupt record still contains
    PII, so it is attributed to the first customer id that can be extracted from its raw text.
    """
    latest_changes = get_latest_records(
        to_change_records(updates).drop(*PII_COLUMNS), ["customer_id"], CHANGE_ORDER
    )
    erased = latest_changes.filter("is_deleted").selectExpr(
        "customer_id", "changed_at AS erased_at"
    )

    extracted_id = get(regexp_extract_all("raw_text", lit(_CUSTOMER_ID_PATTERN), 1), 0)
    counts_per_file = aggregate_non_null_keys(
        raw_records.withColumn("customer_id", coalesce("customer_id", extracted_id)),
        ["customer_id", "file_id", "uploaded_at"],
        line_count=count("*"),
    )
    delivery_stats = aggregate(
        counts_per_file.join(erased, "customer_id", "semi"),
        ["customer_id"],
        line_count=F.sum("line_count"),
        file_ids=sort_array(collect_set("file_id")),
        last_upload=F.max("uploaded_at"),
    )
    extract_counts = aggregate_non_null_keys(
        customers, ["customer_id"], row_count=count("*")
    )
    return (
        erased.join(extract_counts, "customer_id", "left")
        .join(delivery_stats, "customer_id", "left")
        .filter("row_count > 0 OR line_count > 0")
        .selectExpr(
            "customer_id",
            "erased_at",
            "zeroifnull(row_count) AS extract_rows",
            "zeroifnull(line_count) AS delivered_lines",
            "coalesce(file_ids, array()) AS file_ids",
            "(last_upload > erased_at) IS TRUE AS delivered_after_erasure",
        )
    )


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Find ids that are duplicated or share an email, grouped transitively by shared email.

    Each id is linked only to the minimum id for its email, so a common email produces at most one
    edge per row.
    """
    id_counts = aggregate_non_null_keys(customers, ["customer_id"], id_rows=count("*"))
    with_email = customers.filter(all_not_null("customer_id") & (col("email") != ""))
    min_id_by_email = materialize_as_parquet(
        aggregate_non_null_keys(with_email, ["email"], a=F.min("customer_id"))
    )
    edges = with_email.join(min_id_by_email, "email").select(
        "a", col("customer_id").alias("b")
    )

    components = connected_components(edges).toDF("customer_id", "component")
    members = materialize_as_parquet(
        id_counts.join(components, "customer_id", "left").withColumn(
            "component", coalesce("component", "customer_id")
        )
    )
    groups = aggregate(
        members,
        ["component"],
        group_id=F.min("customer_id"),
        group_size=count("*"),
        group_rows=F.sum("id_rows"),
    )
    return members.join(
        materialize_as_parquet(groups.filter("group_rows > 1")), "component"
    ).select("customer_id", "group_id", "id_rows", "group_size", "group_rows")
