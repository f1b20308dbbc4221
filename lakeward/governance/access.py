"""Resolve effective permissions from the access policy and audit the gateway's request log.

These functions only report on access. Enforcement is left to storage-level permissions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_overlap,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    lower,
    map_from_arrays,
    sort_array,
    try_element_at,
    when,
    zeroifnull,
)

from lakeward.functions.dates import month_key
from lakeward.functions.labels import matching_labels
from lakeward.functions.numbers import sum_counts
from lakeward.governance.catalog import WRITE_ORDER
from lakeward.governance.policy import ACTIONS, Policy
from lakeward.operators.history import as_of_join
from lakeward.operators.ranking import share_of_total
from lakeward.operators.relational import (
    aggregate,
    all_not_null,
    join_dimension,
    prefilter_by_keys,
    aggregate_non_null_keys,
)


def effective_permissions(policy: Policy) -> DataFrame:
    """Return the allowed actions per member group and zone, with the roles that grant them."""
    return aggregate_non_null_keys(
        _explode_grants(policy).join(_explode_memberships(policy), "role_name"),
        ["member_name", "bucket_name", "action_name"],
        via_roles=sort_array(collect_set("role_name")),
    )


def with_access_decision(requests: DataFrame, policy: Policy) -> DataFrame:
    """Add ``allowed`` and, for a denied request, the first ``denial_reason`` that applies.

    Requests are denied by default unless the policy grants them.
    """
    granted_roles = try_element_at("roles_by_action", col("action_name"))
    is_granted = arrays_overlap(granted_roles, "member_roles").eqNullSafe(True)
    denial_reason = (
        when(isnull("roles_by_action"), "unknown_bucket")
        .when(~col("action_name").isin(*ACTIONS).eqNullSafe(True), "unknown_action")
        .when(isnull("member_roles"), "unknown_member")
        .when(~is_granted, "not_granted")
    )
    return _with_policy(requests, policy).select(
        *requests.columns,
        is_granted.alias("allowed"),
        denial_reason.alias("denial_reason"),
    )


def audit(requests: DataFrame, policy: Policy) -> DataFrame:
    """Deduplicate logged requests and add the policy's access decision."""
    columns = ("requested_at", "member_name", "bucket_name", "action_name")
    return with_access_decision(_deduplicate_requests(requests, *columns), policy)


def find_policy_gaps(policy: Policy, requests: DataFrame) -> DataFrame:
    """Find undefined, empty or unused roles, and logged members or buckets not in the policy."""
    granted_roles = (
        _explode_grants(policy)
        .select("role_name", lit(True).alias("is_granted"))
        .distinct()
    )
    has_members = zeroifnull(array_size(array_compact("members"))) > 0
    defined_roles = policy.roles.select("role_name", has_members.alias("has_members"))
    role_checks = {
        "undefined_role": isnull("has_members"),
        "empty_role": ~col("has_members"),
        "unused_role": isnull("is_granted"),
    }
    role_findings = granted_roles.join(defined_roles, "role_name", "full").select(
        explode(matching_labels(role_checks)).alias("finding"),
        col("role_name").alias("subject"),
    )

    unknown_names = (
        _with_policy(requests, policy)
        .select(
            "request_id",
            when(isnull("member_roles"), col("member_name")).alias("unknown_member"),
            when(isnull("roles_by_action"), col("bucket_name")).alias("unknown_bucket"),
        )
        .unpivot("request_id", None, "finding", "subject")
    )
    log_findings = aggregate_non_null_keys(
        unknown_names,
        ["finding", "subject"],
        request_count=count_distinct("request_id"),
    )
    return role_findings.unionByName(log_findings, allowMissingColumns=True)


def find_restricted_requests(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Find requests for datasets restricted at request time, with the matching catalog entry."""
    join_keys = ["bucket_name", "object_name"]
    history = entries.select(
        col("source_bucket").alias("bucket_name"),
        "object_name",
        *WRITE_ORDER,
        (lower("tags.data_classification") == "restricted").alias("is_restricted"),
    )
    columns = ("requested_at", "user_name", *join_keys, "action_name")
    restricted_keys = history.filter("is_restricted").select(*join_keys)
    candidates = prefilter_by_keys(
        requests.select("request_id", *columns), restricted_keys
    )
    joined_df = as_of_join(candidates, history, join_keys, "requested_at", WRITE_ORDER)
    return _deduplicate_requests(
        joined_df.filter("is_restricted"), *columns, "entry_id"
    )


def summarize_zone_usage(requests: DataFrame) -> DataFrame:
    """Aggregate request, user, dataset and byte counts by month, zone and member group."""
    month = month_key(col("requested_at")).alias("month_year")
    columns = ("bucket_name", "member_name", "user_name", "object_name", "byte_count")
    byte_share = share_of_total("total_bytes", "month_year", "bucket_name")
    return aggregate(
        _deduplicate_requests(requests, month, *columns),
        ["month_year", "bucket_name", "member_name"],
        request_count=count("*"),
        user_count=count_distinct("user_name"),
        dataset_count=count_distinct("object_name"),
        total_bytes=sum_counts("byte_count"),
    ).withColumn("percent_of_zone_bytes", byte_share)


def _deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Drop requests redelivered by the gateway, which are always exact duplicates."""
    return requests.select("request_id", *columns).distinct()


def _roles_by_action() -> Column:
    return map_from_arrays(lit(list(ACTIONS)), array(*[f"{a}_roles" for a in ACTIONS]))


def _explode_grants(policy: Policy) -> DataFrame:
    actions = explode(_roles_by_action()).alias("action_name", "roles")
    return (
        policy.zones.select("bucket_name", actions)
        .select("bucket_name", "action_name", explode("roles").alias("role_name"))
        .filter(all_not_null("role_name"))
    )


def _explode_memberships(policy: Policy) -> DataFrame:
    return policy.roles.select("role_name", explode("members").alias("member_name"))


def _with_policy(requests: DataFrame, policy: Policy) -> DataFrame:
    """Add the zone's ``roles_by_action`` and the group's ``member_roles``, or null if unmatched.

    Both lookups have one row per join key, so multiple roles never fan out a request.
    """
    zones = policy.zones.withColumn("roles_by_action", _roles_by_action())
    members = aggregate_non_null_keys(
        _explode_memberships(policy),
        ["member_name"],
        member_roles=collect_set("role_name"),
    )
    requests_with_zone = join_dimension(
        requests, zones, "bucket_name", ["roles_by_action"]
    )
    return join_dimension(requests_with_zone, members, "member_name", ["member_roles"])
