"""Store the security policy, publish masked datasets and audit access."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple
from pathlib import PurePosixPath

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeward.functions.labels import map_values
from lakeward.governance import access, catalog
from lakeward.governance.masking import get_classification, mask_columns
from lakeward.governance.policy import (
    CLASSIFICATIONS,
    ROLE_DESCRIPTIONS,
    ZONE_DESCRIPTIONS,
    Policy,
    standard_policy,
)
from lakeward.plans.datasets import Reader
from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.lake import Lake
from lakeward.workspace import create_small_dataframe

ZONE_POLICIES = Dataset(
    Zone.SECURITY,
    "policies/zones.json",
    tags={"description": "Grants and retention per zone"},
)
POLICY_ROLES = Dataset(
    Zone.SECURITY,
    "policies/roles.json",
    tags={"description": "The groups that hold each role"},
)
DATA_CLASSES = Dataset(
    Zone.SECURITY,
    "policies/classes.json",
    tags={"description": "What each data class asks for"},
)
ZONE_CONTROLS = Dataset(
    Zone.SECURITY,
    "policies/zone_controls.json",
    tags={"description": "What each zone asks for"},
)
AUDITED_REQUESTS = Dataset(
    Zone.SECURITY,
    "audit/requests.parquet",
    tags={"description": "Every logged request, marked as allowed or denied"},
)


def store_policy(lake: Lake, policy: Policy) -> None:
    """Write the policy and data classifications to the security zone as human-readable JSON."""
    classifications = create_small_dataframe(
        lake.spark,
        [(name, *astuple(rule)) for name, rule in CLASSIFICATIONS.items()],
        "classification string, description string, access_restriction string, encryption string, "
        "mask_fields array<string>, also_masked array<string>, audit_required boolean",
    )
    zone_controls = create_small_dataframe(
        lake.spark,
        [
            (zone, description, "required")
            for zone, description in ZONE_DESCRIPTIONS.items()
        ],
        "bucket_name string, description string, encryption string",
    )
    roles = policy.roles
    if "description" not in roles.columns:
        roles = roles.withColumn(
            "description", map_values(col("role_name"), ROLE_DESCRIPTIONS)
        )
    lake.write_all(
        {
            ZONE_POLICIES: policy.zones,
            ZONE_CONTROLS: zone_controls,
            POLICY_ROLES: roles,
            DATA_CLASSES: classifications,
        }
    )


def dataset_controls(lake: Lake, entries: DataFrame) -> DataFrame:
    """Return the controls the stored policy requires of each dataset in the catalog ``entries``."""
    return catalog.required_controls(
        entries, lake.read(DATA_CLASSES), lake.read(ZONE_CONTROLS)
    )


def load_policy(lake: Lake) -> Policy:
    """Load the lake's stored policy, falling back to the standard policy if none exists."""
    if not lake.exists(ZONE_POLICIES):
        return standard_policy(lake.spark)
    return Policy(lake.read(ZONE_POLICIES), lake.read(POLICY_ROLES))


def publish_masked(
    lake: Lake,
    source: Dataset,
    classification: str,
    column_tags: Mapping[str, str] | None = None,
    secret: bytes | None = None,
    read: Reader | None = None,
) -> Dataset:
    """Publish and return an access-zone copy of ``source``, masked per ``classification``.

    If the classification requires auditing, access is logged before any rows are read.
    """
    masked = mask_columns(
        (read or lake.read)(source), classification, column_tags, secret
    )
    target = Dataset(
        Zone.ACCESS,
        f"masked/{PurePosixPath(source.path).with_suffix('.parquet')}",
        sources=(source,),
        transformation=f"Masked the columns that the {classification.lower()} class protects",
        tags={
            "description": f"Masked copy of {source.path}",
            "data_classification": classification,
        },
    )
    if get_classification(classification).audited:
        user_name = lake.spark.sparkContext.sparkUser()
        lake.journal.record_access(
            source, user_name, classification=classification, copy=target.path
        )
    lake.write(masked, target)
    return target


def audit_access(lake: Lake, requests: DataFrame, policy: Policy) -> None:
    """Write the policy's allow or deny decision for each logged request to the security zone."""
    lake.write(access.audit(requests, policy), AUDITED_REQUESTS)
