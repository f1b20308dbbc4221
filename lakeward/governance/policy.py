"""Security policy: data classifications, per-zone grants and retention, and role membership."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeward.sources import schemas
from lakeward.sources.dataset import Zone
from lakeward.workspace import create_small_dataframe

ACTIONS = ("read", "write", "delete")

# Column names and column tags that can be masked.
CONTACT_FIELDS = ("email", "phone", "address")
REGULATED_TAGS = ("personal_identifiers", "financial_data", "health_data")


@dataclass(frozen=True)
class Classification:
    """Security requirements for a data classification.

    Attributes:
        access_restriction: Who may be granted access.
        encryption: Whether encryption at rest is ``required`` or ``optional``.
        mask_fields: Column names and column tags masked at this level.
        also_masked: Masked names and tags inherited from the next lower level.
        audited: Whether every access must be audit logged.
    """

    description: str
    access_restriction: str
    encryption: str = "required"
    mask_fields: tuple[str, ...] = ()
    also_masked: tuple[str, ...] = ()
    audited: bool = False

    @property
    def masks(self) -> tuple[str, ...]:
        """All column names and tags masked in a published copy."""
        return self.also_masked + self.mask_fields


# Data classifications, ordered from least to most strict.
CLASSIFICATIONS = {
    "public": Classification(
        "May be shared with anyone", "none", encryption="optional"
    ),
    "internal": Classification("For use within the company", "authenticated_users"),
    "confidential": Classification(
        "Sensitive, and only for the roles that need it",
        "authorized_roles",
        mask_fields=CONTACT_FIELDS,
    ),
    "restricted": Classification(
        "Regulated, and only for people who are named",
        "explicit_grants",
        mask_fields=REGULATED_TAGS,
        also_masked=CONTACT_FIELDS,
        audited=True,
    ),
}

# Purpose of each zone. Data in every zone must be encrypted, regardless of its classification.
ZONE_DESCRIPTIONS = {
    Zone.RAW: "Data exactly as it was delivered",
    Zone.PROCESS: "Cleaned, validated and integrated data",
    Zone.ACCESS: "Marts and reports that are ready for use",
    Zone.METADATA: "The catalog, the lineage and the quality history",
    Zone.SECURITY: "The policy, audit records and alerts",
}

# Row-level retention in days for the zones that hold transactions.
ROW_RETENTION_DAYS = {Zone.RAW: 90, Zone.PROCESS: 180}

# Standard grants as (zone, read roles, write roles, delete roles, retention).
STANDARD_ZONE_POLICIES = [
    (
        Zone.RAW,
        ["data_engineer", "data_scientist", "admin"],
        ["data_engineer", "admin", "system_integrator"],
        ["admin"],
        "90 days",
    ),
    (
        Zone.PROCESS,
        ["data_engineer", "data_scientist", "data_analyst", "admin"],
        ["data_engineer", "admin"],
        ["admin"],
        "180 days",
    ),
    (
        Zone.ACCESS,
        ["data_engineer", "data_scientist", "data_analyst", "business_user", "admin"],
        ["data_engineer", "admin"],
        ["admin"],
        "365 days",
    ),
    (
        Zone.METADATA,
        ["data_engineer", "admin", "governance_team"],
        ["data_engineer", "admin", "system"],
        ["admin"],
        "permanent",
    ),
    (
        Zone.SECURITY,
        ["admin", "security_team", "compliance_officer"],
        ["admin", "system"],
        ["admin"],
        "5 years",
    ),
]

# Groups assigned to each standard role.
STANDARD_ROLE_MEMBERS = {
    "admin": ["data_lake_admin", "chief_data_officer"],
    "data_engineer": ["etl_developers", "integration_specialists"],
    "data_scientist": ["ml_engineers", "research_scientists"],
    "data_analyst": ["business_analysts", "report_developers"],
    "business_user": ["department_managers", "executive_team", "functional_teams"],
    "governance_team": ["data_stewards", "data_governance_committee"],
    "security_team": ["security_analysts", "compliance_officers"],
}

# Purpose of each standard role.
ROLE_DESCRIPTIONS = {
    "admin": "Runs the lake and may do anything in it",
    "data_engineer": "Builds and operates the pipelines",
    "data_scientist": "Explores data and trains models",
    "data_analyst": "Answers business questions from cleaned data",
    "business_user": "Reads the published marts and reports",
    "governance_team": "Looks after the catalog and data quality",
    "security_team": "Looks after the policy and audits access",
}


@dataclass(frozen=True)
class Policy:
    """A policy as two DataFrames with the ``zone_policies`` and ``policy_roles`` schemas."""

    zones: DataFrame
    roles: DataFrame


def standard_policy(spark: SparkSession) -> Policy:
    """Return the default policy for a lake that doesn't define its own."""
    return Policy(
        zones=create_small_dataframe(
            spark, STANDARD_ZONE_POLICIES, schemas.ZONE_POLICIES
        ),
        roles=create_small_dataframe(
            spark, STANDARD_ROLE_MEMBERS.items(), schemas.POLICY_ROLES
        ),
    )
