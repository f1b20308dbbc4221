"""Shared helpers for the built-in jobs: lake setup, policy loading and batch splitting."""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakeward.governance.policy import Policy
from lakeward.plans.datasets import make_source_reader
from lakeward.plans.zones import run_lake
from lakeward.sources.lake import Lake
from lakeward.sources.storage import generate_unique_name
from lakeward.sources.tables import read_table
from lakeward.workspace import new_work_folder

# Default reference time for freshness and retention checks.
GOVERNANCE_AS_OF = datetime(2024, 2, 1)


def open_lake(spark: SparkSession, lake_root: str | None) -> Lake:
    """Open the lake at ``lake_root``, defaulting to a new lake in the shared workspace."""
    return Lake(spark, lake_root or new_work_folder(spark, "lake"))


def build_lake(spark: SparkSession, source_dir: str, lake_root: str | None) -> Lake:
    """Run the raw, process and access stages on the source tables and return the lake."""
    lake = open_lake(spark, lake_root)
    run_lake(lake, make_source_reader(spark, source_dir), generate_unique_name())
    return lake


def read_policy(spark: SparkSession, source_dir: str) -> Policy:
    """Load the access policy from the source tables."""
    return Policy(
        zones=read_table(spark, source_dir, "zone_policies"),
        roles=read_table(spark, source_dir, "policy_roles"),
    )


def loads_between(
    rows: DataFrame, arrival: str, *starts: datetime | int
) -> list[DataFrame]:
    """Split rows into consecutive batches, starting a new batch at each value in ``starts``.

    The split is on the ``arrival`` column, which must not contain nulls.
    """
    arrival_col = col(arrival)
    data_type = rows.schema[arrival].dataType
    bounds = [lit(str(start)).cast(data_type) for start in starts]
    inner = [
        (arrival_col >= start) & (arrival_col < end) for start, end in pairwise(bounds)
    ]
    return [
        rows.filter(cond)
        for cond in (arrival_col < bounds[0], *inner, arrival_col >= bounds[-1])
    ]


def in_two_loads(rows: DataFrame, arrival: str) -> list[DataFrame]:
    """Split rows into two batches at the midpoint of the ``arrival`` column's range."""
    min_arrival, max_arrival = rows.agg(F.min(arrival), F.max(arrival)).first()
    if min_arrival is None:
        return [rows, rows.limit(0)]
    return loads_between(rows, arrival, max_arrival - (max_arrival - min_arrival) // 2)
