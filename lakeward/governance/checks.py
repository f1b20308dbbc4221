"""Dataset- and row-level data quality checks, foreign key validation and column profiling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
)

from lakeward.functions.labels import matching_labels
from lakeward.functions.sketches import distinct_sketch
from lakeward.operators.relational import (
    aggregate,
    union_by_name,
    aggregate_non_null_keys,
)
from lakeward.sources.formats import column_named
from lakeward.workspace import materialize_as_parquet

Rules = Mapping[str, Sequence[str]]
"""The columns that each kind of check applies to, such as ``{"unique": ["email"]}``."""


@dataclass(frozen=True)
class CheckKind:
    """A check type: an aggregate that counts a column's violations, and their label in reports."""

    violations: Callable[[Column], Column]
    noun: str


# count_distinct ignores nulls, so null values also fail the unique check.
CHECK_KINDS = {
    "no_nulls": CheckKind(lambda value: count_if(value.isNull()), "null values"),
    "unique": CheckKind(
        lambda value: F.count("*") - count_distinct(value), "duplicate values"
    ),
}


@dataclass(frozen=True)
class CheckResult:
    """The result of one check on one column."""

    check: str
    column: str
    passed: bool
    details: str


@dataclass(frozen=True)
class QualityRun:
    """The results of all quality checks on a dataset."""

    row_count: int
    checks: tuple[CheckResult, ...]

    @property
    def failures(self) -> list[CheckResult]:
        """The failed checks."""
        return [check for check in self.checks if not check.passed]


def run_checks(df: DataFrame, rules: Rules) -> QualityRun:
    """Evaluate all ``rules`` in one scan. Rules on missing columns are reported as failed."""
    checks = _flatten_rules(rules)
    runnable_checks = [(kind, name) for kind, name in checks if name in df.columns]
    count_exprs = [
        CHECK_KINDS[kind].violations(column_named(name))
        for kind, name in runnable_checks
    ]
    row_count, *counts = df.agg(F.count("*"), *count_exprs).first()
    violation_counts = dict(zip(runnable_checks, counts))

    def build_result(kind: str, name: str) -> CheckResult:
        if (kind, name) not in violation_counts:
            return CheckResult(kind, name, False, "column not found")
        count = violation_counts[kind, name]
        return CheckResult(
            kind, name, count == 0, f"{count} {CHECK_KINDS[kind].noun} found"
        )

    return QualityRun(
        row_count, tuple(build_result(kind, name) for kind, name in checks)
    )


def with_broken_rules(
    df: DataFrame, rules: Rules, column_overrides: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add a ``broken_rules`` array, e.g. ``["no_nulls:amount"]``, which is empty for valid rows.

    All rows sharing a non-null value violate a unique rule, including the first occurrence.
    ``column_overrides`` maps columns to expressions to validate instead; the columns are unchanged.

    Duplicate values are found by aggregation and materialized so Spark has accurate size
    statistics. A small set is broadcast, which avoids shuffling the input; otherwise Spark's skew
    join handling splits any hot keys.
    """
    flagged_df, violation_conditions = df, {}
    for index, (kind, name) in enumerate(_flatten_rules(rules)):
        value = (column_overrides or {}).get(name, column_named(name))
        if kind == "no_nulls":
            violation_conditions[f"{kind}:{name}"] = value.isNull()
            continue
        join_key = f"_repeated_{index}"
        value_counts = aggregate_non_null_keys(
            df.select(value.alias(join_key)), [join_key], rows=F.count("*")
        )
        duplicates = materialize_as_parquet(
            value_counts.filter(col("rows") > 1).select(join_key)
        )
        flagged_df = flagged_df.join(duplicates, value == col(join_key), "left")
        violation_conditions[f"{kind}:{name}"] = isnotnull(join_key)
    broken_rules = matching_labels(violation_conditions).alias("broken_rules")
    return flagged_df.select(*map(column_named, df.columns), broken_rules)


def find_orphan_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], **measures: Column
) -> DataFrame:
    """Find non-null foreign keys with no matching dimension row, aggregating ``measures`` for each.

    ``dimensions`` maps each foreign key column to its dimension table. Facts are pre-aggregated by
    key, so a hot key is looked up only once. The lookup uses a left outer join because Spark would
    push an anti join below the aggregation.
    """
    orphan_dfs = [
        aggregate_non_null_keys(facts, [key], **measures)
        .join(dimension.select(key, lit(True).alias("_known")).distinct(), key, "left")
        .filter(isnull("_known"))
        .select(
            lit(key).alias("column_name"),
            col(key).cast("string").alias("orphan_value"),
            *measures,
        )
        for key, dimension in dimensions.items()
    ]
    return union_by_name(*orphan_dfs)


def compute_column_profile(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per column in one scan."""

    def profile_column(name: str) -> Column:
        value = column_named(name)
        approx_distinct = hll_sketch_estimate(distinct_sketch(value))
        return struct(
            lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(value)).alias("null_count"),
            least(approx_distinct, F.count(value)).alias("approx_distinct"),
        )

    profiles = aggregate(df, [], profiles=array(*map(profile_column, df.columns)))
    return profiles.select(inline("profiles"))


def _flatten_rules(rules: Rules) -> list[tuple[str, str]]:
    if unknown_kinds := sorted(rules.keys() - CHECK_KINDS.keys()):
        raise ValueError(
            f"Unknown checks {unknown_kinds}; use {', '.join(CHECK_KINDS)}"
        )
    return [(kind, name) for kind, names in rules.items() for name in names]
