"""Join, aggregation and top-k helpers with consistent null and tie handling for marts and reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_last,
    max_by,
    min_by,
    octet_length,
    struct,
    to_json,
    when,
)

from lakeward.workspace import checkpoint_and_measure


def all_not_null(*columns: str) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union all ``dfs``, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Left join the dimension's ``columns`` onto the facts by ``key``, keeping every match.

    Null keys never match. There is no broadcast hint because dimensions grow over time: Spark
    broadcasts a dimension if its measured size is small, and otherwise splits skewed partitions.
    """
    return fact_df.join(dim_df.select(key, *columns), key, "left").select(
        *fact_df.columns, *columns
    )


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, max_bytes: int = 32 * 2**20
) -> DataFrame:
    """Prefilter ``rows`` with a broadcast semi join on ``keys``, without shuffling ``rows``.

    The keys are measured first. If they are too large to broadcast, all rows are returned, so
    callers must not rely on this filter for correctness.
    """
    key_bytes = F.sum(octet_length(to_json(struct(*keys.columns))))
    distinct_keys, metrics = checkpoint_and_measure(keys.distinct(), size=key_bytes)
    if (metrics["size"] or 0) > max_bytes:
        return rows
    return rows.join(broadcast(distinct_keys), keys.columns, "semi")


def aggregate_non_null_keys(
    rows: DataFrame, keys: Sequence[str], /, **measures: Column
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates, excluding rows with a null key."""
    return aggregate(rows.filter(all_not_null(*keys)), keys, **measures)


def aggregate(
    rows: DataFrame, keys: Sequence[Column | str], /, **measures: Column
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates, including groups with a null key."""
    return rows.groupBy(*keys).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``order_by``, with nulls ranked lowest.

    Partial aggregation shuffles only one row per key per task, regardless of key skew.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest_df = aggregate(
        rows, keys, _row=max_by(struct(*value_columns), struct(*order_by))
    )
    return latest_df.select(*keys, "_row.*").select(*rows.columns)


def arg_max(label: str, measure: str) -> Column:
    """Aggregate to the label with the largest non-null measure, breaking ties by smallest label."""
    sort_key = when(col(measure).isNotNull(), struct(-col(measure), label))
    return min_by(label, sort_key)


def sort_nulls_last(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort ascending with nulls last (Spark defaults to nulls first)."""
    return rows.orderBy(*map(asc_nulls_last, keys))


def top_k(rows: DataFrame, measure: str, k: int, tiebreak: Sequence[str]) -> DataFrame:
    """Return the top ``k`` rows by descending ``measure``. Each task emits only its local top k."""
    return rows.orderBy(desc_nulls_last(measure), *map(asc_nulls_last, tiebreak)).limit(
        k
    )
