"""Monetary totals and ratios.

Amounts are summed as decimals, so totals don't depend on row order and rounding errors can't push
them across a threshold. Only the final total is cast to double, for division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, shiftright, sort_array, try_divide
from pyspark.sql.types import DecimalType, DoubleType

MONEY_TOTAL_TYPE = DecimalType(38, 2)


def to_money_total(amount: Column) -> Column:
    """Cast ``amount`` to ``MONEY_TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return to_money_total(F.sum(amount))


def sum_counts(count: Column | str) -> Column:
    """Sum the non-null counts in a group, returning 0 if there are none."""
    return coalesce(F.sum(count), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(numerator.cast(DoubleType()), denominator.cast(DoubleType()))


def money_mean(total: Column, count: Column) -> Column:
    """Divide ``total`` by ``count``, using whole cents so that equal means compare as equal."""
    return safe_divide(total * 100, count * 100)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return safe_divide(part, total) * 100


def array_median(values: Column) -> Column:
    """Return the median of a null-free array, averaging the middle two values for even lengths."""
    sorted_values = sort_array(values)
    size = F.size(values)
    lower = get(sorted_values, shiftright(size - 1, 1))
    upper = get(sorted_values, shiftright(size, 1))
    return lower / 2 + upper / 2
