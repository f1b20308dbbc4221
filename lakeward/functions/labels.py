"""Map values to labels using thresholds or dictionary lookups."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat_ws,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)


@dataclass(frozen=True)
class Bands:
    """Ordered thresholds: the first one where ``compare(value, threshold)`` is true sets the label.

    Nulls match no threshold and are labelled ``otherwise``, unless ``null_label`` is set.
    """

    compare: Callable[[Column, float], Column]
    limits: Mapping[float, str]
    otherwise: str
    null_label: str | None = None


def band(value: Column, bands: Bands) -> Column:
    """Return the label of the band that ``value`` falls in."""
    label_expr = when(value.isNull(), bands.null_label or bands.otherwise)
    for threshold, label in bands.limits.items():
        label_expr = label_expr.when(bands.compare(value, threshold), label)
    return label_expr.otherwise(bands.otherwise)


def map_values(
    value: Column, mapping: Mapping[str, str | int], keep_unknown: bool = False
) -> Column:
    """Map values by exact match. Unmapped values become null unless ``keep_unknown`` is set."""
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    mapped_value = try_element_at(lookup_map, value)
    return coalesce(mapped_value, value) if keep_unknown else mapped_value


def segment_code(*labels: Column | str) -> Column:
    """Several labels joined into one, as in ``3-Recent_2-Regular_2-Medium``."""
    return concat_ws("_", *labels)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    # Unlike array_compact, array_remove supports codegen, so whole-stage codegen still applies.
    candidates = [
        when(condition, label).otherwise("") for label, condition in conditions.items()
    ]
    return array_remove(array(*candidates), "")
