"""Avoid repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse ``expr`` instead of re-evaluating it.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    re-parse the same text for each predicate. Generator output is not inlined.
    """
    return explode(array(expr))
