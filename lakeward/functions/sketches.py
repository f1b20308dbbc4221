"""Approximate distinct counts using fixed-size, mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2^14 registers take 16 kB and give a standard error of 0.8%.
SKETCH_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch.

    Values are hashed first because the sketch supports only a few types and ignores empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
