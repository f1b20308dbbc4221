"""Mix sources to target weights with Pareto order sampling, using only DataFrame operations.

A source upsampled to 2.4 times its size contributes two guaranteed copies of every document. The
remaining 0.4 is a fixed-size sample with unequal inclusion probabilities: documents are ranked by
random odds divided by their inclusion odds, and the lowest ranks are selected (Rosén, 1997).

A fixed document count would still give a variable word count, so sampling is stratified by source
and approximate document size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    sort_array,
    struct,
    try_divide,
    when,
)

from lakeward.llm.frames import deterministic_uniform, unique_column_name
from lakeward.operators.ranking import with_row_number
from lakeward.operators.relational import aggregate
from lakeward.workspace import materialize_as_parquet

STRATA_PER_DOUBLING = 2
# The default preference favours longer documents over fragments, and is 0.5 at this size.
NEUTRAL_SIZE = 256


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight``, cycling ``pattern`` over sorted sources (nulls last)."""
    sources = docs.select("source", lit(0).alias("corpus")).distinct()
    numbered = with_row_number(sources, "corpus", [asc_nulls_last("source")], "number")
    pattern_index = ((col("number") - 1) % len(pattern)).cast("int")
    return numbered.select(
        "source", get(lit(list(pattern)), pattern_index).alias("weight")
    )


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: str = "size",
    share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` size and each document's number of ``copies``.

    ``docs`` needs ``doc_id``, ``source`` and the integer column named by ``size``. The total budget
    is ``share`` of the corpus size, split by each source's ``weight`` in ``weights``. Targets are
    capped at ``max_copies`` times the source size, and the excess is redistributed by weight. A
    higher ``preference`` (0 to 1) makes a document more likely to be sampled for an extra copy.

    A null source is treated as its own source, and sources without a weight contribute nothing.
    Documents with a null or non-positive size get no copies, and a null preference counts as 0.
    Random draws depend only on the seed, id, source and size, so reruns are deterministic and rows
    that match on these get the same draw. Other columns are preserved unless they share a name with
    an output column. Empty input returns an empty result.

    Only a narrow projection is sorted, range-partitioned so that large sources are split. This
    yields one cut-off per stratum, which is joined back to the documents without sorting them.
    """
    doc_size = greatest(col(size).cast("long"), lit(0))
    preference = (
        doc_size / (doc_size + NEUTRAL_SIZE) if preference is None else preference
    )
    unit = _sampling_unit(doc_size, preference, seed)
    units = materialize_as_parquet(docs.select(unit.alias("unit")))
    quotas = materialize_as_parquet(_compute_quotas(units, weights, share, max_copies))
    strata = materialize_as_parquet(
        _compute_stratum_cutoffs(
            units.join(quotas, col("unit.stratum.source").eqNullSafe(col("source")))
        )
    )

    plan_col = unique_column_name(docs, "plan")
    plan = col(plan_col)
    quota = col(plan_col)["quota"]
    joined = docs.join(
        strata.select(struct("*").alias(plan_col)),
        unit["stratum"] == plan["stratum"],
        "left",
    )
    is_sampled = coalesce(_pareto_rank(unit, quota) <= plan["cut_off"], lit(False))
    copies = when(doc_size > 0, quota["certain"] + is_sampled.cast("int")).otherwise(0)
    outputs = {
        "source_size": quota["source_size"],
        "target": quota["target"],
        "copies": copies,
    }
    return joined.withColumns(outputs).drop(plan_col)


def mix(docs: DataFrame, weights: DataFrame, size: Column, **options) -> DataFrame:
    """Emit each row unchanged, once per copy assigned by ``allocate_copies`` with ``options``."""
    doc_col = unique_column_name(docs, "document")
    size_col = unique_column_name(docs, "size")
    with_size = docs.select("*", struct("*").alias(doc_col), size.alias(size_col))
    allocated = allocate_copies(with_size, weights, size=size_col, **options)
    repeated = allocated.select(doc_col, explode(array_repeat(lit(0), col("copies"))))
    return repeated.select(f"{doc_col}.*")


def _sampling_unit(size: Column, preference: Column, seed: int) -> Column:
    """Build a struct of a document's stratum, size, clamped preference and random draw."""
    size_band = floor(STRATA_PER_DOUBLING * log2(size + 1))
    return struct(
        struct("source", size_band.alias("band")).alias("stratum"),
        size.alias("size"),
        least(greatest(preference.cast("double"), lit(0.0)), lit(1.0)).alias(
            "preference"
        ),
        deterministic_uniform(lit(seed), "doc_id", "source", size).alias("draw"),
    )


def _exact_sum(value: Column) -> Column:
    """Sum as decimals, because a floating-point sum would depend on row order."""
    return F.sum(value.cast("decimal(28, 12)")).cast("double")


def _compute_quotas(
    units: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``quota``: its target as guaranteed copies plus a fractional copy."""
    source_sizes = aggregate(
        units,
        ["unit.stratum.source"],
        source_size=F.sum("unit.size"),
        preferred=_exact_sum(col("unit.size") * col("unit.preference")),
    )
    max_weights = aggregate(
        weights, [col("source").alias("weighted")], weight=F.max("weight")
    )
    sources = materialize_as_parquet(
        source_sizes.join(max_weights, expr("source <=> weighted"), "left").withColumn(
            "weight", greatest(col("weight").cast("double"), lit(0.0))
        )
    )
    cap = col("source_size") * max_copies
    target = least(
        cap.cast("double"), col("weight") * _water_filling_level(sources, cap, share)
    )
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    quota = struct(
        "source_size",
        target.alias("target"),
        floor(rate).cast("int").alias("certain"),
        (rate - floor(rate)).alias("fraction"),
        try_divide("preferred", "source_size").alias("mean_preference"),
    )
    return sources.select("source", quota.alias("quota"))


def _water_filling_level(sources: DataFrame, cap: Column, share: float) -> float:
    """Return the size per unit of weight, raised until uncapped sources absorb all the excess."""
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            _exact_sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (share * total_size - capped_size) / uncapped_weight <= level
        ):
            return level
        level = (share * total_size - capped_size) / uncapped_weight


def _inclusion_probability(unit: Column, quota: Column) -> Column:
    """Return the probability that a document gets an extra copy.

    It is always below 1, and its size-weighted mean equals the source's ``fraction``.
    """
    fraction = quota["fraction"]
    return fraction + fraction * (1 - fraction) * (
        unit["preference"] - quota["mean_preference"]
    )


def _pareto_rank(unit: Column, quota: Column) -> Column:
    """Return random odds divided by inclusion odds, or null if the inclusion probability is 0."""
    probability = _inclusion_probability(unit, quota)
    draw = unit["draw"]
    return try_divide(draw * (1 - probability), (1 - draw) * probability)


def _compute_stratum_cutoffs(units: DataFrame) -> DataFrame:
    """Return each ``stratum`` with its ``quota`` and ``cut_off``, the largest sampled rank."""
    unit, quota = col("unit"), col("quota")
    ranks = units.select("unit.stratum", _pareto_rank(unit, quota).alias("rank"))
    ordered = with_row_number(
        ranks.filter("rank IS NOT NULL"), "stratum", ["rank"], "sample_size"
    )
    cutoffs = ordered.withColumnRenamed("rank", "cut_off")
    return _compute_sample_sizes(units).join(
        cutoffs, ["stratum", "sample_size"], "left"
    )


def _compute_sample_sizes(units: DataFrame) -> DataFrame:
    """Compute each stratum's ``sample_size`` from its inclusion probabilities, before sampling.

    Each source has only a few strata. Their sample sizes are rounded from the longest documents to
    the shortest, carrying the accumulated rounding error (in words) into the next stratum.
    """
    probability = _inclusion_probability(col("unit"), col("quota"))
    expected = aggregate(
        units,
        ["unit.stratum", "quota"],
        members=F.count("*"),
        documents=_exact_sum(probability),
        words=_exact_sum(probability * col("unit.size")),
    )
    band_stats = struct("stratum.band", "members", "documents", "words")
    by_source = aggregate(
        expected,
        ["stratum.source", "quota"],
        bands=sort_array(collect_list(band_stats), False),
    )

    def round_with_carry(acc: Column, band: Column) -> Column:
        target_words = acc["owed"] + band["words"]
        mean_size = coalesce(try_divide(band["words"], band["documents"]), lit(0.0))
        rounded = F.round(try_divide(target_words, mean_size)).cast("long")
        count = least(greatest(rounded, lit(0)), band["members"])
        return struct(
            (target_words - count * mean_size).alias("owed"),
            array_append(acc["counts"], count).alias("counts"),
        )

    initial = struct(
        lit(0.0).alias("owed"), array().cast("array<long>").alias("counts")
    )
    counts = F.aggregate("bands", initial, round_with_carry)["counts"].alias(
        "sample_size"
    )
    strata = by_source.select("source", "quota", inline(arrays_zip("bands", counts)))
    return strata.select(
        struct("source", "bands.band").alias("stratum"), "quota", "sample_size"
    )
