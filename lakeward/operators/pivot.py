"""Pivot a long-format table into a wide matrix, or into one row per cell of that matrix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    lit,
    map_from_entries,
    raise_error,
    row_number,
    struct,
    try_element_at,
    when,
)

from lakeward.operators.relational import (
    all_not_null,
    sort_nulls_last,
    aggregate_non_null_keys,
)


def pivot_fill(
    df: DataFrame, index_col: str, pivot_col: str, value_col: str, fill_value: int = 0
) -> DataFrame:
    """Pivot to one row per ``index_col`` value and one column per ``pivot_col`` value.

    Rows and columns are sorted, and missing cells get ``fill_value``. Multiple rows for one cell
    fail the job rather than being silently summed. ``df`` is read twice, so checkpoint it if it is
    expensive to compute.
    """
    pivot_values = _collect_pivot_values(
        df.filter(all_not_null(index_col, pivot_col)), pivot_col
    )
    cell_aggs = {
        f"_{position}": _single_value_or_fail(
            col(pivot_col) == pivot_value, value_col, fill_value
        )
        for position, pivot_value in enumerate(pivot_values)
    }
    pivoted_df = (
        aggregate_non_null_keys(df, [index_col], **cell_aggs)
        if cell_aggs
        else df.select(index_col).limit(0)
    )
    # Pivot values come from the data and may be any text, so use them as column names only at the end.
    return sort_nulls_last(pivoted_df, index_col).toDF(
        index_col, *map(str, pivot_values)
    )


def pivot_cells(
    df: DataFrame, index_col: str, pivot_col: str, value_col: str, fill_value: int = 0
) -> DataFrame:
    """Return the cells of ``pivot_fill`` in long format, with a 1-based ``column_position``.

    Pivot values do not become columns, so there may be any number of them. The distinct values of
    ``index_col``, such as months, must fit in an array. ``df`` is read twice, so checkpoint it if
    it is expensive to compute.
    """
    valid_df = df.filter(all_not_null(index_col, pivot_col))
    index_values = valid_df.agg(collect_set(index_col)).scalar()
    cell_map = map_from_entries(collect_list(struct(index_col, value_col)))
    columns_df = aggregate_non_null_keys(
        valid_df, [pivot_col], _cells=cell_map
    ).withColumns(
        {
            "column_position": row_number().over(Window.orderBy(pivot_col)),
            "_all": index_values,
        }
    )
    cell_value = coalesce(try_element_at("_cells", index_col), lit(fill_value)).alias(
        value_col
    )
    cells_df = columns_df.withColumn(index_col, explode("_all"))
    return cells_df.select(index_col, pivot_col, "column_position", cell_value)


def _collect_pivot_values(df: DataFrame, pivot_col: str) -> list:
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_rows = df.select(pivot_col).distinct().take(max_values + 1)
    if len(distinct_rows) > max_values:
        raise ValueError(
            f"{pivot_col} has more values than spark.sql.pivotMaxValues ({max_values})"
        )
    return sorted(row[0] for row in distinct_rows)


def _single_value_or_fail(in_cell: Column, value_col: str, fill_value: int) -> Column:
    duplicate_error = raise_error(lit("Several rows belong to one cell of the matrix"))
    cell_value = coalesce(F.max(when(in_cell, col(value_col))), lit(fill_value))
    return when(count_if(in_cell) > 1, duplicate_error).otherwise(cell_value)
