"""Test approximate aggregates against exact results, and backtest models on actual outcomes."""

from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from lakeward.queries import analyses, marts_sql, reports, reports_sql
from lakeward.queries.quality import approx_column_profile
from lakeward.retail import marts, models
from lakeward.sources.tables import read_table
from lakeward.workspace import create_small_dataframe
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_rows_equal,
    at,
    connect_duckdb,
    collect_rows,
    make_sale,
    table,
    write_tables,
)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "awkward", "empty"])
def source_dir(request, spark, data_dir, tmp_path_factory):
    if request.param.startswith("sf"):
        return data_dir / request.param
    tables = EDGE_CASE_TABLES if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture
def exact(source_dir):
    with connect_duckdb(source_dir) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


def is_close(estimate, expected):
    return abs(estimate - expected) <= max(2, 0.05 * expected)


def area_under_roc(scores, labels):
    ranks, positives = scores.rank(), labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_approx_category_reach_is_within_tolerance(spark, source_dir, exact):
    expected = exact(
        f"""
        SELECT product_category, coalesce(month_year, 'all'), count(*), count(DISTINCT customer_id)
        FROM ({marts_sql.CATEGORY_LINES}) GROUP BY product_category, ROLLUP (month_year)"""
    )
    actual = collect_rows(analyses.approx_category_reach(spark, str(source_dir)))
    for approx_row, exact_row in zip(sorted(actual), sorted(expected), strict=True):
        assert approx_row[:3] == exact_row[:3] and is_close(approx_row[3], exact_row[3])


def test_approx_column_profile_is_within_tolerance(spark, source_dir, exact):
    profile = collect_rows(approx_column_profile(spark, str(source_dir)))
    assert len({row[:2] for row in profile}) == 18
    for table_name, column, row_count, null_count, approx_distinct in profile:
        (expected,) = exact(
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table_name}"
        )
        assert (row_count, row_count - null_count) == expected[:2]
        assert (
            is_close(approx_distinct, expected[2])
            and 0 <= approx_distinct <= expected[1]
        )


def test_approx_rfm_quantiles_are_within_tolerance(spark, source_dir, exact):
    buyers = exact(f"""
        SELECT days_since_last_purchase, transaction_count, total_spend
        FROM ({marts_sql.BUYER_TOTALS})""")
    actual = sorted(collect_rows(analyses.approx_rfm_quantiles(spark, str(source_dir))))
    assert len(actual) == 18
    for measure, percentile, buyer_count, value in actual:
        col_index = ("recency", "frequency", "monetary").index(measure)
        values = sorted(
            float(buyer[col_index]) for buyer in buyers if buyer[col_index] is not None
        )
        target_rank, tolerance = len(values) * percentile / 100, len(values) / 100 + 1
        candidates = [
            v
            for rank, v in enumerate(values, start=1)
            if abs(rank - target_rank) <= tolerance
        ]
        assert buyer_count == len(values)
        assert value in (candidates or [None])


def test_clusters_have_low_within_cluster_variance(spark, source_dir, exact):
    clustered = analyses.customer_clusters(spark, str(source_dir)).collect()
    expected = exact(f"""
        SELECT customer_id, days_since_last_purchase, transaction_count, total_spend
        FROM ({marts_sql.BUYER_TOTALS}) WHERE last_purchase_date IS NOT NULL""")
    assert_rows_equal([row[:4] for row in clustered], expected)
    labels = np.array([row.cluster_id for row in clustered])
    assert set(labels) <= set(range(5))
    if len(clustered) < 1000:
        return
    features = np.array(
        [(r[1], np.log1p(r[2]), np.log1p(max(float(r[3]), 0))) for r in clustered]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert len(set(labels)) == 5
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest_cluster = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * (features**2).sum()


@pytest.mark.parametrize("buyers", [1, 3])
def test_buyers_with_identical_features_share_a_cluster(spark, buyers):
    sales_df = table(
        spark, "raw_transactions", [make_sale(n, f"C{n}") for n in range(buyers)]
    )
    clusters = collect_rows(
        models.customer_clusters(marts.buyer_totals(sales_df)), "cluster_id"
    )
    assert clusters == [(0,)] * buyers


def test_repeat_purchase_model_outperforms_baselines(spark, source_dir, exact):
    predictions_df = analyses.repeat_purchase_model(spark, str(source_dir))
    before_cutoff = "transaction_date < TIMESTAMP '2023-11-01'"
    recency_sql = marts_sql.floored_days_between(
        f"max(transaction_date) FILTER ({before_cutoff})", "2023-11-01"
    )
    expected = exact(
        f"""
        SELECT customer_id, {recency_sql},
               bool_or(NOT {before_cutoff} AND transaction_date < TIMESTAMP '2024-01-30')
        FROM raw_transactions WHERE customer_id IS NOT NULL GROUP BY 1 HAVING bool_or({before_cutoff})"""
    )
    assert_rows_equal(predictions_df.drop("probability"), expected)
    predictions_pdf = predictions_df.toPandas()
    assert predictions_pdf.probability.between(0, 1).all()
    if len(predictions_pdf) >= 1000:
        labels = predictions_pdf.bought_again
        recency_auc = area_under_roc(-predictions_pdf.recency_days, labels)
        assert area_under_roc(predictions_pdf.probability, labels) > recency_auc
        assert ((predictions_pdf.probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_sales_after_cutoff_do_not_leak_into_predictions(spark, data_dir):
    sales_df = read_table(spark, str(data_dir / "sf0.001"), "raw_transactions")
    cutoff = at("2023-11-01")
    before_cutoff_df = sales_df.where(col("transaction_date") < str(cutoff))
    full_predictions, before_cutoff_predictions = (
        collect_rows(
            models.repeat_purchase_model(df, cutoff), "customer_id", "probability"
        )
        for df in (sales_df, before_cutoff_df)
    )
    assert_rows_equal(full_predictions, before_cutoff_predictions)


def test_forecast_outperforms_previous_month_baseline(spark, source_dir, exact):
    forecasts = collect_rows(analyses.category_sales_forecast(spark, str(source_dir)))
    expected = exact(f"""
        SELECT product_category, count(*) FILTER (month_year < '2024') AS months,
               coalesce(sum(total_sales) FILTER (month_year = '2023-12'), 0),
               coalesce(sum(total_sales) FILTER (month_year = '2024-01'), 0)
        FROM ({marts_sql.SALES_BY_CATEGORY}) GROUP BY 1 HAVING months > 0""")
    assert_rows_equal([row[:4] for row in forecasts], expected)
    previous, actual, forecast = (
        np.array([row[2:] for row in forecasts], float).reshape(-1, 3).T
    )
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if exact("SELECT count(*) FROM raw_transactions")[0][0] >= 20_000:
        assert abs(forecast - actual).sum() < abs(previous - actual).sum()


def test_forecast_captures_seasonality_and_ignores_outliers_and_future_data(spark):
    history = {
        "steady": {
            "2023-10": 310,
            "2023-11": 300,
            "2023-12": 9000,
            "2024-01": 7,
            "2024-02": 8,
        },
        "seasonal": {
            "2022-10": 31,
            "2022-11": 30,
            "2023-01": 62,
            "2023-11": 300,
            "2023-12": 310,
        },
        "new": {"2023-12": 62},
        "refunded": {"2023-12": -5},
        "dropped": {"2023-03": 500},
        "future": {"2024-01": 5},
    }
    rows = [
        (c, month, Decimal(total))
        for c in history
        for month, total in history[c].items()
    ]
    schema = "product_category string, month_year string, total_sales decimal(38,2)"
    forecast_df = models.category_sales_forecast(
        create_small_dataframe(spark, rows, schema), at("2024-01-01")
    )
    expected = {
        "steady": 310.0,
        "seasonal": 620.0,
        "new": 62.0,
        "refunded": 0.0,
        "dropped": 0.0,
    }
    assert_rows_equal(
        forecast_df.select("product_category", "forecast_sales"), expected.items()
    )


def test_transaction_preview_is_subset_of_joined_rows(spark, source_dir, exact):
    joined_rows = exact(f"""
        SELECT transaction_id, customer_id, amount, product_name, category
        FROM raw_transactions JOIN ({marts_sql.CLEAN_PRODUCTS}) USING (product_id)""")
    preview = collect_rows(reports.sql_transaction_details(spark, str(source_dir)))
    assert len(preview) == min(20, len(joined_rows))
    assert Counter(preview) <= Counter(joined_rows)


def test_unpivoted_category_matrix_matches_category_trends(spark, source_dir, exact):
    matrix_df = reports.category_matrix(spark, str(source_dir))
    cells = [
        (row[0], matrix_df.columns[position], position, row[position])
        for row in matrix_df.collect()
        for position in range(1, len(row))
    ]
    assert_rows_equal(cells, exact(reports_sql.CATEGORY_TRENDS))
