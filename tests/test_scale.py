"""Scalability tests for query plans: skew handling, shuffles, and column and partition pruning."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, input_file_name, lit, spark_partition_id, when

from lakeward import workspace
from lakeward.cli import get_builtin_jobs
from lakeward.functions.dates import timestamp_literal
from lakeward.governance import lineage
from lakeward.governance.checks import with_broken_rules
from lakeward.operators import graph, history, ranking, relational, skew, slices
from lakeward.plans import refresh
from lakeward.retail import marts
from lakeward.sources.versions import Load
from tests.support import (
    LARGE_CLUSTER_CONFIG,
    assert_rows_equal,
    at,
    get_physical_plan,
    collect_rows,
    settings,
)

ROWS = 120_000

# Jobs that run as a single query plan, mapped to the only transaction columns they may read.
TRANSACTION_COLUMNS_READ = {
    "sales_by_category": "transaction_id transaction_date product_id amount",
    "customer_summary": "transaction_id customer_id transaction_date amount",
    "rfm_distribution": "transaction_id customer_id transaction_date amount",
    "rfm_migration": "transaction_id customer_id transaction_date amount",
    "lifetime_value": "transaction_id customer_id amount",
    "top_products": "transaction_id product_id amount",
    "category_growth": "transaction_date product_id amount",
    "category_cross_sell": "customer_id product_id",
    "cohort_retention": "customer_id transaction_date amount",
    "sql_sales_by_payment": "amount payment_method",
    "sql_region_segment_revenue": "customer_id amount",
    "row_retention": "received_at",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame spanning about a year, with a third of its rows on hot key 0."""
    id_col = col("id")
    time_col = timestamp_literal(at("2023-01-01")) + lit(timedelta(minutes=4)) * id_col
    with settings(spark, LARGE_CLUSTER_CONFIG):
        yield spark.range(ROWS, numPartitions=24).select(
            id_col,
            when(id_col % 3 == 0, 0).otherwise(id_col % 5000).alias("key"),
            time_col.alias("time"),
        )


def assert_balanced(df):
    partition_sizes = (
        df.select(spark_partition_id().alias("task"), "*")
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.sum() == ROWS
    assert partition_sizes.max() < ROWS / 10


def test_join_balances_skewed_fact_key(spark, skewed):
    dimension_df = spark.range(5000).select(
        col("id").alias("key"), col("id").alias("label")
    )
    assert_balanced(relational.join_dimension(skewed, dimension_df, "key", ["label"]))


def test_join_balances_skewed_dimension_key(spark, skewed):
    totals_df = spark.range(5000).toDF("key")
    assert_balanced(
        skew.join_skewed_dimension(totals_df, skewed, "key", ["id", "time"])
    )


@pytest.mark.parametrize(("limit", "joins"), [(1, 2), (3, 1)])
def test_second_join_is_added_only_for_skewed_dimension(
    spark, monkeypatch, limit, joins
):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", limit)
    fact_df = workspace.create_small_dataframe(
        spark, zip(["a", "a", "b", "unknown", None]), "key string"
    )
    rows = [("a", 1), ("a", 1), ("a", None), ("b", 2), ("unsold", 3), (None, 4)]
    join_args = (
        fact_df,
        workspace.create_small_dataframe(spark, rows, "key string, label int"),
        "key",
        ["label"],
    )
    with settings(spark, LARGE_CLUSTER_CONFIG):
        joined_df = skew.join_skewed_dimension(*join_args)
        assert get_physical_plan(joined_df).count("Join") == joins
        assert_rows_equal(
            joined_df, collect_rows(relational.join_dimension(*join_args))
        )


def test_uniqueness_check_balances_skewed_key(skewed):
    assert_balanced(with_broken_rules(skewed, {"unique": ["key"]}))


def test_history_operators_balance_hot_key_from_single_partition(skewed):
    by_key_df = skewed.repartition("key")
    assert_balanced(
        history.with_preceding(by_key_df, ["key"], ["time"], "id", 1, timedelta(days=1))
    )
    versions_df = by_key_df.where("id % 10 = 0").toDF("version", "key", "since")
    assert_balanced(
        history.as_of_join(by_key_df, versions_df, ["key"], "time", ["since"])
    )


def test_expand_frontier_balances_edges_of_high_degree_node(spark, skewed):
    frontier_df = spark.range(ROWS).select((col("id") % 5000).alias("node")).distinct()
    assert_balanced(
        graph.expand_frontier(frontier_df, skewed.selectExpr("key AS src", "id AS dst"))
    )


def test_find_root_sources_balances_high_fan_out_source(spark, monkeypatch):
    checkpoints = []

    def record_checkpoint(df, **metrics):
        checkpoints.append(workspace.checkpoint_and_measure(df, **metrics))
        return checkpoints[-1]

    monkeypatch.setattr(graph, "checkpoint_and_measure", record_checkpoint)
    edges_df = spark.range(1, ROWS).selectExpr(
        "'raw-ingestion-zone' AS source_bucket",
        "'hub' AS source_object",
        "'access-zone' AS target_bucket",
        "md5(string(id)) AS target_object",
    )
    with settings(
        spark, {**LARGE_CLUSTER_CONFIG, "spark.sql.autoBroadcastJoinThreshold": "10m"}
    ):
        assert (
            lineage.find_root_sources(edges_df).where("distance = 1").count()
            == ROWS - 1
        )
        assert_balanced(checkpoints[-1][0])


def test_category_lines_balances_skewed_product(spark, skewed):
    sales_df = skewed.toDF("transaction_id", "product_id", "transaction_date")
    products_df = spark.range(5000).selectExpr("id AS product_id", "id % 7 AS category")
    assert_balanced(marts.category_lines(sales_df, products_df))


def test_large_month_partition_has_bounded_rows_per_file(spark, lake, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", ROWS // 20)
    delivery_df = spark.range(ROWS, numPartitions=1).selectExpr(
        "id div 2 AS transaction_id",
        "if(id < 100, timestamp_ntz'2023-12-05', timestamp_ntz'2024-01-05') AS transaction_date",
        "'P1' AS product_id",
        "2.00 AS amount",
        "timestamp_ntz'2024-01-06' AS received_at",
    )
    products_df = workspace.create_small_dataframe(
        spark, [("P1", "Toys")], "product_id string, category string"
    )
    refresh.refresh_sales_by_category(lake, delivery_df, Load("history"), products_df)

    files_df = (
        lake.read(refresh.CATEGORY_LINES_BY_MONTH).groupBy(input_file_name()).count()
    )
    rows_per_file = [row_count for _, row_count in files_df.collect()]
    assert max(rows_per_file) < ROWS / 15 and len(rows_per_file) == 21
    mart_df = lake.read(refresh.SALES_BY_CATEGORY_BY_MONTH)
    counts_df = mart_df.select(
        "month_year", "transaction_count", "unique_transaction_count"
    )
    assert_rows_equal(
        counts_df, [("2023-12", 100, 50), ("2024-01", ROWS - 100, ROWS // 2 - 50)]
    )


def test_transaction_ids_are_shuffled_once_before_aggregation(spark, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", ROWS // 20)
    lines_df = spark.range(ROWS, numPartitions=1).selectExpr(
        "'Toys' AS product_category",
        "'2024-01' AS month_year",
        "nullif(id % 50000 - 9000, 7) AS transaction_id",
        "2.00 AS amount",
        "1 AS copies",
    )
    mart_df = marts.sales_by_category(workspace.materialize_as_parquet(lines_df), ROWS)
    _, _, first_shuffle_plan = get_physical_plan(mart_df).split("Exchange")
    assert ", 20)" in first_shuffle_plan and "Aggregate" not in first_shuffle_plan
    assert_rows_equal(mart_df, [("Toys", "2024-01", 2 * ROWS, 2.0, ROWS, 49_999)])


def test_with_row_number_balances_large_group(skewed):
    assert_balanced(ranking.with_row_number(skewed, "key", ["id"], "number"))


@pytest.mark.parametrize(("name", "columns"), TRANSACTION_COLUMNS_READ.items())
def test_transactions_are_scanned_once_with_column_pruning(
    spark, data_dir, name, columns
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            get_builtin_jobs()[name](spark, str(data_dir / "sf0.001"))
        )
    (scan,) = [line for line in plan.splitlines() if "raw_transactions" in line]
    assert re.findall(r"(\w+):", scan.partition("ReadSchema:")[2]) == columns.split()
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(("splits", "is_shuffled"), [(1, True), (64, False)])
def test_scan_is_repartitioned_only_with_too_few_splits(spark, splits, is_shuffled):
    result_df = workspace.repartition_small_scan(
        spark.range(1000, numPartitions=splits)
    )
    assert ("Exchange" in get_physical_plan(result_df)) == is_shuffled


def test_cluster_requires_shared_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.lakeward.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.new_work_folder(spark, "table")


def test_delivery_problems_prunes_by_feed_without_rescanning_landing_files(
    spark, data_dir
):
    problems_df = get_builtin_jobs()["delivery_problems"](
        spark, str(data_dir / "sf0.001")
    )
    assert not any("landing_files" in file for file in problems_df.inputFiles())
    assert (
        len(
            re.findall(
                r"PartitionFilters: \[isnotnull\(feed", get_physical_plan(problems_df)
            )
        )
        == 4
    )
