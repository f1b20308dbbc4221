"""End-to-end tests of the lake stages on small synthetic shop data with hand-computable results."""

import hmac
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lakeward import Dataset, Lake, Zone
from lakeward.cli import main
from lakeward.governance import access, gaps, lineage
from lakeward.governance.quality import find_failing_datasets
from lakeward.plans import (
    crawl,
    datasets,
    deliveries,
    govern,
    reporting,
    security,
    sql,
    zones,
)
from lakeward.plans.datasets import make_source_reader
from lakeward.plans.validation import QualityError
from lakeward.queries.quality import revenue_reconciliation
from lakeward.queries.reports import adhoc_lake_sql
from tests.support import (
    assert_rows_equal,
    at,
    make_customer,
    product,
    collect_rows,
    make_sale,
    table,
    write_tables,
)

PAYMENTS = ["credit_card", "debit_card", "cash", "digital_wallet"]
COUNTRIES = ["USA", "Canada", "UK", "Germany", "France"]
CATEGORIES = ["Electronics", "Clothing", "Home", "Books", "Food"]


def nth_day(start_date, offset_days):
    return str(at(start_date) + timedelta(days=offset_days))


# Transaction n + 1 occurs on day n, with customer index n % 100 and product index n % 50.
SOURCE_TABLES = {
    "raw_transactions": [
        make_sale(
            n + 1,
            f"C{n % 100 + 1:03d}",
            nth_day("2024-01-01", n),
            f"P{n % 50 + 1:02d}",
            10 + Decimal("0.09") * (n + 1),
            PAYMENTS[n % 4],
        )
        for n in range(1000)
    ],
    "raw_customers": [
        make_customer(
            f"C{n + 1:03d}",
            nth_day("2023-01-01", n),
            COUNTRIES[n % 5],
            f"{n}@mail.example",
        )
        for n in range(100)
    ],
    "raw_products": [
        product(
            f"P{n + 1:02d}", CATEGORIES[n % 5], 5 + Decimal("1.9") * (n + 1), n % 4 != 3
        )
        for n in range(50)
    ],
}


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    return str(write_tables(tmp_path_factory.mktemp("shop"), SOURCE_TABLES))


@pytest.fixture(scope="module")
def shop(spark, shop_dir, tmp_path_factory):
    """Return a lake populated by running the pipeline on the shop data."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    zones.run_lake(lake, make_source_reader(spark, shop_dir), "first")
    return lake


def count_by(df, column):
    return dict(collect_rows(df.groupBy(column).count()))


def write_file(lake, dataset, text):
    file = Path(lake.storage.root_path, dataset.path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(text)


def write_extracts(lake, signup="2023-01-01"):
    """Write raw extracts as an external tool would: single files with no delivery timestamp."""
    write_file(
        lake,
        datasets.RAW_TRANSACTIONS,
        "transaction_id,customer_id,transaction_date,product_id,amount,payment_method\n"
        "1,C1,2024-01-01,P1,10.9,cash\n",
    )
    write_file(
        lake,
        datasets.RAW_CUSTOMERS,
        f"customer_id,first_name,last_name,email,signup_date,country\nC1,A,B,,{signup},UK\n",
    )
    write_file(
        lake,
        datasets.RAW_PRODUCTS,
        "product_id,product_name,category,price,in_stock\nP1,Kite,toys,6.9,True\n",
    )


def test_process_zone(shop):
    sales_df, customers_df, products_df = map(shop.read, datasets.CLEANED_DATASETS)
    assert count_by(sales_df, "amount_category") == {
        "Low": 111,
        "Medium": 333,
        "High": 556,
    }
    assert count_by(customers_df, "customer_segment") == {"Loyal": 1, "Regular": 99}
    assert count_by(customers_df, "region") == {"North America": 40, "Europe": 60}
    assert count_by(products_df, "price_tier") == {
        "Budget": 7,
        "Standard": 16,
        "Premium": 27,
    }
    assert count_by(products_df, "availability") == {"In Stock": 38, "Out of Stock": 12}


def test_category_mart_and_csv_export(shop):
    mart_rows = collect_rows(shop.read(datasets.SALES_BY_CATEGORY))
    assert len(mart_rows) == 165
    assert (
        "Electronics",
        "2024-01",
        Decimal("80.08"),
        pytest.approx(11.44),
        7,
        7,
    ) in mart_rows
    sorted_rows = sorted(mart_rows, key=lambda row: (row[1], row[0]))
    assert collect_rows(shop.read(datasets.SALES_BY_CATEGORY_CSV)) == sorted_rows


def test_customer_mart(shop):
    columns = (
        "customer_id",
        "transaction_count",
        "total_spend",
        "days_since_last_purchase",
    )
    mart_df = shop.read(datasets.CUSTOMER_SUMMARY)
    expected = [
        (f"C{n:03d}", 10, 505 + Decimal("0.9") * n, -869 - n) for n in range(1, 101)
    ]
    assert_rows_equal(mart_df.select(*columns), expected)
    assert count_by(mart_df, "rfm_segment") == {"3-Recent_2-Regular_2-Medium": 100}


def test_product_mart(shop):
    columns = ("product_id", "sales_count", "total_revenue", "sales_rank_in_category")
    expected = [(f"P{n:02d}", 20, 1055 + Decimal("1.8") * n, 5.5) for n in range(1, 51)]
    assert_rows_equal(
        shop.read(datasets.PRODUCT_PERFORMANCE).select(*columns), expected
    )


def test_govern_stage_reads_lake_documents(spark, lake, shop_dir):
    zones.run_lake(lake, make_source_reader(spark, shop_dir), "only")
    assert_rows_equal(
        govern.run_govern_stage(lake),
        [
            ("metadata", 11, 0, 11, 0),
            ("lineage", 11, 0, 11, 4),
            ("quality", 3, 0, 14, 0),
        ],
    )
    assert collect_rows(lake.read(govern.LINEAGE_TRACE), "source_object", "depth") == [
        ("crm/customers.csv", 2),
        ("sales/transactions.csv", 2),
        ("crm/customers.parquet", 1),
        ("sales/transactions.parquet", 1),
    ]
    assert count_by(lake.read(govern.PASS_RATES), "pass_rate") == {100: 6}

    gaps_df = access.find_policy_gaps(
        security.load_policy(lake), table(spark, "access_requests", [])
    )
    undefined_roles = ("compliance_officer", "system", "system_integrator")
    assert lake.exists(security.ZONE_POLICIES)
    assert_rows_equal(
        gaps_df, [("undefined_role", role, None) for role in undefined_roles]
    )


def test_govern_stage_writes_empty_reports_when_store_is_missing(lake):
    sections = ("metadata", "lineage", "quality")
    assert_rows_equal(
        govern.run_govern_stage(lake), [(section, 0, 0, 0, 0) for section in sections]
    )
    assert all(lake.read(report).isEmpty() for report in govern.STAGE_REPORTS)


def test_reporting_stage(shop):
    assert collect_rows(reporting.run_reporting_stage(shop)) == [
        ("Food", "Regular", "Food")
    ]
    top_products = collect_rows(
        shop.read(reporting.report_dataset("top_products")), "product_id"
    )
    assert top_products == [(f"P{n}",) for n in range(50, 40, -1)]
    assert shop.read(reporting.report_dataset("category_trends")).count() == 33 * 5


def test_sql_can_query_every_core_dataset(spark, shop):
    for dataset in datasets.CORE_DATASETS:
        count_df = sql.run_sql(
            spark, shop.read, f"SELECT count(*) FROM {sql.table_name(dataset)}"
        )
        assert count_df.first()[0] == shop.version(dataset).row_count
    by_payment_df = sql.run_sql(spark, shop.read, sql.SALES_BY_PAYMENT)
    totals = collect_rows(by_payment_df, "payment_method", "total_sales")
    assert totals[0] == ("Digital Wallet", 13795) and totals[-1] == (
        "Credit Card",
        13727.5,
    )


def test_sql_supports_parameters_and_ddl_statements(spark, shop):
    create_view_sql = (
        "CREATE OR REPLACE TEMP VIEW buyers AS SELECT * FROM RAW_CRM_CUSTOMERS"
    )
    assert sql.run_sql(spark, shop.read, create_view_sql).collect() == []
    count_sql = "SELECT count(*) FROM buyers WHERE country = :land"
    assert sql.run_sql(spark, shop.read, count_sql, {"land": "UK"}).first()[0] == 20


def test_stored_table_is_dropped_on_failure(spark, shop):
    databases = spark.catalog.listDatabases()
    summary_table = sql.stored_table(spark, shop.read, "summary", sql.MONTHLY_SUMMARY)
    with pytest.raises(KeyError), summary_table as summary_df:
        assert summary_df.count() == 33
        raise KeyError
    assert spark.catalog.listDatabases() == databases


def test_restart_resumes_from_first_incomplete_stage(
    spark, lake, shop, shop_dir, monkeypatch
):
    source_reader = make_source_reader(spark, shop_dir)
    with monkeypatch.context() as patch, pytest.raises(KeyError):
        patch.delitem(datasets.DATASET_BUILDERS, datasets.TRANSACTION_PRODUCT_VIEW)
        zones.run_lake(lake, source_reader, "night/1")
    assert zones.run_lake(lake, source_reader, "night/1") == ["process", "access"]
    assert zones.run_lake(lake, source_reader, "night/1") == []
    assert zones.run_lake(lake, source_reader, "night/2", until="raw") == ["raw"]
    for dataset in datasets.CORE_DATASETS:
        assert_rows_equal(lake.read(dataset), collect_rows(shop.read(dataset)))


def test_external_extracts_are_processed(lake):
    write_extracts(lake)
    zones.build_process_zone(lake)
    view_df = lake.read(datasets.TRANSACTION_PRODUCT_VIEW)
    expected = (Decimal("10.90"), "Toys", "2024-01")
    assert collect_rows(view_df, "amount", "category", "month_year") == [expected]


def test_nothing_is_written_if_input_is_missing(lake):
    with pytest.raises(FileNotFoundError):
        zones.build_process_zone(lake)
    assert not lake.storage.exists()


def test_nothing_is_written_if_date_is_malformed(lake):
    write_extracts(lake, signup="last spring")
    with pytest.raises((PySparkException, Py4JJavaError)):
        zones.build_process_zone(lake)
    assert not lake.storage.holds_files(datasets.CUSTOMERS.zone)


def test_failed_quality_checks_raise_only_in_strict_mode(lake):
    write_extracts(lake)
    assert len(zones.build_process_zone(lake)[datasets.CUSTOMERS].failures) == 2
    with pytest.raises(QualityError, match="no_nulls on email"):
        zones.build_process_zone(lake, strict=True)


def test_governance_reports_run_on_lake_records(lake):
    write_extracts(lake)
    zones.build_process_zone(lake)
    zones.build_access_zone(lake)
    catalog_df, edges_df, runs_df = govern.read_governance_records(lake)
    affected_df = lineage.find_failure_impact(edges_df, find_failing_datasets(runs_df))
    assert collect_rows(affected_df, "object_name") == [
        (datasets.CUSTOMER_SUMMARY.name,)
    ]
    gaps_df = gaps.find_governance_gaps(catalog_df, edges_df, runs_df).filter(
        f"bucket_name != '{Zone.RAW}'"
    )
    assert_rows_equal(
        gaps_df,
        [(Zone.PROCESS, datasets.TRANSACTION_PRODUCT_VIEW.name, "never_checked")],
    )


def test_revenue_reconciliation_detects_missing_mart_rows(spark, lake, shop, shop_dir):
    lake.write_all({mart: shop.read(mart) for mart in datasets.MARTS})
    incomplete_mart = datasets.PRODUCT_PERFORMANCE
    lake.write(
        shop.read(incomplete_mart).filter("product_id != 'P01'"), incomplete_mart
    )
    report_df = revenue_reconciliation(spark, shop_dir, lake.storage.root)
    mismatched_df = report_df.filter("mart_revenue != raw_revenue")
    assert collect_rows(mismatched_df, "mart") == [("product_performance",)]


def test_sql_reregisters_all_tables_for_each_statement(spark, shop_dir, tmp_path):
    table_names = {
        row.tableName
        for row in adhoc_lake_sql(spark, shop_dir, "SHOW TABLES").collect()
    }
    assert table_names >= set(map(sql.table_name, datasets.CORE_DATASETS))
    count_query = (
        "SELECT count(*) FROM IDENTIFIER(:name)",
        {"name": "raw_crm_customers"},
    )
    folders = (shop_dir, str(write_tables(tmp_path, {})))
    assert [
        adhoc_lake_sql(spark, folder, *count_query).first()[0] for folder in folders
    ] == [100, 0]


def test_external_folders_are_crawled_catalogued_and_processed(spark, lake, shop):
    for dataset in datasets.RAW_DATASETS:
        shop.read(dataset).repartition(2).write.csv(
            lake.storage.uri(dataset.path), header=True
        )
    numbers_df = spark.range(6).selectExpr("id", "id % 2 AS odd")
    numbers_df.write.parquet(
        lake.storage.uri("sandbox/team/numbers"), partitionBy="odd"
    )
    write_file(
        lake, Dataset("sandbox", "team_numbers", file_format="csv"), "no known format"
    )
    write_file(lake, Dataset("sandbox", "notes.json"), '{"a.b": 1}\n{}')

    crawled_tables = crawl.crawl_lake(lake)
    row_counts = dict(
        collect_rows(govern.read_current_catalog(lake), "object_name", "row_count")
    )
    assert len(crawled_tables) == len(row_counts) == 5
    assert (row_counts["sales/transactions.csv"], row_counts["team/numbers"]) == (
        1000,
        6,
    )
    profile_df = crawl.profile_columns(
        lake, {"notes": crawled_tables["sandbox_notes_json"]}
    )
    assert collect_rows(profile_df) == [
        ("sandbox", "notes.json", "a.b", 1, "json", 2, 1, 1)
    ]

    zones.build_process_zone(lake)
    counts_sql = """
        SELECT (SELECT sum(odd) FROM sandbox_team_numbers), (SELECT count(*) FROM lake_lineage),
               (SELECT count(*) FROM process_sales_transactions)
    """
    assert collect_rows(crawl.query_lake(lake, counts_sql)) == [(3, 5, 1000)]


def test_query_lake_handles_corrupt_file_and_table_name_collision(lake):
    # The third file is deliberately corrupt, made up for this test.
    for name, text in {
        "a/b.csv": "n\n1",
        "a_b.csv": "n\n2",
        "broken.parquet": "PAR1",
    }.items():
        write_file(lake, Dataset(Zone.RAW, name), text)
    with pytest.warns(UserWarning, match="broken.parquet"):
        union_df = crawl.query_lake(lake, "TABLE raw_a_b UNION TABLE raw_a_b_2")
    assert_rows_equal(union_df, [(1,), (2,)])


def test_command_line(spark, shop_dir, tmp_path, capsys):
    root = str(tmp_path / "lake")
    for command in (["ingest", root, shop_dir], ["process", root], ["access", root]):
        main(command)
    main(["sql", root, "SHOW TABLES"])
    assert "access_analytics_sales_by_category_csv" in capsys.readouterr().out

    main(
        [
            "--output",
            str(tmp_path / "top"),
            "job",
            "top_products",
            shop_dir,
            "--set",
            "count=3",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3


def test_command_line_for_deliveries_and_security(spark, shop_dir, tmp_path, capsys):
    root = str(tmp_path / "lake")
    folder = tmp_path / "drops"
    (folder / "crm").mkdir(parents=True)
    (folder / "crm/a.jsonl").write_text('{"customer_id": "C1"}')
    main(["load-drops", root, str(folder)])
    assert Lake(spark, root).read(deliveries.CUSTOMERS_JSON.accepted).count() == 1

    audit_dataset = security.AUDITED_REQUESTS
    for superseded_count in (0, 0, 1):
        capsys.readouterr()
        main(["superseded", root, audit_dataset.zone, audit_dataset.name])
        assert len(capsys.readouterr().out.splitlines()) == superseded_count
        main(["audit", root, shop_dir])

    # The secret is made up for this test.
    main(["job", "mask_restricted", shop_dir, "--set", "secret=made-up"])
    assert (
        hmac.new(b"made-up", b"C001", "sha256").hexdigest() in capsys.readouterr().out
    )
