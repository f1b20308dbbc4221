"""Definitions and builders for the eleven core datasets of the retail lake.

Each builder is called with exactly the dataset's declared sources, so the recorded lineage always
matches what the job actually reads.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from lakeward.operators.changes import Upsert
from lakeward.operators.relational import sort_nulls_last
from lakeward.retail import cleaning, crm, marts
from lakeward.sources import schemas
from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.tables import read_table
from lakeward.workspace import checkpoint

Reader = Callable[[Dataset], DataFrame]
"""A function that reads a job's inputs: ``Lake.read``, or the result of ``make_source_reader``."""

# Raw extracts, tagged with their source system, owner, update frequency and data classification.
RAW_TRANSACTIONS = Dataset(
    Zone.RAW,
    "sales/transactions.csv",
    schema=schemas.TRANSACTIONS,
    tags={
        "description": "Sales as the tills delivered them",
        "source_system": "Point of Sale System",
        "data_owner": "Sales Department",
        "update_frequency": "Daily",
        "data_classification": "Internal",
    },
)
RAW_CUSTOMERS = Dataset(
    Zone.RAW,
    "crm/customers.csv",
    schema=schemas.CUSTOMERS,
    tags={
        "description": "The customer extract as it was delivered",
        "source_system": "CRM System",
        "data_owner": "Marketing Department",
        "update_frequency": "Weekly",
        "data_classification": "Confidential",
    },
)
RAW_PRODUCTS = Dataset(
    Zone.RAW,
    "inventory/products.csv",
    schema=schemas.PRODUCTS,
    tags={
        "description": "The product extract as it was delivered",
        "source_system": "Inventory Management System",
        "data_owner": "Product Management",
        "update_frequency": "Weekly",
        "data_classification": "Internal",
    },
)

# Incremental updates received between full extracts.
CRM_UPDATES = Dataset(
    Zone.RAW,
    "crm/updates.parquet",
    tags={
        **RAW_CUSTOMERS.tags,
        "description": "Changes and erasures as the CRM delivered them",
    },
)
PRODUCT_UPDATES = Dataset(
    Zone.PROCESS,
    "inventory/product_updates.parquet",
    upsert=Upsert(["product_id"], ["uploaded_at", "file_id", "position"]),
    tags={
        **RAW_PRODUCTS.stewardship,
        "description": "The latest delivered record of each product",
    },
)

# Cleaned and integrated datasets, tagged with their keys.
TRANSACTIONS = Dataset(
    Zone.PROCESS,
    "sales/transactions.parquet",
    sources=(RAW_TRANSACTIONS,),
    transformation="Cleaned the sales and stored them as Parquet",
    tags={
        "description": "Sales in standard form",
        "primary_keys": ["transaction_id"],
        "foreign_keys": ["customer_id", "product_id"],
        "transformations": "Date parts, standard payment method, amount category",
    },
)
CUSTOMERS = Dataset(
    Zone.PROCESS,
    "crm/customers.parquet",
    sources=(RAW_CUSTOMERS,),
    transformation="Added tenure and region to the customers and stored them as Parquet",
    tags={
        "description": "Customers with their tenure and region",
        "primary_keys": ["customer_id"],
        "transformations": "Tenure, tenure segment, standard country, region",
    },
)
PRODUCTS = Dataset(
    Zone.PROCESS,
    "inventory/products.parquet",
    sources=(RAW_PRODUCTS,),
    transformation="Cleaned the products and stored them as Parquet",
    tags={
        "description": "Products in standard form",
        "primary_keys": ["product_id"],
        "transformations": "Title-cased category, price tier, availability",
    },
)
TRANSACTION_PRODUCT_VIEW = Dataset(
    Zone.PROCESS,
    "integrated/transaction_product_view.parquet",
    sources=(TRANSACTIONS, PRODUCTS),
    transformation="Joined each sale to its product",
    tags={
        "description": "Each sale with its product and month",
        "source_tables": ["transactions", "products"],
        "join_keys": ["product_id"],
        "transformations": "Product name, category and price tier, month key",
    },
)

# Data marts, tagged with their purpose, refresh frequency and target users.
SALES_BY_CATEGORY = Dataset(
    Zone.ACCESS,
    "analytics/sales_by_category.parquet",
    sources=(TRANSACTION_PRODUCT_VIEW,),
    transformation="Added up the sales per category and month",
    tags={
        "description": "Sales per category and month",
        "purpose": "Following and reporting sales trends",
        "refresh_frequency": "Daily",
        "target_users": "Sales Analysts, Business Intelligence",
    },
)
SALES_BY_CATEGORY_CSV = replace(
    SALES_BY_CATEGORY, name="analytics/sales_by_category.csv", file_format="csv"
)
CUSTOMER_SUMMARY = Dataset(
    Zone.ACCESS,
    "analytics/customer_summary.parquet",
    sources=(TRANSACTIONS, CUSTOMERS),
    transformation="Added up and scored each buyer's purchases",
    tags={
        "description": "Purchases and RFM segment per buyer",
        "purpose": "Choosing whom to target and whom to win back",
        "refresh_frequency": "Weekly",
        "target_users": "Marketing Team, Customer Success",
    },
)
PRODUCT_PERFORMANCE = Dataset(
    Zone.ACCESS,
    "analytics/product_performance.parquet",
    sources=(TRANSACTION_PRODUCT_VIEW, PRODUCTS),
    transformation="Added up and ranked each product's sales",
    tags={
        "description": "Sales, rank and revenue share per product",
        "purpose": "Reviewing the range and planning stock",
        "refresh_frequency": "Weekly",
        "target_users": "Product Managers, Inventory Planners",
    },
)

RAW_DATASETS = (RAW_TRANSACTIONS, RAW_CUSTOMERS, RAW_PRODUCTS)
CLEANED_DATASETS = (TRANSACTIONS, CUSTOMERS, PRODUCTS)
PROCESS_DATASETS = (*CLEANED_DATASETS, TRANSACTION_PRODUCT_VIEW)
MARTS = (SALES_BY_CATEGORY, CUSTOMER_SUMMARY, PRODUCT_PERFORMANCE)
ACCESS_DATASETS = (*MARTS, SALES_BY_CATEGORY_CSV)
CORE_DATASETS = (*RAW_DATASETS, *PROCESS_DATASETS, *ACCESS_DATASETS)

# The source table that each raw dataset is ingested from.
SOURCE_TABLES = {
    RAW_TRANSACTIONS: "raw_transactions",
    RAW_CUSTOMERS: "raw_customers",
    RAW_PRODUCTS: "raw_products",
}

# Change feeds that are applied to a cleaned dataset once they exist in the lake.
CHANGE_FEEDS = {CUSTOMERS: CRM_UPDATES, PRODUCTS: PRODUCT_UPDATES}


def _build_customers(extract: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    current_df = extract if updates is None else crm.apply_updates(extract, updates)
    return cleaning.enrich_customers(current_df)


def _build_products(extract: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    current_df = (
        extract if updates is None else cleaning.upsert_products(extract, updates)
    )
    return cleaning.clean_products(current_df)


def _build_sales_mart(view: DataFrame, is_stored: bool = True) -> DataFrame:
    line_count = view.count() if is_stored else None
    mart_df = marts.sales_by_category(marts.category_lines_from_view(view), line_count)
    return sort_nulls_last(mart_df, "month_year", "product_category")


def _build_customer_mart(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    return marts.with_rfm_scores(marts.customer_summary(transactions, customers))


def _build_product_mart(view: DataFrame, products: DataFrame) -> DataFrame:
    return marts.product_performance(
        checkpoint(marts.product_sales_from_view(view, products))
    )


DATASET_BUILDERS: Mapping[Dataset, Callable[..., DataFrame]] = {
    TRANSACTIONS: cleaning.clean_transactions,
    CUSTOMERS: _build_customers,
    PRODUCTS: _build_products,
    TRANSACTION_PRODUCT_VIEW: cleaning.transaction_product_view,
    SALES_BY_CATEGORY: _build_sales_mart,
    SALES_BY_CATEGORY_CSV: _build_sales_mart,
    CUSTOMER_SUMMARY: _build_customer_mart,
    PRODUCT_PERFORMANCE: _build_product_mart,
}


def derive(dataset: Dataset, reader: Reader) -> DataFrame:
    """The rows of a process-zone or access-zone dataset, made from its sources."""
    return DATASET_BUILDERS[dataset](*map(reader, dataset.sources))


def make_source_reader(spark: SparkSession, source_dir: str) -> Reader:
    """Return a lazy reader that plans any core dataset from the source tables, writing nothing."""

    @cache
    def read(dataset: Dataset) -> DataFrame:
        if dataset in SOURCE_TABLES:
            return read_table(spark, source_dir, SOURCE_TABLES[dataset])
        if dataset == PRODUCT_PERFORMANCE:
            sales = marts.product_sales(read(TRANSACTIONS), read(PRODUCTS))
            return marts.product_performance(sales)
        if dataset in (SALES_BY_CATEGORY, SALES_BY_CATEGORY_CSV):
            return _build_sales_mart(read(TRANSACTION_PRODUCT_VIEW), is_stored=False)
        return derive(dataset, read)

    return read
