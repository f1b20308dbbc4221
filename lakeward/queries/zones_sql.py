"""DuckDB SQL for the expected output summary of each pipeline stage."""

from lakeward.queries.catalog_sql import DOCUMENT_EDGES, DOCUMENTS, METADATA_CATALOG
from lakeward.queries.lineage_sql import TRACED_DATASET, build_paths_cte
from lakeward.queries.marts_sql import (
    CUSTOMER_SUMMARY,
    PRODUCT_PERFORMANCE,
    SALES_BY_CATEGORY,
    TRANSACTION_PRODUCT_VIEW,
)
from lakeward.queries.quality_sql import QUALITY_REPORT, VALIDATE_DATASETS
from lakeward.queries.reports_sql import CATEGORY_EFFICIENCY, LIFETIME_VALUE


def _table_profile_sql(table: str, columns: str) -> str:
    names = columns.split()
    non_null_count_sql = " + ".join(f"count({name})" for name in names)
    return f"{names}, count(*), count(*) * {len(names)} - ({non_null_count_sql}) FROM {table}"


_TRANSACTION_PROFILE = _table_profile_sql(
    "raw_transactions",
    "transaction_id customer_id transaction_date product_id amount payment_method received_at",
)
_CUSTOMER_PROFILE = _table_profile_sql(
    "raw_customers", "customer_id first_name last_name email signup_date country"
)
_PRODUCT_PROFILE = _table_profile_sql(
    "raw_products", "product_id product_name category price in_stock"
)

INGEST_RAW_ZONE = f"""
SELECT *
FROM (
    SELECT 'sales/transactions.csv', 'Point of Sale System', 'Sales Department',
           'Daily', 'Internal', {_TRANSACTION_PROFILE}
    UNION ALL
    SELECT 'crm/customers.csv', 'CRM System', 'Marketing Department',
           'Weekly', 'Confidential', {_CUSTOMER_PROFILE}
    UNION ALL
    SELECT 'inventory/products.csv', 'Inventory Management System', 'Product Management',
           'Weekly', 'Internal', {_PRODUCT_PROFILE}
) AS landed(object_name, source_system, data_owner, update_frequency, data_classification,
            column_names, row_count, null_cells)
"""

_ROW_COUNTS = f"""
SELECT 'sales/transactions' AS stem, count(*) AS row_count FROM raw_transactions
UNION ALL SELECT 'crm/customers', count(*) FROM raw_customers
UNION ALL SELECT 'inventory/products', count(*) FROM raw_products
UNION ALL SELECT 'integrated/transaction_product_view', count(*) FROM ({TRANSACTION_PRODUCT_VIEW})
"""

BUILD_PROCESS_ZONE = f"""
SELECT stem || '.parquet' AS object_name, written.row_count,
       count(passed)::INTEGER AS checks_run, count(*) FILTER (NOT passed)::INTEGER AS checks_failed
FROM ({_ROW_COUNTS}) AS written
LEFT JOIN ({VALIDATE_DATASETS}) ON dataset = 'processed_' || split_part(stem, '/', 2)
GROUP BY ALL
"""

BUILD_ACCESS_ZONE = f"""
WITH published(object_name, row_count, revenue, refresh_frequency) AS (
    SELECT 'sales_by_category.parquet', count(*), sum(total_sales), 'Daily'
    FROM ({SALES_BY_CATEGORY})
    UNION ALL
    SELECT 'sales_by_category.csv', count(*), sum(total_sales), 'Daily'
    FROM ({SALES_BY_CATEGORY})
    UNION ALL
    SELECT 'customer_summary.parquet', count(*), sum(total_spend), 'Weekly'
    FROM ({CUSTOMER_SUMMARY})
    UNION ALL
    SELECT 'product_performance.parquet', count(*), sum(total_revenue), 'Weekly'
    FROM ({PRODUCT_PERFORMANCE})
)
SELECT 'analytics/' || object_name AS object_name, row_count, coalesce(revenue, 0) AS revenue,
       refresh_frequency
FROM published
"""

RUN_GOVERN_ZONE = f"""
{build_paths_cte(DOCUMENT_EDGES)},
upstream AS (SELECT src AS node FROM paths WHERE dst = {TRACED_DATASET} UNION SELECT {TRACED_DATASET}),
records(section, record_count, finding_count) AS (
    SELECT 'metadata', count(*), count(*) FILTER ('unknown' IN (source_bucket, object_name))
    FROM ({METADATA_CATALOG})
    UNION ALL
    SELECT 'lineage', count(*), count(node) FROM edges LEFT JOIN upstream ON node = dst
    UNION ALL
    SELECT 'quality', count(*), count(*) FILTER (NOT passed) FROM ({QUALITY_REPORT})
)
SELECT section, count(document_id) AS document_count,
       count(document_id) - count(content) AS unreadable_count, record_count, finding_count
FROM records LEFT JOIN ({DOCUMENTS}) USING (section)
GROUP BY section, record_count, finding_count
"""

BUSINESS_INSIGHTS = f"""
WITH categories AS ({CATEGORY_EFFICIENCY}), segments AS ({LIFETIME_VALUE})
SELECT (SELECT first(category ORDER BY total_revenue DESC, category) FROM categories)
           AS top_category,
       (SELECT first(customer_segment ORDER BY avg_customer_value DESC, customer_segment)
        FROM segments) AS valuable_segment,
       (SELECT first(category ORDER BY revenue_per_product DESC, category) FROM categories)
           AS efficient_category
"""

RUN_LAKE_END_TO_END = f"""
WITH sizes AS ({_ROW_COUNTS}),
feeds(stem, target_object) AS (
    VALUES ('sales/transactions', 'integrated/transaction_product_view.parquet'),
           ('inventory/products', 'integrated/transaction_product_view.parquet'),
           ('integrated/transaction_product_view', 'analytics/sales_by_category.parquet'),
           ('integrated/transaction_product_view', 'analytics/sales_by_category.csv'),
           ('integrated/transaction_product_view', 'analytics/product_performance.parquet'),
           ('inventory/products', 'analytics/product_performance.parquet'),
           ('sales/transactions', 'analytics/customer_summary.parquet'),
           ('crm/customers', 'analytics/customer_summary.parquet')
)
SELECT 'raw-ingestion-zone' AS source_bucket, stem || '.csv' AS source_object,
       'process-zone' AS target_bucket, stem || '.parquet' AS target_object,
       row_count AS source_rows
FROM sizes WHERE stem NOT LIKE 'integrated/%'
UNION ALL
SELECT 'process-zone', stem || '.parquet',
       if(target_object LIKE 'analytics/%', 'access-zone', 'process-zone'), target_object, row_count
FROM feeds JOIN sizes USING (stem)
"""

GOVERN_LAKE_RUN = f"""
WITH RECURSIVE edges AS ({RUN_LAKE_END_TO_END}),
feeds(source_object, object_name) AS (
    SELECT source_object, target_object FROM edges
    UNION
    SELECT feeds.source_object, target_object
    FROM feeds JOIN edges ON edges.source_object = feeds.object_name
),
checked AS (SELECT object_name, checks_failed FROM ({BUILD_PROCESS_ZONE}) WHERE checks_run > 0),
affected AS (
    SELECT feeds.object_name, list(source_object ORDER BY source_object) AS sources
    FROM feeds JOIN checked ON checked.object_name = source_object AND checks_failed > 0
    GROUP BY ALL
)
SELECT object_name,
       CASE WHEN object_name LIKE '%customer%' THEN 'Marketing Department'
            WHEN object_name LIKE 'inventory/%' THEN 'Product Management'
            ELSE 'Sales Department'
       END AS data_owner,
       if(object_name LIKE '%customer%', 'Confidential', 'Internal') AS data_classification,
       checks_failed, coalesce(sources, []) AS failing_sources
FROM (SELECT DISTINCT unnest([source_object, target_object]) AS object_name FROM edges)
LEFT JOIN checked USING (object_name)
LEFT JOIN affected USING (object_name)
"""
