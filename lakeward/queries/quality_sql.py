"""DuckDB SQL equivalents of the data quality jobs."""

from lakeward.queries.catalog_sql import DOCUMENTS, json_integer, json_timestamp
from lakeward.queries.marts_sql import (
    CLEAN_TRANSACTIONS,
    CUSTOMER_SUMMARY,
    PAYMENT_METHOD,
    PRODUCT_PERFORMANCE,
    SALES_BY_CATEGORY,
)


def _violations(dataset: str, relation: str, no_nulls: str, unique: str) -> str:
    checks = [("no_nulls", column, f"count({column})") for column in no_nulls.split()]
    checks += [
        ("unique", column, f"count(DISTINCT {column})") for column in unique.split()
    ]
    return " UNION ALL ".join(f"""
        SELECT '{dataset}' AS dataset, '{check_type}' AS check_type, '{column}' AS column_name,
               count(*) AS row_count, count(*) - {valid_count_sql} AS violations
        FROM {relation}
        """ for check_type, column, valid_count_sql in checks)


_TRANSACTION_VIOLATIONS = _violations(
    "processed_transactions",
    f"({CLEAN_TRANSACTIONS})",
    no_nulls="transaction_id customer_id product_id amount payment_method",
    unique="transaction_id",
)
_CUSTOMER_VIOLATIONS = _violations(
    "processed_customers",
    "raw_customers",
    no_nulls="customer_id email",
    unique="customer_id email",
)
_PRODUCT_VIOLATIONS = _violations(
    "processed_products",
    "raw_products",
    no_nulls="product_id product_name category",
    unique="product_id",
)

VALIDATE_DATASETS = f"""
SELECT dataset, check_type, column_name, row_count, violations = 0 AS passed,
       violations || CASE check_type WHEN 'unique' THEN ' duplicate' ELSE ' null' END
           || ' values found' AS details
FROM ({_TRANSACTION_VIOLATIONS} UNION ALL {_CUSTOMER_VIOLATIONS} UNION ALL {_PRODUCT_VIOLATIONS})
"""

QUARANTINE_TRANSACTIONS = f"""
SELECT * EXCLUDE (findings), [rule FOR rule IN findings IF rule IS NOT NULL] AS broken_rules
FROM (
    SELECT *, [
        CASE WHEN transaction_id IS NULL THEN 'no_nulls:transaction_id' END,
        CASE WHEN customer_id IS NULL THEN 'no_nulls:customer_id' END,
        CASE WHEN product_id IS NULL THEN 'no_nulls:product_id' END,
        CASE WHEN amount IS NULL THEN 'no_nulls:amount' END,
        CASE WHEN {PAYMENT_METHOD} IS NULL THEN 'no_nulls:payment_method' END,
        CASE WHEN count(transaction_id) OVER (PARTITION BY transaction_id) > 1
             THEN 'unique:transaction_id'
        END
    ] AS findings
    FROM raw_transactions
)
WHERE list_count(findings) > 0
"""

FOREIGN_KEY_ORPHANS = """
SELECT column_name, orphan_value, count(*) AS row_count, coalesce(sum(amount), 0) AS total_amount,
       min(received_at) AS first_received_at
FROM (
    SELECT 'customer_id' AS column_name, customer_id AS orphan_value, amount, received_at
    FROM raw_transactions ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'product_id', product_id, amount, received_at
    FROM raw_transactions ANTI JOIN raw_products USING (product_id)
)
WHERE orphan_value IS NOT NULL
GROUP BY ALL
"""

REVENUE_RECONCILIATION = f"""
WITH matched AS (
    SELECT *,
           (SELECT count(*) FROM raw_products WHERE product_id = sale.product_id) AS products,
           (SELECT count(category) FROM raw_products WHERE product_id = sale.product_id)
               AS labelled,
           (SELECT count(*) FROM raw_customers WHERE customer_id = sale.customer_id) AS customers
    FROM raw_transactions AS sale
),
weighted AS (
    SELECT 'sales_by_category' AS mart, amount, if(transaction_date IS NULL, 0, labelled) AS times
    FROM matched
    UNION ALL
    SELECT 'customer_summary', amount, if(customer_id IS NULL, 0, greatest(customers, 1))
    FROM matched
    UNION ALL
    SELECT 'product_performance', amount,
           if(product_id IS NULL, 0, greatest(products * products, 1))
    FROM matched
),
published AS (
    SELECT 'sales_by_category' AS mart, sum(total_sales) AS revenue FROM ({SALES_BY_CATEGORY})
    UNION ALL SELECT 'customer_summary', sum(total_spend) FROM ({CUSTOMER_SUMMARY})
    UNION ALL SELECT 'product_performance', sum(total_revenue) FROM ({PRODUCT_PERFORMANCE})
)
SELECT mart,
       coalesce(sum(amount), 0) AS raw_revenue,
       coalesce(sum(amount) FILTER (times = 0), 0) AS dropped_revenue,
       coalesce(sum(amount * (times - 1)) FILTER (times > 1), 0) AS repeated_revenue,
       coalesce(any_value(revenue), 0) AS mart_revenue
FROM published LEFT JOIN weighted USING (mart)
GROUP BY mart
"""

LOAD_QUALITY_DOCUMENTS = f"""
SELECT document_id AS run_id,
       content ->> 'dataset' AS dataset,
       coalesce({json_timestamp("timestamp")}, stored_at) AS checked_at,
       {json_integer("row_count")} AS row_count,
       [
           CASE WHEN json_type(item) = 'OBJECT' THEN struct_pack(
               check_type := item ->> 'check',
               column_name := item ->> 'column',
               passed := (item ->> 'passed')::BOOLEAN,
               details := item ->> 'details'
           ) END
           FOR item IN json_extract(content, '$.checks')::JSON[]
       ] AS checks
FROM ({DOCUMENTS})
WHERE section = 'quality' AND dataset || (content ->> 'timestamp') IS NOT NULL
"""

QUALITY_REPORT = f"""
SELECT document_id, place::INTEGER AS check_position, dataset, checked_at,
       item ->> 'check' AS check_type, item ->> 'column' AS column_name,
       (item ->> 'passed')::BOOLEAN AS passed, item ->> 'details' AS details
FROM (
    SELECT document_id, content ->> 'dataset' AS dataset, content ->> 'timestamp' AS stamp,
           {json_timestamp("timestamp")} AS checked_at,
           unnest(json_extract(content, '$.checks[*]')) AS item,
           generate_subscripts(json_extract(content, '$.checks[*]'), 1) AS place
    FROM ({DOCUMENTS})
    WHERE section = 'quality'
)
WHERE dataset || stamp || check_type || column_name || details IS NOT NULL AND passed IS NOT NULL
"""

CHECKS = """
SELECT run_id, generate_subscripts(checks, 1)::INTEGER AS check_position, dataset, checked_at,
       unnest(checks, recursive := true)
FROM quality_runs
"""

QUALITY_PASS_RATE = f"""
SELECT dataset, check_type, count(*) FILTER (passed) AS passed_count, count(passed) AS total_count,
       passed_count / nullif(total_count, 0) * 100 AS pass_rate
FROM ({CHECKS})
WHERE dataset IS NOT NULL AND check_type IS NOT NULL
GROUP BY dataset, check_type
"""

FAILED_CHECKS = f"SELECT * EXCLUDE (passed) FROM ({CHECKS}) WHERE NOT passed"

OPEN_QUALITY_FAILURES = f"""
WITH outcomes AS (
    SELECT dataset, check_type, column_name, run_id, checked_at, bool_and(passed) AS passed
    FROM ({CHECKS})
    WHERE dataset || check_type || column_name IS NOT NULL AND passed IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, NOT bool_or(passed) OVER (
        PARTITION BY dataset, check_type, column_name ORDER BY checked_at DESC, run_id DESC
    ) AS is_open
    FROM outcomes
)
SELECT dataset, check_type, column_name,
       count(*) FILTER (is_open) AS failed_runs,
       min(checked_at) FILTER (is_open) AS failing_since,
       max(checked_at) AS last_checked_at,
       max(checked_at) FILTER (passed) AS last_passed_at
FROM marked
GROUP BY ALL
HAVING failed_runs > 0
"""

DUPLICATE_CUSTOMERS = """
WITH RECURSIVE named AS (SELECT * FROM raw_customers WHERE customer_id IS NOT NULL),
reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM named
    UNION
    SELECT reach.customer_id, sharer.customer_id
    FROM reach
    JOIN named AS holder ON holder.customer_id = other AND holder.email <> ''
    JOIN named AS sharer ON sharer.email = holder.email
)
SELECT customer_id, group_id, id_rows,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       sum(id_rows) OVER (PARTITION BY group_id)::BIGINT AS group_rows
FROM (SELECT customer_id, min(other) AS group_id FROM reach GROUP BY ALL)
JOIN (SELECT customer_id, count(*) AS id_rows FROM named GROUP BY ALL) USING (customer_id)
QUALIFY group_rows > 1
"""
