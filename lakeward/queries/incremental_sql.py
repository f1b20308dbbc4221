"""Expected results of the streaming and incremental jobs, as full rebuilds in DuckDB SQL."""

from lakeward.queries.marts_sql import (
    BUYER_TOTALS,
    CATEGORY_LINES,
    CATEGORY_MEASURES,
    CUSTOMER_SUMMARY,
    PAYMENT_METHOD,
    RFM_SCORES,
)
from lakeward.queries.security_sql import EFFECTIVE_PERMISSIONS

STREAM_INGEST_TRANSACTIONS = "SELECT * FROM raw_transactions"

STREAM_UPSERT_TRANSACTIONS = """
SELECT *, count(*) OVER (PARTITION BY transaction_id) AS delivery_count
FROM raw_transactions
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY received_at DESC, amount DESC NULLS LAST, transaction_date DESC NULLS LAST,
             customer_id DESC NULLS LAST, product_id DESC NULLS LAST, payment_method DESC NULLS LAST
) = 1
"""

STREAM_SALES_BY_CATEGORY = f"""
SELECT transaction_date::DATE AS sale_date, product_category,
       coalesce(sum(amount), 0) AS total_sales, count(amount) AS transaction_count
FROM ({CATEGORY_LINES})
GROUP BY ALL
"""

STREAM_CUSTOMER_RFM = f"""
SELECT customer_id, last_purchase_date, transaction_count, total_spend, rfm_segment
FROM (SELECT *, {RFM_SCORES} FROM ({BUYER_TOTALS}))
"""

STREAM_QUALITY_MONITOR = f"""
SELECT received_at::DATE AS received_date,
       count(*) AS row_count,
       count(*) - count(transaction_id) AS null_transaction_ids,
       count(*) - count(customer_id) AS null_customer_ids,
       count(*) - count(product_id) AS null_product_ids,
       count(*) - count(amount) AS null_amounts,
       count(*) - count({PAYMENT_METHOD}) AS null_payment_methods,
       count(transaction_id) FILTER (delivery > 1) AS repeated_ids,
       null_transaction_ids + null_customer_ids + null_product_ids + null_amounts
           + null_payment_methods + repeated_ids = 0 AS passed
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS delivery
    FROM raw_transactions
)
GROUP BY received_date
"""

STREAM_DENIED_ACCESS_ALERTS = f"""
WITH denied AS (
    SELECT DISTINCT request_id, user_name, requested_at
    FROM access_requests
    ANTI JOIN ({EFFECTIVE_PERMISSIONS}) USING (member_name, bucket_name, action_name)
    WHERE user_name IS NOT NULL
),
marked AS (
    SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY user_name ORDER BY requested_at)
                  > INTERVAL 10 MINUTE AS after_pause
    FROM denied
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_name ORDER BY requested_at)
                  AS burst
    FROM marked
)
SELECT user_name, min(requested_at) AS started_at, max(requested_at) AS ended_at,
       count(*) AS denied_count
FROM numbered
GROUP BY user_name, burst
HAVING denied_count >= 5
"""

REFRESH_MONTH_PARTITIONS = """
SELECT strftime(transaction_date, '%Y-%m') AS month_year, count(*) AS row_count,
       coalesce(sum(amount), 0) AS total_amount,
       count(*) FILTER (received_at >= TIMESTAMP '2024-01-01') AS added_rows
FROM raw_transactions
GROUP BY ALL
"""

REFRESH_SALES_BY_CATEGORY = f"""
SELECT product_category, month_year, {CATEGORY_MEASURES},
       CASE WHEN max(received_at) < TIMESTAMP '2024-01-31' THEN 1
            WHEN max(received_at) < TIMESTAMP '2024-02-01' THEN 2
            ELSE 3
       END AS last_load
FROM ({CATEGORY_LINES})
GROUP BY product_category, month_year
"""

UPSERT_CUSTOMERS = """
SELECT *, NULL::TIMESTAMP AS changed_at FROM raw_customers ANTI JOIN crm_updates USING (customer_id)
UNION ALL
SELECT customer_id, first_name, last_name, email, signup_date, country, changed_at
FROM crm_updates
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND NOT is_deleted
"""

RUN_LAKE_INCREMENTALLY = f"""
WITH current_customers AS ({UPSERT_CUSTOMERS})
SELECT customer_id, transaction_count, total_spend, last_purchase_date,
       first_name, last_name, email, customer_segment
FROM ({CUSTOMER_SUMMARY.replace("raw_customers", "current_customers")})
"""

CUSTOMER_HISTORY = """
WITH updates AS (SELECT DISTINCT * FROM crm_updates WHERE customer_id IS NOT NULL),
versions AS (
    SELECT DISTINCT *, NULL::BIGINT AS update_id, NULL::TIMESTAMP AS valid_from,
           (SELECT min(changed_at) FROM updates WHERE customer_id = own.customer_id) AS valid_to
    FROM raw_customers AS own
    WHERE customer_id IS NOT NULL
      AND customer_id NOT IN (SELECT customer_id FROM updates WHERE is_deleted)
    UNION ALL
    SELECT customer_id, first_name, last_name, email, signup_date, country,
           update_id, changed_at, lag(changed_at) OVER newest_first
    FROM updates
    WINDOW newest_first AS (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC)
    QUALIFY NOT bool_or(is_deleted) OVER newest_first
)
SELECT *, valid_to IS NULL AS is_current FROM versions WHERE (valid_from = valid_to) IS NOT TRUE
"""
