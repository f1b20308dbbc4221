"""DuckDB SQL equivalents of the management reports and standard queries."""

from lakeward.queries.marts_sql import (
    CLEAN_TRANSACTIONS,
    CUSTOMER_SUMMARY,
    ENRICH_CUSTOMERS,
    PRODUCT_PERFORMANCE,
    RFM_SEGMENTS,
    SALES_BY_CATEGORY,
    TRANSACTION_PRODUCT_VIEW,
)

CATEGORY_TRENDS = f"""
WITH sales AS ({SALES_BY_CATEGORY}),
cells AS (
    SELECT month_year,
           unnest((SELECT list(DISTINCT product_category) FROM sales)) AS product_category
    FROM (SELECT DISTINCT month_year FROM sales)
)
SELECT month_year, product_category,
       dense_rank() OVER (ORDER BY product_category)::INTEGER AS column_position,
       coalesce(total_sales, 0) AS total_sales
FROM cells LEFT JOIN sales USING (month_year, product_category)
"""

SEGMENT_ANALYSIS = f"""
SELECT *,
       customer_count / sum(customer_count) OVER () * 100 AS percent_of_customers,
       total_spend / nullif(sum(total_spend) OVER (), 0) * 100 AS percent_of_revenue
FROM (
    SELECT customer_segment,
           count(*) AS customer_count,
           sum(total_spend) AS total_spend,
           avg(average_spend) AS average_spend,
           sum(transaction_count)::BIGINT AS transaction_count
    FROM ({CUSTOMER_SUMMARY})
    WHERE customer_segment IS NOT NULL
    GROUP BY ALL
)
"""

TOP_PRODUCTS = f"""
SELECT product_id, product_name, category, sales_count, total_revenue, average_price
FROM ({PRODUCT_PERFORMANCE})
ORDER BY total_revenue DESC, product_id, product_name NULLS LAST, category NULLS LAST
LIMIT 10
"""

LIFETIME_VALUE = f"""
SELECT customer_segment,
       count(*) AS customer_count,
       sum(total_spend) AS total_revenue,
       avg(total_spend) AS avg_customer_value,
       avg(transaction_count) AS avg_transactions,
       sum(total_spend) / nullif(sum(transaction_count), 0) AS avg_transaction_value
FROM ({CUSTOMER_SUMMARY})
WHERE customer_segment IS NOT NULL
GROUP BY ALL
"""

CATEGORY_EFFICIENCY = f"""
SELECT category,
       sum(sales_count)::BIGINT AS total_sales,
       sum(total_revenue) AS total_revenue,
       count(*) AS product_count,
       avg(total_revenue) AS revenue_per_product,
       avg(sales_count) AS sales_per_product
FROM ({PRODUCT_PERFORMANCE})
WHERE category IS NOT NULL
GROUP BY ALL
ORDER BY revenue_per_product DESC, category
"""

RFM_DISTRIBUTION = f"""
SELECT *,
       customer_count / sum(customer_count) OVER () * 100 AS percent_customers,
       total_revenue / nullif(sum(total_revenue) OVER (), 0) * 100 AS percent_revenue
FROM (
    SELECT rfm_segment,
           count(*) AS customer_count,
           sum(total_spend) AS total_revenue,
           sum(transaction_count)::BIGINT AS transaction_count
    FROM ({RFM_SEGMENTS})
    GROUP BY ALL
)
ORDER BY total_revenue DESC, rfm_segment
LIMIT 5
"""

ADHOC_LAKE_SQL = f"""
WITH raw AS (
    SELECT strftime(transaction_date, '%Y-%m') AS month_year, sum(amount) AS raw_revenue
    FROM raw_transactions GROUP BY ALL
),
integrated AS (
    SELECT month_year, sum(amount) AS integrated_revenue
    FROM ({TRANSACTION_PRODUCT_VIEW}) GROUP BY ALL
),
published AS (
    SELECT month_year, sum(total_sales) AS published_revenue FROM ({SALES_BY_CATEGORY}) GROUP BY ALL
)
SELECT raw.*, integrated_revenue, published_revenue
FROM raw
JOIN integrated ON raw.month_year IS NOT DISTINCT FROM integrated.month_year
LEFT JOIN published ON raw.month_year = published.month_year
ORDER BY raw.month_year NULLS LAST
"""

SQL_SALES_BY_PAYMENT = f"""
SELECT payment_method, count(*) AS transaction_count, sum(amount) AS total_sales,
       avg(amount) AS average_sale
FROM ({CLEAN_TRANSACTIONS})
GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST, payment_method NULLS FIRST
"""

SQL_PAYMENT_METHOD_USAGE = f"""
SELECT payment_method, count(*) AS transaction_count, sum(amount) AS total_amount,
       avg(amount) AS avg_amount
FROM ({CLEAN_TRANSACTIONS})
GROUP BY ALL
ORDER BY transaction_count DESC, payment_method NULLS LAST
"""

SQL_REGION_SEGMENT_REVENUE = f"""
SELECT region, customer_segment, count(*) AS customer_count, sum(spend) AS total_revenue,
       avg(spend) AS avg_customer_spend
FROM (
    SELECT customer_id, region, customer_segment, sum(amount) AS spend
    FROM ({ENRICH_CUSTOMERS}) JOIN raw_transactions USING (customer_id)
    GROUP BY ALL
)
GROUP BY ALL
ORDER BY region NULLS LAST, total_revenue DESC NULLS LAST
"""

SQL_MONTHLY_SUMMARY = f"""
SELECT year, month, count(*) AS transaction_count, sum(amount) AS total_amount
FROM ({CLEAN_TRANSACTIONS})
GROUP BY ALL
ORDER BY year NULLS LAST, month
"""
