"""DuckDB reference queries for the trend analyses."""

from lakeward.queries.marts_sql import (
    CLEAN_PRODUCTS,
    RFM_SCORES,
    SALES_BY_CATEGORY,
    floored_days_between,
)


def _rfm_segments_as_of(as_of: str) -> str:
    return f"""
    SELECT customer_id, {RFM_SCORES}
    FROM (
        SELECT customer_id,
               {floored_days_between("max(transaction_date)", as_of)} AS days_since_last_purchase,
               count(transaction_id) AS transaction_count,
               coalesce(sum(amount), 0) AS total_spend
        FROM raw_transactions
        WHERE customer_id IS NOT NULL AND transaction_date < TIMESTAMP '{as_of}'
        GROUP BY customer_id
    )
    """


CATEGORY_GROWTH = f"""
WITH sales AS (
    SELECT product_category, month_year, total_sales, (month_year || '-01')::DATE AS first_day
    FROM ({SALES_BY_CATEGORY})
)
SELECT this.product_category, this.month_year, this.total_sales,
       coalesce(prior.total_sales, 0) AS previous_sales,
       CASE WHEN prior.total_sales > 0
            THEN (this.total_sales - prior.total_sales) / prior.total_sales * 100
       END AS growth_percent,
       sum(this.total_sales) OVER (
           PARTITION BY this.product_category, year(this.first_day) ORDER BY this.first_day
       ) AS year_to_date_sales
FROM sales AS this
LEFT JOIN sales AS prior
    ON prior.product_category = this.product_category
   AND prior.first_day + INTERVAL 1 MONTH = this.first_day
"""

RFM_MIGRATION = f"""
SELECT earlier.rfm_segment AS from_segment, later.rfm_segment AS to_segment,
       count(*) AS customer_count
FROM ({_rfm_segments_as_of("2024-01-31")}) AS later
LEFT JOIN ({_rfm_segments_as_of("2023-12-31")}) AS earlier USING (customer_id)
GROUP BY ALL
"""

COHORT_RETENTION = """
WITH activity AS (
    SELECT customer_id, amount,
           strftime(min(transaction_date) OVER buyer, '%Y-%m') AS cohort_month,
           date_diff('month', min(transaction_date) OVER buyer, transaction_date)::INTEGER
               AS months_since
    FROM raw_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
    WINDOW buyer AS (PARTITION BY customer_id)
),
sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM activity GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size * 100 AS retention_percent,
       coalesce(sum(amount), 0) AS revenue
FROM activity JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""

CATEGORY_CROSS_SELL = f"""
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS buyers
    FROM (
        SELECT DISTINCT customer_id, category
        FROM raw_transactions JOIN ({CLEAN_PRODUCTS}) USING (product_id)
        WHERE customer_id IS NOT NULL AND category IS NOT NULL
    )
)
SELECT a.category AS category_a, b.category AS category_b,
       a.buyers AS buyers_a, b.buyers AS buyers_b, count(*) AS buyers_both,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought AS a JOIN bought AS b ON a.customer_id = b.customer_id AND a.category < b.category
GROUP BY a.category, b.category, a.buyers, b.buyers
"""

RESTOCK_PRIORITIES = f"""
SELECT category, product_id,
       count(*) AS sales_count,
       coalesce(sum(amount), 0) AS recent_revenue,
       max(transaction_date) AS last_sold_at,
       row_number() OVER (PARTITION BY category ORDER BY recent_revenue DESC, product_id)
           AS priority
FROM (
    SELECT DISTINCT category, product_id FROM ({CLEAN_PRODUCTS})
    WHERE NOT in_stock AND category IS NOT NULL
)
JOIN raw_transactions USING (product_id)
WHERE transaction_date >= TIMESTAMP '2023-11-02' AND transaction_date < TIMESTAMP '2024-01-31'
GROUP BY category, product_id
"""
