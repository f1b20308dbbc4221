"""DuckDB SQL equivalents of the cleaned datasets and marts."""


def floored_days_between(ts_expr: str, as_of: str) -> str:
    """Build SQL for the number of days from ``ts_expr`` to the date ``as_of``, rounded down."""
    return f"CAST(floor(date_diff('microsecond', {ts_expr}, TIMESTAMP '{as_of}') / 864e8) AS BIGINT)"


PAYMENT_METHOD = """
CASE WHEN payment_method = 'cash' THEN 'Cash'
     WHEN regexp_full_match(payment_method, 'credit[_ ]?card') THEN 'Credit Card'
     WHEN regexp_full_match(payment_method, 'debit[_ ]?card') THEN 'Debit Card'
     WHEN regexp_full_match(payment_method, 'digital[_ ]?wallet') THEN 'Digital Wallet'
END
"""

CLEAN_TRANSACTIONS = f"""
SELECT transaction_id, customer_id, transaction_date, product_id, amount,
       {PAYMENT_METHOD} AS payment_method,
       year(transaction_date)::INTEGER AS year,
       month(transaction_date)::INTEGER AS month,
       day(transaction_date)::INTEGER AS day,
       (isodow(transaction_date) - 1)::INTEGER AS day_of_week,
       CASE WHEN amount < 20 THEN 'Low' WHEN amount < 50 THEN 'Medium' ELSE 'High' END
           AS amount_category
FROM raw_transactions
"""

ENRICH_CUSTOMERS = f"""
SELECT *,
       CASE WHEN tenure_days < 90 THEN 'New' WHEN tenure_days < 365 THEN 'Regular' ELSE 'Loyal' END
           AS customer_segment,
       CASE WHEN country IN ('United States', 'Canada') THEN 'North America'
            WHEN country IN ('United Kingdom', 'Germany', 'France') THEN 'Europe'
       END AS region
FROM (
    SELECT customer_id, first_name, last_name, email, signup_date,
           CASE WHEN country IN ('USA', 'US', 'U.S.A.') THEN 'United States'
                WHEN country IN ('UK', 'U.K.') THEN 'United Kingdom'
                ELSE country
           END AS country,
           {floored_days_between("signup_date", "2024-01-01")} AS tenure_days
    FROM raw_customers
)
"""

CLEAN_PRODUCTS = r"""
SELECT product_id, product_name,
       CASE WHEN category = '' THEN '' ELSE array_to_string([
           CASE WHEN place > 1 AND regexp_matches(category[place - 1], '\p{L}')
                THEN lower(category[place])
                ELSE upper(category[place])
           END
           FOR place IN generate_series(1, length(category))
       ], '') END AS category,
       price, in_stock,
       CASE WHEN price < 20 THEN 'Budget' WHEN price < 50 THEN 'Standard' ELSE 'Premium' END
           AS price_tier,
       CASE in_stock WHEN true THEN 'In Stock' WHEN false THEN 'Out of Stock' END AS availability
FROM raw_products
"""

TRANSACTION_PRODUCT_VIEW = f"""
SELECT sales.*, product_name, category, price_tier,
       strftime(transaction_date, '%Y-%m') AS month_year
FROM ({CLEAN_TRANSACTIONS}) AS sales
LEFT JOIN ({CLEAN_PRODUCTS}) AS products ON sales.product_id = products.product_id
"""

CATEGORY_LINES = f"""
SELECT sales.*, category AS product_category, strftime(transaction_date, '%Y-%m') AS month_year
FROM raw_transactions AS sales
JOIN ({CLEAN_PRODUCTS}) AS products ON sales.product_id = products.product_id
WHERE category IS NOT NULL AND transaction_date IS NOT NULL
"""

CATEGORY_MEASURES = """
coalesce(sum(amount), 0) AS total_sales,
avg(amount) AS average_sale,
count(amount) AS transaction_count,
count(DISTINCT transaction_id) AS unique_transaction_count
"""

SALES_BY_CATEGORY = f"""
SELECT product_category, month_year, {CATEGORY_MEASURES}
FROM ({CATEGORY_LINES})
GROUP BY ALL
ORDER BY month_year, product_category
"""

BUYER_TOTALS = f"""
SELECT customer_id,
       count(transaction_id) AS transaction_count,
       coalesce(sum(amount), 0) AS total_spend,
       avg(amount) AS average_spend,
       min(amount) AS min_spend,
       max(amount) AS max_spend,
       min(transaction_date) AS first_purchase_date,
       max(transaction_date) AS last_purchase_date,
       {floored_days_between("max(transaction_date)", "2024-01-31")} AS days_since_last_purchase
FROM raw_transactions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

CUSTOMER_SUMMARY = f"""
SELECT buyers.*, first_name, last_name, email, country, region, customer_segment
FROM ({BUYER_TOTALS}) AS buyers
LEFT JOIN ({ENRICH_CUSTOMERS}) AS customers ON buyers.customer_id = customers.customer_id
"""

RFM_SCORES = """
CASE WHEN days_since_last_purchase <= 10 THEN '3-Recent'
     WHEN days_since_last_purchase <= 20 THEN '2-Moderate'
     ELSE '1-Inactive'
END AS recency_score,
CASE WHEN transaction_count >= 15 THEN '3-Frequent'
     WHEN transaction_count >= 10 THEN '2-Regular'
     ELSE '1-Rare'
END AS frequency_score,
CASE WHEN total_spend >= 800 THEN '3-High'
     WHEN total_spend >= 500 THEN '2-Medium'
     ELSE '1-Low'
END AS monetary_score,
recency_score || '_' || frequency_score || '_' || monetary_score AS rfm_segment
"""

RFM_SEGMENTS = f"""
SELECT customer_id, days_since_last_purchase, transaction_count, total_spend, {RFM_SCORES}
FROM ({CUSTOMER_SUMMARY})
"""

PRODUCT_PERFORMANCE = f"""
SELECT totals.*, product_name, category, price_tier, availability,
       CASE WHEN category IS NOT NULL THEN
           rank() OVER (PARTITION BY category ORDER BY sales_count DESC)
           + (count(*) OVER (PARTITION BY category, sales_count) - 1) / 2
       END AS sales_rank_in_category,
       CASE WHEN category IS NOT NULL THEN
           total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY category), 0) * 100
       END AS percent_of_category_sales
FROM (
    SELECT product_id,
           count(transaction_id) AS sales_count,
           coalesce(sum(amount), 0) AS total_revenue,
           avg(amount) AS average_price
    FROM ({TRANSACTION_PRODUCT_VIEW})
    WHERE product_id IS NOT NULL
    GROUP BY product_id
) AS totals
LEFT JOIN ({CLEAN_PRODUCTS}) AS products ON totals.product_id = products.product_id
"""
