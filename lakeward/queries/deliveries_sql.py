"""DuckDB SQL equivalents of the file audit jobs."""

CSV_ROUND_TRIP = "SELECT * FROM raw_customers"

FILE_MANIFEST = """
SELECT bucket_name AS source_bucket, object_name, uploaded_at,
       strlen(body) AS file_size, sha256(body) AS file_hash,
       count(*) OVER (PARTITION BY bucket_name, object_name) AS upload_count,
       body <> lead(body) OVER newest_first AS content_changed
FROM landing_files
WINDOW newest_first AS (
    PARTITION BY bucket_name, object_name ORDER BY uploaded_at DESC, file_id DESC
)
QUALIFY row_number() OVER newest_first = 1
"""

ZONE_INVENTORY = f"""
SELECT bucket_name, prefix,
       count(object_name) AS object_count,
       coalesce(sum(file_size), 0)::BIGINT AS total_bytes,
       max(uploaded_at) AS last_uploaded_at,
       count(object_name) = 0 AS is_empty
FROM (SELECT DISTINCT bucket_name, unnest(['sales/', 'crm/', 'inventory/']) AS prefix
      FROM landing_files)
LEFT JOIN ({FILE_MANIFEST}) ON source_bucket = bucket_name AND starts_with(object_name, prefix)
GROUP BY bucket_name, prefix
"""
