"""DuckDB SQL equivalents of the retention and access control jobs."""

from lakeward.queries.catalog_sql import CURRENT_ENTRIES

MASK_CONFIDENTIAL = "SELECT * REPLACE (NULL::VARCHAR AS email) FROM raw_customers"

DATASET_RETENTION = f"""
SELECT source_bucket, object_name, uploaded_at,
       CASE WHEN regexp_full_match(retention_policy, '[0-9]{{1,3}} (days|years)')
            THEN uploaded_at + TRY_CAST(retention_policy AS INTERVAL)
       END AS expires_at,
       CASE WHEN expires_at < TIMESTAMP '2024-02-01' THEN 'expired'
            WHEN expires_at >= TIMESTAMP '2024-02-01' THEN 'retained'
            WHEN retention_policy = 'permanent' THEN 'permanent'
            ELSE 'no_policy'
       END AS status
FROM ({CURRENT_ENTRIES}) LEFT JOIN zone_policies ON bucket_name = source_bucket
"""

ROW_RETENTION = """
SELECT bucket_name, strftime(received_at, '%Y-%m') AS received_month,
       count(*) FILTER (kept_until < TIMESTAMP '2024-02-01') AS expired_rows,
       count(*) FILTER (kept_until >= TIMESTAMP '2024-02-01') AS retained_rows,
       retained_rows = 0 AS fully_expired,
       min(kept_until) FILTER (kept_until >= TIMESTAMP '2024-02-01') AS next_expiry_at
FROM (
    SELECT 'raw-ingestion-zone' AS bucket_name, received_at,
           received_at + INTERVAL 90 DAY AS kept_until
    FROM raw_transactions
    UNION ALL
    SELECT 'process-zone', received_at, received_at + INTERVAL 180 DAY FROM raw_transactions
)
GROUP BY bucket_name, received_month
"""

_GRANTS = """
SELECT bucket_name, 'read' AS action_name, unnest(read_roles) AS role_name FROM zone_policies
UNION SELECT bucket_name, 'write', unnest(write_roles) FROM zone_policies
UNION SELECT bucket_name, 'delete', unnest(delete_roles) FROM zone_policies
"""

_MEMBERSHIPS = (
    "SELECT DISTINCT role_name, unnest(members) AS member_name FROM policy_roles"
)

EFFECTIVE_PERMISSIONS = f"""
SELECT member_name, bucket_name, action_name, list(role_name ORDER BY role_name) AS via_roles
FROM ({_GRANTS}) JOIN ({_MEMBERSHIPS}) USING (role_name)
WHERE member_name IS NOT NULL
GROUP BY ALL
"""

POLICY_GAPS = f"""
SELECT *
FROM (
    SELECT 'undefined_role' AS finding, role_name AS subject, NULL::BIGINT AS request_count
    FROM ({_GRANTS}) ANTI JOIN policy_roles USING (role_name)
    UNION
    SELECT 'empty_role', role_name, NULL
    FROM policy_roles WHERE coalesce(list_count(members), 0) = 0
    UNION
    SELECT 'unused_role', role_name, NULL FROM policy_roles ANTI JOIN ({_GRANTS}) USING (role_name)
    UNION
    SELECT 'unknown_member', member_name, count(DISTINCT request_id)
    FROM access_requests ANTI JOIN ({_MEMBERSHIPS}) USING (member_name)
    GROUP BY member_name
    UNION
    SELECT 'unknown_bucket', bucket_name, count(DISTINCT request_id)
    FROM access_requests ANTI JOIN zone_policies USING (bucket_name)
    GROUP BY bucket_name
)
WHERE subject IS NOT NULL
"""

AUDIT_ACCESS = f"""
SELECT DISTINCT request_id, requested_at, member_name, bucket_name, action_name,
       via_roles IS NOT NULL AS allowed,
       CASE WHEN allowed THEN NULL
            WHEN (bucket_name IN (SELECT bucket_name FROM zone_policies)) IS NOT TRUE
                THEN 'unknown_bucket'
            WHEN (action_name IN ('read', 'write', 'delete')) IS NOT TRUE THEN 'unknown_action'
            WHEN (member_name IN (SELECT member_name FROM ({_MEMBERSHIPS}))) IS NOT TRUE
                THEN 'unknown_member'
            ELSE 'not_granted'
       END AS denial_reason
FROM access_requests
LEFT JOIN ({EFFECTIVE_PERMISSIONS}) USING (member_name, bucket_name, action_name)
"""

RESTRICTED_ACCESS_AUDIT = """
SELECT request_id, requested_at, user_name, bucket_name, requests.object_name, action_name, entry_id
FROM access_requests AS requests
JOIN catalog_entries AS entries
    ON source_bucket = bucket_name
   AND entries.object_name = requests.object_name
   AND uploaded_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY uploaded_at DESC, entry_id DESC) = 1
    AND lower(tags.data_classification) = 'restricted'
"""

ZONE_USAGE = """
SELECT *,
       total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY month_year, bucket_name), 0) * 100
           AS percent_of_zone_bytes
FROM (
    SELECT strftime(requested_at, '%Y-%m') AS month_year, bucket_name, member_name,
           count(*) AS request_count,
           count(DISTINCT user_name) AS user_count,
           count(DISTINCT object_name) AS dataset_count,
           coalesce(sum(byte_count), 0)::BIGINT AS total_bytes
    FROM (SELECT DISTINCT * FROM access_requests)
    GROUP BY ALL
)
"""

DATASET_CONTROLS = f"""
SELECT source_bucket, object_name, classification, access_restriction,
       CASE WHEN classification <> 'public' OR source_bucket IN (
                'raw-ingestion-zone', 'process-zone', 'access-zone',
                'govern-zone-metadata', 'govern-zone-security'
            ) THEN 'required'
            WHEN classification = 'public' THEN 'optional'
       END AS encryption,
       coalesce(fields, []) AS mask_fields,
       (classification = 'restricted') IS TRUE AS audit_required
FROM ({CURRENT_ENTRIES})
LEFT JOIN (
    VALUES ('public', 'none', []),
           ('internal', 'authenticated_users', []),
           ('confidential', 'authorized_roles', ['email', 'phone', 'address']),
           ('restricted', 'explicit_grants',
            ['personal_identifiers', 'financial_data', 'health_data'])
) AS classes(classification, access_restriction, fields)
    ON classification = lower(tags.data_classification)
"""

ERASURE_AUDIT = """
WITH erased AS (
    SELECT customer_id, changed_at AS erased_at
    FROM crm_updates
    WINDOW newest_first AS (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC)
    QUALIFY is_deleted AND row_number() OVER newest_first = 1
),
lines AS (
    SELECT file_id, uploaded_at,
           CASE WHEN json_type(TRY_CAST(line AS JSON)) = 'OBJECT'
                THEN TRY_CAST(line AS JSON) ->> 'customer_id'
                ELSE regexp_extract_all(line, '"customer_id" *: *"([^"]*)"', 1)[1]
           END AS customer_id
    FROM landing_files, unnest(string_split(body, chr(10))) AS split(line)
    WHERE object_name LIKE 'crm/%.jsonl'
)
SELECT customer_id, erased_at,
       (SELECT count(*) FROM raw_customers WHERE customer_id = erased.customer_id) AS extract_rows,
       count(file_id) AS delivered_lines,
       list_sort(list_distinct(list(file_id))) AS file_ids,
       (max(uploaded_at) > erased_at) IS TRUE AS delivered_after_erasure
FROM erased LEFT JOIN lines USING (customer_id)
GROUP BY erased.customer_id, erased_at
HAVING count(file_id) > 0 OR customer_id IN (SELECT customer_id FROM raw_customers)
"""
