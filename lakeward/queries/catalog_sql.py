"""DuckDB reference queries for the catalog jobs."""

from lakeward.queries.marts_sql import floored_days_between


def json_integer(key: str) -> str:
    """Build SQL that extracts ``key`` from ``content`` if it is a JSON integer, else NULL."""
    is_integer = f"json_type(content, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(content ->> '{key}' AS BIGINT) END"


def json_timestamp(key: str) -> str:
    """Build SQL that extracts ``key`` from ``content`` if it is an ISO timestamp, else NULL."""
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"
    value_expr = f"(content ->> '{key}')"
    return f"CASE WHEN regexp_full_match({value_expr}, '{pattern}') THEN TRY_CAST({value_expr} AS TIMESTAMP) END"


DOCUMENTS = """
SELECT document_id, doc_path, stored_at, split_part(doc_path, '/', 1) AS section,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*\\{') THEN body END AS content
FROM govern_documents
WHERE regexp_matches(doc_path, '^(metadata|lineage|quality)/')
"""

NAMED_ENTRIES = """
SELECT * FROM catalog_entries WHERE source_bucket IS NOT NULL AND object_name IS NOT NULL
"""

CURRENT_ENTRIES = f"""
{NAMED_ENTRIES}
QUALIFY row_number() OVER (
    PARTITION BY source_bucket, object_name ORDER BY uploaded_at DESC, entry_id DESC
) = 1
"""

EDGE_RECORDS = """
SELECT source_ref.bucket_name AS source_bucket, source_ref.object_name AS source_object,
       target_ref.bucket_name AS target_bucket, target_ref.object_name AS target_object,
       logged_at, transformation, edge_id AS record_id
FROM lineage_edges
WHERE source_bucket || source_object || target_bucket || target_object IS NOT NULL
"""

METADATA_CATALOG = f"""
SELECT coalesce(content ->> 'source_bucket', 'unknown') AS source_bucket,
       coalesce(content ->> 'object_name', 'unknown') AS object_name,
       document_id, stored_at,
       content ->> 'description' AS description,
       content ->> 'data_classification' AS data_classification,
       content ->> 'format' AS file_format,
       {json_integer("rows")} AS row_count,
       TRY_CAST(json_extract(content, '$.columns') AS VARCHAR[]) AS column_names
FROM ({DOCUMENTS})
WHERE section = 'metadata' AND content IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source_bucket, object_name ORDER BY stored_at DESC, document_id DESC
) = 1
"""

LOAD_CATALOG_DOCUMENTS = f"""
SELECT document_id AS entry_id,
       content ->> 'source_bucket' AS source_bucket,
       content ->> 'object_name' AS object_name,
       coalesce({json_timestamp("uploaded_at")}, stored_at) AS uploaded_at,
       content ->> 'format' AS file_format,
       {json_integer("rows")} AS row_count,
       [
           struct_pack(column_name := item.key, data_type := item.value)
           FOR item IN map_entries(json_extract(content, '$.column_types')::MAP(VARCHAR, VARCHAR))
       ] AS column_types,
       struct_pack(
           description := content ->> 'description',
           data_owner := content ->> 'data_owner',
           data_classification := content ->> 'data_classification',
           update_frequency := content ->> 'update_frequency',
           refresh_frequency := content ->> 'refresh_frequency'
       ) AS tags
FROM ({DOCUMENTS})
WHERE section = 'metadata' AND content IS NOT NULL
"""

DOCUMENT_EDGES = f"""
SELECT content ->> '$.source.bucket' AS source_bucket,
       content ->> '$.source.object' AS source_object,
       content ->> '$.target.bucket' AS target_bucket,
       content ->> '$.target.object' AS target_object,
       stored_at AS logged_at, content ->> 'transformation' AS transformation,
       document_id AS record_id
FROM ({DOCUMENTS})
WHERE section = 'lineage'
  AND source_bucket || source_object || target_bucket || target_object IS NOT NULL
"""

REJECTED_DOCUMENTS = f"""
SELECT section, document_id, doc_path, stored_at,
       CASE WHEN content IS NULL THEN 'unreadable' ELSE 'incomplete' END AS problem
FROM ({DOCUMENTS})
WHERE content IS NULL
   OR section = 'lineage' AND document_id NOT IN (SELECT record_id FROM ({DOCUMENT_EDGES}))
   OR section = 'quality' AND (content ->> 'dataset') || (content ->> 'timestamp') IS NULL
"""

UPSERT_CATALOG = """
SELECT *
FROM (
    SELECT coalesce(source_bucket, 'unknown') AS source_bucket,
           coalesce(object_name, 'unknown') AS object_name,
           entry_id, uploaded_at, file_format, row_count,
           len(column_types)::INTEGER AS column_count,
           tags.data_owner, tags.data_classification
    FROM catalog_entries
)
QUALIFY row_number() OVER (
    PARTITION BY source_bucket, object_name ORDER BY uploaded_at DESC, entry_id DESC
) = 1
"""

SCHEMA_DRIFT = f"""
WITH writes AS (
    SELECT *, lag(entry_id) OVER (
        PARTITION BY source_bucket, object_name ORDER BY uploaded_at, entry_id
    ) AS previous_id
    FROM ({NAMED_ENTRIES})
    WHERE column_types IS NOT NULL
),
listed AS (
    SELECT entry_id, item.column_name, item.data_type
    FROM (
        SELECT entry_id, unnest(column_types) AS item, generate_subscripts(column_types, 1) AS place
        FROM writes
    )
    WHERE item.column_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entry_id, item.column_name ORDER BY place) = 1
),
earlier AS (
    SELECT writes.entry_id, column_name, data_type
    FROM writes JOIN listed ON listed.entry_id = previous_id
)
SELECT entry_id, column_name, source_bucket, object_name, uploaded_at,
       CASE WHEN earlier.entry_id IS NULL THEN 'added'
            WHEN listed.entry_id IS NULL THEN 'removed'
            WHEN earlier.data_type IS DISTINCT FROM listed.data_type THEN 'retyped'
       END AS change_type,
       earlier.data_type AS old_type, listed.data_type AS new_type
FROM earlier FULL JOIN listed USING (entry_id, column_name) JOIN writes USING (entry_id)
WHERE previous_id IS NOT NULL AND change_type IS NOT NULL
"""

DATASET_FRESHNESS = f"""
SELECT source_bucket, object_name,
       lower(coalesce(tags.update_frequency, tags.refresh_frequency)) AS frequency,
       uploaded_at,
       uploaded_at + to_days(CASE frequency WHEN 'daily' THEN 1 ELSE 7 END) AS due_at,
       due_at < TIMESTAMP '2024-02-01' AS is_overdue,
       CASE WHEN is_overdue THEN {floored_days_between("due_at", "2024-02-01")} ELSE 0 END AS days_overdue
FROM ({CURRENT_ENTRIES})
WHERE frequency IN ('daily', 'weekly')
"""

ROW_COUNT_ANOMALIES = f"""
SELECT *, CASE WHEN row_count < baseline / 2 THEN 'drop' ELSE 'jump' END AS direction
FROM (
    SELECT entry_id, source_bucket, object_name, uploaded_at, row_count,
           median(row_count) OVER last_five AS baseline
    FROM ({NAMED_ENTRIES})
    WHERE row_count IS NOT NULL
    WINDOW last_five AS (
        PARTITION BY source_bucket, object_name ORDER BY uploaded_at, entry_id
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER last_five >= 2
)
WHERE row_count < baseline / 2 OR row_count > baseline * 2
"""

GOVERNANCE_GAPS = f"""
WITH catalogued AS (
    SELECT source_bucket AS bucket_name, object_name, tags FROM ({CURRENT_ENTRIES})
),
edges AS ({EDGE_RECORDS}),
targets AS (SELECT target_bucket AS bucket_name, target_object AS object_name FROM edges),
ends AS (FROM targets UNION SELECT source_bucket, source_object FROM edges)
SELECT bucket_name, object_name, 'uncatalogued' AS gap
FROM ends ANTI JOIN catalogued USING (bucket_name, object_name)
WHERE (bucket_name, object_name) <> ('multiple', 'multiple')
UNION
SELECT bucket_name, object_name, 'no_lineage'
FROM catalogued ANTI JOIN targets USING (bucket_name, object_name)
WHERE bucket_name IN ('process-zone', 'access-zone')
UNION
SELECT target_bucket, target_object, 'placeholder_source'
FROM edges WHERE source_bucket = 'multiple' AND source_object = 'multiple'
UNION
SELECT bucket_name, object_name, 'no_owner' FROM catalogued WHERE tags.data_owner IS NULL
UNION
SELECT bucket_name, object_name, 'unclassified'
FROM catalogued WHERE tags.data_classification IS NULL
UNION
SELECT bucket_name, object_name, 'never_checked'
FROM catalogued ANTI JOIN quality_runs ON dataset = object_name
WHERE bucket_name = 'process-zone'
"""

SENSITIVE_COLUMN_SCAN = f"""
SELECT source_bucket, object_name,
       list_sort(list_distinct([
           lower(item.column_name) FOR item IN column_types
           IF lower(item.column_name) IN ('email', 'phone', 'address')
       ])) AS sensitive_columns,
       lower(tags.data_classification) AS classification,
       coalesce(classification NOT IN ('confidential', 'restricted'), true) AS is_underclassified
FROM ({CURRENT_ENTRIES})
WHERE len(sensitive_columns) > 0
"""
