"""DuckDB SQL equivalents of the lineage jobs, based on all-pairs shortest paths."""

from lakeward.queries.catalog_sql import CURRENT_ENTRIES, DOCUMENT_EDGES, EDGE_RECORDS


def build_paths_cte(edge_records_sql: str) -> str:
    """Build a WITH clause defining ``edges`` and ``paths`` (length >= 1) from edge records."""
    return f"""
    WITH RECURSIVE edges AS (
        SELECT DISTINCT [source_bucket, source_object] AS src, [target_bucket, target_object] AS dst
        FROM ({edge_records_sql})
    ),
    paths(src, dst, distance) USING KEY (src, dst) AS (
        SELECT src, dst, 1 FROM edges
        UNION ALL
        SELECT DISTINCT paths.src, edges.dst, paths.distance + 1
        FROM paths
        JOIN edges ON edges.src = paths.dst
        ANTI JOIN recurring.paths AS known ON known.src = paths.src AND known.dst = edges.dst
    )
    """


_PATHS = build_paths_cte(EDGE_RECORDS)
_EDGE_NAMES = "source_bucket, source_object, target_bucket, target_object"
_CATALOGUED = f"SELECT *, [source_bucket, object_name] AS node FROM ({CURRENT_ENTRIES})"

RECORD_LINEAGE = f"""
SELECT {_EDGE_NAMES}, logged_at, transformation
FROM (
    SELECT *, false AS from_document FROM ({EDGE_RECORDS})
    UNION ALL
    SELECT *, true FROM ({DOCUMENT_EDGES})
)
QUALIFY row_number() OVER (
    PARTITION BY {_EDGE_NAMES} ORDER BY logged_at DESC, from_document DESC, record_id DESC
) = 1
"""

TRACED_DATASET = "['access-zone', 'analytics/customer_summary.parquet']"

TRACE_LINEAGE = f"""
{_PATHS},
upstream AS (
    SELECT src AS node, distance FROM paths WHERE dst = {TRACED_DATASET} AND src <> dst
    UNION ALL
    SELECT {TRACED_DATASET}, 0
)
SELECT {_EDGE_NAMES}, distance + 1 AS depth, logged_at, transformation
FROM ({EDGE_RECORDS}) JOIN upstream ON node = [target_bucket, target_object]
QUALIFY row_number() OVER (PARTITION BY {_EDGE_NAMES} ORDER BY logged_at DESC, record_id DESC) = 1
ORDER BY depth DESC, {_EDGE_NAMES}
"""

LINEAGE_IMPACT = f"""
{_PATHS}
SELECT dst[1] AS bucket_name, dst[2] AS object_name, distance, tags.data_owner
FROM paths LEFT JOIN ({_CATALOGUED}) ON node = dst
WHERE src = ['raw-ingestion-zone', 'crm/customers.csv'] AND src <> dst
"""

LINEAGE_ORIGINS = f"""
{_PATHS}
SELECT dst[2] AS object_name, src[1] AS origin_bucket, src[2] AS origin_object, distance
FROM paths ANTI JOIN (SELECT dst AS fed FROM edges WHERE src <> dst) ON fed = src
WHERE dst[1] = 'access-zone' AND src <> dst
"""

LINEAGE_CYCLES = f"""
{_PATHS}
SELECT node[1] AS bucket_name, node[2] AS object_name,
       smallest[1] AS group_bucket, smallest[2] AS group_object, group_size
FROM (
    SELECT there.src AS node, min(there.dst) AS smallest, count(*) AS group_size
    FROM paths AS there JOIN paths AS back ON back.src = there.dst AND back.dst = there.src
    GROUP BY ALL
)
"""

LINEAGE_REBUILD_ORDER = f"""
{_PATHS},
feeds AS (SELECT * FROM edges WHERE src <> dst),
datasets AS (
    SELECT node, count(feeds.src) AS source_count
    FROM (SELECT src AS node FROM edges UNION SELECT dst FROM edges) LEFT JOIN feeds ON dst = node
    GROUP BY node
),
circular AS (
    SELECT there.src
    FROM feeds AS there JOIN paths AS back ON back.src = there.dst AND back.dst = there.src
),
open_feeds AS (
    SELECT * FROM feeds ANTI JOIN (SELECT dst FROM paths SEMI JOIN circular USING (src)) USING (dst)
),
walks(node, wave) AS (
    SELECT node, 0 FROM datasets WHERE source_count = 0
    UNION
    SELECT dst, wave + 1 FROM walks JOIN open_feeds ON src = node
)
SELECT node[1] AS bucket_name, node[2] AS object_name, source_count, max(wave) AS wave
FROM datasets LEFT JOIN walks USING (node)
GROUP BY node, source_count
"""

_CLASSES = "['public', 'internal', 'confidential', 'restricted']"

INHERITED_CLASSIFICATION = f"""
{_PATHS},
own AS (
    SELECT *, list_position({_CLASSES}, lower(tags.data_classification)) AS level
    FROM ({_CATALOGUED})
),
inherited AS (SELECT dst, max(level) AS upstream FROM paths JOIN own ON node = src GROUP BY dst)
SELECT source_bucket, object_name,
       {_CLASSES}[level] AS own_class,
       {_CLASSES}[greatest(level, upstream)] AS required_class,
       coalesce(upstream, 0) > coalesce(level, 0) AS needs_upgrade
FROM own LEFT JOIN inherited ON dst = node
"""

QUALITY_FAILURE_IMPACT = f"""
{_PATHS},
last_runs AS (
    SELECT * FROM quality_runs WHERE dataset IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY checked_at DESC, run_id DESC) = 1
)
SELECT dst[2] AS object_name, count(*) AS failing_sources, min(distance) AS nearest_distance
FROM paths JOIN last_runs ON src = ['process-zone', dataset]
WHERE dst[1] = 'access-zone' AND list_contains([item.passed FOR item IN checks], false)
GROUP BY dst
"""

STALE_DATASETS = f"""
{_PATHS},
catalogued AS ({_CATALOGUED})
SELECT own.source_bucket, own.object_name, own.uploaded_at,
       max(upstream.uploaded_at) AS newest_upstream_at, min(distance) = 1 AS is_direct
FROM paths
JOIN catalogued AS own ON own.node = dst
JOIN catalogued AS upstream ON upstream.node = src
WHERE upstream.uploaded_at > own.uploaded_at
GROUP BY ALL
"""

UNUSED_DATASETS = f"""
{_PATHS},
reads AS (
    SELECT [bucket_name, object_name] AS node, max(requested_at) AS last_read_at
    FROM access_requests
    WHERE action_name = 'read' AND requested_at < TIMESTAMP '2024-02-01'
    GROUP BY ALL
),
below AS (
    SELECT src AS node, max(last_read_at) AS read_below_at
    FROM paths JOIN reads ON reads.node = dst
    GROUP BY src
)
SELECT source_bucket, object_name, uploaded_at, row_count, tags.data_owner AS data_owner,
       last_read_at, greatest(last_read_at, read_below_at) AS last_needed_at
FROM ({_CATALOGUED}) LEFT JOIN reads USING (node) LEFT JOIN below USING (node)
WHERE (last_needed_at >= TIMESTAMP '2023-11-03') IS NOT TRUE
"""
