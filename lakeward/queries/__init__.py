"""Predefined jobs that run against a directory of source tables.

Every function takes ``(spark, source_dir)`` and returns a DataFrame. Jobs that write data also take
``lake_root``, which defaults to a new lake in the shared directory.

Each module has a companion ``_sql`` module with reference queries in plain DuckDB SQL. The tests
compare their results.
"""

JOB_MODULES = (
    "zones",
    "marts",
    "reports",
    "analyses",
    "deliveries",
    "incremental",
    "catalog",
    "lineage",
    "quality",
    "security",
)
