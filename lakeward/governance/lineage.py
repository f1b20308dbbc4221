"""Dataset lineage queries that support arbitrary depth and cyclic graphs.

The functions take edge records: the four ``EDGE_COLUMNS``, all non-null, plus ``logged_at``,
``transformation`` and ``record_id``. ``filter_complete_edges`` builds them from the edge log, and
``lakeward.governance.documents.lineage_records`` from the govern zone's documents.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    isnull,
    lit,
    lower,
    named_struct,
    nullifzero,
    posexplode,
    size,
    sort_array,
    try_element_at,
    when,
    zeroifnull,
)

from lakeward.functions.dates import timestamp_literal
from lakeward.governance.catalog import (
    DATASET_KEYS,
    get_latest_entries,
    get_last_write_times,
)
from lakeward.governance.documents import EDGE_COLUMNS
from lakeward.governance.policy import CLASSIFICATIONS
from lakeward.governance.quality import RUN_ORDER
from lakeward.operators import graph
from lakeward.operators.relational import (
    aggregate,
    all_not_null,
    get_latest_records,
    aggregate_non_null_keys,
)
from lakeward.sources.dataset import Zone
from lakeward.workspace import checkpoint


def filter_complete_edges(edge_log: DataFrame) -> DataFrame:
    """Return edge records for the log rows with a fully specified source and target."""
    return edge_log.select(
        col("source_ref.bucket_name").alias("source_bucket"),
        col("source_ref.object_name").alias("source_object"),
        col("target_ref.bucket_name").alias("target_bucket"),
        col("target_ref.object_name").alias("target_object"),
        "logged_at",
        "transformation",
        col("edge_id").alias("record_id"),
    ).filter(all_not_null(*EDGE_COLUMNS))


def current_edges(edge_records: DataFrame) -> DataFrame:
    """Return the latest record for each source-target pair."""
    return get_latest_records(
        edge_records, EDGE_COLUMNS, ["logged_at", "record_id"]
    ).drop("record_id")


def trace_upstream(edge_records: DataFrame, bucket: str, object_name: str) -> DataFrame:
    """Return all edges upstream of a dataset, deepest first. Direct sources have ``depth`` 1."""
    latest_edges = current_edges(edge_records).select(
        *_edge_endpoints(), "logged_at", "transformation"
    )
    edges = graph.materialize_edges(latest_edges)
    upstream = graph.shortest_distances(
        graph.reverse_edges(edges),
        _create_start_node(edge_records.sparkSession, bucket, object_name),
    )
    return (
        edges.join(upstream, col("dst") == col("node"))
        .select("src.*", "dst.*", col("distance") + 1, "logged_at", "transformation")
        .toDF(*EDGE_COLUMNS, "depth", "logged_at", "transformation")
        .orderBy(desc("depth"), *EDGE_COLUMNS)
    )


def find_downstream_impact(
    edge_records: DataFrame, entries: DataFrame, bucket: str, object_name: str
) -> DataFrame:
    """Return all other datasets downstream of the given dataset, with their owners."""
    downstream = graph.shortest_distances(
        _build_graph(edge_records),
        _create_start_node(edge_records.sparkSession, bucket, object_name),
    )
    owners = get_latest_entries(entries, "tags.data_owner").select(
        _node_struct(*DATASET_KEYS), "data_owner"
    )
    return (
        downstream.filter(col("distance") > 0)
        .join(owners, "node", "left")
        .select("node.*", "distance", "data_owner")
    )


def find_root_sources(edge_records: DataFrame, zone: str = Zone.ACCESS) -> DataFrame:
    """Pair each dataset in ``zone`` with its root sources: ancestors with no sources of their own.

    The graph is first pruned to the zone's ancestors, so roots propagate only along relevant edges.
    """
    edges = _get_upstream_edges(_build_graph(edge_records), zone)
    roots = _compute_in_degrees(edges).filter(col("source_count") == 0)
    reachable = graph.shortest_distances(
        edges, roots.select("node", col("node").alias("origin"))
    )
    return reachable.filter(_is_reached_in_zone(zone)).select(
        "node.object_name",
        col("origin.bucket_name").alias("origin_bucket"),
        col("origin.object_name").alias("origin_object"),
        "distance",
    )


def find_cycles(edge_records: DataFrame) -> DataFrame:
    """Return datasets in dependency cycles, labelled by the smallest member of their component."""
    members = graph.strongly_connected_components(_build_graph(edge_records))
    components = aggregate(
        members, ["component"], first=F.min("node"), group_size=count("*")
    )
    return members.join(checkpoint(components), "component").select(
        "node.*",
        col("first.bucket_name").alias("group_bucket"),
        col("first.object_name").alias("group_object"),
        "group_size",
    )


def compute_rebuild_order(edge_records: DataFrame) -> DataFrame:
    """Assign each dataset a topological level (``wave``) so it is rebuilt after all its sources.

    Datasets in or downstream of a cycle have a null wave. Self-loops are ignored.
    """
    edges = _build_graph(edge_records)
    in_degrees = _compute_in_degrees(edges)
    paths = graph.longest_paths(edges.filter(col("src") != col("dst")))
    wave = when(col("source_count") == 0, 0).otherwise(col("length"))
    return in_degrees.join(paths, "node", "left").select(
        "node.*", "source_count", wave.alias("wave")
    )


def propagate_classification(edge_records: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each catalogued dataset's declared and required classification.

    The required classification is the strictest among the dataset and all of its ancestors.
    """
    classifications = lit(list(CLASSIFICATIONS))
    level = array_position(classifications, lower("tags.data_classification")).cast(
        "int"
    )
    latest_entries = get_latest_entries(entries, nullifzero(level).alias("level"))
    declared_levels = checkpoint(
        latest_entries.select(_node_struct(*DATASET_KEYS), "level")
    )
    classified = declared_levels.filter(all_not_null("level")).toDF("node", "required")
    required_levels = graph.propagate_values(
        _build_graph(edge_records), classified, {"required": F.max}
    )
    return declared_levels.join(required_levels, "node", "left").select(
        *_catalog_key_columns(),
        try_element_at(classifications, col("level")).alias("own_class"),
        try_element_at(classifications, col("required")).alias("required_class"),
        (zeroifnull("required") > zeroifnull("level")).alias("needs_upgrade"),
    )


def find_failure_impact(
    edge_records: DataFrame, failing_datasets: DataFrame
) -> DataFrame:
    """The published datasets that derive from ``failing``, process-zone names in ``dataset``."""
    start_nodes = failing_datasets.select(_node_struct(lit(Zone.PROCESS), "dataset"))
    return (
        graph.count_reaching_sources(_build_graph(edge_records), start_nodes)
        .filter(_is_reached_in_zone(Zone.ACCESS))
        .select("node.object_name", "start_count", "distance")
        .toDF("object_name", "failing_sources", "nearest_distance")
    )


def find_stale_datasets(edge_records: DataFrame, entries: DataFrame) -> DataFrame:
    """Return catalogued datasets that have a more recently written upstream dataset."""
    edges = _build_graph(edge_records)
    write_times = checkpoint(
        get_last_write_times(entries).select(_node_struct(*DATASET_KEYS), "uploaded_at")
    )
    # The max includes the dataset's own write time, which the strict comparison below rules out.
    max_write_times = graph.propagate_values(
        edges, write_times.toDF("node", "newest_at"), {"newest_at": F.max}
    )
    source_write_times = edges.join(write_times.toDF("src", "source_at"), "src")
    direct_write_times = aggregate(
        source_write_times, [col("dst").alias("node")], direct_at=F.max("source_at")
    )
    uploaded_at = col("uploaded_at")
    return (
        write_times.join(max_write_times, "node")
        .filter(col("newest_at") > uploaded_at)
        .join(direct_write_times, "node", "left")
        .select(
            *_catalog_key_columns(),
            uploaded_at,
            col("newest_at").alias("newest_upstream_at"),
            coalesce(col("direct_at") > uploaded_at, lit(False)).alias("is_direct"),
        )
    )


def summarize_dataset_health(
    edge_records: DataFrame, entries: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each catalogued dataset's owner, classification and quality status.

    ``checks_failed`` counts the failures in the dataset's latest run, and is null if it has no
    runs. ``failing_sources`` is a sorted list of its failing ancestors at any depth.
    """
    failed_count = size(F.filter("checks", lambda check: ~check["passed"])).alias(
        "checks_failed"
    )
    outcomes = runs.filter(all_not_null("dataset")).select(
        _node_struct(lit(Zone.PROCESS), "dataset"), *RUN_ORDER, failed_count
    )
    latest_outcomes = checkpoint(get_latest_records(outcomes, ["node"], RUN_ORDER))
    failing_nodes = latest_outcomes.filter("checks_failed > 0").selectExpr(
        "node", "node.object_name AS source"
    )
    affected_nodes = graph.shortest_distances(
        _build_graph(edge_records), failing_nodes
    ).filter("distance > 0")
    failing_sources = aggregate(
        affected_nodes, ["node"], sources=sort_array(collect_list("source"))
    )

    tag_names = ("data_owner", "data_classification")
    latest_entries = get_latest_entries(
        entries, *[f"tags.{name}" for name in tag_names]
    )
    return (
        latest_entries.select(_node_struct(*DATASET_KEYS), *tag_names)
        .join(latest_outcomes, "node", "left")
        .join(failing_sources, "node", "left")
        .select(
            *_catalog_key_columns(),
            *tag_names,
            "checks_failed",
            coalesce("sources", array()).alias("failing_sources"),
        )
    )


def find_unused_datasets(
    edge_records: DataFrame,
    entries: DataFrame,
    requests: DataFrame,
    as_of: datetime,
    idle_days: int,
) -> DataFrame:
    """Return catalogued datasets with no direct or downstream reads in the last ``idle_days``."""
    is_read = (col("action_name") == "read") & (
        col("requested_at") < timestamp_literal(as_of)
    )
    key_columns = ("bucket_name", "object_name")
    last_reads = aggregate_non_null_keys(
        requests.filter(is_read), key_columns, last_read_at=F.max("requested_at")
    )
    read_times = checkpoint(
        last_reads.select(_node_struct(*key_columns), "last_read_at")
    )
    reversed_edges = graph.reverse_edges(_build_graph(edge_records))
    propagated_read_times = graph.propagate_values(
        reversed_edges,
        read_times.toDF("node", "last_needed_at"),
        {"last_needed_at": F.max},
    )

    idle_cutoff = timestamp_literal(as_of - timedelta(days=idle_days))
    return (
        get_latest_entries(entries, "row_count", "tags.data_owner")
        .select("*", _node_struct(*DATASET_KEYS))
        .join(read_times, "node", "left")
        .join(propagated_read_times, "node", "left")
        .filter(isnull("last_needed_at") | (col("last_needed_at") < idle_cutoff))
        .drop("node", "entry_id")
    )


def _get_upstream_edges(edges: DataFrame, zone: str) -> DataFrame:
    """Return the edges on any path into ``zone``."""
    targets = edges.select(col("dst").alias("node")).filter(
        col("node.bucket_name") == zone
    )
    ancestors = graph.shortest_distances(graph.reverse_edges(edges), targets.distinct())
    return graph.materialize_edges(
        edges.join(ancestors, col("dst") == col("node"), "semi")
    )


def _build_graph(edge_records: DataFrame) -> DataFrame:
    return graph.materialize_edges(edge_records.select(*_edge_endpoints()).distinct())


def _node_struct(
    bucket_col: Column | str, object_col: Column | str, alias: str = "node"
) -> Column:
    return named_struct(
        lit("bucket_name"), bucket_col, lit("object_name"), object_col
    ).alias(alias)


def _edge_endpoints() -> tuple[Column, Column]:
    return _node_struct(*EDGE_COLUMNS[:2], alias="src"), _node_struct(
        *EDGE_COLUMNS[2:], alias="dst"
    )


def _catalog_key_columns() -> tuple[Column, Column]:
    return col("node.bucket_name").alias("source_bucket"), col("node.object_name")


def _create_start_node(spark: SparkSession, bucket: str, object_name: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        _node_struct(lit(bucket), lit(object_name))
    )


def _compute_in_degrees(edges: DataFrame) -> DataFrame:
    """Return every ``node`` with its in-degree, excluding self-loops."""
    # The source is at position 0 and the target at position 1. A self-loop has only position 0.
    endpoint_array = array_distinct(array("src", "dst"))
    endpoints = edges.select(posexplode(endpoint_array).alias("is_fed", "node"))
    return aggregate(endpoints, ["node"], source_count=F.sum("is_fed"))


def _is_reached_in_zone(zone: str) -> Column:
    return (col("node.bucket_name") == zone) & (col("distance") > 0)
