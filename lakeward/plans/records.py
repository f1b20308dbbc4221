"""Maintain the govern zone's metadata tables and export its records for external tools."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakeward.governance import catalog, documents, lineage
from lakeward.operators.changes import Upsert
from lakeward.plans.govern import Documents, parse_documents
from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.lake import Lake
from lakeward.sources.listing import get_executor_file_system
from lakeward.workspace import (
    repartition_small_scan,
    materialize_as_parquet,
    cached,
    run_concurrently,
)


def _metadata_table(name: str, description: str, upsert: Upsert) -> Dataset:
    tags = {"description": description}
    return Dataset(Zone.METADATA, f"tables/{name}.parquet", upsert=upsert, tags=tags)


CURRENT_CATALOG = _metadata_table(
    "current_catalog",
    "Each dataset's current catalog entry",
    Upsert(catalog.DATASET_KEYS, catalog.WRITE_ORDER),
)
# Keep the latest record per edge. On a timestamp tie, documents take precedence over log rows.
CURRENT_EDGES = _metadata_table(
    "current_edges",
    "The latest record of each lineage edge",
    Upsert(documents.EDGE_COLUMNS, ["logged_at", "from_document", "record_id"]),
)
REJECTED_LINEAGE = _metadata_table(
    "rejected_lineage",
    "Lineage documents that gave no edge",
    Upsert(["document_id", "doc_path"], ["stored_at"]),
)


def upsert_catalog(lake: Lake, entries: DataFrame) -> None:
    """Upsert entries into the current catalog, ignoring stale and duplicate entries."""
    lake.upsert(catalog.flatten_entries(entries), CURRENT_CATALOG)


def upsert_logged_edges(lake: Lake, edge_log: DataFrame) -> None:
    """Upsert edge log rows into the current edges."""
    _upsert_edges(lake, lineage.filter_complete_edges(edge_log), from_document=False)


def upsert_lineage_documents(lake: Lake, source: Documents = None) -> None:
    """Upsert lineage documents into the current edges, and record any rejected documents."""
    with cached(parse_documents(lake, source, "lineage")) as parsed_docs:
        run_concurrently(
            lake.spark,
            lambda: _upsert_edges(
                lake, documents.lineage_records(parsed_docs), from_document=True
            ),
            lambda: lake.upsert(
                documents.rejected_documents(parsed_docs), REJECTED_LINEAGE
            ),
        )


def export_quality_runs(lake: Lake, runs: DataFrame) -> DataFrame:
    """Write each run as ``quality/run-ID.json`` in the govern zone, and return the documents.

    Files are written on the executors. File names are deterministic, so repeated exports and task
    retries don't create duplicates.
    """
    fs, root = get_executor_file_system(lake.storage)
    output_dir = f"{root}/{Zone.METADATA}/quality"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs.create_dir(output_dir)
        for batch in batches:
            for run_id, body in zip(batch["run_id"], batch["body"]):
                with fs.open_output_stream(f"{output_dir}/run-{run_id}.json") as stream:
                    stream.write(body.as_buffer())
            yield batch

    serialized_df = documents.serialize_quality_runs(repartition_small_scan(runs))
    return materialize_as_parquet(
        serialized_df.mapInArrow(write_partition, serialized_df.schema)
    )


def export_quality_bundles(runs: DataFrame, output_dir: str) -> None:
    """Write quality runs as JSON Lines to a new ``output_dir`` to avoid many small files."""
    documents.serialize_quality_runs(runs).select("body").write.text(output_dir)


def _upsert_edges(lake: Lake, records: DataFrame, from_document: bool) -> None:
    lake.upsert(records.withColumn("from_document", lit(from_document)), CURRENT_EDGES)
