"""Helpers for starting streaming jobs on a lake and feeding them from files.

Spark checkpoints each job's offsets and state alongside the lake's control files, and replays an
interrupted batch on restart. Jobs pass each batch's ``Load`` to the lake to make writes idempotent.

No job uses a watermark: point-of-sale data can arrive weeks late, and every sale must be counted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeward.operators.changes import find_new_rows
from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.formats import normalize_format, get_external_read_options
from lakeward.sources.lake import Lake
from lakeward.sources.versions import CONTROL_FOLDER, Load

_LOAD_NAME = "stream"

Job = Callable[[Lake, DataFrame], StreamingQuery]
"""A function that starts a streaming job on a lake, given its input stream."""


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read files arriving in a folder as a stream, passing ``options`` to Spark's file source."""
    read_options = {**get_external_read_options(file_format), **options}
    return spark.readStream.load(
        input_dir, normalize_format(file_format), schema, **read_options
    )


def start_job(
    lake: Lake,
    dataset: Dataset,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, Load], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the job that maintains ``dataset``.

    With a trigger ``interval`` such as ``"5 minutes"``, the job runs until stopped. Without one, it
    processes all available data and terminates. A job whose checkpoint was lost fails, since it
    would otherwise treat new batches as already applied and skip them.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if lake.version(dataset).includes(Load(_LOAD_NAME, batch_id + 1)):
            raise RuntimeError(
                f"{dataset.path} holds later batches than its job has progress for"
            )
        apply_batch(batch_df, Load(_LOAD_NAME, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .trigger(**trigger)
        .start(
            checkpointLocation=lake.storage.uri(
                f"{CONTROL_FOLDER}/{dataset.path}/progress"
            )
        )
    )


def make_inbox_dataset(job_name: str, source: Dataset | None = None) -> Dataset:
    """Define a job's append-only raw input dataset, inheriting stewardship tags from ``source``."""
    stewardship = source.stewardship if source else {}
    tags = {
        **stewardship,
        "description": f"Rows for the {job_name} job",
        "append_only": True,
    }
    return Dataset(Zone.RAW, f"inbox/{job_name}.parquet", tags=tags)


def deliver_and_process(lake: Lake, inbox: Dataset, job: Job, df: DataFrame) -> None:
    """Atomically append ``df`` to the job's ``inbox``, then run the job to completion."""
    if not (lake.exists(inbox) and df.isEmpty()):
        lake.append(df, inbox)
        _drain_inbox(lake, inbox, job)


def find_undelivered_rows(
    lake: Lake,
    inbox: Dataset,
    job: Job,
    history_df: DataFrame,
    timestamp_column: str,
    sink: Dataset | None = None,
) -> DataFrame:
    """Return the rows of ``history_df`` that the job has not yet received.

    Rows are compared by content within each day of ``timestamp_column``, so the result doesn't
    depend on file layout. An interrupted job drains its inbox first. If the job stores all rows
    unchanged in a dataset that has other writers, pass it as ``sink`` to compare against it instead.
    """
    if lake.exists(inbox):
        _drain_inbox(lake, inbox, job)
    ingested_dataset = sink or inbox
    if not lake.exists(ingested_dataset):
        return history_df
    return find_new_rows(
        history_df,
        lake.read(ingested_dataset),
        col(timestamp_column).cast("date").cast("string"),
    )


def _drain_inbox(lake: Lake, inbox: Dataset, job: Job) -> None:
    schema = lake.recover(inbox).schema
    job(
        lake, read_file_stream(lake.spark, lake.storage.uri(inbox.path), schema)
    ).awaitTermination()
