"""Shared scratch space and small helpers for running jobs.

Intermediate results are written to the folder configured in ``spark.checkpoint.dir``. It is shared
by all executors, so losing an executor causes no data loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_JOBS_TOGETHER = 8

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared scratch folder, setting it as Spark's checkpoint directory if none is set.

    Local sessions fall back to a temporary folder. On a cluster, the folder must be configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="lakeward-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/lakeward-{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_and_measure(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and evaluate the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(frame.observe(observation, *metric_columns)), observation.get


def materialize_as_parquet(
    frame: DataFrame, partition_by: str | None = None
) -> DataFrame:
    """Write ``frame`` to the shared folder as Parquet and read it back.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics, which
    Spark uses to decide whether to broadcast it. The output folder is deleted when the application
    exits.
    """
    spark = frame.sparkSession
    folder = new_work_folder(spark, "table")
    frame.write.parquet(folder, partitionBy=partition_by)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(frame.schema).parquet(folder)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan with too few splits before expensive per-row processing.

    Scans with enough partitions for half the cores are unchanged, to avoid shuffling large inputs.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Spark recomputes any lost partitions."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all jobs to finish before raising the first exception, if any.
    """
    with ThreadPoolExecutor(max_workers=MAX_JOBS_TOGETHER) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
