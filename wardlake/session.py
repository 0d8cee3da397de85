"""Spark session configuration and helpers for materializing intermediate results in shared storage."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The legacy INT96 default has no statistics, which prevents data skipping on ingestion time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing a Python call site for each expression takes longer than planning most of these queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Long-running streams create a checkpoint per batch, so let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load run generates more classes than the default codegen cache holds, so every run would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state has one row per distinct text, including free-text notes, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

SPLITS_PER_CORE = 6


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Query results do not depend on these settings."""
    builder = SparkSession.builder.appName("wardlake").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily raise the minimum partition count so that large scans have several splits per core.

    Documents compress so well that a default-sized split takes minutes, leaving most cores idle behind stragglers.
    """
    name = "spark.sql.files.minPartitionNum"
    min_partitions = SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    return setting(
        spark, name, max(min_partitions, int(spark.conf.get(name, None) or 0))
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="wardlake-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, pinning their partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder and read them back.

    Unlike a checkpoint, files have a known size. Spark compares it with the broadcast threshold when planning
    a join, which avoids shuffling a large table to join it with a result that turned out to be small.
    """
    path = new_work_folder(rows.sparkSession, "scratch")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame. Unlike ``createDataFrame``, this starts no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. Waits for all of them, then raises the first failure, if any."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
