"""Spark session setup, and the shared scratch folder for intermediate data that must survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillwise.errors import MissingInputError

# Split skewed join partitions at lower thresholds, even if a later aggregation could reuse the join's partitioning.
# Use small Arrow batches, since files and long strings expand several times over when decoded in Python.
# Keep streaming state on disk in RocksDB, since it grows with the size of the retail chain.
RUNTIME_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_JOBS = 8
REPARTITION_BYTES_PER_TASK = 16 * 2**20

_folder_lock = threading.Lock()
_staged_paths: ContextVar[list[str]] = ContextVar("staged_in_block")


def build_session(
    app_name: str = "tillwise", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster sizing come from `spark-submit` or from `settings`."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults that the jobs rely on, without overriding explicitly set values."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def tuned(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_scratch_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    context = spark.sparkContext
    with _folder_lock:
        if context.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None and not context.master.startswith("local"):
                raise MissingInputError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            context.setCheckpointDir(checkpoint_dir or _get_process_temp_folder())
    return context.getCheckpointDir()


def _get_process_temp_folder() -> str:
    temp_folder = tempfile.mkdtemp(prefix="tillwise-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch folder."""
    return f"{get_scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate to the scratch folder so that downstream branches do not recompute it."""
    get_scratch_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet. Prefer this to `checkpoint` for a large table, or one joined to a large table.

    Later reads get column pruning and predicate pushdown. Spark also sees the table's actual size, so it broadcasts
    a small table without starting to shuffle the other side. The files are deleted when the enclosing
    `releasing_staged` block exits, or otherwise when the application ends.
    """
    path = new_scratch_path(df.sparkSession, "staged")
    _staged_paths.get([]).append(path)
    df.write.mode("errorifexists").parquet(path)
    file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_staged(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit, even after an error. They cannot be read afterwards."""
    paths: list[str] = []
    token = _staged_paths.set(paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `build`, then delete the intermediate tables that it staged."""
    with releasing_staged(spark):
        result = stage(build())
        path = _staged_paths.get().pop()
    _staged_paths.get([]).append(path)
    return result


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the default parallelism, or an explicitly set `spark.sql.shuffle.partitions` if that is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
        spark.sparkContext.defaultParallelism,
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame. It is reliable for materialised data but far too high after a join."""
    return df._jdf.queryExecution().analyzed().stats().sizeInBytes()


def repartition_for_compute(
    df: DataFrame, *keys: str, size_bytes: int = 0
) -> DataFrame:
    """Hash-partition rows across all cores for compute-heavy work on small inputs, which AQE would otherwise coalesce.

    If `size_bytes` is given, large inputs get more partitions than there are cores.
    """
    return df.repartition(
        max(
            get_shuffle_partition_count(df.sparkSession),
            size_bytes // REPARTITION_BYTES_PER_TASK,
        ),
        *keys,
    )


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, or 0 if it is not file-backed."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.stats().sizeInBytes()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, in the caller's job group and context, and return their results."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
