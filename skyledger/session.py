"""Spark session configuration, and shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.sources.folders import Folder

TASK_SIZES = {
    # Weather rows take a few bytes each in Parquet and a dozen in a shuffle, but hundreds in a task's memory.
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # A task that writes at most this many partitions can skip sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One skewed location may account for a third of a table, so splitting its partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **TASK_SIZES,
    # Listing a few months of partition directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # One daily run generates more classes than the default codegen cache holds; streaming sessions should share them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_DROP_USED_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COALESCE_SHUFFLES = "spark.sql.adaptive.coalescePartitions.enabled"
_ESTIMATED_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"
_MEASURED_BROADCAST = "spark.sql.adaptive.autoBroadcastJoinThreshold"

# Step tables (materialized intermediate results) owned by the innermost active scope, keyed by path.
_OWNED_STEPS: ContextVar[dict[str, DataFrame | None]] = ContextVar("owned_steps")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with the recommended settings."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (
        SparkSession.getActiveSession()
        or (builder.master(master) if master else builder).getOrCreate()
    )


def configure_task_sizes(spark: SparkSession) -> None:
    """Apply the ``TASK_SIZES`` settings that an externally created session has not already set."""
    for key, value in TASK_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skyledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, codec: str | None = None) -> DataFrame:
    """Truncate the lineage of ``frame`` by writing it as Parquet to the shared directory and reading it back.

    Unlike ``DataFrame.checkpoint``, this compresses well, allows column pruning and gives the planner the
    actual size. A checkpoint inherits a size estimate, which each subsequent join in a loop multiplies.
    The table is deleted when the enclosing ``step_scope`` exits, or kept indefinitely if there is none.
    It is compressed with ``codec``, which defaults to the session's codec.
    """
    path = new_shared_path(frame.sparkSession, "step")
    scope_tables = _OWNED_STEPS.get({})
    scope_tables[path] = None
    frame.write.parquet(path, compression=codec)
    scope_tables[path] = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return scope_tables[path]


def read_step_tables(step_dfs: Sequence[DataFrame]) -> DataFrame:
    """Read step tables with the same schema in a single scan, avoiding a union with one plan branch per table."""
    table_dirs = {
        file.rpartition("/")[0]
        for step_df in step_dfs
        for file in map(unquote, step_df.inputFiles())
    }
    return (
        step_dfs[0]
        .sparkSession.read.schema(step_dfs[0].schema)
        .parquet(*sorted(table_dirs))
    )


def drop_step_tables(*step_dfs: DataFrame) -> None:
    """Delete the given step tables before the innermost scope exits. DataFrames it does not own are ignored."""
    scope_tables = _OWNED_STEPS.get({})
    for path, table_df in list(scope_tables.items()):
        if any(table_df is step_df for step_df in step_dfs):
            Folder(scope_tables.pop(path).sparkSession, path).remove()


@contextmanager
def step_scope(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Track the step tables written within the block and delete them on exit.

    Yields ``materialize_result(frame)``, which writes a result that outlives the scope. Within the block, shuffle
    files are cleaned up as soon as the action that wrote them completes.
    """
    parent_tables = _OWNED_STEPS.get({})
    scope_tables = {}

    def materialize_result(frame: DataFrame, codec: str | None = None) -> DataFrame:
        result_df = materialize(frame, codec)
        path = next(
            path
            for path, table_df in list(scope_tables.items())
            if table_df is result_df
        )
        parent_tables[path] = scope_tables.pop(path)
        return result_df

    previous_value = spark.conf.get(_DROP_USED_SHUFFLES)
    spark.conf.set(_DROP_USED_SHUFFLES, "true")
    token = _OWNED_STEPS.set(scope_tables)
    try:
        yield materialize_result
    finally:
        _OWNED_STEPS.reset(token)
        spark.conf.set(_DROP_USED_SHUFFLES, previous_value)
        for path in scope_tables:
            Folder(spark, path).remove()


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Within the block, allow broadcast joins only from explicit hints or runtime shuffle statistics.

    Spark's static estimates count an exploded array as one row, so they can pull millions of rows onto the driver.
    """
    previous_conf = {
        key: spark.conf.get(key, None)
        for key in (_ESTIMATED_BROADCAST, _MEASURED_BROADCAST)
    }
    spark.conf.set(
        _MEASURED_BROADCAST,
        previous_conf[_MEASURED_BROADCAST] or spark.conf.get(_ESTIMATED_BROADCAST),
    )
    spark.conf.set(_ESTIMATED_BROADCAST, "-1")
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def uncoalesced_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable coalescing of shuffle partitions, which may be small on disk but large in a sort."""
    previous_value = spark.conf.get(_COALESCE_SHUFFLES)
    spark.conf.set(_COALESCE_SHUFFLES, "false")
    try:
        yield
    finally:
        spark.conf.set(_COALESCE_SHUFFLES, previous_value)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's parent directory to the ``PYTHONPATH`` of Python workers.

    This works on a single machine or a shared mount. Otherwise, install it on the executors or pass ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        *filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))


@contextmanager
def cached(frame: DataFrame, for_joins: bool = True) -> Iterator[DataFrame]:
    """Cache ``frame`` and unpersist it on exit. Lineage is preserved, so lost blocks are recomputed.

    ``for_joins`` populates the cache eagerly, so that joins are planned using its actual size.
    """
    frame.persist()
    try:
        if for_joins:
            frame.count()
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield ``submit(action, *args)`` to run independent Spark actions concurrently, and wait for them all on exit."""
    futures = []
    with ThreadPoolExecutor() as pool:

        def submit(action: Callable, *args: object) -> None:
            futures.append(
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(action), *args
                )
            )

        yield submit
    for future in futures:
        future.result()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions, so that expensive per-row work uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
