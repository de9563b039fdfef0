"""Spark session utilities: configuration, shared scratch storage and concurrent actions."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock
from typing import Any, TypeVar
from urllib.parse import unquote
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Returned DataFrames need these when lazily evaluated, so they stay set after a job returns.
REQUIRED_SETTINGS = {
    # Batches of full texts otherwise reach tens of megabytes, held in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # Keep the last value of a duplicate JSON key.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance and skew tuning for large runs; these never affect results.
RECOMMENDED_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # No job ships custom classes, so generated code can compile without remote class lookups.
    "spark.sql.artifact.isolation.enabled": "false",
    # A cycle generates several hundred classes, and every micro-batch needs the same ones again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, which wide rows can produce.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    # Tables have one directory per write, and listing a few hundred does not justify a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.ui.enabled": "false",
}

# A Spark local property, so that threads started by a job inherit it.
_SCRATCH_DIR_KEY = "hearthbook.scratch"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_CLEANUP_REFCOUNTS: Counter[SparkSession] = Counter()
_SHUFFLE_CLEANUP_LOCK = Lock()

_ROW_GROUP_BYTES = 128 << 20

_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()

Job = TypeVar("Job", bound=Callable[..., DataFrame])


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName("hearthbook")
    if master:
        builder = builder.master(master)
    merged_settings = {**REQUIRED_SETTINGS, **RECOMMENDED_SETTINGS, **(settings or {})}
    return builder.config(map=merged_settings).getOrCreate()


def prepare_session(spark: SparkSession) -> None:
    """Apply any ``REQUIRED_SETTINGS`` that an externally created session leaves unset.

    Jobs call this on startup. Operators do not, so call it before using an operator directly.
    """
    for name, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="hearthbook-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the job's scratch directory, or else the shared directory."""
    parent_dir = spark.sparkContext.getLocalProperty(
        _SCRATCH_DIR_KEY
    ) or get_shared_dir(spark)
    return f"{parent_dir}/scratch-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to a shared scratch table that survives executor loss, and read it back.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size
    statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_with_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Like :func:`materialise`, but also count rows matching ``condition`` without an extra job."""
    observed_df, observation = observe_metrics(df, matches=f"count_if({condition})")
    return materialise(observed_df), observation.get["matches"]


def observe_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, Observation]:
    """Return ``df`` with an ``Observation`` that collects ``aggregates`` on its first action."""
    observation = Observation()
    metrics = (F.expr(aggregate).alias(name) for name, aggregate in aggregates.items())
    return df.observe(observation, *metrics), observation


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Use a dedicated directory for the block's scratch tables and delete them on exit.

    Tables read by any DataFrame appended to the yielded list are retained.
    """
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_SCRATCH_DIR_KEY)
    scratch_dir = new_scratch_path(spark)
    sc.setLocalProperty(_SCRATCH_DIR_KEY, scratch_dir)
    results: list[DataFrame] = []
    try:
        yield results
    finally:
        sc.setLocalProperty(_SCRATCH_DIR_KEY, previous_dir)
        file_system, scratch_path = resolve_hadoop_path(spark, scratch_dir)
        if file_system.exists(scratch_path):
            input_files = (path for result in results for path in result.inputFiles())
            referenced_dirs = {
                name for path in input_files for name in path.split("/")[:-1]
            }
            table_paths = [
                status.getPath() for status in file_system.listStatus(scratch_path)
            ]
            for path in (*table_paths, scratch_path):
                if path.getName() not in referenced_dirs:
                    file_system.delete(path, True)


def tidy(job: Job) -> Job:
    """Decorate a job to clean up its shuffle files and any scratch tables its result does not read.

    Each step's shuffle files are deleted as soon as its table is written, rather than at a later
    garbage collection. The job's first argument must be a SparkSession or a DataFrame.
    """

    @wraps(job)
    def wrapper(
        spark_or_df: SparkSession | DataFrame, *args: Any, **kwargs: Any
    ) -> DataFrame:
        spark = (
            spark_or_df
            if isinstance(spark_or_df, SparkSession)
            else spark_or_df.sparkSession
        )
        with _shuffle_cleanup_enabled(spark), own_scratch(spark) as results:
            results.append(job(spark_or_df, *args, **kwargs))
        return results[0]

    return wrapper


def distribute_package(spark: SparkSession) -> None:
    """Ship this package as a zip so Python workers can import it without installing it."""
    sc = spark.sparkContext
    if sc in _CONTEXTS_WITH_PACKAGE:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source)
    file_system, path = resolve_hadoop_path(
        spark, f"{get_shared_dir(spark)}/library-{uuid.uuid4().hex}.zip"
    )
    stream = file_system.create(path)
    stream.write(bytearray(zip_buffer.getvalue()))
    stream.close()
    sc.addPyFile(file_system.makeQualified(path).toString())
    _CONTEXTS_WITH_PACKAGE.add(sc)


def get_parallelism(spark: SparkSession) -> int:
    """Return an explicit partition count for compute-bound steps that AQE must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of few files so all cores can parse it. Large tables are not shuffled."""
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    # Count files, not splits: a file with a single row group has only one non-empty split.
    if 2 * len(files) > num_cores:
        return df
    resolved_paths = (resolve_hadoop_path(spark, unquote(file)) for file in files)
    total_bytes = sum(
        file_system.getFileStatus(path).getLen() for file_system, path in resolved_paths
    )
    return (
        df.repartition(num_cores) if total_bytes <= num_cores * _ROW_GROUP_BYTES else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for the block, reference-counted across overlapping jobs.

    A value already set explicitly on the session is left unchanged.
    """
    with _SHUFFLE_CLEANUP_LOCK:
        is_managed = (
            spark in _SHUFFLE_CLEANUP_REFCOUNTS
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if is_managed:
            _SHUFFLE_CLEANUP_REFCOUNTS[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if is_managed:
            with _SHUFFLE_CLEANUP_LOCK:
                _SHUFFLE_CLEANUP_REFCOUNTS[spark] -= 1
                if not _SHUFFLE_CLEANUP_REFCOUNTS[spark]:
                    del _SHUFFLE_CLEANUP_REFCOUNTS[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
