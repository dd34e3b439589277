"""Spark session setup and shared scratch space."""

from __future__ import annotations

import re
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import SharedPath, WorkFolder, parquet_writer

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 16

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Scheduled jobs do not need the Spark UI. Enable Spark's event log to inspect a run.
    "spark.ui.enabled": "false",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming jobs rerun the same plans every micro-batch, and the default codegen cache is too small for them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

SERIES_SETTINGS = {
    # A tick takes over 10x its on-disk size in a sort or hash table, so default 128 MB partitions spill.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    # The default INT96 does not support delta encoding.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = Lock()


def build_session(app_name: str = "tickloom") -> SparkSession:
    """Get or create the CLI's Spark session. Master and resource settings are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def series_settings(spark: SparkSession) -> Iterator[None]:
    """Apply any ``SERIES_SETTINGS`` not already configured, and unset them when the last thread using them exits."""
    with _settings_lock:
        managed_keys = [
            key
            for key in SERIES_SETTINGS
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, SERIES_SETTINGS[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which is accessible to all executors.

    In local mode the setting falls back to a temporary directory. On a cluster it is required.
    """
    return str(new_work_folder(spark, purpose))


def new_work_folder(spark: SparkSession, purpose: str) -> WorkFolder:
    """Like :func:`new_scratch_path`, but return a :class:`WorkFolder` that can be moved or deleted."""
    return WorkFolder(_get_scratch_root(spark), purpose)


def materialize(
    rows: DataFrame, purpose: str, *, codec: str | None = None
) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate size
    statistics, so later joins broadcast the result only if it is small. ``codec`` overrides the session's compression.
    """
    return _materialize_to_path(
        rows, new_scratch_path(rows.sparkSession, purpose), codec
    )


@contextmanager
def working_copy(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit so long-running jobs do not fill the disk."""
    folder = new_work_folder(rows.sparkSession, purpose)
    try:
        yield _materialize_to_path(rows, str(folder))
    finally:
        folder.discard()


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, keeping only the latest checkpoint."""

    def __init__(self, purpose: str) -> None:
        self._purpose, self._folder = purpose, None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and delete the previous checkpoint, invalidating DataFrames from earlier calls."""
        previous_folder, self._folder = self._folder, new_work_folder(
            rows.sparkSession, self._purpose
        )
        checkpoint = _materialize_to_path(rows, str(self._folder))
        if previous_folder:
            previous_folder.discard()
        return checkpoint


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize_locally(rows: DataFrame) -> DataFrame:
    """Collect rows to the driver and return them as a new DataFrame. Use only for small, bounded results."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema).coalesce(1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Returns their results in order. If one fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _get_scratch_root(spark: SparkSession) -> SharedPath:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
        root = sc.getCheckpointDir()
    return SharedPath(spark, root) / f"tickloom-{sc.applicationId}"


def _materialize_to_path(
    rows: DataFrame, path: str, codec: str | None = None
) -> DataFrame:
    parquet_writer(rows).parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
