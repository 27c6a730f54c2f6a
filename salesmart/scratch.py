"""Materialize intermediate results to shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from salesmart.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_paths: ContextVar[list[str]] = ContextVar("temporary_paths")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to the SQL warehouse directory.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not (checkpoint_dir or is_local_mode(spark)):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
        )
    return checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark).rstrip('/')}/salesmart-{app_id}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch path as Parquet and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss. Unlike a checkpoint, it is columnar and has
    size statistics, so downstream queries can prune columns and pick join strategies by size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    _temporary_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``steps`` and delete the intermediate results it wrote."""
    with temporary_steps(spark):
        result = materialize(steps())
        path = _temporary_paths.get().pop()
    _temporary_paths.get([]).append(path)
    return result


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch paths that ``materialize`` wrote within this context."""
    written_paths: list[str] = []
    token = _temporary_paths.set(written_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in written_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action within this context.

    Otherwise shuffle files accumulate until the next garbage collection, although nothing reads
    them after ``materialize``. An explicit session setting is left unchanged.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
