"""Materialize intermediate results on shared storage so that they survive executor loss."""

import gc
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession

from offblock.filesystem import FileSystem, TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session without executors of its own may lack it."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path that is deleted when the enclosing `scratch_scope` or the application ends."""
    parent = get_checkpoint_dir(spark)
    folder = FileSystem(spark, parent).make_temporary_folder(parent)
    if (scoped_folders := _scoped_folders.get()) is not None:
        scoped_folders.append(folder)
    return f"{folder.location}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that a long-running job does not run out of space."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    This truncates lineage, keeps nondeterministic values stable across retries, and gives the planner
    accurate size statistics. Unlike a checkpoint, the table supports column pruning.
    """
    return _write_and_read(rows, scratch_path(rows.sparkSession, "pinned"))


def pinned_step[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a step to materialize its result, then free its intermediate scratch tables and shuffle files.

    A job made of such steps only needs enough disk for its largest step, not for all of them together.
    """

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = SparkSession.active()
        path = scratch_path(spark, "pinned")
        with scratch_scope():
            result = _write_and_read(step(*args, **kwargs), path)
        release_shuffle_files(spark)
        return result

    return wrapper


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection, which Spark needs before it cleans up the shuffle files of finished jobs."""
    gc.collect()
    spark._jvm.System.gc()


def materialize_split(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Materialize rows in one pass, partitioned by `condition`. Return the matching rows and the remaining rows."""
    path = scratch_path(rows.sparkSession, "pinned")
    materialized = _write_and_read(
        rows.withColumn("_meets", condition.eqNullSafe(True)), path, "_meets"
    )
    return materialized.filter("_meets").drop("_meets"), materialized.filter(
        "NOT _meets"
    ).drop("_meets")


def _write_and_read(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block. It must be deterministic, since lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
