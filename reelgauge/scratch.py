"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelgauge.folders import create_temporary_folder, remove_temporary_folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_CHECKPOINT_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_JOB_INTERMEDIATES: ContextVar[list[DataFrame]] = ContextVar("steps_of_job")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory shared by all executors and kept until the application exits."""
    return create_temporary_folder(spark, _shared_folder(spark), f"reelgauge-{prefix}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and return a DataFrame that reads it back.

    This truncates the lineage. Unlike a cached or checkpointed RDD, the Parquet copy supports
    column pruning and gives the optimizer accurate size statistics.
    """
    scratch_dir = create_scratch_dir(df.sparkSession, "step")
    df.write.parquet(f"{scratch_dir}/rows")
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(
        f"{scratch_dir}/rows"
    )
    _CHECKPOINT_PATHS[materialized_df] = scratch_dir
    _JOB_INTERMEDIATES.get([]).append(materialized_df)
    return materialized_df


def materialize_job(job: Callable[..., DataFrame], *args: Any) -> DataFrame:
    """Materialize the result of ``job(*args)`` and release the job's intermediate results.

    Intermediates are released even if the job fails. The job's arguments and DataFrames
    materialized by other threads are not released.
    """
    intermediates, context = [], copy_context()
    context.run(_JOB_INTERMEDIATES.set, intermediates)
    try:
        return materialize(context.run(job, *args))
    finally:
        for intermediate_df in intermediates:
            release_materialized(intermediate_df)


def release_materialized(df: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result; a no-op for any other DataFrame.

    A released DataFrame must not be read again. Iterative jobs call this to retain only two
    iterations at a time.
    """
    if scratch_dir := _CHECKPOINT_PATHS.pop(df, None):
        remove_temporary_folder(df.sparkSession, scratch_dir)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of ``df`` and release it on exit.

    If ``df`` is already materialized, it is yielded as is and is not released.
    """
    materialized_df = df if df in _CHECKPOINT_PATHS else materialize(df)
    try:
        yield materialized_df
    finally:
        if materialized_df is not df:
            release_materialized(materialized_df)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()
