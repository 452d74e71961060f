"""Tests for concurrent steps, progress reporting and storage of intermediate results."""

import logging
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from reelgauge.progress import reporting_progress
from reelgauge.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    materialize_job,
    release_materialized,
    create_scratch_dir,
)
from reelgauge.session import run_concurrently, session_settings


def test_concurrent_steps_return_in_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "films")
    try:
        steps = spark.range(3).count, lambda: sc.getLocalProperty("team")
        assert run_concurrently(spark, *steps) == [3, "films"]
    finally:
        sc.setLocalProperty("team", None)


def test_step_failure_is_raised_after_other_steps_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]


def test_long_running_job_logs_task_progress(spark, caplog):
    # Spark updates stage status at most ten times a second, so even the first task must be slow.
    staggered_df = spark.range(2, numPartitions=2).selectExpr(
        "java_method('java.lang.Thread', 'sleep', 1000 + id * 2000)"
    )
    with caplog.at_level(logging.INFO, "reelgauge"), reporting_progress(
        spark, "nap", 0.1
    ):
        staggered_df.collect()
    assert "nap: 1 of 2 current tasks done" in caplog.text


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        CHECKPOINT_DIR_SETTING: str(tmp_path),
    }
    with session_settings(spark, settings):
        materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_create_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        create_scratch_dir(session, "step")


def test_release_deletes_only_the_given_materialized_result(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "mine"))
    with mock.patch("reelgauge.scratch._shared_folder", return_value=str(tmp_path)):
        source_df = spark.read.parquet(str(tmp_path / "mine"))
        released_df = materialize(source_df)
        retained_df = materialize(source_df)
    for df in (source_df, retained_df.select("id"), released_df, released_df):
        release_materialized(df)
    assert len(list(tmp_path.iterdir())) == 2
    assert source_df.count() == retained_df.count() == 3


def is_stored(df):
    return all(Path(urlparse(file).path).exists() for file in df.inputFiles())


def test_job_releases_intermediates_but_keeps_input_and_result(spark):
    intermediates = []

    def double_ids(df):
        intermediates.append(materialize(df.selectExpr("2 * id AS id")))
        return intermediates[-1]

    def double_ids_twice(df):
        intermediates.append(materialize_job(double_ids, df))
        return double_ids(intermediates[-1])

    input_df = materialize(spark.range(3))
    result = materialize_job(double_ids_twice, input_df)
    assert sorted(row.id for row in result.collect()) == [0, 4, 8]
    assert (
        is_stored(input_df) and [is_stored(df) for df in intermediates] == [False] * 3
    )


def test_failed_job_releases_intermediates(spark):
    intermediates = []

    def failing_job():
        intermediates.append(materialize(spark.range(3)))
        raise ValueError("stopped halfway")

    with pytest.raises(ValueError, match="halfway"):
        materialize_job(failing_job)
    assert not is_stored(intermediates[0])
