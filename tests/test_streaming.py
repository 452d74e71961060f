"""Tests that streaming jobs process each record exactly once across restarts."""

import datetime as dt
import shutil
from pathlib import Path

import pytest

from reelgauge.session import GROUP_LIMIT_SETTING, session_settings
from reelgauge.sources.incremental import IncrementalTables
from reelgauge.sources.tables import RATINGS_SCHEMA, SCHEMAS, read_table, table_path
from reelgauge.streaming import jobs, queries, sql
from reelgauge.streaming.flow import read_parquet_stream, replay_table, run_stream
from tests.support import assert_same_rows, run_sql, write_tables


def deliver_with_interruptions(spark, data_dir, table_name, tmp_path, job):
    """Stream a table's files one at a time, simulating a crash just before each batch commit."""
    landing = tmp_path / "landing"
    checkpoint = tmp_path / "checkpoint"
    landing.mkdir()

    def run_job():
        stream = read_parquet_stream(
            spark, str(landing), SCHEMAS[table_name], files_per_batch=1
        )
        run_stream(job(stream), str(checkpoint))

    for batch_id, file in enumerate(
        sorted(Path(table_path(data_dir, table_name)).iterdir(), reverse=True)
    ):
        shutil.copy(file, landing)
        run_job()
        for commit_file in (f"{batch_id}", f".{batch_id}.crc"):
            (checkpoint / "commits" / commit_file).unlink()
    run_job()


def test_ratings_are_loaded_exactly_once(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "ratings")
    deliver_with_interruptions(
        spark,
        awkward_dir,
        "ratings",
        tmp_path,
        lambda stream: jobs.load_ratings(stream, output_dir),
    )
    assert_same_rows(
        spark.read.parquet(output_dir), read_table(spark, awkward_dir, "ratings")
    )


@pytest.mark.parametrize(
    ("name", "job", "table", "expected"),
    [
        (
            "ratings",
            jobs.count_ratings,
            jobs.FILM_RATING_COUNTS,
            sql.RATING_COUNTS_STREAM,
        ),
        (
            "wiki_records",
            jobs.keep_first_pages,
            jobs.FIRST_PAGES,
            sql.WIKI_FILMS_STREAM,
        ),
        (
            "measurement",
            jobs.summarize_months,
            jobs.STATION_MONTHS,
            sql.STATION_MONTHS_STREAM,
        ),
    ],
    ids=["counts", "pages", "months"],
)
def test_aggregates_survive_restarts(
    spark, awkward_dir, tmp_path, name, job, table, expected
):
    tables = IncrementalTables(spark, str(tmp_path / "tables"))
    deliver_with_interruptions(
        spark, awkward_dir, name, tmp_path, lambda stream: job(stream, tables)
    )
    assert_same_rows(tables.read(table), run_sql(awkward_dir, expected))


def test_replay_reports_each_micro_batch(spark, sample_dir, tmp_path):
    stream = replay_table(
        spark, table_path(sample_dir, "ratings"), RATINGS_SCHEMA, batches=4
    )
    writer = jobs.load_ratings(stream, str(tmp_path / "ratings"))
    reports = run_stream(writer, str(tmp_path / "checkpoint"))
    assert len(reports) == 4
    assert (
        sum(r.rows for r in reports) == read_table(spark, sample_dir, "ratings").count()
    )
    assert all(report.seconds > 0 for report in reports)


def list_files_after_one_batch(spark, tmp_path, source, rows, job, target):
    data_dir = write_tables(tmp_path / "in", **{source: rows})
    tables = IncrementalTables(spark, str(tmp_path / "tables"))
    stream = read_parquet_stream(
        spark, table_path(data_dir, source), SCHEMAS[source], files_per_batch=9
    )
    run_stream(job(stream, tables), str(tmp_path / "checkpoint"))
    assert tables.read(target).count() == len(rows)
    return tables.read(target).inputFiles()


def test_monthly_summary_batch_writes_one_file_per_partition(spark, tmp_path):
    rows = [(n, f"station {n}", dt.date(2017, 1, 1), 0.0, 70.0) for n in range(500)]
    files = list_files_after_one_batch(
        spark, tmp_path, "measurement", rows, jobs.summarize_months, jobs.STATION_MONTHS
    )
    assert len(files) == len({Path(file).parent for file in files}) == 8


def test_rating_counts_batch_writes_one_file_per_partition(spark, tmp_path):
    rows = [(1, film, 4.0, 0) for film in range(500)]
    files = list_files_after_one_batch(
        spark, tmp_path, "ratings", rows, jobs.count_ratings, jobs.FILM_RATING_COUNTS
    )
    assert len(files) == len({Path(file).parent for file in files}) == 8


def test_rating_counts_partitions_scale_with_films_not_ratings(spark, tmp_path):
    max_partitions = spark.sparkContext.defaultParallelism + 9

    def count_partitions(films, users):
        rows = [(user, film, 0.5, 0) for film in range(films) for user in range(users)]
        data_dir = write_tables(tmp_path / f"{films}-films", ratings=rows)
        settings = {
            GROUP_LIMIT_SETTING: "10",
            "spark.sql.shuffle.partitions": str(max_partitions),
        }
        with session_settings(spark, settings):
            counts = queries.rating_counts_stream(spark, data_dir)
        assert_same_rows(counts, [(film, users, *[0] * 9) for film in range(films)])
        partition_dir = Path(counts.inputFiles()[0]).parent.name
        return int(partition_dir.removeprefix("part_of_").partition("=")[0])

    assert (
        count_partitions(films=2, users=20 * max_partitions)
        < count_partitions(films=20 * max_partitions, users=2)
        == max_partitions
    )
