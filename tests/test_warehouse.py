"""Tests for full-table loads into a folder, the catalog and an embedded database (no open port)."""

import csv
import datetime as dt
import json
import math
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error

from reelgauge.plans.catalogue.clean import MalformedCatalogueError
from reelgauge.plans.movies.load import (
    FilmInputPaths,
    load_films,
    load_large_film_files,
    load_screened_films,
)
from reelgauge.plans.weather.climate import run_climate_report
from reelgauge.sources.tables import CATALOGUE_COLUMNS, table_path
from reelgauge.sources.warehouse import (
    CatalogWarehouse,
    FolderWarehouse,
    copy_tables,
    scratch_database,
)
from tests.support import (
    assert_same_rows,
    make_df,
    page,
    collect_rows,
    write_tables,
)


def write_film_inputs(folder, budget="5"):
    data_dir = write_tables(
        folder,
        wiki_records=[(1, json.dumps(page(1)))],
        catalogue=[
            dict(row_no=1, adult="False", id="9", imdb_id="tt0000001", budget=budget)
        ],
        ratings=[(1, 9, 4.0, 10), (1, 9, 4.0, 10), (None, None, None, None)],
    )
    table_names = ("wiki_records", "catalogue", "ratings")
    return FilmInputPaths(*(table_path(data_dir, name) for name in table_names))


@pytest.mark.parametrize("step", ["create_marker", "move_staged_files"])
def test_interrupted_append_completes_on_retry(spark, tmp_path, step):
    target = FolderWarehouse(spark, str(tmp_path))
    df = spark.range(6, numPartitions=3)
    with mock.patch(
        f"reelgauge.sources.warehouse.{step}", side_effect=OSError("stopped")
    ):
        with pytest.raises(OSError, match="stopped"):
            target.append("t", df, "a")
    target.append("t", df, "a")
    assert_same_rows(target.read("t"), df)


@pytest.mark.parametrize("write", ["replace", "reload"])
def test_overwriting_table_with_itself_raises(spark, tmp_path, write):
    warehouse = FolderWarehouse(spark, str(tmp_path / "my tables"))
    warehouse.replace("t", make_df(spark, "a int", [(1,)]))
    for target in (
        warehouse,
        CatalogWarehouse(spark, f"own_input_{write}", warehouse.folder),
    ):
        with pytest.raises((ValueError, PySparkException), match="read from"):
            getattr(target, write)("t", warehouse.read("t"))
    assert collect_rows(warehouse.read("t")) == [(1,)]


def test_append_keeps_existing_files_of_unregistered_table(spark, tmp_path):
    for database in ("first_session", "second_session"):
        target = CatalogWarehouse(spark, database, str(tmp_path))
        target.append("t", make_df(spark, "a int", [(1,)]))
    assert target.read("t").count() == 2


def test_failed_transform_leaves_existing_movies_readable(spark, tmp_path, monkeypatch):
    inputs = write_film_inputs(tmp_path / "in")
    target = FolderWarehouse(spark, str(tmp_path / "out"))
    load_screened_films(spark, inputs, target)
    error_expr = raise_error(concat(lit("made-up failure in "), "imdb_id")).cast(
        "boolean"
    )
    monkeypatch.setattr(
        "reelgauge.plans.movies.reconcile.is_wrong_match", lambda: error_expr
    )
    # Stages fail concurrently here, and Spark sometimes wraps the errors in a plain Java exception.
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
        load_screened_films(spark, inputs, target)
    assert (target.read("movies").count(), target.read("ratings").count()) == (1, 3)


def test_film_job_reads_json_lines_and_quoted_csv(spark, tmp_path):
    inputs = FilmInputPaths(*(str(tmp_path / name) for name in FilmInputPaths._fields))
    pages = [page(1, n=9, url="later"), page(1, n=2, url="first")]
    (tmp_path / "wiki").write_text("\n".join([*map(json.dumps, pages), "no object"]))
    overview = ' one,\r\n"two" \\'
    with open(inputs.catalogue, "w", newline="") as file:
        writer = csv.DictWriter(file, CATALOGUE_COLUMNS)
        writer.writeheader()
        writer.writerow(
            dict(
                adult="False",
                id="9",
                imdb_id="tt0000001",
                title="NA",
                overview=overview,
            )
        )
    (tmp_path / "ratings").write_text(
        "userId,movieId,rating,timestamp\n1,9,4.0,\n1,9,4.0,\n,,,\n"
    )

    target = FolderWarehouse(spark, str(tmp_path / "out"))
    load_large_film_files(spark, inputs, "n", target)
    loaded_df = target.read("movies_ratings").select(
        "wikipedia_url", "title", "overview", "rating_4_0"
    )
    assert collect_rows(loaded_df) == [("first", "NA", overview, 2)]
    assert target.read("ratings").count() == 3
    with pytest.raises(PySparkException, match="no number under the key 'other'"):
        load_large_film_files(spark, inputs, "other", target)


@pytest.mark.parametrize("job", [load_films, load_screened_films])
def test_malformed_catalogue_aborts_load_before_any_write(spark, tmp_path, job):
    target = FolderWarehouse(spark, str(tmp_path / "tables"))
    with pytest.raises(
        MalformedCatalogueError, match="budget of film tt0000001 is 'lots'"
    ):
        job(spark, write_film_inputs(tmp_path / "in", budget="lots"), target)
    assert not (tmp_path / "tables").exists()


def test_load_screened_films_appends_ratings(spark, tmp_path):
    inputs = write_film_inputs(tmp_path / "in")
    target = FolderWarehouse(spark, str(tmp_path / "out"))
    for _ in range(2):
        load_screened_films(spark, inputs, target)
    assert {path.stem for path in (tmp_path / "out").iterdir()} == {"movies", "ratings"}
    assert (target.read("movies").count(), target.read("ratings").count()) == (1, 6)


def test_copy_tables_preserves_schema_and_rows(spark, awkward_dir, tmp_path):
    source = FolderWarehouse(spark, awkward_dir)
    target = FolderWarehouse(spark, str(tmp_path))
    with scratch_database(spark) as database:
        copy_tables(source, database, ["measurement", "station"])
        reports = copy_tables(database, target, ["measurement", "station"])
    assert not spark.catalog.databaseExists(database.database)
    for report in reports:
        assert target.read(report.table).dtypes == source.read(report.table).dtypes
        assert_same_rows(target.read(report.table), source.read(report.table))
