"""Staged loads: rows are written once, validated, then published. All input files are synthetic."""

import json
from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from reelgauge.folders import remove_temporary_folder
from reelgauge.plans.catalogue.clean import validate_catalogue
from reelgauge.plans.movies.load import FilmInputPaths, load_large_film_files
from reelgauge.plans.ratings.load import CSV_HEADER
from reelgauge.session import session_settings
from reelgauge.sources.csv_records import read_csv
from reelgauge.sources.tables import CATALOGUE_COLUMNS, RATINGS_SCHEMA
from reelgauge.sources.warehouse import CatalogWarehouse, scratch_database
from tests.support import (
    assert_same_rows,
    make_df,
    page,
    get_physical_plan,
    collect_rows,
)

KEY_VALUE_SCHEMA = "k int, v int"
EDGE_CASE_LINES = "1,9,4.0,\n1,9,4.0,\n,9,4.0,1\n2,,4.0,1\n2,9,7.0,1\n,,,\n"


@pytest.fixture
def database(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "reelgauge.scratch._shared_folder", lambda _: str(tmp_path / "shared")
    )
    with scratch_database(spark) as warehouse:
        yield warehouse


def write_film_files(folder: Path, rating_lines, budget="5", order_key="n"):
    film = {"adult": "False", "id": "9", "imdb_id": "tt0000001", "budget": budget}
    rows = [CATALOGUE_COLUMNS, [film.get(name, "") for name in CATALOGUE_COLUMNS]]
    folder.mkdir()
    (folder / "wiki").write_text(json.dumps(page(1, **{order_key: 1})))
    (folder / "catalogue").write_text("\n".join(map(",".join, rows)))
    (folder / "ratings").write_text(f"{CSV_HEADER}\n{rating_lines}")
    return FilmInputPaths(*(str(folder / name) for name in FilmInputPaths._fields))


@pytest.mark.parametrize(
    ("lines", "fours"), [(EDGE_CASE_LINES, 2), ("", 0)], ids=["odd", "empty"]
)
def test_ratings_are_written_once_and_not_read_back(
    spark, tmp_path, database, lines, fours
):
    with mock.patch.object(database, "read", wraps=database.read) as read_spy:
        *_, report = load_large_film_files(
            spark, write_film_files(tmp_path / "in", lines), "n", database
        )
    folders = {str(file.parent) for file in tmp_path.rglob("part-*.parquet")}
    assert (
        sum(
            spark.read.parquet(folder).columns == RATINGS_SCHEMA.names
            for folder in folders
        )
        == 1
    )
    read_spy.assert_not_called()
    assert report.rows == database.read("ratings").count() == lines.count("\n")
    assert collect_rows(database.read("movies_ratings").select("rating_4_0")) == [
        (fours,)
    ]


@pytest.mark.parametrize("films", [0, 2])
def test_rated_movies_are_written_once_per_run(spark, tmp_path, database, films):
    inputs = write_film_files(tmp_path / "in", EDGE_CASE_LINES)
    header, film = Path(inputs.catalogue).read_text().split("\n")
    Path(inputs.catalogue).write_text(
        "\n".join([header, *[film] * films, "," * header.count(",")])
    )
    for run in (1, 2):
        movies_report, rated_report, _ = load_large_film_files(
            spark, inputs, "n", database
        )
        folders = {str(file.parent) for file in tmp_path.rglob("part-*.parquet")}
        df = database.read("movies_ratings")
        assert (
            sum(spark.read.parquet(folder).columns == df.columns for folder in folders)
            == run
        )
        assert movies_report.rows == rated_report.rows == films
        assert collect_rows(df.select("tagline", "rating_4_0")) == [(None, 2)] * films


def test_validating_well_formed_catalogue_runs_one_spark_job(spark):
    exprs = {"adult": "'False'", "id": "id", "imdb_id": "concat('tt000000', id)"}
    columns = [
        f"string({exprs.get(name, 'NULL')}) AS {name}" for name in CATALOGUE_COLUMNS
    ]
    catalogue = spark.range(8, numPartitions=8).selectExpr(*columns)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "validation")
    try:
        validate_catalogue(catalogue)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("validation")) == 1


@pytest.mark.parametrize(
    "fault",
    [{"budget": "lots"}, {"order_key": "other"}, {"rating_lines": "1,9,4.0,noon\n"}],
)
def test_invalid_input_leaves_tables_unchanged(spark, tmp_path, database, fault):
    database.reload("ratings", make_df(spark, RATINGS_SCHEMA, [(5, 5, 5.0, 5)]))
    inputs = write_film_files(
        tmp_path / "in", **{"rating_lines": EDGE_CASE_LINES, **fault}
    )
    with pytest.raises(
        (ValueError, PySparkException, Py4JJavaError), match="lots|no number|noon"
    ):
        load_large_film_files(spark, inputs, "n", database)
    assert not database.definition("movies") and not database.definition(
        "movies_ratings"
    )
    assert collect_rows(database.read("ratings")) == [(5, 5, 5.0, 5)]


def test_staged_release_persists_only_after_reload(spark, database):
    staged = database.stage("t", make_df(spark, KEY_VALUE_SCHEMA, [(1, 1)]))
    database.reload("t", staged)
    remove_temporary_folder(
        spark, str(next(Path(database.location, "t.releases").iterdir()))
    )
    database.stage("t", make_df(spark, KEY_VALUE_SCHEMA, [(2, 2)]))
    spark.sql(f"DROP TABLE {database.qualified('t')}")
    database.append("t", make_df(spark, KEY_VALUE_SCHEMA, [(3, 3)]))
    assert_same_rows(database.read("t"), [(1, 1), (3, 3)])


@pytest.mark.parametrize(
    ("definition", "is_plain"),
    [
        (f"({KEY_VALUE_SCHEMA}) USING parquet COMMENT 'kept'", True),
        ("(k bigint, v bigint) USING parquet", False),
        (f"({KEY_VALUE_SCHEMA}) USING orc", False),
        (f"({KEY_VALUE_SCHEMA}) USING parquet OPTIONS (compression 'gzip')", False),
        (f"({KEY_VALUE_SCHEMA}) USING parquet PARTITIONED BY (v)", False),
        (f"({KEY_VALUE_SCHEMA}) USING parquet CLUSTERED BY (k) INTO 2 BUCKETS", False),
    ],
)
def test_staged_reload_preserves_table_definition(
    spark, database, definition, is_plain
):
    managed = CatalogWarehouse(spark, database.database)
    spark.sql(f"CREATE TABLE {managed.qualified('t')} {definition}")
    before = managed.definition("t")
    staged = managed.stage("t", make_df(spark, KEY_VALUE_SCHEMA, [(1, 2)]))
    managed.reload("t", staged)
    assert collect_rows(managed.read("t")) == [(1, 2)]
    assert (set(managed.read("t").inputFiles()) == set(staged.inputFiles())) == is_plain
    assert managed.definition("t") | {"location": None} == before | {"location": None}


def test_read_csv_validates_quotes_and_headers_in_one_pass(spark, tmp_path):
    (tmp_path / "1.csv").write_text('id,text\n1,"a\nb"\n')
    schema = StructType.fromDDL("id int, text string")
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "first", autospec=True, side_effect=df_class.first
    ) as spy:
        assert collect_rows(
            read_csv(spark, str(tmp_path), schema, multi_line=True)
        ) == [(1, "a\nb")]
    assert spy.call_count == 1
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert get_physical_plan(spy.call_args.args[0]).count("EqualTo(number,0)") >= 2
    (tmp_path / "3.csv").write_text("id,other\n1,a\n")
    with pytest.raises(ValueError, match="3.csv has another header"):
        read_csv(spark, str(tmp_path), schema, multi_line=True)
    (tmp_path / "2.csv").write_text('text,id\n"open')
    with pytest.raises(ValueError, match="2.csv ends inside the quotes"):
        read_csv(spark, str(tmp_path), schema, multi_line=True)
