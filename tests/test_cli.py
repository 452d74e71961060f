"""End-to-end tests for each CLI command."""

import json

import pytest

from reelgauge.cli import main
from reelgauge.plans.catalogue.upsert import STORED_CATALOGUE
from reelgauge.plans.movies.refresh import STORED_MOVIES
from reelgauge.plans.ratings.load import STORED_COUNTS, read_monthly_export
from reelgauge.plans.weather.load import STATION_DAYS
from reelgauge.sources.incremental import IncrementalTables
from reelgauge.sources.tables import SCHEMAS, read_table, table_path
from reelgauge.sources.warehouse import FolderWarehouse
from reelgauge.streaming import jobs
from tests.support import assert_same_rows, page, collect_rows


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    paths = {name: table_path(awkward_dir, name) for name in SCHEMAS}
    paths.update(data=awkward_dir, out=tmp_path / "out", log=tmp_path / "log")

    def run_command(command):
        main([arg.format(**paths) for arg in command.split()])
        return str(paths["out"])

    return run_command


def test_help_describes_the_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "movies_with_ratings" in capsys.readouterr().out


def test_query_accepts_parameters_and_writes_result(spark, run):
    run("query ratings_histogram --data {data} --bins 7 --target catalog:cli_results")
    assert spark.table("cli_results.ratings_histogram").count() == 7


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (
            "load-films --wiki {wiki_records} --catalogue {catalogue} --ratings {ratings}",
            "movies",
        ),
        ("reload-ratings --ratings {rating_files}", "ratings"),
        ("copy --source {data} --tables station,measurement", "measurement"),
        (
            "copy-in-parts --source {data} --table ratings --split-column movie_id",
            "ratings",
        ),
        ("daily-series --source {data}", "station_daily_series"),
        (
            "figures --source {data} --table measurement --value tobs",
            "measurement_figures",
        ),
    ],
)
def test_load_commands_populate_target_table(spark, run, command, table):
    assert (
        not FolderWarehouse(spark, run(command + " --target {out}"))
        .read(table)
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (
            "refresh-movies --wiki {wiki_files} --catalogue {catalogue_files}",
            STORED_MOVIES,
        ),
        (
            "upsert-catalogue --catalogue {catalogue_files} --start {data}",
            STORED_CATALOGUE,
        ),
        ("append-ratings --ratings {rating_files} --start {data}", STORED_COUNTS),
        ("merge-readings --readings {measurement}", STATION_DAYS),
        (
            "stream-rating-counts --landing {ratings} --checkpoint {log}",
            jobs.FILM_RATING_COUNTS,
        ),
        ("stream-pages --landing {wiki_records} --checkpoint {log}", jobs.FIRST_PAGES),
        (
            "stream-station-months --landing {measurement} --checkpoint {log}",
            jobs.STATION_MONTHS,
        ),
    ],
)
def test_incremental_jobs_populate_store(spark, run, command, table):
    assert (
        not IncrementalTables(spark, run(command + " --store {out}"))
        .read(table)
        .isEmpty()
    )


def test_streamed_ratings_can_be_exported_by_month(spark, run, awkward_dir):
    run("stream-ratings --landing {ratings} --folder {out}/all --checkpoint {log}")
    output_dir = run("export-ratings --ratings {out}/all --folder {out}/months")
    exported_df = read_monthly_export(spark, f"{output_dir}/months").drop(
        "rating_month"
    )
    assert_same_rows(exported_df, read_table(spark, awkward_dir, "ratings"))


def test_climate_report_window_ends_at_latest_reading(
    spark, sample_dir, tmp_path, capsys
):
    main(["climate-report", "--source", sample_dir, "--target", str(tmp_path)])
    assert "top_station" in capsys.readouterr().out
    series_df = FolderWarehouse(spark, str(tmp_path)).read("precipitation_last_year")
    assert collect_rows(
        series_df.selectExpr("datediff(max(obs_date), min(obs_date))")
    ) == [(365,)]


def test_films_are_loaded_from_raw_files(spark, tmp_path):
    inputs = {
        "wiki": json.dumps([page(1, Budget="$2 million")], indent=2),
        "catalogue": 'id,imdb_id,adult,budget,title\n9,tt0000001,False,0,"One,\nTwo"\n',
        "ratings": "userId,movieId,rating,timestamp\n1,9,4.5,0\n2,9,4.5,0\n3;9\n",
    }
    for name, text in inputs.items():
        (tmp_path / name).write_text(text)
    path_args = [
        f"--{name}={tmp_path / name}" for name in (*inputs, "target", "quarantine")
    ]
    main(["load-film-files", *path_args])

    loaded_df = FolderWarehouse(spark, str(tmp_path / "target")).read("movies_ratings")
    assert collect_rows(loaded_df.select("title", "budget", "rating_4_5")) == [
        ("One,\nTwo", 2e6, 2)
    ]
    quarantined_df = FolderWarehouse(spark, str(tmp_path / "quarantine")).read(
        "bad_rating_lines"
    )
    assert collect_rows(quarantined_df.select("file_name", "bad_line")) == [
        ("ratings", "3;9")
    ]


def test_ingests_publishes_and_describes_catalogue_dump(spark, run, tmp_path, capsys):
    (tmp_path / "dump.csv").write_text('id,title\n9,"One,\nTwo"\n')
    run(f"ingest-catalogue --catalogue {tmp_path}/dump.csv --target {{out}}")
    run("copy --source {out} --target catalog:cli_live --tables catalogue_dump")
    run(
        "publish --source {out} --target catalog:cli_live --table catalogue_dump --key id"
    )
    assert collect_rows(spark.table("cli_live.catalogue_dump_changes")) == [
        ("9", "unchanged", 1, 1, [])
    ]
    run("describe --source catalog:cli_live --table catalogue_dump")
    assert "q75" in capsys.readouterr().out


def test_publishes_and_rolls_back_view(spark, run):
    target_args = "--target catalog:cli_views --table station"
    run(f"publish-view --source {{data}} {target_args}")
    columns = spark.table("cli_views.station").columns
    run(f"publish-view --source {{data}} {target_args} --partition-by id")
    assert spark.table("cli_views.station").columns == [*columns[1:], "id"]
    run(f"take-back {target_args}")
    assert spark.table("cli_views.station").columns == columns
    with pytest.raises(ValueError, match="no earlier release"):
        run(f"take-back {target_args}")
    run("publish-readings --readings {measurement} --target catalog:cli_views")
    assert not spark.table("cli_views.station_days").isEmpty()
