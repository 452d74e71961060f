"""Incremental load tests: results must not depend on batch order, replays or failed commits."""

import os
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, right

from reelgauge.operators.joins import hot_keys
from reelgauge.plans.catalogue import upsert
from reelgauge.plans.catalogue.sql import CATALOGUE_FILES_READ, CATALOGUE_UPSERT
from reelgauge.plans.movies import refresh
from reelgauge.plans.movies.sql import MOVIES_INCREMENTAL_REFRESH
from reelgauge.plans.ratings import load as ratings_load
from reelgauge.plans.ratings.sql import RATING_COUNTS_MERGE, RATINGS_APPEND
from reelgauge.plans.weather import load as weather_load
from reelgauge.plans.weather.sql import STATION_DAYS_UPSERT
from reelgauge.session import session_settings
from reelgauge.sources.csv_records import parse_by_header, read_by_header
from reelgauge.sources.deliveries import (
    list_deliveries,
    read_delivered_lines,
    split_lines,
)
from reelgauge.sources.incremental import ChangeSet, IncrementalTables, TableSpec
from reelgauge.sources.json_records import parse_records
from reelgauge.sources.tables import (
    CATALOGUE_COLUMNS,
    LONG,
    TEXT,
    read_table,
    build_schema,
)
from tests.support import (
    assert_same_rows,
    catalogue,
    make_deliveries_df,
    make_delivery,
    make_df,
    page,
    make_records_df,
    collect_rows,
    run_sql,
)

SCHEMA = build_schema(key=TEXT, value=LONG)
UNIQUE_KEY_TABLE = TableSpec("unique", SCHEMA, keys=("key",), null_safe=True)
REPEATED_KEY_TABLE = TableSpec(
    "repeated", SCHEMA, keys=("key",), repeated_keys=True, null_safe=True
)
APPEND_ONLY_TABLE = TableSpec("log", SCHEMA)


@pytest.fixture
def tables(spark, tmp_path):
    return IncrementalTables(spark, str(tmp_path))


@pytest.fixture
def change(spark):
    def make_change_set(table, *rows, cleared=None):
        cleared_keys_df = cleared and make_df(
            spark, "key string", [(key,) for key in cleared]
        )
        return ChangeSet(table, make_df(spark, SCHEMA, rows), cleared_keys_df)

    return make_change_set


@contextmanager
def stopped_before_commit():
    """Simulate a job that fails after writing its data but before committing."""
    with mock.patch(
        "reelgauge.sources.incremental.write_note", side_effect=OSError("stopped")
    ):
        with pytest.raises(OSError, match="stopped"):
            yield


def parse_catalogue_csv(spark, csv_text):
    return parse_by_header(
        make_deliveries_df(spark, make_delivery(1, csv_text)), CATALOGUE_COLUMNS
    )


def split_deliveries_by_arrival(spark, data_dir, table_name):
    files_df = read_table(spark, data_dir, table_name)
    if table_name == "catalogue_files":
        files_df = parse_by_header(files_df, CATALOGUE_COLUMNS)
    return files_df.filter(col("file_id") < 45), files_df.filter(col("file_id") >= 45)


@pytest.mark.parametrize("table", [UNIQUE_KEY_TABLE, REPEATED_KEY_TABLE])
def test_latest_commit_wins_per_key(tables, change, table, either_plan):
    assert collect_rows(tables.read(table)) == []
    tables.commit(change(table, ("a", 1), ("b", 1), ("c", 1), (None, 1)))
    tables.commit(change(table, ("a", 2), (None, 2), ("d", 2), cleared=["b"]))
    assert_same_rows(tables.read(table), [("a", 2), ("c", 1), ("d", 2), (None, 2)])
    tables.commit(change(table, ("b", 3), (None, 3), cleared=["b", "d"]))
    assert_same_rows(tables.read(table), [("a", 2), ("b", 3), ("c", 1), (None, 3)])
    key_filter_df = change(table, ("c", 0), ("c", 0), ("d", 0), (None, 0)).rows
    assert_same_rows(tables.read(table, only=key_filter_df), [("c", 1), (None, 3)])


def test_commit_replaces_all_rows_of_a_repeated_key(tables, change, either_plan):
    tables.commit(change(REPEATED_KEY_TABLE, *[("a", 1)] * 9, *[("b", 1)] * 9))
    tables.commit(change(REPEATED_KEY_TABLE, *[("a", 2)] * 7))
    tables.commit(change(REPEATED_KEY_TABLE, *[("a", 3)] * 5))
    assert_same_rows(tables.read(REPEATED_KEY_TABLE), [("a", 3)] * 5 + [("b", 1)] * 9)


def test_failed_commit_leaves_tables_unchanged(tables, change):
    tables.commit(
        change(UNIQUE_KEY_TABLE, ("a", 1)), change(APPEND_ONLY_TABLE, ("a", 1))
    )
    with stopped_before_commit():
        tables.commit(
            change(UNIQUE_KEY_TABLE, ("a", 2)), change(APPEND_ONLY_TABLE, ("a", 2))
        )
    tables.commit(change(APPEND_ONLY_TABLE, ("a", 1)))
    assert collect_rows(tables.read(UNIQUE_KEY_TABLE)) == [("a", 1)]
    assert collect_rows(tables.read(APPEND_ONLY_TABLE)) == [("a", 1), ("a", 1)]


@pytest.mark.parametrize("stopped_at", [UNIQUE_KEY_TABLE, APPEND_ONLY_TABLE])
def test_partially_applied_commit_is_recovered_on_reopen(
    spark, tables, change, stopped_at
):
    tables.commit(
        change(UNIQUE_KEY_TABLE, ("a", 1), ("b", 1)),
        change(APPEND_ONLY_TABLE, ("a", 1)),
    )
    original_publish = tables._put_in_place

    def publish_or_fail(folder, table_name, replaced):
        if table_name == stopped_at.name:
            raise OSError("stopped")
        original_publish(folder, table_name, replaced)

    with mock.patch.object(tables, "_put_in_place", publish_or_fail):
        with pytest.raises(OSError, match="stopped"):
            tables.commit(
                change(UNIQUE_KEY_TABLE, ("a", 2), cleared=["b"]),
                change(APPEND_ONLY_TABLE, ("a", 2)),
            )
    reopened = IncrementalTables(spark, tables.root)
    assert collect_rows(reopened.read(UNIQUE_KEY_TABLE)) == [("a", 2)]
    assert_same_rows(reopened.read(APPEND_ONLY_TABLE), [("a", 1), ("a", 2)])


@pytest.mark.parametrize("repeated", [False, True])
def test_only_affected_partitions_are_rewritten_even_if_emptied(
    spark, tmp_path, change, repeated
):
    table = TableSpec(
        "local", SCHEMA, ("key",), repeated_keys=repeated, locality="int(key)"
    )
    tables = IncrementalTables(spark, str(tmp_path))
    tables.commit(change(table, ("0", 0), ("1", 0), ("9", 0), ("2", 0)))
    initial_files = set(tables.read(table).inputFiles())
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        tables.commit(change(table, ("1", 1), cleared=["2"]))
        tables.commit(change(table, ("1", 2), ("3", 2)))
    expected = [("0", 0), ("1", 2), ("9", 0), ("3", 2)]
    assert_same_rows(tables.read(table), expected)
    assert_same_rows(pq.read_table(tmp_path / "local", columns=SCHEMA.names), expected)
    key_filter_df = change(table, ("2", 0), ("3", 0)).rows
    assert_same_rows(tables.read(table, only=key_filter_df), [("3", 2)])

    files = set(tables.read(table).inputFiles())
    partitions = [f"part_of_8={n}" for n in (0, 1, 3)]
    assert sorted(Path(file).parent.name for file in files) == partitions
    assert [Path(file).parent.name for file in files & initial_files] == partitions[:1]
    assert [path.name for path in tmp_path.iterdir() if path.is_dir()] == ["local"]


def test_single_key_upsert_reads_only_its_partition(spark, tables, tmp_path):
    upsert.initialize_catalogue(
        tables, catalogue(spark, *({"id": str(n)} for n in range(200)))
    )
    files = list(tmp_path.glob("catalogue/*/*.parquet"))
    other_files = [
        file for file in files if "7" not in pq.read_table(file)["id"].to_pylist()
    ]
    assert (len(files), len(other_files)) == (8, 7)
    # Corrupt the other partitions so that reading any of them would fail.
    for file in other_files:
        file.write_bytes(b"not Parquet")
    upsert.upsert_catalogue(
        tables, parse_catalogue_csv(spark, "id,adult,title\n7,False,new")
    )
    stored_df = tables.read(
        upsert.STORED_CATALOGUE, only=make_df(spark, "id string", [("7",)])
    )
    assert collect_rows(stored_df.select("title")) == [("new",)]


@pytest.mark.parametrize("with_ledger", [True, False])
def test_later_file_with_same_mtime_is_applied(spark, tables, tmp_path, with_ledger):
    def upsert_file(file):
        ledger = tables if with_ledger else None
        upsert.upsert_catalogue(
            tables, read_by_header(spark, str(file), CATALOGUE_COLUMNS, ledger)
        )

    for title in ("old", "new"):
        file = tmp_path / f"{title}.csv"
        file.write_text(f"id,adult,title\n1,False,{title}\n,False,rejected")
        os.utime(file, (86_400, 86_400))
        upsert_file(file)
    assert collect_rows(tables.read(upsert.STORED_CATALOGUE).select("title")) == [
        ("new",)
    ]
    if with_ledger:
        upsert_file(tmp_path / "old.csv")
        assert collect_rows(tables.read(upsert.STORED_CATALOGUE).select("title")) == [
            ("new",)
        ]
        assert tables.read(upsert.REJECTED_ROWS).count() == 2


def test_single_ratings_file_is_split_across_tasks(spark, tables, tmp_path):
    file = tmp_path / "delivered.csv"
    file.write_text(
        "\n".join([ratings_load.CSV_HEADER, *(f"{n},7,4.0,0" for n in range(5_000))])
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        lines_df = read_delivered_lines(spark, str(file), tables)
        ratings_load.append_ratings(
            tables, list_deliveries(spark, str(file), tables), lines_df
        )
    stored_df = tables.read(ratings_load.STORED_RATINGS)
    assert len(stored_df.inputFiles()) >= 5
    assert_same_rows(stored_df.select("user_id"), [(n,) for n in range(5_000)])


@pytest.mark.parametrize(
    ("start", "apply", "table", "sql"),
    [
        pytest.param(
            ratings_load.start_ratings,
            ratings_load.append_ratings,
            ratings_load.STORED_RATINGS,
            RATINGS_APPEND,
            id="rows",
        ),
        pytest.param(
            ratings_load.start_counts,
            ratings_load.merge_counts,
            ratings_load.STORED_COUNTS,
            RATING_COUNTS_MERGE,
            id="counts",
        ),
    ],
)
def test_ratings_files_are_ingested_exactly_once(
    spark, awkward_dir, tables, start, apply, table, sql
):
    early_df, late_df = split_deliveries_by_arrival(spark, awkward_dir, "rating_files")
    for batch_df in (early_df, early_df.union(late_df), late_df):
        start(tables, read_table(spark, awkward_dir, "ratings"))
        with stopped_before_commit():
            apply(tables, batch_df, split_lines(batch_df))
        apply(tables, batch_df, split_lines(batch_df))
    assert_same_rows(tables.read(table), run_sql(awkward_dir, sql))


def test_catalogue_upsert_is_idempotent_and_order_independent(
    spark, awkward_dir, tables
):
    early_df, late_df = split_deliveries_by_arrival(
        spark, awkward_dir, "catalogue_files"
    )
    upsert.initialize_catalogue(tables, read_table(spark, awkward_dir, "catalogue"))
    with stopped_before_commit():
        upsert.upsert_catalogue(tables, early_df)
    for batch_df in (late_df, early_df, late_df):
        upsert.upsert_catalogue(tables, batch_df)

    stored_df = tables.read(upsert.STORED_CATALOGUE).drop("exported_at")
    assert_same_rows(stored_df, run_sql(awkward_dir, CATALOGUE_UPSERT))
    rejected_sql = f"""
        SELECT * EXCLUDE (file_id), file_id FROM ({CATALOGUE_FILES_READ})
        WHERE id IS NULL OR (adult IN ('True', 'False')) IS NOT TRUE"""
    rejected_df = tables.read(upsert.REJECTED_ROWS).drop("exported_at")
    assert_same_rows(rejected_df, run_sql(awkward_dir, rejected_sql))


def test_readings_merge_is_idempotent_and_order_independent(spark, awkward_dir, tables):
    readings_df = read_table(spark, awkward_dir, "measurement")
    first_df, second_df, third_df = weather_load.split_into_batches(readings_df, 3)
    with stopped_before_commit():
        weather_load.merge_readings(tables, second_df)
    for batch_df in (third_df, first_df, second_df, first_df):
        weather_load.merge_readings(tables, batch_df)

    station_days_df = tables.read(weather_load.STATION_DAYS)
    assert_same_rows(station_days_df, run_sql(awkward_dir, STATION_DAYS_UPSERT))
    rejected_df = readings_df.filter("station IS NULL OR obs_date IS NULL")
    assert_same_rows(tables.read(weather_load.REJECTED_READINGS), rejected_df)


def test_incremental_movie_refresh_matches_full_rebuild(spark, awkward_dir, tables):
    pages_df = parse_records(read_table(spark, awkward_dir, "wiki_records"))
    early_pages, late_pages = split_deliveries_by_arrival(
        spark, awkward_dir, "wiki_files"
    )
    early_rows, late_rows = split_deliveries_by_arrival(
        spark, awkward_dir, "catalogue_files"
    )
    refresh.initialize_movies(
        tables, pages_df, read_table(spark, awkward_dir, "catalogue")
    )
    with stopped_before_commit():
        refresh.refresh_movies(tables, early_pages, early_rows)
    for batch in [
        (late_pages, early_rows),
        (early_pages, late_rows),
        (late_pages, early_rows),
    ]:
        refresh.refresh_movies(tables, *batch)
    expected = run_sql(awkward_dir, MOVIES_INCREMENTAL_REFRESH)
    assert_same_rows(tables.read(refresh.STORED_MOVIES), expected)


def test_refresh_recomputes_only_affected_films(spark, tables, monkeypatch):
    rows = [
        {"id": str(n), "imdb_id": f"tt{n:07d}", "title": "old"} for n in (1, 2, 3, 4, 6)
    ]
    refresh.initialize_movies(
        tables, make_records_df(spark, *map(page, range(1, 6))), catalogue(spark, *rows)
    )
    catalogue_updates_csv = "id,imdb_id,adult,title\n2,tt0000002,False,new\n3,tt0000003,True,new\n4,tt0000005,False,new"
    hot_keys_spy = mock.Mock(wraps=hot_keys)
    for module in ("operators.joins", "plans.movies.reconcile"):
        monkeypatch.setattr(f"reelgauge.{module}.hot_keys", hot_keys_spy)
    monkeypatch.setattr(tables, "commit", mock.Mock(wraps=tables.commit))
    refresh.refresh_movies(
        tables,
        make_deliveries_df(
            spark, make_delivery(1, '[{"Director": null, "imdb_link": "tt0000006"}]')
        ),
        parse_catalogue_csv(spark, catalogue_updates_csv),
    )
    assert hot_keys_spy.call_count == 1

    movies_df = tables.read(refresh.STORED_MOVIES).select(
        right("imdb_id", lit(1)), "title"
    )
    assert_same_rows(
        movies_df, [("1", "old"), ("2", "new"), ("5", "new"), ("6", "old")]
    )
    affected_keys_df = tables.commit.call_args.args[-1].cleared
    assert_same_rows(affected_keys_df, [(f"tt{n:07d}",) for n in range(2, 7)])


def test_refresh_appends_pages_and_stores_catalogue_once(spark, tables, tmp_path):
    rows = [{"imdb_id": "tt0000002", "title": "no id"}]
    rows += [{"id": "5", "imdb_id": f"tt{n:07d}", "title": f"film {n}"} for n in (1, 2)]
    pages_df = make_records_df(spark, page(1), *map(page, range(3, 60)))
    refresh.initialize_movies(tables, pages_df, catalogue(spark, *rows))
    initial_files = set(tables.read(refresh.STORED_PAGES).inputFiles())
    new_page_df = make_deliveries_df(
        spark, make_delivery(1, '[{"Director": null, "imdb_link": "tt0000002"}]')
    )
    refresh.refresh_movies(tables, new_page_df, parse_catalogue_csv(spark, "id,adult"))
    titles_df = tables.read(refresh.STORED_MOVIES).select("title")
    assert_same_rows(titles_df, [("film 1",), ("film 2",), ("no id",)])
    assert initial_files < set(tables.read(refresh.STORED_PAGES).inputFiles())
    assert (
        "title"
        not in pq.read_table(tmp_path / refresh.CATALOGUE_BY_FILM.name).column_names
    )


def test_appended_files_are_compacted_and_existing_keys_are_replaced(
    tables, change, monkeypatch
):
    monkeypatch.setattr("reelgauge.sources.incremental._MOST_FILES_PER_PART", 2)
    table = TableSpec("growing", SCHEMA, ("key",), locality="0", mostly_new_keys=True)
    file_counts = []
    for row in [("a", 1), ("a", 2), ("b", 3), ("c", 4)]:
        tables.commit(change(table, row))
        file_counts.append(len(tables.read(table).inputFiles()))
    assert file_counts == [1, 1, 2, 1]
    assert_same_rows(tables.read(table), [("a", 2), ("b", 3), ("c", 4)])
