"""Tests for the film job's transformation rules, using small handwritten inputs."""

import datetime as dt
import json

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import to_json

from reelgauge.operators.records import drop_sparse_fields, field_sparsity
from reelgauge.plans.catalogue.clean import clean_catalogue, filter_corrupt_rows
from reelgauge.plans.catalogue.nested import UNPARSEABLE_CELLS_TABLE, load_nested_tables
from reelgauge.plans.movies.reconcile import MOVIES, FilmSources
from reelgauge.plans.ratings.counts import write_dynamic_counts
from reelgauge.plans.wiki import films, load
from reelgauge.sources.tables import RATINGS_SCHEMA
from reelgauge.sources.warehouse import FolderWarehouse
from tests.support import (
    assert_same_rows,
    catalogue,
    make_df,
    page,
    make_records_df,
    collect_rows,
)


def test_key_with_null_value_counts_as_present(spark):
    pages_df = make_records_df(
        spark,
        {"Director": None, "imdb_link": "/title/tt12345678/"},
        page(1, **{"No. of episodes": None}),
        {"Director": "A"},
        {"director": "A", "imdb_link": "tt0000002"},
        {"Director": "A", "imdb_link": None},
        {"Director": "A", "imdb_link": "/name/nm1/"},
        page(1),
    )
    assert sorted(collect_rows(films.classify_film_records(pages_df))) == [
        (1, "tt1234567", "kept"),
        (2, "tt0000001", "series"),
        (3, None, "no_link"),
        (4, "tt0000002", "no_director"),
        (5, None, "kept"),
        (6, None, "duplicate"),
        (7, "tt0000001", "kept"),
    ]


def test_first_present_alias_takes_precedence(spark):
    fields = {
        "Screenplay by": "A",
        "Story by": "B",
        "Writer(s)": "C",
        "Released": None,
        "Release date": "1990",
    }
    typed_df = films.build_typed_films(make_records_df(spark, page(1, **fields)))
    assert collect_rows(typed_df.select("writers", "release_date")) == [(["B"], None)]
    assert (
        typed_df.drop("record_no").schema.simpleString()
        == films.TYPED_FILMS_SCHEMA.simpleString()
    )


def test_clean_films_keeps_dense_fields_and_merges_alternate_titles(spark):
    pages = [page(0, Budget="$1 million", Rare="x", French="Un"), page(1, Hangul=None)]
    cleaned_df = films.clean_films(
        make_records_df(spark, *pages, *(page(n, year=n) for n in range(2, 10)))
    )
    first, second, third, *_ = sorted(
        collect_rows(cleaned_df.select("record_no", "budget", to_json("other_fields")))
    )
    assert first == (1, 1e6, '{"alt_titles":{"French":"Un"}}')
    assert second == (2, None, '{"alt_titles":{"Hangul":null}}')
    assert third == (3, None, '{"year":2}')


def test_drops_sparse_fields_from_records(spark):
    pages_df = make_records_df(spark, {"a": 1, "b": 1}, {"a": [], "b": None}, *[{}] * 8)
    dense_df = (
        drop_sparse_fields(pages_df, field_sparsity(pages_df))
        .orderBy("record_no")
        .limit(2)
    )
    json_rows = collect_rows(dense_df.select(to_json("record")))
    assert [json.loads(text) for (text,) in json_rows] == [{"a": 1}, {"a": []}]


def test_wide_table_has_one_row_per_record_and_one_column_per_key(spark, tmp_path):
    target = FolderWarehouse(spark, str(tmp_path))
    load.write_wide_table(
        make_records_df(spark, {"a b": "x", "A-b": ["y", "z"], "n": 1}, "oops"), target
    )
    key_by_column = dict(
        collect_rows(target.read("wiki_wide_columns").select("column_name", "value"))
    )
    wide_df = target.read(load.WIDE_TABLE)
    assert [key_by_column[name] for name in wide_df.columns[1:]] == ["A-b", "a b", "n"]
    assert_same_rows(wide_df, [(1, "y z", "x", None), (2, None, None, None)])


def test_wide_table_preserves_all_cells_across_column_groups(spark, tmp_path):
    target = FolderWarehouse(spark, str(tmp_path))
    keys = [f"key {n}" for n in range(1_003)]
    load.write_wide_table(
        make_records_df(spark, {key: key.upper() for key in keys}, {"last": "x"}),
        target,
    )
    assert [
        len(target.read(name).columns) for name in ("wiki_wide", "wiki_wide_1")
    ] == [1_001, 5]
    expected = [*((1, key, key.upper()) for key in keys), (2, "last", "x")]
    assert_same_rows(load.read_wide_cells(target), expected)


def test_count_columns_are_named_by_rating_across_column_groups(spark, tmp_path):
    target = FolderWarehouse(spark, str(tmp_path))
    ratings_df = make_df(
        spark, RATINGS_SCHEMA, [(1, 7, 10.0, 0), (1, 7, 4.0, 0), (1, 8, 3.25, 0)]
    )
    write_dynamic_counts(ratings_df, target, "counts", columns_per_group=2)
    wide_df = target.read("counts").join(target.read("counts_1"), "movie_id")
    assert wide_df.columns == ["movie_id", "rating_3.25", "rating_4.0", "rating_10.0"]
    assert_same_rows(wide_df, [(7, 0, 1, 1), (8, 1, 0, 0)])


def test_unparseable_nested_cells_are_quarantined(spark, tmp_path):
    target = FolderWarehouse(spark, str(tmp_path))
    cells = {
        "genres": "[{'id': 1",
        "belongs_to_collection": "[]",
        "spoken_languages": "",
    }
    load_nested_tables(catalogue(spark, cells), target)
    assert collect_rows(target.read(UNPARSEABLE_CELLS_TABLE)) == [
        (1, "genres", "[{'id': 1")
    ]


def test_only_retained_catalogue_rows_are_validated(spark):
    adult_flags = ["True", "prose", None]
    catalogue_df = catalogue(
        spark,
        {"runtime": "NA"},
        *({"adult": flag, "budget": "x"} for flag in adult_flags),
    )
    assert collect_rows(
        clean_catalogue(catalogue_df).select("row_no", "runtime", "video")
    ) == [(1, None, False)]
    assert_same_rows(filter_corrupt_rows(catalogue_df).select("row_no"), [(3,), (4,)])


@pytest.mark.parametrize(
    ("column", "text"),
    dict(
        id="1997-08-20", budget="1.5", popularity="NaN", release_date="1999-02-29"
    ).items(),
)
def test_malformed_retained_row_raises_even_on_count(spark, column, text):
    with pytest.raises(SparkRuntimeException, match=f"column {column}"):
        clean_catalogue(catalogue(spark, {column: text})).count()


def test_reconciliation(spark):
    wiki_fields = {
        "Running time": "90 min",
        "Budget": "$2 million",
        "Release date": "May 2003",
    }
    base_row = {"imdb_id": "tt0000001", "runtime": "0", "budget": "7", "revenue": "0"}
    sources = FilmSources(
        films.build_typed_films(
            make_records_df(spark, page(1, title="Page", **wiki_fields), page(2))
        ),
        catalogue(
            spark,
            {**base_row, "id": "1", "release_date": "1953-01-01"},
            {**base_row, "id": "2", "runtime": None, "budget": "0"},
            {**base_row, "id": "3", "imdb_id": None},
        ),
    )
    movies_df = sources.movies()
    assert movies_df.schema.simpleString() == MOVIES.simpleString()
    assert_same_rows(
        movies_df.select(
            "kaggle_id", "title", "runtime", "budget", "revenue", "release_date"
        ),
        [
            (1, None, 90.0, 7.0, None, dt.date(1953, 1, 1)),
            (2, None, None, 2e6, None, None),
        ],
    )
    assert collect_rows(
        sources.movies(drop_wrong_matches=True).select("kaggle_id")
    ) == [(2,)]

    ratings_df = make_df(
        spark, RATINGS_SCHEMA, [(5, 1, 0.5, None), (None, 1, 0.5, 0), (5, 99, 0.5, 0)]
    )
    rated_df = sources.movies_with_ratings(ratings_df).select(
        "kaggle_id", "rating_0_5", "rating_1_0"
    )
    assert_same_rows(rated_df, [(1, 1, 0), (2, 0, 0)])
