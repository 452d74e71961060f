"""Tests that check approximate and sampling queries against exact results and error bounds."""

import bisect
import collections
import random

import pytest

from reelgauge.plans.catalogue.queries import (
    catalogue_cardinality_approx,
    catalogue_sample,
)
from reelgauge.plans.ratings import queries
from tests.support import assert_same_rows, collect_rows, run_sql, write_tables


def high_cardinality_ratings():
    """Generate ratings with more movies, users and timestamps than the sketches can track exactly."""
    rng = random.Random(5)
    movie_ids = [7] * 50_000 + [int(10**6 * rng.random() ** 4) for _ in range(100_000)]
    return [
        (rng.randrange(10**6), movie_id, 3.0, 2**60 + rng.randrange(10**9))
        for movie_id in movie_ids
    ]


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    rows = [{"row_no": n, "title": f"{'x' * 200}{n}", "id": ""} for n in range(40_000)]
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        ratings=high_cardinality_ratings(),
        catalogue=rows,
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "wide_dir"])
def data_dir(request, either_plan):
    return request.getfixturevalue(request.param)


def query_by_movie(data_dir, column):
    sql = f"""
        SELECT movie_id, list({column} ORDER BY {column}) FROM ratings
        WHERE movie_id IS NOT NULL AND {column} IS NOT NULL GROUP BY movie_id"""
    return dict(collect_rows(run_sql(data_dir, sql)))


def test_time_quartiles_are_input_values_within_one_percent_rank_error(spark, data_dir):
    timestamps_by_movie = query_by_movie(data_dir, "epoch_seconds")
    result = collect_rows(queries.rating_time_quartiles_approx(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(timestamps_by_movie)
    for movie_id, count, minimum, *quartiles, maximum in result:
        values = timestamps_by_movie[movie_id]
        assert (count, minimum, maximum) == (len(values), values[0], values[-1])
        assert quartiles == sorted(quartiles)
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            lower_rank = bisect.bisect_left(values, value)
            upper_rank = bisect.bisect_right(values, value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.01) * count + 1
                and upper_rank >= (quantile - 0.01) * count - 1
            )


def test_distinct_raters_are_within_five_percent(spark, data_dir):
    users_by_movie = query_by_movie(data_dir, "user_id")
    result = collect_rows(queries.distinct_raters_approx(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(users_by_movie)
    for movie_id, count, estimate in result:
        assert count == len(users_by_movie[movie_id])
        assert estimate == pytest.approx(len(set(users_by_movie[movie_id])), rel=0.05)


def test_distinct_raters_ignore_duplicates_and_row_order(spark, wide_dir, tmp_path):
    ratings = high_cardinality_ratings()
    duplicates_dir = write_tables(tmp_path, ratings=ratings[::-1] + ratings[:20_000])
    expected_df, actual_df = (
        queries.distinct_raters_approx(spark, input_dir).drop("rating_count")
        for input_dir in (wide_dir, duplicates_dir)
    )
    assert_same_rows(actual_df, expected_df)


def test_most_rated_films_include_heavy_hitters_and_exclude_rare_films(spark, data_dir):
    counts = {
        movie_id: len(rows)
        for movie_id, rows in query_by_movie(data_dir, "movie_id").items()
    }
    total = sum(counts.values())
    result = collect_rows(queries.most_rated_films_approx(spark, data_dir))
    assert {row[0] for row in result} >= {
        movie_id for movie_id, n in counts.items() if n >= 0.001 * total
    }
    for movie_id, estimate, total_count in result:
        assert total_count == total
        assert counts[movie_id] >= 0.0005 * total >= abs(estimate - counts[movie_id])


def test_column_cardinalities_are_within_five_percent(spark, data_dir):
    columns = run_sql(data_dir, "SELECT * EXCLUDE (row_no) FROM catalogue").to_pydict()
    result = collect_rows(catalogue_cardinality_approx(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(columns)
    for name, count, estimate in result:
        values = [value for value in columns[name] if value is not None]
        assert count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05)


@pytest.mark.parametrize(
    ("query", "table"),
    [(queries.ratings_sample, "ratings"), (catalogue_sample, "catalogue")],
)
def test_sample_returns_up_to_five_source_rows(spark, data_dir, query, table):
    source_rows = collections.Counter(
        map(repr, collect_rows(run_sql(data_dir, f"FROM {table}")))
    )
    sampled_rows = collections.Counter(map(repr, collect_rows(query(spark, data_dir))))
    assert sampled_rows.total() == min(5, source_rows.total())
    assert sampled_rows <= source_rows
