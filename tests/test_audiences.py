"""Tests for audience similarity between films, checked against a brute-force pairwise comparison."""

import itertools
import math
import random
import re

import pytest

from reelgauge.models.audiences import find_similar_audiences
from reelgauge.sources.tables import RATINGS_SCHEMA
from tests.support import assert_same_rows, make_df, get_physical_plan

MOVIE_IDS = range(1, 9)


def generate_ratings():
    """Generate ratings with duplicates, nulls, NaNs, an unknown movie and a user who rates every movie."""
    rng = random.Random(5)
    user_ids = [None, *range(12)]
    movie_ids = [None, *MOVIE_IDS, 99]
    values = [None, math.nan, 1.0, 4.0, 9.0]
    rows = [(*map(rng.choice, (user_ids, movie_ids, values)), 0) for _ in range(160)]
    return [*rows, *rows[:20], *((20, movie_id, 4.0, 0) for movie_id in MOVIE_IDS)]


def closest(spark, rows, top_n, min_shared):
    movies_df = make_df(spark, "movie_id long", [(movie_id,) for movie_id in MOVIE_IDS])
    return find_similar_audiences(
        make_df(spark, RATINGS_SCHEMA, rows), movies_df, top_n, min_shared
    )


@pytest.fixture(params=["most", "few"])
def popular(request, monkeypatch):
    if request.param == "few":
        monkeypatch.setattr("reelgauge.models.audiences._POPULAR_FILMS", 3)


@pytest.mark.parametrize("min_shared", [1, 3])
def test_similar_audiences_match_brute_force_jaccard(
    spark, either_plan, popular, min_shared
):
    rows = generate_ratings()
    audiences = {movie_id: set() for movie_id in MOVIE_IDS}
    expected = []
    for user_id, movie_id, rating, _ in rows:
        if (
            movie_id in audiences
            and user_id is not None
            and rating is not None
            and math.isfinite(rating)
        ):
            audiences[movie_id].add(user_id)
    for movie_id, users in audiences.items():
        overlaps = (
            (
                other_id,
                len(users & other_users),
                len(users & other_users) / len(users | other_users),
            )
            for other_id, other_users in audiences.items()
            if other_id != movie_id and len(users & other_users) >= min_shared
        )
        ranked = sorted(overlaps, key=lambda pair: (-pair[2], -pair[1], pair[0]))
        expected += [
            (movie_id, rank, *pair)
            for rank, pair in enumerate(itertools.islice(ranked, 4), 1)
        ]
    assert expected
    assert_same_rows(closest(spark, rows, 4, min_shared), expected)


def test_pair_shuffle_excludes_audience_sizes(spark):
    plan = get_physical_plan(closest(spark, generate_ratings(), 4, 3))
    partial_aggs = [line for line in plan.splitlines() if "partial_count" in line]
    assert partial_aggs and not any(
        "size#" in line or "busiest#" in line for line in partial_aggs
    )


def test_rare_pairs_are_not_shuffled_individually(spark):
    # Each user rates one row, column or diagonal of a square grid, so no movie pair occurs twice.
    grid_size = 31
    cells = list(itertools.product(range(grid_size), repeat=2))
    rows = [
        (3 * line + direction, x * grid_size + y, 4.0, 0)
        for x, y in cells
        for direction, line in enumerate((x, y, (x + y) % grid_size))
    ]
    movies_df = spark.range(len(cells)).toDF("movie_id")
    similar_df = find_similar_audiences(make_df(spark, RATINGS_SCHEMA, rows), movies_df)
    assert similar_df.collect() == []
    plan = spark._jvm.PythonSQLUtils.explainString(
        similar_df._jdf.queryExecution(), "formatted"
    )
    shuffle_row_counts = re.findall(r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", plan)
    assert 0 < max(map(float, shuffle_row_counts)) <= len(rows)


@pytest.mark.parametrize("rows", [[], [(1, 1, 4.0, 0)] * 3, [(None, None, None, None)]])
def test_returns_no_rows_without_movie_pairs(spark, rows):
    assert closest(spark, rows, 4, 1).isEmpty()
