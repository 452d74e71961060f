"""Model tests: compare with brute force where possible, otherwise check holdout accuracy."""

import collections
import json
import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from reelgauge.models import queries, recommendations
from reelgauge.models.recommendations import recommend_top_films
from reelgauge.models.tendencies import (
    MatrixFactorizationModel,
    fit_matrix_factorization,
)
from reelgauge.plans.movies.sql import MOVIES_RECONCILED
from reelgauge.plans.wiki.sql import PAGES
from reelgauge.sources.tables import RATINGS_SCHEMA, read_table
from tests.support import (
    assert_same_rows,
    make_df,
    page,
    collect_rows,
    run_sql,
    write_tables,
)

COMPLETE_RATINGS = """
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5"""
HOLDOUT_RATINGS = f"{COMPLETE_RATINGS} AND epoch_seconds % 10 = 0"
BASELINE_RMSE_SQL = f"""
    WITH training AS ({COMPLETE_RATINGS} AND epoch_seconds % 10 <> 0)
    SELECT sqrt(avg((rating - coalesce(mean, (SELECT avg(rating) FROM training))) ** 2))
    FROM ({HOLDOUT_RATINGS})
    LEFT JOIN (SELECT movie_id, avg(rating) AS mean FROM training GROUP BY ALL) USING (movie_id)"""
KNOWN_MATCHES_SQL = f"""
    SELECT record_no,
        (SELECT list(row_no) FROM catalogue c WHERE c.imdb_id = p.imdb_id) AS known,
        (SELECT min(row_no) FROM catalogue c WHERE c.title = p.title) AS same_title
    FROM ({PAGES}) AS p
    WHERE list_has_any(keys, ['Director', 'Directed by'])
        AND NOT list_contains(keys, 'No. of episodes')"""


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def odd_dir(request, large_data_plans):
    return request.getfixturevalue(request.param)


def compute_rmse(predictions_df):
    return predictions_df.selectExpr("sqrt(avg(pow(rating - prediction, 2)))").first()[
        0
    ]


def test_final_fit_step_solves_ridge_regression_per_user(spark):
    rng = random.Random(2)
    ratings = [
        (rng.randrange(6), rng.randrange(9), rng.randint(1, 10) / 2, 0)
        for _ in range(80)
    ]
    model = fit_matrix_factorization(
        make_df(spark, RATINGS_SCHEMA, ratings), rank=3, penalty=2.0
    )
    film_vectors = {film: vector for film, *vector in collect_rows(model.films)}
    for user, *user_vector in collect_rows(model.users):
        samples = [
            (film_vectors[film], rating)
            for rater, film, rating, _ in ratings
            if rater == user
        ]
        x = np.array([[1, *vector[1:]] for vector, _ in samples])
        y = np.array([rating - model.mean - vector[0] for vector, rating in samples])
        assert user_vector == pytest.approx(
            np.linalg.solve(x.T @ x + 2 * np.eye(4), x.T @ y)
        )


def test_predictions_beat_film_mean_baseline_and_latent_factors_beat_biases(
    spark, sample_dir
):
    ((baseline_rmse,),) = collect_rows(run_sql(sample_dir, BASELINE_RMSE_SQL))
    predictions_df = queries.rating_prediction_model(spark, sample_dir)
    assert compute_rmse(predictions_df) < 0.92 * baseline_rmse

    training_df = read_table(spark, sample_dir, "ratings").filter(
        "epoch_seconds % 10 <> 0"
    )
    factor_model = fit_matrix_factorization(training_df, **queries.TASTE_MODEL)
    assert compute_rmse(
        factor_model.predict(predictions_df.drop("prediction"))
    ) < 0.98 * compute_rmse(predictions_df)


def test_every_holdout_rating_gets_a_prediction_in_range(spark, odd_dir):
    rows = collect_rows(queries.rating_prediction_model(spark, odd_dir))
    assert_same_rows([row[:4] for row in rows], run_sql(odd_dir, HOLDOUT_RATINGS))
    assert all(0.5 <= row[4] <= 5 for row in rows)
    assert len(set(rows)) == len({row[:4] for row in rows})


def test_holdout_ratings_do_not_leak_into_training(spark, tmp_path):
    def predict_with_holdout(holdout_rating):
        ratings = [
            (1, 1, 5.0, 1),
            (2, 1, 2.0, 1),
            (1, 1, holdout_rating, 10),
            (8, 9, holdout_rating, 20),
        ]
        data_dir = write_tables(tmp_path / str(holdout_rating), ratings=ratings)
        return queries.rating_prediction_model(spark, data_dir).drop("rating")

    assert_same_rows(predict_with_holdout(0.5), predict_with_holdout(5.0))


@pytest.mark.parametrize("films_per_block", [250_000, 1_500])
def test_recommendations_match_brute_force_scoring(spark, either_plan, films_per_block):
    rng = random.Random(4)

    def make_vectors(count):
        return {n: tuple(rng.gauss(0, 0.4) for _ in range(4)) for n in range(count)}

    users = make_vectors(39)
    films = make_vectors(4_990)
    zero_vector = (0.0,) * 4

    def rank_films(user):
        user_vector = (1, *users.get(user, zero_vector)[1:])
        return sorted(
            range(5_000),
            key=lambda film: -np.dot(user_vector, films.get(film, zero_vector)),
        )

    rated_counts = {
        0: 4_500,
        1: 4_998,
        2: 5_000,
        3: 2_480,
        **dict.fromkeys(range(4, 40), 5),
    }
    ratings, expected = [], []
    for user, count in rated_counts.items():
        ranking = rank_films(user)
        seen = set(rng.sample(ranking[: count + 2], count))
        unseen = [film for film in ranking if film not in seen]
        ratings += [(user, film, None, 0) for film in seen]
        expected += [(user, rank, film) for rank, film in enumerate(unseen[:70], 1)]

    vector_schema = "bias double, f double, g double, h double"
    model = MatrixFactorizationModel(
        3.0,
        make_df(
            spark,
            f"user_id long, {vector_schema}",
            [(n, *vector) for n, vector in users.items()],
        ),
        make_df(
            spark,
            f"movie_id long, {vector_schema}",
            [(n, *vector) for n, vector in films.items()],
        ),
        factors=("f", "g", "h"),
    )
    ratings_df = make_df(spark, RATINGS_SCHEMA, ratings)
    films_df = spark.range(5_000).toDF("movie_id")
    result_df = recommend_top_films(
        model, ratings_df, films_df, count=70, films_per_block=films_per_block
    )
    rows = collect_rows(model.predict(result_df))
    assert_same_rows([row[:3] for row in rows], expected)
    assert [row[3] for row in rows] == pytest.approx([row[4] for row in rows])


def test_tied_films_are_merged_across_tiles_without_collecting_vectors(spark):
    vector_schema = "bias double, f double"
    model = MatrixFactorizationModel(
        3.0,
        make_df(
            spark, f"user_id long, {vector_schema}", [(0, 0.0, 1.0), (1, 0.0, -1.0)]
        ),
        make_df(
            spark,
            f"movie_id long, {vector_schema}",
            [(n, 0.0, float(n % 2)) for n in range(9)],
        ),
        factors=("f",),
    )
    ratings_df = make_df(
        spark, RATINGS_SCHEMA, [(0, 3, 4.0, 0), (1, 0, 4.0, 0), (2, 99, 4.0, 0)]
    )
    films_df = spark.range(9).toDF("movie_id")
    with mock.patch.object(
        type(films_df), "toArrow", side_effect=AssertionError("vectors collected")
    ):
        result_df = recommend_top_films(
            model, ratings_df, films_df, count=3, films_per_block=2
        )
    films_by_user = {0: [1, 5, 7], 1: [2, 4, 6], 2: [0, 1, 2]}
    expected = [
        (user, *entry)
        for user in films_by_user
        for entry in enumerate(films_by_user[user], 1)
    ]
    assert_same_rows(result_df.select("user_id", "place", "movie_id"), expected)
    assert recommend_top_films(model, ratings_df, films_df.limit(0)).isEmpty()


def test_tile_top_k_prunes_most_pairs_and_stays_exact():
    rng = np.random.default_rng(5)
    film_vectors = rng.normal(0, 0.3, (20_000, 5))
    user_vectors = rng.normal(0, 0.2, (4_000, 5))
    user_vectors[:, 0] = 1
    ranking = np.array(
        [np.argsort(-(film_vectors @ vector))[:12] for vector in user_vectors[:200]]
    )
    rated = pa.array(ranking[:, :2].tolist() + [[]] * 3_800)
    users = {
        "user_id": range(4_000),
        "bias": [0.0] * 4_000,
        "taste": list(user_vectors),
        "rated": rated,
    }
    films = pa.table({"movie_id": range(20_000), "vector": list(film_vectors)})
    top_entries_spy = mock.Mock(wraps=recommendations._top_entries)
    with mock.patch.object(recommendations, "_top_entries", top_entries_spy):
        top_k = recommendations._top_k_per_tile(pa.table(users), films, 10)
    assert top_k["movie_ids"][:200].to_pylist() == ranking[:, 2:].tolist()
    groups = [call.args[0] for call in top_entries_spy.call_args_list]
    assert (
        sum(len(group.users) * len(group.films) for group in groups)
        < 0.1 * 4_000 * 20_000
    )


def test_lower_ranked_films_are_scored_only_for_users_whose_top_k_can_change(spark):
    vector_schema = "bias double, f double"
    model = MatrixFactorizationModel(
        3.0,
        make_df(
            spark, f"user_id long, {vector_schema}", [(n, 0.0, 0.01) for n in range(20)]
        ),
        make_df(
            spark,
            f"movie_id long, {vector_schema}",
            [(n, -n / 100, 0.01) for n in range(400)],
        ),
        factors=("f",),
    )
    ratings = [(n, 399, 4.0, 0) for n in range(20)] + [
        (0, film, 4.0, 0) for film in range(100)
    ]
    ratings_df = make_df(spark, RATINGS_SCHEMA, ratings)
    films_df = spark.range(400).toDF("movie_id")
    tile_lists_spy = mock.Mock(wraps=recommendations._tile_lists)
    with mock.patch.object(recommendations, "_tile_lists", tile_lists_spy):
        result_df = recommend_top_films(
            model, ratings_df, films_df, count=2, films_per_block=80
        )
    expected = [
        (n, offset + 1, offset + (0 if n else 100))
        for n in range(20)
        for offset in (0, 1)
    ]
    assert_same_rows(result_df.select("user_id", "place", "movie_id"), expected)
    assert [call.args[0].count() for call in tile_lists_spy.call_args_list] == [20, 1]


def test_every_user_is_recommended_ten_unrated_movies(spark, odd_dir):
    sql = f"SELECT kaggle_id FROM ({MOVIES_RECONCILED}) WHERE kaggle_id IS NOT NULL"
    movie_ids = {film for (film,) in collect_rows(run_sql(odd_dir, sql))}
    sql = "SELECT user_id, list(movie_id) FROM ratings WHERE user_id IS NOT NULL GROUP BY ALL"
    films_by_user = collections.defaultdict(list)
    rows = collect_rows(queries.film_recommendations(spark, odd_dir))
    for user, rank, film, _, rating in sorted(rows):
        films_by_user[user].append(film)
        assert rank == len(films_by_user[user]) and 0.5 <= rating <= 5

    for user, rated in collect_rows(run_sql(odd_dir, sql)):
        unrated = movie_ids - set(rated)
        recommended = films_by_user.pop(user, [])
        assert (
            len(recommended) == len(unrated & set(recommended)) == min(10, len(unrated))
        )
    assert not films_by_user


def test_link_model_beats_exact_title_match_on_holdout_pages(spark, sample_dir):
    predicted_links = {
        row[0]: row[2]
        for row in collect_rows(queries.film_link_model(spark, sample_dir))
    }
    pages = collect_rows(run_sql(sample_dir, KNOWN_MATCHES_SQL))
    holdout = [
        (n, matches, title_match)
        for n, matches, title_match in pages
        if matches and n % 5 == 0
    ]
    correct_count = sum(predicted_links[n] in matches for n, matches, _ in holdout)
    assert len(holdout) >= 50
    assert correct_count > sum(
        title_match in matches for _, matches, title_match in holdout
    )
    assert correct_count >= 0.93 * len(holdout)


def test_link_model_returns_one_row_per_film_page(spark, odd_dir):
    rows = collect_rows(queries.film_link_model(spark, odd_dir))
    pages = collect_rows(run_sql(odd_dir, KNOWN_MATCHES_SQL))
    assert_same_rows(
        [row[:2] for row in rows], [(n, bool(matches)) for n, matches, _ in pages]
    )
    for _, _, row_no, score in rows:
        assert (row_no is None and score is None) or (
            row_no is not None and 0 <= score <= 1
        )


def test_link_model_scores_every_same_title_candidate_in_a_block(
    spark, tmp_path, either_plan
):
    def make_candidate(year, minutes, country, language):
        return {
            "title": "Home",
            "release_date": f"{year}-06-01",
            "runtime": str(minutes),
            "production_countries": f"[{{'name': '{country}'}}]",
            "spoken_languages": f"[{{'name': '{language}'}}]",
        }

    rows = [make_candidate(1931 + n, 60, "Peru", "Spanish") for n in range(30)]
    rows += [make_candidate(2001, 101, "France", "French")] * 5
    page_fields = {
        "Running time": "100 minutes",
        "Country": "France",
        "Language": "French",
    }
    page_json = json.dumps(page(1, title="Home", year=2000, **page_fields))
    data_dir = write_tables(
        tmp_path,
        wiki_records=[(1, page_json), (2, page_json)],
        catalogue=[{"row_no": n, **row} for n, row in enumerate(rows, 1)],
    )
    links_df = queries.film_link_model(spark, data_dir).select("record_no", "row_no")
    assert_same_rows(links_df, [(1, 31), (2, 31)])
