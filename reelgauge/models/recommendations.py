"""Exact top-k recommendations of unrated films from each user's latent factors.

Every user is first scored against one block of top candidates: the films whose bias and factors
allow the highest scores. An upper bound on all other films identifies the users whose top-k is
already final, and only the remaining users are scored against those films. Each pair of a user
block and a film block is a tile, searched by one task. The task recursively bisects its users in
factor space, each time pruning the films that cannot reach the top-k of any user in that half. The
full user-film score matrix is never materialized, and the result is still exact.
"""

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    floor,
    get,
    greatest,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    xxhash64,
    zeroifnull,
)

from reelgauge.functions.expressions import let
from reelgauge.models.tendencies import MatrixFactorizationModel, clip_to_rating_scale
from reelgauge.operators.joins import size_aware_lookup_join
from reelgauge.operators.ordering import top_per_group
from reelgauge.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCORES_AT_ONCE = 150_000
_TASTE_QUANTILES = [0.05, 0.5, 0.95, 0.999]
_CEILING_STEPS = 32
# Widen bounds by far more than any floating-point error, so that pruning never drops a tie.
_SLACK = 1e-9


class _Group(NamedTuple):
    """A subset of a tile's ``users`` and ``films``, each a column of ``tastes`` or ``vectors``.

    ``raters`` and ``rated`` hold the user and film column indices of each rating in the subset.
    """

    users: np.ndarray
    tastes: np.ndarray
    films: np.ndarray
    vectors: np.ndarray
    raters: np.ndarray
    rated: np.ndarray

    def with_users(self, mask: np.ndarray) -> "_Group":
        columns = np.flatnonzero(mask)
        rating_mask = mask[self.raters]
        ratings = (mask.cumsum() - 1)[self.raters[rating_mask]], self.rated[rating_mask]
        users = self.users[columns]
        user_vectors = self.tastes.take(columns, axis=1)
        return _Group(users, user_vectors, self.films, self.vectors, *ratings)

    def with_films(self, mask: np.ndarray) -> "_Group":
        columns = np.flatnonzero(mask)
        rating_mask = mask[self.rated]
        ratings = self.raters[rating_mask], (mask.cumsum() - 1)[self.rated[rating_mask]]
        films = self.films[columns]
        vectors = self.vectors.take(columns, axis=1)
        return _Group(self.users, self.tastes, films, vectors, *ratings)


def recommend_top_films(
    model: MatrixFactorizationModel,
    ratings: DataFrame,
    films: DataFrame,
    count: int = 10,
    *,
    films_per_block: int = 250_000,
    users_per_block: int = 50_000,
) -> DataFrame:
    """Recommend the top ``count`` unrated ``films`` for every user in ``ratings``.

    ``films`` has one row per ``movie_id``. Returns ``user_id``, ``place``, the columns of ``films``
    and the model's ``predicted_rating``. Films are ranked before predictions are clipped to the
    rating scale, and ties are broken by lower id. Cold-start users and films get zero bias and
    factors.
    """
    if count < 1:
        raise ValueError("at least one film must be recommended")
    vector_cols = ["bias", *model.factors]
    vectors = materialize(
        films.select("movie_id")
        .dropna()
        .join(model.films, "movie_id", "left")
        .select("movie_id", array(*map(zeroifnull, vector_cols)).alias("vector"))
    )
    user_vector = array(lit(1.0), *map(zeroifnull, model.factors))
    users = materialize(
        ratings.select("user_id")
        .dropna()
        .distinct()
        .join(model.users, "user_id", "left")
        .select("user_id", zeroifnull("bias").alias("bias"), user_vector.alias("taste"))
    )

    def search(users: DataFrame, vectors: DataFrame, ratings: DataFrame) -> DataFrame:
        return _tile_lists(
            users, vectors, ratings, count, films_per_block, users_per_block
        )

    if vectors.count() <= films_per_block or users.isEmpty():
        top_k = _explode_recommendations(materialize(search(users, vectors, ratings)))
    else:
        is_top = _is_top_candidate(users, vectors, films_per_block)
        top_films = materialize(vectors.filter(is_top))
        others = materialize(vectors.filter(~is_top))
        first_pass = materialize(search(users, top_films, ratings))
        is_final = (get("scores", count - 1) > _score_upper_bound(others)).eqNullSafe(
            True
        )
        top_k = _explode_recommendations(first_pass.filter(is_final))
        pending = materialize(first_pass.filter(~is_final))
        if not pending.isEmpty():
            pending_ratings = size_aware_lookup_join(
                ratings, pending.select("user_id"), ["user_id"], "semi"
            )
            second_pass = search(
                pending.select(*users.columns), others, pending_ratings
            )
            candidates = _explode_recommendations(pending.union(second_pass))
            order = [desc("score"), "movie_id"]
            top_k = top_k.union(
                materialize(top_per_group(candidates, ["user_id"], order, count))
            )

    top_k = top_k.selectExpr(
        "user_id", "place", "movie_id", "bias + score AS _estimate"
    )
    film_details = materialize(
        films.join(top_k.select("movie_id").distinct(), "movie_id", "semi")
    )
    predicted = clip_to_rating_scale(col("_estimate") + model.mean).alias(
        "predicted_rating"
    )
    # Hint a merge join: the materialized lists compress so well that Spark would otherwise
    # broadcast far too many rows.
    enriched = size_aware_lookup_join(top_k.hint("merge"), film_details, ["movie_id"])
    return enriched.select("user_id", "place", *films.columns, predicted)


def _factor_norm(vector_col: str) -> Column:
    """Return the L2 norm of a film's or user's factors, skipping the leading film-bias term."""
    factors = F.slice(vector_col, 2, size(vector_col))
    return sqrt(aggregate(factors, lit(0.0), lambda acc, x: acc + x * x))


def _is_top_candidate(users: DataFrame, vectors: DataFrame, max_films: int) -> Column:
    """Flag up to ``max_films`` films with the highest score bounds at several user-norm quantiles.

    This heuristic only affects how many users need a second pass, never the results.
    """
    user_norms = users.select(
        percentile_approx(_factor_norm("taste"), _TASTE_QUANTILES)
    ).first()[0]
    bounds = [
        col("vector")[0] + _factor_norm("vector") * user_norm
        for user_norm in user_norms
    ]
    fraction = max_films / vectors.count() / (2 * len(bounds))
    accuracy = math.ceil(10 / fraction)
    cutoffs = vectors.select(
        *(percentile_approx(b, 1 - fraction, accuracy) for b in bounds)
    ).first()
    return greatest(*(bound > cutoff for bound, cutoff in zip(bounds, cutoffs)))


def _score_upper_bound(vectors: DataFrame) -> Column:
    """Return a strict Cauchy-Schwarz upper bound on any film's score for a ``taste`` vector."""
    films = vectors.select(
        col("vector")[0].alias("bias"), _factor_norm("vector").alias("length")
    )
    max_norm = films.agg(F.max("length")).first()[0] or 1.0
    bucket = floor(col("length") / max_norm * _CEILING_STEPS)
    bucket_maxima = films.groupBy(bucket).agg(F.max("bias"), F.max("length")).collect()

    def max_score(user_norm: Column) -> Column:
        return array_max(
            array(*(user_norm * norm + bias for _, bias, norm in bucket_maxima))
        )

    return let(_factor_norm("taste"), max_score) + _SLACK


def _explode_recommendations(top_k_lists: DataFrame) -> DataFrame:
    entries = posexplode(arrays_zip("movie_ids", "scores"))
    return top_k_lists.select("user_id", "bias", entries).selectExpr(
        "user_id",
        "bias",
        "pos + 1 AS place",
        "col.movie_ids AS movie_id",
        "col.scores AS score",
    )


def _tile_lists(
    users: DataFrame,
    vectors: DataFrame,
    ratings: DataFrame,
    count: int,
    films_per_block: int,
    users_per_block: int,
) -> DataFrame:
    """Return one row per user and film block, with the top unrated ``movie_ids`` and ``scores``."""
    num_film_blocks = max(math.ceil(vectors.count() / films_per_block), 1)
    num_user_blocks = max(
        math.ceil(users.count() / users_per_block),
        math.ceil(
            ratings.sparkSession.sparkContext.defaultParallelism / num_film_blocks
        ),
    )
    film_block = _hash_block_id("movie_id", num_film_blocks).alias("film_block")
    user_block = _hash_block_id("user_id", num_user_blocks).alias("user_block")
    rated = (
        size_aware_lookup_join(
            ratings, vectors.select("movie_id"), ["movie_id"], "semi"
        )
        .groupBy("user_id", film_block)
        .agg(collect_set("movie_id").alias("rated"))
    )
    user_side = users.select(
        "*", user_block, _explode_block_ids(num_film_blocks).alias("film_block")
    )
    user_side = user_side.join(rated.hint("merge"), ["user_id", "film_block"], "left")
    film_side = vectors.select(
        "*", film_block, _explode_block_ids(num_user_blocks).alias("user_block")
    )

    # Tiles are small but compute-heavy, so Spark must not coalesce their partitions by size.
    tile_id = (col("user_block") * num_film_blocks + col("film_block")).cast("int")
    user_tiles, film_tiles = (
        side.withColumn("tile", tile_id)
        .repartitionById(num_user_blocks * num_film_blocks, "tile")
        .groupBy("tile")
        for side in (
            user_side.withColumn("rated", coalesce("rated", array())),
            film_side,
        )
    )

    def score_tile(tile_users: pa.Table, tile_films: pa.Table) -> pa.Table:
        return _top_k_per_tile(tile_users, tile_films, count)

    id_type = users.schema["user_id"].dataType.simpleString()
    return user_tiles.cogroup(film_tiles).applyInArrow(
        score_tile,
        f"user_id {id_type}, bias double, taste array<double>,"
        " movie_ids array<bigint>, scores array<double>",
    )


def _hash_block_id(key: str, blocks: int) -> Column:
    return pmod(xxhash64(col(key).cast("string")), lit(blocks))


def _explode_block_ids(blocks: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(blocks - 1)))


def _top_k_per_tile(users: pa.Table, films: pa.Table, count: int) -> pa.Table:
    """Return each user's top ``count`` unrated films within one tile, by descending score."""
    ids = np.zeros((len(users), count), np.int64)
    scores = np.full((len(users), count), -np.inf)
    if len(users) and len(films):
        films, rated = films.sort_by("movie_id"), users["rated"].combine_chunks()
        film_ids = films["movie_id"].to_numpy()
        user_vectors, vectors = (
            _to_matrix(c.combine_chunks()) for c in (users["taste"], films["vector"])
        )
        rated_film_idx = pc.index_in(rated.flatten(), films["movie_id"]).to_numpy()
        rated_pairs = np.stack(
            [pc.list_parent_indices(rated).to_numpy(), rated_film_idx]
        )
        root = _Group(
            np.arange(len(users)),
            user_vectors,
            np.arange(len(films)),
            vectors,
            *rated_pairs,
        )
        for group in _split_user_group(root, count):
            user_idx, rank, film_idx, score = _top_entries(group, count)
            ids[user_idx, rank], scores[user_idx, rank] = film_ids[film_idx], score
    is_filled = scores > -np.inf
    offsets = np.append(0, is_filled.sum(axis=1).cumsum())
    result = users.select(["user_id", "bias", "taste"])
    for name, values in (("movie_ids", ids), ("scores", scores)):
        result = result.append_column(
            name, pa.ListArray.from_arrays(offsets, values[is_filled])
        )
    return result


def _split_user_group(group: _Group, count: int) -> Iterator[_Group]:
    """Recursively bisect users on their widest factor, pruning films, until groups are small."""
    low = group.tastes.min(axis=1)
    high = group.tastes.max(axis=1)
    k = count + np.bincount(group.raters, minlength=1).max()
    if k < len(group.films):
        group = group.with_films(_candidate_mask(group.vectors, low, high, k))
    if len(group.users) == 1 or len(group.users) * len(group.films) <= _SCORES_AT_ONCE:
        yield group
        return
    middle = len(group.users) // 2
    is_lower = np.zeros(len(group.users), bool)
    is_lower[np.argpartition(group.tastes[(high - low).argmax()], middle)[:middle]] = (
        True
    )
    for half_mask in (is_lower, ~is_lower):
        yield from _split_user_group(group.with_users(half_mask), count)


def _candidate_mask(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> np.ndarray:
    """Flag films that may rank in the top ``k`` for a user vector between ``low`` and ``high``."""
    scores = (low + high) / 2 @ vectors
    # Subtracting one vector from all films preserves the ranking, and using the centroid of the
    # top films tightens the bounds.
    centroid = vectors[:, np.argpartition(scores, -k)[-k:]].mean(axis=1, keepdims=True)
    margins = (high - low) / 2 @ np.abs(vectors - centroid) + _SLACK
    return scores + margins >= np.partition(scores - margins, -k)[-k]


def _top_entries(group: _Group, count: int) -> tuple[np.ndarray, ...]:
    """Return the user index, 0-based rank, film index and score of a small group's top entries."""
    approx_scores = group.tastes.T @ group.vectors
    approx_scores[group.raters, group.rated] = -np.inf
    kth = -min(count, len(group.films))
    cutoffs = np.partition(approx_scores, kth)[:, [kth]] - _SLACK
    users, films = np.divmod(np.flatnonzero(approx_scores > cutoffs), len(group.films))
    # Matrix multiplication may round identical films differently. Summing in order preserves ties.
    scores = sum(group.tastes[:, users] * group.vectors[:, films])
    order = np.lexsort((-scores, users))
    ranks = np.arange(len(users)) - np.searchsorted(users, users)
    top_k = order[ranks < count]
    return (
        group.users[users[top_k]],
        ranks[ranks < count],
        group.films[films[top_k]],
        scores[top_k],
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return np.ascontiguousarray(
        list_array.flatten().to_numpy().reshape(len(list_array), -1).T
    )
