"""Biased matrix factorization of ratings, fitted with alternating least squares (ALS).

A rating is modelled as the global mean plus a user bias, a film bias and the dot product of their
latent factors. Each step is one join and one aggregation per user or film, so even a film with a
third of all ratings is aggregated in parallel across tasks. MLlib's ALS would load all of that
film's ratings into one task, and it supports neither bias terms nor 64-bit IDs. The ratings are
partitioned once by user and once by film; after that, only the model and the aggregation inputs
are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    xxhash64,
)

from reelgauge.operators.joins import hot_keys, lookup_join, repeated_lookups
from reelgauge.operators.rows import with_columns_in_steps
from reelgauge.scratch import materialize, release_materialized

MIN_RATING = 0.5
MAX_RATING = 5.0


@dataclass(frozen=True)
class MatrixFactorizationModel:
    """A fitted model. ``users`` and ``films`` each contain an ID, ``bias`` and the ``factors``."""

    mean: float
    users: DataFrame
    films: DataFrame
    factors: tuple[str, ...]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the rating scale. Unseen IDs get zero bias and factors."""
        joined_df = df
        for prefix, key, params_df in (
            ("user", "user_id", self.users),
            ("film", "movie_id", self.films),
        ):
            prefixed_df = params_df.withColumnsRenamed(
                {c: f"{prefix}_{c}" for c in ("bias", *self.factors)}
            )
            joined_df = lookup_join(
                joined_df, prefixed_df, [key], "left", hot=hot_keys(df, [key])
            )
        terms = [
            "user_bias",
            "film_bias",
            *(f"user_{f} * film_{f}" for f in self.factors),
        ]
        prediction = (
            expr(" + ".join(f"coalesce({term}, 0)" for term in terms)) + self.mean
        )
        return joined_df.select(
            *df.columns, clip_to_rating_scale(prediction).alias("prediction")
        )


def clip_to_rating_scale(prediction: Column) -> Column:
    """Clip a prediction to the range ``[MIN_RATING, MAX_RATING]``."""
    return greatest(lit(MIN_RATING), least(lit(MAX_RATING), prediction))


def is_valid_rating() -> Column:
    """Return a predicate for rows with non-null user and movie IDs and an in-range rating."""
    in_range = col("rating").between(MIN_RATING, MAX_RATING)
    return isnotnull("user_id") & isnotnull("movie_id") & in_range


def fit_matrix_factorization(
    ratings: DataFrame, *, rank: int = 0, sweeps: int = 2, penalty: float = 4.0
) -> MatrixFactorizationModel:
    """Fit biases and ``rank`` latent factors to the valid ratings in ``sweeps`` ALS iterations.

    ``penalty`` is the L2 (ridge) regularization strength. It acts like that many additional
    ratings with zero residual, shrinking estimates towards the mean.
    """
    ratings = ratings.filter(is_valid_rating()).select("user_id", "movie_id", "rating")
    global_mean = ratings.agg(avg("rating")).first()[0] or (MIN_RATING + MAX_RATING) / 2
    centred_df = ratings.withColumn("rating", col("rating") - global_mean)
    factors = tuple(f"factor_{index}" for index in range(rank))
    film_biases_df = _fit_ridge_per_key(
        centred_df.withColumn("bias", lit(0.0)), "movie_id", (), penalty
    )
    films_df = materialize(
        film_biases_df.withColumns(
            {name: _initial_factor_value(name) for name in factors}
        )
    )

    hot_users = hot_keys(centred_df, ["user_id"])
    num_partitions = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def refit(key: str, training_df: DataFrame) -> DataFrame:
        # A user's few ratings span tasks and are much cheaper to shuffle than partial aggregates.
        if key == "user_id" and not hot_users:
            training_df = training_df.repartition(num_partitions, key)
        return materialize(_fit_ridge_per_key(training_df, key, factors, penalty))

    with (
        repeated_lookups(centred_df, ["user_id"], hot=hot_users) as join_users,
        repeated_lookups(centred_df, ["movie_id"]) as join_films,
    ):
        users_df = refit("user_id", join_films(films_df))
        for _ in range(sweeps - 1):
            release_materialized(films_df)
            films_df = refit("movie_id", join_users(users_df))
            release_materialized(users_df)
            users_df = refit("user_id", join_films(films_df))
    return MatrixFactorizationModel(global_mean, users_df, films_df, factors)


def _initial_factor_value(factor: str) -> Column:
    """Return a deterministic pseudo-random value between -0.5 and 0.5."""
    return xxhash64("movie_id", lit(factor)) / float(2**64)


def _fit_ridge_per_key(
    training_df: DataFrame, key: str, factors: Sequence[str], penalty: float
) -> DataFrame:
    """Fit a ridge regression of ``rating - bias`` on an intercept and the fixed factors per key."""
    terms = ["1D", *factors, "(rating - bias)"]
    num_coeffs = len(terms) - 1

    def cell_name(row: int, column: int) -> str:
        return f"cell_{row}_{column}"

    def moment_sql(row: int, column: int) -> str:
        sum_sql = f"sum({terms[min(row, column)]} * {terms[max(row, column)]})"
        return f"{sum_sql} + {penalty}D" if row == column else sum_sql

    # Build the augmented matrix of the normal equations; the last column is the right-hand side.
    matrix_df = training_df.groupBy(key).agg(
        *(
            expr(f"{moment_sql(r, c)} AS {cell_name(r, c)}")
            for r in range(num_coeffs)
            for c in range(num_coeffs + 1)
        )
    )

    def elimination_sql(row: int, column: int, pivot: int) -> str:
        scaled = f"{cell_name(pivot, column)} / {cell_name(pivot, pivot)}"
        return (
            scaled
            if row == pivot
            else f"{cell_name(row, column)} - {cell_name(row, pivot)} * {scaled}"
        )

    # Gauss-Jordan elimination. The matrix is positive definite, so no pivot is ever zero.
    for pivot in range(num_coeffs):
        remaining_cells = (
            (r, c) for r in range(num_coeffs) for c in range(pivot + 1, num_coeffs + 1)
        )
        updates = {
            cell_name(r, c): expr(elimination_sql(r, c, pivot))
            for r, c in remaining_cells
        }
        matrix_df = with_columns_in_steps(matrix_df, updates).select(key, *updates)
    return matrix_df.toDF(key, "bias", *factors)
