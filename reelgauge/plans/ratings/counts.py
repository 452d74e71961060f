"""Aggregate ratings into counts, using map-side partial aggregation before any shuffle."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, isnotnull, lit

from reelgauge.functions.numbers import is_finite
from reelgauge.operators.pivot import (
    count_by_keys,
    pivot_counts,
    pivot_aggregated_counts,
)
from reelgauge.scratch import materialize
from reelgauge.sources.warehouse import Warehouse
from reelgauge.sources.wide_tables import (
    COLUMNS_PER_GROUP,
    read_cells,
    replace_wide_table,
)

COUNT_PREFIX = "rating_"

# Maps each value on the rating scale (0.5 to 5.0 in steps of 0.5) to its count column name.
SCALE_COLUMNS = {
    half_stars / 2: f"{COUNT_PREFIX}{half_stars / 2}".replace(".", "_")
    for half_stars in range(1, 11)
}


def count_by_rating_value(ratings: DataFrame) -> DataFrame:
    """Count non-null user IDs and timestamps per film and finite rating value."""
    count_aliases = {"user_id": "user_count", "epoch_seconds": "time_count"}
    return count_by_keys(
        ratings.filter(is_finite("rating")), ["movie_id", "rating"], count_aliases
    )


def pivot_rating_counts(ratings: DataFrame, total: str | None = None) -> DataFrame:
    """Count each film's ratings with a non-null user ID, pivoted to one column per scale value.

    See :func:`pivot_counts` for ``total``.
    """
    return pivot_counts(ratings, "movie_id", "rating", "user_id", SCALE_COLUMNS, total)


def pivot_rating_counts_with_total(ratings: DataFrame) -> tuple[DataFrame, int]:
    """Return materialized :func:`pivot_rating_counts` and the input row count, in one scan."""
    observation = Observation()
    counts = pivot_rating_counts(ratings, total="_rows").observe(
        observation, F.sum("_rows").alias("rows")
    )
    is_rated = isnotnull("movie_id") & isnotnull(coalesce(*SCALE_COLUMNS.values()))
    materialized_counts = materialize(counts.filter(is_rated).drop("_rows"))
    return materialized_counts, observation.get["rows"] or 0


def write_dynamic_counts(
    ratings: DataFrame,
    target: Warehouse,
    table_name: str,
    columns_per_group: int = COLUMNS_PER_GROUP,
    transform_group: Callable[[int, DataFrame], DataFrame] = lambda _, counts: counts,
) -> None:
    """Write a zero-filled pivot of rating counts with one column per distinct finite rating.

    This is the dynamic-schema counterpart of :func:`pivot_rating_counts`. ``transform_group`` is
    applied to each column group, along with its index, before the group is written.
    """
    finite_ratings = ratings.filter(is_finite("rating"))
    counts = materialize(
        count_by_keys(finite_ratings, ["movie_id", "rating"], {"user_id": "count"})
    )

    def build_group(index: int, rating_by_column: dict[str, object]) -> DataFrame:
        return transform_group(
            index,
            pivot_aggregated_counts(
                counts, "movie_id", "rating", "count", rating_by_column
            ),
        )

    column_name = concat(lit(COUNT_PREFIX), col("value").cast("string"))
    replace_wide_table(
        target,
        table_name,
        counts.select("rating"),
        column_name,
        build_group,
        columns_per_group,
    )


def summarize_dynamic_counts(source: Warehouse, table_name: str) -> DataFrame:
    """Summarize each count column written by :func:`write_dynamic_counts`.

    Returns the column's rating value, position, total and number of zero cells.
    """
    return (
        read_cells(source, table_name, "bigint")
        .groupBy(col("value").alias("rating"), "pos")
        .agg(
            F.sum("cell").alias("total"), count_if(col("cell") == 0).alias("zero_cells")
        )
    )


def aggregate_film_ratings(ratings: DataFrame) -> DataFrame:
    """Compute ``rating_count`` and ``rating_sum`` over each film's finite ratings."""
    return (
        ratings.filter(isnotnull("movie_id") & is_finite("rating"))
        .groupBy("movie_id")
        .agg(count("*").alias("rating_count"), F.sum("rating").alias("rating_sum"))
    )
