"""Data quality checks and deduplication for ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from reelgauge.functions.dates import is_plausible_epoch
from reelgauge.functions.numbers import is_finite
from reelgauge.plans.ratings.counts import SCALE_COLUMNS


def build_quality_report(ratings: DataFrame) -> DataFrame:
    """Return one row of exact counts of nulls, off-scale ratings, bad timestamps and duplicates."""

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    total_rows = count_rows_where(lit(True))
    # Count the occurrences of each distinct row first so that all metrics come from a single scan.
    distinct_rows = ratings.groupBy(*ratings.columns).count()
    return distinct_rows.agg(
        total_rows.alias("row_count"),
        count_rows_where(isnull("user_id")).alias("null_users"),
        count_rows_where(isnull("movie_id")).alias("null_movies"),
        count_rows_where(isnull("rating")).alias("null_ratings"),
        count_rows_where(isnull("epoch_seconds")).alias("null_times"),
        count_rows_where(~col("rating").isin(*SCALE_COLUMNS)).alias("off_scale"),
        count_rows_where(~is_plausible_epoch(col("epoch_seconds"))).alias("bad_times"),
        (total_rows - count("*")).alias("repeated_rows"),
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest finite rating and the number of versions for each user and film.

    Null timestamps sort as oldest, and ties are broken in favour of the higher rating.
    """
    return (
        ratings.filter(
            isnotnull("user_id") & isnotnull("movie_id") & is_finite("rating")
        )
        .groupBy("user_id", "movie_id")
        .agg(
            F.max(struct("epoch_seconds", "rating")).alias("latest"),
            count("*").alias("version_count"),
        )
        .select(
            "user_id",
            "movie_id",
            "latest.rating",
            "latest.epoch_seconds",
            "version_count",
        )
    )
