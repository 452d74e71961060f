"""Queries over the ratings in a data directory."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, isnotnull, lit

from reelgauge.functions.dates import epoch_to_timestamp
from reelgauge.functions.numbers import finite, is_finite
from reelgauge.operators.histograms import compute_histograms
from reelgauge.operators.ordering import last_rows, slice_rows
from reelgauge.operators.sampling import sample_rows
from reelgauge.operators.selection import select_rows
from reelgauge.operators.sketches import (
    estimate_distinct,
    estimate_quartiles,
    frequent_values,
)
from reelgauge.operators.statistics import describe, describe_numeric
from reelgauge.plans.ratings import counts, load, quality
from reelgauge.scratch import create_scratch_dir
from reelgauge.session import run_concurrently
from reelgauge.sources.deliveries import read_delivered_lines, split_lines
from reelgauge.sources.incremental import create_scratch_incremental_tables
from reelgauge.sources.tables import read_table, table_path
from reelgauge.sources.warehouse import (
    copy_in_parts,
    scratch_database,
    create_scratch_warehouse,
)
from reelgauge.sources.wide_tables import COLUMNS_PER_GROUP

_RATING_ORDER = ("user_id", "movie_id", "epoch_seconds", "rating")


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per film and value in long format, as used as input to the pivots."""
    return counts.count_by_rating_value(read_table(spark, data_dir, "ratings"))


def rating_counts_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each film's rating counts into ten columns, one per value on the standard scale."""
    return counts.pivot_rating_counts(read_table(spark, data_dir, "ratings"))


def rating_counts_open_pivot(
    spark: SparkSession, data_dir: str, columns_per_group: int = COLUMNS_PER_GROUP
) -> DataFrame:
    """Write a dynamic pivot with one column per distinct rating, and summarize its columns."""
    ratings = read_table(spark, data_dir, "ratings")
    target = create_scratch_warehouse(spark)
    counts.write_dynamic_counts(ratings, target, "rating_counts", columns_per_group)
    return counts.summarize_dynamic_counts(target, "rating_counts")


def ratings_with_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings with epoch seconds converted to a UTC timestamp."""
    return (
        read_table(spark, data_dir, "ratings")
        .withColumn("rated_at", epoch_to_timestamp(col("epoch_seconds")))
        .drop("epoch_seconds")
    )


def ratings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and quartiles over all ratings as a sanity check."""
    return describe(read_table(spark, data_dir, "ratings"), "rating")


def numeric_columns_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles per numeric column of the two largest tables."""

    def summarize_table(table_name: str) -> DataFrame:
        stats = describe_numeric(read_table(spark, data_dir, table_name))
        return stats.select(lit(table_name).alias("table_name"), "*")

    jobs = (
        functools.partial(summarize_table, name) for name in ("ratings", "measurement")
    )
    return functools.reduce(DataFrame.union, run_concurrently(spark, *jobs))


def film_rating_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles of each film's ratings."""
    ratings = read_table(spark, data_dir, "ratings")
    valid_ratings = ratings.filter(isnotnull("movie_id") & is_finite("rating"))
    return describe(valid_ratings, "rating", ["movie_id"])


def ratings_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute a histogram of the ratings to show their distribution and any outliers."""
    return compute_histograms(
        read_table(spark, data_dir, "ratings"), "rating", [bins]
    ).drop("bins")


def ratings_slice(
    spark: SparkSession, data_dir: str, start: int = 3600, stop: int = 3605
) -> DataFrame:
    """Return the ratings at positions ``[start, stop)``, ordered by user, film and timestamp."""
    return slice_rows(
        read_table(spark, data_dir, "ratings"), _RATING_ORDER, start, stop
    )


def ratings_middle_rows(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return ``count`` rows from the midpoint of the ordered ratings, without a full sort."""
    ratings = read_table(spark, data_dir, "ratings")
    midpoint = ratings.count() // 2
    return select_rows(ratings, _RATING_ORDER, midpoint, midpoint + count)


def ratings_last_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the last ``count`` ratings and their positions, ordered by user, film and timestamp."""
    return last_rows(read_table(spark, data_dir, "ratings"), _RATING_ORDER, count)


def ratings_sample(
    spark: SparkSession, data_dir: str, count: int = 5, seed: int = 0
) -> DataFrame:
    """Return a random sample of ratings that is deterministic for a given seed."""
    return sample_rows(read_table(spark, data_dir, "ratings"), count, seed)


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row count of each data quality issue, for review before loading."""
    return quality.build_quality_report(read_table(spark, data_dir, "ratings"))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating and the number of versions for each user and film."""
    return quality.get_latest_ratings(read_table(spark, data_dir, "ratings"))


def rating_time_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and approximate quartiles of each film's rating timestamps."""
    ratings = read_table(spark, data_dir, "ratings").filter("movie_id IS NOT NULL")
    return estimate_quartiles(ratings, "epoch_seconds", ["movie_id"])


def distinct_raters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each film."""
    ratings = read_table(spark, data_dir, "ratings").filter("movie_id IS NOT NULL")
    rater_counts = estimate_distinct(ratings, "user_id", ["movie_id"])
    return rater_counts.toDF("movie_id", "rating_count", "rater_estimate")


def most_rated_films_approx(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the most-rated films in one pass. These hot keys skew any job keyed by film."""
    return frequent_values(read_table(spark, data_dir, "ratings"), "movie_id", share)


def rating_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered line into a typed rating or a ``bad_line``, and quarantine bad lines."""
    lines = read_delivered_lines(spark, table_path(data_dir, "rating_files"))
    return load.parse_and_quarantine_ratings(
        lines, quarantine=create_scratch_warehouse(spark)
    ).drop("file_name")


def ratings_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings table, then truncate and reload it from the delivered files."""
    with scratch_database(spark) as target:
        target.replace("ratings", read_table(spark, data_dir, "ratings"))
        load.bulk_load(
            read_delivered_lines(spark, table_path(data_dir, "rating_files")), target
        )
        return target.read("ratings")


def ratings_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the ratings table, append each delivered file once, and return the table."""
    tables = create_scratch_incremental_tables(spark)
    load.start_ratings(tables, read_table(spark, data_dir, "ratings"))
    files = read_table(spark, data_dir, "rating_files")
    load.append_ratings(tables, files, split_lines(files))
    return tables.read(load.STORED_RATINGS)


def rating_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize counts per film and rating, merge in the delivered files, and return the table."""
    tables = create_scratch_incremental_tables(spark)
    load.start_counts(tables, read_table(spark, data_dir, "ratings"))
    files = read_table(spark, data_dir, "rating_files")
    load.merge_counts(tables, files, split_lines(files))
    return tables.read(load.STORED_COUNTS)


def ratings_monthly_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ratings partitioned by month, then read back and summarize each partition."""
    export_dir = create_scratch_dir(spark, "ratings-by-month")
    load.export_by_month(read_table(spark, data_dir, "ratings"), export_dir)
    return (
        load.read_monthly_export(spark, export_dir)
        .groupBy("rating_month")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("movie_id").alias("film_count"),
            avg(finite("rating")).alias("mean_rating"),
        )
    )


def sql_table_parallel_copy(
    spark: SparkSession, data_dir: str, split_column: str = "movie_id", parts: int = 8
) -> DataFrame:
    """Write the ratings to a SQL table, copy it to files by range partition, and return the copy."""
    target = create_scratch_warehouse(spark)
    with scratch_database(spark) as source:
        source.replace("ratings", read_table(spark, data_dir, "ratings"))
        copy_in_parts(source, target, "ratings", split_column, parts)
    return target.read("ratings")
