"""End-to-end film ETL job: read the three sources, reconcile them and load the warehouse.

Every variant validates the catalogue before modifying a table, and a failed write fails the job.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import arrays_zip, concat, count

from reelgauge.functions.expressions import quoted
from reelgauge.operators.joins import lookup_join
from reelgauge.plans.catalogue.clean import validate_catalogue
from reelgauge.plans.movies.reconcile import MOVIES, FilmSources
from reelgauge.plans.ratings.counts import (
    pivot_rating_counts_with_total,
    write_dynamic_counts,
)
from reelgauge.plans.ratings.load import (
    filter_valid_ratings,
    read_ratings_csv,
    parse_and_quarantine_ratings,
)
from reelgauge.plans.wiki.films import build_typed_films
from reelgauge.plans.wiki.load import quarantine_unreadable_files
from reelgauge.progress import reporting_progress
from reelgauge.scratch import materialize
from reelgauge.session import run_concurrently
from reelgauge.sources import tables
from reelgauge.sources.csv_records import read_by_header, read_csv
from reelgauge.sources.deliveries import read_delivered_lines
from reelgauge.sources.json_records import (
    parse_records,
    read_array_files,
    read_ordered_lines,
)
from reelgauge.sources.warehouse import LoadReport, Warehouse
from reelgauge.sources.wide_tables import COLUMNS_PER_GROUP, read_column_groups


class FilmInputPaths(NamedTuple):
    """Paths to the three inputs of the film job."""

    wiki: str
    catalogue: str
    ratings: str


def load_films(
    spark: SparkSession, inputs: FilmInputPaths, target: Warehouse
) -> list[LoadReport]:
    """Overwrite ``movies`` and ``movies_ratings`` and reload ``ratings`` from three Parquet tables.

    The load is idempotent and safe to rerun after an interruption.
    """
    return load_film_tables(*_read_tables(spark, inputs), target)


def load_film_files(
    spark: SparkSession,
    inputs: FilmInputPaths,
    target: Warehouse,
    quarantine: Warehouse,
) -> list[LoadReport]:
    """Load the same tables as :func:`load_films` from delivered JSON and CSV files.

    Unreadable wiki files and malformed rating lines are quarantined.
    """
    columns = tables.CATALOGUE_COLUMNS
    records, catalogue, rating_lines = run_concurrently(
        spark,
        lambda: quarantine_unreadable_files(
            read_array_files(spark, inputs.wiki), quarantine
        ),
        lambda: materialize(read_by_header(spark, inputs.catalogue, columns)),
        lambda: parse_and_quarantine_ratings(
            read_delivered_lines(spark, inputs.ratings), quarantine
        ),
    )
    sources = FilmSources(build_typed_films(records, ["file_id", "pos"]), catalogue)
    return load_film_tables(sources, filter_valid_ratings(rating_lines), target)


def load_large_film_files(
    spark: SparkSession, inputs: FilmInputPaths, order_key: str, target: Warehouse
) -> list[LoadReport]:
    """Load the same tables as :func:`load_films` without reading any whole file into memory.

    The wiki input is JSON Lines, ordered by the ``order_key`` field. The catalogue and ratings are
    CSV with exactly the expected headers. A malformed row fails the job before any table changes.
    """
    records = read_ordered_lines(spark, inputs.wiki, order_key)
    catalogue_schema = tables.build_schema(
        **dict.fromkeys(tables.CATALOGUE_COLUMNS, tables.TEXT)
    )
    catalogue = read_csv(spark, inputs.catalogue, catalogue_schema, multi_line=True)
    catalogue, ratings = run_concurrently(
        spark,
        lambda: materialize(catalogue),
        lambda: target.stage("ratings", read_ratings_csv(spark, inputs.ratings)),
    )
    return load_film_tables(
        FilmSources(build_typed_films(records), catalogue), ratings, target
    )


def load_film_tables(
    sources: FilmSources, ratings: DataFrame, target: Warehouse
) -> list[LoadReport]:
    """Load the three warehouse tables from source DataFrames, regardless of input format."""
    with reporting_progress(target.spark, "film load"):
        validate_catalogue(sources.catalogue)
        counts, total = pivot_rating_counts_with_total(ratings)
        observation = Observation()
        rated_movies = sources.movies_with_ratings(ratings, counts).observe(
            observation, count("*").alias("n")
        )
        # Both film tables derive from one staged result, fully written before either is replaced.
        movies_ratings = target.stage("movies_ratings", rated_movies)
        return run_concurrently(
            target.spark,
            lambda: target.replace("movies", movies_ratings.selectExpr(*MOVIES.names)),
            lambda: target.replace(
                "movies_ratings", movies_ratings, observation.get["n"]
            ),
            lambda: target.reload("ratings", ratings, total),
        )


def load_screened_films(
    spark: SparkSession, inputs: FilmInputPaths, target: Warehouse
) -> list[LoadReport]:
    """Overwrite ``movies``, excluding false matches, and append to ``ratings``."""
    sources, ratings = _read_tables(spark, inputs)
    with reporting_progress(spark, "screened film load"):
        validate_catalogue(sources.catalogue)
        movies = sources.movies(drop_wrong_matches=True)
        return [target.replace("movies", movies), target.append("ratings", ratings)]


def load_dynamic_rating_counts(
    sources: FilmSources,
    ratings: DataFrame,
    target: Warehouse,
    columns_per_group: int = COLUMNS_PER_GROUP,
) -> None:
    """Overwrite ``movies_ratings`` with the movies and one count column per distinct rating value.

    Additional column groups are written to separate tables with one row per ``kaggle_id``.
    """
    validate_catalogue(sources.catalogue)
    movies = materialize(sources.movies())

    def join_to_movies(group_index: int, counts: DataFrame) -> DataFrame:
        base_df = movies.select("kaggle_id").distinct() if group_index else movies
        counts = counts.withColumnRenamed("movie_id", "kaggle_id")
        rated_movies = lookup_join(
            base_df, counts, ["kaggle_id"], "left", hot=sources.hot_kaggle_ids
        )
        return rated_movies.fillna(0, [quoted(name) for name in counts.columns[1:]])

    write_dynamic_counts(
        ratings, target, "movies_ratings", columns_per_group, join_to_movies
    )


def read_dynamic_rating_counts(source: Warehouse) -> DataFrame:
    """Read the output of :func:`load_dynamic_rating_counts`, with a ``rating_counts`` array."""
    movies, *extra_groups = read_column_groups(source, "movies_ratings", "bigint")
    for group in extra_groups:
        movies = lookup_join(
            movies, group.toDF("kaggle_id", "more"), ["kaggle_id"], null_safe=True
        )
        movies = movies.withColumn("cells", concat("cells", "more")).drop("more")
    counts = arrays_zip("cells.value", "cells.cell")
    entries = counts.cast("array<struct<rating:double, rating_count:bigint>>")
    return movies.withColumn("rating_counts", entries).drop("cells")


def _read_tables(
    spark: SparkSession, inputs: FilmInputPaths
) -> tuple[FilmSources, DataFrame]:
    records = parse_records(
        spark.read.schema(tables.WIKI_RECORDS_SCHEMA).parquet(inputs.wiki)
    )
    catalogue = spark.read.schema(tables.CATALOGUE_SCHEMA).parquet(inputs.catalogue)
    ratings = spark.read.schema(tables.RATINGS_SCHEMA).parquet(inputs.ratings)
    return FilmSources(build_typed_films(records), catalogue), ratings
