"""Reports that combine films with ratings. Ratings are aggregated per film before any join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    when,
)

from reelgauge.operators.joins import lookup_join
from reelgauge.operators.ordering import top_per_group
from reelgauge.plans.catalogue.clean import clean_catalogue, get_dated_films
from reelgauge.plans.movies.reconcile import FilmSources
from reelgauge.plans.ratings.counts import aggregate_film_ratings

# Captures each name in the catalogue's serialized genres, e.g. [{'id': 501, 'name': 'Drama'}].
_GENRE_NAME_PATTERN = "'name': '([^']*)'"


def rank_films_per_year(
    catalogue: DataFrame, ratings: DataFrame, top_n: int = 10, min_ratings: int = 10
) -> DataFrame:
    """Return the top-rated films per release year among those with at least ``min_ratings``."""
    rating_totals = aggregate_film_ratings(ratings).filter(
        col("rating_count") >= min_ratings
    )
    rated_films = (
        get_dated_films(catalogue)
        .join(rating_totals, "movie_id")
        .withColumn("mean_rating", col("rating_sum") / col("rating_count"))
    )
    order_by = [desc("mean_rating"), desc("rating_count"), "movie_id"]
    return top_per_group(rated_films, ["release_year"], order_by, top_n).select(
        "release_year", "place", "movie_id", "title", "rating_count", "mean_rating"
    )


def summarize_genres_by_year(catalogue: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate films and ratings by genre and release year, counting a film in all its genres."""
    genres = array_distinct(regexp_extract_all("genres", lit(_GENRE_NAME_PATTERN)))
    return (
        get_dated_films(catalogue)
        .join(aggregate_film_ratings(ratings), "movie_id", "left")
        .withColumn("genre", explode(genres))
        .groupBy("genre", "release_year")
        .agg(count("*").alias("film_count"), *_pooled_rating_aggregates())
    )


def summarize_directors(sources: FilmSources, ratings: DataFrame) -> DataFrame:
    """Return each director's film count, first and last release date, and rating statistics."""
    director_films = (
        sources.movies()
        .filter("kaggle_id IS NOT NULL")
        .select(explode("director").alias("director"), "kaggle_id", "release_date")
        .groupBy("director", "kaggle_id")
        .agg(
            F.min("release_date").alias("earliest"),
            F.max("release_date").alias("latest"),
        )
    )
    rating_totals = aggregate_film_ratings(ratings).withColumnRenamed(
        "movie_id", "kaggle_id"
    )
    return (
        lookup_join(
            director_films,
            rating_totals,
            ["kaggle_id"],
            "left",
            hot=sources.hot_kaggle_ids,
        )
        .groupBy("director")
        .agg(
            count("*").alias("film_count"),
            F.min("earliest").alias("first_release"),
            F.max("latest").alias("last_release"),
            *_pooled_rating_aggregates(),
        )
    )


def find_orphaned_films(sources: FilmSources, ratings: DataFrame) -> DataFrame:
    """Return rated films missing from the movies table, with rating counts and a ``reason``."""
    # Use a sort-merge join because Spark underestimates the size of the typed pages.
    pages = sources.pages.select("imdb_id", lit(True).alias("has_page")).hint("merge")
    match_counts = (
        lookup_join(
            clean_catalogue(sources.catalogue),
            pages,
            ["imdb_id"],
            "left",
            hot=sources.hot_imdb_ids,
        )
        .groupBy(col("id").alias("movie_id"))
        .agg(count("has_page").alias("pair_count"))
    )
    rating_counts = (
        ratings.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(
            count("*").alias("rating_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    reason = when(isnull("pair_count"), "not_in_clean_catalogue").otherwise(
        "no_wiki_film"
    )
    return (
        rating_counts.join(match_counts, "movie_id", "left")
        .filter("coalesce(pair_count, 0) = 0")
        .select("movie_id", "rating_count", "user_count", reason.alias("reason"))
    )


def _pooled_rating_aggregates() -> list[Column]:
    total_count = F.sum("rating_count")
    return [
        coalesce(total_count, lit(0)).alias("rating_count"),
        (F.sum("rating_sum") / total_count).alias("mean_rating"),
    ]
