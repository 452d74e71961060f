"""Queries that fit a model to the tables in a data directory and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelgauge.models.audiences import find_similar_audiences
from reelgauge.models.linking import propose_links
from reelgauge.models.recommendations import recommend_top_films
from reelgauge.models.revenue import estimate_revenues
from reelgauge.models.tendencies import fit_matrix_factorization, is_valid_rating
from reelgauge.plans.movies.reconcile import FilmSources
from reelgauge.scratch import materialize
from reelgauge.sources.json_records import parse_records
from reelgauge.sources.tables import read_table

TASTE_MODEL = {"rank": 4, "sweeps": 6, "penalty": 6.0}


def revenue_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing revenues with a log-log regression of revenue on budget."""
    return estimate_revenues(read_table(spark, data_dir, "catalogue"))


def film_link_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a catalogue row for every film page, holding out 20% of the pages from training."""
    records = parse_records(read_table(spark, data_dir, "wiki_records"))
    is_held_out = col("record_no") % 5 == 0
    return propose_links(
        records, read_table(spark, data_dir, "catalogue"), ~is_held_out
    )


def rating_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and film biases on 90% of the ratings and predict the held-out 10%."""
    ratings = read_table(spark, data_dir, "ratings").filter(is_valid_rating())
    is_held_out = col("epoch_seconds") % 10 == 0
    return fit_matrix_factorization(ratings.filter(~is_held_out)).predict(
        ratings.filter(is_held_out)
    )


def film_recommendations(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Recommend each user's top ``count`` unrated films using matrix factorization."""
    ratings = read_table(spark, data_dir, "ratings")
    model = fit_matrix_factorization(ratings, **TASTE_MODEL)
    return recommend_top_films(model, ratings, _films(spark, data_dir), count)


def similar_films(
    spark: SparkSession, data_dir: str, count: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return the top ``count`` similar films for each film, ranked by audience overlap."""
    ratings = read_table(spark, data_dir, "ratings")
    return find_similar_audiences(ratings, _films(spark, data_dir), count, min_shared)


def _films(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        FilmSources.read(spark, data_dir)
        .movies()
        .filter("kaggle_id IS NOT NULL")
        .groupBy(col("kaggle_id").alias("movie_id"))
        .agg(F.min("title").alias("title"))
    )
