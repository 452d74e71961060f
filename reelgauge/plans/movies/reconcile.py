"""Join the two film sources and reconcile their overlapping fields."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from reelgauge.functions.numbers import fill_zero_from, whole_number
from reelgauge.operators.joins import hot_keys, join_with_suffixes, lookup_join
from reelgauge.operators.rows import drop_rows_where
from reelgauge.plans.catalogue.clean import clean_catalogue
from reelgauge.plans.ratings.counts import SCALE_COLUMNS, pivot_rating_counts
from reelgauge.plans.wiki.films import build_typed_films
from reelgauge.sources.json_records import parse_records
from reelgauge.sources.tables import (
    DATE,
    DOUBLE,
    LONG,
    TEXT,
    TEXT_ARRAY,
    read_table,
    build_schema,
)

# Schema of the movies table, in output column order.
MOVIES = build_schema(
    imdb_id=TEXT,
    kaggle_id=LONG,
    title=TEXT,
    original_title=TEXT,
    tagline=TEXT,
    belongs_to_collection=TEXT,
    wikipedia_url=TEXT,
    imdb_link=TEXT,
    runtime=DOUBLE,
    budget=DOUBLE,
    revenue=DOUBLE,
    release_date=DATE,
    popularity=DOUBLE,
    vote_average=DOUBLE,
    vote_count=LONG,
    genres=TEXT,
    original_language=TEXT,
    overview=TEXT,
    spoken_languages=TEXT,
    country=TEXT_ARRAY,
    production_companies=TEXT,
    production_countries=TEXT,
    distributor=TEXT_ARRAY,
    producers=TEXT_ARRAY,
    director=TEXT_ARRAY,
    starring=TEXT_ARRAY,
    cinematography=TEXT_ARRAY,
    editors=TEXT_ARRAY,
    writers=TEXT_ARRAY,
    composers=TEXT_ARRAY,
    based_on=TEXT_ARRAY,
)

# Suffixes for column names present in both sources, as (catalogue, wiki).
SOURCE_SUFFIXES = ("_kaggle", "_wiki")

# The catalogue uses 0 for "unknown". Maps each output column to (catalogue column, wiki fallback).
ZERO_FILLED = {
    "runtime": ("runtime", "running_time"),
    "budget": ("budget_kaggle", "budget_wiki"),
    "revenue": ("revenue", "box_office"),
}

# Maps the remaining renamed output columns to their source column in the joined pairs.
_SOURCE_COLUMN_MAP = {
    "kaggle_id": "id",
    "title": "title_kaggle",
    "wikipedia_url": "url",
    "release_date": "release_date_kaggle",
    "production_companies": "production_companies_kaggle",
}


@dataclass(frozen=True)
class FilmSources:
    """Typed wiki pages, one per IMDb ID, and the raw catalogue, which may contain duplicates."""

    pages: DataFrame
    catalogue: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "FilmSources":
        """Read both sources from a data directory."""
        pages = build_typed_films(
            parse_records(read_table(spark, data_dir, "wiki_records"))
        )
        return cls(pages, read_table(spark, data_dir, "catalogue"))

    def pairs(self) -> DataFrame:
        """Join the cleaned catalogue to the wiki pages, suffixing shared column names by source."""
        return join_with_suffixes(
            clean_catalogue(self.catalogue),
            # Use a sort-merge join: both sides grow, and Spark underestimates the pages' size.
            self.pages.hint("merge"),
            ["imdb_id"],
            SOURCE_SUFFIXES,
            hot=self.hot_imdb_ids,
        )

    def movies(self, *, drop_wrong_matches: bool = False) -> DataFrame:
        """Build the movies table: one row per matched pair, with overlapping fields reconciled."""
        pairs = self.pairs()
        return reconcile_pairs(
            drop_rows_where(pairs, is_wrong_match()) if drop_wrong_matches else pairs
        )

    def movies_with_ratings(
        self, ratings: DataFrame, counts: DataFrame | None = None
    ) -> DataFrame:
        """Build the movies table with a count column per rating value; unrated films get 0.

        Pass a precomputed :func:`pivot_rating_counts` result as ``counts`` to avoid an extra scan.
        """
        counts = pivot_rating_counts(ratings) if counts is None else counts
        counts = counts.withColumnRenamed("movie_id", "kaggle_id")
        rated_movies = lookup_join(
            self.movies(), counts, ["kaggle_id"], "left", hot=self.hot_kaggle_ids
        )
        return rated_movies.fillna(0, list(SCALE_COLUMNS.values()))

    # Only the catalogue can have duplicate IDs, so its raw ID columns are enough to detect skew.
    @cached_property
    def hot_imdb_ids(self) -> list[int]:
        """The hot keys for a join on ``imdb_id``."""
        return hot_keys(self.catalogue, ["imdb_id"])

    @cached_property
    def hot_kaggle_ids(self) -> list[int]:
        """The hot keys for a join on ``kaggle_id``."""
        return hot_keys(
            self.catalogue.select(whole_number(col("id")).alias("id")), ["id"]
        )


def reconcile_pairs(pairs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project pairs to the movies schema plus ``keep``. Known catalogue values take precedence."""
    reconciled_columns = {
        name: col(source) for name, source in _SOURCE_COLUMN_MAP.items()
    }
    for name, (primary, fallback) in ZERO_FILLED.items():
        reconciled_columns[name] = fill_zero_from(
            col(primary).cast("double"), col(fallback)
        )
    return pairs.withColumns(reconciled_columns).selectExpr(*MOVIES.names, *keep)


def is_wrong_match() -> Column:
    """Flag a recent film's page linked to an old film of the same name. Null if undated."""
    is_recent_page = col("release_date_wiki") > "1996-01-01"
    is_old_film = col("release_date_kaggle") < "1965-01-01"
    return is_recent_page & is_old_film
