"""Build the film tables from persisted, bucketed sources using shuffle-free joins.

The sources are cleaned and shuffled once, at write time. Later source comparisons and changes to
the reconciliation rules only need a sort-merge join over pre-sorted files.
"""

from pyspark.sql import DataFrame

from reelgauge.plans.catalogue.clean import clean_catalogue, validate_catalogue
from reelgauge.plans.movies.reconcile import SOURCE_SUFFIXES, FilmSources
from reelgauge.plans.ratings.counts import SCALE_COLUMNS, pivot_rating_counts
from reelgauge.sources.bucketed import BucketedPair
from reelgauge.sources.warehouse import CatalogWarehouse


class BucketedFilmTables:
    """Bucketed film tables in one database."""

    def __init__(self, warehouse: CatalogWarehouse):
        self._sources = BucketedPair(
            warehouse, "clean_catalogue", "clean_pages", ("imdb_id",)
        )
        self._rated = BucketedPair(
            warehouse, "movies_by_id", "counts_by_id", ("kaggle_id",)
        )

    def store_sources(self, sources: FilmSources, num_buckets: int) -> None:
        """Write the cleaned catalogue and the typed wiki pages, bucketed by ``imdb_id``."""
        validate_catalogue(sources.catalogue)
        catalogue = clean_catalogue(sources.catalogue)
        self._sources.store(catalogue, sources.pages, num_buckets, sources.hot_imdb_ids)

    def store_ratings(
        self, sources: FilmSources, ratings: DataFrame, num_buckets: int
    ) -> None:
        """Write the movies and their rating counts, bucketed by ``kaggle_id``."""
        validate_catalogue(sources.catalogue)
        counts = pivot_rating_counts(ratings).withColumnRenamed("movie_id", "kaggle_id")
        self._rated.store(sources.movies(), counts, num_buckets, sources.hot_kaggle_ids)

    def pairs(self) -> DataFrame:
        """Join the bucketed sources; equivalent to ``FilmSources.pairs``."""
        return self._sources.join("inner", SOURCE_SUFFIXES)

    def movies_with_ratings(self) -> DataFrame:
        """Join the bucketed movies and counts; equivalent to ``FilmSources.movies_with_ratings``."""
        return self._rated.join("left").fillna(0, list(SCALE_COLUMNS.values()))
