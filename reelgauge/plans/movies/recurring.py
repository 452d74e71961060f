"""Incremental film job that keeps ``movies``, ``movies_ratings`` and ``ratings`` up to date.

A run has two phases. First it ingests new files into its state store in a single commit: the
affected films, updated counts, new ratings, rejected input and a run ID. Then it publishes every
run not yet marked as sent to the target. Ratings are appended with the run ID as the batch ID,
which the warehouse applies only once, so the job is safe to rerun after a failure at any point.
"""

import functools
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from reelgauge.operators.joins import lookup_join
from reelgauge.plans.movies.load import FilmInputPaths
from reelgauge.plans.movies.refresh import (
    STORED_MOVIES,
    build_movie_changes,
    initialize_movies,
)
from reelgauge.plans.ratings.counts import (
    SCALE_COLUMNS,
    pivot_rating_counts_with_total,
    pivot_rating_counts,
)
from reelgauge.plans.ratings.load import (
    BAD_LINES_TABLE,
    filter_valid_ratings,
    parse_rating_lines,
)
from reelgauge.plans.wiki.load import UNREADABLE_FILES_TABLE
from reelgauge.progress import reporting_progress
from reelgauge.scratch import materialize
from reelgauge.session import run_concurrently
from reelgauge.sources.csv_records import read_by_header
from reelgauge.sources.deliveries import (
    list_deliveries,
    read_delivered_lines,
    find_new_files,
)
from reelgauge.sources.incremental import ChangeSet, IncrementalTables, TableSpec
from reelgauge.sources.json_records import (
    read_array_files,
    get_readable_records,
    get_unreadable_files,
)
from reelgauge.sources.tables import (
    CATALOGUE_COLUMNS,
    LONG,
    RATINGS_SCHEMA,
    TEXT,
    build_schema,
)
from reelgauge.sources.warehouse import LoadReport, Warehouse

_COUNTS = list(SCALE_COLUMNS.values())
_FILES = build_schema(file_id=LONG, file_name=TEXT)

APPLIED_FILES = {
    name: TableSpec(f"applied_{name}_files", _FILES) for name in FilmInputPaths._fields
}
UNREADABLE_FILES = TableSpec(UNREADABLE_FILES_TABLE, _FILES)
BAD_LINES = TableSpec(BAD_LINES_TABLE, build_schema(_FILES, bad_line=TEXT))
# Keep counts for every rated ID, because its film may be added to the movies table later.
FILM_COUNTS = TableSpec(
    "film_counts",
    build_schema(movie_id=LONG, **dict.fromkeys(_COUNTS, LONG)),
    keys=("movie_id",),
)
NEW_RATINGS = TableSpec("new_ratings", build_schema(RATINGS_SCHEMA, run=TEXT))
TAKEN_RUNS = TableSpec("taken_runs", build_schema(run=TEXT))
SENT_RUNS = TableSpec("sent_runs", build_schema(run=TEXT))


class RecurringFilmLoad:
    """Incremental load that keeps its state in a dedicated ``store`` and writes to ``target``."""

    def __init__(self, store: IncrementalTables, target: Warehouse):
        self.spark = store.spark
        self.store = store
        self.target = target

    def start(
        self, records: DataFrame, catalogue: DataFrame, ratings: DataFrame
    ) -> None:
        """Run the initial full load of the three tables, unless an earlier run has done so."""
        if not self.store.exists(TAKEN_RUNS):
            # Initializing the movies validates the catalogue before the target is modified.
            _, (counts, total) = run_concurrently(
                self.spark,
                lambda: initialize_movies(self.store, records, catalogue),
                lambda: pivot_rating_counts_with_total(ratings),
            )
            self.target.reload("ratings", ratings, total)
            self._take(uuid.uuid4().hex, ChangeSet(FILM_COUNTS, counts))
        self._send()

    def refresh(
        self, inputs: FilmInputPaths, up_to: int | None = None
    ) -> list[LoadReport]:
        """Apply newly delivered files and return the row count and duration of each write.

        Files with an ID above ``up_to`` are deferred to a later run. Redelivered ratings files are
        deduplicated by name. A malformed catalogue row fails the run before any table changes.
        Nothing is written if there are no new files and no pending runs.
        """
        if not self.store.exists(TAKEN_RUNS):
            raise ValueError(
                f"{self.store.root} has not been started from the whole sources"
            )
        with reporting_progress(self.spark, "film refresh"):
            new_files = {
                source: self._new_files(source, path, up_to)
                for source, path in inputs._asdict().items()
            }
            if range_filters := _build_id_range_filters(new_files):
                self._apply(inputs, new_files, range_filters)
            return self._send()

    def _new_files(self, source: str, location: str, up_to: int | None) -> DataFrame:
        files = list_deliveries(self.spark, location, self.store)
        files = files if up_to is None else files.filter(col("file_id") <= up_to)
        applied_files = self.store.read(APPLIED_FILES[source])
        if source == "ratings":
            return find_new_files(files, applied_files)
        return materialize(files.join(applied_files, "file_id", "anti"))

    def _apply(
        self,
        inputs: FilmInputPaths,
        new: dict[str, DataFrame],
        range_filters: dict[str, Column],
    ) -> None:
        spark = self.spark
        store = self.store
        run_id = uuid.uuid4().hex
        wiki_files, catalogue_rows, rating_lines = (
            df.filter(range_filters.get(source, lit(False))).join(
                new[source], "file_id", "semi"
            )
            for source, df in [
                ("wiki", read_array_files(spark, inputs.wiki, store)),
                (
                    "catalogue",
                    read_by_header(spark, inputs.catalogue, CATALOGUE_COLUMNS, store),
                ),
                ("ratings", read_delivered_lines(spark, inputs.ratings, store)),
            ]
        )
        wiki_files, rating_lines = run_concurrently(
            spark,
            lambda: materialize(wiki_files),
            lambda: materialize(parse_rating_lines(rating_lines)),
        )
        movie_changes, counts = run_concurrently(
            spark,
            lambda: build_movie_changes(
                store, get_readable_records(wiki_files), catalogue_rows
            ),
            lambda: self._raised_counts(filter_valid_ratings(rating_lines)),
        )
        self._take(
            run_id,
            *movie_changes,
            ChangeSet(FILM_COUNTS, counts),
            ChangeSet(
                NEW_RATINGS,
                filter_valid_ratings(rating_lines).withColumn("run", lit(run_id)),
            ),
            ChangeSet(UNREADABLE_FILES, get_unreadable_files(wiki_files)),
            ChangeSet(BAD_LINES, rating_lines.filter("bad_line IS NOT NULL")),
            *(ChangeSet(APPLIED_FILES[source], files) for source, files in new.items()),
        )

    def _raised_counts(self, ratings: DataFrame) -> DataFrame:
        delta_counts = materialize(pivot_rating_counts(ratings))
        combined = delta_counts.unionByName(
            self.store.read(FILM_COUNTS, only=delta_counts)
        )
        return combined.groupBy("movie_id").agg(
            *(F.sum(name).alias(name) for name in _COUNTS)
        )

    def _take(self, run: str, *changes: ChangeSet) -> None:
        self.store.commit(*changes, ChangeSet(TAKEN_RUNS, self._named([run])))

    def _named(self, run_ids: list[str]) -> DataFrame:
        return self.spark.range(1, numPartitions=1).select(
            explode(lit(run_ids)).alias("run")
        )

    def _send(self) -> list[LoadReport]:
        pending_runs = self.store.read(TAKEN_RUNS).join(
            self.store.read(SENT_RUNS), "run", "anti"
        )
        run_ids = [run_id for (run_id,) in pending_runs.collect()]
        if not run_ids:
            return []
        movies = self.store.read(STORED_MOVIES)
        ratings = self.store.read(NEW_RATINGS)
        counts = self.store.read(FILM_COUNTS).withColumnRenamed("movie_id", "kaggle_id")
        rated_movies = lookup_join(movies, counts, ["kaggle_id"], "left").fillna(
            0, _COUNTS
        )

        def append_ratings() -> list[LoadReport]:
            batches = {
                run_id: ratings.filter(col("run") == run_id).drop("run")
                for run_id in run_ids
            }
            return [
                self.target.append("ratings", batch, run_id)
                for run_id, batch in batches.items()
            ]

        *movie_reports, rating_reports = run_concurrently(
            self.spark,
            lambda: self.target.replace("movies", movies),
            lambda: self.target.replace("movies_ratings", rated_movies),
            append_ratings,
        )
        self.store.commit(ChangeSet(SENT_RUNS, self._named(run_ids)))
        return movie_reports + rating_reports


def _build_id_range_filters(new: dict[str, DataFrame]) -> dict[str, Column]:
    """Build a ``file_id`` range predicate covering the new files of each source that has any.

    Unlike a join, the predicate is pushed down to the scan, which then skips earlier deliveries.
    """
    file_ids = (
        files.select(lit(source).alias("source"), "file_id")
        for source, files in new.items()
    )
    by_source = functools.reduce(DataFrame.union, file_ids).groupBy("source")
    ranges = by_source.agg(F.min("file_id"), F.max("file_id")).collect()
    return {
        source: col("file_id").between(min_id, max_id)
        for source, min_id, max_id in ranges
    }
