"""CLI commands for the jobs. Each keyword parameter maps to a CLI option of the same name."""

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelgauge.operators.profile import drop_sparse_columns
from reelgauge.operators.statistics import describe_numeric
from reelgauge.plans.catalogue import nested, upsert
from reelgauge.plans.catalogue.dump import ingest_catalogue_dump
from reelgauge.plans.movies import load as movies_load
from reelgauge.plans.movies import refresh
from reelgauge.plans.movies.reconcile import FilmSources
from reelgauge.plans.movies.recurring import RecurringFilmLoad
from reelgauge.plans.movies.stored import BucketedFilmTables
from reelgauge.plans.ratings import load as ratings_load
from reelgauge.plans.weather import load as weather_load
from reelgauge.plans.weather.climate import run_climate_report
from reelgauge.plans.weather.series import load_daily_series
from reelgauge.plans.wiki.dump import ingest_wiki_dump
from reelgauge.sources.csv_records import read_by_header
from reelgauge.sources.deliveries import list_deliveries, read_delivered_lines
from reelgauge.sources.incremental import IncrementalTables
from reelgauge.sources.jdbc import JdbcWarehouse
from reelgauge.sources.json_records import (
    parse_records,
    read_array_files,
    get_readable_records,
)
from reelgauge.sources.released_views import VersionedView
from reelgauge.sources.releases import publish_release
from reelgauge.sources.tables import (
    CATALOGUE_SCHEMA,
    CATALOGUE_COLUMNS,
    MEASUREMENT_SCHEMA,
    RATINGS_SCHEMA,
    WIKI_RECORDS_SCHEMA,
    read_table,
)
from reelgauge.sources.warehouse import (
    CatalogWarehouse,
    FolderWarehouse,
    Warehouse,
    copy_in_parts,
    copy_tables,
)
from reelgauge.streaming import flow, jobs

_LOCATION_HELP = "a folder, catalog:DATABASE or a jdbc: address"
_FILES_PER_BATCH = 1000

OPTION_HELP = {
    "wiki": "where the scraped pages are",
    "catalogue": "where the catalogue is",
    "ratings": "where the ratings are",
    "readings": "a Parquet table of weather readings",
    "source": f"where the tables are: {_LOCATION_HELP}",
    "target": f"where the tables go: {_LOCATION_HELP}",
    "quarantine": f"where bad input goes: {_LOCATION_HELP}",
    "tables": "table names, separated by commas",
    "table": "the table's name",
    "split_column": "a numeric or date column by whose ranges the table is read in parallel",
    "parts": "how many ranges to read at the same time",
    "order_key": "the key under which each page has its number; the lowest of a film wins",
    "layout": "how the pages are laid out: 'array' or 'lines'",
    "key": "the column by which changes are reported",
    "partition_by": "the columns by which to divide the table, separated by commas",
    "buckets": "into how many buckets to divide each table",
    "value": "the numeric column to sum up",
    "group": "a column for each of whose values the figures are wanted",
    "where": "a SQL condition that the rows must meet",
    "data": "the folder of input tables",
    "anchor": "the last day of the reported year as yyyy-MM-dd; the latest reading by default",
    "store": "the root folder of the incremental tables",
    "start": "a data folder from which to fill the store if it is still empty",
    "folder": "the folder to write to",
    "landing": "the folder in which Parquet files arrive",
    "checkpoint": "the folder in which the stream records its progress",
    "interval": "keep running, with a batch this often, such as '1 minute'",
}


class Commands:
    """Job entry points. Each public method is exposed as a CLI subcommand."""

    def __init__(self, spark: SparkSession, jdbc_options: Path | None = None):
        self.spark = spark
        self.jdbc_options = jdbc_options

    def load_films(
        self, *, wiki: str, catalogue: str, ratings: str, target: str
    ) -> None:
        """Load movies, movies_ratings and ratings from three Parquet tables."""
        input_paths = movies_load.FilmInputPaths(wiki, catalogue, ratings)
        movies_load.load_films(self.spark, input_paths, self._place(target))

    def load_screened_films(
        self, *, wiki: str, catalogue: str, ratings: str, target: str
    ) -> None:
        """Load movies, excluding mismatched records, and append the ratings."""
        input_paths = movies_load.FilmInputPaths(wiki, catalogue, ratings)
        movies_load.load_screened_films(self.spark, input_paths, self._place(target))

    def load_film_files(
        self, *, wiki: str, catalogue: str, ratings: str, target: str, quarantine: str
    ) -> None:
        """Load movies, movies_ratings and ratings from raw JSON and CSV files."""
        input_paths = movies_load.FilmInputPaths(wiki, catalogue, ratings)
        warehouses = self._place(target), self._place(quarantine)
        movies_load.load_film_files(self.spark, input_paths, *warehouses)

    def load_large_film_files(
        self,
        *,
        wiki: str,
        catalogue: str,
        ratings: str,
        target: str,
        order_key: str = "record_no",
    ) -> None:
        """Load movies, movies_ratings and ratings from JSON Lines and CSV files of any size."""
        input_paths = movies_load.FilmInputPaths(wiki, catalogue, ratings)
        movies_load.load_large_film_files(
            self.spark, input_paths, order_key, self._place(target)
        )

    def load_open_ratings(self, *, data: str, target: str) -> None:
        """Load movies_ratings with one count column per distinct rating value."""
        sources = FilmSources.read(self.spark, data)
        ratings_df = read_table(self.spark, data, "ratings")
        movies_load.load_dynamic_rating_counts(sources, ratings_df, self._place(target))

    def unpack_catalogue(self, *, catalogue: str, target: str) -> None:
        """Load each nested column of a Parquet catalogue, such as genres, into its own table."""
        catalogue_df = self.spark.read.schema(CATALOGUE_SCHEMA).parquet(catalogue)
        nested.load_nested_tables(catalogue_df, self._place(target))

    def refresh_movies(
        self, *, wiki: str, catalogue: str, store: str, start: str | None = None
    ) -> None:
        """Incrementally update the stored movies table from incoming wiki and catalogue files."""
        tables = IncrementalTables(self.spark, store)
        if start:
            records_df = parse_records(read_table(self.spark, start, "wiki_records"))
            refresh.initialize_movies(
                tables, records_df, read_table(self.spark, start, "catalogue")
            )
        catalogue_df = read_by_header(self.spark, catalogue, CATALOGUE_COLUMNS, tables)
        pages_df = get_readable_records(read_array_files(self.spark, wiki, tables))
        tables.commit(*refresh.build_movie_changes(tables, pages_df, catalogue_df))

    def refresh_films(
        self,
        *,
        wiki: str,
        catalogue: str,
        ratings: str,
        store: str,
        target: str,
        start: str | None = None,
    ) -> None:
        """Incrementally update movies, movies_ratings and ratings from new files."""
        job = RecurringFilmLoad(
            IncrementalTables(self.spark, store), self._place(target)
        )
        if start:
            table_names = ("wiki_records", "catalogue", "ratings")
            records_df, *other_dfs = (
                read_table(self.spark, start, name) for name in table_names
            )
            job.start(parse_records(records_df), *other_dfs)
        job.refresh(movies_load.FilmInputPaths(wiki, catalogue, ratings))

    def ingest_catalogue(self, *, catalogue: str, target: str) -> None:
        """Load a catalogue CSV file of any size in parallel, numbering its rows in file order."""
        ingest_catalogue_dump(self.spark, catalogue, self._place(target))

    def ingest_pages(self, *, wiki: str, layout: str, target: str) -> None:
        """Load a JSON file of any size in parallel, flagging each film's first page."""
        ingest_wiki_dump(self.spark, wiki, layout, self._place(target))

    def store_film_sources(self, *, data: str, target: str, buckets: str) -> None:
        """Save the cleaned catalogue and pages as catalog tables, bucketed by the film join key."""
        sources = FilmSources.read(self.spark, data)
        BucketedFilmTables(self._catalog(target)).store_sources(sources, int(buckets))

    def publish(self, *, source: str, target: str, table: str, key: str) -> None:
        """Replace a live catalog table with no downtime and write the diff to TABLE_changes."""
        catalog = self._catalog(target)
        source_df = self._place(source).read(table)
        catalog.replace(
            f"{table}_changes", publish_release(catalog, table, source_df, key)
        )

    def publish_view(
        self, *, source: str, target: str, table: str, partition_by: str | None = None
    ) -> None:
        """Publish a table behind a catalog view with no downtime, even if its definition changes."""
        partition_cols = partition_by.split(",") if partition_by else []
        VersionedView(self._catalog(target), table).publish(
            self._place(source).read(table), partition_cols
        )

    def take_back(self, *, target: str, table: str) -> None:
        """Roll back a published view to its previous release."""
        view = VersionedView(self._catalog(target), table)
        current_release = view.live_release() or ""
        if not (
            earlier_releases := [
                release for release in view.releases() if release < current_release
            ]
        ):
            raise ValueError(f"{table} has no earlier release")
        view.switch_to(earlier_releases[-1])

    def upsert_catalogue(
        self, *, catalogue: str, store: str, start: str | None = None
    ) -> None:
        """Upsert incoming catalogue files into the stored catalogue."""
        tables = IncrementalTables(self.spark, store)
        if start:
            upsert.initialize_catalogue(
                tables, read_table(self.spark, start, "catalogue")
            )
        updates_df = read_by_header(self.spark, catalogue, CATALOGUE_COLUMNS, tables)
        upsert.upsert_catalogue(tables, updates_df)

    def reload_ratings(self, *, ratings: str, target: str) -> None:
        """Overwrite the rows of the ratings table from CSV files."""
        ratings_load.bulk_load(
            read_delivered_lines(self.spark, ratings), self._place(target)
        )

    def append_ratings(
        self, *, ratings: str, store: str, start: str | None = None
    ) -> None:
        """Append new ratings files to the stored ratings and update the rating counts."""
        tables = IncrementalTables(self.spark, store)
        if start:
            history_df = read_table(self.spark, start, "ratings")
            ratings_load.start_ratings(tables, history_df)
            ratings_load.start_counts(tables, history_df)
        files = list_deliveries(self.spark, ratings, tables)
        lines_df = read_delivered_lines(self.spark, ratings, tables)
        ratings_load.append_ratings(tables, files, lines_df)
        ratings_load.merge_counts(tables, files, lines_df)

    def export_ratings(self, *, ratings: str, folder: str) -> None:
        """Export Parquet ratings partitioned by month, overwriting only the months in the input."""
        ratings_load.export_by_month(
            self.spark.read.schema(RATINGS_SCHEMA).parquet(ratings), folder
        )

    def climate_report(
        self, *, source: str, target: str, anchor: str | None = None
    ) -> None:
        """Write the precipitation and station reports, and show their summary metrics."""
        anchor_date = dt.date.fromisoformat(anchor) if anchor else None
        run_climate_report(self._place(source), anchor_date, self._place(target)).show()

    def daily_series(self, *, source: str, target: str) -> None:
        """Write a gap-free daily time series for each station in the measurement table."""
        load_daily_series(self._place(source).read("measurement"), self._place(target))

    def figures(
        self,
        *,
        source: str,
        table: str,
        value: str,
        target: str,
        group: str | None = None,
        where: str = "true",
    ) -> None:
        """Write a column's count, range and mean to TABLE_figures, with pushdown for JDBC sources."""
        stats_df = self._place(source).figures(table, value, group, where)
        self._place(target).replace(f"{table}_figures", stats_df)

    def describe(self, *, source: str, table: str) -> None:
        """Show summary statistics, including exact quartiles, for a table's numeric columns."""
        df = self._place(source).read(table)
        describe_numeric(df).show(len(df.columns), truncate=False)

    def merge_readings(self, *, readings: str, store: str) -> None:
        """Merge a batch of readings into the stored daily station table."""
        batch_df = self.spark.read.schema(MEASUREMENT_SCHEMA).parquet(readings)
        weather_load.merge_readings(IncrementalTables(self.spark, store), batch_df)

    def publish_readings(self, *, readings: str, target: str) -> None:
        """Atomically merge a batch of readings into the live station_days catalog view."""
        batch_df = self.spark.read.schema(MEASUREMENT_SCHEMA).parquet(readings)
        weather_load.publish_readings(
            VersionedView(self._catalog(target), "station_days"), batch_df
        )

    def copy(self, *, source: str, target: str, tables: str) -> None:
        """Copy full tables from the source warehouse to the target warehouse."""
        copy_tables(self._place(source), self._place(target), tables.split(","))

    def copy_in_parts(
        self,
        *,
        source: str,
        target: str,
        table: str,
        split_column: str,
        parts: str = "8",
    ) -> None:
        """Copy a large table using parallel reads, range-partitioned on a column."""
        copy_in_parts(
            self._place(source), self._place(target), table, split_column, int(parts)
        )

    def copy_dense_columns(self, *, source: str, target: str, table: str) -> None:
        """Copy a table, dropping columns that are at least 90 percent null."""
        self._place(target).replace(
            table, drop_sparse_columns(self._place(source).read(table))
        )

    def stream_ratings(
        self, *, landing: str, folder: str, checkpoint: str, interval: str | None = None
    ) -> None:
        """Stream incoming ratings into a Parquet table with exactly-once semantics."""
        writer = jobs.load_ratings(self._follow(landing, RATINGS_SCHEMA), folder)
        flow.run_stream(writer, checkpoint, interval)

    def stream_rating_counts(
        self, *, landing: str, store: str, checkpoint: str, interval: str | None = None
    ) -> None:
        """Update the stored rating counts per film from a stream of ratings."""
        tables = IncrementalTables(self.spark, store)
        writer = jobs.count_ratings(self._follow(landing, RATINGS_SCHEMA), tables)
        flow.run_stream(writer, checkpoint, interval)

    def stream_pages(
        self, *, landing: str, store: str, checkpoint: str, interval: str | None = None
    ) -> None:
        """Update the stored first page of each film from a stream of wiki records."""
        tables = IncrementalTables(self.spark, store)
        writer = jobs.keep_first_pages(
            self._follow(landing, WIKI_RECORDS_SCHEMA), tables
        )
        flow.run_stream(writer, checkpoint, interval)

    def stream_station_months(
        self, *, landing: str, store: str, checkpoint: str, interval: str | None = None
    ) -> None:
        """Update the stored monthly aggregates per station from a stream of readings."""
        tables = IncrementalTables(self.spark, store)
        writer = jobs.summarize_months(
            self._follow(landing, MEASUREMENT_SCHEMA), tables
        )
        flow.run_stream(writer, checkpoint, interval)

    def _follow(self, landing_dir: str, schema: StructType) -> DataFrame:
        return flow.read_parquet_stream(
            self.spark, landing_dir, schema, _FILES_PER_BATCH
        )

    def _catalog(self, location: str) -> CatalogWarehouse:
        warehouse = self._place(location)
        if not isinstance(warehouse, CatalogWarehouse):
            raise ValueError(
                f"this job needs a place of the form catalog:DATABASE, not {location}"
            )
        return warehouse

    def _place(self, location: str) -> Warehouse:
        return open_warehouse(self.spark, location, self.jdbc_options)


def open_warehouse(
    spark: SparkSession, location: str, jdbc_options: Path | None
) -> Warehouse:
    """Return the warehouse for a directory path, ``catalog:DATABASE`` or a ``jdbc:`` URL."""
    if location.startswith("jdbc:"):
        options = json.loads(jdbc_options.read_text()) if jdbc_options else {}
        split_columns = {"measurement": "id", **options.pop("splitColumns", {})}
        return JdbcWarehouse(spark, location, options, split_columns)
    if location.startswith("catalog:"):
        return CatalogWarehouse(spark, location.removeprefix("catalog:"))
    return FolderWarehouse(spark, location)
