"""Queries over the two film sources and their ratings in a data directory."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, floor, lit

from reelgauge.operators.profile import flag_constant_columns
from reelgauge.plans.movies import compare, load, refresh, reports
from reelgauge.plans.movies.identity import resolve_identity_groups
from reelgauge.plans.movies.reconcile import FilmSources, reconcile_pairs
from reelgauge.plans.movies.recurring import RecurringFilmLoad
from reelgauge.plans.movies.stored import BucketedFilmTables
from reelgauge.sources.csv_records import read_by_header
from reelgauge.sources.incremental import create_scratch_incremental_tables
from reelgauge.sources.json_records import parse_records, read_records
from reelgauge.sources.releases import publish_release
from reelgauge.sources.tables import CATALOGUE_COLUMNS, read_table, table_path
from reelgauge.sources.warehouse import scratch_database, create_scratch_warehouse
from reelgauge.sources.wide_tables import COLUMNS_PER_GROUP

_STORED_INPUTS = ("wiki_records", "catalogue", "ratings")
_DELIVERED_INPUTS = ("wiki_files", "catalogue_files", "rating_files")


def movies_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movies table: films present in both sources, with overlapping fields reconciled."""
    return FilmSources.read(spark, data_dir).movies()


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movies table with ten count columns, one per rating value from 0.5 to 5.0."""
    ratings = read_table(spark, data_dir, "ratings")
    return FilmSources.read(spark, data_dir).movies_with_ratings(ratings)


def movies_with_open_ratings(
    spark: SparkSession, data_dir: str, columns_per_group: int = COLUMNS_PER_GROUP
) -> DataFrame:
    """Write the movies with a count per distinct rating value, and read them back."""
    ratings = read_table(spark, data_dir, "ratings")
    target = create_scratch_warehouse(spark)
    load.load_dynamic_rating_counts(
        FilmSources.read(spark, data_dir), ratings, target, columns_per_group
    )
    return load.read_dynamic_rating_counts(target)


def film_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full film load and return the row and column count of each loaded table."""
    with scratch_database(spark) as target:
        load_reports = load.load_films(
            spark, _build_input_paths(data_dir, _STORED_INPUTS), target
        )
        tables = {report.table: target.read(report.table) for report in load_reports}
    sizes = (
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
        )
        for name, table in tables.items()
    )
    return functools.reduce(DataFrame.union, sizes)


def film_load_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full film load on the delivered files and return the ``movies_ratings`` table."""
    with scratch_database(spark) as target:
        inputs = _build_input_paths(data_dir, _DELIVERED_INPUTS)
        load.load_film_files(
            spark, inputs, target, quarantine=create_scratch_warehouse(spark)
        )
        return target.read("movies_ratings")


def film_screened_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the film load that drops false matches and return the ``movies`` table."""
    with scratch_database(spark) as target:
        load.load_screened_films(
            spark, _build_input_paths(data_dir, _STORED_INPUTS), target
        )
        return target.read("movies")


def movies_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the movies table, refresh it incrementally from the deliveries, and return it."""
    tables = create_scratch_incremental_tables(spark)
    refresh.initialize_movies(tables, *_read_raw_sources(spark, data_dir))
    refresh.refresh_movies(
        tables,
        read_table(spark, data_dir, "wiki_files"),
        read_by_header(
            spark, table_path(data_dir, "catalogue_files"), CATALOGUE_COLUMNS
        ),
    )
    return tables.read(refresh.STORED_MOVIES)


def film_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, apply all deliveries in two runs, and return ``movies_ratings``."""
    inputs = _build_input_paths(data_dir, _DELIVERED_INPUTS)
    (mid_file_id,) = (
        read_table(spark, data_dir, "rating_files").agg(floor(avg("file_id"))).first()
    )
    with scratch_database(spark) as target:
        job = RecurringFilmLoad(create_scratch_incremental_tables(spark), target)
        job.start(
            *_read_raw_sources(spark, data_dir), read_table(spark, data_dir, "ratings")
        )
        job.refresh(inputs, up_to=mid_file_id)
        job.refresh(inputs)
        return target.read("movies_ratings")


def movies_release_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the movies with all deliveries applied over a live table; return a per-film diff."""
    current_sources = refresh.build_current_sources(
        *_read_raw_sources(spark, data_dir),
        read_records(spark, table_path(data_dir, "wiki_files")),
        read_by_header(
            spark, table_path(data_dir, "catalogue_files"), CATALOGUE_COLUMNS
        ),
    )
    with scratch_database(spark) as target:
        target.replace("movies", movies_reconciled(spark, data_dir))
        return publish_release(target, "movies", current_sources.movies(), "imdb_id")


def movies_from_buckets(
    spark: SparkSession, data_dir: str, buckets: int = 16
) -> DataFrame:
    """Write both cleaned sources as bucketed tables and build the movies without a shuffle."""
    with scratch_database(spark) as warehouse:
        bucketed_tables = BucketedFilmTables(warehouse)
        bucketed_tables.store_sources(FilmSources.read(spark, data_dir), buckets)
        return reconcile_pairs(bucketed_tables.pairs())


def rated_movies_from_buckets(
    spark: SparkSession, data_dir: str, buckets: int = 16
) -> DataFrame:
    """Write the movies and rating counts as bucketed tables and join them without a shuffle."""
    ratings = read_table(spark, data_dir, "ratings")
    with scratch_database(spark) as warehouse:
        bucketed_tables = BucketedFilmTables(warehouse)
        bucketed_tables.store_ratings(
            FilmSources.read(spark, data_dir), ratings, buckets
        )
        return bucketed_tables.movies_with_ratings()


def source_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's wiki and catalogue values side by side, before reconciliation."""
    return compare.select_overlapping_columns(_read_pairs(spark, data_dir))


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs with mismatched titles, to assess which source has the better titles."""
    return compare.find_title_mismatches(_read_pairs(spark, data_dir))


def incomplete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs missing a catalogue title or wiki date, which reconciliation cannot fill."""
    return compare.find_incomplete_pairs(_read_pairs(spark, data_dir))


def release_date_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs dated decades apart, where the page links to another film of the same name."""
    return compare.find_false_matches(_read_pairs(spark, data_dir))


def source_number_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of wiki against catalogue values for runtime, budget and revenue."""
    return compare.compute_numeric_grids(_read_pairs(spark, data_dir))


def source_date_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of wiki against catalogue release dates."""
    return compare.compute_date_grid(_read_pairs(spark, data_dir))


def source_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched films by catalogue language code and wiki languages."""
    return compare.count_language_pairs(_read_pairs(spark, data_dir))


def joined_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag constant columns in the movies table, which are not worth loading."""
    return flag_constant_columns(
        reconcile_pairs(_read_pairs(spark, data_dir), keep=["video"])
    )


def zero_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the catalogue's zero values can be filled from the wiki pages."""
    return compare.count_zero_fills(_read_pairs(spark, data_dir))


def source_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each IMDb ID's rows on both sides of the join, to explain the movies row count."""
    return compare.compute_match_coverage(*_read_raw_sources(spark, data_dir))


def film_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IMDb IDs that may be the same film because they share a catalogue ID or page URL."""
    return resolve_identity_groups(*_read_raw_sources(spark, data_dir))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings with no match in the movies table, by film and missing source."""
    ratings = read_table(spark, data_dir, "ratings")
    return reports.find_orphaned_films(FilmSources.read(spark, data_dir), ratings)


def director_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each director's film count, release date range and ratings."""
    ratings = read_table(spark, data_dir, "ratings")
    return reports.summarize_directors(FilmSources.read(spark, data_dir), ratings)


def top_films_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten films per release year by mean rating, requiring at least ten ratings."""
    catalogue = read_table(spark, data_dir, "catalogue")
    return reports.rank_films_per_year(
        catalogue, read_table(spark, data_dir, "ratings")
    )


def genre_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film counts and ratings by genre and release year."""
    catalogue = read_table(spark, data_dir, "catalogue")
    return reports.summarize_genres_by_year(
        catalogue, read_table(spark, data_dir, "ratings")
    )


def _read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return FilmSources.read(spark, data_dir).pairs()


def _read_raw_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    records = parse_records(read_table(spark, data_dir, "wiki_records"))
    return records, read_table(spark, data_dir, "catalogue")


def _build_input_paths(
    data_dir: str, table_names: tuple[str, str, str]
) -> load.FilmInputPaths:
    return load.FilmInputPaths(*(table_path(data_dir, name) for name in table_names))
