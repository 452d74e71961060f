"""Ratings ingestion and export: bulk load, incremental append, count upsert and monthly export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, substring

from reelgauge.functions.dates import epoch_to_timestamp
from reelgauge.functions.numbers import is_finite
from reelgauge.progress import reporting_progress
from reelgauge.scratch import materialize
from reelgauge.sources.csv_records import parse_number_lines, read_csv
from reelgauge.sources.deliveries import find_new_files
from reelgauge.sources.incremental import ChangeSet, IncrementalTables, TableSpec
from reelgauge.sources.tables import DOUBLE, LONG, RATINGS_SCHEMA, TEXT, build_schema
from reelgauge.sources.warehouse import LoadReport, Warehouse

CSV_HEADER = "userId,movieId,rating,timestamp"
BAD_LINES_TABLE = "bad_rating_lines"

_FILES_SCHEMA = build_schema(file_id=LONG, file_name=TEXT)

STORED_RATINGS = TableSpec("ratings", build_schema(RATINGS_SCHEMA, file_id=LONG))
APPENDED_FILES = TableSpec("appended_rating_files", _FILES_SCHEMA)
STORED_COUNTS = TableSpec(
    "rating_counts",
    build_schema(movie_id=LONG, rating=DOUBLE, rating_count=LONG, added_count=LONG),
    keys=("movie_id", "rating"),
    locality="xxhash64(movie_id)",
)
COUNTED_FILES = TableSpec("counted_rating_files", _FILES_SCHEMA)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed ratings CSV files using a splittable scan.

    An unexpected header or a malformed line fails the Spark action.
    """
    data_types = (field.dataType for field in RATINGS_SCHEMA)
    csv_schema = build_schema(**dict(zip(CSV_HEADER.split(","), data_types)))
    return read_csv(spark, path, csv_schema).toDF(*RATINGS_SCHEMA.names)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines into ratings, keeping the text of malformed lines in ``bad_line``."""
    return parse_number_lines(lines, RATINGS_SCHEMA, CSV_HEADER)


def filter_valid_ratings(parsed_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop malformed lines and select the rating columns plus ``extra_columns``."""
    return parsed_lines.filter("bad_line IS NULL").select(
        *RATINGS_SCHEMA.names, *extra_columns
    )


def parse_and_quarantine_ratings(lines: DataFrame, quarantine: Warehouse) -> DataFrame:
    """Parse raw lines once and copy malformed ones, with their source file, to ``quarantine``."""
    parsed = materialize(parse_rating_lines(lines))
    bad_lines = parsed.filter("bad_line IS NOT NULL").select(
        "file_id", "file_name", "bad_line"
    )
    quarantine.replace(BAD_LINES_TABLE, bad_lines)
    return parsed


def bulk_load(lines: DataFrame, target: Warehouse) -> LoadReport:
    """Truncate the ``ratings`` table and reload it from the valid lines. Rerun if interrupted."""
    with reporting_progress(target.spark, "ratings load"):
        return target.reload("ratings", filter_valid_ratings(parse_rating_lines(lines)))


def start_ratings(tables: IncrementalTables, ratings: DataFrame) -> None:
    """Initialize the ratings table if it does not already exist."""
    if not tables.exists(STORED_RATINGS):
        tables.commit(
            ChangeSet(
                STORED_RATINGS, ratings.withColumn("file_id", lit(None).cast(LONG))
            )
        )


def append_ratings(
    tables: IncrementalTables, files: DataFrame, lines: DataFrame
) -> None:
    """Append the valid ``lines`` from ``files``, skipping file names that were already loaded.

    The rows and file names are committed atomically, so a failure cannot leave them out of sync.
    """
    files = find_new_files(files, tables.read(APPENDED_FILES))
    tables.commit(
        ChangeSet(STORED_RATINGS, _parse_ratings_for_files(files, lines)),
        ChangeSet(APPENDED_FILES, files),
    )


def start_counts(tables: IncrementalTables, ratings: DataFrame) -> None:
    """Initialize the table of counts per film and rating if it does not already exist."""
    if not tables.exists(STORED_COUNTS):
        counts = _count(ratings).withColumnRenamed("count", "rating_count")
        tables.commit(
            ChangeSet(STORED_COUNTS, counts.withColumn("added_count", lit(0)))
        )


def merge_counts(tables: IncrementalTables, files: DataFrame, lines: DataFrame) -> None:
    """Add ratings from unprocessed files to the stored counts, upserting only the changed rows."""
    files = find_new_files(files, tables.read(COUNTED_FILES))
    delta_counts = materialize(_count(_parse_ratings_for_files(files, lines)))
    existing_counts = tables.read(STORED_COUNTS, only=delta_counts)
    updated_counts = delta_counts.join(
        existing_counts, list(STORED_COUNTS.keys), "left"
    ).selectExpr(
        *STORED_COUNTS.keys,
        "coalesce(rating_count, 0) + count AS rating_count",
        "coalesce(added_count, 0) + count AS added_count",
    )
    tables.commit(
        ChangeSet(STORED_COUNTS, updated_counts), ChangeSet(COUNTED_FILES, files)
    )


def export_by_month(ratings: DataFrame, path: str) -> None:
    """Write ratings partitioned by UTC month, overwriting only the partitions in the input.

    Ratings with a null or out-of-range timestamp go to the 'unknown' partition.
    """
    # Avoid date formatting: it converts via the session time zone, which may have skipped that day.
    month = substring(epoch_to_timestamp(col("epoch_seconds")).cast("string"), 1, 7)
    (
        ratings.withColumn("rating_month", coalesce(month, lit("unknown")))
        # Rebalance so each small month is written as one file and large ones are split across tasks.
        .hint("rebalance", "rating_month")
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite", partitionBy="rating_month")
    )


def read_monthly_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported ratings. Filtering on ``rating_month`` enables partition pruning."""
    return spark.read.schema(build_schema(RATINGS_SCHEMA, rating_month=TEXT)).parquet(
        path
    )


def _parse_ratings_for_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    return filter_valid_ratings(
        parse_rating_lines(lines.join(files, "file_id", "semi")), "file_id"
    )


def _count(ratings: DataFrame) -> DataFrame:
    is_valid = isnotnull("user_id") & isnotnull("movie_id") & is_finite("rating")
    return ratings.filter(is_valid).groupBy(*STORED_COUNTS.keys).count()
