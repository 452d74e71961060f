"""Streaming jobs. Each takes a streaming DataFrame and returns a writer for ``flow.run_stream``.

Late data is always accepted, so there are no watermarks. State is one small row per output key,
and partial aggregation before the shuffle limits the impact of hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, min_by, trunc
from pyspark.sql.streaming import DataStreamWriter

from reelgauge.functions.numbers import finite
from reelgauge.functions.records import as_string
from reelgauge.operators.statistics import min_avg_max
from reelgauge.plans.ratings.counts import SCALE_COLUMNS, pivot_rating_counts
from reelgauge.plans.weather.stations import HAS_STATION_DAY
from reelgauge.plans.wiki.fields import field_value
from reelgauge.plans.wiki.films import film_records
from reelgauge.sources.incremental import IncrementalTables, TableSpec
from reelgauge.sources.json_records import parse_records
from reelgauge.sources.tables import DATE, DOUBLE, LONG, TEXT, build_schema
from reelgauge.streaming.flow import append_to_folder, upsert_into

FILM_RATING_COUNTS = TableSpec(
    "film_rating_counts",
    build_schema(movie_id=LONG, **dict.fromkeys(SCALE_COLUMNS.values(), LONG)),
    keys=("movie_id",),
)
FIRST_PAGES = TableSpec(
    "first_pages",
    build_schema(imdb_id=TEXT, record_no=LONG, title=TEXT, record_count=LONG),
    keys=("imdb_id",),
    null_safe=True,
)
STATION_MONTHS = TableSpec(
    "station_months",
    build_schema(
        station=TEXT,
        month_start=DATE,
        reading_count=LONG,
        avg_prcp=DOUBLE,
        min_tobs=DOUBLE,
        avg_tobs=DOUBLE,
        max_tobs=DOUBLE,
    ),
    keys=("station", "month_start"),
)


def load_ratings(ratings: DataFrame, output_path: str) -> DataStreamWriter:
    """Append incoming ratings, unchanged, to a Parquet table."""
    return append_to_folder(ratings, "ratings", output_path)


def count_ratings(ratings: DataFrame, tables: IncrementalTables) -> DataStreamWriter:
    """Maintain running counts per film and rating value."""
    counts = pivot_rating_counts(ratings.filter("user_id IS NOT NULL"))
    return upsert_into(
        counts.fillna(0, list(SCALE_COLUMNS.values())), tables, FILM_RATING_COUNTS
    )


def keep_first_pages(
    raw_records: DataFrame, tables: IncrementalTables
) -> DataStreamWriter:
    """Deduplicate to each film's lowest ``record_no``, in any arrival order, with a record count."""
    first_pages = (
        film_records(parse_records(raw_records))
        .withColumn("title", as_string(field_value("title")))
        .groupBy("imdb_id")
        .agg(
            F.min("record_no").alias("record_no"),
            min_by("title", "record_no").alias("title"),
            count("*").alias("record_count"),
        )
    )
    return upsert_into(first_pages, tables, FIRST_PAGES)


def summarize_months(
    readings: DataFrame, tables: IncrementalTables
) -> DataStreamWriter:
    """Maintain monthly precipitation and temperature statistics per station."""
    monthly_stats = (
        readings.filter(HAS_STATION_DAY)
        .groupBy("station", trunc("obs_date", "month").alias("month_start"))
        .agg(
            count("*").alias("reading_count"),
            avg(finite("prcp")).alias("avg_prcp"),
            *min_avg_max("tobs"),
        )
    )
    return upsert_into(monthly_stats, tables, STATION_MONTHS)
