"""Climate report covering last year's precipitation and the most active station's temperatures.

"Last year" starts 365 days before the anchor date and has no upper bound. If the anchor date is
``None``, it defaults to the latest date across all readings.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, day, desc, lit, month

from reelgauge.functions.numbers import finite
from reelgauge.operators.histograms import compute_histograms
from reelgauge.operators.joins import with_totals
from reelgauge.operators.ordering import Order, with_row_number
from reelgauge.operators.rows import trailing_days
from reelgauge.operators.statistics import describe, min_avg_max
from reelgauge.session import run_concurrently
from reelgauge.sources.warehouse import Warehouse

DAYS_PER_YEAR = 365
HISTOGRAM_BINS = (12, 5, 20)


def filter_last_year(readings: DataFrame, anchor_date: dt.date | None) -> DataFrame:
    """Filter readings to the last twelve months."""
    return trailing_days(readings, "obs_date", DAYS_PER_YEAR, anchor_date)


def get_precipitation_series(
    readings: DataFrame, anchor_date: dt.date | None
) -> DataFrame:
    """Return last year's precipitation, one row per reading, ordered by date."""
    series = filter_last_year(readings, anchor_date).selectExpr(
        "id", "obs_date", "prcp AS precipitation"
    )
    # Including the unique id in the sort key lets Spark split a skewed date across tasks.
    return series.orderBy("obs_date", "id")


def summarize_precipitation(
    readings: DataFrame, anchor_date: dt.date | None
) -> DataFrame:
    """Compute summary statistics for last year's precipitation."""
    return describe(filter_last_year(readings, anchor_date), "prcp")


def rank_stations(readings: DataFrame) -> DataFrame:
    """Rank stations by descending ``reading_count`` into ``place``, breaking ties by code."""
    return with_row_number(_count_readings_per_station(readings), _activity_order())


def top_station(readings: DataFrame) -> str | None:
    """Return the code of the station with the most readings, or ``None`` if there are no stations.

    Collecting it to the driver allows predicate pushdown on the code, including to database scans.
    """
    return _get_most_active_station(_count_readings_per_station(readings))


def summarize_station_temperatures(
    readings: DataFrame, station: str | None
) -> DataFrame:
    """Compute the reading count and the min, max and mean temperature for one station."""
    return (
        readings.filter(col("station") == lit(station))
        .groupBy("station")
        .agg(count("*").alias("reading_count"), *min_avg_max("tobs"))
        .select("station", "reading_count", "min_tobs", "max_tobs", "avg_tobs")
    )


def filter_station_last_year(
    readings: DataFrame, station: str | None, anchor_date: dt.date | None
) -> DataFrame:
    """Filter readings to one station and the last twelve months."""
    return filter_last_year(readings, anchor_date).filter(
        col("station") == lit(station)
    )


def compute_station_histograms(
    readings: DataFrame,
    station: str | None,
    anchor_date: dt.date | None,
    bin_counts: Sequence[int] = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute histograms of one station's temperatures over the last year."""
    station_col = lit(station).cast("string").alias("station")
    return compute_histograms(
        filter_station_last_year(readings, station, anchor_date), "tobs", bin_counts
    ).select(station_col, "*")


def summarize_temperatures_between(
    readings: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Compute the min, mean and max temperature across all stations in an inclusive date range."""
    return readings.filter(col("obs_date").between(start, end)).agg(
        lit(start).alias("start_date"),
        lit(end).alias("end_date"),
        count(finite("tobs")).alias("value_count"),
        *min_avg_max("tobs"),
    )


def compute_daily_normals(readings: DataFrame) -> DataFrame:
    """Compute temperature statistics and precipitation frequency per calendar day.

    Aggregates across all years and stations.
    """
    return (
        readings.filter("obs_date IS NOT NULL")
        .groupBy(month("obs_date").alias("obs_month"), day("obs_date").alias("obs_day"))
        .agg(
            count("*").alias("reading_count"),
            *min_avg_max("tobs"),
            avg((finite("prcp") > 0).cast("double")).alias("wet_share"),
        )
    )


def run_climate_report(
    source: Warehouse, anchor_date: dt.date | None, output: Warehouse
) -> DataFrame:
    """Write the four report tables and return their key metrics as a single row.

    ``source`` must contain the ``station`` and ``measurement`` tables. The date column in
    ``measurement`` may be named either ``obs_date`` or ``date``.
    """
    readings = source.read("measurement").withColumnRenamed("date", "obs_date")

    def write_precipitation_tables() -> int:
        load_report = output.replace(
            "precipitation_last_year", get_precipitation_series(readings, anchor_date)
        )
        summary = describe(output.read(load_report.table), "precipitation")
        output.replace("precipitation_summary", summary)
        return load_report.rows

    def write_station_tables() -> str | None:
        load_report = output.replace(
            "station_activity_ranking", rank_stations(readings)
        )
        station = _get_most_active_station(output.read(load_report.table))
        output.replace(
            "top_station_histograms",
            compute_station_histograms(readings, station, anchor_date),
        )
        return station

    recent_count, station = run_concurrently(
        output.spark, write_precipitation_tables, write_station_tables
    )
    overall_counts = source.read("station").agg(
        count("station").alias("station_count"),
        lit(recent_count).cast("bigint").alias("recent_readings"),
    )
    precipitation_stats = output.read("precipitation_summary").selectExpr(
        "value_count AS prcp_count", "mean AS prcp_mean"
    )
    top_station_stats = summarize_station_temperatures(
        readings, station
    ).withColumnsRenamed({"station": "top_station", "reading_count": "top_readings"})
    return with_totals(
        with_totals(overall_counts, precipitation_stats), top_station_stats
    ).fillna(0, ["top_readings"])


def _count_readings_per_station(readings: DataFrame) -> DataFrame:
    by_station = readings.filter("station IS NOT NULL").groupBy("station")
    return by_station.agg(count("*").alias("reading_count"))


def _get_most_active_station(reading_counts: DataFrame) -> str | None:
    top_row = reading_counts.orderBy(*_activity_order()).first()
    return top_row.station if top_row else None


def _activity_order() -> Order:
    return [desc("reading_count"), "station"]
