"""Queries over the weather readings in a data directory."""

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lower

from reelgauge.operators.profile import profile_columns
from reelgauge.plans.weather import climate, load, series, stations
from reelgauge.scratch import materialize
from reelgauge.sources.incremental import create_scratch_incremental_tables
from reelgauge.sources.released_views import VersionedView
from reelgauge.sources.tables import read_table
from reelgauge.sources.warehouse import (
    FolderWarehouse,
    copy_tables,
    scratch_database,
    create_scratch_warehouse,
)

# End date of the reporting year.
REPORT_ANCHOR = dt.date(2017, 8, 23)

_WEATHER_TABLES = ("measurement", "station")


def climate_report(
    spark: SparkSession, data_dir: str, anchor: dt.date | None = REPORT_ANCHOR
) -> DataFrame:
    """Run the full weather job and return its summary metrics."""
    source = FolderWarehouse(spark, data_dir)
    return climate.run_climate_report(
        source, anchor, output=create_scratch_warehouse(spark)
    )


def precipitation_last_year(
    spark: SparkSession, data_dir: str, anchor: dt.date | None = REPORT_ANCHOR
) -> DataFrame:
    """Return the reporting year's precipitation readings, sorted by date for plotting."""
    return climate.get_precipitation_series(_read_measurements(spark, data_dir), anchor)


def precipitation_summary(
    spark: SparkSession, data_dir: str, anchor: dt.date | None = REPORT_ANCHOR
) -> DataFrame:
    """Compute summary statistics for precipitation in the reporting year."""
    return climate.summarize_precipitation(_read_measurements(spark, data_dir), anchor)


def station_activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by reading count, highest first."""
    return climate.rank_stations(_read_measurements(spark, data_dir))


def top_station_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time min, max and mean temperature of the most active station."""
    readings = _read_measurements(spark, data_dir)
    return climate.summarize_station_temperatures(
        readings, climate.top_station(readings)
    )


def top_station_last_year(
    spark: SparkSession, data_dir: str, anchor: dt.date | None = REPORT_ANCHOR
) -> DataFrame:
    """Return the most active station's temperatures for the reporting year, sorted by date."""
    readings = _read_measurements(spark, data_dir)
    last_year = climate.filter_station_last_year(
        readings, climate.top_station(readings), anchor
    )
    return last_year.select("station", "id", "obs_date", "tobs").orderBy(
        "obs_date", "id"
    )


def top_station_histograms(
    spark: SparkSession, data_dir: str, anchor: dt.date | None = REPORT_ANCHOR
) -> DataFrame:
    """Bin the most active station's reporting-year temperatures, using three bin counts."""
    readings = _read_measurements(spark, data_dir)
    return climate.compute_station_histograms(
        readings, climate.top_station(readings), anchor
    )


def temperatures_between_dates(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "2016-08-23",
    end_date: str = "2017-02-28",
) -> DataFrame:
    """Compute the min, mean and max temperature across all stations for an inclusive date range."""
    start = dt.date.fromisoformat(start_date)
    end = dt.date.fromisoformat(end_date)
    return climate.summarize_temperatures_between(
        _read_measurements(spark, data_dir), start, end
    )


def calendar_day_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature normals and precipitation frequency for each calendar day."""
    return climate.compute_daily_normals(_read_measurements(spark, data_dir))


def station_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for precipitation and temperature per station."""
    return stations.summarize_measures(_read_measurements(spark, data_dir))


def station_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for the year ending on each station's latest reading, however old it is."""
    return stations.summarize_trailing_year(_read_measurements(spark, data_dir))


def station_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag station codes that are unregistered, have no readings, or are duplicated."""
    register = read_table(spark, data_dir, "station")
    return stations.audit_station_register(
        _read_measurements(spark, data_dir), register
    )


def station_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date, end date and length in days of each gap in a station's readings."""
    return stations.find_reading_gaps(_read_measurements(spark, data_dir))


def temperature_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature range per station and calendar month after removing outliers."""
    return stations.clip_temperature_outliers(_read_measurements(spark, data_dir))


def station_days_upsert(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert all readings in batches into a table with one reading per station and day."""
    tables = create_scratch_incremental_tables(spark)
    for batch in load.split_into_batches(_read_measurements(spark, data_dir), batches):
        load.merge_readings(tables, batch)
    return tables.read(load.STATION_DAYS)


def station_days_publish(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Publish daily station readings, partitioned by month, in atomic batches."""
    readings = _read_measurements(spark, data_dir)
    with scratch_database(spark) as database:
        view = VersionedView(database, "station_days")
        for batch in load.split_into_batches(readings, batches) or [readings]:
            load.publish_readings(view, batch)
        # Unlike an unpartitioned table, a partitioned one is unreadable once dropped from the catalog.
        return materialize(view.read())


def station_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a gap-filled daily series per station, with interpolated temperatures."""
    target = create_scratch_warehouse(spark)
    series.load_daily_series(_read_measurements(spark, data_dir), target)
    return target.read(series.SERIES_TABLE)


def weather_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather tables into a database, export them to folders, and profile the exports."""
    export_warehouse = create_scratch_warehouse(spark)
    with scratch_database(spark) as database:
        copy_tables(FolderWarehouse(spark, data_dir), database, _WEATHER_TABLES)
        copy_tables(database, export_warehouse, _WEATHER_TABLES)
    profiles = (
        profile_columns(export_warehouse.read(name)).select(
            lit(name).alias("table_name"),
            lower("column_name").alias("column_name"),
            "pos",
            "row_count",
            "non_null_count",
        )
        for name in _WEATHER_TABLES
    )
    return functools.reduce(DataFrame.union, profiles)


def _read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurement")
