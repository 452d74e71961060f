"""Gap-filled daily time series for each station."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    desc,
    isnotnull,
    last,
    lead,
    lit,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
)

from reelgauge.functions.numbers import finite
from reelgauge.operators.rows import keep_last
from reelgauge.plans.weather.stations import HAS_STATION_DAY
from reelgauge.sources.warehouse import LoadReport, Warehouse

SERIES_TABLE = "station_daily_series"


def daily_series(readings: DataFrame, *, rows_per_task: int = 400_000) -> DataFrame:
    """Return one row per station and day, from the station's first reading to its last.

    Each day uses the reading with the highest id, and ``reported`` flags whether one exists.
    Precipitation is never imputed. A missing ``tobs`` is linearly interpolated between the nearest
    observations, and ``gap_days`` is the number of days between them: 0 if ``tobs`` was observed,
    null if it cannot be interpolated.

    Readings are deduplicated to one per day before sorting, so a station's row count is bounded by
    its date range. Missing days are generated only after the sort. The input is counted first to
    size partitions at about ``rows_per_task`` readings, regardless of data volume.
    """
    daily_readings = _latest_per_day(
        readings.filter(HAS_STATION_DAY), rows_per_task
    ).select(
        "station",
        unix_date("obs_date").alias("day"),
        *(finite(name).alias(name) for name in ("prcp", "tobs")),
    )
    observation = when(isnotnull("tobs"), struct("day", "tobs"))
    asc_window = Window.partitionBy("station").orderBy("day")
    # A preceding frame in descending order runs in linear time; an unbounded following one does not.
    desc_window = Window.partitionBy("station").orderBy(desc("day"))
    with_bounds = daily_readings.withColumns(
        {
            "until": coalesce(lead("day").over(asc_window) - 1, "day"),
            "earlier": last(observation, True).over(asc_window),
            "later": last(observation, True).over(
                desc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    return with_bounds.selectExpr(
        "*", "explode(sequence(day, until)) AS today"
    ).selectExpr(
        "station",
        "date_from_unix_date(today) AS obs_date",
        "today = day AS reported",
        "IF(today = day, prcp, NULL) AS prcp",
        "IF(today = earlier.day, tobs, earlier.tobs + (later.tobs - earlier.tobs)"
        " * (today - earlier.day) / (later.day - earlier.day)) AS tobs",
        "IF(today = earlier.day, 0, later.day - earlier.day - 1) AS gap_days",
    )


def load_daily_series(readings: DataFrame, target: Warehouse) -> LoadReport:
    """Overwrite the series table with the output of :func:`daily_series`."""
    return target.replace(SERIES_TABLE, daily_series(readings))


def _latest_per_day(readings: DataFrame, rows_per_task: int) -> DataFrame:
    """Return the reading with the highest id per station and day, partitioned by station."""
    parallelism = readings.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(readings.count() / rows_per_task), parallelism)
    # Most days have one reading, so a map-side aggregate would buffer its whole split uncompressed.
    # Repartition first instead, salting the key with one bucket per core to spread skewed days.
    day_keys = ["station", "obs_date"]
    salted = readings.withColumn("_share", pmod(xxhash64("id"), lit(parallelism)))
    latest = keep_last(
        salted.repartition(num_partitions, *day_keys, "_share"),
        [*day_keys, "_share"],
        ["id"],
    )
    return keep_last(latest.repartition(num_partitions, "station"), day_keys, ["id"])
