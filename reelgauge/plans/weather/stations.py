"""Per-station metrics and data quality audits.

Sets of days are encoded as bitmaps of 64-bit words. This allows map-side aggregation before the
shuffle, and bounds a station's data size by its date range rather than its reading count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    expr,
    lag,
    month,
    when,
)

from reelgauge.functions.numbers import finite
from reelgauge.operators.clipping import clip_outliers
from reelgauge.operators.joins import lookup_join
from reelgauge.operators.statistics import describe, min_avg_max
from reelgauge.plans.weather.climate import DAYS_PER_YEAR
from reelgauge.scratch import materialize

HAS_STATION_DAY = "station IS NOT NULL AND obs_date IS NOT NULL"


def summarize_measures(readings: DataFrame) -> DataFrame:
    """Compute summary statistics per station and ``measure``, including all-null groups."""
    unpivoted = readings.filter("station IS NOT NULL").unpivot(
        "station", ["prcp", "tobs"], "measure", "value"
    )
    return describe(unpivoted, "value", ["station", "measure"])


def summarize_trailing_year(readings: DataFrame) -> DataFrame:
    """Aggregate the trailing twelve months ending on each station's latest reading."""
    valid_readings = readings.filter(HAS_STATION_DAY)
    anchors = materialize(
        valid_readings.groupBy("station").agg(F.max("obs_date").alias("anchor_date"))
    )
    bit_count_exprs = (
        f"bit_count(bit_or(if(age >> 6 = {word}, 1L << (age & 63), 0L)))"
        for word in range(DAYS_PER_YEAR // 64 + 1)
    )
    return (
        lookup_join(valid_readings, anchors, ["station"])
        .withColumn("age", datediff("anchor_date", "obs_date"))
        .filter(col("age") <= DAYS_PER_YEAR)
        .groupBy("station", "anchor_date")
        .agg(
            count("*").alias("reading_count"),
            expr(" + ".join(bit_count_exprs)).cast("bigint").alias("day_count"),
            avg(finite("prcp")).alias("avg_prcp"),
            *min_avg_max("tobs"),
        )
    )


def audit_station_register(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Reconcile the station register with the readings, returning one row per station code.

    ``status`` is 'unregistered', 'silent' (no readings), 'repeated' (duplicate entries) or 'ok'.
    """
    grouped_register, grouped_readings = (
        df.filter("station IS NOT NULL").groupBy("station")
        for df in (register, readings)
    )
    register_counts = grouped_register.agg(count("*").alias("register_count"))
    reading_stats = grouped_readings.agg(
        count("*").alias("reading_count"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )
    status = (
        when(col("register_count") == 0, "unregistered")
        .when(col("reading_count") == 0, "silent")
        .when(col("register_count") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        register_counts.join(reading_stats, "station", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def find_reading_gaps(readings: DataFrame) -> DataFrame:
    """Return the ranges of missing days between each station's consecutive readings."""
    day_bitmaps = (
        readings.filter(HAS_STATION_DAY)
        .groupBy("station", expr("unix_date(obs_date) >> 6").alias("word"))
        .agg(expr("bit_or(1L << (unix_date(obs_date) & 63))").alias("days"))
    )
    previous_date = lag("obs_date").over(
        Window.partitionBy("station").orderBy("obs_date")
    )
    return (
        day_bitmaps.repartition("station")
        .withColumn("bit", expr("explode(sequence(0, 63))"))
        .filter("getbit(days, bit) = 1")
        .withColumn("obs_date", expr("date_from_unix_date(word * 64 + bit)"))
        .select(
            "station",
            date_add(previous_date, 1).alias("gap_start"),
            date_sub("obs_date", 1).alias("gap_end"),
            (datediff("obs_date", previous_date) - 1).alias("missing_days"),
        )
        .filter("missing_days > 0")
    )


def clip_temperature_outliers(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Summarize temperatures per station and calendar month after sigma-clipping outliers."""
    with_month = readings.filter(HAS_STATION_DAY).withColumn(
        "obs_month", month("obs_date")
    )
    return clip_outliers(
        with_month, ["station", "obs_month"], "tobs", sigmas
    ).withColumnsRenamed(
        {
            "passes": "rounds",
            "minimum": "min_tobs",
            "mean": "avg_tobs",
            "maximum": "max_tobs",
        }
    )
