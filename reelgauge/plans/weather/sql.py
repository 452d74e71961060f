"""Reference DuckDB SQL for the weather queries, written against the input tables."""

from reelgauge.functions.sql import finite_or_null_sql, histogram_sql, summary_stats_sql
from reelgauge.sources.tables import MEASUREMENT_SCHEMA, STATION_SCHEMA

# Readings with non-finite values replaced by null.
READINGS = f"""(
    SELECT station, obs_date, {finite_or_null_sql("prcp")} AS prcp, {finite_or_null_sql("tobs")} AS tobs
    FROM measurement)"""
DATED_READINGS = f"(FROM {READINGS} WHERE station IS NOT NULL AND obs_date IS NOT NULL)"
TEMPERATURE_AGGREGATES = (
    "min(tobs) AS min_tobs, avg(tobs) AS avg_tobs, max(tobs) AS max_tobs"
)

_LAST_YEAR_FILTER = "obs_date >= DATE '2016-08-23'"

PRECIPITATION_LAST_YEAR = f"""
    SELECT id, obs_date, prcp AS precipitation FROM measurement WHERE {_LAST_YEAR_FILTER} ORDER BY obs_date"""

PRECIPITATION_SUMMARY = (
    f"SELECT {summary_stats_sql('prcp')} FROM measurement WHERE {_LAST_YEAR_FILTER}"
)

STATION_ACTIVITY_RANKING = """
    SELECT station, count(*) AS reading_count,
        row_number() OVER (ORDER BY count(*) DESC, station) AS place
    FROM measurement WHERE station IS NOT NULL GROUP BY station"""

_TOP_STATION = f"(SELECT station FROM ({STATION_ACTIVITY_RANKING}) WHERE place = 1)"

TOP_STATION_LAST_YEAR = f"""
    SELECT station, id, obs_date, tobs FROM measurement
    WHERE station = {_TOP_STATION} AND {_LAST_YEAR_FILTER} ORDER BY obs_date, id"""

TOP_STATION_TEMPERATURES = f"""
    SELECT station, count(*) AS reading_count, min(tobs) AS min_tobs, max(tobs) AS max_tobs,
        avg(tobs) AS avg_tobs
    FROM {READINGS} WHERE station = {_TOP_STATION} GROUP BY station"""

TOP_STATION_HISTOGRAMS = f"""
    SELECT {_TOP_STATION} AS station, *
    FROM ({histogram_sql("tobs", f"({TOP_STATION_LAST_YEAR})", [12, 5, 20])})"""

CLIMATE_REPORT = f"""
    SELECT (SELECT count(s.station) FROM station AS s) AS station_count, rain.*,
        busiest.station AS top_station, coalesce(reading_count, 0) AS top_readings,
        min_tobs, max_tobs, avg_tobs
    FROM (
        SELECT count(*) AS recent_readings, count(prcp) AS prcp_count, avg(prcp) AS prcp_mean
        FROM {READINGS} WHERE {_LAST_YEAR_FILTER}) AS rain
    POSITIONAL JOIN ({TOP_STATION_TEMPERATURES}) AS busiest"""

TEMPERATURES_BETWEEN_DATES = f"""
    SELECT DATE '2016-08-23' AS start_date, DATE '2017-02-28' AS end_date,
        count(tobs) AS value_count, {TEMPERATURE_AGGREGATES}
    FROM {READINGS} WHERE obs_date BETWEEN '2016-08-23' AND '2017-02-28'"""

CALENDAR_DAY_NORMALS = f"""
    SELECT month(obs_date)::INT AS obs_month, day(obs_date)::INT AS obs_day,
        count(*) AS reading_count, {TEMPERATURE_AGGREGATES},
        count(*) FILTER (prcp > 0) / nullif(count(prcp), 0) AS wet_share
    FROM {READINGS} WHERE obs_date IS NOT NULL GROUP BY ALL"""

STATION_SUMMARIES = f"""
    SELECT station, measure, {summary_stats_sql("reading")}
    FROM measurement UNPIVOT INCLUDE NULLS (reading FOR measure IN (prcp, tobs))
    WHERE station IS NOT NULL GROUP BY station, measure"""

STATION_TRAILING_YEAR = f"""
    SELECT station, anchor_date, count(*) AS reading_count, count(DISTINCT obs_date) AS day_count,
        avg(prcp) AS avg_prcp, {TEMPERATURE_AGGREGATES}
    FROM (SELECT *, max(obs_date) OVER (PARTITION BY station) AS anchor_date FROM {DATED_READINGS})
    WHERE obs_date >= anchor_date - 365 GROUP BY ALL"""

STATION_REGISTER_AUDIT = """
    SELECT code AS station, coalesce(entries, 0) AS register_count,
        coalesce(readings, 0) AS reading_count, first_date, last_date,
        CASE WHEN entries IS NULL THEN 'unregistered' WHEN readings IS NULL THEN 'silent'
            WHEN entries > 1 THEN 'repeated' ELSE 'ok' END AS status
    FROM (SELECT s.station AS code, count(*) AS entries FROM station AS s GROUP BY ALL)
    FULL JOIN (
        SELECT station AS code, count(*) AS readings, min(obs_date) AS first_date,
            max(obs_date) AS last_date
        FROM measurement GROUP BY ALL
    ) USING (code)
    WHERE code IS NOT NULL"""

STATION_READING_GAPS = f"""
    SELECT station, obs_date + 1 AS gap_start, next_date - 1 AS gap_end,
        (next_date - obs_date - 1)::INT AS missing_days
    FROM (
        SELECT *, lead(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS next_date
        FROM {DATED_READINGS})
    WHERE next_date > obs_date + 1"""

STATION_DAYS_UPSERT = """
    SELECT station, obs_date, id, prcp, tobs FROM measurement
    WHERE station IS NOT NULL AND obs_date IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY station, obs_date)"""

TEMPERATURE_OUTLIER_CLIPPING = f"""
    WITH RECURSIVE remaining(station, obs_month, tobs, total, passes) AS (
        SELECT station, month(obs_date)::INT, tobs,
            count(*) OVER (PARTITION BY station, month(obs_date)), 0
        FROM {DATED_READINGS} WHERE tobs IS NOT NULL
        UNION ALL
        SELECT station, obs_month, tobs, total, passes + 1
        FROM (
            SELECT *, abs(tobs - avg(tobs) OVER g) > 3 * stddev_samp(tobs) OVER g + 1e-6 AS is_spike
            FROM remaining WINDOW g AS (PARTITION BY station, obs_month))
        QUALIFY bool_or(is_spike) OVER (PARTITION BY station, obs_month) AND NOT is_spike)
    SELECT station, obs_month, count(*) AS kept_count, total - count(*) AS removed_count,
        passes AS rounds, {TEMPERATURE_AGGREGATES}
    FROM remaining GROUP BY station, obs_month, total, passes
    QUALIFY passes = max(passes) OVER (PARTITION BY station, obs_month)"""

WEATHER_TABLES_EXPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {pos} AS pos,
        count(*) AS row_count, count(t.{name}) AS non_null_count FROM {table} AS t"""
    for table, schema in (
        ("measurement", MEASUREMENT_SCHEMA),
        ("station", STATION_SCHEMA),
    )
    for pos, name in enumerate(schema.names)
)

STATION_DAYS_PUBLISH = f"""
    SELECT *, strftime(obs_date, '%Y%m')::INT AS obs_month FROM ({STATION_DAYS_UPSERT})"""

STATION_DAILY_SERIES = f"""
    WITH days AS MATERIALIZED ({STATION_DAYS_UPSERT}),
    observed AS (SELECT station, obs_date, tobs FROM days WHERE isfinite(tobs)),
    spans AS (SELECT station, min(obs_date) AS first, max(obs_date) AS last FROM days GROUP BY ALL),
    calendar AS (SELECT station, first + unnest(range(last - first + 1))::INT AS day FROM spans)
    SELECT c.station, day AS obs_date, d.id IS NOT NULL AS reported, {finite_or_null_sql("d.prcp")} AS prcp,
        if(a.obs_date = day, a.tobs,
            a.tobs + (b.tobs - a.tobs) * (day - a.obs_date) / (b.obs_date - a.obs_date)) AS tobs,
        if(a.obs_date = day, 0, b.obs_date - a.obs_date - 1)::INT AS gap_days
    FROM calendar AS c
    LEFT JOIN days AS d ON d.station = c.station AND d.obs_date = day
    ASOF LEFT JOIN observed AS a ON a.station = c.station AND a.obs_date <= day
    ASOF LEFT JOIN observed AS b ON b.station = c.station AND b.obs_date >= day"""
