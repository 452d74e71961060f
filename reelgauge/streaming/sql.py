"""DuckDB reference SQL that computes each streaming query's final result from the input tables."""

from reelgauge.plans.ratings.sql import ON_SCALE, SCALE
from reelgauge.plans.weather.sql import DATED_READINGS, TEMPERATURE_AGGREGATES
from reelgauge.plans.wiki.sql import PAGES, WIKI_FILM_SELECTION

_RATING_COUNT_COLUMNS = ", ".join(
    f"count(*) FILTER (rating = {value}) AS {name}" for value, name in SCALE.items()
)

RATINGS_STREAM_LOAD = "SELECT * FROM ratings"

RATING_COUNTS_STREAM = f"""
    SELECT movie_id, {_RATING_COUNT_COLUMNS} FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND {ON_SCALE} GROUP BY movie_id"""

WIKI_FILMS_STREAM = f"""
    SELECT firsts.imdb_id, record_no, title, record_count
    FROM (
        SELECT imdb_id, min(record_no) AS record_no, count(*) AS record_count
        FROM ({WIKI_FILM_SELECTION}) WHERE verdict IN ('kept', 'duplicate') GROUP BY imdb_id
    ) AS firsts
    JOIN ({PAGES}) USING (record_no)"""

STATION_MONTHS_STREAM = f"""
    SELECT station, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS reading_count,
        avg(prcp) AS avg_prcp, {TEMPERATURE_AGGREGATES}
    FROM {DATED_READINGS} GROUP BY ALL"""
