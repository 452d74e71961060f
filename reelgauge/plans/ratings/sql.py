"""DuckDB reference SQL defining the expected results of the ratings queries."""

from reelgauge.functions.sql import (
    content,
    decimal,
    finite_or_null_sql,
    histogram_sql,
    summary_stats_sql,
    whole,
)

# Maps each value on the rating scale to its count column name.
SCALE = {
    half_stars / 2: f"rating_{half_stars // 2}_{half_stars % 2 * 5}"
    for half_stars in range(1, 11)
}
ON_SCALE = f"rating IN {tuple(SCALE)}"

_IS_VALID_TIMESTAMP = "epoch_seconds BETWEEN -9223372036 AND 9223372036"
_RATED_AT = f"make_timestamp(if({_IS_VALID_TIMESTAMP}, epoch_seconds, NULL) * 1000000)"
_PIVOT_COLUMNS = ", ".join(
    f"sum(user_count) FILTER (rating = {value})::BIGINT AS {name}"
    for value, name in SCALE.items()
)

RATING_VALUE_COUNTS = """
    SELECT movie_id, rating, count(user_id) AS user_count, count(epoch_seconds) AS time_count
    FROM ratings WHERE movie_id IS NOT NULL AND isfinite(rating) GROUP BY ALL"""

RATING_COUNTS_PIVOT = f"""
    SELECT movie_id, {_PIVOT_COLUMNS} FROM ({RATING_VALUE_COUNTS}) WHERE {ON_SCALE} GROUP BY movie_id"""

RATING_COUNTS_OPEN_PIVOT = f"""
    WITH cells AS ({RATING_VALUE_COUNTS})
    SELECT rating, (row_number() OVER (ORDER BY rating) - 1)::INT AS pos,
        sum(user_count)::BIGINT AS total,
        (SELECT count(DISTINCT movie_id) FROM cells)
            - count(*) FILTER (user_count > 0) AS zero_cells
    FROM cells GROUP BY rating"""

RATINGS_WITH_TIMES = (
    f"SELECT user_id, movie_id, rating, {_RATED_AT} AS rated_at FROM ratings"
)

RATINGS_SUMMARY = f"SELECT {summary_stats_sql('rating')} FROM ratings"

FILM_RATING_SUMMARIES = f"""
    SELECT movie_id, {summary_stats_sql("rating")} FROM ratings
    WHERE movie_id IS NOT NULL AND isfinite(rating) GROUP BY movie_id"""

RATINGS_HISTOGRAM = f"""
    SELECT * EXCLUDE (bins) FROM ({histogram_sql("rating", "ratings", [10])})"""

_NUMBERED = """
    SELECT row_number() OVER (
        ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, epoch_seconds NULLS FIRST,
            rating NULLS FIRST) - 1 AS pos, *
    FROM ratings"""

RATINGS_SLICE = f"{_NUMBERED} QUALIFY pos BETWEEN 3600 AND 3604"

RATINGS_LAST_ROWS = f"{_NUMBERED} QUALIFY pos >= count(*) OVER () - 5"

SQL_TABLE_PARALLEL_COPY = "SELECT * FROM ratings"

RATINGS_QUALITY_REPORT = f"""
    SELECT count(*) AS row_count, count(*) - count(user_id) AS null_users,
        count(*) - count(movie_id) AS null_movies, count(*) - count(rating) AS null_ratings,
        count(*) - count(epoch_seconds) AS null_times,
        count(*) FILTER (NOT {ON_SCALE}) AS off_scale,
        count(*) FILTER (NOT {_IS_VALID_TIMESTAMP}) AS bad_times,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_rows
    FROM ratings"""

LATEST_RATINGS = """
    SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS version_count
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY epoch_seconds DESC NULLS LAST, rating DESC) = 1"""

RATING_FILES_READ = rf"""
    WITH lines AS (
        SELECT file_id, unnest(regexp_split_to_array({content()}, '\r?\n')) AS line
        FROM rating_files),
    typed AS (
        SELECT *, {whole("f[1]")} AS u, {whole("f[2]")} AS m, {decimal("f[3]")} AS r,
            {whole("f[4]")} AS t
        FROM (SELECT *, string_split(line, ',') AS f FROM lines)
        WHERE line NOT IN ('', 'userId,movieId,rating,timestamp')),
    judged AS (
        SELECT *, len(f) = 4
            AND list_count([u, m, r, t]) = len(list_filter(f, lambda x: trim(x, ' ') <> '')) AS good
        FROM typed)
    SELECT file_id, if(good, u, NULL) AS user_id, if(good, m, NULL) AS movie_id,
        if(good, r, NULL) AS rating, if(good, t, NULL) AS epoch_seconds,
        if(good, NULL, line) AS bad_line
    FROM judged"""

RATINGS_BULK_LOAD = f"""
    SELECT user_id, movie_id, rating, epoch_seconds
    FROM ({RATING_FILES_READ}) WHERE bad_line IS NULL"""

RATINGS_APPEND = f"""
    SELECT *, NULL::BIGINT AS file_id FROM ratings
    UNION ALL
    SELECT user_id, movie_id, rating, epoch_seconds, file_id FROM ({RATING_FILES_READ})
    WHERE bad_line IS NULL AND file_id IN (SELECT min(file_id) FROM rating_files GROUP BY file_name)
    """

RATING_COUNTS_MERGE = f"""
    SELECT movie_id, rating, count(*) AS rating_count, count(file_id) AS added_count
    FROM ({RATINGS_APPEND})
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating) GROUP BY ALL"""

RATINGS_MONTHLY_EXPORT = f"""
    SELECT coalesce(strftime({_RATED_AT}, '%Y-%m'), 'unknown') AS rating_month,
        count(*) AS row_count, count(DISTINCT movie_id) AS film_count,
        avg({finite_or_null_sql("rating")}) AS mean_rating
    FROM ratings GROUP BY ALL"""

RATINGS_MIDDLE_ROWS = """
    SELECT row_number() OVER (ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST,
        epoch_seconds NULLS FIRST, rating NULLS FIRST) - 1 AS pos, *
    FROM ratings QUALIFY pos - count(*) OVER () // 2 BETWEEN 0 AND 4"""

NUMERIC_COLUMNS_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        {summary_stats_sql(f"{column}::DOUBLE")} FROM {table}"""
    for table, columns in [
        ("ratings", ["user_id", "movie_id", "rating", "epoch_seconds"]),
        ("measurement", ["id", "prcp", "tobs"]),
    ]
    for column in columns
)
