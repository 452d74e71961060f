"""Expected results for the models with a closed-form solution, as DuckDB SQL over the inputs."""

from reelgauge.functions.sql import decimal
from reelgauge.plans.movies.sql import MOVIES_RECONCILED

REVENUE_GAP_MODEL = f"""
    WITH films AS (
        SELECT row_no, cost, CASE WHEN takings > 0 THEN takings END AS takings
        FROM (
            SELECT row_no, {decimal("budget")} AS cost, {decimal("revenue")} AS takings
            FROM catalogue WHERE adult = 'False')
        WHERE cost > 0),
    fitted AS (
        SELECT *, count(takings) OVER () AS training_count,
            count(DISTINCT cost) FILTER (takings IS NOT NULL) OVER () > 1 AS is_determined,
            if(is_determined, regr_intercept(ln(takings), ln(cost)) OVER (), NULL) AS intercept,
            if(is_determined, regr_slope(ln(takings), ln(cost)) OVER (), NULL) AS slope
        FROM films)
    SELECT row_no, cost AS budget, exp(intercept + slope * ln(cost)) AS revenue_estimate,
        intercept, slope, training_count
    FROM fitted WHERE takings IS NULL"""

SIMILAR_FILMS = f"""
    WITH members AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY movie_id) AS size
        FROM (
            SELECT DISTINCT user_id, movie_id FROM ratings
            WHERE user_id IS NOT NULL AND isfinite(rating)
                AND movie_id IN (SELECT kaggle_id FROM ({MOVIES_RECONCILED})))),
    pairs AS (
        SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS shared_users,
            count(*) / (max(a.size + b.size) - count(*)) AS similarity
        FROM members a JOIN members b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY ALL HAVING count(*) >= 3)
    SELECT movie_id, (row_number() OVER (
            PARTITION BY movie_id ORDER BY similarity DESC, shared_users DESC, similar_movie_id
        ))::INT AS place, * EXCLUDE (movie_id)
    FROM pairs QUALIFY place <= 10"""
