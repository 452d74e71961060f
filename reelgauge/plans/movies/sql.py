"""DuckDB reference SQL defining the expected results of the movies queries."""

from reelgauge.functions.sql import bin_index_sql, iso_date_sql
from reelgauge.plans.catalogue.sql import (
    CATALOGUE_CLEAN,
    CATALOGUE_FILES_READ,
    CATALOGUE_UPSERT,
)
from reelgauge.plans.movies.reconcile import MOVIES
from reelgauge.plans.ratings.sql import (
    RATING_COUNTS_PIVOT,
    RATINGS_APPEND,
    RATINGS_BULK_LOAD,
    SCALE,
)
from reelgauge.plans.wiki.sql import (
    DELIVERED_RECORDS,
    PAGES,
    WIKI_FILM_SELECTION,
    WIKI_FILMS_CLEAN,
)

_PAIRS = f"({WIKI_FILMS_CLEAN}) AS w JOIN ({CATALOGUE_CLEAN}) AS c USING (imdb_id)"
_MOVIE_COLUMNS = """
    imdb_id, id AS kaggle_id, c.title, original_title, tagline, belongs_to_collection,
    url AS wikipedia_url, imdb_link, if(runtime = 0, running_time, runtime) AS runtime,
    if(c.budget = 0, w.budget, c.budget::DOUBLE) AS budget,
    if(revenue = 0, box_office, revenue) AS revenue, c.release_date, popularity, vote_average,
    vote_count, genres, original_language, overview, spoken_languages, country,
    c.production_companies, production_countries, distributor, producers, director, starring,
    cinematography, editors, writers, composers, based_on"""
_FILLED_COUNTS = ", ".join(f"coalesce({name}, 0) AS {name}" for name in SCALE.values())
_FINITE_RATINGS = "(SELECT movie_id, rating FROM ratings WHERE isfinite(rating))"

MOVIES_RECONCILED = f"SELECT {_MOVIE_COLUMNS} FROM {_PAIRS}"

MOVIES_WITH_RATINGS = f"""
    SELECT movies.*, {_FILLED_COUNTS} FROM ({MOVIES_RECONCILED}) AS movies
    LEFT JOIN ({RATING_COUNTS_PIVOT}) ON movie_id = kaggle_id"""

MOVIES_WITH_OPEN_RATINGS = f"""
    WITH movies AS MATERIALIZED ({MOVIES_RECONCILED}),
    counts AS (
        SELECT movie_id AS kaggle_id, rating, count(user_id) AS n FROM ratings
        WHERE movie_id IS NOT NULL AND isfinite(rating) GROUP BY ALL),
    lists AS (
        SELECT kaggle_id AS film,
            list({{'rating': rating, 'rating_count': coalesce(n, 0)}} ORDER BY rating) AS cells
        FROM (SELECT DISTINCT kaggle_id FROM movies) CROSS JOIN (SELECT DISTINCT rating FROM counts)
        LEFT JOIN counts USING (kaggle_id, rating) GROUP BY ALL)
    SELECT movies.*, coalesce(cells, []) AS rating_counts
    FROM movies LEFT JOIN lists ON film IS NOT DISTINCT FROM kaggle_id"""

FILM_WAREHOUSE_LOAD = f"""
    SELECT unnest(['movies', 'movies_ratings']) AS table_name, count(*) AS row_count,
        unnest([31, 41]) AS column_count
    FROM ({MOVIES_RECONCILED})
    UNION ALL SELECT 'ratings', count(*), 4 FROM ratings"""

FILM_SCREENED_LOAD = f"""
    {MOVIES_RECONCILED}
    WHERE (w.release_date > '1996-01-01' AND c.release_date < '1965-01-01') IS NOT TRUE"""

FILM_LOAD_FROM_FILES = f"""
    WITH wiki_records AS ({DELIVERED_RECORDS}), catalogue AS ({CATALOGUE_FILES_READ}),
        ratings AS ({RATINGS_BULK_LOAD})
    {MOVIES_WITH_RATINGS}"""

MOVIES_INCREMENTAL_REFRESH = f"""
    WITH all_records AS (
        SELECT row_number() OVER (ORDER BY is_delivered, record_no) AS record_no, record_json
        FROM (
            SELECT *, false AS is_delivered FROM wiki_records
            UNION ALL SELECT *, true FROM ({DELIVERED_RECORDS}))),
    merged AS ({CATALOGUE_UPSERT})
    SELECT * FROM (
        WITH wiki_records AS (FROM all_records), catalogue AS (FROM merged) {MOVIES_RECONCILED})"""

FILM_WAREHOUSE_REFRESH = f"""
    WITH appended AS ({RATINGS_APPEND})
    SELECT movies.*, {_FILLED_COUNTS} FROM ({MOVIES_INCREMENTAL_REFRESH}) AS movies
    LEFT JOIN (WITH ratings AS (FROM appended) {RATING_COUNTS_PIVOT}) ON movie_id = kaggle_id"""

_CHANGED_COLUMNS = ", ".join(
    f"""if(list_sort(list(DISTINCT [{name}]) FILTER (is_new))
        IS DISTINCT FROM list_sort(list(DISTINCT [{name}]) FILTER (NOT is_new)), ['{name}'], [])"""
    for name in sorted(MOVIES.names)
)

MOVIES_RELEASE_PUBLISH = f"""
    WITH versions AS MATERIALIZED (
        SELECT *, false AS is_new FROM ({MOVIES_RECONCILED})
        UNION ALL SELECT *, true FROM ({MOVIES_INCREMENTAL_REFRESH})),
    changed AS (
        SELECT imdb_id FROM versions GROUP BY {", ".join(MOVIES.names)}
        HAVING count(*) <> 2 * count(*) FILTER (is_new)),
    films AS (
        SELECT imdb_id, count(*) FILTER (NOT is_new) AS old_rows,
            count(*) FILTER (is_new) AS new_rows, flatten([{_CHANGED_COLUMNS}]) AS names
        FROM versions GROUP BY imdb_id)
    SELECT imdb_id,
        CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
            WHEN imdb_id IN (FROM changed) THEN 'changed' ELSE 'unchanged' END AS status,
        old_rows, new_rows, if(least(old_rows, new_rows) > 0, names, []) AS changed_columns
    FROM films"""

MOVIES_FROM_BUCKETS = MOVIES_RECONCILED

RATED_MOVIES_FROM_BUCKETS = MOVIES_WITH_RATINGS

SOURCE_PAIRS = f"""
    SELECT row_no, imdb_id, w.title AS title_wiki, c.title AS title_kaggle, running_time, runtime,
        w.budget AS budget_wiki, c.budget AS budget_kaggle, box_office, revenue,
        w.release_date AS release_date_wiki, c.release_date AS release_date_kaggle,
        language, original_language, w.production_companies AS production_companies_wiki,
        c.production_companies AS production_companies_kaggle
    FROM {_PAIRS}"""

TITLE_MISMATCHES = f"""
    SELECT row_no, imdb_id, title_wiki, title_kaggle FROM ({SOURCE_PAIRS})
    WHERE (title_wiki = title_kaggle) IS NOT TRUE"""

INCOMPLETE_PAIRS = f"""
    WITH pairs AS ({SOURCE_PAIRS})
    SELECT row_no, 'blank_title' AS problem, imdb_id, title_wiki FROM pairs
    WHERE coalesce(title_kaggle, '') = ''
    UNION ALL
    SELECT row_no, 'no_wiki_date', imdb_id, title_wiki FROM pairs WHERE release_date_wiki IS NULL"""

RELEASE_DATE_OUTLIERS = f"""
    SELECT row_no, imdb_id, title_wiki, title_kaggle, release_date_wiki, release_date_kaggle
    FROM ({SOURCE_PAIRS})
    WHERE release_date_wiki > '1996-01-01' AND release_date_kaggle < '1965-01-01'"""

SOURCE_NUMBER_GRIDS = f"""
    WITH pairs AS ({SOURCE_PAIRS}),
    points AS (
        SELECT comparison, coalesce(x, 0) AS x, coalesce(y, 0) AS y
        FROM (
            SELECT 'runtime' AS comparison, running_time AS x, runtime AS y FROM pairs
            UNION ALL SELECT 'budget', budget_wiki, budget_kaggle FROM pairs
            UNION ALL SELECT 'revenue', box_office, revenue FROM pairs
            UNION ALL
            SELECT 'revenue_under_billion', box_office, revenue FROM pairs WHERE box_office < 1e9))
    SELECT *, count(*) AS pair_count
    FROM (
        SELECT comparison, {bin_index_sql("x", "20", "PARTITION BY comparison")} AS x_bin,
            {bin_index_sql("y", "20", "PARTITION BY comparison")} AS y_bin
        FROM points)
    GROUP BY ALL"""

SOURCE_DATE_GRID = f"""
    WITH points AS (
        SELECT release_date_wiki - DATE '1970-01-01' AS x,
            release_date_kaggle - DATE '1970-01-01' AS y
        FROM ({SOURCE_PAIRS}) WHERE x IS NOT NULL AND y IS NOT NULL)
    SELECT x_bin, y_bin, count(*) AS pair_count, count(*) FILTER (x = y) AS equal_count
    FROM (SELECT *, {bin_index_sql("x", "20")} AS x_bin, {bin_index_sql("y", "20")} AS y_bin FROM points)
    GROUP BY ALL"""

SOURCE_LANGUAGE_COUNTS = f"""
    SELECT original_language, language, count(*) AS pair_count FROM ({SOURCE_PAIRS}) GROUP BY ALL"""

_CONSTANT_CHECKS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name,
        (SELECT count(*) = 1 FROM (SELECT DISTINCT {name} FROM joined)) AS is_constant,
        count(*) - count({name}) AS null_count FROM joined"""
    for name in (*MOVIES.names, "video")
)

JOINED_CONSTANT_COLUMNS = f"""
    WITH joined AS MATERIALIZED (SELECT {_MOVIE_COLUMNS}, video FROM {_PAIRS}) {_CONSTANT_CHECKS}"""

_FILL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{field}' AS field, count(*) FILTER ({primary} <> 0) AS kept_count,
        count(*) FILTER ({primary} = 0 AND {fallback} <> 0) AS filled_count,
        count(*) FILTER ({primary} = 0 AND coalesce({fallback}, 0) = 0) AS unfilled_count,
        count(*) - count({primary}) AS null_count FROM pairs"""
    for field, primary, fallback in (
        ("runtime", "runtime", "running_time"),
        ("budget", "budget_kaggle", "budget_wiki"),
        ("revenue", "revenue", "box_office"),
    )
)

ZERO_FILL_AUDIT = f"WITH pairs AS MATERIALIZED ({SOURCE_PAIRS}) {_FILL_COUNTS}"

SOURCE_MATCH_COVERAGE = f"""
    SELECT imdb_id, coalesce(w.n, 0) AS wiki_count, coalesce(c.n, 0) AS catalogue_count,
        CASE WHEN c.n IS NULL THEN 'wiki_only' WHEN w.n IS NULL THEN 'catalogue_only'
            WHEN c.n > 1 THEN 'multiplied' ELSE 'matched' END AS status
    FROM (
        SELECT imdb_id, count(*) AS n FROM ({WIKI_FILM_SELECTION})
        WHERE verdict IN ('kept', 'duplicate') GROUP BY ALL) AS w
    FULL JOIN (SELECT imdb_id, count(*) AS n FROM catalogue WHERE adult = 'False' GROUP BY ALL) AS c
        USING (imdb_id)
    WHERE imdb_id IS NOT NULL"""

FILM_IDENTITY_GROUPS = rf"""
    WITH RECURSIVE mentions AS (
        SELECT imdb_id, 'id ' || id AS link FROM catalogue
        WHERE regexp_full_match(imdb_id, 'tt\d{{7}}')
        UNION SELECT imdb_id, 'url ' || url FROM ({PAGES}) WHERE imdb_id IS NOT NULL),
    edges AS (
        SELECT a.imdb_id AS one, b.imdb_id AS other FROM mentions a JOIN mentions b USING (link)),
    reached(imdb_id, member) AS (
        SELECT imdb_id, imdb_id FROM mentions
        UNION SELECT imdb_id, other FROM reached JOIN edges ON one = member)
    SELECT imdb_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY imdb_id"""

ORPHAN_RATINGS = f"""
    SELECT movie_id, count(*) AS rating_count, count(DISTINCT user_id) AS user_count,
        if(movie_id IN (SELECT id FROM ({CATALOGUE_CLEAN})),
            'no_wiki_film', 'not_in_clean_catalogue') AS reason
    FROM ratings ANTI JOIN ({MOVIES_RECONCILED}) ON movie_id = kaggle_id
    WHERE movie_id IS NOT NULL GROUP BY movie_id"""

DIRECTOR_SCORECARD = f"""
    WITH credits AS (
        SELECT unnest(director) AS director, kaggle_id AS movie_id, release_date
        FROM ({MOVIES_RECONCILED}) WHERE kaggle_id IS NOT NULL)
    SELECT * FROM (
        SELECT director, count(DISTINCT movie_id) AS film_count,
            min(release_date) AS first_release, max(release_date) AS last_release
        FROM credits GROUP BY director)
    JOIN (
        SELECT director, count(rating) AS rating_count, avg(rating) AS mean_rating
        FROM (SELECT DISTINCT director, movie_id FROM credits)
        LEFT JOIN {_FINITE_RATINGS} USING (movie_id) GROUP BY director
    ) USING (director)"""

_DATED_FILMS = rf"""
    SELECT try_cast(id AS BIGINT) AS movie_id, title, genres,
        year({iso_date_sql("release_date")})::INT AS release_year
    FROM catalogue
    WHERE adult = 'False' AND regexp_full_match(id, '\d{{1,18}}') AND release_year IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY movie_id)"""

TOP_FILMS_PER_YEAR = f"""
    SELECT release_year, (row_number() OVER (
            PARTITION BY release_year ORDER BY mean_rating DESC, rating_count DESC, movie_id
        ))::INT AS place, movie_id, title, rating_count, mean_rating
    FROM ({_DATED_FILMS})
    JOIN (
        SELECT movie_id, count(*) AS rating_count, sum(rating) / count(*) AS mean_rating
        FROM {_FINITE_RATINGS} GROUP BY movie_id HAVING count(*) >= 10
    ) USING (movie_id)
    QUALIFY place <= 10"""

GENRE_YEAR_SUMMARY = f"""
    SELECT genre, release_year, count(DISTINCT movie_id) AS film_count,
        count(rating) AS rating_count, avg(rating) AS mean_rating
    FROM (
        SELECT DISTINCT movie_id, release_year,
            unnest(regexp_extract_all(genres, $$'name': '([^']*)'$$, 1)) AS genre
        FROM ({_DATED_FILMS}))
    LEFT JOIN {_FINITE_RATINGS} USING (movie_id) GROUP BY ALL"""
