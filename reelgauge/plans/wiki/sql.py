"""DuckDB SQL equivalents of the wiki queries, defined over the input tables."""

from reelgauge.functions.sql import MONTH, SPACE, SPACES, head_and_tail_sql, content

# Keys that hold a film's alternate titles.
_ALTERNATE_KEYS = """[
    'Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew', 'Hepburn',
    'Japanese', 'Literally', 'Mandarin', 'McCune–Reischauer', 'Original title', 'Polish',
    'Revised Romanization', 'Romanized', 'Russian', 'Simplified', 'Traditional', 'Yiddish']"""

# Aliases of each standard field in priority order. The last entry is the canonical field name.
_ALIASES = """
    SELECT keys[-1] AS field, unnest(keys) AS key, generate_subscripts(keys, 1) AS priority
    FROM (VALUES
        (['Theme music composer', 'Music by', 'Composer(s)']),
        (['Country of origin', 'Country']),
        (['Directed by', 'Director']),
        (['Distributed by', 'Distributor']),
        (['Edited by', 'Editor(s)']),
        (['Producer', 'Produced by', 'Producer(s)']),
        (['Productioncompany ', 'Productioncompanies ', 'Production company(s)']),
        (['Released', 'Release Date', 'Original release', 'Release date']),
        (['Length', 'Running time']),
        (['Written by', 'Story by', 'Screenplay by', 'Screen story by', 'Adaptation by',
          'Writer(s)'])
    ) AS lists(keys)"""

# One row per record and key.
_FIELD_VALUES = """
    SELECT record_no, key, kind, strings,
        CASE WHEN len(strings) = 0 THEN '' ELSE array_to_string(strings, ' ') END AS text,
        CASE WHEN kind = 'VARCHAR' THEN strings[1] END AS string
    FROM (
        SELECT record_no, e.key, e.type AS kind,
            CASE WHEN e.type = 'VARCHAR' THEN [json_extract_string(e.value, '$')]
                WHEN e.type = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(e.value, '$[*]'))
                THEN json_extract_string(e.value, '$[*]') END AS strings
        FROM wiki_records,
            json_each(if(try(json_type(record_json)) = 'OBJECT', record_json, '{}')) AS e
        QUALIFY e.id = max(e.id) OVER (PARTITION BY record_no, e.key))"""

_PREFERRED_FIELD_VALUES = f"""
    SELECT * FROM ({_FIELD_VALUES}) JOIN ({_ALIASES}) USING (key)
    QUALIFY priority = min(priority) OVER (PARTITION BY record_no, field)"""

# Money formats. DuckDB regexes do not support lookahead, so the whitespace before "million"
# and "billion" is first replaced with a chr(1) sentinel.
_OPTIONAL_SPACE_PATTERN = rf"[{SPACES}\x01]*"
_SCALED_AMOUNT_PATTERN = (
    rf"\${_OPTIONAL_SPACE_PATTERN}(\d+\.?\d*){_OPTIONAL_SPACE_PATTERN}([mb])illi?on"
)
_GROUPED_AMOUNT_PATTERN = (
    rf"\${_OPTIONAL_SPACE_PATTERN}(\d{{1,3}}(?:[,.]\d{{3}})+)(?:[^\x01]|$)"
)
_UPPER_BOUND = r"regexp_replace(raw_text, '\$.*[-—–]([^a-z]|$)', '$\1', 'g')"
_UPPER_BOUND_WITHOUT_CITATIONS = (
    rf"regexp_replace({_UPPER_BOUND}, '\[\d+\]{SPACE}*', '', 'g')"
)


def _mark_scale_words(text_expr: str) -> str:
    return (
        rf"regexp_replace({text_expr}, '(?i){SPACE}([mb]illion)', chr(1) || '\1', 'g')"
    )


def _texts(values_sql: str, condition: str) -> str:
    return f"""
        SELECT record_no, text AS raw_text
        FROM wiki_records LEFT JOIN (SELECT * FROM ({values_sql}) WHERE {condition}) USING (record_no)"""


def _build_amounts_sql(key: str, cleaned_expr: str, output_col: str) -> str:
    group_names = "['scaled', 'unit', 'grouped']"
    return f"""
        SELECT record_no, raw_text, coalesce(
            try_cast(m.scaled AS DOUBLE) * if(lower(m.unit) = 'm', 1e6, 1e9),
            try_cast(replace(m.grouped, ',', '') AS DOUBLE)) AS {output_col}
        FROM (
            SELECT *, regexp_extract({_mark_scale_words(cleaned_expr)}, '(?i){_SCALED_AMOUNT_PATTERN}|{_GROUPED_AMOUNT_PATTERN}', {group_names}) AS m
            FROM ({_texts(_FIELD_VALUES, f"key = '{key}'")}))"""


BOX_OFFICE_AMOUNTS = _build_amounts_sql("Box office", _UPPER_BOUND, "box_office")

BUDGET_AMOUNTS = _build_amounts_sql("Budget", _UPPER_BOUND_WITHOUT_CITATIONS, "budget")

# The four supported release date formats.
_DATE_FORMATS_PATTERN = "|".join(
    [
        rf"({MONTH}{SPACE}[123]\d,{SPACE}\d{{4}})",
        r"(\d{4}.[01]\d.[123]\d)",
        rf"({MONTH}{SPACE}\d{{4}})",
        r"(\d{4})",
    ]
)
_DATE_IF_IN_RANGE = (
    "CASE WHEN day BETWEEN '1677-09-22' AND '2262-04-11' THEN day::DATE END"
)

RELEASE_DATES_PARSED = f"""
    SELECT record_no, raw_text, form, {_DATE_IF_IN_RANGE} AS release_date
    FROM (
        SELECT *, CASE WHEN m.a <> '' THEN 1 WHEN m.b <> '' THEN 2
                WHEN m.c <> '' THEN 3 WHEN m.d <> '' THEN 4 END AS form,
            coalesce(
                try_strptime(regexp_replace(m.a, '{SPACE}', ' ', 'g'), '%B %d, %Y'),
                try_strptime(m.b[1:4] || '-' || m.b[6:7] || '-' || m.b[9:10], '%Y-%m-%d'),
                try_strptime(regexp_replace(m.c, '{SPACE}', ' '), '%B %Y'),
                try_strptime(m.d, '%Y')) AS day
        FROM (
            SELECT *, regexp_extract(raw_text, '{_DATE_FORMATS_PATTERN}', ['a', 'b', 'c', 'd']) AS m
            FROM ({_texts(_PREFERRED_FIELD_VALUES, "field = 'Release date'")})))"""

_FULL_DATE_PATTERN = (
    rf"{MONTH}{SPACE}\d\d?,{SPACE}\d{{4}}|\b\d\d?{SPACE}{MONTH}{SPACE}\d{{4}}"
    r"|\d{4}[-/.]\d\d[-/.]\d\d"
)

MISREAD_RELEASE_DATES = f"""
    SELECT *, (stated_date - release_date)::INT AS days_off
    FROM (
        SELECT record_no, raw_text, release_date, {_DATE_IF_IN_RANGE} AS stated_date
        FROM (
            SELECT *, try_strptime(
                regexp_replace(regexp_extract(raw_text, '{_FULL_DATE_PATTERN}'), '\\W+', ' ', 'g'),
                ['%B %d %Y', '%d %B %Y', '%Y %m %d']) AS day
            FROM ({RELEASE_DATES_PARSED})))
    WHERE stated_date IS NOT NULL AND stated_date IS DISTINCT FROM release_date"""

# Running time formats.
_DURATION_PATTERN = rf"(\d+){SPACE}*ho?u?r?s?{SPACE}*(\d*)|(\d+){SPACE}*m"
_RUNNING_TIMES = _texts(_PREFERRED_FIELD_VALUES, "field = 'Running time'")
_IS_STRICT_MATCH = rf"regexp_full_match(raw_text, '(?i)\d*{SPACE}*minutes')"
_IS_LOOSE_MATCH = rf"regexp_matches(raw_text, '(?i)^\d*{SPACE}*m')"

RUNNING_TIMES_PARSED = f"""
    SELECT record_no, raw_text, CASE WHEN raw_text IS NOT NULL THEN coalesce(
        try_cast(m.minutes AS DOUBLE),
        try_cast(m.hours AS DOUBLE) * 60 + coalesce(try_cast(m.past AS DOUBLE), 0),
        0) END AS running_time
    FROM (
        SELECT *, regexp_extract(raw_text, '{_DURATION_PATTERN}', ['hours', 'past', 'minutes']) AS m
        FROM ({_RUNNING_TIMES}))"""

UNMATCHED_RUNNING_TIMES = f"""
    SELECT record_no, raw_text, {_IS_LOOSE_MATCH} AS loose_match
    FROM ({_RUNNING_TIMES}) WHERE NOT {_IS_STRICT_MATCH}"""

RUNNING_TIME_FORMAT_COVERAGE = f"""
    SELECT count(raw_text) AS text_count, count(*) FILTER ({_IS_STRICT_MATCH}) AS plain_count,
        count(*) FILTER ({_IS_LOOSE_MATCH}) AS loose_count, count(*) FILTER (readable) AS readable_count,
        count(*) FILTER (NOT {_IS_LOOSE_MATCH} AND NOT readable) AS unmatched_count
    FROM (SELECT *, regexp_matches(raw_text, '{_DURATION_PATTERN}') AS readable FROM ({_RUNNING_TIMES}))"""

_MONEY_FORMAT_MATCHES = f"""
    SELECT *, regexp_matches({_mark_scale_words(_UPPER_BOUND)}, '(?i){_SCALED_AMOUNT_PATTERN}') AS scaled,
        regexp_matches({_mark_scale_words(_UPPER_BOUND)}, '(?i){_GROUPED_AMOUNT_PATTERN}') AS grouped
    FROM (SELECT record_no, key AS field, text AS raw_text FROM ({_FIELD_VALUES}))
    WHERE field IN ('Box office', 'Budget')"""

MONEY_FORMAT_COVERAGE = f"""
    SELECT field, count(raw_text) AS text_count, count(*) FILTER (scaled) AS scaled_count,
        count(*) FILTER (grouped) AS grouped_count,
        count(*) FILTER (NOT scaled AND NOT grouped) AS unmatched_count
    FROM (VALUES ('Box office'), ('Budget')) AS money(field)
    LEFT JOIN ({_MONEY_FORMAT_MATCHES}) USING (field) GROUP BY field"""

UNMATCHED_MONEY_TEXT = f"""
    SELECT record_no, field, raw_text FROM ({_MONEY_FORMAT_MATCHES}) WHERE NOT scaled AND NOT grouped"""

WIKI_NON_STRING_MONEY = f"""
    SELECT record_no, key AS field,
        CASE kind WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object'
            WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS value_kind,
        text AS flat_text
    FROM ({_FIELD_VALUES}) WHERE key IN ('Box office', 'Budget') AND kind NOT IN ('NULL', 'VARCHAR')"""

# One row per record, with its keys and scalar string fields.
PAGES = rf"""
    SELECT *, nullif(regexp_extract(imdb_link, 'tt\d{{7}}'), '') AS imdb_id
    FROM (
        SELECT record_no, coalesce(list(key) FILTER (key IS NOT NULL), []) AS keys,
            max(string) FILTER (key = 'url') AS url, max(string) FILTER (key = 'title') AS title,
            max(string) FILTER (key = 'imdb_link') AS imdb_link
        FROM wiki_records LEFT JOIN ({_FIELD_VALUES}) USING (record_no) GROUP BY record_no)"""

WIKI_FILM_SELECTION = f"""
    SELECT record_no, imdb_id, coalesce(rejection, if(
        record_no = min(record_no) OVER (PARTITION BY imdb_id, rejection), 'kept', 'duplicate'
    )) AS verdict
    FROM (
        SELECT *, CASE WHEN NOT list_has_any(keys, ['Director', 'Directed by']) THEN 'no_director'
            WHEN NOT list_contains(keys, 'imdb_link') THEN 'no_link'
            WHEN list_contains(keys, 'No. of episodes') THEN 'series' END AS rejection
        FROM ({PAGES}))"""

WIKI_SELECTION_COUNTS = f"""
    SELECT verdict, count(*) AS record_count, count(imdb_id) AS with_film_id
    FROM ({WIKI_FILM_SELECTION}) GROUP BY verdict"""

WIKI_FIELDS_MERGED = f"""
    SELECT record_no, field, key AS source_key, strings AS field_value FROM ({_PREFERRED_FIELD_VALUES})"""

WIKI_ALTERNATE_TITLES = f"""
    SELECT record_no,
        list({{'label': key, 'titles': strings}} ORDER BY place) FILTER (place > 0) AS alt_titles,
        (count(key) - count(*) FILTER (place > 0))::INT AS other_key_count
    FROM wiki_records
    LEFT JOIN (SELECT *, list_position({_ALTERNATE_KEYS}, key) AS place FROM ({_FIELD_VALUES}))
        USING (record_no)
    GROUP BY record_no"""

ALTERNATE_TITLE_PAGES = f"""
    SELECT record_no, key AS label, text AS title, url
    FROM ({_FIELD_VALUES}) JOIN (SELECT record_no, url FROM ({PAGES})) USING (record_no)
    WHERE list_contains({_ALTERNATE_KEYS}, key) AND kind <> 'NULL'"""

WIKI_SPARSE_FIELDS = f"""
    WITH films AS (SELECT * FROM ({WIKI_FILM_SELECTION}) WHERE verdict = 'kept'),
    fields AS (
        SELECT record_no, if(list_contains({_ALTERNATE_KEYS}, key), 'alt_titles', key) AS field,
            kind <> 'NULL' OR list_contains({_ALTERNATE_KEYS}, key) AS filled
        FROM ({_FIELD_VALUES}) ANTI JOIN ({_ALIASES}) USING (key) WHERE key <> 'imdb_id'
        UNION SELECT record_no, field, kind <> 'NULL' FROM ({_PREFERRED_FIELD_VALUES})
        UNION SELECT record_no, 'imdb_id', imdb_id IS NOT NULL FROM films)
    SELECT field, row_count - filled AS null_count, row_count,
        10 * (row_count - filled) < 9 * row_count AS kept
    FROM (
        SELECT field, count(*) FILTER (filled) AS filled, (SELECT count(*) FROM films) AS row_count
        FROM fields SEMI JOIN films USING (record_no) GROUP BY field)"""

WIKI_FILMS_CLEAN = f"""
    SELECT record_no, imdb_id, url, title, imdb_link, box_office, budget, release_date,
        running_time, lists.* EXCLUDE (record_no)
    FROM ({PAGES})
    SEMI JOIN (SELECT record_no FROM ({WIKI_FILM_SELECTION}) WHERE verdict = 'kept')
        USING (record_no)
    JOIN ({BOX_OFFICE_AMOUNTS}) USING (record_no)
    JOIN ({BUDGET_AMOUNTS}) USING (record_no)
    JOIN ({RELEASE_DATES_PARSED}) USING (record_no)
    JOIN ({RUNNING_TIMES_PARSED}) USING (record_no)
    JOIN (
        SELECT record_no,
            max(value) FILTER (field = 'Country') AS country,
            max(value) FILTER (field = 'Distributor') AS distributor,
            max(value) FILTER (field = 'Producer(s)') AS producers,
            max(value) FILTER (field = 'Director') AS director,
            max(value) FILTER (field = 'Editor(s)') AS editors,
            max(value) FILTER (field = 'Writer(s)') AS writers,
            max(value) FILTER (field = 'Composer(s)') AS composers,
            max(value) FILTER (field = 'Production company(s)') AS production_companies,
            max(value) FILTER (field = 'Language') AS language,
            max(value) FILTER (field = 'Starring') AS starring,
            max(value) FILTER (field = 'Cinematography') AS cinematography,
            max(value) FILTER (field = 'Based on') AS based_on
        FROM (
            SELECT record_no, field, strings AS value FROM ({_PREFERRED_FIELD_VALUES})
            UNION ALL
            SELECT record_no, key, strings FROM ({_FIELD_VALUES}) ANTI JOIN ({_ALIASES}) USING (key))
        GROUP BY record_no
    ) AS lists USING (record_no)"""

WIKI_WIDE_TABLE = f"""
    SELECT record_no, key AS field, text AS cell_text FROM ({_FIELD_VALUES}) WHERE text IS NOT NULL"""

WIKI_KEY_CENSUS = f"""
    SELECT key AS field, (SELECT count(*) FROM wiki_records) - count(*) AS absent_count,
        count(*) FILTER (kind = 'NULL') AS null_count,
        count(*) FILTER (kind = 'VARCHAR') AS string_count,
        count(*) FILTER (kind = 'ARRAY') AS list_count,
        count(*) FILTER (kind NOT IN ('NULL', 'VARCHAR', 'ARRAY')) AS other_count
    FROM ({_FIELD_VALUES}) GROUP BY key"""

WIKI_LANGUAGE_COUNTS = f"""
    SELECT CASE WHEN strings IS NULL THEN 'missing' WHEN kind = 'ARRAY' THEN 'list'
            ELSE 'string' END AS value_kind,
        coalesce(strings, []) AS languages, count(*) AS record_count
    FROM wiki_records LEFT JOIN (SELECT * FROM ({_FIELD_VALUES}) WHERE key = 'Language') USING (record_no)
    GROUP BY ALL"""

WIKI_RECORDS_PREVIEW = head_and_tail_sql("wiki_records", "record_no")

WIKI_RECORDS_MIDDLE = """
    SELECT row_number() OVER (ORDER BY record_no) - 1 AS pos, * FROM wiki_records
    QUALIFY pos - greatest(count(*) OVER () - 5, 0) // 2 BETWEEN 0 AND 4"""

# JSON objects from the delivered files, numbered in arrival order.
DELIVERED_RECORDS = f"""
    SELECT row_number() OVER (ORDER BY file_id, e.key::INT) AS record_no,
        e.value::VARCHAR AS record_json
    FROM wiki_files, json_each(if(try(json_type({content()})) = 'ARRAY', {content()}, '[]')) AS e
    WHERE e.type = 'OBJECT'"""

WIKI_KEY_DRIFT = f"""
    SELECT key AS field, count(*) FILTER (is_stored) AS stored_count,
        count(*) FILTER (NOT is_stored) AS delivered_count,
        CASE WHEN NOT bool_or(is_stored) THEN 'new' WHEN bool_and(is_stored) THEN 'gone'
            ELSE 'both' END AS status
    FROM (
        SELECT key, true AS is_stored FROM ({_FIELD_VALUES})
        UNION ALL
        SELECT key, false FROM (WITH wiki_records AS ({DELIVERED_RECORDS}) {_FIELD_VALUES}))
    GROUP BY key"""
