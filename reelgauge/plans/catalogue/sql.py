"""DuckDB reference SQL that computes the expected catalogue query results from the input tables."""

from reelgauge.functions.sql import (
    head_and_tail_sql,
    content,
    decimal,
    iso_date_sql,
    whole,
)
from reelgauge.sources.tables import CATALOGUE_COLUMNS

_CELLS = """
    SELECT * FROM (SELECT *, adult AS flag FROM catalogue)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, flag))))"""

CATALOGUE_CLEAN = f"""
    SELECT * EXCLUDE (adult) REPLACE (
        {whole("budget")} AS budget, {whole("id")} AS id, {decimal("popularity")} AS popularity,
        {iso_date_sql("trim(release_date, ' ')")} AS release_date, {decimal("revenue")} AS revenue,
        {decimal("runtime")} AS runtime, coalesce(video = 'True', false) AS video,
        {decimal("vote_average")} AS vote_average, {whole("vote_count")} AS vote_count)
    FROM catalogue WHERE adult = 'False'"""

CATALOGUE_CORRUPT_ROWS = """
    SELECT * FROM catalogue WHERE adult IS NULL OR adult NOT IN ('True', 'False')"""

CATALOGUE_TYPE_FAILURES = f"""
    SELECT row_no, column_name, cell AS raw_text, coalesce(flag = 'False', false)
        AND column_name IN ('id', 'budget', 'popularity', 'release_date') AS stops_load
    FROM ({_CELLS})
    WHERE trim(cell, ' ') <> '' AND CASE
        WHEN column_name IN ('id', 'budget', 'vote_count') THEN {whole("cell")} IS NULL
        WHEN column_name IN ('popularity', 'runtime', 'revenue', 'vote_average')
            THEN {decimal("cell")} IS NULL
        WHEN column_name = 'release_date' THEN {iso_date_sql("trim(cell, ' ')")} IS NULL END"""

CATALOGUE_COLUMN_PROFILE = f"""
    SELECT *, CASE non_null_count WHEN 0 THEN 'empty' WHEN whole_count THEN 'whole'
        WHEN number_count THEN 'decimal' ELSE 'text' END AS inferred_type
    FROM (
        SELECT column_name, count(row_no) - count(cell) AS null_count,
            count(cell) AS non_null_count, count({whole("cell")}) AS whole_count,
            count({decimal("cell")}) AS number_count
        FROM (SELECT unnest({list(CATALOGUE_COLUMNS)}) AS column_name)
        LEFT JOIN ({_CELLS}) USING (column_name) GROUP BY column_name)"""

CATALOGUE_VALUE_COUNTS = f"""
    SELECT column_name, cell AS cell_value, count(*) AS row_count,
        row_number() OVER (
            PARTITION BY column_name ORDER BY count(*) DESC, cell NULLS LAST) AS place
    FROM ({_CELLS}) WHERE column_name IN ('adult', 'video', 'original_language')
    GROUP BY column_name, cell"""

CATALOGUE_PREVIEW = head_and_tail_sql("catalogue", "row_no")

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^,\n]*?)'
_HEADER_MAPPED_COLUMNS = ", ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in CATALOGUE_COLUMNS
)

CATALOGUE_FILES_READ = rf"""
    WITH records AS (
        SELECT file_id, unnest(found) AS record, generate_subscripts(found, 1) AS n
        FROM (
            SELECT file_id, regexp_extract_all(
                {content()} || chr(10), '({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*)\r?\n', 1) AS found
            FROM catalogue_files)),
    split AS (
        SELECT file_id, n, list_transform(
            regexp_extract_all(record || ',', '({_CSV_FIELD_PATTERN}),', 1),
            lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
        FROM records WHERE record <> '')
    SELECT file_id, {_HEADER_MAPPED_COLUMNS}
    FROM (
        SELECT *, first(fields) OVER file AS header FROM split
        WINDOW file AS (PARTITION BY file_id ORDER BY n) QUALIFY row_number() OVER file > 1)"""

CATALOGUE_UPSERT = f"""
    WITH winners AS (
        SELECT delivered.* EXCLUDE (file_id), file_id
        FROM ({CATALOGUE_FILES_READ}) AS delivered JOIN catalogue_files USING (file_id)
        WHERE id IS NOT NULL AND adult IN ('True', 'False')
        QUALIFY rank() OVER (PARTITION BY id ORDER BY exported_at DESC, file_id DESC) = 1)
    SELECT * EXCLUDE (row_no), NULL::BIGINT AS file_id FROM catalogue ANTI JOIN winners USING (id)
    UNION ALL BY NAME SELECT * FROM winners"""
