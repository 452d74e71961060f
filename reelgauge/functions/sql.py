"""DuckDB equivalents of the value parsers, used in the reference SQL for testing the jobs."""

# Patterns for Unicode whitespace and English month names.
SPACES = r"\t-\r\x{85}\p{Z}"
SPACE = f"[{SPACES}]"
MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"


def whole(text: str) -> str:
    """Build SQL to parse text as a BIGINT, or null if invalid."""
    return f"try_cast(regexp_extract({text}, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)"


def decimal(text: str) -> str:
    """Build SQL to parse text as a finite DOUBLE, or null if invalid."""
    pattern = "^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?) *$"
    return finite_or_null_sql(
        f"try_cast(regexp_extract({text}, '{pattern}', 1) AS DOUBLE)"
    )


def iso_date_sql(text: str) -> str:
    """Build SQL to parse a strict yyyy-MM-dd date, or null if invalid."""
    is_iso_format = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_iso_format} THEN try_cast({text} AS DATE) END"


def finite_or_null_sql(number: str) -> str:
    """Build SQL to replace NaN and infinite values with null."""
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def summary_stats_sql(column: str) -> str:
    """Build SQL aggregates for summary statistics over a column's finite values."""
    value = finite_or_null_sql(column)
    return f"""
        count({value}) AS value_count, avg({value}) AS mean, stddev_samp({value}) AS std,
        min({value}) AS minimum, quantile_cont({value}, 0.25) AS q25,
        quantile_cont({value}, 0.5) AS q50, quantile_cont({value}, 0.75) AS q75,
        max({value}) AS maximum"""


def bin_index_sql(value: str, num_bins: str, window_spec: str = "") -> str:
    """Build SQL for a value's index among equal-width bins spanning the window's min and max."""
    low = f"min({value}) OVER ({window_spec})"
    high = f"max({value}) OVER ({window_spec})"
    bin_index = f"least(floor({num_bins} * ({value} - {low}) / ({high} - {low})), {num_bins} - 1)"
    return f"(CASE WHEN {low} = {high} THEN {num_bins} // 2 ELSE {bin_index} END)::INT"


def histogram_sql(column: str, table: str, bin_counts: list[int]) -> str:
    """Build SQL for one histogram of a column per bin count, including empty bins."""
    return f"""
        WITH points AS (
            SELECT {column} AS v, unnest({bin_counts}) AS bins FROM {table} WHERE isfinite(v)),
        binned AS (SELECT bins, {bin_index_sql("v", "bins")} AS bin FROM points),
        spans AS (
            SELECT bins, min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
                max(v) + if(min(v) = max(v), 0.5, 0) AS hi
            FROM points GROUP BY bins)
        SELECT bins, bin::INT AS bin, lo + bin * (hi - lo) / bins AS lower_edge,
            lo + (bin + 1) * (hi - lo) / bins AS upper_edge, coalesce(n, 0) AS value_count
        FROM (SELECT *, unnest(range(bins)) AS bin FROM spans)
        LEFT JOIN (SELECT bins, bin, count(*) AS n FROM binned GROUP BY ALL) USING (bins, bin)"""


def head_and_tail_sql(table: str, order_by: str) -> str:
    """Build SQL to select the first five and last five rows of a table."""
    return f"""
        SELECT section, (row_number() OVER (PARTITION BY section ORDER BY {order_by}))::INT AS place,
            * EXCLUDE (section)
        FROM (
            (SELECT 'first' AS section, * FROM {table} ORDER BY {order_by} LIMIT 5)
            UNION ALL (SELECT 'last', * FROM {table} ORDER BY {order_by} DESC LIMIT 5))"""


def content(file_text: str = "file_text") -> str:
    """Build SQL to strip a leading byte-order mark (BOM) from a file's text."""
    return rf"regexp_replace({file_text}, '^\x{{FEFF}}', '')"
