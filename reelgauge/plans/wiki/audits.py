"""Data quality audits that find gaps in the cleaning rules for scraped records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnull,
    lit,
    map_filter,
    when,
)

from reelgauge.functions.dates import EXACT_DAY_PATTERNS, first_date
from reelgauge.functions.durations import HOURS_OR_MINUTES, LOOSE_MINUTES, PLAIN_MINUTES
from reelgauge.functions.money import MONEY_PATTERNS, collapse_ranges
from reelgauge.functions.records import (
    as_string,
    as_strings,
    as_text,
    is_missing,
    value_kind,
)
from reelgauge.operators.profile import matches_none, pattern_coverage
from reelgauge.operators.records import explode_fields
from reelgauge.operators.rows import with_columns_once
from reelgauge.plans.wiki.fields import (
    ALTERNATE_TITLE_KEYS,
    MONEY_FIELDS,
    get_field_text,
    field_value,
)


def extract_field_text(records: DataFrame, field: str) -> DataFrame:
    """Return ``record_no`` and the ``raw_text`` of the given field for every record."""
    return with_columns_once(records, raw_text=get_field_text(field)).select(
        "record_no", "raw_text"
    )


def detect_key_drift(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count existing and incoming records per key, and flag keys that were added or removed."""
    existing_keys, incoming_keys = (
        explode_fields(records).select("field", lit(is_stored).alias("is_stored"))
        for records, is_stored in ((existing, True), (incoming, False))
    )
    counts = (
        existing_keys.union(incoming_keys)
        .groupBy("field")
        .agg(
            count_if("is_stored").alias("stored_count"),
            count_if(~col("is_stored")).alias("delivered_count"),
        )
    )
    return counts.withColumn(
        "status",
        when(col("stored_count") == 0, "new")
        .when(col("delivered_count") == 0, "gone")
        .otherwise("both"),
    )


def find_non_string_money(records: DataFrame) -> DataFrame:
    """Return the type and flattened text of money values that are neither null nor a string."""
    value = col("value")
    return (
        _explode_money_fields(records)
        .withColumns({"value_kind": value_kind(value), "flat_text": as_text(value)})
        .filter("value_kind NOT IN ('null', 'string')")
        .drop("value")
    )


def compute_money_coverage(records: DataFrame) -> DataFrame:
    """Count, per money field, the values that match each known pattern and those matching none."""
    texts = records.select(
        *(collapse_ranges(get_field_text(f)).alias(f) for f in MONEY_FIELDS)
    )
    return pattern_coverage(texts, MONEY_PATTERNS).withColumnRenamed(
        "column_name", "field"
    )


def find_unmatched_money(records: DataFrame) -> DataFrame:
    """Return the raw text of money values that match no known pattern."""
    texts = with_columns_once(
        _explode_money_fields(records), raw_text=as_text(col("value"))
    )
    is_unmatched = matches_none(
        collapse_ranges(col("raw_text")), MONEY_PATTERNS.values()
    )
    return texts.filter(is_unmatched).drop("value")


def compute_running_time_coverage(records: DataFrame) -> DataFrame:
    """Count running times matching the plain minutes, loose minutes and any parseable format."""
    patterns = {
        "plain": PLAIN_MINUTES,
        "loose": LOOSE_MINUTES,
        "readable": HOURS_OR_MINUTES,
    }
    texts = extract_field_text(records, "Running time").select("raw_text")
    return pattern_coverage(texts, patterns).drop("column_name")


def find_unusual_running_times(records: DataFrame) -> DataFrame:
    """Return running times that are not plain minutes, flagging matches of the loose pattern."""
    text = col("raw_text")
    return (
        extract_field_text(records, "Running time")
        .filter(matches_none(text, [PLAIN_MINUTES]))
        .withColumn("loose_match", text.rlike(LOOSE_MINUTES))
    )


def misread_release_dates(records: DataFrame) -> DataFrame:
    """Return release dates with an exact day that the default patterns miss or parse differently."""
    text = col("raw_text")
    dates = with_columns_once(
        extract_field_text(records, "Release date"),
        release_date=first_date(text),
        stated_date=first_date(text, EXACT_DAY_PATTERNS),
    )
    return dates.filter(
        "stated_date IS NOT NULL AND NOT release_date <=> stated_date"
    ).withColumn("days_off", datediff("stated_date", "release_date"))


def count_languages(records: DataFrame) -> DataFrame:
    """Count records per language value, treating a list as a single value."""
    value = field_value("Language")
    kind = when(isnull("strings"), "missing").otherwise(value_kind(value))
    return (
        records.withColumn("strings", as_strings(value))
        .groupBy(
            kind.alias("value_kind"), coalesce("strings", array()).alias("languages")
        )
        .agg(count("*").alias("record_count"))
    )


def explode_alternate_titles(records: DataFrame) -> DataFrame:
    """Return one row per page and alternate title, with the page URL."""
    titles = map_filter(
        "record",
        lambda key, value: key.isin(*ALTERNATE_TITLE_KEYS) & ~is_missing(value),
    )
    pages = records.select(
        "record_no", as_string(field_value("url")).alias("url"), titles.alias("record")
    )
    return explode_fields(pages, ["record_no", "url"]).select(
        "record_no",
        col("field").alias("label"),
        as_text(col("value")).alias("title"),
        "url",
    )


def _explode_money_fields(records: DataFrame) -> DataFrame:
    money_fields = map_filter("record", lambda key, _: key.isin(*MONEY_FIELDS))
    return records.select("record_no", explode(money_fields).alias("field", "value"))
