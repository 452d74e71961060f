"""Filter scraped records to films and parse their fields into typed columns.

The functions take parsed records: a ``record`` column, plus the ``order_by`` columns that determine
which duplicate comes first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    getbit,
    lit,
    map_from_arrays,
    map_keys,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from reelgauge.functions.dates import first_date
from reelgauge.functions.durations import minutes
from reelgauge.functions.money import dollars
from reelgauge.functions.records import (
    as_string,
    as_strings,
    as_text,
    first_present_key,
    nest_keys,
    has_any_key,
    merge_aliases,
    with_field,
    drop_keys,
)
from reelgauge.operators.joins import size_aware_lookup_join
from reelgauge.operators.records import (
    drop_sparse_fields,
    field_sparsity,
    filter_by_keys,
)
from reelgauge.operators.rows import (
    keep_first,
    with_columns_in_steps,
    with_columns_once,
)
from reelgauge.plans.wiki.fields import (
    ALTERNATE_TITLE_KEYS,
    DIRECTOR_KEYS,
    FIELD_KEYS,
    LINK_KEY,
    SERIES_KEY,
    field_value,
    extract_imdb_id,
)
from reelgauge.scratch import materialize
from reelgauge.sources.tables import DATE, DOUBLE, TEXT, TEXT_ARRAY, build_schema

FILE_ORDER = ("record_no",)

# Mappings from typed output column to source field.
_STRING_FIELDS = {"url": "url", "title": "title", "imdb_link": LINK_KEY}
_FREE_TEXT_FIELDS = {
    "box_office": "Box office",
    "budget": "Budget",
    "release_date": "Release date",
    "running_time": "Running time",
}
_LIST_FIELDS = {
    "country": "Country",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "production_companies": "Production company(s)",
    "language": "Language",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "based_on": "Based on",
}
_COLUMN_FIELDS = _STRING_FIELDS | _FREE_TEXT_FIELDS | _LIST_FIELDS

TYPED_FILMS_SCHEMA = build_schema(
    imdb_id=TEXT,
    **dict.fromkeys(_STRING_FIELDS, TEXT),
    box_office=DOUBLE,
    budget=DOUBLE,
    release_date=DATE,
    running_time=DOUBLE,
    **dict.fromkeys(_LIST_FIELDS, TEXT_ARRAY),
)


def film_records(records: DataFrame) -> DataFrame:
    """Filter to non-series records with a director and an IMDb link, and add ``imdb_id``."""
    films = filter_by_keys(
        records, any_of=DIRECTOR_KEYS, all_of=[LINK_KEY], none_of=[SERIES_KEY]
    )
    return with_columns_once(films, imdb_id=extract_imdb_id())


def classify_film_records(records: DataFrame, *extra_cols: Column) -> DataFrame:
    """Label each record with a ``verdict``: its rejection reason, or 'kept'.

    The result also includes ``record_no``, ``extra_cols`` and ``imdb_id``.
    """
    record = col("record")
    rejection_reason = (
        when(~has_any_key(record, DIRECTOR_KEYS), "no_director")
        .when(~has_any_key(record, [LINK_KEY]), "no_link")
        .when(has_any_key(record, [SERIES_KEY]), "series")
    )
    flagged = materialize(
        records.select(
            "record_no",
            *extra_cols,
            extract_imdb_id().alias("imdb_id"),
            rejection_reason.alias("rejection"),
        )
    )
    # Match each film's first record on record_no, which is unique even for duplicated pages.
    # As a bitmap, millions of record numbers can be broadcast, so the record text is not shuffled.
    word_index = shiftright("record_no", 6)
    bit_index = expr("int(record_no & 63)")
    first_record_bitmap = materialize(
        flagged.filter("rejection IS NULL")
        .groupBy("imdb_id")
        .agg(F.min("record_no").alias("record_no"))
        .groupBy(word_index.alias("_word"))
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index)).alias(
                "_firsts"
            )
        )
    )
    kept_verdict = when(getbit("_firsts", bit_index) == 1, "kept")
    return (
        size_aware_lookup_join(
            flagged.withColumn("_word", word_index),
            first_record_bitmap,
            ["_word"],
            "left",
        )
        .withColumn("verdict", coalesce("rejection", kept_verdict, lit("duplicate")))
        .drop("rejection", "_word", "_firsts")
    )


def build_typed_films(
    records: DataFrame, order_by: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Return each film's first record as the ``order_by`` columns, ``imdb_id`` and typed fields.

    Fields are extracted before the shuffle so that unused columns can be pruned, and parsed after
    it so that no work is spent parsing duplicates.
    """
    raw_values = _extract_field_values(film_records(records), *order_by, "imdb_id")
    return _parse_field_types(keep_first(raw_values, ["imdb_id"], order_by))


def standardize_film_records(
    records: DataFrame, order_by: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Return each film's first record with the keys of its ``record`` column standardized.

    Alternate titles are nested under ``alt_titles``, aliases are merged into their canonical
    field, and an ``imdb_id`` field is added.
    """
    record = col("record")
    return (
        keep_first(film_records(records), ["imdb_id"], order_by)
        .withColumn("record", nest_keys(record, ALTERNATE_TITLE_KEYS, "alt_titles"))
        .withColumn("record", merge_aliases(record, FIELD_KEYS))
        .withColumn(
            "record", with_field(record, "imdb_id", col("imdb_id").cast("variant"))
        )
    )


def clean_films(records: DataFrame, order_by: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Return the columns of :func:`build_typed_films`, plus ``other_fields``.

    ``other_fields`` holds the remaining non-sparse fields. Fields with a dedicated column are kept
    regardless of sparsity.
    """
    films = materialize(standardize_film_records(records, order_by))
    mapped_fields = ["imdb_id", *_COLUMN_FIELDS.values()]
    pruned_films = drop_sparse_fields(
        films, field_sparsity(films), protected=mapped_fields
    )
    other_fields = drop_keys(col("record"), mapped_fields).alias("other_fields")
    return _parse_field_types(
        _extract_field_values(pruned_films, *order_by, "imdb_id", other_fields)
    )


def merge_field_aliases(records: DataFrame) -> DataFrame:
    """Return the highest-priority ``source_key`` and value for each canonical field in a record."""
    record = col("record")
    source_key_by_field = map_from_arrays(
        lit(list(FIELD_KEYS)),
        array(*(first_present_key(record, keys) for keys in FIELD_KEYS.values())),
    )
    return (
        records.select(
            "record_no",
            "record",
            explode(source_key_by_field).alias("field", "source_key"),
        )
        .filter("source_key IS NOT NULL")
        .withColumn("field_value", as_strings(record[col("source_key")]))
        .drop("record")
    )


def extract_alternate_titles(records: DataFrame) -> DataFrame:
    """Return each record's ``alt_titles`` as (label, titles) structs, plus ``other_key_count``."""
    record = col("record")
    labels = array_intersect(lit(list(ALTERNATE_TITLE_KEYS)), map_keys(record))
    entries = transform(
        "labels",
        lambda label: struct(
            label.alias("label"), as_strings(record[label]).alias("titles")
        ),
    )
    return records.withColumn("labels", labels).select(
        "record_no",
        when(size("labels") > 0, entries).alias("alt_titles"),
        (size(record) - size("labels")).alias("other_key_count"),
    )


def _extract_field_values(films: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``extra_cols`` and the unparsed value of each field in ``_COLUMN_FIELDS``."""
    return films.select(
        *extra_cols, *(field_value(f).alias(name) for name, f in _COLUMN_FIELDS.items())
    )


def _parse_field_types(raw_values: DataFrame) -> DataFrame:
    list_cols = {name: as_strings(col(name)) for name in _LIST_FIELDS}
    string_cols = {name: as_string(col(name)) for name in _STRING_FIELDS}
    text_cols = {name: as_text(col(name)) for name in _FREE_TEXT_FIELDS}
    parsed_cols = {
        "box_office": dollars(col("box_office")),
        "budget": dollars(col("budget"), skip_citations=True),
        "release_date": first_date(col("release_date")),
        "running_time": minutes(col("running_time")),
    }
    return with_columns_in_steps(
        raw_values, list_cols, string_cols | text_cols, parsed_cols
    )
