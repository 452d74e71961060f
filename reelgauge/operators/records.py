"""Operators for semi-structured records in a ``record`` column of type ``map<string, variant>``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    map_contains_key,
    map_entries,
    map_filter,
    transform_values,
)

from reelgauge.functions.records import as_text, has_any_key, is_missing, value_kind
from reelgauge.operators.joins import with_totals
from reelgauge.operators.profile import SPARSE_PERCENT, is_dense
from reelgauge.operators.rows import with_columns_once
from reelgauge.scratch import materialize


def filter_by_keys(
    records_df: DataFrame,
    *,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Filter records by which keys they contain, regardless of the values."""
    record = col("record")
    if any_of:
        records_df = records_df.filter(has_any_key(record, any_of))
    for key in all_of:
        records_df = records_df.filter(map_contains_key(record, key))
    if none_of:
        records_df = records_df.filter(~has_any_key(record, none_of))
    return records_df


def explode_fields(records_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode records into one row per key, with the ``keep`` columns, ``field`` and ``value``."""
    return records_df.select(*keep, explode("record").alias("field", "value"))


def profile_keys(records_df: DataFrame) -> DataFrame:
    """Count the records in which each key is absent, null, a string, a list or another type."""
    kind = col("kind")
    counts_df = (
        _explode_with_record_markers(records_df)
        .withColumn("kind", value_kind(col("value")))
        .groupBy("field")
        .agg(
            count("*").alias("present_count"),
            count_if(kind == "null").alias("null_count"),
            count_if(kind == "string").alias("string_count"),
            count_if(kind == "list").alias("list_count"),
            count_if(~kind.isin("null", "string", "list")).alias("other_count"),
        )
    )
    return _with_row_count(counts_df).selectExpr(
        "field",
        "row_count - present_count AS absent_count",
        "null_count",
        "string_count",
        "list_count",
        "other_count",
    )


def field_sparsity(
    records_df: DataFrame, sparse_percent: int = SPARSE_PERCENT
) -> DataFrame:
    """Return ``null_count`` (absent or null), ``row_count`` and a ``kept`` flag for each key."""
    counts_df = (
        _explode_with_record_markers(records_df)
        .groupBy("field")
        .agg(
            count("*").alias("present_count"),
            count_if(~is_missing(col("value"))).alias("value_count"),
        )
    )
    return (
        _with_row_count(counts_df)
        .selectExpr("field", "row_count - value_count AS null_count", "row_count")
        .withColumn(
            "kept", is_dense(col("null_count"), col("row_count"), sparse_percent)
        )
    )


def drop_sparse_fields(
    records_df: DataFrame, sparsity_df: DataFrame, protected: Sequence[str] = ()
) -> DataFrame:
    """Drop the fields that :func:`field_sparsity` did not flag as kept, unless ``protected``."""
    # Each kept field appears in a minimum fraction of the records, so the collected list is
    # bounded by the average record size rather than by the table size.
    kept_fields_df = sparsity_df.filter(col("kept") | col("field").isin(*protected))
    return (
        with_totals(
            records_df, kept_fields_df.agg(collect_list("field").alias("_kept"))
        )
        .withColumn(
            "record", map_filter("record", lambda key, _: array_contains("_kept", key))
        )
        .drop("_kept")
    )


def records_to_table(
    records_df: DataFrame, column_to_key: dict[str, str], keep: Sequence[str]
) -> DataFrame:
    """Flatten records into a wide table with the ``keep`` columns and a string column per key.

    ``column_to_key`` maps each output column name to its record key. Strings are kept as they are,
    lists of strings are joined with spaces, and any other value becomes null.
    """
    stringified_df = with_columns_once(
        records_df, _texts=transform_values("record", lambda _, v: as_text(v))
    )
    text_by_key = col("_texts")
    return stringified_df.select(
        *keep, *(text_by_key[key].alias(name) for name, key in column_to_key.items())
    )


def _explode_with_record_markers(records_df: DataFrame) -> DataFrame:
    """Explode fields and add a null-``field`` marker row per record, to count both in one pass."""
    return records_df.select(inline(array_append(map_entries("record"), None))).toDF(
        "field", "value"
    )


def _with_row_count(counts_df: DataFrame) -> DataFrame:
    counts_df = materialize(counts_df)
    row_count_df = counts_df.filter("field IS NULL").selectExpr(
        "sum(present_count) AS row_count"
    )
    return with_totals(counts_df.filter("field IS NOT NULL"), row_count_df)
