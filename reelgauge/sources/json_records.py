"""Read semi-structured JSON objects into a ``record`` column of type ``map<string, variant>``.

If an object has duplicate keys, the last value is used. Spark's JSON parser only does this with
the session setting ``spark.sql.variant.allowDuplicateKeys``, which these readers enable.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    every,
    expr,
    from_json,
    get,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    try_parse_json,
    when,
)

from reelgauge.functions.expressions import quoted
from reelgauge.functions.json_text import (
    JSON_STRING,
    STRICT_JSON_OPTIONS,
    parse_object_sql,
    split_top_level_items_sql,
    parse_variant_sql,
)
from reelgauge.functions.records import RECORD_TYPE, drop_keys
from reelgauge.operators.joins import size_aware_lookup_join
from reelgauge.operators.rows import with_columns_once
from reelgauge.scratch import materialize
from reelgauge.sources.deliveries import (
    explode_chunks,
    get_file_content,
    is_parquet_table,
    assign_file_ids,
    read_deliveries,
)
from reelgauge.sources.incremental import IncrementalTables
from reelgauge.sources.splits import (
    assign_global_positions,
    split_json_arrays,
    split_lines_in_order,
)

SPLITTERS_BY_FORMAT = {"array": split_json_arrays, "lines": split_lines_in_order}

# Randomly generated so that it cannot collide with input data.
_SENTINEL = uuid.uuid4().hex
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"


def read_records(
    spark: SparkSession, location: str, *, json_lines: bool = False
) -> DataFrame:
    """Read the objects in JSON array or JSON Lines files, with their ``file_id`` and ``pos``.

    Raw files may be of any size. Malformed array files and non-object lines are skipped.
    """
    if not json_lines:
        return get_readable_records(read_array_files(spark, location))
    lines = _with_record(split_lines_in_order(spark, location), "text")
    files = assign_file_ids(spark, location, None)
    return get_readable_records(size_aware_lookup_join(lines, files, ["file_path"]))


def read_array_files(
    spark: SparkSession, location: str, ledger: IncrementalTables | None = None
) -> DataFrame:
    """Read the deliveries at ``location`` into the output format of :func:`parse_array_files`."""
    if is_parquet_table(location):
        return parse_array_files(read_deliveries(spark, location))
    elements = _validate_json(split_json_arrays(spark, location), "record")
    file_validity = elements.groupBy("file_path").agg(
        every("is_json").alias("is_readable")
    )
    files = materialize(
        assign_file_ids(spark, location, ledger).join(file_validity, "file_path")
    )
    records = size_aware_lookup_join(
        elements.filter("record IS NOT NULL"), files, ["file_path"]
    )
    unreadable_files = files.filter("NOT is_readable").select("file_id", "file_name")
    return (
        records.filter("is_readable")
        .select("file_id", "file_name", "pos", "record")
        .unionByName(unreadable_files, allowMissingColumns=True)
    )


def read_numbered_records(spark: SparkSession, location: str, layout: str) -> DataFrame:
    """Read the objects in 'array' or 'lines' files as ``pos``, ``record`` and ``record_json``.

    ``pos`` is a zero-based index over all values and continues across files in path order.
    Non-object values are skipped, and invalid JSON raises an error.
    """
    if layout not in SPLITTERS_BY_FORMAT:
        raise ValueError(
            f"the layout must be one of {', '.join(SPLITTERS_BY_FORMAT)}, not {layout!r}"
        )
    record_json = btrim("text", lit(" \t\r\n")).alias("record_json")
    values_df = _validate_json(
        SPLITTERS_BY_FORMAT[layout](spark, location), "record", record_json
    )
    if (
        invalid_row := values_df.filter("NOT is_json")
        .select("file_path", "pos")
        .first()
    ):
        raise ValueError(
            f"{invalid_row.file_path} is not valid JSON, at or after value {invalid_row.pos}"
        )
    return assign_global_positions(
        values_df.filter("record IS NOT NULL").drop("is_json"), values_df
    )


def read_ordered_lines(spark: SparkSession, location: str, order_key: str) -> DataFrame:
    """Read the objects in JSON Lines files, moving ``order_key`` into the ``record_no`` column.

    Non-object lines are skipped. An object without a numeric ``order_key`` fails the Spark action.
    """
    records = parse_records(spark.read.text(location), "value").filter(
        "size(record) > 0"
    )
    record_no = col("record")[order_key].try_cast("bigint")
    missing_key_error = raise_error(
        lit(f"a record has no number under the key {order_key!r}")
    )
    return records.select(
        coalesce(record_no, missing_key_error).alias("record_no"),
        drop_keys(col("record"), [order_key]).alias("record"),
    )


def parse_records(df: DataFrame, column: str = "record_json") -> DataFrame:
    """Replace a JSON string column with ``record``, which is empty if the text is not an object.

    Keys are never dropped because of nesting depth or the length of a key, string or number. The
    Spark action fails only if a single value exceeds the variant size limit (128 MiB).
    """
    return _with_record(df, column, f"CAST(map() AS {RECORD_TYPE})").drop(column)


def parse_array_files(deliveries: DataFrame) -> DataFrame:
    """Explode JSON array files into rows of ``file_id``, ``file_name``, ``pos`` and ``record``.

    Each object element yields one row, where ``pos`` is its index among all elements.
    A file that is not exactly one valid JSON array yields a single row with a null ``record``.
    """
    _allow_duplicate_keys(deliveries)
    # Each element is a separate variant, so the variant size limit does not cap the file size.
    arrays = from_json(
        _append_sentinel(col("_text")), "array<array<variant>>", STRICT_JSON_OPTIONS
    )
    is_fully_parsed = get(get("_arrays", 1), 0).try_cast("string") == _SENTINEL
    element_sql = f"coalesce({parse_variant_sql('element')}, to_variant_object({parse_object_sql('element')}))"
    fallback_elements = expr(
        f"transform({split_top_level_items_sql('_text', '[')}, element -> {element_sql})"
    )
    files = with_columns_once(
        deliveries.withColumn("_text", get_file_content()).withColumn(
            "_arrays", arrays
        ),
        _elements=when(is_fully_parsed, get("_arrays", 0)).otherwise(fallback_elements),
    ).withColumn("_unreadable", isnull("_elements"))
    chunks = coalesce("_elements", array(lit(None).cast("variant")))
    elements = explode_chunks(files, chunks, "file_name", "_unreadable")
    return (
        with_columns_once(elements, record=col("piece").try_cast(RECORD_TYPE))
        .filter("record IS NOT NULL OR _unreadable")
        .select("file_id", "file_name", "pos", "record")
    )


def wrap_numbers(json_text: Column) -> Column:
    """Wrap each number as a string in a sentinel-tagged array, so parsing cannot lose precision.

    Valid JSON stays valid and invalid JSON stays invalid. :func:`unwrap_numbers` reverses this.
    """
    next_number_pattern = rf'\G((?:{JSON_STRING}|[^"0-9-]++)*+)({_JSON_NUMBER_PATTERN})'
    return regexp_replace(json_text, next_number_pattern, f'$1["{_SENTINEL}","$2"]')


def unwrap_numbers(json_text: Column) -> Column:
    """Restore the original number literals wrapped by :func:`wrap_numbers` in compact JSON text."""
    return regexp_replace(json_text, rf'\["{_SENTINEL}","([^"]++)"\]', "$1")


def get_readable_records(parsed_files: DataFrame) -> DataFrame:
    """Return the successfully parsed records from the output of :func:`parse_array_files`."""
    return parsed_files.filter("record IS NOT NULL").select("file_id", "pos", "record")


def get_unreadable_files(parsed_files: DataFrame) -> DataFrame:
    """Return the files in the output of :func:`parse_array_files` that are not valid JSON arrays."""
    return parsed_files.filter("record IS NULL").select("file_id", "file_name")


def _with_record(df: DataFrame, column: str, default_sql: str = "NULL") -> DataFrame:
    """Add ``record`` by parsing ``column`` as a JSON object, falling back to ``default_sql``."""
    _allow_duplicate_keys(df)
    record_sql = f"""coalesce(CASE
        WHEN _json IS NULL THEN {parse_object_sql(quoted(column))}
        WHEN try_variant_get(_json, '$[1][0]', 'string') = '{_SENTINEL}'
            THEN try_variant_get(_json, '$[0]', '{RECORD_TYPE}') END, {default_sql})"""
    parsed_df = df.withColumn(
        "_json", try_parse_json(_append_sentinel(col(quoted(column))))
    )
    return with_columns_once(parsed_df, record=expr(record_sql)).drop("_json")


def _validate_json(text_df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Parse ``text`` once and materialize the result, flagging any valid JSON value in ``is_json``."""
    items_sql = split_top_level_items_sql("concat('[', text, ']')", "[")
    is_json = expr(f"record IS NOT NULL OR array_size({items_sql}) <=> 1").alias(
        "is_json"
    )
    return materialize(
        _with_record(text_df, "text").select(
            "file_path", "pos", *passthrough_cols, is_json
        )
    )


def _append_sentinel(text: Column) -> Column:
    """Append a sentinel to detect trailing content, since Spark stops after the first JSON value."""
    return concat(lit("["), text, lit(f',["{_SENTINEL}"]]'))


def _allow_duplicate_keys(df: DataFrame) -> None:
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
