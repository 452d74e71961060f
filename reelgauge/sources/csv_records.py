"""CSV readers for fixed-schema exports, files with header drift, and numeric-only lines."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    split,
    substr,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructField, StructType

from reelgauge.functions.expressions import let, quoted
from reelgauge.functions.numbers import DECIMAL_NUMBER, WHOLE_NUMBER, is_finite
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
from reelgauge.sources.splits import assign_global_positions, split_csv

# The CSV grammar. A quote is special only at the start of a field, and a carriage return only
# before a line feed. Possessive quantifiers keep matching linear and avoid stack overflows.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

_NUMBER_PATTERNS = {"bigint": WHOLE_NUMBER, "double": DECIMAL_NUMBER}


def read_csv(
    spark: SparkSession, location: str, schema: StructType, *, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with ``schema``, failing on a header mismatch or a malformed row.

    With ``multi_line``, quoted fields may contain line breaks. In both modes each file is read in
    parallel splits, and records may end in LF or CRLF.
    """
    if not multi_line:
        options = {
            "header": True,
            "enforceSchema": False,
            "escape": '"',
            "mode": "FAILFAST",
        }
        return spark.read.csv(location, schema, **options)

    records = _read_validated_records(spark, location, schema.names)

    def cast_field(index: int, field: StructField) -> Column:
        text = get("_values", index)
        value = text.try_cast(field.dataType)
        is_valid = (size("_values") == len(schema)) & (
            text.isNull() | value.isNotNull()
        )
        message = format_string("record %d of %s is malformed", "pos", "file_path")
        return when(is_valid, value).otherwise(raise_error(message)).alias(field.name)

    parsed_df = with_columns_once(
        records.filter("pos > 0"), _values=_parse_header(_strip_line_ending())
    )
    return parsed_df.select(
        *(cast_field(index, field) for index, field in enumerate(schema))
    )


def read_numbered_csv(
    spark: SparkSession, location: str, columns: Sequence[str]
) -> DataFrame:
    """Read CSV records as string ``columns`` with a contiguous, zero-based ``pos``.

    Numbering continues across files in path order. Columns are mapped as in
    :func:`parse_by_header`. A file that ends inside a quoted field raises an error.
    """
    records = _read_validated_records(spark, location)
    mapped_df = _map_fields_by_header(records, columns, "file_path", "pos - 1 AS pos")
    return assign_global_positions(mapped_df, records.filter("pos > 0"))


def read_by_header(
    spark: SparkSession,
    location: str,
    columns: Sequence[str],
    ledger: IncrementalTables | None = None,
) -> DataFrame:
    """Read the deliveries at ``location`` into the output format of :func:`parse_by_header`.

    Raw files may be of any size. A file truncated inside a quoted field yields the records before
    that field's record.
    """
    if is_parquet_table(location):
        return parse_by_header(read_deliveries(spark, location), columns)
    records = split_csv(spark, location).filter("text IS NOT NULL")
    enriched_df = size_aware_lookup_join(
        records, assign_file_ids(spark, location, ledger), ["file_path"]
    )
    return _map_fields_by_header(enriched_df, columns, "file_id", "exported_at")


def parse_by_header(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per CSV record with ``file_id``, ``exported_at`` and the string ``columns``.

    Fields are mapped by exact name using each file's own header, which Spark's CSV source cannot
    do across files. Unknown and extra fields are dropped; missing and empty fields are null.
    """
    files = deliveries.withColumn(
        "_records", regexp_extract_all(get_file_content(), lit(_RECORD_PATTERN), 0)
    ).withColumn("_places", _places(_parse_header(get("_records", 0)), columns))
    data_records = F.slice("_records", 2, size("_records"))
    records = explode_chunks(files, data_records, "exported_at", "_places")
    return _extract_column_values(
        records, col("piece"), columns, "file_id", "exported_at"
    )


def parse_number_lines(lines: DataFrame, schema: StructType, header: str) -> DataFrame:
    """Parse the unquoted, comma-separated numbers in ``line`` into the columns of ``schema``.

    The ``line`` column is dropped. Empty lines and repeated headers are skipped, and empty fields
    are null. A line that does not match the schema yields nulls, with its raw text in ``bad_line``.
    """
    line = col("line")
    line_pattern = ",".join(
        f" *+(?:{_NUMBER_PATTERNS[f.dataType.simpleString()]})? *+" for f in schema
    )
    split_df = lines.filter(~line.isin("", header)).withColumn(
        "_fields", when(line.rlike(rf"\A{line_pattern}\z"), split(line, ","))
    )
    raw_values = {
        field.name: trim(get("_fields", index)) for index, field in enumerate(schema)
    }
    parsed_values = {
        name: when(text != "", text.try_cast(schema[name].dataType))
        for name, text in raw_values.items()
    }
    # A value that matches the pattern can still overflow its data type.
    range_checks = (is_finite(name) | (text == "") for name, text in raw_values.items())
    all_in_range = functools.reduce(operator.and_, range_checks).eqNullSafe(True)
    is_valid = isnull("bad_line")
    return (
        with_columns_once(split_df, **parsed_values)
        .withColumn("bad_line", when(~all_in_range, line))
        .withColumns({name: when(is_valid, col(name)) for name in parsed_values})
        .drop("line", "_fields")
    )


def _read_validated_records(
    spark: SparkSession, location: str, expected_header: list[str] | None = None
) -> DataFrame:
    """Read CSV records, raising on an unclosed quote or a mismatch with any ``expected_header``."""
    records = split_csv(spark, location)
    header_matches = (
        lit(True)
        if expected_header is None
        else _parse_header(_strip_line_ending()).eqNullSafe(lit(expected_header))
    )
    # Comparing the header inside this filter would prevent predicate pushdown to the scan.
    candidates = records.filter("text IS NULL OR pos = 0").withColumn(
        "fits", header_matches
    )
    if candidate := candidates.orderBy(isnotnull("text"), "fits").first():
        if candidate.text is None:
            raise ValueError(
                f"{candidate.file_path} ends inside the quotes of record {candidate.pos}"
            )
        if not candidate.fits:
            raise ValueError(
                f"{candidate.file_path} has another header: {candidate.text[:1000]}"
            )
    return records


def _map_fields_by_header(
    records: DataFrame, columns: Sequence[str], *passthrough_exprs: str
) -> DataFrame:
    column_indices = _places(_parse_header(_strip_line_ending()), columns).alias(
        "_places"
    )
    headers = materialize(records.filter("pos = 0").select("file_path", column_indices))
    data_df = size_aware_lookup_join(records.filter("pos > 0"), headers, ["file_path"])
    return _extract_column_values(
        data_df, _strip_line_ending(), columns, *passthrough_exprs
    )


def _extract_column_values(
    df: DataFrame, text: Column, columns: Sequence[str], *passthrough_exprs: str
) -> DataFrame:
    def select_fields(fields: Column) -> Column:
        return transform(
            transform("_places", lambda index: get(fields, index)), _unquote_field
        )

    return with_columns_once(df, _values=let(_fields(text), select_fields)).selectExpr(
        *passthrough_exprs,
        *(f"_values[{index}] AS {quoted(name)}" for index, name in enumerate(columns)),
    )


def _strip_line_ending() -> Column:
    return rtrim("text", lit("\r\n"))


def _parse_header(header_record: Column) -> Column:
    return transform(_fields(header_record), _unquote_field)


def _places(header: Column, columns: Sequence[str]) -> Column:
    """Return the index of each column's first occurrence in the header, or -1 if it is missing."""

    def find_indices(header_names: Column) -> Column:
        column_names = lit(list(columns))
        return transform(
            column_names,
            lambda name: array_position(header_names, name).cast("int") - 1,
        )

    return let(header, find_indices)


def _fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)


def _unquote_field(field: Column) -> Column:
    """Unquote a field, returning null if it is empty. Text after the closing quote is preserved."""
    unquoted = regexp_replace(substr(field, lit(2)), '(?s)"("|.*)', "$1")
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
