"""Parallel record readers for files of any size, with records numbered in file order.

Spark reads a multiline CSV file or a JSON array in a single task, because a task that starts
mid-file cannot tell whether it is inside quotes. A prefix scan removes that limitation:

1. Spark's text source splits the file. Each task stores its split as small blocks and summarizes
   their effect on the quote state, bracket depth and record count, for both initial quote states.
2. The summaries, one small row per split, are combined in file order. This gives each split its
   actual start state and the number of its first record.
3. Each block is split into records locally. Only the fragments at block boundaries are shuffled,
   to be reassembled into complete records.

Files are read once, and results do not depend on split boundaries. Each reader returns
``file_path``, ``pos`` (zero-based and contiguous per file) and ``text``. A leading byte-order mark
is skipped. A single record must fit in a task, as must any run of array elements without a brace.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from reelgauge.operators.joins import size_aware_lookup_join
from reelgauge.operators.totals import running_totals
from reelgauge.scratch import materialize, materialized
from reelgauge.sources import boundaries
from reelgauge.sources.boundaries import (
    RecordFormat,
    chain_splits,
    split_blocks,
    scan_splits,
)

_FILE_KEY = ["file_path"]
_SEGMENT_DDL = from_arrow_type(boundaries.SEGMENT_TYPE).simpleString()
_SPLIT_SCHEMA = "file_path string, file_size long, split long"
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|deflate|lz4|snappy|zst)\z"


def split_lines_in_order(spark: SparkSession, location: str) -> DataFrame:
    """Return the non-blank lines. ``text`` may include extra trailing whitespace."""
    records, _ = _split_into_numbered_records(
        spark, location, boundaries.LINES, unusable_from=lit(None)
    )
    return records.where("number >= 0").withColumnRenamed("number", "pos")


def split_csv(spark: SparkSession, location: str) -> DataFrame:
    """Return the CSV records, including headers and skipping empty lines.

    ``text`` may include trailing line terminators. If a file ends inside quotes, the ``text`` of
    its last record is null.
    """
    unclosed_quote_from = when(col("whole.quoted"), col("whole.cuts"))
    records, _ = _split_into_numbered_records(
        spark, location, boundaries.CSV, unusable_from=unclosed_quote_from
    )
    return records.where("number >= 0").withColumnRenamed("number", "pos")


def split_json_arrays(spark: SparkSession, location: str) -> DataFrame:
    """Return the unvalidated elements of files that each contain one JSON array.

    A file whose quotes and brackets do not form a single array yields a row with null ``text``.
    """
    # The text source silently drops a byte-order mark (3 bytes) and a delimiter at the end of
    # the file (1 byte), so a trailing delimiter can only be detected by comparing sizes.
    is_uncompressed = ~col("file_path").rlike(_COMPRESSED_SUFFIX_PATTERN)
    ends_in_brace = is_uncompressed & expr("file_size - whole.size IN (1, 4)")
    is_unbalanced = expr(
        "whole.quoted OR whole.depth <> 0 OR (whole.cuts > 0 AND whole.lowest < 1)"
    )
    malformed_from = when(is_unbalanced | ends_in_brace, 0)
    elements, files = _split_into_numbered_records(
        spark, location, boundaries.JSON_ARRAY, unusable_from=malformed_from
    )

    def strip_bracket(pattern: str, is_expected: Column) -> Column:
        text = col("text")
        return when(~is_expected, text).when(
            text.rlike(pattern), regexp_replace(text, pattern, "")
        )

    last_positions = files.selectExpr(
        "file_path", "IF(whole.lowest = 1, whole.cuts, 0) AS last"
    )
    is_empty_array = (col("last") == 0) & col("text").rlike(
        rf"\A{_WHITESPACE_PATTERN}\z"
    )
    return (
        size_aware_lookup_join(elements, last_positions, _FILE_KEY)
        .withColumn(
            "text", strip_bracket(rf"\A{_WHITESPACE_PATTERN}\[", col("number") == 0)
        )
        .withColumn(
            "text",
            strip_bracket(rf"\]{_WHITESPACE_PATTERN}\z", col("number") == col("last")),
        )
        .where(~is_empty_array.eqNullSafe(True))
        .selectExpr("file_path", "number AS pos", "text")
    )


def assign_global_positions(df: DataFrame, all_records: DataFrame) -> DataFrame:
    """Convert per-file ``pos`` to a global position, ordered by path, and drop ``file_path``.

    ``all_records`` holds the ``file_path`` of every record that occupies a position.
    """
    record_counts = materialize(all_records.groupBy("file_path").count())
    if record_counts.count() <= 1:
        return df.drop("file_path")
    offsets = materialize(running_totals(record_counts, [], ["file_path"], ["count"]))
    return (
        size_aware_lookup_join(
            df, offsets.selectExpr("file_path", "count_before AS _offset"), _FILE_KEY
        )
        .withColumn("pos", expr("pos + _offset"))
        .drop("file_path", "_offset")
    )


def _split_into_numbered_records(
    spark: SparkSession, location: str, layout: RecordFormat, unusable_from: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the records, each with its zero-based ``number``, and one summary row per file.

    Text before the format's opening separator is numbered -1. ``unusable_from`` is evaluated on a
    file's ``whole`` segment and gives the separator count after which the file is malformed, or
    null. Everything from that point on is replaced by one record with null ``text``, since it
    could otherwise span the rest of the file.
    """
    # Materialize the final record number so that filters on it are pushed down and skip other text.
    record_number = col("number") - len(layout.opening)
    chunks = spark.read.text(location, lineSep=layout.edge.decode()).selectExpr(
        *(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_block_start AS split",
        ),
        "binary(value) AS piece",
    )
    scanned = chunks.mapInArrow(
        lambda batches: scan_splits(batches, layout),
        f"{_SPLIT_SCHEMA}, text binary, before array<{_SEGMENT_DDL}>, through array<{_SEGMENT_DDL}>",
    )
    with materialized(scanned) as blocks:
        splits = materialize(
            blocks.groupBy("file_path", "file_size", "split")
            .agg(expr("max_by(through, through[0].size) AS through"))
            .groupBy("file_path")
            .applyInArrow(
                chain_splits,
                f"{_SPLIT_SCHEMA}, start {_SEGMENT_DDL}, whole {_SEGMENT_DDL}",
            )
            .withColumn("unusable_from", unusable_from.cast("bigint"))
        )
        fragments = materialize(
            size_aware_lookup_join(
                blocks, splits.drop("file_size"), ["file_path", "split"]
            )
            .selectExpr(
                *("text", "start", "before", "file_path", "unusable_from"),
                "start.size + before[0].size AS offset",
            )
            .mapInArrow(
                lambda batches: split_blocks(batches, layout),
                "file_path string, unusable_from long, offset long,"
                " number long, at_edge boolean, text binary",
            )
            .where("unusable_from IS NULL OR number < unusable_from")
            .withColumns({"number": record_number, "text": col("text").cast("string")})
        )
    boundary_records = (
        fragments.where("at_edge")
        .groupBy("file_path", "number")
        .agg(array_join(sort_array(collect_list(struct("offset", "text")))["text"], ""))
    )
    files = splits.where("split = 0")
    malformed_files = files.where("unusable_from >= 0").withColumnRenamed(
        "unusable_from", "number"
    )
    malformed_records = malformed_files.select("file_path", record_number, lit(None))
    interior_records = fragments.where("NOT at_edge").select(
        "file_path", "number", "text"
    )
    return interior_records.union(boundary_records).union(malformed_records), files
