"""Read delivered files as a table with one row per file.

A location is either a Parquet table with that schema, named ``*.parquet``, or a directory or glob
of raw files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    split,
)

from reelgauge.functions.text import strip_byte_order_mark
from reelgauge.operators.ordering import with_row_number
from reelgauge.scratch import materialize
from reelgauge.session import get_group_limit
from reelgauge.sources.incremental import ChangeSet, IncrementalTables, TableSpec
from reelgauge.sources.tables import DELIVERIES_SCHEMA, LONG, TEXT, build_schema

FILE_LEDGER = TableSpec(
    "file_ledger", build_schema(file_path=TEXT, millis=LONG, length=LONG, file_id=LONG)
)

_CHUNKS_PER_BLOCK = 256
_BYTES_PER_CHUNK = 100
_FILE_IDS_PER_MILLISECOND = 10**6


def read_deliveries(
    spark: SparkSession, location: str, ledger: IncrementalTables | None = None
) -> DataFrame:
    """Return one row per file: ``file_id``, ``file_name``, ``exported_at`` and ``file_text``.

    ``file_id`` reflects arrival order. For raw files, the ID and timestamp are derived from the
    modification time in milliseconds, so later deliveries get higher IDs even if earlier files have
    been deleted. Stateful jobs pass their store as ``ledger``: IDs are then stable across runs, and
    a new file gets a higher ID than all previous files regardless of its modification time.
    """
    if is_parquet_table(location):
        return spark.read.schema(DELIVERIES_SCHEMA).parquet(location)
    text_df = spark.read.text(location, wholetext=True)
    return _with_file_metadata(text_df, location, ledger).withColumnRenamed(
        "value", "file_text"
    )


def list_deliveries(
    spark: SparkSession, location: str, ledger: IncrementalTables
) -> DataFrame:
    """Return the ``file_id`` and ``file_name`` of each file without reading its contents."""
    if is_parquet_table(location):
        return read_deliveries(spark, location).select("file_id", "file_name")
    return assign_file_ids(spark, location, ledger).select("file_id", "file_name")


def read_delivered_lines(
    spark: SparkSession, location: str, ledger: IncrementalTables | None = None
) -> DataFrame:
    """Return one row per line: ``file_id``, ``file_name`` and ``line`` without its line ending.

    Raw files are read in splits, so they may be of any size.
    """
    if is_parquet_table(location):
        return split_lines(read_deliveries(spark, location))
    lines = _with_file_metadata(
        spark.read.text(location, lineSep="\n"), location, ledger
    )
    line = regexp_replace("value", r"\r\z", "")
    return lines.select("file_id", "file_name", line.alias("line"))


def split_lines(deliveries: DataFrame) -> DataFrame:
    """Split whole files into lines, with the same schema as :func:`read_delivered_lines`."""
    lines = explode_chunks(deliveries, split(get_file_content(), r"\r?\n"), "file_name")
    return lines.selectExpr("file_id", "file_name", "piece AS line")


def get_file_content() -> Column:
    """Return ``file_text`` with any leading byte-order mark removed."""
    return strip_byte_order_mark(col("file_text"))


def explode_chunks(
    files: DataFrame, chunks: Column, *passthrough_cols: str
) -> DataFrame:
    """Explode ``chunks`` into rows of ``file_id``, ``passthrough_cols``, ``pos`` and ``piece``.

    Chunks of oversized files are repartitioned in blocks, so that downstream work is not skewed
    onto the task that read the file. Chunks of all other files are not shuffled.
    """
    is_oversized = octet_length("file_text") > _BYTES_PER_CHUNK * get_group_limit(
        files.sparkSession
    )
    regular_df, oversized_df = (
        files.filter(condition).select(
            "file_id", *passthrough_cols, posexplode(chunks).alias("pos", "piece")
        )
        for condition in (~is_oversized.eqNullSafe(True), is_oversized)
    )
    return regular_df.union(
        oversized_df.repartition("file_id", expr(f"pos DIV {_CHUNKS_PER_BLOCK}"))
    )


def find_new_files(files: DataFrame, seen_files: DataFrame) -> DataFrame:
    """Return each ``file_name`` not in ``seen_files`` with its earliest ``file_id``."""
    first_deliveries = files.groupBy("file_name").agg(F.min("file_id").alias("file_id"))
    # Materializing gives the result a known size, so Spark can broadcast it and avoid shuffling
    # the lines.
    return materialize(first_deliveries.join(seen_files, "file_name", "anti"))


def is_parquet_table(location: str) -> bool:
    """Return whether ``location`` is a Parquet table of deliveries rather than raw files."""
    return location.rstrip("/").endswith(".parquet")


def assign_file_ids(
    spark: SparkSession, location: str, ledger: IncrementalTables | None
) -> DataFrame:
    """Return each raw file's ``file_path`` and the metadata described in :func:`read_deliveries`."""
    listing = spark.read.load(location, "binaryFile").selectExpr(
        "_metadata.file_path",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "unix_millis(modificationTime) AS millis",
        "length",
    )
    base_id = col("millis") * _FILE_IDS_PER_MILLISECOND
    if ledger is None:
        ranked_files = with_row_number(listing, ["file_path"], ["millis"])
        files_with_ids = ranked_files.withColumn("file_id", base_id + col("place"))
    else:
        join_keys = ["millis", "file_path", "length"]
        known_files = ledger.read(FILE_LEDGER)
        new_files = listing.join(known_files, join_keys, "anti")
        if not new_files.isEmpty():
            (max_id,) = known_files.agg(F.max("file_id")).first()
            file_id = greatest(base_id, lit(max_id)) + col("place")
            new_entries = with_row_number(new_files, join_keys).withColumn(
                "file_id", file_id
            )
            ledger.commit(ChangeSet(FILE_LEDGER, new_entries))
        files_with_ids = listing.join(ledger.read(FILE_LEDGER), join_keys)
    exported_at = (
        "TIMESTAMP_NTZ '1970-01-01' + millis * INTERVAL '0.001' SECOND AS exported_at"
    )
    return materialize(
        files_with_ids.selectExpr("file_path", "file_id", "file_name", exported_at)
    )


def _with_file_metadata(
    text_df: DataFrame, location: str, ledger: IncrementalTables | None
) -> DataFrame:
    files = assign_file_ids(text_df.sparkSession, location, ledger)
    return files.join(text_df.select("_metadata.file_path", "value"), "file_path").drop(
        "file_path"
    )
