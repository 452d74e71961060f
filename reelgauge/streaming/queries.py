"""Queries that replay a full input table through a streaming job."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, trunc, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from reelgauge.scratch import create_scratch_dir
from reelgauge.session import get_group_limit, session_settings
from reelgauge.sources.incremental import (
    IncrementalTables,
    create_scratch_incremental_tables,
)
from reelgauge.sources.tables import RATINGS_SCHEMA, SCHEMAS, read_table, table_path
from reelgauge.streaming import jobs
from reelgauge.streaming.flow import replay_table, run_stream

REPLAY_BATCHES = 3

_PARTITIONS = "spark.sql.shuffle.partitions"
_FEWEST_PARTITIONS = 8


def ratings_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ratings into a table through an exactly-once sink, and return the table."""
    output_path = create_scratch_dir(spark, "ratings")
    writer = jobs.load_ratings(
        _replay_input_table(spark, data_dir, "ratings"), output_path
    )
    run_stream(writer, create_scratch_dir(spark, "checkpoint"))
    return spark.read.schema(RATINGS_SCHEMA).parquet(output_path)


def rating_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ratings into running counts per film and value, and return the final counts."""
    tables = _run_streaming_job(
        spark, data_dir, "ratings", jobs.count_ratings, "movie_id"
    )
    return tables.read(jobs.FILM_RATING_COUNTS)


def wiki_films_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scraped records into a table of each film's earliest page, and return it."""
    # Use the record count as an upper bound, since counting films requires parsing every record.
    tables = _run_streaming_job(
        spark, data_dir, "wiki_records", jobs.keep_first_pages, "record_no"
    )
    return tables.read(jobs.FIRST_PAGES)


def station_months_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings into running statistics per station and month, and return them."""
    month = trunc("obs_date", "month")
    tables = _run_streaming_job(
        spark, data_dir, "measurement", jobs.summarize_months, "station", month
    )
    return tables.read(jobs.STATION_MONTHS)


def _replay_input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replay_table(
        spark, table_path(data_dir, name), SCHEMAS[name], REPLAY_BATCHES
    )


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    name: str,
    job: Callable[[DataFrame, IncrementalTables], DataStreamWriter],
    *keys: Column | str,
) -> IncrementalTables:
    tables = create_scratch_incremental_tables(spark)
    writer = job(_replay_input_table(spark, data_dir, name), tables)
    num_partitions = _estimate_state_partitions(
        read_table(spark, data_dir, name), *keys
    )
    with session_settings(spark, {_PARTITIONS: str(num_partitions)}):
        run_stream(writer, create_scratch_dir(spark, "checkpoint"))
    return tables


def _estimate_state_partitions(rows: DataFrame, *keys: Column | str) -> int:
    """Estimate the number of state store partitions from key cardinality rather than row count.

    Adaptive query execution cannot coalesce these partitions, and each one adds tasks, checkpoint
    files and an output file to every micro-batch.
    """
    spark = rows.sparkSession
    (key_count,) = rows.agg(approx_count_distinct(xxhash64(*keys))).first()
    min_partitions = max(spark.sparkContext.defaultParallelism, _FEWEST_PARTITIONS)
    return min(
        int(spark.conf.get(_PARTITIONS)),
        max(key_count // get_group_limit(spark), min_partitions),
    )
