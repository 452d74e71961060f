"""Streaming sources, sinks and progress reporting."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reelgauge.scratch import create_scratch_dir
from reelgauge.sources.incremental import ChangeSet, IncrementalTables, TableSpec
from reelgauge.sources.warehouse import LoadReport

log = logging.getLogger(__name__)

_REPORT_INTERVAL_SECONDS = 5


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_table(
    spark: SparkSession, path: str, schema: StructType, batches: int
) -> DataFrame:
    """Replay a Parquet table as a stream of approximately ``batches`` micro-batches.

    A micro-batch consists of whole files, so a table with too few is first copied into more files.
    """
    table = spark.read.schema(schema).parquet(path)
    file_count = len(table.inputFiles())
    if file_count < max(batches, 2):
        path = f"{create_scratch_dir(spark, 'replay')}/rows"
        table.write.option(
            "maxRecordsPerFile", math.ceil(table.count() / batches)
        ).parquet(path)
        file_count = len(spark.read.schema(schema).parquet(path).inputFiles())
    return read_parquet_stream(spark, path, schema, math.ceil(file_count / batches))


def append_to_folder(df: DataFrame, query_name: str, path: str) -> DataStreamWriter:
    """Build an append-only Parquet sink, whose metadata log commits each batch exactly once."""
    return df.writeStream.queryName(query_name).format("parquet").option("path", path)


def upsert_into(
    aggregates: DataFrame, tables: IncrementalTables, table: TableSpec
) -> DataStreamWriter:
    """Build a sink that upserts the rows of a streaming aggregate updated by each micro-batch.

    The rows hold totals rather than deltas, so replaying a batch after a restart is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        tables.commit(ChangeSet(table, batch_df))

    return (
        aggregates.writeStream.queryName(table.name)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def run_stream(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> list[LoadReport]:
    """Process all available data, resuming from the checkpoint, and report each non-empty batch.

    With a trigger ``interval`` such as "1 minute", the query runs until it is stopped, and batch
    reports are logged but not returned.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    reports, last_batch_id = [], -1
    try:
        finished = False
        while not finished:
            finished = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                if progress.numInputRows and progress.batchId > last_batch_id:
                    last_batch_id = progress.batchId
                    report = LoadReport(
                        query.name, progress.numInputRows, progress.batchDuration / 1000
                    )
                    log.info("batch %d of %s", progress.batchId, report)
                    if not interval:
                        reports.append(report)
    finally:
        query.stop()
    return reports
