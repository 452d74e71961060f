"""Appends and upserts for plain partitioned Parquet tables, with multi-table commits.

An upsert rewrites each affected partition, removing the changed keys and adding the new rows.
Other partitions are neither read nor written, and any Parquet reader can read the tables.

To recover from interrupted commits, all new files are first written to a staging directory, which
a single ``_pending`` marker file references until the files are in place. The next job to open the
tables completes any pending commit, so only the single writer job should open them this way.
"""

import functools
import json
import logging
import threading
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from reelgauge.folders import (
    list_child_names,
    move_staged_files,
    read_text_file,
    work_folder,
    write_note,
)
from reelgauge.operators.joins import lookup_join
from reelgauge.scratch import materialized, create_scratch_dir
from reelgauge.session import run_concurrently, get_group_limit
from reelgauge.sources.tables import LONG, build_schema

log = logging.getLogger(__name__)

# The partition column name ends in the partition count, which is fixed by the first non-empty write.
_PARTITION_PREFIX = "part_of_"
_MAX_PARTITIONS = 4096
_MOST_FILES_PER_PART = 8


@dataclass(frozen=True)
class TableSpec:
    """A table definition. A table without ``keys`` is append-only.

    ``repeated_keys`` allows multiple rows per key, which are always replaced together.
    As in SQL, a null key matches nothing and so is never replaced, unless ``null_safe`` is set.
    ``locality`` is a numeric SQL expression that co-locates keys that tend to change together, such
    as their month. Without it, keys are hash partitioned. With ``mostly_new_keys``, an insert-only
    change appends files until the file count limit is reached and the partitions are rewritten.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...] = ()
    repeated_keys: bool = False
    null_safe: bool = False
    locality: str | None = None
    mostly_new_keys: bool = False

    def part(self, num_partitions: int) -> Column:
        """Return the partition ID for a row's key, given the partition count."""
        key_cols = (col(key).cast(self.schema[key].dataType) for key in self.keys)
        partition_key = (
            zeroifnull(expr(self.locality)) if self.locality else xxhash64(*key_cols)
        )
        return pmod(partition_key, lit(num_partitions))


@dataclass(frozen=True)
class ChangeSet:
    """Rows to upsert into a table, replacing existing rows with the same keys.

    Existing rows for the keys in ``cleared`` are also deleted, whether or not they are replaced.
    """

    table: TableSpec
    rows: DataFrame
    cleared: DataFrame | None = None


class IncrementalTables:
    """A set of tables under one root directory, each in a subdirectory named after the table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._marker = f"{self.root}/_pending"
        self._lock = threading.RLock()
        self._may_be_pending = True

    def exists(self, table: TableSpec) -> bool:
        """Return whether any commit has written the table, even with no rows."""
        self._finish_pending()
        return table.name in list_child_names(self.spark, self.root)

    def read(self, table: TableSpec, only: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to the keys in ``only``, which should be materialized.

        Like any file scan, the result is valid only until a commit replaces the underlying files.
        """
        if only is None or not self._stored_parts(table):
            return self._scan(table).select(*table.schema.names)
        return self._join_keys(table, only.select(*table.keys), "semi")[0]

    def commit(self, *changes: ChangeSet) -> None:
        """Apply changes to one or more tables. If interrupted, either all take effect or none do."""
        self._finish_pending()
        with work_folder(self.spark, self.root, "_work") as staging_dir:
            staging_tasks = (
                functools.partial(self._stage, change, staging_dir)
                for change in changes
            )
            table_names = [change.table.name for change in changes]
            replaced_partitions = dict(
                zip(table_names, run_concurrently(self.spark, *staging_tasks))
            )
            self._may_be_pending = True
            manifest = {
                "folder": staging_dir.rpartition("/")[2],
                "replaced": replaced_partitions,
            }
            write_note(self.spark, self._marker, json.dumps(manifest) + "\n")
            self._finish_pending()
        log.info("changed %s", ", ".join(table_names))

    def _stage(self, change: ChangeSet, staging_dir: str) -> list[str]:
        """Stage a table's new files and return the existing partitions they replace."""
        table = change.table
        staged_path = f"{staging_dir}/{change.table.name}"
        df = change.rows.select(*table.schema.names).to(table.schema)
        if not table.keys:
            df.write.parquet(staged_path)
            return []
        if not (existing_partitions := self._stored_parts(table)):
            shuffle_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            _write_partitions(
                df, table, min(shuffle_partitions, _MAX_PARTITIONS), staged_path
            )
            return []
        with materialized(change.rows) as df:
            keys_df = df.select(*table.keys)
            if change.cleared is not None:
                keys_df = keys_df.union(change.cleared.select(*table.keys))
            if table.mostly_new_keys and self._can_add(table, keys_df):
                _write_partitions(
                    df.to(table.schema),
                    table,
                    _parse_partition_count(existing_partitions),
                    staged_path,
                )
                return []
            unchanged_df, affected_partitions = self._join_keys(table, keys_df, "anti")
            _write_partitions(
                unchanged_df.union(df.to(table.schema)),
                table,
                _parse_partition_count(existing_partitions),
                staged_path,
            )
        return affected_partitions

    def _can_add(self, table: TableSpec, keys_df: DataFrame) -> bool:
        """Return whether all keys are new and the table is below its file count limit."""
        max_files = _MOST_FILES_PER_PART * len(self._stored_parts(table))
        below_file_limit = len(self._scan(table).inputFiles()) < max_files
        return below_file_limit and self._join_keys(table, keys_df, "semi")[0].isEmpty()

    def _join_keys(
        self, table: TableSpec, keys_df: DataFrame, how: str
    ) -> tuple[DataFrame, list[str]]:
        """Join keys to the existing partitions they map to; return the result and partition names."""
        existing_partitions = self._stored_parts(table)
        partition_col = (
            f"{_PARTITION_PREFIX}{_parse_partition_count(existing_partitions)}"
        )
        key_counts = dict(
            keys_df.groupBy(table.part(_parse_partition_count(existing_partitions)))
            .count()
            .collect()
        )
        pruned_df = (
            self._scan(table)
            .filter(col(partition_col).isin(*key_counts))
            .drop(partition_col)
        )
        # Broadcast small key sets so the table is not shuffled, which makes key skew harmless.
        can_broadcast = sum(key_counts.values()) <= get_group_limit(self.spark)
        keys_df = broadcast(keys_df) if can_broadcast else keys_df.distinct()
        hot_keys = None if table.repeated_keys and not can_broadcast else []
        joined_df = lookup_join(
            pruned_df, keys_df, table.keys, how, hot=hot_keys, null_safe=table.null_safe
        )
        return joined_df, sorted(
            {
                f"{partition_col}={partition_id}" for partition_id in key_counts
            }.intersection(existing_partitions)
        )

    def _finish_pending(self) -> None:
        with self._lock:
            marker_text = (
                read_text_file(self.spark, self._marker) if self._may_be_pending else ""
            )
            # A marker without a trailing newline was truncated, so its commit never started.
            if marker_text.endswith("\n"):
                manifest = json.loads(marker_text)
                promote = functools.partial(
                    self._put_in_place, f"{self.root}/{manifest['folder']}"
                )
                tables = manifest["replaced"].items()
                run_concurrently(
                    self.spark,
                    *(functools.partial(promote, *table) for table in tables),
                )
                write_note(self.spark, self._marker, "")
            self._may_be_pending = False

    def _put_in_place(
        self, staging_dir: str, table_name: str, replaced_partitions: list[str]
    ) -> None:
        """Promote staged files. Idempotent, since overwriting partitions retains the staged files."""
        staged_path = f"{staging_dir}/{table_name}"
        target_path = f"{self.root}/{table_name}"
        if not replaced_partitions:
            move_staged_files(self.spark, staged_path, target_path)
            return
        staged_partitions = _list_partitions(self.spark, staged_path)
        if staged_partitions:
            staged_df = self.spark.read.parquet(staged_path)
            writer = staged_df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(
                target_path, mode="overwrite", partitionBy=staged_df.columns[-1]
            )
        for emptied_partition in set(replaced_partitions).difference(staged_partitions):
            # An empty partitioned write produces no data files, so the schema does not matter.
            empty_df = self.spark.range(0).selectExpr("id", "id AS part")
            writer = empty_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(
                f"{target_path}/{emptied_partition}",
                mode="overwrite",
                partitionBy="part",
            )

    def _scan(self, table: TableSpec) -> DataFrame:
        if not self.exists(table):
            return self.spark.range(0).select().to(table.schema)
        existing_partitions = self._stored_parts(table)
        partition_field = (
            {f"{_PARTITION_PREFIX}{_parse_partition_count(existing_partitions)}": LONG}
            if existing_partitions
            else {}
        )
        reader = self.spark.read.schema(build_schema(table.schema, **partition_field))
        return reader.parquet(f"{self.root}/{table.name}")

    def _stored_parts(self, table: TableSpec) -> list[str]:
        self._finish_pending()
        return (
            _list_partitions(self.spark, f"{self.root}/{table.name}")
            if table.keys
            else []
        )


def create_scratch_incremental_tables(spark: SparkSession) -> IncrementalTables:
    """Create an empty set of temporary tables that lasts until the application ends."""
    return IncrementalTables(spark, create_scratch_dir(spark, "tables"))


def _write_partitions(
    df: DataFrame, table: TableSpec, num_partitions: int, path: str
) -> None:
    partition_col = f"{_PARTITION_PREFIX}{num_partitions}"
    with_partition_id = df.withColumn(partition_col, table.part(num_partitions))
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        repartitioned_df = with_partition_id.hint("rebalance", partition_col)
    else:
        # Without AQE, as in a micro-batch of a streaming aggregation, Spark ignores the rebalance
        # hint, and every task would write a file into every partition.
        repartitioned_df = with_partition_id.repartitionById(
            num_partitions, col(partition_col).cast("int")
        )
    repartitioned_df.write.parquet(path, partitionBy=partition_col)


def _list_partitions(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in list_child_names(spark, path)
        if name.startswith(_PARTITION_PREFIX)
    ]


def _parse_partition_count(partitions: list[str]) -> int:
    return int(partitions[0].removeprefix(_PARTITION_PREFIX).partition("=")[0])
