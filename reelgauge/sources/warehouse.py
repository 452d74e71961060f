"""Table storage backends: a Parquet directory and a Spark catalog database."""

import functools
import json
import logging
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull
from pyspark.sql.types import DateType, NumericType, StructType

from reelgauge.folders import (
    list_child_names,
    create_marker,
    create_temporary_folder,
    keep_temporary_folder,
    move_staged_files,
    reads_from,
)
from reelgauge.functions.expressions import quoted, sql_string_literal
from reelgauge.scratch import materialize, materialized, create_scratch_dir
from reelgauge.sources.key_ranges import (
    compute_equi_depth_splits,
    build_range_predicates,
)
from reelgauge.sources.tables import table_path

log = logging.getLogger(__name__)

WriteFn = Callable[[str, DataFrame], None]
CountFn = Callable[[], int]

_WRITE_COMPLETE_MARKER = "_written"
_HASHED_TYPES = {"string", "binary", "boolean", "date", "timestamp", "timestamp_ntz"}


@dataclass(frozen=True)
class LoadReport:
    """Row count and duration of a table write."""

    table: str
    rows: int
    seconds: float

    def __str__(self) -> str:
        return f"{self.table}: loaded {self.rows} rows in {self.seconds:.1f} seconds"


@dataclass(frozen=True)
class _StagedRelease:
    rows: DataFrame
    folder: str
    seconds: float


class Warehouse(ABC):
    """Base class for stores of named tables. Executors write in parallel; a failed write raises."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table with the schema reported by the store."""

    def read_in_parts(self, name: str, column: str, num_partitions: int) -> DataFrame:
        """A whole table as at most ``parts`` nearly equal ranges of a numeric or date column.

        A value that is too frequent for one part is divided by the other numeric columns, and in
        files then by a hash of the texts, times and flags. Files are scanned once and dealt out to
        the parts; a database gets one query per part.
        """
        table = self.read(name)
        split_exprs = [quoted(name) for name in get_split_columns(table, column)]
        if hash_columns := [
            quoted(name) for name, dtype in table.dtypes if dtype in _HASHED_TYPES
        ]:
            split_exprs.append(f"xxhash64({', '.join(hash_columns)})")
        split_keys = table.selectExpr(
            *(f"{expr} AS c{i}" for i, expr in enumerate(split_exprs))
        )

        def run_query(statement: str) -> list[tuple]:
            return self.spark.sql(statement, numbers=split_keys).collect()

        bounds = compute_equi_depth_splits(
            run_query, "{numbers}", split_keys.columns, num_partitions
        )
        cases = (
            f"WHEN {predicate} THEN {i}"
            for i, predicate in enumerate(build_range_predicates(split_exprs, bounds))
        )
        return table.repartitionById(
            len(bounds) + 1, F.expr(f"CASE {' '.join(cases)} END")
        )

    def figures(
        self,
        name: str,
        value_column: str,
        group_column: str | None = None,
        where: Column | str = "true",
    ) -> DataFrame:
        """Compute a column's ``row_count``, ``value_count``, ``minimum``, ``mean`` and ``maximum``.

        Returns a single row, or one row per non-null ``group_column`` value, comparing strings
        exactly. The aggregation is pushed down to a SQL database if Spark can translate the filter.
        """
        table, extra_keys = self._exactly_grouped(name, group_column)
        value = col(quoted(value_column))
        keys = [col(quoted(group_column))] if group_column else []
        filtered = functools.reduce(
            DataFrame.where, [where, *map(isnotnull, keys)], table
        )
        aggregates = {
            "row_count": count("*"),
            "value_count": count(value),
            "minimum": F.min(value),
            # Cast to double because some databases round the average of integers.
            "mean": avg(value.cast("double")),
            "maximum": F.max(value),
        }
        grouped = filtered.groupBy(*keys, *extra_keys).agg(
            *(c.alias(n) for n, c in aggregates.items())
        )
        return grouped.select(*keys, *aggregates)

    def replace(
        self, name: str, df: DataFrame, row_count: int | None = None
    ) -> LoadReport:
        """Replace a table's definition and data. Safe to retry after an interruption.

        An existing table is not modified until all new rows have been computed. Pass ``row_count``
        if ``df`` has already been counted.
        """
        return self._load(
            self._replace, name, df, None if row_count is None else lambda: row_count
        )

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Stage ``df`` for one later :meth:`reload` or :meth:`replace` without changing any table.

        Returns a materialized copy. Where possible, the later call reuses the staged files instead
        of rewriting them.
        """
        return materialize(df)

    def reload(
        self, name: str, df: DataFrame, row_count: int | None = None
    ) -> LoadReport:
        """Truncate and load a table, keeping its definition. Safe to retry after an interruption.

        Pass ``row_count`` if ``df`` has already been counted, to avoid reading the table back.
        """

        def count_rows() -> int:
            # Observing a narrow row costs more than writing it, and Parquet stores row counts.
            return self.read(name).count() if row_count is None else row_count

        return self._load(self._reload, name, df, count_rows)

    def append(self, name: str, df: DataFrame, batch: str | None = None) -> LoadReport:
        """Append rows to a table, creating it if it does not exist.

        With a ``batch`` name the append is idempotent: each batch is added only once.
        """
        if batch is None:
            return self._load(self._append, name, df)
        if self._has_batch(name, batch):
            return LoadReport(name, 0, 0.0)
        return self._load(functools.partial(self._append_batch, batch=batch), name, df)

    @abstractmethod
    def _replace(self, name: str, df: DataFrame) -> None: ...

    @abstractmethod
    def _reload(self, name: str, df: DataFrame) -> None: ...

    @abstractmethod
    def _append(self, name: str, df: DataFrame) -> None: ...

    @abstractmethod
    def _append_batch(self, name: str, df: DataFrame, batch: str) -> None: ...

    @abstractmethod
    def _has_batch(self, name: str, batch: str) -> bool:
        """Return whether the batch is in the table, first completing any interrupted commit."""

    def _exactly_grouped(
        self, name: str, group_column: str | None
    ) -> tuple[DataFrame, list[Column]]:
        """Return the table and any extra grouping keys needed for exact string comparison."""
        return self.read(name), []

    def _load(
        self,
        write_fn: WriteFn,
        name: str,
        df: DataFrame,
        count_fn: CountFn | None = None,
    ) -> LoadReport:
        start_time = time.monotonic()
        row_count = self._write_and_count(write_fn, name, df, count_fn)
        report = LoadReport(name, row_count, time.monotonic() - start_time)
        log.info("%s", report)
        return report

    def _write_and_count(
        self, write_fn: WriteFn, name: str, df: DataFrame, count_fn: CountFn | None
    ) -> int:
        if count_fn:
            write_fn(name, df)
            return count_fn()
        observation = Observation()
        write_fn(name, df.observe(observation, count("*").alias("rows")))
        return observation.get["rows"]


class FolderWarehouse(Warehouse):
    """Parquet tables stored as ``<table>.parquet`` under one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, name))

    def _replace(self, name: str, df: DataFrame) -> None:
        path = table_path(self.folder, name)
        with _prepare_overwrite(df, path) as prepared_df:
            prepared_df.write.parquet(path, mode="overwrite")

    def _reload(self, name: str, df: DataFrame) -> None:
        self._replace(name, self._as_stored(name, df))

    def _append(self, name: str, df: DataFrame) -> None:
        self._as_stored(name, df).write.parquet(
            table_path(self.folder, name), mode="append"
        )

    def _append_batch(self, name: str, df: DataFrame, batch: str) -> None:
        _add_batch(self._as_stored(name, df), table_path(self.folder, name), batch)

    def _has_batch(self, name: str, batch: str) -> bool:
        return _commit_batch(self.spark, table_path(self.folder, name), batch)

    def _as_stored(self, name: str, df: DataFrame) -> DataFrame:
        files = list_child_names(self.spark, table_path(self.folder, name))
        exists = any(file.endswith(".parquet") for file in files)
        return conform_to_schema(df, self.read(name).schema) if exists else df


class CatalogWarehouse(Warehouse):
    """SQL tables in a database of the session's catalog, stored under ``location`` if given.

    Existing tables are replaced or reloaded via :meth:`publish`, with two exceptions: a table whose
    definition changes is briefly absent from the catalog, and a partitioned table is reloaded in
    place. To make those atomic for readers, publish through a
    :class:`~.released_views.VersionedView`.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        super().__init__(spark)
        self.database = database
        self.location = location
        self._staged: dict[str, _StagedRelease] = {}

    def read(self, name: str) -> DataFrame:
        # Another session may have published a release since the file listing was cached.
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def definition(self, name: str) -> dict:
        """Return the catalog metadata of a table or view, or an empty dict if it does not exist."""
        table = self.qualified(name)
        if not self.spark.catalog.tableExists(table):
            return {}
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0]
        )

    def publish(self, name: str, df: DataFrame) -> LoadReport:
        """Atomically replace an unpartitioned table's data, so readers see one complete release.

        The data is written once, to a new directory, and a single ``ALTER TABLE ... SET LOCATION``
        switches to it. A failed write changes nothing, and scans of the old release can continue.
        """
        if "partition_columns" in self.definition(name):
            raise ValueError(f"the partitions of {name} cannot be switched in one step")
        return self._load(self._publish, name, df)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        if not self._takes_files_of(name, df):
            return super().stage(name, df)
        start_time = time.monotonic()
        folder = create_temporary_folder(
            self.spark, self._release_home(name), str(time.time_ns())
        )
        df.write.parquet(folder, mode="append")
        staged_df = self.spark.read.schema(df.schema).parquet(folder)
        self._staged[name] = _StagedRelease(
            staged_df, folder, time.monotonic() - start_time
        )
        return staged_df

    def replace(
        self, name: str, df: DataFrame, row_count: int | None = None
    ) -> LoadReport:
        return self._load_staged(name, df, row_count) or super().replace(
            name, df, row_count
        )

    def reload(
        self, name: str, df: DataFrame, row_count: int | None = None
    ) -> LoadReport:
        return self._load_staged(name, df, row_count) or super().reload(
            name, df, row_count
        )

    def retired_releases(self, name: str) -> list[str]:
        """List the directories of superseded and failed releases, for the table owner to delete."""
        current_release = self.definition(name)["location"].rpartition("/")[2]
        folders = [self._first_folder(name), *self._releases(name)]
        return [
            f
            for f in folders
            if not f.endswith(f"/{current_release}") and list_child_names(self.spark, f)
        ]

    def replace_bucketed(
        self, name: str, df: DataFrame, keys: Sequence[str], num_buckets: int
    ) -> LoadReport:
        """Like ``replace``, but bucket by ``keys``, with one sorted file per bucket for joins."""
        key_list = ", ".join(map(quoted, keys))
        layout = f"CLUSTERED BY ({key_list}) SORTED BY ({key_list}) INTO {num_buckets} BUCKETS"
        repartitioned = df.repartition(num_buckets, *map(quoted, keys))
        return self._load(
            functools.partial(self._redefine, layout=layout), name, repartitioned
        )

    def _replace(self, name: str, df: DataFrame) -> None:
        metadata = self.definition(name)
        if not metadata:
            self._create_database()
            options = self._options(name)
            with _prepare_overwrite(df, options.get("path")) as prepared_df:
                prepared_df.write.saveAsTable(
                    self.qualified(name), "parquet", "overwrite", **options
                )
            return
        _reject_self_overwrite(df, metadata["location"])
        if self.read(name).dtypes == df.dtypes and "partition_columns" not in metadata:
            self._publish(name, df)
        else:
            self._redefine(name, df)

    def _reload(self, name: str, df: DataFrame) -> None:
        metadata = self.definition(name)
        if metadata and "partition_columns" not in metadata:
            _reject_self_overwrite(df, metadata["location"])
            self._publish(name, df)
        else:
            self._insert(name, df, overwrite=True)

    def _append(self, name: str, df: DataFrame) -> None:
        self._insert(name, df, overwrite=False)

    def _append_batch(self, name: str, df: DataFrame, batch: str) -> None:
        self._create_if_missing(name, df.schema)
        metadata = self.definition(name)
        is_partitioned_or_bucketed = (
            "partition_columns" in metadata or "num_buckets" in metadata
        )
        if is_partitioned_or_bucketed or metadata["provider"].lower() != "parquet":
            raise ValueError(f"batches need a plain Parquet table, which {name} is not")
        _add_batch(
            conform_to_schema(df, self.read(name).schema), metadata["location"], batch
        )
        self.spark.catalog.refreshTable(self.qualified(name))

    def _has_batch(self, name: str, batch: str) -> bool:
        folder = self.definition(name).get("location") or self._options(name).get(
            "path"
        )
        return bool(folder) and _commit_batch(self.spark, folder, batch)

    def _publish(self, name: str, df: DataFrame) -> None:
        table = self.qualified(name)
        folder = self._write_release(name, df, f"LIKE {table}")
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_string_literal(folder)}")

    def _load_staged(
        self, name: str, df: DataFrame, row_count: int | None
    ) -> LoadReport | None:
        """Publish the files of ``df`` if they were staged for this table and remain compatible."""
        staged = self._staged.pop(name, None)
        if not (staged and staged.rows is df and self._takes_files_of(name, df)):
            return None
        start_time = time.monotonic() - staged.seconds
        self._publish_staged(name, staged)
        report = LoadReport(
            name,
            df.count() if row_count is None else row_count,
            time.monotonic() - start_time,
        )
        log.info("%s", report)
        return report

    def _publish_staged(self, name: str, staged: _StagedRelease) -> None:
        table = self.qualified(name)
        keep_temporary_folder(self.spark, staged.folder)
        create_marker(self.spark, f"{staged.folder}/{_WRITE_COMPLETE_MARKER}")
        self._create_if_missing(name, staged.rows.schema)
        self.spark.sql(
            f"ALTER TABLE {table} SET LOCATION {sql_string_literal(staged.folder)}"
        )

    def _takes_files_of(self, name: str, df: DataFrame) -> bool:
        """Return whether plain Parquet files of ``df`` can be published without a rewrite."""
        metadata = self.definition(name)
        if not metadata:
            return self.spark.catalog.databaseExists(quoted(self.database))
        options = metadata.get("storage_properties", {}).keys() - {"path"}
        has_custom_layout = (
            options or {"partition_columns", "num_buckets"} & metadata.keys()
        )
        is_plain_parquet = (
            metadata.get("provider", "").lower() == "parquet" and not has_custom_layout
        )
        return is_plain_parquet and self.read(name).schema == df.schema.toNullable()

    def _redefine(self, name: str, df: DataFrame, layout: str = "") -> None:
        self._create_database()
        table = self.qualified(name)
        definition = f"({df.schema.toDDL()}) USING parquet {layout}"
        folder = self._write_release(name, df, definition)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {table} {definition} LOCATION {sql_string_literal(folder)}"
        )

    def _write_release(self, name: str, df: DataFrame, definition: str) -> str:
        """Write a new release via a staging table with ``definition``, and return its directory."""
        folder = f"{self._release_home(name)}/{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        staging_table = self.qualified(f"release_{uuid.uuid4().hex}")
        self.spark.sql(
            f"CREATE TABLE {staging_table} {definition} LOCATION {sql_string_literal(folder)}"
        )
        try:
            conform_to_schema(
                df, self.spark.table(staging_table).schema
            ).write.insertInto(staging_table)
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")
        create_marker(self.spark, f"{folder}/{_WRITE_COMPLETE_MARKER}")
        return folder

    def _insert(self, name: str, df: DataFrame, *, overwrite: bool) -> None:
        table = self.qualified(name)
        self._create_if_missing(name, df.schema)
        conform_to_schema(df, self.spark.table(table).schema).write.insertInto(
            table, overwrite
        )

    def _create_if_missing(self, name: str, schema: StructType) -> None:
        table = self.qualified(name)
        if not self.spark.catalog.tableExists(table):
            self._create_database()
            options = self._options(name)
            self.spark.catalog.createTable(
                table, source="parquet", schema=schema, **options
            )

    def _create_database(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}")

    def _options(self, name: str) -> dict[str, str]:
        """Return options that point an unregistered table at its latest complete release."""
        if not self.location:
            return {}
        complete_releases = [
            f
            for f in self._releases(name)
            if _WRITE_COMPLETE_MARKER in list_child_names(self.spark, f)
        ]
        return {"path": max(complete_releases, default=self._first_folder(name))}

    def _releases(self, name: str) -> list[str]:
        releases_dir = self._release_home(name)
        return [
            f"{releases_dir}/{release}"
            for release in list_child_names(self.spark, releases_dir)
        ]

    def _release_home(self, name: str) -> str:
        return f"{self._first_folder(name).removesuffix('.parquet')}.releases"

    def _first_folder(self, name: str) -> str:
        if self.location:
            return table_path(self.location, name)
        return f"{self.spark.catalog.getDatabase(self.database).locationUri}/{name.lower()}"


def copy_tables(
    source: Warehouse, target: Warehouse, names: Iterable[str]
) -> list[LoadReport]:
    """Copy tables in full with their source schemas, replacing any existing copies."""
    return [target.replace(name, source.read(name)) for name in names]


def copy_in_parts(
    source: Warehouse,
    target: Warehouse,
    name: str,
    split_column: str,
    num_partitions: int,
) -> LoadReport:
    """Copy a table, which needs no key, reading ranges of a numeric or date column in parallel."""
    if num_partitions < 1:
        raise ValueError("a table is read in at least one part")
    return target.replace(
        name, source.read_in_parts(name, split_column, num_partitions)
    )


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[CatalogWarehouse]:
    """Create an empty temporary database and drop it from the catalog on exit.

    Its data files, and any DataFrames read from them, remain valid until the application ends.
    """
    database = f"reelgauge_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{home}}",
        home=create_scratch_dir(spark, "home"),
    )
    try:
        yield CatalogWarehouse(spark, database, create_scratch_dir(spark, "tables"))
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def create_scratch_warehouse(spark: SparkSession) -> FolderWarehouse:
    """Create an empty warehouse in a scratch directory that is kept until the application ends."""
    return FolderWarehouse(spark, create_scratch_dir(spark, "tables"))


def get_split_columns(table: DataFrame, column: str) -> list[str]:
    """A numeric or date column as the table spells it, followed by the other numeric columns."""
    numeric_columns, date_columns = (
        [field.name for field in table.schema if isinstance(field.dataType, data_type)]
        for data_type in (NumericType, DateType)
    )
    if not (
        matches := [
            name
            for name in numeric_columns + date_columns
            if name.lower() == column.lower()
        ]
    ):
        raise ValueError(f"the table has no numeric or date column {column}")
    return matches + [name for name in numeric_columns if name not in matches]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` with ``schema`` by column name and type. Raise if it has extra columns."""
    extra_columns = {name.lower() for name in df.columns} - {
        name.lower() for name in schema.names
    }
    if extra_columns:
        raise ValueError(f"the table has no column {', '.join(sorted(extra_columns))}")
    return df.to(schema)


def _add_batch(df: DataFrame, table_folder: str, batch: str) -> None:
    """Write a batch to a hidden staging path, mark it complete, and move it into the table."""
    staging_path = _batch_staging_path(table_folder, batch)
    df.write.parquet(staging_path, mode="overwrite")
    create_marker(df.sparkSession, f"{staging_path}/{_WRITE_COMPLETE_MARKER}")
    _commit_batch(df.sparkSession, table_folder, batch)


def _commit_batch(spark: SparkSession, table_folder: str, batch: str) -> bool:
    staging_path = _batch_staging_path(table_folder, batch)
    if is_complete := _WRITE_COMPLETE_MARKER in list_child_names(spark, staging_path):
        move_staged_files(spark, staging_path, table_folder)
    return is_complete


def _batch_staging_path(table_folder: str, batch: str) -> str:
    return f"{table_folder}/_batches/batch-{quote(batch, safe='')}"


def _prepare_overwrite(
    df: DataFrame, path: str | None
) -> AbstractContextManager[DataFrame]:
    """Materialize ``df`` if ``path`` has files, since Spark deletes them before computing rows."""
    if not path or not list_child_names(df.sparkSession, path):
        return nullcontext(df)
    _reject_self_overwrite(df, path)
    return materialized(df)


def _reject_self_overwrite(df: DataFrame, path: str) -> None:
    """Raise if ``df`` reads from ``path``: a write that changes its input cannot be retried."""
    if reads_from(df, path):
        raise ValueError(f"cannot replace {path} with rows that are read from it")
