"""Zero-downtime publishing for tables that are partitioned or whose schema changes.

``ALTER TABLE ... SET LOCATION`` updates neither partitions nor columns. Instead, each release is
an ordinary external Parquet table that readers query through a view. A single ``ALTER VIEW``
switches them to the next release, whatever its definition, and partition pruning still applies.
"""

import re
import time
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelgauge.functions.expressions import quoted, sql_string_literal
from reelgauge.sources.warehouse import CatalogWarehouse, conform_to_schema

# Spark's placeholder for a null or empty value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A partition's values, as they appear in its directory names.
_Partition = tuple[str, ...]


class VersionedView:
    """A catalog view that always points to one complete release.

    A failed or interrupted write does not affect readers, and running scans of an earlier release
    can continue. Only one job at a time may publish to a view.
    """

    def __init__(self, warehouse: CatalogWarehouse, name: str):
        self.place, self.name = warehouse, name.lower()
        self._spark = warehouse.spark
        self._release_name = re.compile(
            rf"{re.escape(self.name)}_release_\d+_[0-9a-f]{{8}}"
        )

    def read(self) -> DataFrame:
        """Read the live release. Partition columns come last."""
        return self.place.read(self.name)

    def live_release(self) -> str | None:
        """Return the name of the table the view points to, or None before the first release."""
        if not (definition := self.place.definition(self.name)):
            return None
        if not (match := self._release_name.search(definition.get("view_text", ""))):
            raise ValueError(f"{self.name} exists, but is no view of a release")
        return match[0]

    def releases(self) -> list[str]:
        """List all complete releases still in the catalog, oldest first."""
        if not self._spark.catalog.databaseExists(self.place.database):
            return []
        tables = self._spark.sql(
            f"SHOW TABLES IN {quoted(self.place.database)}"
        ).collect()
        return sorted(
            filter(self._release_name.fullmatch, (table.tableName for table in tables))
        )

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` once as a release with any schema, switch to it, and return its name."""
        # Fail before writing any data if the name belongs to another table or view.
        self.live_release()
        return self._release(df, partition_by, earlier={})

    def replace_partitions(self, df: DataFrame) -> str:
        """Publish a release that overwrites only the partitions present in ``df``.

        These partitions are replaced atomically. The others are not copied: the new release
        references their existing directories. ``df`` may be derived from the view itself.
        """
        current_release = self.live_release()
        if not current_release or not (
            partition_by := self._partition_columns(current_release)
        ):
            raise ValueError(f"{self.name} has no partitioned release")
        df = conform_to_schema(df, self.place.read(current_release).schema)
        return self._release(df, partition_by, self._folders(current_release))

    def switch_to(self, release: str) -> None:
        """Point the view at one of :meth:`releases`, for example to roll back. No data is moved."""
        if release not in self.releases():
            raise ValueError(f"{release} is no release of {self.name}")
        # CREATE OR REPLACE would drop the view first.
        command = "ALTER" if self.live_release() else "CREATE"
        view = self.place.qualified(self.name)
        table = self.place.qualified(release)
        self._spark.sql(f"{command} VIEW {view} AS SELECT * FROM {table}")

    def retired_folders(self) -> list[str]:
        """List the directories used only by non-live releases, for their owner to delete.

        An earlier release's root directory may still contain partitions of the live release.
        """
        paths_by_release = {
            release: set(self._folders(release).values()) for release in self.releases()
        }
        return sorted(
            set().union(*paths_by_release.values())
            - paths_by_release.get(self.live_release(), set())
        )

    def _release(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        earlier: Mapping[_Partition, str],
    ) -> str:
        """Write a staging table, rename it to a release once complete, and switch the view to it."""
        release = f"{self.name}_release_{time.time_ns()}_{uuid.uuid4().hex[:8]}"
        staging_name = f"draft_{uuid.uuid4().hex}"
        staging_table = self.place.qualified(staging_name)
        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self.place.database)}")
        if partition_by:
            # Rebalancing writes each small partition as one file and splits large ones across tasks.
            df = df.hint("rebalance", *(col(quoted(name)) for name in partition_by))
        try:
            release_path = f"{self._home()}/{self.name}.released/{release}"
            df.write.partitionBy(*partition_by).saveAsTable(
                staging_table, "parquet", path=release_path
            )
            unchanged_partitions = (
                earlier.keys() - self._folders(staging_name).keys() if earlier else ()
            )
            if clauses := [
                _partition_clause(partition_by, partition, earlier[partition])
                for partition in unchanged_partitions
            ]:
                self._spark.sql(f"ALTER TABLE {staging_table} ADD {' '.join(clauses)}")
            self._spark.sql(
                f"ALTER TABLE {staging_table} RENAME TO {self.place.qualified(release)}"
            )
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        self.switch_to(release)
        return release

    def _folders(self, table: str) -> dict[_Partition, str]:
        depth = len(self._partition_columns(table))
        paths = {
            unquote(file.rpartition("/")[0])
            for file in self.place.read(table).inputFiles()
        }
        return {tuple(path.rsplit("/", depth)[1:]): path for path in paths}

    def _partition_columns(self, table: str) -> list[str]:
        return self.place.definition(table).get("partition_columns", [])

    def _home(self) -> str:
        if self.place.location:
            return self.place.location.rstrip("/")
        return self._spark.catalog.getDatabase(self.place.database).locationUri


def _partition_clause(columns: Sequence[str], partition: _Partition, path: str) -> str:
    values = (unquote(name.partition("=")[2]) for name in partition)
    literals = (
        "NULL" if value == _NULL_PARTITION else sql_string_literal(value)
        for value in values
    )
    spec = ", ".join(
        f"{quoted(column)} = {literal}" for column, literal in zip(columns, literals)
    )
    return f"PARTITION ({spec}) LOCATION {sql_string_literal(path)}"
