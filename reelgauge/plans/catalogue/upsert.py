"""Upsert of incoming files into the stored catalogue, keeping the latest export for each id."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, struct

from reelgauge.operators.joins import lookup_join
from reelgauge.plans.catalogue.clean import is_corrupt
from reelgauge.scratch import materialize
from reelgauge.sources.incremental import ChangeSet, IncrementalTables, TableSpec
from reelgauge.sources.tables import (
    CATALOGUE_COLUMNS,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)

_ROW_SCHEMA = build_schema(
    **dict.fromkeys(CATALOGUE_COLUMNS, TEXT), file_id=LONG, exported_at=TIMESTAMP
)

STORED_CATALOGUE = TableSpec("catalogue", _ROW_SCHEMA, keys=("id",), repeated_keys=True)
REJECTED_ROWS = TableSpec(
    "rejected_catalogue_rows", _ROW_SCHEMA, keys=("file_id",), repeated_keys=True
)


class CatalogueUpdate(NamedTuple):
    """The rows to upsert, the stored versions of the incoming ids, and the rejected rows."""

    winners: DataFrame
    stored: DataFrame
    rejected: DataFrame


def build_initial_catalogue_change(catalogue_df: DataFrame) -> ChangeSet:
    """Build the change set for the initial load. Any incoming file takes precedence over it."""
    null_file_metadata = {
        "file_id": lit(None).cast(LONG),
        "exported_at": lit(None).cast(TIMESTAMP),
    }
    return ChangeSet(STORED_CATALOGUE, catalogue_df.withColumns(null_file_metadata))


def initialize_catalogue(tables: IncrementalTables, catalogue_df: DataFrame) -> None:
    """Write the initial catalogue if the table does not exist yet."""
    if not tables.exists(STORED_CATALOGUE):
        tables.commit(build_initial_catalogue_change(catalogue_df))


def upsert_catalogue(tables: IncrementalTables, incoming_df: DataFrame) -> None:
    """Upsert the records of incoming files, as returned by ``read_by_header``.

    The operation is idempotent and independent of file order.
    """
    update = build_catalogue_update(tables, incoming_df)
    tables.commit(
        ChangeSet(STORED_CATALOGUE, update.winners),
        ChangeSet(REJECTED_ROWS, update.rejected),
    )


def merge_catalogue(catalogue_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the string columns as they would be after an upsert, without writing a table."""
    accepted_df = materialize(incoming_df.filter(~_is_rejected()))
    latest_files_df = materialize(_latest_file_per_id(accepted_df))
    unchanged_df = lookup_join(
        catalogue_df, latest_files_df.select("id"), ["id"], "anti"
    )
    upserts_df = accepted_df.join(latest_files_df, ["id", "file_id"], "semi")
    return unchanged_df.select(*CATALOGUE_COLUMNS).union(
        upserts_df.select(*CATALOGUE_COLUMNS)
    )


def build_catalogue_update(
    tables: IncrementalTables, incoming_df: DataFrame
) -> CatalogueUpdate:
    """Determine which incoming rows to upsert into the stored catalogue and which to reject.

    Rows with a null id or a corrupt ``adult`` flag are rejected. For each remaining id, the rows
    from the latest export replace all stored rows, unless the stored rows are newer.
    """
    incoming_df = materialize(incoming_df)
    accepted_df = incoming_df.filter(~_is_rejected())
    version_cols = ["id", "exported_at", "file_id"]
    stored_df = tables.read(STORED_CATALOGUE, only=accepted_df)
    stored_df = materialize(stored_df.select(*version_cols, "imdb_id").distinct())

    # Ties go to the incoming rows: they either replay the stored rows or arrived later.
    stored_versions_df = stored_df.filter("file_id IS NOT NULL").select(*version_cols)
    latest_files_df = materialize(
        _latest_file_per_id(accepted_df.select(*version_cols).union(stored_versions_df))
    )
    # Both sides are materialized, so Spark knows their sizes and can handle skewed ids itself.
    upserts_df = accepted_df.join(latest_files_df, ["id", "file_id"], "semi")
    return CatalogueUpdate(upserts_df, stored_df, incoming_df.filter(_is_rejected()))


def _is_rejected() -> Column:
    return isnull("id") | is_corrupt()


def _latest_file_per_id(versions_df: DataFrame) -> DataFrame:
    latest_version = F.max(struct("exported_at", "file_id"))
    return versions_df.groupBy("id").agg(latest_version["file_id"].alias("file_id"))
