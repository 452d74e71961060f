"""Ingest scraped pages and write their records to a wide table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, left, lit, lower, regexp_replace

from reelgauge.operators.records import explode_fields, records_to_table
from reelgauge.scratch import materialize
from reelgauge.sources.json_records import (
    parse_array_files,
    get_readable_records,
    get_unreadable_files,
)
from reelgauge.sources.warehouse import Warehouse
from reelgauge.sources.wide_tables import (
    COLUMNS_PER_GROUP,
    read_cells,
    replace_wide_table,
)

WIDE_TABLE = "wiki_wide"
UNREADABLE_FILES_TABLE = "unreadable_wiki_files"


def ingest_records(raw_files: DataFrame, quarantine: Warehouse) -> DataFrame:
    """Parse JSON array files into records, listing unreadable files in the quarantine table."""
    return quarantine_unreadable_files(parse_array_files(raw_files), quarantine)


def quarantine_unreadable_files(
    parsed_files: DataFrame, quarantine: Warehouse
) -> DataFrame:
    """Overwrite the quarantine table with the unreadable files and return the readable records.

    Like :func:`ingest_records`, but for files that are already parsed.
    """
    parsed = materialize(parsed_files)
    quarantine.replace(UNREADABLE_FILES_TABLE, get_unreadable_files(parsed))
    return get_readable_records(parsed)


def write_wide_table(
    records: DataFrame, target: Warehouse, columns_per_group: int = COLUMNS_PER_GROUP
) -> None:
    """Write the records with one string column per key, plus a column-to-key mapping table.

    Column names are numbered because distinct keys can collide once sanitized.
    """
    sanitized_name = left(regexp_replace(lower("value"), "[^a-z0-9]+", "_"), lit(48))
    replace_wide_table(
        target,
        WIDE_TABLE,
        explode_fields(records).select("field"),
        format_string("c%d_%s", "pos", sanitized_name),
        lambda _, key_by_column: records_to_table(
            records, key_by_column, keep=["record_no"]
        ),
        columns_per_group,
    )


def read_wide_cells(warehouse: Warehouse) -> DataFrame:
    """Read the wide table's non-null cells as ``record_no``, ``field`` and ``cell_text``."""
    cells = read_cells(warehouse, WIDE_TABLE, "string").filter("cell IS NOT NULL")
    return cells.selectExpr("record_no", "value AS field", "cell AS cell_text")
