"""Full load of a catalogue export of any size, with rows numbered in file order."""

from pyspark.sql import SparkSession

from reelgauge.sources.csv_records import read_numbered_csv
from reelgauge.sources.tables import CATALOGUE_COLUMNS
from reelgauge.sources.warehouse import LoadReport, Warehouse

DUMP_TABLE = "catalogue_dump"


def ingest_catalogue_dump(
    spark: SparkSession, path: str, warehouse: Warehouse, table_name: str = DUMP_TABLE
) -> LoadReport:
    """Overwrite a table with all records of a CSV file, as a position ``pos`` and string columns.

    A single file is read in parallel, and multiple files are concatenated in path order. A file
    that ends inside a quoted field is truncated and fails the job before the table is modified.
    """
    return warehouse.replace(
        table_name, read_numbered_csv(spark, path, CATALOGUE_COLUMNS)
    )
