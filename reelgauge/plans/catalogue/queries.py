"""Queries over the film catalogue in a data directory."""

import functools

from pyspark.sql import DataFrame, SparkSession

from reelgauge.operators.ordering import preview
from reelgauge.operators.profile import (
    estimate_cardinalities,
    infer_text_types,
    value_counts,
)
from reelgauge.operators.sampling import sample_rows
from reelgauge.plans.catalogue import clean, nested, repair, upsert
from reelgauge.sources.csv_records import read_by_header
from reelgauge.sources.incremental import create_scratch_incremental_tables
from reelgauge.sources.tables import CATALOGUE_COLUMNS, read_table, table_path
from reelgauge.sources.warehouse import create_scratch_warehouse


def catalogue_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows cast to their types. A malformed id, budget or date is an error."""
    return clean.clean_catalogue(read_table(spark, data_dir, "catalogue"))


def catalogue_corrupt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the rows corrupted by a stray line break."""
    quarantine = create_scratch_warehouse(spark)
    corrupt_df = clean.filter_corrupt_rows(read_table(spark, data_dir, "catalogue"))
    quarantine.replace("corrupt_catalogue_rows", corrupt_df)
    return quarantine.read("corrupt_catalogue_rows")


def catalogue_rows_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with its split rows merged back together."""
    return repair.repair_split_rows(read_table(spark, data_dir, "catalogue"))


def catalogue_nested_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the genre, company, country, language and collection tables and return their union."""
    warehouse = create_scratch_warehouse(spark)
    nested.load_nested_tables(read_table(spark, data_dir, "catalogue"), warehouse)
    return functools.reduce(DataFrame.union, map(warehouse.read, nested.CODE_KEYS))


def catalogue_type_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the casts, returning each malformed value and whether it would fail a load."""
    return clean.find_type_failures(read_table(spark, data_dir, "catalogue"))


def catalogue_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and numeric values in each string column to infer its type."""
    return infer_text_types(read_table(spark, data_dir, "catalogue").drop("row_no"))


def catalogue_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to identify likely keys (high) and flags (low)."""
    return estimate_cardinalities(
        read_table(spark, data_dir, "catalogue").drop("row_no")
    )


def catalogue_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ``adult``, ``video`` and language values by frequency to expose inconsistent spellings."""
    columns = ["adult", "video", "original_language"]
    return value_counts(read_table(spark, data_dir, "catalogue"), columns)


def catalogue_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first and last rows in file order, where export errors are easiest to spot."""
    return preview(read_table(spark, data_dir, "catalogue"), "row_no", count)


def catalogue_sample(
    spark: SparkSession, data_dir: str, count: int = 5, seed: int = 0
) -> DataFrame:
    """Return a random sample of rows that is reproducible for a given seed."""
    return sample_rows(read_table(spark, data_dir, "catalogue"), count, seed)


def catalogue_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all incoming CSV files into a common schema, mapping columns by header."""
    return _read_delivered_rows(spark, data_dir).drop("exported_at")


def catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the stored catalogue, upsert the incoming files and return the resulting table."""
    tables = create_scratch_incremental_tables(spark)
    upsert.initialize_catalogue(tables, read_table(spark, data_dir, "catalogue"))
    upsert.upsert_catalogue(tables, _read_delivered_rows(spark, data_dir))
    return tables.read(upsert.STORED_CATALOGUE).drop("exported_at")


def _read_delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_by_header(
        spark, table_path(data_dir, "catalogue_files"), CATALOGUE_COLUMNS
    )
