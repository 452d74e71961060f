"""Queries over the scraped wiki pages in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, map_keys, sort_array

from reelgauge.functions.dates import date_form, first_date
from reelgauge.functions.durations import minutes
from reelgauge.functions.json_text import serialize_json
from reelgauge.functions.money import dollars
from reelgauge.functions.records import as_string
from reelgauge.operators.ordering import preview, slice_rows
from reelgauge.operators.records import drop_sparse_fields, field_sparsity, profile_keys
from reelgauge.plans.wiki import audits, films, load
from reelgauge.plans.wiki.fields import field_value
from reelgauge.scratch import materialize
from reelgauge.sources.json_records import (
    parse_records,
    read_records,
    unwrap_numbers,
    wrap_numbers,
)
from reelgauge.sources.tables import read_table, table_path
from reelgauge.sources.warehouse import create_scratch_warehouse


def wiki_films_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each film's first page with standardized, typed fields for the catalogue join."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace("wiki_films", films.clean_films(_records(spark, data_dir)))
    return warehouse.read("wiki_films").drop("other_fields")


def wiki_film_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record as kept (the first page of a film) or with its rejection reason."""
    return films.classify_film_records(_records(spark, data_dir))


def wiki_selection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records removed by each film selection filter, and the records kept."""
    return (
        wiki_film_selection(spark, data_dir)
        .groupBy("verdict")
        .agg(
            F.count("*").alias("record_count"), F.count("imdb_id").alias("with_film_id")
        )
    )


def wiki_fields_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source key of each standard field, since pages use different aliases for it."""
    return films.merge_field_aliases(_records(spark, data_dir))


def wiki_alternate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each page's sparse foreign and alternate title keys into a single array."""
    return films.extract_alternate_titles(_records(spark, data_dir))


def alternate_title_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that use each alternate-title key, to audit the key's values."""
    return audits.explode_alternate_titles(_records(spark, data_dir))


def wiki_sparse_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the film records without their sparse fields and return null counts per field."""
    records_df = materialize(films.standardize_film_records(_records(spark, data_dir)))
    sparsity_df = field_sparsity(records_df)
    create_scratch_warehouse(spark).replace(
        "film_records", drop_sparse_fields(records_df, sparsity_df)
    )
    return sparsity_df


def wiki_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records as a wide table and return its non-null cells."""
    warehouse = create_scratch_warehouse(spark)
    load.write_wide_table(_records(spark, data_dir), warehouse)
    return load.read_wide_cells(warehouse)


def box_office_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's raw box office text and the parsed dollar amount."""
    text_df = audits.extract_field_text(_records(spark, data_dir), "Box office")
    return text_df.withColumn("box_office", dollars(col("raw_text")))


def budget_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's raw budget text and the parsed dollar amount, ignoring citations."""
    text_df = audits.extract_field_text(_records(spark, data_dir), "Budget")
    return text_df.withColumn("budget", dollars(col("raw_text"), skip_citations=True))


def release_dates_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's raw release date text, the matched format and the parsed date."""
    raw_text = col("raw_text")
    text_df = audits.extract_field_text(_records(spark, data_dir), "Release date")
    return text_df.withColumns(
        {"form": date_form(raw_text), "release_date": first_date(raw_text)}
    )


def misread_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List release dates whose day or month is lost when parsed with the four standard formats."""
    return audits.misread_release_dates(_records(spark, data_dir))


def running_times_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's raw running time text and the parsed duration in minutes."""
    text_df = audits.extract_field_text(_records(spark, data_dir), "Running time")
    return text_df.withColumn("running_time", minutes(col("raw_text")))


def wiki_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered JSON objects by file and position, quarantining malformed files."""
    files_df = read_table(spark, data_dir, "wiki_files")
    files_df = files_df.withColumn("file_text", wrap_numbers(col("file_text")))
    return load.ingest_records(
        files_df, quarantine=create_scratch_warehouse(spark)
    ).select(
        "file_id",
        "pos",
        sort_array(map_keys("record")).alias("field_names"),
        as_string(field_value("title")).alias("title"),
        unwrap_numbers(serialize_json(col("record"))).alias("record_json"),
    )


def wiki_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the keys of stored and delivered pages to detect schema drift, such as renames."""
    delivered_df = read_records(spark, table_path(data_dir, "wiki_files"))
    return audits.detect_key_drift(_records(spark, data_dir), delivered_df)


def wiki_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the pages by counting the value types under each key."""
    return profile_keys(_records(spark, data_dir))


def wiki_non_string_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find budget and box office values that are not strings, such as lists, numbers or objects."""
    return audits.find_non_string_money(_records(spark, data_dir))


def money_format_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the budget and box office values matched by each of the two money formats."""
    return audits.compute_money_coverage(_records(spark, data_dir))


def unmatched_money_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """List budget and box office values that match neither money format, to help add new ones."""
    return audits.find_unmatched_money(_records(spark, data_dir))


def running_time_format_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the running times matched by each known format."""
    return audits.compute_running_time_coverage(_records(spark, data_dir))


def unmatched_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """List running times that are not in the "102 minutes" format, to help add new formats."""
    return audits.find_unusual_running_times(_records(spark, data_dir))


def wiki_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per language or exact list of languages."""
    return audits.count_languages(_records(spark, data_dir))


def wiki_records_preview(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the first and last ``count`` raw records, for inspection before cleaning."""
    return preview(read_table(spark, data_dir, "wiki_records"), "record_no", count)


def wiki_records_middle(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the middle ``count`` records of the file, which a head/tail preview would miss."""
    records_df = read_table(spark, data_dir, "wiki_records")
    start = max(records_df.count() - count, 0) // 2
    # Sort only the record numbers, then fetch the text for the few selected records.
    middle_df = slice_rows(
        records_df.select("record_no"), ["record_no"], start, start + count
    )
    record_numbers = [row.record_no for row in sorted(middle_df.collect())]
    position = array_position(
        lit(record_numbers).cast("array<bigint>"), col("record_no")
    )
    selected_df = records_df.filter(col("record_no").isin(record_numbers))
    return selected_df.select((position + (start - 1)).alias("pos"), "*")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(read_table(spark, data_dir, "wiki_records"))
