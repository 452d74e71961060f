"""Ingest a wiki dump of any size, using file order to identify each film's first record."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, map_keys, sort_array

from reelgauge.functions.records import as_string
from reelgauge.plans.wiki.fields import field_value
from reelgauge.plans.wiki.films import classify_film_records
from reelgauge.sources.json_records import read_numbered_records
from reelgauge.sources.warehouse import LoadReport, Warehouse

DUMP_TABLE = "wiki_dump"


def ingest_wiki_dump(
    spark: SparkSession,
    path: str,
    layout: str,
    target: Warehouse,
    table_name: str = DUMP_TABLE,
) -> LoadReport:
    """Overwrite a table with one row per object in a JSON file; ``layout`` is 'array' or 'lines'.

    Each row holds the object's position ``pos``, sorted ``field_names``, ``title``, raw
    ``record_json``, ``imdb_id``, and the ``verdict`` from film classification. The file is read in
    parallel. Malformed JSON fails the job before the table is modified.
    """
    records = read_numbered_records(spark, path, layout).withColumnRenamed(
        "pos", "record_no"
    )
    classified = classify_film_records(
        records,
        sort_array(map_keys("record")).alias("field_names"),
        as_string(field_value("title")).alias("title"),
        col("record_json"),
    )
    return target.replace(table_name, classified.withColumnRenamed("record_no", "pos"))
