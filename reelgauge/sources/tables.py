"""Schemas and directory layout of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TEXT_ARRAY = ArrayType(StringType())
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of ``base`` if given."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


CATALOGUE_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)

WIKI_RECORDS_SCHEMA = build_schema(record_no=LONG, record_json=TEXT)
CATALOGUE_SCHEMA = build_schema(row_no=LONG, **dict.fromkeys(CATALOGUE_COLUMNS, TEXT))
RATINGS_SCHEMA = build_schema(
    user_id=LONG, movie_id=LONG, rating=DOUBLE, epoch_seconds=LONG
)
DELIVERIES_SCHEMA = build_schema(
    file_id=LONG, file_name=TEXT, exported_at=TIMESTAMP, file_text=TEXT
)
MEASUREMENT_SCHEMA = build_schema(
    id=LONG, station=TEXT, obs_date=DATE, prcp=DOUBLE, tobs=DOUBLE
)
STATION_SCHEMA = build_schema(
    id=LONG,
    station=TEXT,
    station_name=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    elevation=DOUBLE,
)

SCHEMAS = {
    "wiki_records": WIKI_RECORDS_SCHEMA,
    "catalogue": CATALOGUE_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "wiki_files": DELIVERIES_SCHEMA,
    "catalogue_files": DELIVERIES_SCHEMA,
    "rating_files": DELIVERIES_SCHEMA,
    "measurement": MEASUREMENT_SCHEMA,
    "station": STATION_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``. It may be a Parquet file or a directory of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
