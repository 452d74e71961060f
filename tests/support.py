"""Test helpers for building small tables and comparing results."""

import datetime as dt
import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Row
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelgauge.session import GROUP_LIMIT_SETTING
from reelgauge.sources.json_records import parse_records
from reelgauge.sources.tables import (
    CATALOGUE_SCHEMA,
    DELIVERIES_SCHEMA,
    SCHEMAS,
    WIKI_RECORDS_SCHEMA,
    table_path,
)

FILES_PER_TABLE = 3

# Force large-data query plans on small tables: salted keys, split groups and no broadcast joins.
LARGE_DATA_SETTINGS = {
    GROUP_LIMIT_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_records_df(spark, *records):
    """Parse dicts or raw strings into a DataFrame of records numbered from 1."""
    texts = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    return parse_records(make_df(spark, WIKI_RECORDS_SCHEMA, enumerate(texts, 1)))


def page(number, **fields):
    """Return a minimal film page record for the given IMDb number, plus any extra fields."""
    return {"Directed by": "A. Maker", "imdb_link": f"/title/tt{number:07d}/", **fields}


def catalogue(spark, *rows):
    """Build a catalogue DataFrame with rows numbered from 1 and `adult` defaulting to "False"."""
    numbered_rows = [
        {"row_no": n, "adult": "False", **row} for n, row in enumerate(rows, 1)
    ]
    return make_df(spark, CATALOGUE_SCHEMA, numbered_rows)


def make_delivery(file_id, text, name=None, day=1):
    return (file_id, name or f"file_{file_id}", dt.datetime(2018, 1, day), text)


def make_deliveries_df(spark, *files):
    return make_df(spark, DELIVERIES_SCHEMA, files)


def write_tables(folder, **rows_by_table):
    """Write all tables to `folder` as Parquet and return its path. Unspecified tables are empty."""
    for name, schema in SCHEMAS.items():
        rows = list(rows_by_table.get(name, []))
        path = Path(table_path(str(folder), name))
        path.mkdir(parents=True)
        for part in range(FILES_PER_TABLE if rows else 1):
            table = make_arrow_table(schema, rows[part::FILES_PER_TABLE])
            pq.write_table(table, path / f"part-{part}.parquet")
    return str(folder)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def collect_rows(result):
    """Convert a DataFrame, Arrow table or list to a list of tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return [_normalize_value(row) for row in result]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results as a list."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [
        result
        for (result,) in collect_rows(df.select(function(col("value")).alias("result")))
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (Row, tuple)):
        return tuple(map(_normalize_value, value))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(one, (tuple, list)) and isinstance(other, (tuple, list)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    return one == other
