"""Tests for partitioned reads, statistics and write retries, using an embedded database (no open port)."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql.functions import spark_partition_id
from reelgauge.sources.key_ranges import (
    compute_equi_depth_splits,
    build_range_predicates,
)
from reelgauge.sources.warehouse import create_scratch_warehouse
from tests.support import assert_same_rows, make_df

READINGS = [("a", 1), ("a", 2), ("a", None), ("A", 5), ("a ", 7), ("", None), (None, 9)]
READINGS.append(("a" + " " * 11, 8))
EXPECTED_STATS = [
    ("a", 3, 2, 1, 1.5, 2),
    ("A", 1, 1, 5, 5.0, 5),
    ("a ", 1, 1, 7, 7.0, 7),
    ("a" + " " * 11, 1, 1, 8, 8.0, 8),
    ("", 1, 0, None, None, None),
]
VARCHAR_KEY_OPTIONS = {"createTableColumnTypes": "station VARCHAR(20)"}


def assert_balanced_partitions(warehouse, rows, column, num_partitions):
    partitioned_df = warehouse.read_in_parts("readings", column, num_partitions)
    assert_same_rows(partitioned_df, rows)
    sizes = [
        size
        for _, size in partitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        len(sizes) == num_partitions and max(sizes) <= 1.5 * len(rows) / num_partitions
    )


def test_file_read_splits_hot_key_when_only_string_columns_differ(spark):
    warehouse = create_scratch_warehouse(spark)
    rows = [(f"station {n}", 70) for n in range(600)]
    warehouse.replace(
        "readings", make_df(spark, "`the station` string, degrees int", rows)
    )
    assert_balanced_partitions(warehouse, rows, "degrees", 4)
    with pytest.raises(ValueError, match="no numeric or date column"):
        warehouse.read_in_parts("readings", "the station", 4)


@pytest.mark.parametrize("parts", [1, 2, 7, 40])
@pytest.mark.parametrize(
    "value",
    [
        "n",
        "5",
        "NULL::INT",
        "1::BIGINT << (n % 63)",
        "if(n % 3 = 0, NULL, n // 900)",
        "pow(10, n % 600 - 300)",
        "(n / 7)::DECIMAL(9, 2)",
        "DATE '0001-01-01' + if(n % 2 = 0, 0, n * n // 5)::INT",
        "['nan', 'inf', '-inf', n::VARCHAR][least(n + 1, 4)]::DOUBLE",
    ],
)
def test_partitions_are_balanced_and_cover_each_row_exactly_once(value, parts):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE TABLE t AS SELECT {value} AS a, n FROM range(4000) r(n)")

        def run_query(statement):
            return conn.execute(statement).fetchall()

        predicates = build_range_predicates(
            ["a", "n"], compute_equi_depth_splits(run_query, "t", ["a", "n"], parts)
        )
        partitions = [
            run_query(f"SELECT n FROM t WHERE {predicate}") for predicate in predicates
        ]
    assert sorted(n for partition in partitions for (n,) in partition) == list(
        range(4000)
    )
    assert len(partitions) <= parts and max(map(len, partitions)) <= 1.5 * 4000 / parts
