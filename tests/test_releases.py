"""Tests for atomic table publishing, release diffs and bucketed joins."""

import math
import threading
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id

from reelgauge.operators.differences import compare_versions
from reelgauge.plans.movies import queries as movies
from reelgauge.sources.bucketed import BucketedPair
from reelgauge.sources.releases import publish_release
from reelgauge.sources.warehouse import CatalogWarehouse, scratch_database
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows


@pytest.fixture
def live(spark, tmp_path):
    with scratch_database(spark) as scratch:
        yield CatalogWarehouse(spark, scratch.database, str(tmp_path / "it's live"))


def make_release_df(spark, release_number):
    return spark.range(100, numPartitions=4).withColumn("number", lit(release_number))


def test_concurrent_reader_always_sees_one_complete_release(spark, live):
    live.replace("t", make_release_df(spark, 0))
    published = threading.Event()

    def poll_table():
        snapshots = set()
        while not published.is_set():
            counts = spark.table(f"{live.database}.t").groupBy("number").count()
            snapshots.add(tuple(map(tuple, counts.collect())))
        return snapshots

    with ThreadPoolExecutor() as pool:
        reader = pool.submit(poll_table)
        try:
            for number, write in enumerate(
                [live.publish, live.replace, live.reload], 1
            ):
                write("t", make_release_df(spark, number))
        finally:
            published.set()
    assert reader.result() and reader.result() <= {
        ((number, 100),) for number in range(4)
    }
    assert_same_rows(live.read("t"), make_release_df(spark, 3))


def test_publish_writes_once_and_keeps_previous_release_on_failure(
    spark, live, tmp_path
):
    live.replace("t", make_release_df(spark, 0))
    scan_in_progress = live.read("t")
    failing_df = make_release_df(spark, 1).filter(
        "id < 99 OR boolean(raise_error('made-up failure'))"
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        publish_release(live, "t", failing_df, "id")
    assert_same_rows(live.read("t"), make_release_df(spark, 0))

    report = publish_release(live, "t", make_release_df(spark, 1), "id")
    assert_same_rows(report, [(n, "changed", 1, 1, ["number"]) for n in range(100)])
    assert_same_rows(scan_in_progress, make_release_df(spark, 0))
    assert (
        sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
        )
        == 200
    )
    assert live.retired_releases("t") == [f"{live.location}/t.parquet"]
    assert [table.name for table in spark.catalog.listTables(live.database)] == ["t"]

    spark.sql(f"DROP TABLE {live.database}.t")
    live.append("t", make_release_df(spark, 2), "a batch")
    assert_same_rows(live.read("t").select("number").distinct(), [(1,), (2,)])


def test_partitioned_table_rejects_publish_and_stays_partitioned_on_reload(spark, live):
    make_release_df(spark, 0).write.saveAsTable(
        f"{live.database}.t", partitionBy="number"
    )
    with pytest.raises(ValueError, match="one step"):
        live.publish("t", make_release_df(spark, 1))
    live.reload("t", make_release_df(spark, 1))
    assert collect_rows(spark.sql(f"SHOW PARTITIONS {live.database}.t")) == [
        ("number=1",)
    ]


def test_compare_versions_reports_exact_differences(spark, either_plan):
    base_row = ("x", [], math.nan)
    cases = {
        "gone": ([base_row], [], "removed", []),
        "new": ([], [base_row] * 2, "added", []),
        "twice": ([base_row] * 2, [base_row] * 2, "unchanged", []),
        "repeated": ([base_row], [base_row] * 9, "changed", []),
        "swapped": (
            [("a", [], 1), ("b", [], 2)],
            [("a", [], 2), ("b", [], 1)],
            "changed",
            [],
        ),
        "spelled": (
            [("a", ["p", "q"], 1)],
            [("A", ["q", "p"], 1)],
            "changed",
            ["Z.z", "cells"],
        ),
        "many": (
            [("a", [], n) for n in range(9)],
            [("a", [], 0)],
            "changed",
            ["status"],
        ),
        None: ([(None, None, 1)], [("null", [], 1)], "changed", ["Z.z", "cells"]),
    }
    schema = "film string, cells string, `Z.z` array<string>, status double"
    old_df, new_df = (
        make_df(
            spark,
            schema,
            [(key, *row) for key, case in cases.items() for row in case[side]],
        )
        for side in (0, 1)
    )
    expected = [
        (key, case[2], len(case[0]), len(case[1]), case[3])
        for key, case in cases.items()
    ]
    assert_same_rows(compare_versions(old_df, new_df, "film"), expected)


@pytest.mark.parametrize(
    "query", [movies.movies_from_buckets, movies.rated_movies_from_buckets]
)
def test_bucketed_film_tables_join_without_shuffle(spark, awkward_dir, query):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_skewed_key_is_spread_across_buckets(spark, live, large_data_plans):
    facts = spark.range(900, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 7, id) AS k", "id AS v"
    )
    lookup = spark.range(500).selectExpr("id AS k", "-id AS v")
    pair = BucketedPair(live, "facts", "names", ("k",))
    for num_buckets in (3, 8):
        pair.store(facts, lookup, num_buckets)
    joined = pair.join("left")
    assert joined.columns == [
        "k",
        "v",
        "v_lookup",
    ] and "Exchange" not in get_physical_plan(joined)
    assert_same_rows(joined, facts.join(lookup.toDF("k", "w"), "k", "left"))
    by_task = (
        joined.withColumn("task", spark_partition_id()).filter("k = 7").groupBy("task")
    )
    assert max(count for _, count in by_task.count().collect()) < 150
