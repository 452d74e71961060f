"""Compare the generic operators with brute force under both small-data and large-data plans."""

import collections
import datetime as dt
import math
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import (
    col,
    desc,
    equal_null,
    greatest,
    lit,
    spark_partition_id,
)

from reelgauge.operators.casting import cast_lenient, cast_strict
from reelgauge.operators.clipping import clip_outliers
from reelgauge.operators.components import connected_components
from reelgauge.operators.histograms import compute_histograms
from reelgauge.operators.joins import (
    hot_keys,
    join_with_suffixes,
    lookup_join,
    repeated_lookups,
    tiled_join,
)
from reelgauge.operators.ordering import slice_rows, with_row_number
from reelgauge.operators.profile import (
    flag_constant_columns,
    drop_sparse_columns,
    value_counts,
)
from reelgauge.operators.rows import drop_rows_where, keep_first, trailing_days
from reelgauge.operators.sampling import sample_rows
from reelgauge.operators.statistics import describe
from reelgauge.session import GROUP_LIMIT_SETTING, session_settings
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
number_lists = st.lists(
    st.one_of(
        st.integers(-400, 400).map(lambda n: n / 4), st.sampled_from([None, math.nan])
    ),
    max_size=60,
)


def filter_finite(values):
    return [value for value in values if value is not None and math.isfinite(value)]


def make_values_df(spark, values):
    return make_df(spark, "value double", [(value,) for value in values])


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, either_plan, how, null_safe):
    df = make_df(
        spark, "key int, a int", [(1, 0)] * 40 + [(None, 1)] * 9 + [(2, 2), (3, 3)] * 2
    )
    lookup_df = make_df(
        spark, "key int, b int", [(1, 10), (2, 20), (4, 40), (None, 50)]
    )
    renamed_df = lookup_df.toDF("other", "b")
    condition = equal_null("key", "other") if null_safe else col("key") == col("other")
    expected = df.join(renamed_df, condition, how).drop("other")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how, null_safe=null_safe), expected
    )


def test_lookup_join_spreads_duplicate_rows_across_partitions(spark, large_data_plans):
    skewed_df = spark.range(3200, numPartitions=32).select((col("id") * 0).alias("key"))
    joined_df = lookup_join(
        skewed_df, spark.range(5).selectExpr("id AS key", "id AS b"), ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3200
    assert max(partition_sizes) <= 3200 / 3


def test_lookup_join_salt_is_independent_of_row_order(spark, large_data_plans):
    df = spark.range(400, numPartitions=8).withColumn("key", col("id") * 0)
    lookup_df = spark.range(5).toDF("key")
    original_df, reordered_df = (
        lookup_join(input_df, lookup_df, ["key"]).select("id", spark_partition_id())
        for input_df in (df, df.sortWithinPartitions(desc("id")))
    )
    assert_same_rows(reordered_df, original_df)


def test_small_table_has_no_hot_keys(spark):
    assert hot_keys(make_df(spark, "key int", [(1,)] * 50), ["key"]) == []


def test_lookup_join_rejects_mismatched_key_types_and_full_joins(spark):
    int_df = make_df(spark, "key int", [])
    long_df = make_df(spark, "key bigint", [])
    with pytest.raises(TypeError):
        lookup_join(int_df, long_df, ["key"])
    with pytest.raises(ValueError):
        lookup_join(int_df, int_df, ["key"], "full")


def test_join_with_suffixes_renames_only_shared_columns(spark):
    left = make_df(
        spark, "id int, title string, a int", [(1, "x", 5), (1, "y", 6), (None, "z", 7)]
    )
    right = make_df(spark, "id int, title string", [(1, "w"), (None, "v")])
    joined_df = join_with_suffixes(left, right, ["id"], ("_l", "_r"))
    assert joined_df.columns == ["id", "title_l", "a", "title_r"]
    assert_same_rows(joined_df, [(1, "x", 5, "w"), (1, "y", 6, "w")])


def test_keep_first_keeps_whole_rows_and_groups_null_keys(spark):
    rows = [("a", 1, "late"), ("a", 0, None), (None, 3, "late"), (None, 2, "early")]
    df = make_df(spark, "key string, pos int, text string", rows).repartition(3)
    assert_same_rows(
        keep_first(df, ["key"], ["pos"]), [("a", 0, None), (None, 2, "early")]
    )


def test_drop_rows_where_keeps_rows_when_condition_is_null(spark):
    filtered_df = drop_rows_where(
        make_values_df(spark, [1.0, 2.0, None]), col("value") > 1
    )
    assert_same_rows(filtered_df, [(1.0,), (None,)])


def test_trailing_days_includes_the_cutoff_and_has_no_upper_bound(spark):
    days = [
        (dt.date(2016, 8, 22),),
        (dt.date(2016, 8, 23),),
        (dt.date(2017, 9, 1),),
        (None,),
    ]
    df = make_df(spark, "day date", days)
    assert_same_rows(trailing_days(df, "day", 365, dt.date(2017, 8, 23)), days[1:3])
    assert_same_rows(trailing_days(df, "day", 365, anchor=None), days[2:3])


def test_with_row_number_handles_groups_spanning_partitions(spark, either_plan):
    rows = [
        (group, n)
        for group, size in [("a", 200), (None, 50), ("b", 1)]
        for n in range(size)
    ]
    group_sizes = collections.Counter(group for group, _ in rows)
    numbered_df = with_row_number(
        make_df(spark, "grp string, n int", rows), [desc("n")], ["grp"]
    )
    assert_same_rows(
        numbered_df, [(group, n, group_sizes[group] - n) for group, n in rows]
    )


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 2), (8, 14), (21, 99), (40, 45), (5, 5)]
)
def test_slice_rows_gives_duplicates_distinct_positions(
    spark, either_plan, start, stop
):
    sorted_values = [None, None, *[1.0] * 10, *map(float, range(2, 12)), math.nan]
    df = make_values_df(
        spark, random.Random(0).sample(sorted_values, len(sorted_values))
    )
    assert_same_rows(
        slice_rows(df, ["value"], start, stop),
        list(enumerate(sorted_values))[start:stop],
    )


@few_examples
@given(values=number_lists)
@example(values=[0.1] * 7)
@example(values=[1e9 + n / 4 for n in range(40)])
def test_describe_matches_numpy(spark, either_plan, values):
    finite_values = np.array(filter_finite(values))
    expected = (0, *[None] * 7)
    if len(finite_values):
        stddev = float(finite_values.std(ddof=1)) if len(finite_values) > 1 else None
        quantiles = np.quantile(finite_values, [0, 0.25, 0.5, 0.75, 1]).tolist()
        expected = (len(finite_values), float(finite_values.mean()), stddev, *quantiles)
    assert_same_rows(describe(make_values_df(spark, values), "value"), [expected])


@few_examples
@given(values=number_lists)
@example(values=[3.0, 3.0])
@example(values=[0.0, 1.0, 2.0, 8.0])
def test_histograms_match_numpy(spark, values):
    finite_values = filter_finite(values)
    counts, edges = (array.tolist() for array in np.histogram(finite_values, 8))
    expected = [
        (8, n, edges[n], edges[n + 1], counts[n])
        for n in range(8 if finite_values else 0)
    ]
    assert_same_rows(
        compute_histograms(make_values_df(spark, values), "value", [8]), expected
    )


def test_clip_outliers_matches_reference_sigma_clipping(spark, either_plan):
    rng = random.Random(3)
    groups = {
        "cascade": [rng.gauss(0, 1) for _ in range(80)] + [3.0**n for n in range(2, 8)],
        "single": [5.0],
        "constant": [0.1] * 30,
        None: [1.0] * 30 + [9.0, math.nan, None],
    }
    expected = []
    for name, values in groups.items():
        inliers = np.array(filter_finite(values))
        passes = 0
        while len(inliers) > 1:
            is_outlier = abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1) + 1e-6
            if not is_outlier.any():
                break
            inliers, passes = inliers[~is_outlier], passes + 1
        stats = map(float, (inliers.min(), inliers.mean(), inliers.max()))
        expected.append(
            (
                name,
                len(inliers),
                len(filter_finite(values)) - len(inliers),
                passes,
                *stats,
            )
        )

    rows = [(name, value) for name, values in groups.items() for value in values]
    assert_same_rows(
        clip_outliers(make_df(spark, "g string, v double", rows), ["g"], "v"), expected
    )
    assert expected[0][3] > 3


def test_connected_components_of_chain_star_and_ring_graphs(spark, either_plan):
    chain = [(n, n + 1) for n in range(149)]
    star = [(250, n) for n in range(200, 300)]
    ring = [(301, 302), (302, 303), (303, 301), (302, 301)]
    labels_df = connected_components(
        make_df(spark, "node int, other int", chain + star + ring)
    )
    components = (range(150), range(200, 300), range(301, 304))
    assert_same_rows(
        labels_df,
        [(node, nodes[0], len(nodes)) for nodes in components for node in nodes],
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(5000)
    sampled_rows = sorted(collect_rows(sample_rows(df, 5, seed=1)))
    assert len(set(sampled_rows)) == 5
    assert (
        sorted(collect_rows(sample_rows(df.repartition(7), 5, seed=1))) == sampled_rows
    )
    assert sorted(collect_rows(sample_rows(df, 5, seed=2))) != sampled_rows


def test_sample_larger_than_table_returns_all_rows(spark):
    rows = [(1, None), (None, 1), (None, None), (None, None)]
    assert_same_rows(sample_rows(make_df(spark, "a int, b int", rows), 5, seed=0), rows)


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(30_000).select(greatest(col("id") - 9_999, lit(0)).alias("id"))
    sample_counts = collections.Counter(collect_rows(sample_rows(df, 600, seed=0)))
    assert sample_counts.total() == 600
    assert 160 < sample_counts.pop((0,)) < 240
    assert set(sample_counts.values()) == {1}


def test_large_sample_of_heavily_duplicated_rows_is_unbiased(spark):
    sampled_df = sample_rows(
        spark.range(400_000).select((col("id") % 2).alias("id")), 50_000, seed=0
    )
    counts = dict(collect_rows(sampled_df.groupBy("id").count()))
    assert sum(counts.values()) == 50_000 and 24_500 < counts[0] < 25_500


def test_column_with_exactly_90_percent_nulls_is_sparse(spark):
    rows = [(1, 1, None), (2, None, None)] + [(None, None, None)] * 8
    assert drop_sparse_columns(make_df(spark, "a int, b int, c int", rows)).columns == [
        "a"
    ]


def test_flag_constant_columns_treats_null_as_a_value(spark):
    df = make_df(
        spark,
        "a int, b int, c int, d array<int>",
        [(1, None, 1, []), (1, None, None, [1])],
    )
    expected = [("a", True, 0), ("b", True, 2), ("c", False, 1), ("d", False, 0)]
    assert_same_rows(flag_constant_columns(df), expected)


def test_value_counts_can_drop_nulls(spark):
    counts_df = value_counts(
        make_values_df(spark, [2.0, None, None, 1.0]), ["value"], drop_nulls=True
    )
    assert_same_rows(counts_df, [("value", 1.0, 1, 1), ("value", 2.0, 1, 2)])


def test_strict_cast_raises_where_lenient_cast_returns_null(spark):
    df = make_df(spark, "n string", [("1",), (" ",), ("1.5",)])
    assert collect_rows(cast_lenient(df, {"n": "bigint"})) == [(1,), (None,), (None,)]
    assert collect_rows(cast_strict(df.filter("n <> '1.5'"), {"n": "bigint"})) == [
        (1,),
        (None,),
    ]
    with pytest.raises(SparkRuntimeException, match="no bigint: 1.5"):
        cast_strict(df, {"n": "bigint"}).count()


def test_tiled_join_matches_plain_join(spark, either_plan):
    left = make_df(
        spark, "k int, a int", [(None, 0), (3, 0), *((n % 2, n % 7) for n in range(30))]
    )
    right = make_df(
        spark, "k int, b int", [(None, 0), (4, 0), *((n // 18, n) for n in range(20))]
    )
    assert_same_rows(tiled_join(left, right, "k", ("a", "b")), left.join(right, "k"))


def test_tiled_join_shuffles_each_side_once_with_many_unskewed_keys(spark):
    # Key -1 and the null key are skewed on both sides; key -2 is skewed only on the left.
    unskewed = [(n * 7919, n) for n in range(5000)]
    skewed = [(key, n) for key in (-1, None) for n in range(25)]
    left = make_df(
        spark, "k int, a int", [*unskewed, *skewed, *((-2, n) for n in range(25))]
    )
    right = make_df(spark, "k int, b int", [*unskewed, *skewed, *skewed])
    thresholds = {
        GROUP_LIMIT_SETTING: "100",
        "spark.sql.autoBroadcastJoinThreshold": "8k",
    }
    with session_settings(spark, thresholds):
        joined_df = tiled_join(left, right, "k", ("a", "b"))
        assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 2
        assert_same_rows(joined_df, left.join(right, "k"))


def test_repeated_lookups_shuffle_only_the_lookup_side(spark, large_data_plans):
    df = make_df(spark, "k int, a int", [(max(n - 20, 0), n) for n in range(30)])
    lookup_df = make_df(spark, "k int, b int", [(0, 1), (5, 2)])
    with repeated_lookups(df, ["k"]) as join:
        joined_df = join(lookup_df).select("k", "a", "b")
        assert get_physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert_same_rows(joined_df, df.join(lookup_df, "k"))
