"""Tests for exact rank selection, checked against a full sort and NumPy."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from reelgauge.operators import selection
from reelgauge.operators.selection import RankRequest, select_ranks, select_rows
from reelgauge.operators.statistics import describe_numeric
from reelgauge.sources.tables import read_table
from tests.support import assert_same_rows, make_df, collect_rows


def numpy_summary(name, values):
    values = np.array([v for v in values if v is not None and math.isfinite(v)], float)
    if not len(values):
        return (name, 0, *[None] * 7)
    std = float(values.std(ddof=1)) if len(values) > 1 else None
    quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist()
    return (name, len(values), float(values.mean()), std, *quantiles)


@pytest.fixture
def shuffled(monkeypatch):
    """Record the number of rows that each counting pass sends to the sort."""
    row_counts = []
    original_count_around = selection._count_around

    def spy_count_around(*args):
        counts_df = original_count_around(*args)
        row_counts.append(counts_df.count())
        return counts_df

    monkeypatch.setattr(selection, "_count_around", spy_count_around)
    return row_counts


def test_ratings_summary_matches_numpy(spark, sample_dir):
    ratings = read_table(spark, sample_dir, "ratings")
    expected = [
        numpy_summary(*column) for column in ratings.toArrow().to_pydict().items()
    ]
    assert_same_rows(describe_numeric(ratings), expected)


def test_describe_numeric_handles_edge_case_columns(spark, large_data_plans):
    columns = {
        "wide": [2**63 - 1, 2**63 - 1, -(2**63), 5, None, 0],
        "a.b": [math.nan, math.inf, -math.inf, 0.5, -0.0, 0.0],
        "value": [7] * 6,
        "series": [None] * 5 + [3],
        "none": [None] * 6,
    }
    schema = "wide long, `a.b` double, value int, series short, none float, text string"
    df = make_df(spark, schema, [(*row, "x") for row in zip(*columns.values())])
    assert_same_rows(
        describe_numeric(df), [numpy_summary(*item) for item in columns.items()]
    )
    assert describe_numeric(df.select("text")).isEmpty()


def test_select_ranks_sorts_only_candidate_ranges(spark, shuffled):
    rows = 1_000_003
    values = spark.range(rows).select(
        lit(0).alias("series"), expr(f"id * 7919 % {rows} value")
    )
    actual = select_ranks(
        values, {0: RankRequest(rows, [(250_000, 250_002), (rows - 1, rows + 5)])}
    )
    assert_same_rows(actual, [(0, rank, rank) for rank in (250_000, 250_001, rows - 1)])
    assert len(shuffled) == 1 and shuffled[0] < rows / 14


def test_select_ranks_widens_candidate_ranges_that_miss_target_ranks(spark, shuffled):
    values = spark.range(5_000).select(lit(4).alias("series"), col("id").alias("value"))
    ranks = range(100, 5_000, 700)
    actual = select_ranks(
        values, {4: RankRequest(5_000, [(r, r + 1) for r in ranks])}, sigmas=0
    )
    assert_same_rows(actual, [(4, rank, rank) for rank in ranks])
    assert len(shuffled) > 1


def test_select_rows_at_large_offset_with_skewed_key_matches_full_sort(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "a", "b", "é"]), rng.randrange(10**6)) for _ in range(20_000)
    ]
    rows += [("b", 500_000)] * 10_000
    ordered = sorted(rows, key=lambda row: (row[0] or "", row[1]))
    start = ordered.index(("b", 500_000)) - 3
    actual = select_rows(
        make_df(spark, "name string, n long", rows), ["name", "n"], start, start + 9
    )
    assert sorted(collect_rows(actual)) == [
        (pos, *ordered[pos]) for pos in range(start, start + 9)
    ]
