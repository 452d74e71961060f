"""Exact selection of values by rank, without a global sort.

Implements the Floyd-Rivest (1975) selection algorithm in Spark. A sample of n^(2/3) values gives a
*bracket* (a lower and an upper bound) around each requested rank. A single scan then reduces the
values outside the brackets to a few counts per task, so only the values inside are sorted. The
counts verify that every rank falls within its bracket; otherwise the scan is retried with wider
brackets. The sample therefore affects performance but never the result.
"""

import functools
import operator
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    rand,
    sqrt,
    struct,
    when,
)

from reelgauge.operators.totals import running_totals
from reelgauge.scratch import materialize, release_materialized
from reelgauge.session import get_group_limit


class RankRequest(NamedTuple):
    """A series' row count (``rows``) and ascending half-open ``ranges`` of zero-based ranks."""

    rows: int
    ranges: Sequence[tuple[int, int]]


def select_rows(
    df: DataFrame, order_by: Sequence[str], start: int, stop: int
) -> DataFrame:
    """Return the rows with sorted ``pos`` in ``[start, stop)``; ``order_by`` must list every column."""
    values = df.select(lit(0).alias("series"), struct(*order_by).alias("value"))
    selected_df = select_ranks(values, {0: RankRequest(df.count(), [(start, stop)])})
    return selected_df.selectExpr("rank AS pos", "value.*").select("pos", *df.columns)


def select_ranks(
    values: DataFrame, requests: Mapping[int, RankRequest], sigmas: float = 4.0
) -> DataFrame:
    """Return the ``series``, ``rank`` and ``value`` of each requested rank that exists.

    ``values`` must have a numeric ``series`` ID and a non-null ``value`` of any orderable type.
    ``requests`` covers a small number of series, such as the columns of a table, each with the
    same number of ranges. A bracket extends ``sigmas`` standard errors beyond its range.
    """
    sample_sizes = {
        series: max(row_count, 1) ** (2 / 3)
        for series, (row_count, _) in requests.items()
    }
    sample_rate = _lookup_by_series(
        {series: size**-0.5 for series, size in sample_sizes.items()}
    )
    sample_df = materialize(
        values.filter(rand(0) < sample_rate)
        .groupBy("series", "value")
        .agg(F.count("*").alias("copies"))
    )
    sample_fits_in_task = 2 * max(sample_sizes.values()) <= get_group_limit(
        values.sparkSession
    )
    ranked_sample_df = running_totals(
        sample_df, ["series"], ["value"], ["copies"], small_groups=sample_fits_in_task
    )

    ranges = [
        [
            _lookup_by_series(
                {series: bounds[i] for series, bounds in zip(requests, nth_ranges)}
            )
            for i in (0, 1)
        ]
        for nth_ranges in zip(
            *(request.ranges for request in requests.values()), strict=True
        )
    ]
    row_count = _lookup_by_series(
        {series: max(request.rows, 1) for series, request in requests.items()}
    )
    quantile_ranges = [(start / row_count, stop / row_count) for start, stop in ranges]
    while True:
        counts_df = materialize(
            _count_around(
                values,
                _estimate_rank_bounds(ranked_sample_df, quantile_ranges, sigmas),
                len(ranges),
            )
        )
        counts_fit_in_task = counts_df.count() <= get_group_limit(values.sparkSession)
        order_by = ["zone", "value"]
        ranked_df = running_totals(
            counts_df, ["series"], order_by, ["copies"], small_groups=counts_fit_in_task
        )
        spans = materialize(_intersect_rank_ranges(ranked_df, ranges))
        release_materialized(counts_df)
        if spans.filter("value IS NULL").isEmpty():
            release_materialized(sample_df)
            return _explode_rank_spans(spans)
        sigmas = 4 * sigmas + 1


def _estimate_rank_bounds(
    sample_df: DataFrame, quantile_ranges: list[tuple[Column, Column]], sigmas: float
) -> DataFrame:
    """Return the sampled bounds ``low_<n>`` and ``high_<n>`` per series; null means unbounded."""
    sample_size = col("copies_total")
    count_before = col("copies_before")
    margin = sigmas * sqrt(sample_size) / 2
    bounds = []
    for i, (start, stop) in enumerate(quantile_ranges):
        is_below = count_before < start * sample_size - margin
        is_above = count_before + col("copies") > stop * sample_size + margin
        bounds.append(F.max(when(is_below, col("value"))).alias(f"low_{i}"))
        bounds.append(F.min(when(is_above, col("value"))).alias(f"high_{i}"))
    return sample_df.groupBy("series").agg(*bounds)


def _count_around(values: DataFrame, brackets: DataFrame, count: int) -> DataFrame:
    """Count each value inside a bracket, grouping the rest under a null value per ``zone``."""
    above = [expr(f"coalesce(value > high_{i}, false)") for i in range(count)]
    below = [expr(f"coalesce(value < low_{i}, false)") for i in range(count)]
    in_bracket = functools.reduce(
        operator.or_,
        (~is_above & ~is_below for is_above, is_below in zip(above, below)),
    )
    zone = functools.reduce(operator.add, (is_above.cast("int") for is_above in above))
    # Safe to broadcast: there is one row of brackets for each series the caller listed.
    return (
        values.join(broadcast(brackets), "series", "left")
        .groupBy(
            "series", zone.alias("zone"), when(in_bracket, col("value")).alias("value")
        )
        .agg(F.count("*").alias("copies"))
    )


def _intersect_rank_ranges(
    ranked_df: DataFrame, ranges: list[list[Column]]
) -> DataFrame:
    rank_start = col("copies_before")
    rank_stop = col("copies_before") + col("copies")
    overlaps = (
        struct(
            greatest(rank_start, start).alias("first"),
            least(rank_stop, stop).alias("stop"),
        )
        for start, stop in ranges
    )
    return ranked_df.select("series", "value", inline(array(*overlaps))).filter(
        "first < stop"
    )


def _explode_rank_spans(spans: DataFrame) -> DataFrame:
    """Explode spans into one row per rank, in chunks since a span may exceed the array size limit."""
    chunk_size = get_group_limit(spans.sparkSession)
    return spans.selectExpr(
        "*", f"explode(sequence(first, stop - 1, {chunk_size})) AS start"
    ).selectExpr(
        "series",
        f"explode(sequence(start, least(start + {chunk_size}, stop) - 1)) AS rank",
        "value",
    )


def _lookup_by_series(numbers: Mapping[int, float]) -> Column:
    return map_from_arrays(lit(list(numbers)), lit(list(numbers.values())))[
        col("series")
    ]
