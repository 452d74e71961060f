"""Sigma clipping: iterative outlier removal until convergence."""

import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, std

from reelgauge.functions.numbers import is_finite
from reelgauge.operators.joins import hot_keys, lookup_join
from reelgauge.scratch import materialize, release_materialized

# Prevents floating-point error from removing a value that is exactly at the threshold.
_TOLERANCE = 1e-6


def clip_outliers(
    df: DataFrame, keys: Sequence[str], column: str, sigmas: float = 3.0
) -> DataFrame:
    """Iteratively remove values more than ``sigmas`` standard deviations from their group's mean.

    Non-finite values are ignored. Returns the keys, ``kept_count``, ``removed_count``, the number
    of ``passes`` that removed values, and the ``minimum``, ``mean`` and ``maximum`` of the
    remaining values. Each pass processes only the groups that still have outliers.
    """
    values_df = df.filter(is_finite(column)).select(
        *keys, col(column).cast("double").alias("_value")
    )
    return _clip_rows(values_df, keys, sigmas).selectExpr(
        *keys,
        "kept_count",
        "_total - kept_count AS removed_count",
        "passes",
        "minimum",
        "mean",
        "maximum",
    )


def _clip_rows(values_df: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    """Aggregate and filter the rows in a loop, skipping each group once it has converged."""
    hot = hot_keys(values_df, keys)
    has_outliers = expr("greatest(maximum - mean, mean - minimum) > _reach")
    totals_df = values_df.groupBy(*keys).agg(count("*").alias("_total"))
    converged_dfs = []
    for iteration in itertools.count():
        stats_df = materialize(
            values_df.groupBy(*keys).agg(
                count("*").alias("kept_count"),
                F.min("_value").alias("minimum"),
                avg("_value").alias("mean"),
                F.max("_value").alias("maximum"),
                (coalesce(std("_value"), lit(0.0)) * sigmas + _TOLERANCE).alias(
                    "_reach"
                ),
            )
        )
        converged_dfs.append(
            stats_df.filter(~has_outliers).withColumn("passes", lit(iteration))
        )
        unconverged_df = stats_df.filter(has_outliers)
        if unconverged_df.isEmpty():
            break
        previous_df = values_df
        values_df = materialize(
            lookup_join(values_df, unconverged_df, keys, hot=hot, null_safe=True)
            .filter("abs(_value - mean) <= _reach")
            .select(*keys, "_value")
        )
        release_materialized(previous_df)
    final_stats_df = functools.reduce(DataFrame.union, converged_dfs)
    return lookup_join(final_stats_df, totals_df, keys, hot=[], null_safe=True)
