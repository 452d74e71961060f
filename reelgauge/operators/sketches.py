"""Sketch-based approximate aggregates with bounded state, regardless of group size.

Every task emits a sketch for a hot key, which on a large table would overload a single merge
task. Sketches are therefore merged in two stages.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from reelgauge.functions.expressions import quoted
from reelgauge.operators.statistics import QUARTILES

# Exact up to 2**14 distinct values; beyond that the standard error is about 0.8%.
_DISTINCT_SKETCH_BITS = 14
# Exact up to this many values; beyond that the rank error is about 0.3%.
_QUANTILE_SKETCH_SIZE = 1024
_PARTIAL_MERGE_GROUPS = 128


def estimate_distinct(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Return an exact ``value_count`` and a ``distinct_estimate`` per group with non-null values.

    The theta sketch keeps the lowest hashes, so it is unaffected by duplicates or row order.
    """
    # Hash the values first because the sketch ignores empty strings.
    sketch = theta_sketch_agg(xxhash64(column), _DISTINCT_SKETCH_BITS)
    estimate = theta_sketch_estimate(theta_union_agg("_sketch", _DISTINCT_SKETCH_BITS))
    return _aggregate_in_two_stages(
        df.filter(isnotnull(column)),
        keys,
        partial=[count("*").alias("_count"), sketch.alias("_sketch")],
        final=[
            F.sum("_count").alias("value_count"),
            estimate.alias("distinct_estimate"),
        ],
    )


def estimate_quartiles(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Return the exact count, min and max, and approximate quartiles of an integer column per group.

    Groups with only nulls are omitted. Each quartile is an actual value from its group: the KLL
    sketch stores 64-bit integers, whereas ``percentile_approx`` would convert them to doubles.
    """
    sketch = kll_sketch_agg_bigint(column, _QUANTILE_SKETCH_SIZE)
    merged_sketch = kll_merge_agg_bigint("_sketch", _QUANTILE_SKETCH_SIZE)
    quartiles = (
        kll_sketch_get_quantile_bigint(merged_sketch, lit(probability)).alias(name)
        for name, probability in QUARTILES.items()
    )
    return _aggregate_in_two_stages(
        df.filter(isnotnull(column)),
        keys,
        partial=[
            count("*").alias("_count"),
            F.min(column).alias("_minimum"),
            sketch.alias("_sketch"),
            F.max(column).alias("_maximum"),
        ],
        final=[
            F.sum("_count").alias("value_count"),
            F.min("_minimum").alias("minimum"),
            *quartiles,
            F.max("_maximum").alias("maximum"),
        ],
    )


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find the heavy hitters among a column's non-null values in a single pass.

    Reports every value with a relative frequency of at least ``min_support``, and none below half
    of it. The error in ``count_estimate`` is at most ``min_support / 4`` times the exact
    ``total_count``.
    """
    # A sketch that tracks n values has an error below 3.5 / n of the row count.
    max_items_tracked = math.ceil(14 / min_support)
    quoted_column = quoted(column)
    sketch = expr(f"approx_top_k_accumulate({quoted_column}, {max_items_tracked})")
    merged_sketch = expr(f"approx_top_k_combine(_sketch, {max_items_tracked})")
    # Group by a constant so that empty partitions do not emit a sketch, which would fail.
    sketch_df = _aggregate_in_two_stages(
        df.filter(isnotnull(quoted_column)).withColumn("_all", lit(True)),
        ["_all"],
        partial=[count("*").alias("_count"), sketch.alias("_sketch")],
        final=[F.sum("_count").alias("total_count"), merged_sketch.alias("_sketch")],
    )
    top_k_expr = f"inline(approx_top_k_estimate(_sketch, {math.ceil(2 / min_support)}))"
    return (
        sketch_df.selectExpr("total_count", top_k_expr)
        .filter(col("count") >= col("total_count") * (0.75 * min_support))
        .selectExpr(
            f"item AS {quoted_column}", "count AS count_estimate", "total_count"
        )
    )


def _aggregate_in_two_stages(
    df: DataFrame,
    keys: Sequence[str],
    partial: Sequence[Column],
    final: Sequence[Column],
) -> DataFrame:
    """Apply ``partial`` to a bounded number of salted subgroups, then merge them with ``final``."""
    salted_df = df.withColumn("_part", spark_partition_id() % _PARTIAL_MERGE_GROUPS)
    return salted_df.groupBy(*keys, "_part").agg(*partial).groupBy(*keys).agg(*final)
