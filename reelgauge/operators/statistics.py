"""Exact summary statistics for groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    isnull,
    lit,
    posexplode,
    sqrt,
    std,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from reelgauge.functions.expressions import quoted
from reelgauge.functions.numbers import finite
from reelgauge.operators.selection import RankRequest, select_ranks
from reelgauge.operators.totals import running_totals
from reelgauge.scratch import materialize
from reelgauge.session import get_group_limit

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def min_avg_max(column: str) -> list[Column]:
    """Build ``min_<column>``, ``avg_<column>`` and ``max_<column>`` aggregates over finite values."""
    value = finite(column)
    return [
        F.min(value).alias(f"min_{column}"),
        avg(value).alias(f"avg_{column}"),
        F.max(value).alias(f"max_{column}"),
    ]


def describe(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of finite values.

    Returns one row per group, or exactly one without ``keys``. Quartiles are linearly
    interpolated. A single scan reduces the rows to a count per distinct value; if cardinality is
    high, each group is split across tasks.
    """
    frequencies_df = materialize(
        df.select(*keys, finite(col(column).cast("double")).alias("_value"))
        .groupBy(*keys, "_value")
        .agg(F.count("_value").alias("_count"))
        .withColumns({"_sum": expr("_count * _value"), "_absent": isnull("_value")})
    )
    (distinct_count,) = frequencies_df.agg(approx_count_distinct("_value", 0.2)).first()
    # Keep nulls in a separate window partition so that an all-null group still produces a row.
    ranked_df = running_totals(
        frequencies_df,
        [*keys, "_absent"],
        ["_value"],
        ["_count", "_sum"],
        small_groups=distinct_count <= get_group_limit(df.sparkSession),
    )
    count = coalesce(F.sum("_count"), lit(0))
    raw_sum_of_squares = expr(
        "sum(_count * pow(_value - try_divide(_sum_total, _count_total), 2))"
    )
    sum_of_squares = when(
        F.min("_value") < F.max("_value"), raw_sum_of_squares
    ).otherwise(0.0)
    return ranked_df.groupBy(*keys).agg(
        count.alias("value_count"),
        try_divide(F.sum("_sum"), count).alias("mean"),
        when(count > 1, sqrt(sum_of_squares / (count - 1))).alias("std"),
        F.min("_value").alias("minimum"),
        *(
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max("_value").alias("maximum"),
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute the :func:`describe` statistics for every numeric column, keyed by ``column_name``.

    Takes three scans regardless of the number of columns. Quartiles are found by rank selection,
    so only values near a quartile are shuffled, even for high-cardinality columns.
    """
    numeric_names = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    finite_cols = [finite(col(quoted(name)).cast("double")) for name in numeric_names]
    column_stats = [
        struct(
            lit(name),
            F.count(value),
            *(agg_fn(value) for agg_fn in (avg, std, F.min, F.max)),
        )
        for name, value in zip(numeric_names, finite_cols)
    ]
    double_fields = ", ".join(
        f"{name} double" for name in ("mean", "std", "minimum", "maximum")
    )
    stats_schema = f"column_name string, value_count long, {double_fields}"
    stats_df = materialize(
        df.agg(
            array(*column_stats).cast(f"array<struct<{stats_schema}>>").alias("listed"),
            F.count("*"),
        )
        .selectExpr("posexplode(listed) AS (series, figures)")
        .select("series", "figures.*")
    )

    def build_quartile_request(count: int) -> RankRequest:
        positions = [
            probability * max(count - 1, 0) for probability in QUARTILES.values()
        ]
        return RankRequest(
            count, [(math.floor(pos), math.ceil(pos) + 1) for pos in positions]
        )

    counts = dict(stats_df.select("series", "value_count").collect()) or {0: 0}
    values_df = df.select(posexplode(array(*finite_cols).cast("array<double>"))).toDF(
        "series", "value"
    )
    requests = {
        series: build_quartile_request(count) for series, count in counts.items()
    }
    quartile_bounds_df = select_ranks(
        values_df.filter("value IS NOT NULL"), requests
    ).toDF("series", "_count_before", "_value")
    return (
        stats_df.join(quartile_bounds_df, "series", "left")
        .withColumn("_count_total", col("value_count"))
        .groupBy(*stats_df.columns)
        .agg(
            *(
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            )
        )
        .select(
            "column_name",
            "value_count",
            "mean",
            "std",
            "minimum",
            *QUARTILES,
            "maximum",
        )
    )


def _quantile(probability: float) -> Column:
    position = (col("_count_total") - 1) * probability
    lower, upper = (
        F.max(when(col("_count_before") <= round_fn(position), col("_value")))
        for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * (F.max(position) % 1)
