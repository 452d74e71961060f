"""Equal-width binning for histograms and scatter plots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from reelgauge.functions.numbers import is_finite
from reelgauge.operators.joins import with_totals


def compute_histograms(
    df: DataFrame, column: str, bin_counts: Sequence[int]
) -> DataFrame:
    """Compute a histogram of the column's finite values for each entry in ``bin_counts``.

    Returns ``bins``, ``bin``, ``lower_edge``, ``upper_edge`` and ``value_count``, including empty
    bins, or no rows if there are no finite values. A value on an inner edge goes in the upper bin.
    """
    values_df = df.filter(is_finite(column)).select(col(column).alias("value"))
    range_df = values_df.agg(_span("value").alias("span"))
    num_bins = explode(lit(list(bin_counts)))

    counts_df = (
        with_totals(values_df, range_df)
        .withColumn("bins", num_bins)
        .groupBy("bins", _bin(col("value"), col("span"), col("bins")).alias("bin"))
        .agg(count("*").alias("value_count"))
    )
    all_bins_df = (
        range_df.filter("span.low IS NOT NULL")
        .withColumn("bins", num_bins)
        .withColumn("bin", explode(expr("sequence(0, bins - 1)")))
    )
    # There is at most one count per requested bin, so the broadcast size is bounded.
    return all_bins_df.join(broadcast(counts_df), ["bins", "bin"], "left").selectExpr(
        "bins",
        "bin",
        "span.low + bin * (span.high - span.low) / bins AS lower_edge",
        "span.low + (bin + 1) * (span.high - span.low) / bins AS upper_edge",
        "coalesce(value_count, 0) AS value_count",
    )


def with_grid_cell(points_df: DataFrame, num_bins: int) -> DataFrame:
    """Keep the rows whose ``x`` and ``y`` are both finite, and add ``x_bin`` and ``y_bin``.

    The grid covers the data range on each axis. ``points_df`` is scanned twice, so materialize it
    first if it is expensive to compute.
    """
    points_df = points_df.filter(is_finite("x") & is_finite("y"))
    ranges_df = points_df.agg(_span("x").alias("_x_span"), _span("y").alias("_y_span"))
    bin_cols = {
        f"{axis}_bin": _bin(col(axis), col(f"_{axis}_span"), lit(num_bins))
        for axis in "xy"
    }
    return (
        with_totals(points_df, ranges_df)
        .withColumns(bin_cols)
        .drop("_x_span", "_y_span")
    )


def _span(column: str) -> Column:
    """Return the column's range, padded by 0.5 on each side if all values are equal."""
    low = F.min(column).cast("double")
    high = F.max(column).cast("double")
    padding = when(low == high, 0.5).otherwise(0.0)
    return struct((low - padding).alias("low"), (high + padding).alias("high"))


def _bin(value: Column, bounds: Column, num_bins: Column) -> Column:
    position = try_divide(
        num_bins * (value - bounds["low"]), bounds["high"] - bounds["low"]
    )
    return least(floor(position), num_bins - 1).cast("int")
