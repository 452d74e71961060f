"""Grouped counts in long and wide (pivoted) format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from reelgauge.functions.expressions import quoted


def count_by_keys(
    df: DataFrame, keys: Sequence[str], aliases: Mapping[str, str]
) -> DataFrame:
    """Count non-null values per non-null key; ``aliases`` maps each column to its output name."""
    non_null_df = df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    return non_null_df.groupBy(*keys).agg(
        *(count(column).alias(alias) for column, alias in aliases.items())
    )


def pivot_counts(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    aliases: Mapping[object, str],
    total_col: str | None = None,
) -> DataFrame:
    """Count non-null ``value_col`` values per ``index_col``, pivoted on ``pivot_col``.

    ``aliases`` maps each pivot value to its output column; rows with other values are ignored.
    Cells with no matching rows are null. Conditional aggregation needs one shuffle where ``pivot``
    needs two, and it also works on streaming DataFrames.

    If ``total_col`` is set, every index value gets a row, including null, and a column with that
    name holds its total row count.
    """
    pivot_value = col(pivot_col)
    non_null_flag = isnotnull(value_col).cast("bigint")
    count_exprs = [
        F.sum(when(pivot_value == value, non_null_flag)).alias(alias)
        for value, alias in aliases.items()
    ]
    if total_col:
        return df.groupBy(index_col).agg(*count_exprs, count("*").alias(total_col))
    return (
        df.filter(isnotnull(index_col) & pivot_value.isin(*aliases))
        .groupBy(index_col)
        .agg(*count_exprs)
    )


def pivot_aggregated_counts(
    counts_df: DataFrame,
    index_col: str,
    pivot_col: str,
    count_col: str,
    pivot_values: Mapping[str, object],
) -> DataFrame:
    """Pivot pre-aggregated counts into one zero-filled column per pivot value.

    ``pivot_values`` maps each output column name to its pivot value. Every index value gets a row.
    Unlike :func:`pivot_counts`, the cost per input row does not grow with the number of columns.
    """
    if not pivot_values:
        return counts_df.select(index_col).distinct()
    pivoted_df = (
        counts_df.groupBy(index_col)
        .pivot(pivot_col, list(pivot_values.values()))
        .sum(count_col)
    )
    temp_cols = [f"cell_{i}" for i in range(len(pivot_values))]
    return (
        pivoted_df.toDF(index_col, *temp_cols)
        .fillna(0, temp_cols)
        .toDF(index_col, *pivot_values)
    )
