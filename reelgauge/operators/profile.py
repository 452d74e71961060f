"""Data profiling. Each operator scans its input once, regardless of the number of columns."""

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from reelgauge.functions.expressions import quoted
from reelgauge.functions.numbers import decimal_number, whole_number
from reelgauge.operators.ordering import with_row_number
from reelgauge.operators.sketches import estimate_distinct

SPARSE_PERCENT = 90


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each ``column_name``, ``pos``, ``data_type``, ``row_count`` and ``non_null_count``."""
    return _aggregate_per_column(
        df,
        (
            [
                lit(name).alias("column_name"),
                lit(pos).alias("pos"),
                lit(data_type).alias("data_type"),
                expr("count(*) AS row_count"),
                expr(f"count({quoted(name)}) AS non_null_count"),
            ]
            for pos, (name, data_type) in enumerate(df.dtypes)
        ),
    )


def flag_constant_columns(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``is_constant`` and ``null_count`` for each column.

    A column is constant if it has exactly one distinct value, counting null as a value. Comparing
    min and max avoids a distinct count.
    """

    def build_metrics(name: str) -> list[Column]:
        col_sql = quoted(name)
        single_value_sql = (
            f"count({col_sql}) = count(*) AND min({col_sql}) = max({col_sql})"
        )
        return [
            lit(name).alias("column_name"),
            expr(
                f"count(*) > 0 AND (count({col_sql}) = 0 OR ({single_value_sql})) AS is_constant"
            ),
            expr(f"count(*) - count({col_sql}) AS null_count"),
        ]

    return _aggregate_per_column(df, map(build_metrics, df.columns))


def infer_text_types(df: DataFrame) -> DataFrame:
    """Count each string column's null and numeric values and infer the narrowest type that fits."""
    value = col("cell_value")
    counts_df = _count_cells(
        df,
        null_count=count_if(value.isNull()),
        non_null_count=F.count(value),
        whole_count=F.count(whole_number(value)),
        number_count=F.count(decimal_number(value)),
    )
    non_null_count = col("non_null_count")
    return counts_df.withColumn(
        "inferred_type",
        when(non_null_count == 0, "empty")
        .when(non_null_count == col("whole_count"), "whole")
        .when(non_null_count == col("number_count"), "decimal")
        .otherwise("text"),
    )


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return the exact ``non_null_count`` and a ``distinct_estimate`` for each string column."""
    estimates_df = estimate_distinct(_cells(df), "cell_value", ["column_name"])
    return _fill_missing_column_counts(df, estimates_df).withColumnRenamed(
        "value_count", "non_null_count"
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], *, drop_nulls: bool = False
) -> DataFrame:
    """Return a frequency table for each of the columns, which must all have the same type.

    ``place`` ranks each column's values by descending ``row_count``, then by value, nulls last.
    """
    unpivoted_df = _cells(df.select(*columns))
    if drop_nulls:
        unpivoted_df = unpivoted_df.filter(isnotnull("cell_value"))
    counts_df = unpivoted_df.groupBy("column_name", "cell_value").agg(
        F.count("*").alias("row_count")
    )
    order_by = [desc("row_count"), asc_nulls_last("cell_value")]
    return with_row_number(counts_df, order_by, ["column_name"])


def matches_none(text: Column, patterns: Iterable[str]) -> Column:
    """Return whether the string matches none of the regex patterns, or null for null input."""
    return functools.reduce(
        operator.and_, (~text.rlike(pattern) for pattern in patterns)
    )


def pattern_coverage(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Count regex matches in each string column.

    Returns ``text_count``, one ``<name>_count`` per pattern, and ``unmatched_count``.
    """
    value = col("cell_value")
    return _count_cells(
        df,
        text_count=F.count(value),
        **{
            f"{name}_count": count_if(value.rlike(pattern))
            for name, pattern in patterns.items()
        },
        unmatched_count=count_if(matches_none(value, patterns.values())),
    )


def is_dense(
    null_count: Column, row_count: Column, sparse_percent: int = SPARSE_PERCENT
) -> Column:
    """Return whether the null percentage is strictly below ``sparse_percent``."""
    return null_count * 100 < row_count * sparse_percent


def drop_sparse_columns(
    df: DataFrame, sparse_percent: int = SPARSE_PERCENT
) -> DataFrame:
    """Drop the columns whose null percentage is at least ``sparse_percent``."""
    row_count = col("row_count")
    is_dense_column = is_dense(
        row_count - col("non_null_count"), row_count, sparse_percent
    )
    return df.drop(
        *(
            row.column_name
            for row in profile_columns(df).filter(~is_dense_column).collect()
        )
    )


def _aggregate_per_column(
    df: DataFrame, column_metrics: Iterable[Sequence[Column]]
) -> DataFrame:
    metric_structs = array(*(struct(*metrics) for metrics in column_metrics))
    return df.agg(metric_structs.alias("columns")).select(inline("columns"))


def _cells(df: DataFrame) -> DataFrame:
    return df.unpivot([], None, "column_name", "cell_value")


def _count_cells(df: DataFrame, **counts: Column) -> DataFrame:
    aggregates = (count.alias(name) for name, count in counts.items())
    return _fill_missing_column_counts(
        df, _cells(df).groupBy("column_name").agg(*aggregates)
    )


def _fill_missing_column_counts(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Add a zero-filled row for each column of ``df`` that is missing from ``counts``."""
    column_names_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    # There is one row of counts per column, so the broadcast size is bounded.
    return column_names_df.join(broadcast(counts), "column_name", "left").fillna(0)
