"""Row filtering, deduplication and column derivation."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from reelgauge.functions.expressions import quoted


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines projected expressions during predicate pushdown, so a parsed value used in
    three predicates is parsed four times. Producing the value with a generator blocks the
    pushdown.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", inline(array(struct(*fields))))


def with_columns_in_steps(df: DataFrame, *steps: dict[str, Column]) -> DataFrame:
    """Apply ``withColumns`` for each step, generating a separate Java method per step.

    Codegen fuses adjacent projections into one method, and the JVM does not JIT-compile methods
    over 8,000 bytes. A single-row generator starts a new method without blocking column pruning.
    """
    for columns in steps:
        df = (
            df.withColumn("_step", expr("explode(array(0))"))
            .drop("_step")
            .withColumns(columns)
        )
    return df


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_by``.

    Null keys form one group. ``order_by`` must be unique and non-null within a key. This runs as
    an aggregation, so each task reduces a key to one row before the shuffle.
    """
    return _deduplicate(df, keys, order_by, min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate like :func:`keep_first`, keeping the row with the highest ``order_by``."""
    return _deduplicate(df, keys, order_by, max_by)


def drop_rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where the condition is true, keeping those where it is false or null."""
    return df.filter(~condition.eqNullSafe(True))


def trailing_days(
    df: DataFrame, column: str, days: int, anchor: dt.date | None
) -> DataFrame:
    """Return rows dated on or after ``anchor`` minus ``days``, with no upper bound.

    If ``anchor`` is None, the latest date in the table is used.
    """
    if anchor is None:
        cutoff = df.select(date_sub(F.max(column), days)).scalar()
    else:
        cutoff = lit(anchor - dt.timedelta(days=days))
    return df.filter(col(column) >= cutoff)


def _deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn
) -> DataFrame:
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    # Aggregate each column separately, rather than one struct, so Catalyst can prune unused columns.
    aggs = [
        agg_fn(quoted(name), sort_key).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggs).selectExpr(*map(quoted, df.columns))
