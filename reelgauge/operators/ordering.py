"""Row numbering, top-N and slicing without sorting an entire table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
)

from reelgauge.operators.selection import select_rows
from reelgauge.operators.totals import Order, running_totals
from reelgauge.session import get_group_limit


def with_row_number(
    df: DataFrame, order_by: Order, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group. Groups can be of any size."""
    running_counts_df = running_totals(
        df.withColumn("_row", lit(1)), keys, order_by, ["_row"]
    )
    return running_counts_df.select(
        *df.columns, (col("_row_before") + 1).alias("place")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based row number as ``place``.

    For ``n`` up to 1,000, Spark applies the limit in each task before the shuffle, avoiding skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def slice_rows(
    df: DataFrame, order_by: Sequence[str], start: int, stop: int
) -> DataFrame:
    """Return the rows at 0-based positions ``[start, stop)``, with the position as ``pos``.

    Rows are sorted ascending by ``order_by`` and then by the remaining columns, nulls first. Small
    offsets use a top-N query; for large offsets, only the rows around the slice are sorted.
    """
    if not 0 <= start <= stop:
        raise ValueError(f"not a range of positions: {start} to {stop}")
    order_by = _total_order_columns(df, order_by)
    if stop <= get_group_limit(df.sparkSession):
        slice_df = _with_position(
            _limit_partitions(df).orderBy(*order_by).offset(start).limit(stop - start),
            order_by,
        )
        return slice_df.select(
            (col("pos").cast("bigint") + start).alias("pos"), *df.columns
        )

    return select_rows(df, order_by, start, stop)


def last_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the last ``n`` rows, with the same ordering and ``pos`` as :func:`slice_rows`."""
    row_count = df.count()
    start = max(row_count - n, 0)
    if not 0 <= n <= get_group_limit(df.sparkSession):
        return slice_rows(df, order_by, start, row_count)
    order_by = _total_order_columns(df, order_by)
    tail_df = _with_position(
        _limit_partitions(df).orderBy(*map(desc, order_by)).limit(n), order_by
    )
    return tail_df.select((col("pos").cast("bigint") + start).alias("pos"), *df.columns)


def preview(df: DataFrame, position_col: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows, with their ``section`` and ascending ``place`` in it.

    ``position_col`` must be unique and non-null. Only that column is read to find the bounds,
    which then let the scan of the other columns skip most of the table.
    """
    position = col(position_col)
    order_by = _total_order_columns(df, [position_col])
    head_end = df.orderBy(position).limit(n).agg(F.max(position)).scalar()
    tail_start = df.orderBy(position.desc()).limit(n).agg(F.min(position)).scalar()
    head_df, tail_df = (
        _with_position(df.filter(in_section), order_by).select(
            lit(section).alias("section"), (col("pos") + 1).alias("place"), *df.columns
        )
        for section, in_section in (
            ("first", position <= head_end),
            ("last", position >= tail_start),
        )
    )
    return head_df.union(tail_df)


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, because a single task merges the top rows of every partition."""
    return df.coalesce(4 * df.sparkSession.sparkContext.defaultParallelism)


def _total_order_columns(df: DataFrame, order_by: Sequence[str]) -> list[str]:
    return [*order_by, *(name for name in df.columns if name not in order_by)]


def _with_position(small_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a 0-based ``pos`` column. The input must be small enough to sort in one task."""
    collected_df = small_df.agg(
        sort_array(collect_list(struct(*order_by))).alias("rows")
    )
    return collected_df.select(posexplode("rows").alias("pos", "row")).select(
        "pos", "row.*"
    )
