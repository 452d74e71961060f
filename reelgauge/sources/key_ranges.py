"""Dividing a SQL table into parts of nearly equal size, by ranges of a numeric or date column.

The cuts come from a quantile sketch that the table's own engine computes: a histogram whose heavy
cells are divided again until none holds over half a part. Only the cells leave the database, and a
few far-off values cost one more pass and not the balance. A single value that is too heavy is
divided by the next column in the same way, so only rows that agree in all given columns have to
stay together.
"""

import datetime as dt
import math
import sys
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from itertools import pairwise
from typing import NamedTuple

Value = int | float | Decimal | dt.date
# A boundary in the columns' sort order: a value for the first column, optionally followed by values
# for subsequent columns.
SplitPoint = tuple[Value | None, ...]
RunSql = Callable[[str], Sequence[tuple]]

_NEW_BINS_PER_PASS = 64


class _HistogramBin(NamedTuple):
    low: Value | None
    high: Value | None
    rows: int


def compute_equi_depth_splits(
    run_sql: RunSql, table: str, columns: Sequence[str], num_partitions: int
) -> list[SplitPoint]:
    """Return the lower bound of every partition except the first.

    ``table`` and ``columns`` are inserted into the SQL verbatim. No partition exceeds 1.5 times the
    target size, unless that many rows have identical values in ``columns``.
    """
    ((total_rows,),) = run_sql(f"SELECT COUNT(*) AS n FROM {table}")
    if not total_rows or num_partitions == 1:
        return []
    split_points = []
    cumulative_rows = 0
    current_partition = 0
    for lower_bound, row_count in _cells(
        run_sql,
        f"{table} WHERE 1 = 1",
        columns,
        max(total_rows / num_partitions / 2, 1),
    ):
        partition = (
            (2 * cumulative_rows + row_count) * num_partitions // (2 * total_rows)
        )
        if (
            cumulative_rows
            and partition > current_partition
            and _is_finite(lower_bound[-1])
        ):
            split_points.append(lower_bound)
        cumulative_rows = cumulative_rows + row_count
        current_partition = partition
    return split_points


def build_range_predicates(
    columns: Sequence[str], split_points: Sequence[SplitPoint]
) -> list[str]:
    """Build one SQL predicate per partition. Each row matches exactly one, even if data changes."""
    bound_predicates = [
        "1 = 0",
        *(_less_than_sql(columns, split_point) for split_point in split_points),
        "1 = 1",
    ]
    return [
        f"NOT ({below_start}) AND ({below_end})"
        for below_start, below_end in pairwise(bound_predicates)
    ]


def _cells(
    run_sql: RunSql, source_sql: str, columns: Sequence[str], max_bin_rows: float
) -> Iterator[tuple[SplitPoint, int]]:
    column, *remaining_columns = columns
    for hist_bin in _build_histogram(run_sql, source_sql, column, max_bin_rows):
        if (
            hist_bin.rows > max_bin_rows
            and remaining_columns
            and hist_bin.low == hist_bin.high
            and _is_finite(hist_bin.low)
        ):
            sub_bins = _cells(
                run_sql,
                f"{source_sql} AND {_equals_sql(column, hist_bin.low)}",
                remaining_columns,
                max_bin_rows,
            )
            yield from (
                ((hist_bin.low, *lower_bound), count) for lower_bound, count in sub_bins
            )
        else:
            yield (hist_bin.low,), hist_bin.rows


def _build_histogram(
    run_sql: RunSql, source_sql: str, column: str, max_bin_rows: float
) -> list[_HistogramBin]:
    """Return ascending bins, nulls first, each with at most ``max_bin_rows`` rows or one value."""
    edges = []
    while True:
        bin_sql = f"CASE WHEN {column} IS NULL THEN -1 ELSE {_bin_index_sql(column, edges)} END"
        bin_stats = run_sql(
            "SELECT cell, MIN(v) AS low, MAX(v) AS high, COUNT(*) AS n"
            f" FROM (SELECT {column} AS v, {bin_sql} AS cell FROM {source_sql}) cells GROUP BY cell"
        )
        bins = [_HistogramBin(*stats) for _, *stats in sorted(map(tuple, bin_stats))]
        non_null_bins = [
            _HistogramBin(_clamp_to_finite(low), _clamp_to_finite(high), count)
            for low, high, count in bins
            if low is not None
        ]
        oversized_bins = [
            hist_bin
            for hist_bin in non_null_bins
            if hist_bin.rows > max_bin_rows and hist_bin.low < hist_bin.high
        ]
        if not oversized_bins:
            return bins
        num_sub_bins = max(_NEW_BINS_PER_PASS // len(oversized_bins), 4)
        new_edges = (
            edge
            for hist_bin in oversized_bins
            for edge in _equal_width_edges(hist_bin, num_sub_bins)
        )
        edges = sorted({*_coalesce_bin_edges(non_null_bins, max_bin_rows), *new_edges})


def _coalesce_bin_edges(
    bins: list[_HistogramBin], max_bin_rows: float
) -> Iterator[Value]:
    """Yield the edges left after merging small adjacent bins, which keeps the query short."""
    merged_rows = 0
    for hist_bin in bins:
        if merged_rows + hist_bin.rows > max_bin_rows:
            yield hist_bin.low
            merged_rows = 0
        merged_rows += hist_bin.rows


def _equal_width_edges(hist_bin: _HistogramBin, num_sub_bins: int) -> Iterator[Value]:
    yield hist_bin.high
    for index in range(1, num_sub_bins):
        if isinstance(hist_bin.low, (int, dt.date)):
            yield hist_bin.low + (hist_bin.high - hist_bin.low) * index // num_sub_bins
        else:
            yield _clamp_to_finite(
                hist_bin.low / num_sub_bins * (num_sub_bins - index)
                + hist_bin.high / num_sub_bins * index
            )


def _bin_index_sql(column: str, edges: Sequence[Value], offset: int = 0) -> str:
    """Build a portable SQL expression that finds the bin index by binary search over ``edges``."""
    if not edges:
        return str(offset)
    middle = len(edges) // 2
    left_sql = _bin_index_sql(column, edges[:middle], offset)
    right_sql = _bin_index_sql(column, edges[middle + 1 :], offset + middle + 1)
    return f"CASE WHEN {column} < {_to_sql_literal(edges[middle])} THEN {left_sql} ELSE {right_sql} END"


def _less_than_sql(columns: Sequence[str], split_point: SplitPoint) -> str:
    """Build a null-safe predicate for rows that sort before ``split_point``, with nulls first."""
    (column, *remaining_columns), (value, *remaining_values) = columns, split_point
    predicate = (
        "1 = 0"
        if value is None
        else f"{column} IS NULL OR {column} < {_to_sql_literal(value)}"
    )
    if not remaining_values:
        return predicate
    return f"{predicate} OR {_equals_sql(column, value)} AND ({_less_than_sql(remaining_columns, remaining_values)})"


def _equals_sql(column: str, value: Value | None) -> str:
    return (
        f"{column} IS NULL" if value is None else f"{column} = {_to_sql_literal(value)}"
    )


def _to_sql_literal(value: Value) -> str:
    if isinstance(value, dt.date):
        return f"CAST('{value.isoformat()}' AS DATE)"
    return f"{value:.16e}" if isinstance(value, float) else f"{Decimal(value):f}"


def _is_finite(value: Value | None) -> bool:
    return value is None or isinstance(value, dt.date) or math.isfinite(value)


def _clamp_to_finite(value: Value) -> Value:
    """Clamp a value to the range of SQL literals. NaN maps to the maximum, as it sorts last."""
    if _is_finite(value):
        return value
    return -sys.float_info.max if value < 0 else sys.float_info.max
