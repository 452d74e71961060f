"""Storage for wide tables, whose data-dependent columns may exceed table or query plan limits.

Columns are stored in groups that share the row key: ``<name>``, ``<name>_1`` and so on. The
metadata table ``<name>_columns`` maps each column to its pivot value and column group.
"""

import functools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, expr, inline, lit

from reelgauge.functions.expressions import quoted
from reelgauge.operators.ordering import with_row_number
from reelgauge.scratch import materialize
from reelgauge.sources.warehouse import Warehouse

COLUMNS_PER_GROUP = 1_000


def replace_wide_table(
    target: Warehouse,
    name: str,
    pivot_values: DataFrame,
    column_name: Column,
    build_group: Callable[[int, dict[str, object]], DataFrame],
    columns_per_group: int = COLUMNS_PER_GROUP,
) -> None:
    """Write a wide table with one column per distinct pivot value, in ascending order.

    ``pivot_values`` must have a single column. ``column_name`` is an expression over ``value`` and
    its ``pos``. ``build_group`` takes a group index and a mapping of column names to pivot values,
    and returns that group's DataFrame.
    """
    column_metadata = materialize(
        with_row_number(pivot_values.toDF("value").distinct(), ["value"])
        .selectExpr("int(place - 1) AS pos", "value")
        .withColumns(
            {"part": expr(f"pos DIV {columns_per_group}"), "column_name": column_name}
        )
    )
    for group_index in range(
        max(math.ceil(column_metadata.count() / columns_per_group), 1)
    ):
        value_by_column = {
            row.column_name: row.value
            for row in _get_group_columns(column_metadata, group_index)
        }
        target.replace(
            _group_table_name(name, group_index),
            build_group(group_index, value_by_column),
        )
    target.replace(f"{name}_columns", column_metadata)


def read_column_groups(source: Warehouse, name: str, cell_type: str) -> list[DataFrame]:
    """Read each column group, packing its columns into a ``cells`` array of (pos, value, cell)."""
    column_metadata = source.read(f"{name}_columns")
    value_type = column_metadata.schema["value"].dataType.simpleString()
    groups = []
    for group_index in range((column_metadata.agg(F.max("part")).first()[0] or 0) + 1):
        group_columns = _get_group_columns(column_metadata, group_index)
        table = source.read(_group_table_name(name, group_index))
        names = [row.column_name for row in group_columns]
        cells = arrays_zip(
            lit([row.pos for row in group_columns]),
            lit([row.value for row in group_columns]),
            array(*map(quoted, names)),
        ).cast(f"array<struct<pos:int, value:{value_type}, cell:{cell_type}>>")
        groups.append(table.withColumn("cells", cells).drop(*names))
    return groups


def read_cells(source: Warehouse, name: str, cell_type: str) -> DataFrame:
    """Unpivot a wide table to one row per cell: the row key, ``pos``, ``value`` and ``cell``."""
    groups = functools.reduce(
        DataFrame.union, read_column_groups(source, name, cell_type)
    )
    return groups.select("*", inline("cells")).drop("cells")


def _get_group_columns(column_metadata: DataFrame, group_index: int) -> list:
    return sorted(column_metadata.filter(col("part") == group_index).collect())


def _group_table_name(name: str, group_index: int) -> str:
    return f"{name}_{group_index}" if group_index else name
