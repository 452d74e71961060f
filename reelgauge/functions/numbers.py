"""Parse numeric strings and handle sentinel values that represent missing data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# Stricter than Spark's casts, which also accept tabs, hex, "NaN" and type suffixes such as "4d".
WHOLE_NUMBER = r"[+-]?[0-9]++"
DECIMAL_NUMBER = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_finite(number: Column | str) -> Column:
    """Check whether a number is neither NaN nor infinite. Nulls propagate."""
    return F.abs(_to_column(number).cast("double")) < math.inf


def finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = _to_column(number)
    return when(is_finite(number), number)


def whole_number(text: Column) -> Column:
    """Parse text as a bigint, ignoring surrounding spaces. Return null if invalid."""
    return when(text.rlike(rf"\A *{WHOLE_NUMBER} *\z"), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Parse text as a finite double, ignoring surrounding spaces. Return null if invalid."""
    return when(
        text.rlike(rf"\A *{DECIMAL_NUMBER} *\z"), finite(text.try_cast("double"))
    )


def fill_zero_from(primary: Column, fallback: Column) -> Column:
    """Replace zeros in ``primary`` with ``fallback``. Nulls in ``primary`` are preserved."""
    return when(primary == 0, fallback).otherwise(primary)


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
