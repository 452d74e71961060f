"""Expression helpers shared by the other column functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how many times ``body`` references it.

    Spark does not eliminate common subexpressions across ``when`` branches, so a regex used in
    several branches would otherwise be evaluated once per branch.
    """
    return transform(array(value), body)[0]


def quoted(name: str) -> str:
    """Quote a column or table name with backticks so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Escape a string as a Spark SQL literal, for clauses that do not support parameters."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
