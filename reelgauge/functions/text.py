"""String predicates and cleaning helpers. Predicates always return true or false, never null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substr, when

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def to_flag(text: Column, true_text: str = "True") -> Column:
    """Return true if the text equals ``true_text`` exactly, and false otherwise."""
    return text.eqNullSafe(true_text)


def is_blank(text: Column) -> Column:
    """Return true for null or empty strings. Whitespace-only strings are not blank."""
    return text.isNull() | (text == "")


def is_null_or_different(left: Column, right: Column) -> Column:
    """Return true if the values differ or either is null, including when both are null."""
    return coalesce(left != right, lit(True))


def is_outside_domain(value: Column, allowed: Sequence) -> Column:
    """Return true if the value is null or not in ``allowed``."""
    return value.isNull() | ~value.isin(*allowed)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a single leading byte order mark (BOM), if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
