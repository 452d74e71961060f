"""Parse free-text durations, such as "102 minutes" or "1h 42m"."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract

# Duration patterns: plain minutes, a loose prefix match for minutes, and either hours with
# optional minutes or minutes only. (?U) makes \s match Unicode whitespace.
PLAIN_MINUTES = r"(?iU)\A[0-9]*\s*minutes\z"
LOOSE_MINUTES = r"(?iU)\A[0-9]*\s*m"
HOURS_OR_MINUTES = r"(?U)([0-9]++)\s*ho?u?r?s?\s*([0-9]*)|([0-9]++)\s*m"


def minutes(text: Column) -> Column:
    """Extract the leftmost duration in minutes. Return 0 if unparseable and null for null input."""
    # Prepend a zero so that an unmatched capture group casts to 0.
    hours, extra_minutes, standalone_minutes = (
        concat(lit("0"), regexp_extract(text, HOURS_OR_MINUTES, group)).cast("double")
        for group in (1, 2, 3)
    )
    return hours * 60 + extra_minutes + standalone_minutes
