"""Parse free-text dates, ISO dates and epoch seconds, independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    expr,
    lit,
    nullifzero,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

# English month names.
MONTHS = (
    "January February March April May June July August September October November December"
).split()
_MONTH = "|".join(MONTHS)

# The range of a signed 64-bit nanosecond timestamp. Values outside it are misparsed, such as the
# "1080" in "1080p" or an epoch in milliseconds, and would break pandas and Arrow consumers.
EARLIEST_DATE = "1677-09-22"
LATEST_DATE = "2262-04-11"
MAX_EPOCH_SECONDS = 9_223_372_036

# The four release date formats. The full-date patterns only match days from 10 onward, so
# "July 4, 1996" falls back to the year-only pattern.
STANDARD_DATE_PATTERNS = (
    rf"(?<month>{_MONTH})\s(?<day>[123][0-9]),\s(?<year>[0-9]{{4}})",
    r"(?<year>[0-9]{4}).(?<month>[01][0-9]).(?<day>[123][0-9])",
    rf"(?<month>{_MONTH})\s(?<year>[0-9]{{4}})",
    r"(?<year>[0-9]{4})",
)

# Full-date patterns that match any day of the month, in month-, day- or year-first order.
EXACT_DAY_PATTERNS = (
    rf"(?<month>{_MONTH})\s(?<day>[0-9]{{1,2}}),\s(?<year>[0-9]{{4}})",
    rf"(?<![0-9])(?<day>[0-9]{{1,2}})\s(?<month>{_MONTH})\s(?<year>[0-9]{{4}})",
    r"(?<year>[0-9]{4})[-/.](?<month>[0-9]{2})[-/.](?<day>[0-9]{2})",
)

_GROUP_NAME = re.compile(r"\?<(year|month|day)>")


def date_form(text: Column, forms: Sequence[str] = STANDARD_DATE_PATTERNS) -> Column:
    """Return the 1-based index of the pattern matching the leftmost date, or null if none does."""
    match = regexp_extract(text, _combine_patterns(forms), 0)
    match_flags = array(*(match.rlike(rf"(?Ud)\A{pattern}\z") for pattern in forms))
    return nullifzero(array_position(match_flags, True)).cast("int")


def first_date(text: Column, forms: Sequence[str] = STANDARD_DATE_PATTERNS) -> Column:
    """Extract the leftmost date in the text, or null if it is missing, invalid or out of range.

    Each regex in ``forms`` must capture only ``year`` and, optionally, ``month`` and ``day``. A
    missing month or day defaults to 1. If several match at one position, the first listed is used.
    """
    pattern = _combine_patterns(forms)
    # Groups from unmatched patterns are empty, so all backreferences can be concatenated.
    groups = list(enumerate(_GROUP_NAME.findall("".join(forms)), 1))
    replacement = "-".join(
        "".join(f"${index}" for index, name in groups if name == part)
        for part in ("year", "month", "day")
    )
    date_str = regexp_replace(regexp_extract(text, pattern, 0), pattern, replacement)
    for month_number, month_name in enumerate(MONTHS, 1):
        date_str = replace(date_str, lit(month_name), lit(str(month_number)))
    date = btrim(date_str, lit("-")).try_cast("date")
    return when(date.between(EARLIEST_DATE, LATEST_DATE), date)


def iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for invalid input."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def is_plausible_epoch(seconds: Column) -> Column:
    """Check whether a value is within the supported range of epoch seconds. Nulls propagate."""
    return seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC, or null if out of range."""
    valid_seconds = when(is_plausible_epoch(seconds), seconds)
    return (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL 1 SECOND") * valid_seconds
    )


def _combine_patterns(forms: Sequence[str]) -> str:
    """Join the patterns into one alternation so matches are chosen by position, not priority."""
    return "(?Ud)" + _GROUP_NAME.sub("", "|".join(forms))
