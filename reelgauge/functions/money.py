"""Dollar amounts in free text, such as "$10–12 million" or "US$ 1,234,567 [3]"."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, when

# Patterns for the start of a range, a citation marker, and the two amount formats.
# (?U) makes \s match Unicode whitespace; (?d) makes the dot match anything except a line feed.
RANGE_START = r"(?d)\$.*[-—–](?![a-z])"
CITATION_MARK = r"(?U)\[[0-9]+\]\s*"
SCALED_AMOUNT = r"(?iU)\$\s*[0-9]++\.?[0-9]*\s*[mb]illi?on"
GROUPED_AMOUNT = r"(?iU)\$\s*[0-9]{1,3}(?:[,.][0-9]{3})+(?!\s[mb]illion)"

MONEY_PATTERNS = {"scaled": SCALED_AMOUNT, "grouped": GROUPED_AMOUNT}


def collapse_ranges(text: Column) -> Column:
    """Reduce a range to its upper bound: "$10–12 million" becomes "$12 million"."""
    return regexp_replace(text, RANGE_START, r"\$")


def strip_citations(text: Column) -> Column:
    """Remove citation markers such as "[3]" and any whitespace that follows them."""
    return regexp_replace(text, CITATION_MARK, "")


def dollars(text: Column, *, skip_citations: bool = False) -> Column:
    """Extract the leftmost dollar amount in the text as a double, or null if there is none.

    Ranges resolve to their upper bound, and every "$" is treated as the same currency. Set
    ``skip_citations`` to allow citation markers inside the amount, as in "$6 [1] million".
    """
    text = collapse_ranges(text)
    if skip_citations:
        text = strip_citations(text)
    match = regexp_extract(text, "|".join(MONEY_PATTERNS.values()), 0)
    amount = regexp_replace(match, "[^0-9.]", "").try_cast("double")
    multiplier = (
        when(match.rlike("[mM]"), 1e6).when(match.rlike("[bB]"), 1e9).otherwise(1.0)
    )
    return when(match != "", amount) * multiplier
