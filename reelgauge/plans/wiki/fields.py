"""Field names in the scraped pages, and expressions that extract them from a ``record`` column."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_substr

from reelgauge.functions.records import as_string, as_text, first_present_value

# Keys that distinguish film pages from pages about people or TV series.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"

# Matches the IMDb id, the join key between the two sources.
FILM_ID_PATTERN = "tt[0-9]{7}"

MONEY_FIELDS = ("Box office", "Budget")

# Keys that hold a film's alternate titles.
ALTERNATE_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune–Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)

# Maps each canonical field to its source keys, highest priority first.
FIELD_KEYS = {
    "Composer(s)": ("Theme music composer", "Music by", "Composer(s)"),
    "Country": ("Country of origin", "Country"),
    "Director": ("Directed by", "Director"),
    "Distributor": ("Distributed by", "Distributor"),
    "Editor(s)": ("Edited by", "Editor(s)"),
    "Producer(s)": ("Producer", "Produced by", "Producer(s)"),
    "Production company(s)": (
        "Productioncompany ",
        "Productioncompanies ",
        "Production company(s)",
    ),
    "Release date": ("Released", "Release Date", "Original release", "Release date"),
    "Running time": ("Length", "Running time"),
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
        "Writer(s)",
    ),
}


def field_value(field: str) -> Column:
    """Return a field's value, resolving aliases for canonical fields and otherwise by exact key."""
    return first_present_value(col("record"), FIELD_KEYS.get(field, (field,)))


def get_field_text(field: str) -> Column:
    """Return a field as a single string, joining list elements with spaces."""
    return as_text(field_value(field))


def extract_imdb_id() -> Column:
    """Extract the first IMDb id from the page's link, or null if there is none."""
    return regexp_substr(as_string(field_value(LINK_KEY)), lit(FILM_ID_PATTERN))
