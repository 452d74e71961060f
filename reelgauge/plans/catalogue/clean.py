"""Row validation and type casting for the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, year

from reelgauge.functions.dates import iso_date
from reelgauge.functions.text import is_outside_domain, to_flag
from reelgauge.operators.casting import find_cast_failures, cast_lenient, cast_strict
from reelgauge.operators.rows import keep_first

# A malformed value fails the load in a strict column and becomes null in a lenient one.
STRICT_TYPES = {
    "id": "bigint",
    "budget": "bigint",
    "popularity": "double",
    "release_date": "date",
}
LENIENT_TYPES = {
    "runtime": "double",
    "revenue": "double",
    "vote_average": "double",
    "vote_count": "bigint",
}


class MalformedCatalogueError(ValueError):
    """Raised when a row to be loaded has a malformed id, budget, popularity or release date."""


def filter_valid_rows(catalogue_df: DataFrame) -> DataFrame:
    """Return the rows that are neither adult nor corrupt, without casting them."""
    return catalogue_df.filter(_is_valid_row())


def filter_corrupt_rows(catalogue_df: DataFrame) -> DataFrame:
    """Return the rows with an invalid ``adult`` flag, which indicates shifted fields."""
    return catalogue_df.filter(is_corrupt())


def is_corrupt() -> Column:
    """Return whether ``adult`` is anything other than exactly 'True' or 'False'."""
    return is_outside_domain(col("adult"), ["True", "False"])


def clean_catalogue(catalogue_df: DataFrame) -> DataFrame:
    """Filter to valid rows and cast them. A malformed value in a strict column fails the action."""
    typed_df = cast_lenient(
        cast_strict(filter_valid_rows(catalogue_df), STRICT_TYPES), LENIENT_TYPES
    )
    return typed_df.withColumn("video", to_flag(col("video"))).drop("adult")


def validate_catalogue(catalogue_df: DataFrame) -> None:
    """Fail fast, reporting a few examples, if :func:`clean_catalogue` would hit a cast error."""
    failures_df = find_cast_failures(
        filter_valid_rows(catalogue_df), STRICT_TYPES, keep=["imdb_id"]
    )
    # Without the sort, take() would scan a valid catalogue in several sequential jobs.
    if examples := failures_df.orderBy("imdb_id").take(3):
        raise MalformedCatalogueError(
            "; ".join(
                f"{e.column_name} of film {e.imdb_id} is {e.raw_text!r}"
                for e in examples
            )
        )


def find_type_failures(catalogue_df: DataFrame) -> DataFrame:
    """Return every value that cannot be cast to its column type, and whether it would fail a load."""
    failures_df = find_cast_failures(
        catalogue_df, STRICT_TYPES | LENIENT_TYPES, keep=["row_no", "adult"]
    )
    stops_load = _is_valid_row() & col("column_name").isin(*STRICT_TYPES)
    return failures_df.withColumn("stops_load", stops_load).drop("adult")


def get_dated_films(catalogue_df: DataFrame) -> DataFrame:
    """Return the first valid row with a parseable ``release_year`` for each ``movie_id``."""
    movie_id = when(col("id").rlike(r"\A[0-9]{1,18}\z"), col("id").try_cast("bigint"))
    films_df = filter_valid_rows(catalogue_df).withColumns(
        {"movie_id": movie_id, "release_year": year(iso_date(col("release_date")))}
    )
    well_formed_df = films_df.filter(
        "movie_id IS NOT NULL AND release_year IS NOT NULL"
    )
    columns = ("movie_id", "row_no", "release_year", "title", "genres")
    return keep_first(well_formed_df.select(*columns), ["movie_id"], ["row_no"])


def _is_valid_row() -> Column:
    return col("adult").eqNullSafe("False")
