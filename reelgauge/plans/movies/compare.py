"""Consistency checks between the two film sources. Most take ``FilmSources.pairs()`` as input."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)

from reelgauge.functions.text import is_null_or_different, is_blank
from reelgauge.operators.histograms import with_grid_cell
from reelgauge.plans.catalogue.clean import filter_valid_rows
from reelgauge.plans.movies.reconcile import ZERO_FILLED, is_wrong_match
from reelgauge.plans.wiki.films import film_records
from reelgauge.scratch import materialize

# The seven fields present in both sources, as (wiki column, catalogue column).
OVERLAPPING_COLUMNS = (
    ("title_wiki", "title_kaggle"),
    ("running_time", "runtime"),
    ("budget_wiki", "budget_kaggle"),
    ("box_office", "revenue"),
    ("release_date_wiki", "release_date_kaggle"),
    ("language", "original_language"),
    ("production_companies_wiki", "production_companies_kaggle"),
)
_PAIR_TITLE_COLUMNS = ("row_no", "imdb_id", "title_wiki", "title_kaggle")


def select_overlapping_columns(pairs: DataFrame) -> DataFrame:
    """Select the columns present in both sources, without filling or reconciling values."""
    return pairs.select(
        "row_no",
        "imdb_id",
        *(name for columns in OVERLAPPING_COLUMNS for name in columns)
    )


def find_title_mismatches(pairs: DataFrame) -> DataFrame:
    """Return the pairs whose titles differ or are null."""
    return pairs.filter(
        is_null_or_different(col("title_wiki"), col("title_kaggle"))
    ).select(*_PAIR_TITLE_COLUMNS)


def find_false_matches(pairs: DataFrame) -> DataFrame:
    """Return the pairs whose release dates indicate that the wiki page links to the wrong film."""
    date_columns = ("release_date_wiki", "release_date_kaggle")
    return pairs.filter(is_wrong_match()).select(*_PAIR_TITLE_COLUMNS, *date_columns)


def find_incomplete_pairs(pairs: DataFrame) -> DataFrame:
    """Return one row per pair and ``problem``: a blank catalogue title or a null wiki date."""
    problems = array(
        when(is_blank(col("title_kaggle")), "blank_title"),
        when(isnull("release_date_wiki"), "no_wiki_date"),
    )
    flagged = pairs.select(
        "row_no", explode(problems).alias("problem"), "imdb_id", "title_wiki"
    )
    return flagged.filter("problem IS NOT NULL")


def compute_numeric_grids(pairs: DataFrame, bins: int = 20) -> DataFrame:
    """Compute 2D histograms of wiki values (x) against catalogue values (y), treating null as 0.

    Revenue gets a second histogram that excludes box office values of a billion or more, because
    those outliers compress the scale of the first.
    """
    numeric_df = materialize(
        pairs.select(*(name for columns in ZERO_FILLED.values() for name in columns))
    )
    comparisons = {
        name: (numeric_df, *columns) for name, columns in ZERO_FILLED.items()
    }
    under_billion = numeric_df.filter(col("box_office") < 1e9)
    comparisons["revenue_under_billion"] = (under_billion, *ZERO_FILLED["revenue"])

    binned_dfs = (
        with_grid_cell(
            df.select(wiki_col, catalogue_col).toDF("x", "y").fillna(0), bins
        ).select(lit(name).alias("comparison"), "x_bin", "y_bin")
        for name, (df, catalogue_col, wiki_col) in comparisons.items()
    )
    return (
        functools.reduce(DataFrame.union, binned_dfs)
        .groupBy("comparison", "x_bin", "y_bin")
        .agg(count("*").alias("pair_count"))
    )


def compute_date_grid(pairs: DataFrame, bins: int = 20) -> DataFrame:
    """Compute a 2D histogram of non-null release dates, wiki (x) against catalogue (y)."""
    epoch_days = pairs.select(
        unix_date("release_date_wiki").alias("x"),
        unix_date("release_date_kaggle").alias("y"),
    )
    return (
        with_grid_cell(materialize(epoch_days), bins)
        .groupBy("x_bin", "y_bin")
        .agg(
            count("*").alias("pair_count"), count_if(expr("x = y")).alias("equal_count")
        )
    )


def count_language_pairs(pairs: DataFrame) -> DataFrame:
    """Count pairs by catalogue language code and the full list of wiki languages."""
    return pairs.groupBy("original_language", "language").agg(
        count("*").alias("pair_count")
    )


def count_zero_fills(pairs: DataFrame) -> DataFrame:
    """Count, per field, the catalogue values that are kept, filled, left at zero or null."""
    field_stats = []
    for name, (primary, fallback) in ZERO_FILLED.items():
        is_unknown = col(primary) == 0
        can_fill = coalesce(col(fallback) != 0, lit(False))
        field_stats.append(
            struct(
                lit(name).alias("field"),
                count_if(~is_unknown).alias("kept_count"),
                count_if(is_unknown & can_fill).alias("filled_count"),
                count_if(is_unknown & ~can_fill).alias("unfilled_count"),
                count_if(isnull(primary)).alias("null_count"),
            )
        )
    return pairs.agg(array(*field_stats).alias("fields")).select(inline("fields"))


def compute_match_coverage(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each IMDb ID's row count per source and whether it matches or fans out in the join."""
    wiki_ids, catalogue_ids = (
        df.select("imdb_id", lit(is_page).alias("is_page"))
        for df, is_page in (
            (film_records(records), True),
            (filter_valid_rows(catalogue), False),
        )
    )
    counts = (
        wiki_ids.union(catalogue_ids)
        .filter("imdb_id IS NOT NULL")
        .groupBy("imdb_id")
        .agg(
            count_if("is_page").alias("wiki_count"),
            count_if(~col("is_page")).alias("catalogue_count"),
        )
    )
    return counts.withColumn(
        "status",
        when(col("catalogue_count") == 0, "wiki_only")
        .when(col("wiki_count") == 0, "catalogue_only")
        .when(col("catalogue_count") > 1, "multiplied")
        .otherwise("matched"),
    )
