"""Record linkage between film pages and catalogue rows, used to repair missing or broken links.

Both sources are normalized to the same features: title, date, running time and so on. Pages or rows
with identical features are deduplicated before scoring. A few selective blocking keys, such as the
title or the date plus running time, assign them to blocks, and every distinct row in a page's
blocks is a candidate. Large blocks are tiled across many tasks. A logistic regression, trained on
the pages with valid links, scores all candidates.
"""

import functools
import operator

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    count,
    equal_null,
    exp,
    explode,
    get,
    isnotnull,
    levenshtein,
    lit,
    log,
    lower,
    min_by,
    nullif,
    nullifzero,
    regexp_extract_all,
    regexp_replace,
    replace,
    rint,
    sha2,
    size,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from reelgauge.functions.dates import EXACT_DAY_PATTERNS, first_date, iso_date
from reelgauge.functions.durations import minutes
from reelgauge.functions.money import dollars
from reelgauge.functions.numbers import decimal_number
from reelgauge.functions.records import as_string, as_strings
from reelgauge.operators.joins import lookup_join, tiled_join
from reelgauge.operators.records import filter_by_keys
from reelgauge.operators.rows import with_columns_in_steps
from reelgauge.plans.wiki.fields import (
    DIRECTOR_KEYS,
    SERIES_KEY,
    get_field_text,
    field_value,
    extract_imdb_id,
)
from reelgauge.scratch import materialize
from reelgauge.session import run_concurrently

# A page and a row are compared if they share a title or match on all features of one of these keys.
_BLOCKING_KEYS = (
    ("date", "runtime"),
    ("date", "company"),
    ("year", "runtime", "company"),
    ("year", "budget", "revenue"),
)

# A name in the catalogue's nested fields; names that contain an apostrophe are double-quoted.
_NESTED_NAME = r"""'name': (['"])(.*?)\1"""
# Title affixes that vary between sources: a leading article or a suffix like "(1999 film)".
_TITLE_AFFIXES = r"^\s*(?:the|an?)\s|\([^()]*\)\s*$"


def propose_links(
    records: DataFrame,
    catalogue: DataFrame,
    is_training: Column,
    min_score: float = 0.2,
) -> DataFrame:
    """Return each film page's ``has_known_match`` flag and proposed catalogue ``row_no``.

    IMDb ids are used only as labels, and only for pages that satisfy ``is_training``, a predicate
    on ``record_no``. ``score`` is the predicted match probability; no link is proposed below
    ``min_score``.
    """
    pages, catalogue_rows = run_concurrently(
        records.sparkSession,
        lambda: materialize(_extract_page_features(records)),
        lambda: materialize(_extract_catalogue_features(catalogue)),
    )
    known_ids = catalogue_rows.select("imdb_id", lit(True).alias("is_known")).distinct()
    pages = materialize(
        lookup_join(pages, known_ids, ["imdb_id"], "left")
        .select(
            "record_no",
            isnotnull("is_known").alias("has_known_match"),
            col("traits").alias("page"),
            when(is_training & col("is_known"), col("imdb_id")).alias("training_id"),
        )
        .withColumn("profile", sha2(to_json(struct("page", "training_id")), 256))
    )
    candidates = materialize(_candidates(pages, catalogue_rows))
    score = _fit_match_probability(candidates.filter("label IS NOT NULL"))
    best_matches = (
        candidates.withColumn("score", score)
        .filter(col("score") >= min_score)
        .groupBy("profile")
        .agg(
            min_by("row_no", struct(-col("score"), "row_no")).alias("row_no"),
            F.max("score").alias("score"),
        )
    )
    proposals = lookup_join(pages, best_matches, ["profile"], "left")
    return proposals.select("record_no", "has_known_match", "row_no", "score")


def _extract_page_features(records: DataFrame) -> DataFrame:
    name_fields = {
        "imdb_id": extract_imdb_id(),
        "title": as_string(field_value("title")),
        "companies": as_strings(field_value("Production company(s)")),
        "countries": as_strings(field_value("Country")),
        "languages": as_strings(field_value("Language")),
    }
    raw_fields = {
        "year": field_value("year").try_cast("smallint"),
        "date": get_field_text("Release date"),
        "runtime": lower(get_field_text("Running time")),
        "budget": get_field_text("Budget"),
        "revenue": get_field_text("Box office"),
    }
    dates = {
        "date": first_date(col("date"), EXACT_DAY_PATTERNS),
        "year": coalesce("year", year(first_date(col("date")))),
    }
    amounts = {
        "runtime": minutes(col("runtime")),
        "budget": dollars(col("budget"), skip_citations=True),
        "revenue": dollars(col("revenue"), skip_citations=True),
    }
    pages = filter_by_keys(records, any_of=DIRECTOR_KEYS, none_of=[SERIES_KEY])
    features = {"traits": _normalize_features(original_title="title")}
    return with_columns_in_steps(
        pages, name_fields, raw_fields, dates, amounts, features
    ).select("record_no", "imdb_id", "traits")


def _extract_catalogue_features(catalogue: DataFrame) -> DataFrame:
    def extract_names(column: str) -> Column:
        return regexp_extract_all(column, lit(_NESTED_NAME), 2)

    date = iso_date(trim("release_date"))
    amounts = {
        name: decimal_number(col(name)) for name in ("runtime", "budget", "revenue")
    }
    return catalogue.withColumns(
        {
            "date": date,
            "year": year(date),
            **amounts,
            "companies": extract_names("production_companies"),
            "countries": extract_names("production_countries"),
            "languages": extract_names("spoken_languages"),
        }
    ).select(
        "row_no",
        "imdb_id",
        _normalize_features(original_title="original_title").alias("traits"),
    )


def _normalize_features(original_title: str) -> Column:
    """Build a struct of features that are comparable across sources; missing values are null."""

    def normalize_title(column: str) -> Column:
        trimmed = regexp_replace(lower(column), _TITLE_AFFIXES, "")
        expanded = replace(trimmed, lit("&"), lit("and"))
        return nullif(regexp_replace(expanded, r"[^\p{L}\p{N}]", ""), lit(""))

    def log_bucket(column: str) -> Column:
        return rint(log(1.05, column)).alias(column)

    return struct(
        normalize_title("title").alias("title"),
        normalize_title(original_title).alias("original_title"),
        "date",
        "year",
        nullifzero("runtime").alias("runtime"),
        log_bucket("budget"),
        log_bucket("revenue"),
        get("companies", 0).alias("company"),
        "companies",
        "countries",
        "languages",
    )


def _candidates(pages: DataFrame, catalogue_rows: DataFrame) -> DataFrame:
    """Pair each page ``profile`` with every distinct catalogue row in its blocks.

    Each pair has a comparison vector (``evidence``) and, for training pages, a ``label``.
    """
    profiles = pages.select("profile", "page", "training_id").distinct()
    distinct_rows = catalogue_rows.groupBy("traits").agg(
        F.min("row_no").alias("row_no"), min_by("imdb_id", "row_no").alias("imdb_id")
    )
    page_keys, row_keys = run_concurrently(
        pages.sparkSession,
        lambda: materialize(profiles.withColumn("key", _blocking_keys(col("page")))),
        lambda: materialize(
            distinct_rows.withColumn("key", _blocking_keys(col("traits")))
        ),
    )
    block_sizes = row_keys.groupBy("key").agg(count("*").alias("rivals"))
    page_keys = materialize(lookup_join(page_keys, block_sizes, ["key"]))
    is_match = when(isnotnull("training_id"), equal_null("training_id", "imdb_id"))
    return (
        tiled_join(page_keys, row_keys, "key", ("profile", "row_no"))
        .groupBy(
            "profile",
            "row_no",
            is_match.cast("double").alias("label"),
            array(
                *map(_encode_agreement, _match_conditions(col("page"), col("traits")))
            ).alias("evidence"),
        )
        .agg((F.min("rivals") == 1).alias("is_alone"))
        .withColumn(
            "evidence", array_append("evidence", _encode_agreement(col("is_alone")))
        )
        .drop("is_alone")
    )


def _blocking_keys(features: Column) -> Column:
    """Explode into one row per blocking key (at most six) whose features are all non-null."""
    title_keys = [(0, [name]) for name in ("title", "original_title")]
    keys = []
    for key_type, names in (*title_keys, *enumerate(_BLOCKING_KEYS, 1)):
        values = [features[name] for name in names]
        all_present = functools.reduce(operator.and_, map(isnotnull, values))
        keys.append(when(all_present, xxhash64(lit(key_type), *values)))
    return explode(array_distinct(array_compact(array(*keys))))


def _match_conditions(page: Column, row: Column) -> list[Column]:
    """Return one predicate per feature comparison; null if either side lacks the feature."""

    def overlaps(name: str) -> Column:
        both_non_empty = (size(page[name]) > 0) & (size(row[name]) > 0)
        return when(both_non_empty, arrays_overlap(page[name], row[name]))

    return [
        *(
            page[name] == row[name]
            for name in (
                "title",
                "original_title",
                "date",
                "year",
                "runtime",
                "budget",
                "revenue",
            )
        ),
        levenshtein(page["title"], row["title"], 3) >= 0,
        F.abs(page["year"] - row["year"]) <= 1,
        F.abs(page["runtime"] - row["runtime"]) <= 10,
        *map(overlaps, ("companies", "countries", "languages")),
    ]


def _encode_agreement(test: Column) -> Column:
    """Encode a comparison as 1 for agreement, -1 for disagreement and 0 for null."""
    return zeroifnull(test.cast("double") * 2 - 1)


def _fit_match_probability(training: DataFrame) -> Column:
    """Fit the logistic regression and return the match probability as a column expression."""
    # Comparison vectors have low cardinality, so fit on distinct patterns weighted by count
    # rather than on all pairs.
    patterns = training.groupBy("evidence", "label").count()
    # Two pseudo-observations (full agreement is a match, full disagreement is a non-match) keep
    # the fit well defined when few links are known.
    num_features = len(_match_conditions(col("page"), col("traits"))) + 1
    prior = training.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(2D * id - 1, {num_features})", "double(id)", "1L"
    )
    examples = materialize(patterns.union(prior)).withColumn(
        "features", array_to_vector(col("evidence"))
    )
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=0.01, tol=0.01
    ).fit(examples)
    terms = (
        col("evidence")[i] * float(w)
        for i, w in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + exp(-(functools.reduce(operator.add, terms) + model.intercept)))
