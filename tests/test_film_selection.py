"""Tests that deduplication keeps each film's first record without shuffling the records."""

from pyspark.sql.functions import array, col, lit, to_json

from reelgauge.plans.wiki.films import classify_film_records
from reelgauge.session import GROUP_LIMIT_SETTING, session_settings
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    page,
    get_physical_plan,
    make_records_df,
)


def test_records_are_not_shuffled_when_films_exceed_broadcast_threshold(spark):
    pages_df = make_records_df(spark, *(page(n % 150) for n in range(200)))
    with session_settings(spark, {**LARGE_DATA_SETTINGS, GROUP_LIMIT_SETTING: "10"}):
        classified_df = classify_film_records(pages_df, to_json("record").alias("text"))
        assert "Exchange hashpartitioning" not in get_physical_plan(classified_df)
        expected = [(n, "kept" if n <= 150 else "duplicate") for n in range(1, 201)]
        assert_same_rows(classified_df.select("record_no", "verdict"), expected)


def test_handles_negative_large_and_sparse_record_numbers(spark, either_plan):
    record_numbers = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        31,
        32,
        62,
        63,
        64,
        2**40,
        2**40 + 32,
        2**63 - 1,
    ]
    record_no_col = array(*(lit(n).cast("bigint") for n in record_numbers))[
        col("record_no") - 1
    ]
    pages_df = make_records_df(
        spark, *(page(i // 2) for i in range(len(record_numbers)))
    )
    classified_df = classify_film_records(
        pages_df.withColumn("record_no", record_no_col)
    )
    expected = [
        (n, "duplicate" if i % 2 else "kept") for i, n in enumerate(record_numbers)
    ]
    assert_same_rows(classified_df.select("record_no", "verdict"), expected)
