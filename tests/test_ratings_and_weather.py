"""Tests for what the SQL comparisons miss: partitioning, row order and date edge cases."""

import datetime as dt

from reelgauge.plans.ratings.load import export_by_month, read_monthly_export
from reelgauge.plans.weather.queries import precipitation_last_year
from reelgauge.plans.weather.series import daily_series
from reelgauge.plans.weather.stations import find_reading_gaps, summarize_trailing_year
from reelgauge.session import session_settings
from reelgauge.sources.tables import MEASUREMENT_SCHEMA, RATINGS_SCHEMA
from tests.support import assert_same_rows, make_df, collect_rows

FEBRUARY_1970 = 31 * 86_400


def day(epoch_day):
    return dt.date(1970, 1, 1) + dt.timedelta(epoch_day)


def make_measurements_df(spark, epoch_days):
    return make_df(
        spark,
        MEASUREMENT_SCHEMA,
        [(n, "A", day(d), None, None) for n, d in enumerate(epoch_days)],
    )


def test_finds_gaps_across_bitmap_word_boundaries_and_before_epoch(spark):
    gaps_df = find_reading_gaps(
        make_measurements_df(spark, [-65, -64, -2, -1, 0, 63, 63, 64, 300])
    )
    gap_ranges = [(-63, -3), (1, 62), (65, 299)]
    assert_same_rows(
        gaps_df,
        [("A", day(first), day(last), last - first + 1) for first, last in gap_ranges],
    )


def test_trailing_year_has_up_to_366_distinct_days(spark):
    summary_df = summarize_trailing_year(
        make_measurements_df(spark, [*range(400), 399])
    )
    assert collect_rows(summary_df.select("reading_count", "day_count")) == [(367, 366)]


def test_overwriting_one_month_preserves_other_partitions(spark, tmp_path):
    ratings = [
        (1, 1, 1.0, FEBRUARY_1970 - 1),
        (2, 2, 2.0, FEBRUARY_1970),
        (3, 3, 3.0, None),
    ]
    export_by_month(make_df(spark, RATINGS_SCHEMA, ratings), str(tmp_path))
    january_files = set((tmp_path / "rating_month=1970-01").iterdir())

    export_by_month(
        make_df(spark, RATINGS_SCHEMA, [(4, 4, 4.0, FEBRUARY_1970)]), str(tmp_path)
    )
    assert set((tmp_path / "rating_month=1970-01").iterdir()) == january_files
    exported_df = read_monthly_export(spark, str(tmp_path)).select(
        "user_id", "rating_month"
    )
    assert_same_rows(exported_df, [(1, "1970-01"), (4, "1970-02"), (3, "unknown")])


def test_precipitation_series_is_sorted_by_date(spark, awkward_dir, large_data_plans):
    dates = [
        row.obs_date for row in precipitation_last_year(spark, awkward_dir).collect()
    ]
    assert dates == sorted(dates)


def test_rating_month_is_correct_for_date_skipped_by_session_time_zone(spark, tmp_path):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        export_by_month(
            make_df(spark, RATINGS_SCHEMA, [(1, 1, 1.0, 788_875_200)]), str(tmp_path)
        )
    assert read_monthly_export(spark, str(tmp_path)).first().rating_month == "1994-12"


def test_daily_series_partition_count_scales_with_input_size(spark):
    cores = spark.sparkContext.defaultParallelism
    stations = [f"station {n}" for n in range(60 * cores)]
    rows = [
        (n, station, dt.date(2017, 1, 1), 0.0, 70.0)
        for n, station in enumerate(stations)
    ]
    superseded_rows = [
        (-n, stations[0], dt.date(2017, 1, 1), 1.0, 0.0) for n in range(1, 100)
    ]
    series_df = daily_series(
        make_df(spark, MEASUREMENT_SCHEMA, rows + superseded_rows), rows_per_task=20
    )
    assert series_df.selectExpr("spark_partition_id()").distinct().count() >= 3 * cores
    assert_same_rows(
        series_df,
        [(station, dt.date(2017, 1, 1), True, 0.0, 70.0, 0) for station in stations],
    )
