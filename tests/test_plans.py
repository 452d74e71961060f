"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from reelgauge.plans.catalogue import queries as catalogue
from reelgauge.plans.movies import queries as movies
from reelgauge.plans.ratings import queries as ratings
from reelgauge.plans.weather import queries as weather
from reelgauge.plans.wiki import queries as wiki
from reelgauge.session import session_settings
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    settings = {
        "spark.sql.maxMetadataStringLength": "9999",
        "spark.sql.debug.maxToStringFields": "999",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield lambda query: get_physical_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        movies.movies_with_ratings,
        movies.release_date_outliers,
        wiki.unmatched_money_text,
        wiki.wiki_fields_merged,
    ],
)
def test_each_record_is_parsed_once(plan_of, query):
    assert plan_of(query).count("parseJson") == 1


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (wiki.box_office_amounts, 0),
        (catalogue.catalogue_clean, 0),
        (ratings.ratings_with_times, 0),
        (ratings.rating_counts_pivot, 1),
        (ratings.latest_ratings, 1),
        (movies.movies_reconciled, 2),
        (movies.movies_with_ratings, 4),
    ],
)
def test_shuffle_count(plan_of, query, shuffles):
    assert len(re.findall(r"- Exchange ", plan_of(query))) == shuffles


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (weather.precipitation_last_year, "GreaterThanOrEqual(obs_date,2016-08-23)"),
        (weather.temperatures_between_dates, "LessThanOrEqual(obs_date,2017-02-28)"),
        (weather.top_station_temperatures, "EqualTo(station,"),
        (catalogue.catalogue_clean, "(adult,False)"),
    ],
)
def test_filters_are_pushed_down_to_the_scan(plan_of, query, pushed):
    assert (
        pushed in re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan_of(query))[1]
    )


def test_unused_columns_and_fields_are_pruned(plan_of):
    assert "epoch_seconds" not in plan_of(movies.movies_with_ratings)
    titles_plan = plan_of(movies.title_mismatches)
    assert "overview" not in titles_plan
    assert "Starring" not in titles_plan


def test_film_sources_are_not_auto_broadcast(spark, sample_dir):
    assert "Broadcast" not in get_physical_plan(
        movies.movies_reconciled(spark, sample_dir)
    )


def test_column_profile_scans_table_once(plan_of):
    assert plan_of(catalogue.catalogue_column_profile).count("FileScan") == 1


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit.*Partial", plan_of(movies.top_films_per_year))


@pytest.mark.parametrize(
    "query", [ratings.distinct_raters_approx, ratings.rating_time_quartiles_approx]
)
def test_sketch_queries_are_lazy_and_scan_ratings_once(spark, plan_of, query):
    jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    assert plan_of(query).count("FileScan") == 1
    assert set(spark.sparkContext.statusTracker().getJobIdsForGroup()) <= set(
        jobs_before
    )
