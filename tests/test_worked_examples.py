"""Query tests on small input tables with hand-calculated expected results."""

import json
from datetime import date
from math import inf, log, nan

import pytest

from reelgauge.registry import discover_queries
from tests.support import assert_same_rows, make_delivery, page, write_tables


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that writes the input tables and returns a function to run a named query."""

    def setup_tables(pages=(), rows=(), readings=(), **tables):
        raw_records = [
            record if isinstance(record, str) else json.dumps(record)
            for record in pages
        ]
        data_dir = write_tables(
            tmp_path,
            wiki_records=list(enumerate(raw_records, 1)),
            catalogue=[
                {"row_no": n, "adult": "False", **row} for n, row in enumerate(rows, 1)
            ],
            measurement=[(n, *reading) for n, reading in enumerate(readings)],
            **tables,
        )
        return lambda name, **options: discover_queries()[name](
            spark, data_dir, **options
        )

    return setup_tables


def film(number, **fields):
    return {"id": str(number), "imdb_id": f"tt{number:07d}", **fields}


def test_rating_counts_distinguish_missing_rows_from_null_users(given):
    run = given(
        ratings=[
            *[(1, 7, 4.0, 10)] * 2,
            (2, 7, 4.0, None),
            (None, 7, 0.5, 10),
            (1, 8, 3.25, 10),
            *[(1, 9, invalid_rating, 10) for invalid_rating in (nan, inf, None)],
            (1, None, 5.0, 10),
        ]
    )
    assert_same_rows(
        run("rating_value_counts"), [(7, 4.0, 3, 2), (7, 0.5, 0, 1), (8, 3.25, 1, 1)]
    )
    assert_same_rows(run("rating_counts_pivot"), [(7, 0, *[None] * 6, 3, None, None)])
    for columns_per_group in (1000, 2):
        assert_same_rows(
            run("rating_counts_open_pivot", columns_per_group=columns_per_group),
            [(0.5, 0, 0, 2), (3.25, 1, 1, 1), (4.0, 2, 3, 1)],
        )


def test_ratings_quality_report_latest_ratings_and_last_rows(given, either_plan):
    run = given(
        ratings=[
            *[(1, 7, 2.0, 20)] * 2,
            (1, 7, 3.0, 20),
            (1, 7, 5.0, None),
            (1, 7, nan, 20),
            (2, 7, 7.0, 9_223_372_037),
            *[(None, None, None, None)] * 2,
        ]
    )
    assert_same_rows(run("ratings_quality_report"), [(8, 2, 2, 2, 3, 2, 1, 2)])
    assert_same_rows(
        run("latest_ratings"), [(1, 7, 3.0, 20, 4), (2, 7, 7.0, 9_223_372_037, 1)]
    )
    assert_same_rows(
        run("ratings_last_rows", count=4),
        [
            (4, 1, 7, 2.0, 20),
            (5, 1, 7, 3.0, 20),
            (6, 1, 7, nan, 20),
            (7, 2, 7, 7.0, 9_223_372_037),
        ],
    )
    assert run("ratings_last_rows", count=20).count() == 8


def test_director_scorecard_orphan_ratings_match_coverage_and_dynamic_pivot(given):
    run = given(
        pages=[
            page(1, **{"Directed by": ["Ann", "Ann", "Bo"]}),
            page(2, **{"Directed by": "Ann"}),
            page(2),
            page(3, **{"Directed by": "ann"}),
            page(9),
        ],
        rows=[
            *[film(1, release_date="1990-05-01")] * 2,
            film(2, release_date="2001-01-01"),
            film(3),
            film(3, id=None),
            film(4),
            film(5, adult="True"),
        ],
        ratings=[
            *[(1, 1, 4.0, 0), (None, 1, 2.0, 0), (1, 2, 1.5, 0), (1, 2, nan, 0)],
            *[(1, 4, 4.0, 0), (1, 4, None, 0), (None, 5, 4.0, 0)],
        ],
    )
    first_release = date(1990, 5, 1)
    last_release = date(2001, 1, 1)
    assert_same_rows(
        run("director_scorecard"),
        [
            ("Ann", 2, first_release, last_release, 3, 2.5),
            ("Bo", 1, first_release, first_release, 2, 3.0),
            ("ann", 1, None, None, 0, None),
        ],
    )
    assert_same_rows(
        run("orphan_ratings"),
        [(4, 2, 1, "no_wiki_film"), (5, 1, 0, "not_in_clean_catalogue")],
    )
    assert_same_rows(
        run("source_match_coverage"),
        [
            ("tt0000001", 1, 2, "multiplied"),
            ("tt0000002", 2, 1, "matched"),
            ("tt0000003", 1, 2, "multiplied"),
            ("tt0000004", 0, 1, "catalogue_only"),
            ("tt0000009", 1, 0, "wiki_only"),
        ],
    )
    expected = [
        (1, [0, 0, 1]),
        (1, [0, 0, 1]),
        (2, [1, 0, 0]),
        (3, [0, 0, 0]),
        (None, [0, 0, 0]),
    ]
    assert_same_rows(
        run("movies_with_open_ratings", columns_per_group=2).select(
            "kaggle_id", "rating_counts"
        ),
        [
            (kaggle_id, list(zip([1.5, 2.0, 4.0], counts)))
            for kaggle_id, counts in expected
        ],
    )


def test_genres_and_top_films_break_ties_by_count_and_then_id(given):
    drama = "[{'name': 'Drama'}]"
    drama_war = "[{'name': 'Drama'}, {'name': 'War'}, {'name': 'Drama'}]"
    film_stats = {
        1: (10, 4.0),
        2: (10, 4.0),
        3: (11, 4.0),
        4: (9, 5.0),
        5: (10, 4.5),
        7: (10, 5.0),
    }
    run = given(
        rows=[
            film(1, title="One", release_date="2000-01-01", genres=drama_war),
            film(1, title="Again", release_date="1999-01-01", genres=drama),
            *(film(n, release_date="2000-12-31") for n in (2, 3, 4)),
            film(5, release_date="2000-06-01", genres=drama),
            film(6, release_date="2001-06-01", genres=drama),
            film(7, release_date="2001-02-29", genres=drama),
        ],
        ratings=[
            (None, n, rating, 0)
            for n, (count, rating) in film_stats.items()
            for _ in range(count)
        ],
    )
    assert_same_rows(
        run("genre_year_summary"),
        [
            ("Drama", 2000, 2, 20, 4.25),
            ("War", 2000, 1, 10, 4.0),
            ("Drama", 2001, 1, 0, None),
        ],
    )
    assert_same_rows(
        run("top_films_per_year"),
        [
            (2000, 1, 5, None, 10, 4.5),
            (2000, 2, 3, None, 11, 4.0),
            (2000, 3, 1, "One", 10, 4.0),
            (2000, 4, 2, None, 10, 4.0),
        ],
    )


def test_similar_films_include_most_active_users(given, either_plan):
    users_by_film = {
        1: [1, 2, 3, 4],
        2: [1, 2, 3, 3],
        3: [1, 2, 3, 4, 5, 6],
        4: [1, 2, 7],
        9: [1, 2, 3],
    }
    run = given(
        pages=map(page, (1, 2, 3, 4)),
        rows=map(film, (1, 1, 2, 3, 4)),
        ratings=[
            (user, n, 9.0, 0)
            for n, users in users_by_film.items()
            for user in [*users, None]
        ],
    )
    assert_same_rows(
        run("similar_films"),
        [
            *[(1, 1, 2, 3, 3 / 4), (1, 2, 3, 4, 4 / 6)],
            *[(2, 1, 1, 3, 3 / 4), (2, 2, 3, 3, 3 / 6)],
            *[(3, 1, 1, 4, 4 / 6), (3, 2, 2, 3, 3 / 6)],
        ],
    )


def test_source_comparison_audits_and_grids(given):
    def make_wiki_page(number, running_time, release_date, box_office):
        fields = {
            "Running time": running_time,
            "Release date": release_date,
            "Box office": box_office,
        }
        return page(number, title=f"Page {number}", **fields)

    run = given(
        pages=[
            make_wiki_page(1, "100 minutes", "January 10, 2000", "$2 billion"),
            make_wiki_page(2, "50 minutes", "January 30, 2000", "$100 million"),
            make_wiki_page(3, None, "soon", None),
        ],
        rows=[
            *[film(1, title=" ", runtime="0", revenue="0", release_date="2000-01-10")]
            * 2,
            film(
                2,
                title="",
                runtime="200",
                budget="0",
                revenue="40",
                release_date="2000-01-10",
            ),
            film(3, runtime="10"),
        ],
    )
    assert_same_rows(
        run("zero_fill_audit"),
        [("runtime", 2, 2, 0, 0), ("budget", 0, 0, 1, 3), ("revenue", 1, 2, 0, 1)],
    )
    assert_same_rows(
        run("incomplete_pairs"),
        [
            (3, "blank_title", "tt0000002", "Page 2"),
            (4, "blank_title", "tt0000003", "Page 3"),
            (4, "no_wiki_date", "tt0000003", "Page 3"),
        ],
    )
    # Values exactly on a bin edge (50/100, 10/200, 100 million/2 billion) fall in the upper bin.
    assert_same_rows(
        run("source_number_grids"),
        [
            *[("runtime", 19, 0, 2), ("runtime", 10, 19, 1), ("runtime", 0, 1, 1)],
            ("budget", 10, 10, 4),
            *[("revenue", 19, 0, 2), ("revenue", 1, 19, 1), ("revenue", 0, 0, 1)],
            ("revenue_under_billion", 10, 10, 1),
        ],
    )
    assert_same_rows(run("source_date_grid"), [(0, 10, 2, 2), (19, 10, 1, 0)])


def test_catalogue_type_failures_and_column_profile(given):
    run = given(
        rows=[
            {
                "id": " 7 ",
                "budget": "1.5",
                "popularity": "3e-06",
                "runtime": "NA",
                "title": "",
            },
            {
                "adult": None,
                "id": "-8",
                "budget": "9" * 19,
                "popularity": "NaN",
                "runtime": "",
            },
            {"release_date": "1999-02-29"},
        ]
    )
    assert_same_rows(
        run("catalogue_type_failures"),
        [
            (1, "budget", "1.5", True),
            (1, "runtime", "NA", False),
            (2, "budget", "9" * 19, False),
            (2, "popularity", "NaN", False),
            (3, "release_date", "1999-02-29", True),
        ],
    )
    column_filter = "column_name IN ('id', 'budget', 'popularity', 'title', 'video')"
    assert_same_rows(
        run("catalogue_column_profile").filter(column_filter),
        [
            ("id", 1, 2, 2, 2, "whole"),
            ("budget", 1, 2, 0, 2, "decimal"),
            ("popularity", 1, 2, 0, 1, "text"),
            ("title", 2, 1, 0, 0, "text"),
            ("video", 3, 0, 0, 0, "empty"),
        ],
    )


def test_parses_nested_catalogue_columns(given):
    run = given(
        rows=[
            {
                "genres": """[{'name': "It's, {so}", 'id':-1}, { }, {'id': None,'name':'None'} ]""",
                "belongs_to_collection": """{'note': "'id': 5, 'name': 'x'", "name": ''}""",
                "production_countries": "[{'id': 3, 'iso_3166_1': 'PE', 'name': ' \"Perú\" '}]",
                "production_companies": "[]",
            },
            {
                "genres": "[{'id': 1}, {'id': 2.5}]",
                "spoken_languages": "[{'name': 'a'}] and more",
            },
            {
                "genres": "{'id': 1}",
                "belongs_to_collection": "[{'id': 1}]",
                "spoken_languages": "",
            },
            {"adult": "True", "genres": "[{'id': 1}]"},
        ]
    )
    assert_same_rows(
        run("catalogue_nested_tables"),
        [
            (1, "genres", 0, "-1", "It's, {so}"),
            (1, "genres", 1, None, None),
            (1, "genres", 2, None, "None"),
            (1, "belongs_to_collection", 0, None, ""),
            (1, "production_countries", 0, "PE", ' "Perú" '),
        ],
    )


def test_merges_split_rows_only_when_adjacent(given, either_plan):
    head = {"overview": "Once"}
    complete_row = {"overview": "Whole", "title": ""}
    tail = {
        "adult": " more",
        "belongs_to_collection": "1.5",
        "popularity": "Title",
        "release_date": "9",
    }
    run = given(
        rows=[head, head, tail, tail, head, complete_row, tail, {}, {"adult": None}]
    )
    columns = [
        "row_no",
        "overview",
        "popularity",
        "title",
        "vote_count",
        "release_date",
        "tail_row_no",
    ]
    assert_same_rows(
        run("catalogue_rows_repaired").select(columns),
        [
            *[(n, "Once", None, None, None, None, None) for n in (1, 5)],
            (2, "Once\n more", "1.5", "Title", "9", None, 3),
            *[(n, None, "Title", None, None, "9", None) for n in (4, 7)],
            (6, "Whole", None, "", None, None, None),
            (8, "\n", None, None, None, None, 9),
        ],
    )


def test_money_audits(given):
    run = given(
        pages=[
            {"Budget": "$1-2 million", "Box office": ["$3", "million", "or $4,000"]},
            {"Budget": "[1] x", "Box office": []},
            {"Budget": 5, "Box office": ["$1,000", None]},
            {"Budget": None, "Box office": "$500"},
            {"Budget": True, "Box office": {"US": "$1,000"}},
        ]
    )
    assert_same_rows(
        run("wiki_non_string_money"),
        [
            (1, "Box office", "list", "$3 million or $4,000"),
            (2, "Box office", "list", ""),
            *[(3, "Budget", "number", None), (3, "Box office", "list", None)],
            *[(5, "Budget", "boolean", None), (5, "Box office", "object", None)],
        ],
    )
    assert_same_rows(
        run("money_format_coverage"),
        [("Budget", 2, 1, 0, 1), ("Box office", 3, 1, 1, 2)],
    )
    assert_same_rows(
        run("unmatched_money_text"),
        [(2, "Budget", "[1] x"), (2, "Box office", ""), (4, "Box office", "$500")],
    )


def test_running_time_and_date_audits(given):
    run = given(
        pages=[
            {"Running time": "90\xa0MINUTES", "Release date": "July 14, 1996"},
            {"Running time": ["90", "min."], "Release date": "July 4, 1996"},
            {
                "Running time": "90 minutes",
                "Length": "1 h 30",
                "Release date": "12 March 2001",
            },
            {"Running time": "long", "Length": None, "Release date": "March 2001"},
        ]
    )
    assert_same_rows(
        run("unmatched_running_times"), [(2, "90 min.", True), (3, "1 h 30", False)]
    )
    assert_same_rows(
        run("misread_release_dates"),
        [
            (2, "July 4, 1996", date(1996, 1, 1), date(1996, 7, 4), 185),
            (3, "12 March 2001", date(2001, 3, 1), date(2001, 3, 12), 11),
        ],
    )


def test_wiki_key_profile_schema_drift_and_language_counts(given):
    run = given(
        pages=[
            {"Language": "Thai", "language": None},
            {"Language": ["Thai"]},
            *[{"Language": ["Thai", "Lao"]}] * 2,
            {"Language": ["Lao", "Thai"]},
            {"Language": 7},
            "no object",
        ],
        wiki_files=[
            make_delivery(1, '[{"Language": null, "New": 1}, 2, {"New": 1}]'),
            make_delivery(2, '[{"Cut": 1}'),
        ],
    )
    assert_same_rows(
        run("wiki_key_census"),
        [("Language", 1, 0, 1, 4, 1), ("language", 6, 1, 0, 0, 0)],
    )
    assert_same_rows(
        run("wiki_key_drift"),
        [("Language", 6, 1, "both"), ("language", 1, 0, "gone"), ("New", 0, 2, "new")],
    )
    assert_same_rows(
        run("wiki_language_counts"),
        [
            ("string", ["Thai"], 1),
            ("list", ["Thai"], 1),
            ("list", ["Thai", "Lao"], 2),
            ("list", ["Lao", "Thai"], 1),
            ("missing", [], 2),
        ],
    )


def test_preview_allows_first_and_last_records_to_overlap(given):
    first_rows = [("first", n, n, letter) for n, letter in enumerate("abcde", 1)]
    last_rows = [("last", n, n + 2, letter) for n, letter in enumerate("cdefg", 1)]
    assert_same_rows(
        given(pages="abcdefg")("wiki_records_preview"), first_rows + last_rows
    )


def test_weather_reports(given):
    leap_day = date(2016, 2, 29)
    day_before_cutoff = date(2016, 8, 22)
    cutoff = date(2016, 8, 23)
    run = given(
        readings=[
            *[("A", cutoff, 0.0, 10.0), ("A", cutoff, 3.0, 40.0)],
            ("A", date(2018, 8, 23), nan, 70.0),
            ("A", day_before_cutoff, 9.0, 0.0),
            *[("a", leap_day, None, nan)] * 3,
            ("a", None, 1.0, 1.0),
            ("B", None, None, None),
            *[(None, cutoff, 0.0, None)] * 4,
        ],
        station=[(n, code) for n, code in enumerate(["A", "A", "B", "C", None])],
    )
    assert_same_rows(run("climate_report"), [(4, 7, 6, 0.5, "A", 4, 0.0, 70.0, 30.0)])
    assert_same_rows(run("top_station_temperatures"), [("A", 4, 0.0, 70.0, 30.0)])
    histograms_df = run("top_station_histograms")
    assert histograms_df.count() == 37
    assert_same_rows(
        histograms_df.filter("value_count = 1").select(
            "bins", "bin", "lower_edge", "upper_edge"
        ),
        [
            *[(12, 0, 10.0, 15.0), (12, 6, 40.0, 45.0), (12, 11, 65.0, 70.0)],
            *[(5, 0, 10.0, 22.0), (5, 2, 34.0, 46.0), (5, 4, 58.0, 70.0)],
            *[(20, 0, 10.0, 13.0), (20, 10, 40.0, 43.0), (20, 19, 67.0, 70.0)],
        ],
    )
    assert_same_rows(
        run("station_register_audit"),
        [
            ("A", 2, 4, day_before_cutoff, date(2018, 8, 23), "repeated"),
            ("a", 0, 4, leap_day, leap_day, "unregistered"),
            ("B", 1, 1, None, None, "ok"),
            ("C", 1, 0, None, None, "silent"),
        ],
    )
    assert_same_rows(
        run("calendar_day_normals"),
        [
            (2, 29, 3, None, None, None, None),
            (8, 22, 1, 0.0, 0.0, 0.0, 1.0),
            (8, 23, 7, 10.0, 40.0, 70.0, 1 / 6),
        ],
    )


def test_selection_counts_alternate_titles_running_times_and_middle_records(given):
    pages = [
        page(
            1,
            url="u1",
            French=["Un", "Film"],
            Arabic=None,
            **{"Running time": "90 minutes"},
        ),
        page(1, url="u2", **{"Running time": "95 min (cut)"}),
        page(2, **{"No. of episodes": 3, "Running time": "1 hour 5"}),
        {"Director": "A", "Running time": "long"},
        {"Hebrew": 7},
    ]
    run = given(pages=pages)
    assert_same_rows(
        run("wiki_selection_counts"),
        [
            *[("kept", 1, 1), ("duplicate", 1, 1), ("series", 1, 1)],
            *[("no_link", 1, 0), ("no_director", 1, 0)],
        ],
    )
    assert_same_rows(
        run("wiki_alternate_titles"),
        [
            (1, [("Arabic", None), ("French", ["Un", "Film"])], 4),
            *[(2, None, 4), (3, None, 4), (4, None, 2)],
            (5, [("Hebrew", None)], 0),
        ],
    )
    assert_same_rows(
        run("alternate_title_pages"),
        [(1, "French", "Un Film", "u1"), (5, "Hebrew", None, None)],
    )
    assert_same_rows(run("running_time_format_coverage"), [(4, 1, 2, 3, 1)])
    middle_rows = [(1, 2, json.dumps(pages[1])), (2, 3, json.dumps(pages[2]))]
    assert_same_rows(run("wiki_records_middle", count=2), middle_rows)


def test_source_pairs_language_counts_identity_groups_and_revenue_imputation(given):
    infobox = {
        "Budget": "$2 million",
        "Release date": "July 14, 1996",
        "Running time": "90 minutes",
    }
    run = given(
        pages=[
            page(1, title="Page", Language="French", url="shared", **infobox),
            page(2, Language=["French"]),
            page(5, url="shared"),
        ],
        rows=[
            film(
                1,
                title="Row",
                budget="10",
                revenue="200",
                runtime="88",
                original_language="fr",
            ),
            film(2, budget="100", revenue="20000", original_language="fr"),
            film(3, budget="1000", revenue="0"),
            {**film(5, budget="0"), "id": "3"},
        ],
    )
    expected_pair = (1, "tt0000001", "Page", "Row", 90.0, 88.0, 2e6, 10, None, 200.0)
    expected_pair += (date(1996, 7, 14), None, ["French"], "fr", None, None)
    assert_same_rows(run("source_pairs").filter("row_no = 1"), [expected_pair])
    assert_same_rows(run("source_pairs").select("row_no"), [(1,), (2,), (4,)])
    languages_df = run("source_language_counts")
    assert_same_rows(
        languages_df.select("original_language", "language", languages_df.columns[-1]),
        [("fr", ["French"], 2), (None, None, 1)],
    )
    assert_same_rows(
        run("film_identity_groups"),
        [
            *((f"tt000000{n}", "tt0000001", 3) for n in (1, 3, 5)),
            ("tt0000002", "tt0000002", 1),
        ],
    )
    assert_same_rows(run("revenue_gap_model"), [(3, 1000.0, 2e6, log(2), 2.0, 2)])


def test_station_summaries_last_year_and_daily_series(given):
    def august_date(number):
        return date(2016, 8, number)

    run = given(
        readings=[
            ("A", august_date(21), 1.0, None),
            ("A", august_date(22), 3.0, 99.0),
            ("A", august_date(22), nan, 10.0),
            ("A", august_date(24), 2.0, inf),
            ("A", august_date(26), None, 50.0),
            ("A", august_date(28), None, None),
            ("a", august_date(23), None, 7.0),
            (None, august_date(23), 0.0, 0.0),
        ]
    )
    assert_same_rows(
        run("station_daily_series"),
        [
            ("A", august_date(21), True, 1.0, None, None),
            ("A", august_date(22), True, None, 10.0, 0),
            ("A", august_date(23), False, None, 20.0, 3),
            ("A", august_date(24), True, 2.0, 30.0, 3),
            ("A", august_date(25), False, None, 40.0, 3),
            ("A", august_date(26), True, None, 50.0, 0),
            ("A", august_date(27), False, None, None, None),
            ("A", august_date(28), True, None, None, None),
            ("a", august_date(23), True, None, 7.0, 0),
        ],
    )
    assert_same_rows(
        run("station_summaries"),
        [
            ("A", "prcp", 3, 2.0, 1.0, 1.0, 1.5, 2.0, 2.5, 3.0),
            ("A", "tobs", 3, 53.0, 1987**0.5, 10.0, 30.0, 50.0, 74.5, 99.0),
            ("a", "prcp", 0, *[None] * 7),
            ("a", "tobs", 1, 7.0, None, *[7.0] * 5),
        ],
    )
    last_year_df = run("top_station_last_year").filter("tobs < 1000")
    assert_same_rows(last_year_df, [("A", 4, august_date(26), 50.0)])
