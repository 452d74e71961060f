"""Table-driven tests for the column functions that parse and validate values."""

import datetime as dt
import math

import pytest
from pyspark.sql.functions import col

from reelgauge.functions.dates import (
    EXACT_DAY_PATTERNS,
    date_form,
    epoch_to_timestamp,
    first_date,
    iso_date,
)
from reelgauge.functions.durations import minutes
from reelgauge.functions.money import dollars
from reelgauge.functions.numbers import (
    decimal_number,
    fill_zero_from,
    finite,
    whole_number,
)
from reelgauge.functions.text import (
    is_null_or_different,
    is_blank,
    is_outside_domain,
    to_flag,
)
from reelgauge.session import session_settings
from tests.support import evaluate_column_function, make_df, collect_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"], autouse=True)
def either_cast_mode(request, spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, column_fn, cases, data_type)))
        == cases
    )


def test_dollars(spark):
    cases = {
        "$21.5 million": 21_500_000,
        "US$ 1.5\N{NO-BREAK SPACE}Billion": 1_500_000_000,
        "$3 millon": 3_000_000,
        "HK$20 million": 20_000_000,
        "$1,234,567": 1_234_567,
        "$1,234.56": 1234,
        "$1.234": 1.234,
        "$10–12 million": 12_000_000,
        "$10–$12 million": 12_000_000,
        "$5 million (re-release)": 5_000_000,
        "$5 million\n(1990–91)": 5_000_000,
        "$1,000 at home, $2 million abroad": 1000,
        "$5 million (1990–91)": None,
        "$1.234.567": None,
        "$1,234 million": None,
        "$6 [1] million": None,
        "$500": None,
        "£3 million": None,
        "": None,
        None: None,
    }
    assert_cases(spark, dollars, cases)


def test_dollars_can_skip_citation_marks(spark):
    assert_cases(
        spark,
        lambda text: dollars(text, skip_citations=True),
        {"$6 [1] million": 6_000_000},
    )


def test_extracts_values_at_end_of_long_text(spark):
    padding = "words " * 50_000
    assert evaluate_column_function(spark, dollars, [padding + "$2 million"]) == [
        2_000_000
    ]
    assert evaluate_column_function(spark, minutes, [padding + "2 hours"]) == [120]
    assert evaluate_column_function(spark, first_date, [padding + "May 1999"]) == [
        dt.date(1999, 5, 1)
    ]


def test_first_date(spark):
    cases = {
        "July 11, 1990": dt.date(1990, 7, 11),
        "1990/07/11": dt.date(1990, 7, 11),
        "15 March 1991": dt.date(1991, 3, 1),
        "July 4, 1996": dt.date(1996, 1, 1),
        "1996-07-04": dt.date(1996, 1, 1),
        "july 11, 1990": dt.date(1990, 1, 1),
        "1989 (festival) July 11, 1990": dt.date(1989, 1, 1),
        "September 22, 1677": dt.date(1677, 9, 22),
        "April 11, 2262": dt.date(2262, 4, 11),
        "September 21, 1677": None,
        "February 30, 1990": None,
        "1990-00-11": None,
        "1080p, May 1999": None,
        "TBA": None,
        None: None,
    }
    assert_cases(spark, first_date, cases)


def test_first_date_accepts_custom_patterns(spark):
    cases = dict.fromkeys(
        ["July 4, 1996", "4 July 1996", "1996.07.04"], dt.date(1996, 7, 4)
    )
    assert_cases(
        spark,
        lambda text: first_date(text, EXACT_DAY_PATTERNS),
        {**cases, "July 1996": None},
    )


def test_date_form(spark):
    cases = {
        "February 30, 1990": 1,
        "1990-07-11": 2,
        "4 May 1990": 3,
        "1080p": 4,
        "": None,
    }
    assert_cases(spark, date_form, {**cases, None: None})


def test_iso_date(spark):
    malformed = [
        "1999-02-29",
        "2000-2-29",
        "2000",
        "2000-02-29T00",
        "2000-02-29\n",
        "0000-01-01",
    ]
    assert_cases(
        spark,
        iso_date,
        {"2000-02-29": dt.date(2000, 2, 29), **dict.fromkeys(malformed)},
    )


def test_minutes(spark):
    cases = {
        "102 minutes": 102,
        "1 hour 42 minutes": 102,
        "1h 42m": 102,
        "2 hours": 120,
        "90-95 minutes": 95,
        "1 hour, 30 minutes": 60,
        "1.5 hours": 300,
        "90 Minutes": 0,
        "": 0,
        None: None,
    }
    assert_cases(spark, minutes, cases)


def test_whole_number(spark):
    valid = {" +12 ": 12, "007": 7, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    malformed = [str(2**63), "1.0", "1e3", "\t1", "1\n", "١", "", None]
    assert_cases(spark, whole_number, valid | dict.fromkeys(malformed))


def test_decimal_number(spark):
    valid = {"3e-06": 3e-06, " -1.5 ": -1.5, ".5": 0.5, "5.": 5.0}
    malformed = ["1e999", "NaN", "Infinity", "4d", "0x1p3", "1,5", ".", "", None]
    assert_cases(spark, decimal_number, valid | dict.fromkeys(malformed))


def test_finite(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_column_function(spark, finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_epoch_to_timestamp_ignores_session_time_zone(spark, zone):
    cases = {
        0: dt.datetime(1970, 1, 1),
        -1: dt.datetime(1969, 12, 31, 23, 59, 59),
        9_223_372_036: dt.datetime(2262, 4, 11, 23, 47, 16),
        9_223_372_037: None,
        -(2**63): None,
        None: None,
    }
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_cases(spark, epoch_to_timestamp, cases, "bigint")


def test_fill_zero_from_replaces_only_zeros(spark):
    df = make_df(spark, "a int, b int", [(100, 90), (0, 90), (0, None), (None, 90)])
    filled_df = df.select(fill_zero_from(col("a"), col("b")))
    assert collect_rows(filled_df) == [(100,), (90,), (None,), (None,)]


def test_string_predicates_never_return_null(spark):
    assert_cases(spark, to_flag, {"True": True, "true": False, None: False})
    assert_cases(spark, is_blank, {"": True, None: True, " ": False})
    assert_cases(
        spark,
        lambda v: is_outside_domain(v, ["a"]),
        {"a": False, "A": True, None: True},
    )
    assert_cases(spark, lambda v: is_null_or_different(v, v), {"a": False, None: True})
