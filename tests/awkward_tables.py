"""Edge-case input tables with data skew: one hot key holds a third of each table.

All content, including the corrupted text, is synthetic test data.
"""

import csv
import datetime as dt
import io
import json
import math
import random

from reelgauge.sources.tables import CATALOGUE_COLUMNS

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NBSP = "\N{NO-BREAK SPACE}"
HOT_MOVIE_ID = 7
LOWEST, HIGHEST = -(2**63), 2**63 - 1

EDGE_CASE_VALUES = [
    None,
    "",
    [],
    12,
    1.5,
    True,
    {"a": 1},
    ["x", None],
    ["x", 1],
    [["x"]],
    '["x"]',
]
NAMES = [
    "Ann",
    "ann",
    "Ann ",
    "Änn",
    "😀",
    "ｚ",
    ["Ann", "Bo"],
    ["Bo", "Ann", "Bo"],
    ["Ann"],
    [""],
]
MONEY = [
    "$21.5 million",
    f"US${NBSP}1.5{NBSP}Billion",
    "$3 millon",
    "$5. million",
    ["$4", "million"],
    "$1,234,567",
    "$1,234.56",
    "$1.234.567",
    "$1,234 million",
    "$1,234,567 million",
    "$10–12 million",
    "$10—$12 million",
    "$5 million (re-release)",
    "$5 million (1990–91)",
    "$5 million\n(1990–91)",
    "$5 million\r(1990–91)",
    "$6 [1] million",
    "$0 million",
    "$500",
    "£3 million",
    "$٣ million",
]
DATES = [
    "July 11, 1990",
    f"March{NBSP}21,{NBSP}2003",
    "July 4, 1996",
    "4 July 1999",
    "2004/07/11",
    "1990-13-11",
    "1990😀07😀11",
    "19900071112",
    "February 30, 1990",
    "February 29, 2000",
    "july 11, 1990",
    "1989 (festival) July 11, 1990",
    ["May 2010", "(", "2010-05-03", ")"],
    "1080p",
    "1677",
    "September 22, 1677",
    "April 12, 2262",
    "TBA",
]
DURATIONS = [
    "102 minutes",
    f"95{NBSP}minutes",
    "102 minutes\n",
    " 90 minutes",
    "minutes",
    "1h 42m",
    "1 hour, 30 minutes",
    "1.5 hours",
    "0 min",
    "90 Minutes",
    ["95 min", "110 min"],
    "99999999999999999999 m",
    "unknown",
]
PAGE_VALUES = {
    "title": ["Alpha", "alpha", "Beta", "Café", "Café"],
    "Box office": MONEY,
    "Budget": MONEY,
    "budget": MONEY,
    **dict.fromkeys(
        ["Released", "Release Date", "Original release", "Release date"], DATES
    ),
    **dict.fromkeys(["Length", "Running time"], DURATIONS),
    **dict.fromkeys(
        ["Language", "Starring", "Country", "Country of origin", "Story by"], NAMES
    ),
    **dict.fromkeys(
        ["Writer(s)", "Productioncompany ", "Productioncompany", "Music by"], NAMES
    ),
}
RARE_KEYS = [
    *("Arabic", "Yiddish", "McCune–Reischauer", "McCune-Reischauer", "No. of episodes"),
    *("", "a.b", "`", "a\"b'c", "record_no", "imdb_id", "alt_titles", "😀", "ｚ"),
]
EDGE_CASE_RECORDS = [
    "",
    "null",
    "{}",
    "[]",
    '"text"',
    '[{"Director": "Ann", "imdb_link": "tt0000001"}]',
    '{"Director": "Ann", "imdb_link": "tt0000091"} trailing',
    '{"Director": "Ann", "imdb_link": "tt0000092"}, {"a": 1}',
    '{"Director": "Ann", "imdb_link": "tt0000093"',
    "{'Director': 'Ann', 'imdb_link': 'tt0000094'}",
    '{"Director": "Ann", "imdb_link": "x", "imdb_link": "tt0000095", "title": "A", "title": null}',
    '{"Dir\\u0065ctor": null, "imdb_link": "tt0000096", "Budget": {"a": 1, "a": 2}}',
]
LENIENT_NUMBERS = [
    None,
    "",
    " ",
    "0",
    "0",
    "0",
    "-0.0",
    " 90 ",
    "1e3",
    ".5",
    "NA",
    "NaN",
    "1e999",
]
RATING_VALUES = [n / 2 for n in range(1, 11)] * 3 + [
    None,
    0.0,
    3.25,
    -1.0,
    math.nan,
    math.inf,
]
EPOCH_SECONDS_VALUES = [
    None,
    0,
    -1,
    9223372036,
    9223372037,
    -9223372036,
    1500000000123,
    HIGHEST,
    LOWEST,
]
EDGE_CASE_LINES = [
    *(
        "",
        " ",
        ",,,",
        " 1 , 7 , 4.5 , 10 ",
        "+1,-7,4e0,+10",
        "1,7,.5,1",
        "1,7,5.,1",
        "1,7,3.25,",
    ),
    *(
        "1,7,4.0",
        "1,7,4.0,1,1",
        "1;7;4.0;1",
        "1.0,7,4.0,1",
        '"1",7,4.0,1',
        "1,7,four,1",
    ),
    *(
        "1,7,NaN,1",
        "1,7,1e999,1",
        "1,7,4d,1",
        "1,7,4.0,\t1",
        "9223372036854775808,7,4.0,1",
    ),
    *("9223372036854775807,-9223372036854775808,4.0,1", "1,7\r,4.0,1", "١,7,4.0,1"),
    *(
        "userId,movieId,rating,timestamp",
        " userId,movieId,rating,timestamp",
        BOM + "1,7,4.0,1",
    ),
]
EXTREME_ROWS = {
    "wiki_records": [
        (
            LOWEST,
            json.dumps({"Director": "\0", "imdb_link": "tt0000500", "year": 10**30}),
        ),
        (HIGHEST, json.dumps({"Director": ["Ann"] * 5000, "imdb_link": "tt0000501"})),
    ],
    "catalogue": [
        dict(
            row_no=n,
            adult="False",
            id=str(n),
            imdb_id=imdb_id,
            budget=str(n),
            release_date=day,
        )
        for n, imdb_id, day in [
            (LOWEST, "tt0000500", "0001-01-01"),
            (HIGHEST, "tt0000501", None),
        ]
    ],
    "ratings": [
        (LOWEST, HIGHEST, -0.0, 2**53 + 1),
        (HIGHEST, HIGHEST, 0.0, 0),
        (3, 7, 1e-7, 20),
    ],
    "measurement": [
        (LOWEST, "HOT", dt.date(1, 1, 1), 1e100, -1e100),
        (HIGHEST, "", dt.date(9999, 12, 31), -0.0, 5e-324),
    ],
}


def generate_edge_case_tables(seed=1):
    """Return edge-case rows for each input table, keyed by table name."""
    rng = random.Random(seed)
    records = EDGE_CASE_RECORDS + [_random_page_json(rng) for _ in range(300)]
    stations = [None, "HOT", "HOT", "A", "a", "SILENT", "SILENT", "B"]
    tables = {
        "wiki_records": list(zip(rng.sample(range(-50, 1000), len(records)), records)),
        "catalogue": [
            {"row_no": n, **_random_catalogue_row(rng)}
            for n in rng.sample(range(900), 240)
        ],
        "ratings": [_random_rating(rng) for _ in range(4000)],
        "wiki_files": _random_deliveries(rng, _random_wiki_files(rng)),
        "catalogue_files": _random_deliveries(
            rng, ["", BOM, *(_random_catalogue_file(rng) for _ in range(12))]
        ),
        "rating_files": _random_deliveries(
            rng, ["", *(_random_rating_file(rng) for _ in range(10))]
        ),
        "measurement": [
            (n << 50, *_random_measurement(rng))
            for n in rng.sample(range(-8000, 8000), 3000)
        ],
        "station": [
            (n, code, "Site ", 1.0, math.nan, None) for n, code in enumerate(stations)
        ],
    }
    return {name: rows + EXTREME_ROWS.get(name, []) for name, rows in tables.items()}


def _random_movie_id(rng, max_movie_id=80):
    return HOT_MOVIE_ID if rng.random() < 1 / 3 else rng.randint(1, max_movie_id)


def _random_page_json(rng, max_movie_id=80):
    movie_id = _random_movie_id(rng, max_movie_id)
    edge_case_links = [
        None,
        "/name/nm1/",
        f"TT{movie_id:07d}",
        f"tt{movie_id:07d}9",
        [f"tt{movie_id:07d}"],
    ]
    page = {"url": rng.choice([f"/{movie_id}"] * 12 + [f"/{movie_id + 1}", None, 5])}
    if rng.random() < 0.95:
        page["imdb_link"] = rng.choice(
            [f"/title/tt{movie_id:07d}/"] * 30 + edge_case_links
        )
    for key in rng.choice(
        [["Director"], ["Directed by"], ["Director", "Directed by"]] * 5 + [[]]
    ):
        page[key] = rng.choice(NAMES + [None, []])
    for key, values in PAGE_VALUES.items():
        if rng.random() < 0.5:
            page[key] = rng.choice(values if rng.random() < 0.8 else EDGE_CASE_VALUES)
    for key in RARE_KEYS:
        if rng.random() < 0.06:
            page[key] = rng.choice(NAMES + EDGE_CASE_VALUES)
    return json.dumps(page, ensure_ascii=rng.random() < 0.5)


def _random_catalogue_row(rng, max_movie_id=80):
    movie_id = _random_movie_id(rng, max_movie_id)
    row = {
        "adult": rng.choice(["False"] * 20 + ["True", "True", None, "false", "False "]),
        "id": rng.choice(
            [f"{movie_id}"] * 20
            + [f" {movie_id}", f"0{movie_id}", f"{movie_id + 1}", None, ""]
        ),
        "imdb_id": rng.choice(
            [f"tt{movie_id:07d}"] * 20 + [f"tt{movie_id:07d} ", None, "0"]
        ),
        "budget": rng.choice(
            [None, "", "0", "0", " 5000 ", "+70000", "-1", str(2**40 + movie_id)]
        ),
        "popularity": rng.choice([None, "3e-06", "1.5", " 2 "]),
        "release_date": rng.choice(
            [None, "1950-05-05", "2000-02-29", " 1990-07-11", "1990-07-11"]
        ),
        "title": rng.choice([None, "", " ", "Alpha", "Beta", "Café", "NA"]),
        "overview": rng.choice(
            [None, 'Says "hi", twice.\nThen\r\nleaves \\', "😀" * 3000, "\n\n"]
        ),
        "genres": rng.choice(
            [None, "[]", "[{'name': 'Drama'}, {'name': 'Drama'}, {'name': ''}]"]
        ),
        "video": rng.choice([None, "True", "true", "False"]),
        "original_language": rng.choice([None, "en", "EN", "😀", "ｚ"]),
        "spoken_languages": "[]",
    }
    for name in ("runtime", "revenue", "vote_average", "vote_count"):
        row[name] = rng.choice(LENIENT_NUMBERS + [str(2**63), "4d", "12\n"])
    if row["adult"] != "False":
        row.update(
            budget="1.5",
            popularity="prose",
            release_date=rng.choice(["1", "1999-02-29"]),
        )
    return row


def _random_rating(rng):
    user_id = rng.choice([1] * 10 + [None, 2**40] + [rng.randint(2, 60)] * 18)
    movie_id = rng.choice([_random_movie_id(rng, 90)] * 30 + [None])
    timestamp = (
        rng.choice(EPOCH_SECONDS_VALUES)
        if rng.random() < 0.1
        else 1_500_000_000 + 1_000_001 * rng.randrange(4)
    )
    return user_id, movie_id, rng.choice(RATING_VALUES), timestamp


def _random_measurement(rng):
    station = rng.choice(["HOT"] * 3 + [None, "A", "a", "A ", "DRY", "😀"])
    day = dt.date(2016, 8, 23) + dt.timedelta(
        rng.choice([0, -1, rng.randint(-500, 400)])
    )
    precipitation = rng.choice([None, math.nan, math.inf, 0.0, 0.0, -0.1, rng.random()])
    outliers = [None, math.nan, -math.inf, 90.0, 130.0, 400.0]
    temperature = (
        rng.choice(outliers) if rng.random() < 0.05 else float(rng.randint(65, 75))
    )
    return (
        station,
        rng.choice([day] * 30 + [None]),
        None if station == "DRY" else precipitation,
        temperature,
    )


def _random_deliveries(rng, contents):
    """Return file rows that arrive out of order, some with duplicate names or timestamps."""
    return [
        (
            file_id,
            f"file_{rng.randrange(9)}",
            dt.datetime(2018, 1, rng.randint(1, 4)),
            content,
        )
        for file_id, content in zip(rng.sample(range(-5, 99), len(contents)), contents)
    ]


def _random_wiki_files(rng):
    def json_array():
        edge_cases = [
            "null",
            "{}",
            "1",
            "[{}]",
            '"{\\"a\\": 1}"',
            *EDGE_CASE_RECORDS[-2:],
        ]
        elements = [_random_page_json(rng, 120) for _ in range(20)] + rng.sample(
            edge_cases, 3
        )
        return "[\n" + ",\r\n".join(rng.sample(elements, len(elements))) + "]"

    malformed = [
        "",
        "null",
        _random_page_json(rng),
        json_array()[:-1],
        json_array()[:900],
        json_array() + " x",
    ]
    return [
        json_array(),
        json_array(),
        json_array() + "\n",
        BOM + json_array(),
        "[]",
        json_array() + json_array(),
        *malformed,
    ]


def _random_catalogue_file(rng):
    optional_columns = [
        name for name in CATALOGUE_COLUMNS if name not in ("adult", "id", "imdb_id")
    ]
    header = ["adult", "id", "imdb_id", "Title", *rng.sample(optional_columns, 16)]
    rng.shuffle(header)
    line_ending = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    writer.writerows([[]] * rng.randrange(2) + [header + ["id"]])
    for _ in range(rng.choice([0, 8, 20])):
        row = _random_catalogue_row(rng, 120)
        fields = [row.get(name) for name in header] + ["second id", "surplus"]
        writer.writerows(
            [fields[: rng.choice([9, 20, 21, 21, 22])]] + [[]] * rng.randrange(2)
        )
    return rng.choice(["", BOM]) + buffer.getvalue().removesuffix(
        rng.choice(["", line_ending])
    )


def _random_rating_file(rng):
    data_lines = [
        ",".join("" if v is None else str(v) for v in _random_rating(rng))
        for _ in range(60)
    ]
    lines = [
        "userId,movieId,rating,timestamp",
        *data_lines,
        *rng.sample(EDGE_CASE_LINES, 12),
    ]
    return rng.choice(["", BOM]) + rng.choice(["\n", "\r\n"]).join(lines)
