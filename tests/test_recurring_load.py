"""Recurring film job: results do not depend on interruptions, reruns or how files are batched."""

import json
import logging
from unittest import mock

import pytest
from reelgauge.plans.catalogue.upsert import REJECTED_ROWS
from reelgauge.plans.movies import recurring
from reelgauge.plans.movies.load import FilmInputPaths
from reelgauge.plans.ratings.counts import (
    pivot_rating_counts_with_total,
    pivot_rating_counts,
)
from reelgauge.plans.ratings.load import CSV_HEADER
from reelgauge.session import session_settings
from reelgauge.sources.incremental import IncrementalTables
from reelgauge.sources.tables import RATINGS_SCHEMA, table_path
from reelgauge.sources.warehouse import FolderWarehouse
from tests.support import (
    assert_same_rows,
    catalogue,
    make_delivery,
    make_df,
    page,
    get_physical_plan,
    make_records_df,
    write_tables,
)

HEADER = "id,imdb_id,adult,budget\n"

# Synthetic data: a duplicate row, nulls in every column, and out-of-range ratings.
EDGE_CASE_RATINGS = [
    *[(1, 1, 4.0, 0)] * 2,
    *[(None, 2, 4.0, 0), (1, None, 4.0, 0), (1, 3, None, 0), (None, None, None, None)],
    *[(1, 1, 9.0, 0), (1, 4, float("nan"), 0)],
]


@pytest.mark.parametrize("rows", [EDGE_CASE_RATINGS, EDGE_CASE_RATINGS[3:], []])
def test_pivot_with_total_returns_film_counts_and_total_row_count(spark, rows):
    ratings = make_df(spark, RATINGS_SCHEMA, rows)
    counts, total = pivot_rating_counts_with_total(ratings)
    assert_same_rows(counts, pivot_rating_counts(ratings))
    assert total == len(rows)


def test_runs_do_not_rescan_loaded_ratings_or_earlier_deliveries(
    spark, tmp_path, caplog
):
    files = [make_delivery(n, f"{CSV_HEADER}\n{n},1,4.0,0") for n in (1, 2, 4)]
    data_dir = write_tables(
        tmp_path / "in", rating_files=[*files, make_delivery(3, "", "file_1")]
    )
    table_names = ("wiki_files", "catalogue_files", "rating_files")
    inputs = FilmInputPaths(*(table_path(data_dir, name) for name in table_names))
    target = FolderWarehouse(spark, str(tmp_path / "tables"))
    job = recurring.RecurringFilmLoad(
        IncrementalTables(spark, str(tmp_path / "store")), target
    )

    sources = make_records_df(spark, page(1)), catalogue(
        spark, {"id": "1", "imdb_id": "tt0000001"}
    )
    ratings = make_df(spark, RATINGS_SCHEMA, EDGE_CASE_RATINGS)
    fail_on_count = mock.patch.object(
        type(ratings), "count", side_effect=AssertionError
    )
    with caplog.at_level(logging.INFO), fail_on_count:
        job.start(*sources, ratings)
    assert f"ratings: loaded {len(EDGE_CASE_RATINGS)} rows" in caplog.text

    job.refresh(inputs, up_to=1)
    with mock.patch.object(
        recurring, "materialize", wraps=recurring.materialize
    ) as spy:
        job.refresh(inputs)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plans = "\n".join(
            get_physical_plan(call.args[0]) for call in spy.call_args_list
        )
    scans = [
        line
        for line in plans.splitlines()
        if "FileScan" in line and "file_text" in line
    ]
    assert scans and all("GreaterThanOrEqual(file_id,2)" in scan for scan in scans)
    assert_same_rows(
        target.read("movies_ratings").select("kaggle_id", "rating_4_0"), [(1, 5)]
    )
    assert target.read("ratings").count() == len(EDGE_CASE_RATINGS) + 3
