"""Incremental refresh of the stored movies table, recomputing only the affected films.

Both sources are persisted alongside the movies table, because a film present in only one source
may be matched by a later delivery of the other. All tables are updated in a single commit, and
each is read only for the keys that a delivery affects.
"""

import dataclasses
import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from reelgauge.plans.catalogue.clean import filter_valid_rows, validate_catalogue
from reelgauge.plans.catalogue.upsert import (
    REJECTED_ROWS,
    STORED_CATALOGUE,
    build_catalogue_update,
    merge_catalogue,
    build_initial_catalogue_change,
)
from reelgauge.plans.movies.reconcile import MOVIES, FilmSources
from reelgauge.plans.wiki.films import TYPED_FILMS_SCHEMA, build_typed_films
from reelgauge.scratch import materialize
from reelgauge.session import run_concurrently
from reelgauge.sources.incremental import ChangeSet, IncrementalTables, TableSpec
from reelgauge.sources.json_records import parse_array_files, get_readable_records
from reelgauge.sources.tables import CATALOGUE_COLUMNS, LONG, TEXT, build_schema

# Pages are ordered by (file_id, pos); pages from the initial load have a null file_id.
STORED_PAGES = TableSpec(
    "pages",
    build_schema(TYPED_FILMS_SCHEMA, file_id=LONG, pos=LONG),
    keys=("imdb_id",),
    mostly_new_keys=True,
)
STORED_MOVIES = TableSpec("movies", MOVIES, keys=("imdb_id",), repeated_keys=True)
# The catalogue is keyed by id. This secondary index looks up its valid rows by imdb_id.
CATALOGUE_BY_FILM = TableSpec(
    "catalogue_by_film",
    build_schema(id=TEXT, imdb_id=TEXT),
    keys=("imdb_id",),
    repeated_keys=True,
)


def initialize_movies(
    tables: IncrementalTables, records: DataFrame, catalogue: DataFrame
) -> None:
    """Persist the initial sources and their movies table, unless already initialized."""
    if tables.exists(STORED_MOVIES):
        return
    if tables.exists(STORED_CATALOGUE):
        raise ValueError(
            f"{tables.root} holds another job's catalogue; movies need their own root"
        )
    validate_catalogue(catalogue)
    pages = materialize(
        build_typed_films(records)
        .filter("imdb_id IS NOT NULL")
        .withColumnRenamed("record_no", "pos")
        .withColumn("file_id", lit(None).cast(LONG))
    )
    tables.commit(
        ChangeSet(STORED_PAGES, pages),
        build_initial_catalogue_change(catalogue),
        ChangeSet(CATALOGUE_BY_FILM, _filter_joinable_rows(catalogue)),
        ChangeSet(STORED_MOVIES, FilmSources(pages, catalogue).movies()),
    )


def refresh_movies(
    tables: IncrementalTables, wiki_files: DataFrame, catalogue_rows: DataFrame
) -> None:
    """Upsert or delete the films affected by the deliveries, without recomputing any others.

    ``catalogue_rows`` is the output of ``read_by_header``. The refresh is idempotent: reapplying
    a delivery changes nothing.
    """
    records = get_readable_records(parse_array_files(wiki_files))
    tables.commit(*build_movie_changes(tables, records, catalogue_rows))


def build_movie_changes(
    tables: IncrementalTables, records: DataFrame, catalogue_rows: DataFrame
) -> list[ChangeSet]:
    """Build the changes :func:`refresh_movies` commits. Records need ``file_id`` and ``pos``."""
    if not tables.exists(CATALOGUE_BY_FILM):
        tables.commit(
            ChangeSet(
                CATALOGUE_BY_FILM, _filter_joinable_rows(tables.read(STORED_CATALOGUE))
            )
        )
    new_pages, update = run_concurrently(
        tables.spark,
        lambda: _find_new_first_pages(tables, records),
        lambda: build_catalogue_update(tables, catalogue_rows),
    )
    new_rows = materialize(update.winners)
    validate_catalogue(new_rows)

    # An update can change a row's imdb_id, so both the old and the new film are affected.
    replaced_rows = update.stored.join(new_rows.select("id").distinct(), "id", "semi")
    id_dfs = (df.select("imdb_id") for df in (new_pages, new_rows, replaced_rows))
    affected_ids = materialize(
        functools.reduce(DataFrame.union, id_dfs).dropna().distinct()
    )

    old_pages, old_rows = run_concurrently(
        tables.spark,
        lambda: tables.read(STORED_PAGES, only=affected_ids),
        lambda: _read_stored_rows(tables, affected_ids),
    )
    pages = old_pages.join(new_pages, "imdb_id", "anti").unionByName(new_pages)
    # Materialize because the index, hot key detection and the movies table all read these rows.
    merged_rows = materialize(
        old_rows.join(new_rows, "id", "anti").unionByName(
            _filter_joinable_rows(new_rows)
        )
    )
    return [
        ChangeSet(STORED_PAGES, new_pages),
        ChangeSet(STORED_CATALOGUE, new_rows),
        ChangeSet(REJECTED_ROWS, update.rejected),
        ChangeSet(CATALOGUE_BY_FILM, merged_rows, cleared=affected_ids),
        ChangeSet(
            STORED_MOVIES,
            FilmSources(pages, merged_rows).movies(),
            cleared=affected_ids,
        ),
    ]


def build_current_sources(
    records: DataFrame,
    catalogue: DataFrame,
    new_records: DataFrame,
    new_rows: DataFrame,
) -> FilmSources:
    """Return both sources with all deliveries applied, for a full rebuild of the movies table."""
    initial_records = records.selectExpr(
        "CAST(NULL AS bigint) AS file_id", "record_no AS pos", "record"
    )
    pages = build_typed_films(
        initial_records.unionByName(new_records), ["file_id", "pos"]
    )
    merged_rows = materialize(merge_catalogue(catalogue, new_rows))
    validate_catalogue(merged_rows)
    return FilmSources(pages, merged_rows)


def _filter_joinable_rows(catalogue: DataFrame) -> DataFrame:
    return (
        filter_valid_rows(catalogue)
        .filter("imdb_id IS NOT NULL")
        .select(*CATALOGUE_COLUMNS)
    )


def _read_stored_rows(tables: IncrementalTables, imdb_ids: DataFrame) -> DataFrame:
    """Read the valid catalogue rows for the given IMDb IDs, including rows with a null ``id``."""
    catalogue_ids = materialize(
        tables.read(CATALOGUE_BY_FILM, only=imdb_ids).select("id").distinct()
    )
    rows = tables.read(
        dataclasses.replace(STORED_CATALOGUE, null_safe=True), only=catalogue_ids
    )
    return materialize(_filter_joinable_rows(rows).join(imdb_ids, "imdb_id", "semi"))


def _find_new_first_pages(tables: IncrementalTables, records: DataFrame) -> DataFrame:
    """Return the incoming pages whose film is new or that sort before the film's stored page."""
    incoming_pages = materialize(
        build_typed_films(records, ["file_id", "pos"]).filter("imdb_id IS NOT NULL")
    )
    stored_pages = tables.read(STORED_PAGES, only=incoming_pages)
    stored_is_first = expr(
        "new.imdb_id = old.imdb_id AND (old.file_id IS NULL OR old.file_id < new.file_id"
        " OR (old.file_id = new.file_id AND old.pos <= new.pos))"
    )
    return materialize(
        incoming_pages.alias("new").join(
            stored_pages.alias("old"), stored_is_first, "anti"
        )
    )
