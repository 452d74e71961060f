"""Incremental loads for a table with one reading per station and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from reelgauge.operators.rows import keep_last
from reelgauge.plans.weather.stations import HAS_STATION_DAY
from reelgauge.scratch import materialize, materialized
from reelgauge.sources.incremental import ChangeSet, IncrementalTables, TableSpec
from reelgauge.sources.released_views import VersionedView
from reelgauge.sources.tables import (
    DATE,
    DOUBLE,
    LONG,
    MEASUREMENT_SCHEMA,
    TEXT,
    build_schema,
)

STATION_DAYS = TableSpec(
    "station_days",
    build_schema(station=TEXT, obs_date=DATE, id=LONG, prcp=DOUBLE, tobs=DOUBLE),
    keys=("station", "obs_date"),
    locality="year(obs_date) * 12 + month(obs_date)",
)
REJECTED_READINGS = TableSpec("rejected_readings", MEASUREMENT_SCHEMA, keys=("id",))


def merge_readings(tables: IncrementalTables, batch: DataFrame) -> None:
    """Upsert a batch of readings, keeping the one with the highest id per station and day.

    Readings with a null station or date go to the rejected readings table. The merge is idempotent
    and independent of batch order.
    """
    latest = materialize(
        keep_last(batch.filter(HAS_STATION_DAY), STATION_DAYS.keys, ["id"])
    )
    upserts = _filter_newer_readings(latest, tables.read(STATION_DAYS, only=latest))
    rejected = batch.filter(f"NOT ({HAS_STATION_DAY})")
    tables.commit(
        ChangeSet(STATION_DAYS, upserts), ChangeSet(REJECTED_READINGS, rejected)
    )


def publish_readings(view: VersionedView, batch: DataFrame) -> None:
    """Atomically upsert a batch into the view, so concurrent readers never see a partial batch.

    Keeps the highest id per station and day, and drops readings with a null station or date. Only
    changed partitions (``obs_month``, as yyyyMM) are written, so replaying a batch is a no-op.
    """
    month = expr("year(obs_date) * 100 + month(obs_date) AS obs_month")
    valid_readings = batch.filter(HAS_STATION_DAY).select(
        *STATION_DAYS.schema.names, month
    )
    latest = keep_last(valid_readings, STATION_DAYS.keys, ["id"])
    if not view.live_release():
        view.publish(latest, ["obs_month"])
        return
    with materialized(latest) as latest:
        published = view.read()
        existing = published.filter(
            col("obs_month").isin(_get_month_partitions(latest))
        )
        if changed_months := _get_month_partitions(
            _filter_newer_readings(latest, existing)
        ):
            combined = published.unionByName(latest).filter(
                col("obs_month").isin(changed_months)
            )
            view.replace_partitions(keep_last(combined, STATION_DAYS.keys, ["id"]))


def split_into_batches(readings: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split the readings into at most ``max_batches`` contiguous id ranges, in arrival order."""
    min_id, max_id = readings.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return []
    range_size = (max_id - min_id) // max_batches + 1
    return [
        readings.filter(col("id").between(start, min(start + range_size - 1, max_id)))
        for start in range(min_id, max_id + 1, range_size)
    ]


def _filter_newer_readings(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    is_stale = expr(
        "new.station = old.station AND new.obs_date = old.obs_date AND new.id <= old.id"
    )
    return incoming.alias("new").join(existing.alias("old"), is_stale, "anti")


def _get_month_partitions(readings: DataFrame) -> list[int]:
    """Collect the distinct ``obs_month`` values, for use as literals in partition pruning."""
    return [month for (month,) in readings.select("obs_month").distinct().collect()]
