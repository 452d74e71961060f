"""Joins that handle data skew, where one key accounts for a large share of the rows.

Spark's adaptive (AQE) skew join optimization applies only when both sides come directly from a
shuffle. That is not the case for a lookup side that was just aggregated by the join key, so hot
keys are salted explicitly here.

A broadcast is forced only after a row count; otherwise Spark decides from its size estimates. It
greatly underestimates data that was exploded or read from variants, so materialize such inputs
first or hint a sort-merge join.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    equal_null,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reelgauge.functions.expressions import quoted
from reelgauge.scratch import materialize
from reelgauge.session import get_group_limit

# Any key outside the top 1,024 by frequency accounts for less than 0.1% of the rows.
_MAX_FREQUENT_KEYS = 1024
_SALT_COLUMN = "_salt"
_SALTS_PER_PARTITION = 4


def hot_keys(
    rows: DataFrame, on: Sequence[str], *, weight: str | None = None
) -> list[int]:
    """Return the hashes of the keys, including null, whose row count exceeds the group limit.

    Runs one job that reads only the key columns. If the keys are already counted, pass one row per
    key and name the count column in ``weight`` to avoid a shuffle.
    """
    key_hash = xxhash64(*on).alias("key_hash")
    if weight:
        counts_df = rows.select(key_hash, col(weight).alias("count"))
    else:
        counts_df = rows.groupBy(key_hash).count()
    hot_keys_df = counts_df.filter(col("count") > get_group_limit(rows.sparkSession))
    return [
        row.key_hash
        for row in hot_keys_df.orderBy(desc("count")).take(_MAX_FREQUENT_KEYS)
    ]


def is_hot_key(on: Sequence[str], hot: Sequence[int]) -> Column:
    """Return a predicate for rows whose key hash is in ``hot``, a result of :func:`hot_keys`."""
    return xxhash64(*on).isin(*hot)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot: Sequence[int] | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per key, salting hot keys.

    ``how`` is 'inner', 'left', 'semi' or 'anti'. ``hot`` is a result of :func:`hot_keys`; pass it
    when the keys can be counted more cheaply than by evaluating ``rows``. Null keys match each
    other only if ``null_safe`` is set.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup join cannot be of type {how!r}")
    for key in on:
        if rows.schema[key].dataType != lookup_df.schema[key].dataType:
            raise TypeError(f"join key {key!r} must have the same type on both sides")

    join_keys = list(on)
    hot = hot_keys(rows, on) if hot is None else hot
    if hot:
        rows = _with_salt(rows, on, hot)
        lookup_df = _replicate_per_salt(lookup_df, on, hot)
        join_keys.append(_SALT_COLUMN)

    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [
        equal_null(key, alias) if null_safe else col(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        _SALT_COLUMN, *key_aliases.values()
    )


def size_aware_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a :func:`lookup_join` against a narrow, materialized table, broadcasting it if small."""
    if lookup_df.count() <= get_group_limit(rows.sparkSession):
        return lookup_join(rows, broadcast(lookup_df), on, how, hot=[])
    return lookup_join(rows, lookup_df, on, how)


def salt_join_inputs(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot: Sequence[int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to both sides of a lookup; include it in the join key to remove skew."""
    salted_dfs = _with_salt(rows, on, hot), _replicate_per_salt(lookup_df, on, hot)
    return tuple(df.withColumnRenamed(_SALT_COLUMN, salt_col) for df in salted_dfs)


@contextmanager
def repeated_lookups(
    rows: DataFrame, on: Sequence[str], *, hot: Sequence[int] | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that runs an inner :func:`lookup_join` without reshuffling ``rows``.

    The rows are partitioned, sorted and cached once. The cache keeps its lineage, so partitions
    can be recomputed if an executor is lost.
    """
    hot, join_keys = hot_keys(rows, on) if hot is None else hot, [*on, _SALT_COLUMN]
    partitioned_df = _with_salt(rows, on, hot).repartition(
        _get_shuffle_partitions(rows), *join_keys
    )
    partitioned_df = partitioned_df.sortWithinPartitions(*join_keys).persist()
    try:
        # Spark uses a cache's partitioning and sort order only once the cache is populated.
        partitioned_df.count()
        yield lambda lookup_df: partitioned_df.join(
            _replicate_per_salt(lookup_df, on, hot).hint("merge"), join_keys
        )
    finally:
        partitioned_df.unpersist()


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str,
    id_cols: tuple[str, str],
    *,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join that handles skew on both sides. Each side is scanned twice.

    ``id_cols`` names a column on each side that identifies rows within a key. The rows of a large
    key are hashed into buckets on that column, and each pair of left and right buckets is joined
    as a separate tile. Every matching pair is returned, and no tile produces many more rows than
    the session's group limit.

    If the keys are already counted, pass ``counts``: one row per key, with ``count`` set to the
    larger of its two row counts. Small keys may be omitted. Each side is then scanned only once.
    """
    left_df, right_df = (df.filter(isnotnull(on)) for df in (left_df, right_df))
    rows_per_bucket = math.isqrt(get_group_limit(left_df.sparkSession))
    # List only large keys. If there are few, tiles are assigned by broadcast, without a shuffle.
    left_buckets_df, right_buckets_df = (
        (df.groupBy(on).count() if counts is None else counts)
        .filter(col("count") > rows_per_bucket)
        .select(on, ceil(col("count") / rows_per_bucket).alias(name))
        for df, name in ((left_df, "_lefts"), (right_df, "_rights"))
    )
    bucket_counts_df = materialize(left_buckets_df.join(right_buckets_df, on, "full"))
    key_sizes_df = bucket_counts_df.select(
        on, (greatest("_lefts", "_rights") * rows_per_bucket).alias("rows")
    )
    hot = hot_keys(key_sizes_df, [on], weight="rows")

    def assign_tiles(
        df: DataFrame, id_col: str, bucket_col: str, other_bucket_col: str
    ) -> DataFrame:
        return (
            lookup_join(df, bucket_counts_df, [on], "left", hot=hot)
            .fillna(1, ["_lefts", "_rights"])
            .withColumn(bucket_col, pmod(xxhash64(id_col), bucket_col))
            .withColumn(
                other_bucket_col, explode(sequence(lit(0), col(other_bucket_col) - 1))
            )
            # An explicit count stops AQE from coalescing partitions that are small only pre-join.
            .repartition(_get_shuffle_partitions(df), on, "_lefts", "_rights")
        )

    left_df = assign_tiles(left_df, id_cols[0], "_lefts", "_rights")
    right_df = assign_tiles(right_df, id_cols[1], "_rights", "_lefts")
    return left_df.join(right_df.hint("merge"), [on, "_lefts", "_rights"]).drop(
        "_lefts", "_rights"
    )


def join_with_suffixes(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str],
    *,
    hot: Sequence[int] | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Run an inner :func:`lookup_join`, adding per-side suffixes to shared non-key columns."""
    rows, lookup_df = suffix_shared_columns(rows, lookup_df, on, suffixes)
    return lookup_join(rows, lookup_df, on, hot=hot, null_safe=null_safe)


def suffix_shared_columns(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str],
) -> tuple[DataFrame, DataFrame]:
    """Return both join inputs with a suffix appended to each shared non-key column."""
    shared_cols = (set(left_df.columns) & set(right_df.columns)) - set(on)
    return tuple(
        df.withColumnsRenamed({name: name + suffix for name in shared_cols})
        for df, suffix in zip((left_df, right_df), suffixes)
    )


def with_totals(df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row, using one scalar subquery."""
    columns = [quoted(name) for name in df.columns]
    totals_struct = totals_df.select(struct("*")).scalar()
    return df.withColumn("_totals", totals_struct).selectExpr(*columns, "_totals.*")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_salt(rows: DataFrame, on: Sequence[str], hot: Sequence[int]) -> DataFrame:
    # Salt by input partition ID. Unlike a row hash it spreads out duplicate rows, and unlike a
    # random number it is stable across task retries.
    salt = spark_partition_id() % (_SALTS_PER_PARTITION * _get_shuffle_partitions(rows))
    return rows.withColumn(_SALT_COLUMN, when(is_hot_key(on, hot), salt).otherwise(0))


def _replicate_per_salt(
    lookup_df: DataFrame, on: Sequence[str], hot: Sequence[int]
) -> DataFrame:
    max_salt = when(
        is_hot_key(on, hot),
        _SALTS_PER_PARTITION * _get_shuffle_partitions(lookup_df) - 1,
    ).otherwise(0)
    return lookup_df.withColumn(_SALT_COLUMN, explode(sequence(lit(0), max_salt)))
