"""Compute the diff between two versions of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    posexplode,
    sort_array,
    to_json,
    transform,
    when,
)

from reelgauge.functions.expressions import quoted
from reelgauge.operators.joins import hot_keys, lookup_join
from reelgauge.scratch import materialize

_MICROSECOND_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def compare_versions(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return ``status``, ``old_rows``, ``new_rows`` and ``changed_columns`` for each ``key``.

    The status is 'added', 'removed', 'unchanged' (both versions have the same multiset of rows) or
    'changed'. For changed keys, ``changed_columns`` lists the columns whose sets of values differ;
    otherwise it is empty. Comparisons are exact and null-safe, and null keys are included. Every
    step is an aggregation, so a key can have any number of rows.
    """
    value_cols = sorted(name for name in new_df.columns if name != key)
    json_values = array(
        *(
            to_json(array(quoted(name)), _MICROSECOND_FORMAT_OPTIONS)
            for name in value_cols
        )
    )
    old_df, new_df = (
        version_df.select(quoted(key), json_values, lit(is_new)).toDF(
            "key", "cells", "is_new"
        )
        for version_df, is_new in ((old_df, False), (new_df, True))
    )
    row_counts_df = materialize(
        old_df.union(new_df)
        .groupBy("key", "cells")
        .agg(
            expr("count_if(NOT is_new) AS old_rows"),
            expr("count_if(is_new) AS new_rows"),
        )
    )
    status = (
        when(F.sum("old_rows") == 0, "added")
        .when(F.sum("new_rows") == 0, "removed")
        .when(expr("every(old_rows = new_rows)"), "unchanged")
        .otherwise("changed")
    )
    key_status_df = materialize(
        row_counts_df.groupBy("key").agg(
            status.alias("status"),
            *(F.sum(name).alias(name) for name in ("old_rows", "new_rows")),
            count("*").alias("different_rows"),
        )
    )
    changed_keys_df = key_status_df.filter("status = 'changed'").select("key")
    hot = hot_keys(key_status_df, ["key"], weight="different_rows")
    changed_cols_df = (
        lookup_join(
            row_counts_df, changed_keys_df, ["key"], "semi", hot=hot, null_safe=True
        )
        .select(
            "key", "old_rows", "new_rows", posexplode("cells").alias("place", "cell")
        )
        .groupBy("key", "place", "cell")
        .agg(expr("least(sum(old_rows), sum(new_rows)) = 0 AS is_one_sided"))
        .filter("is_one_sided")
        .groupBy("key")
        .agg(sort_array(collect_set("place")).alias("places"))
    )
    changed_col_names = transform(
        "places", lambda index: lit(value_cols).cast("array<string>")[index]
    )
    return lookup_join(
        key_status_df, changed_cols_df, ["key"], "left", hot=[], null_safe=True
    ).select(
        col("key").alias(key),
        *("status", "old_rows", "new_rows"),
        coalesce(changed_col_names, array()).alias("changed_columns"),
    )
