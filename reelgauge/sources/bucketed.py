"""Bucket both sides of a join so that repeated joins need no shuffle."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelgauge.operators.joins import (
    hot_keys,
    lookup_join,
    salt_join_inputs,
    suffix_shared_columns,
)
from reelgauge.session import run_concurrently
from reelgauge.sources.warehouse import CatalogWarehouse

SALT = "bucket_salt"


@dataclass(frozen=True)
class BucketedPair:
    """Two catalog tables, ``rows`` and ``lookup``, bucketed and sorted by the join keys ``on``.

    The lookup table has at most one row per key. Both tables have an additional ``bucket_salt``
    key, which spreads a hot key's rows across buckets and replicates its lookup row for each salt
    value. The salt is 0 for all other keys.
    """

    warehouse: CatalogWarehouse
    rows: str
    lookup: str
    on: tuple[str, ...]

    def store(
        self,
        rows_df: DataFrame,
        lookup_df: DataFrame,
        num_buckets: int,
        hot: list[int] | None = None,
    ) -> None:
        """Overwrite both tables; rerun if interrupted. See ``lookup_join`` for ``hot``."""
        hot = hot_keys(rows_df, self.on) if hot is None else hot
        rows_df, lookup_df = salt_join_inputs(rows_df, lookup_df, self.on, hot, SALT)
        join_keys = [*self.on, SALT]
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.replace_bucketed(
                self.rows, rows_df, join_keys, num_buckets
            ),
            lambda: self.warehouse.replace_bucketed(
                self.lookup, lookup_df, join_keys, num_buckets
            ),
        )

    def join(
        self, how: str = "inner", suffixes: tuple[str, str] = ("", "_lookup")
    ) -> DataFrame:
        """Sort-merge join the tables by bucket, adding ``suffixes`` to shared non-key columns."""
        rows_df, lookup_df = map(self.warehouse.read, (self.rows, self.lookup))
        join_keys = [*self.on, SALT]
        rows_df, lookup_df = suffix_shared_columns(
            rows_df, lookup_df, join_keys, suffixes
        )
        return lookup_join(
            rows_df, lookup_df.hint("merge"), join_keys, how, hot=[]
        ).drop(SALT)
