"""Running totals over sorted groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from reelgauge.scratch import materialize

Order = Sequence[Column | str]


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    weights: Sequence[str],
    *,
    small_groups: bool = False,
) -> DataFrame:
    """Add ``<weight>_before`` (the sum over preceding rows in the group) and ``<weight>_total``.

    ``order_by`` must be unique within a group. Groups are range-partitioned and summed in
    parallel, unless the caller guarantees that every group fits in one task (``small_groups``).
    """
    if small_groups:
        return df.withColumns(_window_sums(keys, order_by, weights))

    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    # The constant provides a group key when there are no key columns; struct joins are null-safe.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {
                "_group": struct(lit(0).alias("_all"), *keys),
                "_slice": spark_partition_id(),
            }
        )
    )
    partition_keys = ["_group", "_slice"]
    cross_partition_sums = _window_sums(["_group"], ["_slice"], weights)
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*(F.sum(weight).alias(weight) for weight in weights))
        .withColumns(cross_partition_sums)
        .select(*partition_keys, *cross_partition_sums)
    )
    local_sums = _window_sums(partition_keys, order_by, weights)
    prefix_sum_cols = [f"{weight}_before" for weight in weights]
    return (
        partitioned_df.join(offsets_df, partition_keys)
        .withColumns({name: col(name) + local_sums[name] for name in prefix_sum_cols})
        .drop(*partition_keys)
    )


def _window_sums(
    keys: Sequence[str], order_by: Order, weights: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for weight in weights:
        sums[f"{weight}_before"] = coalesce(
            F.sum(weight).over(preceding_window), lit(0)
        )
        sums[f"{weight}_total"] = F.sum(weight).over(full_window)
    return sums
