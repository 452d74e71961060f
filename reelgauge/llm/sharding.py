"""Split ordered, indivisible groups into contiguous shards, minimizing the largest shard size.

Spark computes each row's offset with a distributed running sum. A binary search then finds the
smallest capacity at which greedy packing needs no more than the given number of shards.
"""

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    crc32,
    get,
    greatest,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
    width_bucket,
)

from reelgauge.llm.documents import select_unique_documents
from reelgauge.operators.joins import lookup_join
from reelgauge.operators.totals import running_totals
from reelgauge.scratch import materialize


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Apply :func:`assign_minimax_shards` to documents, keeping identical texts in one shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one for a separator), ``text_crc32`` (to verify
    a written shard), ``shard`` and ``slot``. Null text is treated as empty, duplicate ids are
    deduplicated by keeping the text that sorts first, and rows with a null id are dropped.
    """
    text_bytes = col("text").cast("binary")
    items = select_unique_documents(docs).select(
        "doc_id",
        unhex(sha2(text_bytes, 256)).alias("group"),
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_minimax_shards(items, num_shards, carry=("text_crc32",))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows with ``shard`` and ``slot`` to a new Parquet directory, partitioned by shard.

    A large shard is written by multiple tasks; reading its files in name order yields the rows in
    slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def assign_minimax_shards(
    items: DataFrame,
    num_shards: int,
    *,
    carry: tuple[str, ...] = (),
    resolution: int = 256
) -> DataFrame:
    """Assign a zero-based ``shard`` and ``slot`` to each row of ``doc_id``, ``group`` and ``size``.

    Groups are ordered by their minimum id, and rows within a group by id. That order is split at
    group boundaries so that the largest shard is as small as possible, with ties broken in favor
    of balanced shards. Shards are empty only if there are too few groups. The ``carry`` columns
    are passed through.

    Null is a regular group key, a size that is null or below 1 is treated as 1, and duplicate rows
    get separate slots. Skewed groups of any size are still distributed across tasks. Each search
    pass collects at most ``3 * num_shards * resolution`` summary rows to the driver.
    """
    if num_shards < 1 or resolution < 2:
        raise ValueError(
            "there must be at least one shard, and a resolution of at least two"
        )
    size = greatest(col("size").cast("bigint"), lit(1)).alias("size")
    row = struct("doc_id", size, *carry).alias("row")
    items = materialize(
        items.filter("doc_id IS NOT NULL").select("doc_id", "group", size, row)
    )
    first_ids = materialize(
        items.groupBy("group").agg(F.min("doc_id").alias("first_id"))
    )
    keyed_df = lookup_join(items, first_ids, ["group"], null_safe=True).drop("group")
    offsets_df = running_totals(
        keyed_df.withColumn("rows", lit(1)),
        [],
        ["first_id", "doc_id"],
        ["size", "rows"],
    )
    offsets_df = materialize(
        offsets_df.select("row", "first_id", "size_before", "rows_before")
    )
    total = items.agg(F.sum("size")).first()[0] or 0
    group_starts = offsets_df.groupBy("first_id").agg(
        F.min("size_before").alias("offset"), F.min("rows_before").alias("rows")
    )
    group_starts = materialize(group_starts)

    cuts = _find_optimal_cuts(
        _BoundaryIndex(group_starts, total, resolution), num_shards
    )
    rows_before_cut = dict(
        group_starts.filter(col("offset").isin(cuts)).select("offset", "rows").collect()
    )
    shard_start_rows = lit([rows_before_cut.get(cut, 0) for cut in cuts])
    return offsets_df.withColumn(
        "shard", _binary_search_floor(cuts, col("size_before"))
    ).select(
        "row.*",
        "shard",
        (col("rows_before") - shard_start_rows[col("shard")]).alias("slot"),
    )


class _BoundaryIndex:
    """Index of group boundaries (valid cut offsets), loaded lazily as the search needs them.

    Known boundaries are kept sorted. The interval after a boundary is *unexplored* if it may
    contain more, and is then assumed to have a boundary at every offset. This relaxation can only
    make a capacity look feasible, never infeasible, so cuts that do not rely on it are optimal.
    """

    def __init__(self, group_starts: DataFrame, total: int, resolution: int):
        self.total = total
        self.assumed: set[tuple[int, int]] = set()
        self._starts = group_starts
        self._resolution = resolution
        self._known = sorted({0, total})
        self._unexplored = {0}

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest boundaries at or before ``offset`` and at or after it."""
        offset = min(max(offset, 0), self.total)
        lower = self._known[bisect_right(self._known, offset) - 1]
        upper = self._known[bisect_left(self._known, offset)]
        if lower < upper and lower in self._unexplored:
            self.assumed.add((lower, upper))
            return offset, offset
        return lower, upper

    def explore(self) -> None:
        """Split each assumed interval into equal buckets and fetch their min and max boundaries."""
        lows, highs = map(list, zip(*sorted(self.assumed)))
        offset = col("offset")
        interval_idx = col("stretch")
        low = lit(lows)[interval_idx]
        high = lit(highs)[interval_idx]
        buckets = (
            self._starts.withColumn("stretch", _binary_search_floor(lows, offset))
            .filter((offset > low) & (offset < high))
            .groupBy("stretch", width_bucket(offset, low, high, lit(self._resolution)))
            .agg(
                F.min(offset).alias("low"),
                F.max(offset).alias("high"),
                count("*").alias("n"),
            )
            .collect()
        )
        self._known = sorted(
            {*self._known, *(b.low for b in buckets), *(b.high for b in buckets)}
        )
        self._unexplored.difference_update(lows)
        self._unexplored.update(bucket.low for bucket in buckets if bucket.n > 2)


def _find_optimal_cuts(boundaries: _BoundaryIndex, num_shards: int) -> list[int]:
    """Return the shard start offsets that minimize the largest shard size."""

    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset, _ = boundaries.around(offset + capacity)
        return offset == boundaries.total

    while True:
        capacity = bisect_left(range(boundaries.total), True, key=is_feasible)
        boundaries.assumed.clear()
        cuts = _find_cuts_within_capacity(boundaries, num_shards, capacity)
        if not boundaries.assumed:
            return cuts
        boundaries.explore()


def _find_cuts_within_capacity(
    boundaries: _BoundaryIndex, num_shards: int, capacity: int
) -> list[int]:
    """Return cuts that balance the shards as evenly as a feasible capacity allows.

    Greedy packing from the front gives the latest valid offset for a cut, and from the back the
    earliest. Always taking the latest would underfill the last shards when one group is huge.
    """
    earliest = [boundaries.total]
    for _ in range(num_shards - 1):
        earliest.append(boundaries.around(earliest[-1] - capacity)[1])
    cuts = [0]
    for remaining in range(num_shards - 1, 0, -1):
        start = cuts[-1]
        target = start + max((boundaries.total - start) // (remaining + 1), 1)
        lower, upper = boundaries.around(target)
        nearest = lower if start < lower and target - lower <= upper - target else upper
        cuts.append(
            min(
                max(nearest, earliest[remaining]),
                boundaries.around(start + capacity)[0],
            )
        )
    return cuts


def _binary_search_floor(sorted_values: list[int], value: Column) -> Column:
    """Binary search for the index of the last element at most ``value``, or 0 if there is none."""
    values_array = lit(sorted_values)
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    return aggregate(
        lit(steps),
        lit(0),
        lambda idx, step: when(
            get(values_array, idx + step) <= value, idx + step
        ).otherwise(idx),
    )
