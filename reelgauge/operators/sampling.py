"""Random sampling with an exact sample size."""

import random
from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    to_json,
    xxhash64,
)

from reelgauge.operators.ordering import top_per_group

_BUCKETS = 4096


def sample_rows(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample exactly ``sample_size`` rows uniformly without replacement, or all if there are fewer.

    The result depends only on the seed and the data, not on storage layout or partitioning.
    Duplicate rows are separate candidates. To minimize the shuffle for small samples, a quota is
    first drawn for each hash bucket, and rows are then sampled within those buckets.
    """
    bucketed_df = df.withColumn("_bucket", pmod(xxhash64(*df.columns), lit(_BUCKETS)))
    sizes = dict(sorted(bucketed_df.groupBy("_bucket").count().collect()))
    if sample_size >= sum(sizes.values()):
        return df
    quotas = Counter(
        random.Random(seed).sample(list(sizes), sample_size, counts=sizes.values())
    )
    # One string literal is much faster to pass to Spark than thousands of numeric literals.
    quotas_csv = lit(",".join(str(quotas[bucket]) for bucket in range(_BUCKETS)))
    quota = split(quotas_csv, ",").cast("array<bigint>")[col("_bucket").cast("int")]
    candidates_df = bucketed_df.withColumn("_quota", quota).filter("_quota > 0")
    max_quota = max(quotas.values(), default=0)
    ranked_df = top_per_group(
        _draw_lowest_sort_keys(candidates_df, seed), ["_bucket"], ["_ticket"], max_quota
    )
    return ranked_df.filter(col("place") <= col("_quota")).select(*df.columns)


def _draw_lowest_sort_keys(df: DataFrame, seed: int) -> DataFrame:
    """Generate the ``_quota`` lowest random sort keys (``_ticket``) for each set of duplicate rows.

    Keys are exponentially distributed, so with n duplicates remaining, the gap to the next lowest
    key is exponential with rate n. This avoids generating a key for every duplicate.
    """
    # A plain hash skips nulls, so (1, null) and (null, 1) would collide; JSON includes field names.
    row_hash = xxhash64(lit(seed), to_json(struct(*df.columns)))
    random_bits = shiftrightunsigned(xxhash64("_identity", "_turn"), 12)
    gap = -log((random_bits + 0.5) / float(2**52)) / (col("_copies") - col("_turn"))
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_identity", row_hash)
        .withColumn("_turn", explode(sequence(lit(0), least("_copies", "_quota") - 1)))
        .withColumn(
            "_ticket", F.sum(gap).over(Window.partitionBy("_identity").orderBy("_turn"))
        )
    )
