"""Item-item film similarity based on audience overlap."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelgauge.functions.numbers import is_finite
from reelgauge.operators.joins import hot_keys, lookup_join, tiled_join
from reelgauge.operators.ordering import top_per_group
from reelgauge.scratch import materialize
from reelgauge.session import get_group_limit

# This many films form about 500,000 pairs, and any other film has under 0.1% of the rows.
_POPULAR_FILMS = 1024


def find_similar_audiences(
    ratings: DataFrame, films: DataFrame, count: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return the top ``count`` other films by audience overlap for each film in ``films``.

    ``films`` has one row per ``movie_id``. A film's audience is the set of users who gave it a
    finite rating, and ``similarity`` is the exact Jaccard index of two audiences with at least
    ``min_shared`` ``shared_users``. Ties are broken by more shared users, then by lower id.

    Overlaps are computed as a sparse matrix product, with each pair keyed by the film with the
    smaller audience. The ``min_shared - 1`` most active users cannot reach the threshold on their
    own, so they are excluded from the product and added to the counts afterwards. Most pairs share
    too few users, so audiences are joined only after those pairs are filtered out.
    """
    if min_shared < 1:
        raise ValueError("similar films must share at least one user")
    rated = ratings.filter(isnotnull("user_id") & is_finite("rating"))
    rated = lookup_join(
        rated.select("user_id", "movie_id"), films, ["movie_id"], "semi"
    )
    interactions = materialize(rated.distinct())
    user_counts = materialize(interactions.groupBy("user_id").count())
    top_users = user_counts.orderBy(desc("count"), "user_id").take(min_shared - 1)
    is_top_user = col("user_id").isin([row.user_id for row in top_users])
    audiences = materialize(
        interactions.groupBy("movie_id")
        .agg(
            F.count("*").alias("size"),
            collect_list(when(is_top_user, col("user_id"))).alias("busiest"),
        )
        .filter(col("size") >= min_shared)
    )
    hot_films = hot_keys(audiences, ["movie_id"], weight="size")
    cutoffs = audiences.select(
        "movie_id", "size", (min_shared - size("busiest")).alias("needed")
    )
    remaining = lookup_join(
        interactions.filter(~is_top_user), cutoffs, ["movie_id"], hot=hot_films
    )

    pairs = _count_pairs(_build_partner_lists(remaining, user_counts), audiences)
    for columns in (
        ("movie_id", "size", "busiest"),
        ("partner", "other_size", "other_busiest"),
    ):
        pairs = lookup_join(pairs, audiences.toDF(*columns), columns[:1], hot=hot_films)
    overlap = col("count") + size(array_intersect("busiest", "other_busiest"))
    pairs = pairs.filter(overlap >= min_shared).select(
        "movie_id",
        col("partner").alias("similar_movie_id"),
        overlap.alias("shared_users"),
        (overlap / (col("size") + col("other_size") - overlap)).alias("similarity"),
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, movie_id, similar_movie_id, similar_movie_id, movie_id)",
        *pairs.columns[2:]
    ).toDF(*pairs.columns)
    order = [desc("similarity"), desc("shared_users"), "similar_movie_id"]
    return top_per_group(symmetric_pairs, ["movie_id"], order, count).select(
        "movie_id", "place", *pairs.columns[1:]
    )


def _build_partner_lists(interactions: DataFrame, user_counts: DataFrame) -> DataFrame:
    """List each film's ``partners``: the same user's films that sort after it by size, then id.

    A heavy user's films are hashed into buckets that are self-joined in tiles, so list and task
    sizes stay bounded under skew. Each such film gets one row per bucket.
    """
    bucket_size = math.isqrt(get_group_limit(interactions.sparkSession))
    heavy_users = materialize(user_counts.filter(col("count") > bucket_size))
    hot_users = hot_keys(heavy_users, ["user_id"], weight="count")
    film_lists = materialize(
        lookup_join(interactions, heavy_users, ["user_id"], "left", hot=hot_users)
        .withColumn(
            "part", pmod(xxhash64("movie_id"), ceil(col("count") / bucket_size))
        )
        # Repartition first: map-side partial aggregation of lists would only enlarge the shuffle.
        .repartition("user_id", "part")
        .groupBy("user_id", "part")
        .agg(
            sort_array(collect_list(struct("size", "movie_id", "needed"))).alias(
                "films"
            )
        )
    )
    unbucketed = film_lists.filter("part IS NULL")
    buckets = film_lists.filter("part IS NOT NULL")
    right_side = buckets.toDF("user_id", "other_part", "others")
    # Passing film counts rather than list counts gives about one tile per pair of buckets.
    tiles = tiled_join(
        buckets, right_side, "user_id", ("part", "other_part"), counts=heavy_users
    )
    unbucketed_partners = (
        unbucketed.selectExpr("films", "films.movie_id AS ids")
        .selectExpr("posexplode(films) AS (pos, film)", "ids")
        .filter("pos + 1 < size(ids)")
        .selectExpr("film.*", "slice(ids, pos + 2, size(ids)) AS partners")
    )
    bucketed_partners = tiles.selectExpr("explode(films) AS film", "others").selectExpr(
        "film.*", "filter(others, other -> other > film).movie_id AS partners"
    )
    return unbucketed_partners.union(bucketed_partners)


def _count_pairs(partners: DataFrame, audiences: DataFrame) -> DataFrame:
    """Count each (``movie_id``, ``partner``) pair, keeping those with ``count >= needed``.

    Pairs of popular films repeat within every task, so they benefit from map-side aggregation.
    Other pairs rarely repeat, so they are shuffled by film as lists and aggregated afterwards.
    """

    def aggregate_pairs(df: DataFrame) -> DataFrame:
        pairs = df.select("movie_id", "needed", explode("partners").alias("partner"))
        return (
            pairs.groupBy(*pairs.columns)
            .count()
            .filter("count >= needed")
            .drop("needed")
        )

    top_sizes = audiences.select("size").orderBy(desc("size")).take(_POPULAR_FILMS)
    is_popular = col("size") > min((row.size for row in top_sizes), default=0)
    # Each task holds both the partial and final aggregates, so double the partition count.
    num_partitions = 2 * int(
        partners.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    long_tail = partners.filter(~is_popular).repartition(num_partitions, "movie_id")
    return aggregate_pairs(long_tail).union(
        aggregate_pairs(partners.filter(is_popular))
    )
