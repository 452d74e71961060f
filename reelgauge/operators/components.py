"""Connected components of a graph."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from reelgauge.operators.joins import hot_keys, lookup_join
from reelgauge.scratch import materialize, release_materialized
from reelgauge.session import get_group_limit


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edges ``(node, other)``.

    Returns ``node``, ``component`` (the lowest node ID in the component) and ``component_size``.
    Nodes that have only self-loops are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into its
    lowest-hash neighbour until no edges remain. The graph never grows, and the number of
    iterations is logarithmic in the size of the largest component, even for a path graph.
    """
    edges_df = _normalize_edges(edges_df)
    # Contraction never adds edges, so a graph that starts small never has a hot node.
    is_small = edges_df.count() <= get_group_limit(edges_df.sparkSession)
    contractions = []
    while not contractions or not edges_df.isEmpty():
        bidirectional_df = edges_df.union(edges_df.select("other", "node"))
        hot = [] if is_small else hot_keys(bidirectional_df, ["node"])
        representatives_df = materialize(
            _select_representatives(bidirectional_df, seed=len(contractions))
        )
        contractions.append((representatives_df, hot))
        previous_df = edges_df
        edges_df = _normalize_edges(_contract_edges(edges_df, representatives_df, hot))
        release_materialized(previous_df)

    # Only a high-degree node can represent many nodes, so each iteration's hot keys can be reused.
    roots_df, _ = contractions.pop()
    for representatives_df, hot in reversed(contractions):
        resolved_df = lookup_join(
            representatives_df,
            roots_df.toDF("leader", "root"),
            ["leader"],
            "left",
            hot=hot,
        )
        roots_df = resolved_df.select(
            "node", coalesce("root", "leader").alias("leader")
        )
    roots_df = materialize(roots_df)

    components_df = roots_df.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(roots_df, components_df, ["leader"]).drop("leader")


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate edges, drop self-loops and materialize the result to truncate its lineage."""
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return materialize(edges_df.filter("node <> other").select(*endpoints).distinct())


def _select_representatives(bidirectional_df: DataFrame, seed: int) -> DataFrame:
    def priority(name: str) -> Column:
        return struct(xxhash64(lit(seed), name).alias("hash"), col(name).alias("id"))

    representative = F.min(least(priority("node"), priority("other")))
    return bidirectional_df.groupBy("node").agg(representative["id"].alias("leader"))


def _contract_edges(
    edges_df: DataFrame, representatives_df: DataFrame, hot: Sequence[int]
) -> DataFrame:
    """Replace both endpoints with their representatives, reversing the edge after each join."""
    for _ in range(2):
        edges_df = lookup_join(edges_df, representatives_df, ["node"], hot=hot)
        edges_df = edges_df.selectExpr("other AS node", "leader AS other")
    return edges_df
