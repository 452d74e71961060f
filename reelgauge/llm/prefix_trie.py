"""Build a trie of conversations to find shared prefixes and the savings from deduplicating them.

1. Each turn's role and text are hashed to a 128-bit id, so later steps never shuffle text.
2. Each conversation is split into *blocks*: rows with one turn-id column per position. A block is
   keyed by the node at which the preceding blocks end. That node's id is derived from the running
   sum of their digests, so all blocks are keyed in one pass regardless of conversation length.
3. ``ROLLUP`` over the positional columns aggregates every prefix of every block in one pass, and
   ``grouping_id`` gives the depth of each result row.
4. A node's *members* are the conversations that pass through it, and its *owner* is the member with
   the smallest ``conv_id``. Every descendant of a node is owned by one of that node's members, so a
   subtree sum is a sum over members, which a second ``ROLLUP`` computes without recursion.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    get,
    length,
    lit,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    zeroifnull,
)

from reelgauge.llm.documents import bloom_might_contain, sanitize_text
from reelgauge.operators.joins import hot_keys, lookup_join
from reelgauge.operators.totals import running_totals
from reelgauge.scratch import materialize
from reelgauge.session import get_group_limit

BLOCK_TURNS = 8
# ``grouping_id`` is limited to 64 bits, and the block key takes three grouping columns.
_MAX_BLOCK_TURNS = 61
_ID_BITS_PER_PIECE = 16
_DIGESTS_SCHEMA = pa.schema({"node_id": pa.binary(), "ends_sha256": pa.string()})


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, and ``endings`` mapping each ``conv_id`` to its terminal ``node_id``.

    Each node has a ``node_id``, a ``depth`` and the ``tokens`` of its last turn, which is turn
    number ``depth`` of its owner ``conv_id``. ``parent_id`` and ``parent_conv_id`` are null for the
    root. ``n_convs`` is the number of members and ``n_children`` the number of children. Two columns
    cover the node's subtree, including the node itself: ``n_leaves`` is the number of leaves, and
    ``saved_tokens`` is the number of tokens saved by storing or computing each node only once.
    """

    nodes: DataFrame
    endings: DataFrame


def identify_turns(conversations: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to ``(conv_id, depth, turn_id, tokens)``.

    ``depth`` is the 1-based position ordered by ``turn``, nulls first, with ties broken by role and
    then text. Duplicate rows count as separate turns. A null role or text is treated as empty, rows
    with a null ``conv_id`` are dropped, and other columns are ignored. ``tokens`` is an expression
    for the size of a ``text`` of any length, and defaults to the number of code points.
    """
    sanitized = _sanitize_turns(conversations)
    flagged_convs = materialize(
        sanitized.groupBy("conv_id", "turn")
        .count()
        .groupBy("conv_id")
        .agg(
            (F.max("count") > 1).alias("is_tied"),
            (F.sum("count") > get_group_limit(sanitized.sparkSession)).alias("is_long"),
        )
        .filter("is_tied OR is_long")
    )
    any_tied, any_long = flagged_convs.agg(F.max("is_tied"), F.max("is_long")).first()
    # Include the text in the sort key only where it may be needed as a tiebreaker.
    may_be_tied = (
        bloom_might_contain(flagged_convs, "conv_id") if any_tied else lit(False)
    )
    hashed = sanitized.select(
        "conv_id",
        "turn",
        when(may_be_tied, struct("role", "text")).alias("tie"),
        _turn_id(),
        (length("text") if tokens is None else tokens).cast("bigint").alias("tokens"),
        lit(1).alias("turns"),
    )
    order_cols = ["turn", "tie"]
    ordered = running_totals(
        hashed, ["conv_id"], order_cols, ["turns"], small_groups=not any_long
    )
    return materialize(
        ordered.selectExpr("conv_id", "turns_before + 1 AS depth", "turn_id", "tokens")
    )


def build_trie(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> PrefixTrie:
    """Build a trie from turns in the :func:`identify_turns` schema. Depths must be contiguous.

    A row with depth 0 is a placeholder rather than a turn: it only registers its conversation as a
    member of the root. Empty input produces no root. ``block_turns`` affects only the node ids.
    """
    if not 0 < block_turns <= _MAX_BLOCK_TURNS:
        raise ValueError(f"a block has 1 to {_MAX_BLOCK_TURNS} turns")
    blocks, hot_conv_ids = _build_keyed_blocks(turns, block_turns)

    owner_stats = (
        _aggregate_nodes(
            blocks, block_turns, "min(conv_id) AS conv_id, max(turns_total) AS longest"
        )
        .groupBy("conv_id")
        .agg(
            F.sum("tokens").alias("owned_tokens"),
            expr("max(longest = depth) AS owns_leaf"),
        )
    )
    members = lookup_join(
        blocks, owner_stats, ["conv_id"], "left", hot=hot_conv_ids
    ).withColumn("shared", col("tokens_total") - zeroifnull("owned_tokens"))
    # Each member except the owner saves its shared tokens, minus those in the node's ancestors.
    agg_exprs = (
        "min(conv_id) AS conv_id, count(*) AS n_convs, count_if(owns_leaf) AS n_leaves,"
        " sum(shared) - min_by(shared, conv_id) AS shared, min(high) AS high, min(low) AS low"
    )
    level = size("path")
    nodes = materialize(
        _aggregate_nodes(members, block_turns, agg_exprs).select(
            _node_id(level, block_turns).alias("node_id"),
            when(col("depth") > 0, _node_id(level - 1, block_turns)).alias("parent_id"),
            *("conv_id", "depth", "tokens", "n_convs", "n_leaves"),
            expr("shared - (n_convs - 1) * tokens_above AS saved_tokens"),
        )
    )
    endings = blocks.filter("turns_before + size(path) = turns_total").select(
        "conv_id", _node_id(level, block_turns).alias("node_id")
    )
    return PrefixTrie(_with_parent_and_child_stats(nodes), endings)


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to the nodes, so tries can be compared without listing their members.

    The digest is the SHA-256 of the sorted, comma-separated ids of the conversations that end at the
    node. That string is built in parallel in bounded chunks and is never held in memory in full.
    """
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    )
    digests = (
        trie.endings.groupBy(
            "node_id", shiftright("conv_id", _ID_BITS_PER_PIECE).alias("piece")
        )
        .agg(joined_ids.cast("binary").alias("ids"))
        .repartition("node_id")
        .sortWithinPartitions("node_id", "piece")
        .mapInArrow(_digest_pieces, "node_id binary, ends_sha256 string")
    )
    return trie.nodes.join(digests.hint("merge"), "node_id", "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def with_texts(
    nodes: DataFrame, turns: DataFrame, conversations: DataFrame
) -> DataFrame:
    """Add the last turn's ``role`` and ``text`` to any subset of the nodes built from ``turns``.

    Together with the endings, the full node set represents the conversations with each shared prefix
    stored once. Both columns are null for the root, and empty where they are null in
    ``conversations``. Turns are deduplicated map-side before any text is shuffled, and the join key
    is salted for turns shared by many nodes.
    """
    last_turns = turns.filter("depth > 0").select("conv_id", "depth", "turn_id")
    nodes = materialize(
        nodes.join(last_turns.hint("merge"), ["conv_id", "depth"], "left")
    )
    texts = _sanitize_turns(conversations).select(_turn_id(), "role", "text")
    texts = texts.dropDuplicates(["turn_id"]).hint("merge")
    return lookup_join(nodes, texts, ["turn_id"], "left").drop("turn_id")


def _sanitize_turns(conversations: DataFrame) -> DataFrame:
    return conversations.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )


def _turn_id() -> Column:
    return _hash_id(concat_ws(":", length("role"), "role", "text")).alias("turn_id")


def _build_keyed_blocks(
    turns: DataFrame, block_turns: int
) -> tuple[DataFrame, list[int]]:
    """Return materialized blocks with their ``prior`` node and running totals, and the hot keys."""
    turn = struct("depth", struct("turn_id", "tokens").alias("turn"))
    digest = sha2(
        _concat_turn_ids(col("block").cast("string").cast("binary"), col("path")), 256
    )
    blocks = (
        turns.groupBy(
            "conv_id", expr(f"greatest(depth - 1, 0) DIV {block_turns} AS block")
        )
        .agg(
            sort_array(collect_list(when(col("depth") > 0, turn)))["turn"].alias("path")
        )
        .withColumn("digest", digest)
        .selectExpr(
            *("conv_id", "block", "path", "size(path) AS turns"),
            "aggregate(path.tokens, 0L, (total, tokens) -> total + tokens) AS tokens",
            "CAST(conv(substr(digest, 1, 16), 16, 10) AS decimal(20)) AS high",
            "CAST(conv(substr(digest, 17, 16), 16, 10) AS decimal(20)) AS low",
        )
    )
    turns_over_limit = turns.filter(col("depth") > get_group_limit(turns.sparkSession))
    conv_lengths = turns_over_limit.groupBy("conv_id").agg(
        F.max("depth").alias("depth")
    )
    hot_conv_ids = hot_keys(conv_lengths, ["conv_id"], weight="depth")
    sum_cols = ["turns", "tokens", "high", "low"]
    totals = running_totals(
        blocks, ["conv_id"], ["block"], sum_cols, small_groups=not hot_conv_ids
    )
    keyed_blocks = totals.select(
        *(
            "conv_id",
            "path",
            "turns_before",
            "turns_total",
            "tokens_before",
            "tokens_total",
        ),
        _block_end_id(col("high_before"), col("low_before")).alias("prior"),
        *(expr(f"{half}_before + {half} AS {half}") for half in ("high", "low")),
    )
    return materialize(keyed_blocks), hot_conv_ids


def _aggregate_nodes(blocks: DataFrame, block_turns: int, agg_exprs: str) -> DataFrame:
    """Return one row per node: its block's ``prior``, the ``path`` from it, and the aggregates."""
    position_cols = {f"turn_{i}": get("path", i) for i in range(block_turns)}
    rollup_cols = ", ".join(position_cols)
    rolled_up = blocks.sparkSession.sql(
        f"""SELECT prior, turns_before, tokens_before, array({rollup_cols}) AS columns,
                   {block_turns} - bit_count(grouping_id()) AS level, {agg_exprs}
            FROM {{blocks}}
            GROUP BY prior, turns_before, tokens_before, ROLLUP({rollup_cols})""",
        blocks=blocks.withColumns(position_cols),
    )
    # Level 0 of a later block duplicates the previous block's last node; null turns are padding.
    return (
        rolled_up.filter(
            "IF(level = 0, turns_before = 0, get(columns, level - 1) IS NOT NULL)"
        )
        .withColumn("path", expr("slice(columns, 1, level)"))
        .selectExpr(
            "*",
            "turns_before + level AS depth",
            "coalesce(get(path, level - 1).tokens, 0) AS tokens",
        )
        .withColumn(
            "tokens_above",
            expr(
                "aggregate(path.tokens, tokens_before - tokens, (total, own) -> total + own)"
            ),
        )
    )


def _with_parent_and_child_stats(nodes: DataFrame) -> DataFrame:
    child_counts = materialize(
        nodes.groupBy(col("parent_id").alias("node_id"))
        .agg(count("*").alias("n_children"))
        .join(nodes.select("node_id", "conv_id").hint("merge"), "node_id")
    )
    hot_parent_ids = hot_keys(child_counts, ["node_id"], weight="n_children")
    parents = child_counts.selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    return (
        lookup_join(
            nodes, parents.hint("merge"), ["parent_id"], "left", hot=hot_parent_ids
        )
        .join(child_counts.drop("conv_id").hint("merge"), "node_id", "left")
        .fillna(0, "n_children")
    )


def _node_id(level: Column, block_turns: int) -> Column:
    """Return the id of the node at offset ``level`` within a block."""
    interior_id = _hash_id(_concat_turn_ids(col("prior"), F.slice("path", 1, level)))
    return (
        when(level == 0, col("prior"))
        .when(level == block_turns, _block_end_id(col("high"), col("low")))
        .otherwise(interior_id)
    )


def _block_end_id(high: Column, low: Column) -> Column:
    return _hash_id(concat_ws(":", high, low))


def _concat_turn_ids(prefix: Column, path: Column) -> Column:
    return aggregate(path["turn_id"], prefix, lambda acc, turn_id: concat(acc, turn_id))


def _hash_id(content: Column) -> Column:
    return unhex(substring(sha2(content, 256), 1, 32))


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[bytes, str]]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["node_id"].to_pylist(), batch["ids"].to_pylist())
        )
        for node_id, node_chunks in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256()
            for i, (_, ids) in enumerate(node_chunks):
                digest.update(b"," + ids if i else ids)
            yield node_id, digest.hexdigest()

    digests = iter_digests()
    while rows := list(islice(digests, 10_000)):
        yield pa.record_batch(list(zip(*rows)), schema=_DIGESTS_SCHEMA)
