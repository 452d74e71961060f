"""Test the conversation trie against a brute-force reference. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit, octet_length

from reelgauge.llm.prefix_trie import (
    build_trie,
    identify_turns,
    with_ending_digests,
    with_texts,
)
from tests.llm.conversations import (
    NODE_COLUMNS,
    brute_force_nodes,
    make_conversations_df,
    group_turns_by_conversation,
)
from tests.support import assert_same_rows, make_df


def build_trie_nodes(df, **options):
    return with_ending_digests(build_trie(identify_turns(df), **options)).select(
        NODE_COLUMNS
    )


def generate_branching_rows(seed, count, longest):
    """Generate conversations with random IDs that extend, truncate or duplicate earlier ones."""
    rng, paths = random.Random(seed), [[]]
    for _ in range(count):
        prefix = rng.choice(paths)
        prefix = prefix[: rng.choice([len(prefix), rng.randint(0, len(prefix))])]
        num_new_turns = rng.choice([0, 1, rng.randint(0, longest)])
        paths.append(
            prefix
            + [
                (rng.choice("ua"), "é" * rng.randint(0, 3))
                for _ in range(num_new_turns)
            ]
        )
    ids = rng.sample(range(-(2**18), 2**18), len(paths))
    return [
        (c, 10 * i, *turn) for c, path in zip(ids, paths) for i, turn in enumerate(path)
    ]


def test_small_trie_matches_hand_computed_nodes(spark):
    rows = [
        *((1, 0, "user", "hello"), (1, 1, "bot", "hi")),
        *((2, 0, "user", "hello"), (2, 1, "bot", "hi"), (2, 2, "user", "bye")),
        *((3, 0, "user", "hello"), (3, 1, "bot", "yes?")),
        (4, 0, "bot", "hello"),
    ]
    expected = [
        (1, 0, None, 4, 2, 3, 12),
        (1, 1, 1, 3, 2, 2, 12),
        (1, 2, 1, 2, 1, 1, 2),
        (2, 3, 1, 1, 0, 1, 0),
        (3, 2, 1, 1, 0, 1, 0),
        (4, 1, 1, 1, 0, 1, 0),
    ]
    assert_same_rows(
        build_trie_nodes(make_conversations_df(spark, rows)).drop("ends_sha256"),
        expected,
    )


@pytest.mark.parametrize("block_turns", [1, 3, 8])
def test_nodes_match_brute_force_across_block_sizes(spark, either_plan, block_turns):
    rows = generate_branching_rows(block_turns, count=150, longest=12)
    actual = build_trie_nodes(
        make_conversations_df(spark, rows), block_turns=block_turns
    )
    assert_same_rows(actual, brute_force_nodes(group_turns_by_conversation(rows)))


def test_identical_blocks_with_different_or_reordered_prefixes_are_distinct_nodes(
    spark,
):
    texts = {1: "aabbcc", 2: "bbaacc", 3: "aaaacc", 4: "bbbbcc", 5: "aabbcc", 6: "cc"}
    rows = [
        (c, i, "user", text)
        for c, turns in texts.items()
        for i, text in enumerate(turns)
    ]
    actual = build_trie_nodes(make_conversations_df(spark, rows), block_turns=2)
    assert_same_rows(actual, brute_force_nodes(group_turns_by_conversation(rows)))


def test_handles_long_conversations_and_hot_key(spark, large_data_plans):
    rows = [(c, i, "user", str(i)) for c in range(3) for i in range(400 + 8 * c)]
    rows += [(c * 20_011, 0, "user", "the same question") for c in range(1, 600)]
    assert_same_rows(
        build_trie_nodes(make_conversations_df(spark, rows)),
        brute_force_nodes(group_turns_by_conversation(rows)),
    )


def test_handles_edge_case_rows(spark, either_plan):
    long_text = "😀" * 300_000
    rows = [
        *(
            (1, None, None, None),
            (1, -5, "user", long_text),
            (1, 7, "b", "tie"),
            (1, 7, "a", "tie"),
        ),
        *(
            (2, 0, "", ""),
            (2, 1, "user", long_text),
            (2, 2, "a", "tie"),
            (2, 2, "a", "tie"),
        ),
        *((3, None, "a", "z"), (3, None, "a", "y"), (4, 0, "a", "y")),
        *((5, 0, "a:b", "c"), (6, 0, "a", "b:c"), (None, 0, "user", "no conversation")),
    ]
    conflicting_cols = (
        "depth tokens turn_id tie turns count path prior block level".split()
    )
    df = make_conversations_df(spark, rows).withColumns(
        dict.fromkeys(conflicting_cols, lit("mine"))
    )
    assert_same_rows(
        build_trie_nodes(df), brute_force_nodes(group_turns_by_conversation(rows))
    )


def test_empty_input_produces_no_nodes(spark):
    assert build_trie_nodes(make_conversations_df(spark, [])).isEmpty()


def test_conversation_without_turns_ends_at_root(spark):
    turns = identify_turns(make_conversations_df(spark, [(2, 0, "user", "hello")]))
    placeholders_df = make_df(
        spark, turns.schema, [(1, 0, None, None), (2, 0, None, None)]
    )
    actual = with_ending_digests(build_trie(turns.union(placeholders_df))).select(
        NODE_COLUMNS
    )
    assert_same_rows(actual, brute_force_nodes({1: (), 2: (("user", "hello"),)}))
    root_only_df = with_ending_digests(build_trie(placeholders_df)).select(NODE_COLUMNS)
    assert_same_rows(root_only_df, brute_force_nodes({1: (), 2: ()}))


def test_parent_ids_link_each_terminal_node_to_root(spark):
    rows = generate_branching_rows(5, count=40, longest=20)
    turns = identify_turns(
        make_conversations_df(spark, rows), tokens=octet_length("text")
    )
    trie = build_trie(turns)
    paths = group_turns_by_conversation(rows)
    nodes = {node.node_id: node for node in trie.nodes.collect()}
    terminal_node_ids = dict(trie.endings.collect())
    assert terminal_node_ids.keys() == paths.keys()
    for conv_id, node_id in terminal_node_ids.items():
        for _, text in reversed(paths[conv_id]):
            assert nodes[node_id].tokens == len(text.encode())
            node_id = nodes[node_id].parent_id
        assert nodes[node_id].depth == 0


def test_nodes_with_texts_reconstruct_every_conversation(spark, large_data_plans):
    rows = generate_branching_rows(6, count=30, longest=10)
    rows += [
        (2**20, None, None, None),
        (2**20, 1, "a:b", "😀" * 100_000),
        (None, 0, "a", "b"),
    ]
    rows += [(2**20, 2, "b", "tie"), *[(2**20, 2, "a", "tie")] * 2]
    df = make_conversations_df(spark, rows).withColumns(
        dict.fromkeys(["turn_id", "depth"], lit(0))
    )
    turns = identify_turns(df)
    trie = build_trie(turns)
    node_rows = with_texts(trie.nodes, turns, df).collect()
    nodes = {node.node_id: node for node in node_rows}

    def get_path(node):
        return (
            (*get_path(nodes[node.parent_id]), (node.role, node.text))
            if node.depth
            else ()
        )

    assert {
        c: get_path(nodes[node_id]) for c, node_id in trie.endings.collect()
    } == group_turns_by_conversation(rows)
    assert len(node_rows) == len(brute_force_nodes(group_turns_by_conversation(rows)))
    assert [(node.role, node.text) for node in node_rows if not node.depth] == [
        (None, None)
    ]
    assert with_texts(trie.nodes.limit(0), turns.limit(0), df.limit(0)).isEmpty()
