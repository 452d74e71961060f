"""Helpers for synthetic test conversations, and a brute-force reference for their trie."""

import hashlib
from collections import defaultdict

from tests.support import make_df

CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def make_conversations_df(spark, rows):
    return make_df(spark, CONVERSATIONS_SCHEMA, rows).repartition(3)


def group_turns_by_conversation(rows):
    """Return the ordered (role, text) turns of each conversation, keyed by ``conv_id``."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def brute_force_nodes(paths):
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for node, conv_ids in members.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_tokens[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1]) if node else 0
            )

    def hash_terminal_ids(node):
        terminal_ids = [
            str(member) for member in members[node] if paths[member] == node
        ]
        return hashlib.sha256(",".join(terminal_ids).encode()).hexdigest()

    return [
        (conv_ids[0], len(node), members[node[:-1]][0] if node else None, len(conv_ids))
        + (
            len(children[node]),
            leaf_counts[node],
            saved_tokens[node],
            hash_terminal_ids(node),
        )
        for node, conv_ids in members.items()
    ]
