"""Reference prefix trie, implemented as a dictionary keyed by full prefixes."""

from __future__ import annotations

import hashlib
from collections import defaultdict

COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def in_order(rows: list[tuple]) -> dict[int, tuple]:
    """Group ``(conv_id, turn, role, text)`` rows by conversation into ``(role, text)`` pairs sorted by turn."""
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


def build_reference_trie(conversations: dict[int, tuple]) -> list[tuple]:
    """Return one row per trie node, with fields in ``COLUMNS`` order."""
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(list)
    rows = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[turns[:depth]].append(conv_id)
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        conv_ids, child_stats = conv_ids_by_node[node], children[node]
        n_leaves = sum(leaves for leaves, _ in child_stats) or 1
        saved_tokens = sum(tokens for _, tokens in child_stats) + (
            (len(conv_ids) - 1) * len(node[-1][1]) if node else 0
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent_id = conv_ids_by_node[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent_id,
                len(conv_ids),
                len(child_stats),
                n_leaves,
                saved_tokens,
                digest,
            )
        )
        children[node[:-1]].append((n_leaves, saved_tokens))
    return rows
