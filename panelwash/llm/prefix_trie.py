"""Build a trie of shared conversation prefixes to measure the savings from prefix caching or tree-structured training.

A *node* is a distinct prefix of turns, and its *members* are the conversations that start with that prefix. The root
is the empty prefix. The trie is built from blocks of a fixed number of turns:

1. Each block gets a digest of the conversation prefix ending at that block, and conversations are grouped by digest.
2. Sibling groups diverge *inside* a block only if they share its first turn, so only those are regrouped per turn.
   In every other group, all nodes have the same members as the group.

Subtree sums need no traversal. Each node's value is attributed to its member with the lowest ``conv_id``. A subtree's
sum is then the total attributed to the members of its root, minus what the lowest of them received from that root's
ancestors. The number of passes is therefore independent of depth.

Texts are hashed map-side. Common prefixes are pre-aggregated map-side, and very long conversations are split into
chunks. Prefixes are compared by 128-bit hashes.

Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A null role or text is treated as empty,
long texts are not truncated, and a duplicate row counts as an additional turn. Rows with a null ``conv_id`` are
dropped. If there are no conversations, the trie has no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwash.skew import OrderedGroups, sum_before
from panelwash.skew.joins import skew_aware_join, store
from panelwash.skew.scans import RunningAggregate

BLOCK_TURNS = 4
IDS_PER_PIECE_BITS = 12

_HALVES = ("high", "low")
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes.

    ``endings`` maps each ``conv_id`` to the ``node`` at which it ends. ``nodes`` has one row per node:

    - ``node`` and ``parent``: the digests identifying the node and its parent. ``parent`` is null for the root.
    - ``conv_id`` and ``parent_conv_id``: the lowest member id of the node and of its parent.
    - ``depth`` and ``n_tokens``: the number of turns in the prefix and the token count of its last turn.
    - ``n_convs``, ``n_ends`` and ``n_children``: the number of members, of members ending here, and of child nodes.
    - ``n_leaves`` and ``saved_tokens``: the number of leaves and the tokens saved by processing each node only once,
      both summed over the subtree, including the node itself.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated ids ending at each node.

        The ids are sorted and concatenated in parallel, in chunks of bounded size. SHA-256 is sequential, so a node's
        chunks are then streamed through a single task, which holds at most one batch in memory.
        """
        ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        ).alias("ids")
        chunks = self.endings.groupBy(
            "node", F.shiftright("conv_id", IDS_PER_PIECE_BITS).alias("piece")
        ).agg(ids)
        sorted_chunks = (
            chunks.repartition("node")
            .sortWithinPartitions("node", "piece")
            .select("node.*", "ids")
        )
        hashed = sorted_chunks.mapInArrow(
            _hash_pieces, "high long, low long, ends_sha256 string"
        )
        digests = hashed.select(F.struct(*_HALVES).alias("node"), "ends_sha256")
        joined = self.nodes.join(digests.hint("merge"), "node", "left")
        return joined.fillna(hashlib.sha256().hexdigest(), "ends_sha256")


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    n_tokens: Column | None = None,
    block_turns: int = BLOCK_TURNS,
) -> PrefixTrie:
    """Build the prefix trie from a table with an integer ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conv_ids`` may list additional conversations that have no turns. ``n_tokens`` computes a turn's token count from
    its role and text, and defaults to the text length in code points. ``block_turns`` affects performance only.
    """
    if block_turns < 1:
        raise ValueError("a block must have at least one turn")
    blocks = store(_build_blocks(_hash_turns(turns, n_tokens), block_turns)).rows
    blocks = blocks.unionByName(
        _build_root_blocks(blocks, conv_ids), allowMissingColumns=True
    )

    conv_totals = (
        _aggregate_nodes(blocks)
        .groupBy("conv_id")
        .agg(
            F.sum(_tokens_saved_at_node()).alias("saved_tokens"),
            F.count_if(F.col("n_ends") == F.col("n_convs")).alias("n_leaves"),
        )
    )
    sum_cols = conv_totals.columns[1:]
    nodes = store(
        _aggregate_nodes(
            skew_aware_join(blocks, store(conv_totals), "conv_id", "left").fillna(
                0, sum_cols
            ),
            sum_cols,
        )
    ).rows
    return PrefixTrie(
        _with_parent_child_stats(nodes),
        blocks.where("is_last").select("conv_id", _block_digest().alias("node")),
    )


def _hash_turns(turns: DataFrame, n_tokens: Column | None) -> OrderedGroups:
    """Replace each turn's role and text with hashes. Only turns with tied numbers retain them, as a tie-breaker."""
    turn_key = F.struct(F.col("conv_id").cast("long").alias("conv_id"), "turn").alias(
        "place"
    )
    token_count = (
        F.zeroifnull(F.length("text") if n_tokens is None else n_tokens)
        .cast("long")
        .alias("n_tokens")
    )
    keyed_turns = (
        turns.where(F.isnotnull("conv_id"))
        .fillna("", ["role", "text"])
        .select(turn_key, "role", "text", token_count)
    )
    duplicate_keys = store(
        keyed_turns.groupBy("place").count().where(F.col("count") > 1)
    )
    tie_breakers = {}
    if duplicate_keys.n_rows:
        tie_breakers = {
            f"tied_{name}": F.when(F.isnotnull("count"), F.col(name))
            for name in ("role", "text")
        }
        keyed_turns = skew_aware_join(
            keyed_turns, duplicate_keys, "place", "left"
        ).withColumns(tie_breakers)
    hash_cols = [
        F.xxhash64(F.lit(half), "role", "text").alias(half) for half in _HALVES
    ]
    return OrderedGroups.of(
        keyed_turns.select("place.*", *tie_breakers, *hash_cols, "n_tokens"),
        ["conv_id"],
        ["turn", *tie_breakers],
    )


def _build_blocks(conversations: OrderedGroups, block_turns: int) -> DataFrame:
    """Return one row per conversation and block: ``first_depth``, ``above`` (parent node), ``turns`` and ``is_last``.

    The digest of a prefix is the XOR of its turns' hashes, each salted with its position. Unlike a chained hash, this
    can be computed chunk by chunk.
    """
    indexed = conversations.with_position("position").with_totals(n_turns=F.count("*"))
    salted = indexed.with_columns(
        **{half: F.xxhash64("position", half) for half in _HALVES}
    )
    by_position = replace(salted, order=("position",))
    scanned = by_position.scan(
        **{f"{half}_before": _exclusive_xor_scan(F.col(half)) for half in _HALVES}
    )

    parent_digest = F.struct(*[F.col(f"{half}_before").alias(half) for half in _HALVES])
    node_digest = F.struct(
        *[
            F.col(f"{half}_before").bitwiseXOR(F.col(half)).alias(half)
            for half in _HALVES
        ]
    )
    depth = (F.col("position") + 1).alias("depth")
    return scanned.aggregate(
        (F.col("position") - F.col("position") % block_turns + 1).alias("first_depth"),
        above=F.min_by(parent_digest, "position"),
        turns=F.sort_array(
            F.collect_list(F.struct(depth, node_digest.alias("node"), "n_tokens"))
        ),
        is_last=F.some(F.col("position") + 1 == F.col("n_turns")),
    )


def _exclusive_xor_scan(source: Column) -> RunningAggregate:
    return RunningAggregate(
        source,
        running=lambda name, window: F.coalesce(
            F.bit_xor(name).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
        summary=lambda name, order: F.bit_xor(name),
        combine=lambda local, carry: local.bitwiseXOR(carry),
    )


def _build_root_blocks(blocks: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return one extra block per conversation, containing only the root node."""
    members = blocks.where(F.col("first_depth") == 1).select(
        "conv_id", F.lit(False).alias("is_last")
    )
    if conv_ids is not None:
        distinct_ids = (
            conv_ids.select(F.col("conv_id").cast("long")).dropna().distinct()
        )
        empty_convs = store(distinct_ids.join(members, "conv_id", "left_anti")).rows
        members = members.unionByName(empty_convs.withColumn("is_last", F.lit(True)))
    zero = F.lit(0).cast("long")
    root = F.struct(
        zero.alias("depth"),
        F.struct(*map(zero.alias, _HALVES)).alias("node"),
        zero.alias("n_tokens"),
    )
    return members.withColumn("turns", F.array(root))


def _block_digest() -> Column:
    return F.element_at("turns", -1)["node"]


def _aggregate_nodes(blocks: DataFrame, sum_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per node with its lowest ``conv_id``, its counts, and ``sum_cols`` summed over its members."""

    def build_aggregates(*first_cols: str) -> list[Column]:
        totals = [F.sum(name).alias(name) for name in ("n_convs", "n_ends", *sum_cols)]
        return [
            *(F.first(name).alias(name) for name in first_cols),
            F.min("conv_id").alias("conv_id"),
            *totals,
        ]

    def explode_turns(groups: DataFrame) -> DataFrame:
        turn_index = F.col("step")
        return groups.select("*", F.posexplode("turns").alias("step", "turn")).select(
            "turn.*",
            F.coalesce(F.get("turns", turn_index - 1)["node"], "above").alias("parent"),
            "conv_id",
            "n_convs",
            F.when(turn_index == F.size("turns") - 1, F.col("n_ends"))
            .otherwise(0)
            .alias("n_ends"),
            *sum_cols,
        )

    with_counts = blocks.withColumns(
        {"n_convs": F.lit(1), "n_ends": F.col("is_last").cast("int")}
    )
    groups = with_counts.groupBy(_block_digest().alias("digest")).agg(
        *build_aggregates("above", "turns")
    )
    groups = store(
        groups.drop("digest").withColumn("opening", F.get("turns", 0)["node"])
    ).rows
    shared_first_nodes = store(
        groups.groupBy("opening").count().where(F.col("count") > 1)
    )
    regrouped = explode_turns(
        skew_aware_join(groups, shared_first_nodes, "opening", "left_semi")
    )
    regrouped = regrouped.groupBy("node", "parent").agg(
        *build_aggregates("depth", "n_tokens")
    )
    return explode_turns(
        skew_aware_join(groups, shared_first_nodes, "opening", "left_anti")
    ).unionByName(regrouped)


def _tokens_saved_at_node() -> Column:
    return (F.col("n_convs") - 1) * F.col("n_tokens")


def _with_parent_child_stats(nodes: DataFrame) -> DataFrame:
    """Add ``n_children`` and ``parent_conv_id``, and subtract the ancestors' contribution from ``saved_tokens``.

    The subtree of a single-member node is a linear path with no savings, so only shared nodes are regrouped.
    """
    is_shared = F.col("n_convs") > 1
    unshared_nodes = nodes.where(~is_shared).withColumns(
        {"n_children": 1 - F.col("n_ends"), "saved_tokens": F.lit(0)}
    )
    parents = store(
        nodes.where(is_shared).selectExpr("node AS parent", "conv_id AS parent_conv_id")
    )
    children = skew_aware_join(nodes.select("parent"), parents, "parent", "left_semi")
    child_counts = children.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    shared_nodes = (
        OrderedGroups.of(nodes.where(is_shared), ["conv_id"], ["depth"])
        .scan(earned_above=sum_before(_tokens_saved_at_node()))
        .with_columns(saved_tokens=F.col("saved_tokens") - F.col("earned_above"))
        .select(*nodes.columns)
        .join(child_counts.hint("merge"), "node", "left")
        .fillna(0, "n_children")
    )
    with_parents = skew_aware_join(
        shared_nodes.unionByName(unshared_nodes), parents, "parent", "left"
    )
    return with_parents.withColumn(
        "parent_conv_id",
        F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")),
    )


def _hash_pieces(task_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        chunks = (
            row for batch in task_batches for row in zip(*batch.to_pydict().values())
        )
        for node, node_chunks in groupby(chunks, itemgetter(0, 1)):
            digest = hashlib.sha256(next(node_chunks)[2].encode())
            for *_, ids in node_chunks:
                digest.update(f",{ids}".encode())
            yield *node, digest.hexdigest()

    digests = iter_digests()
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*rows))), [*_HALVES, "ends_sha256"])
