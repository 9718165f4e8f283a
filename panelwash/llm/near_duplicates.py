"""Detect near-duplicate documents using MinHash LSH candidates, odd sketch filtering, and exact Jaccard verification.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no comparisons.
2. Each node is compared with the *leader* (smallest node) of each of its LSH buckets. This takes linear time and
   connects most of a large near-duplicate cluster.
3. If a bucket still contains multiple components, its nodes are compared across components, so no candidate is missed.
   Skewed buckets, such as those of pages sharing a template, are first split by the exact filters in ``prefix_filter``.

Comparisons run in *tiles* of bounded size, which spreads a hot bucket over many tasks. Each tile is filtered on sketches
first, and texts are joined in only for the nodes that pass. A tile emits one edge per merge rather than all pairs.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size forms a single
shingle. Null texts and texts without words have no shingles and never match. Long texts are not truncated, and the
similarity threshold is inclusive. Empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.llm import batches, odd_sketches, prefix_filter
from panelwash.llm.components import connected_components, relabel
from panelwash.llm.odd_sketches import SimilarityConfig
from panelwash.llm.row_keys import filter_by_keys, row_key
from panelwash.skew.joins import MaterializedTable, skew_aware_join, store

# Approximate limits on nodes, shingles and text bytes per chunk (one side of a tile). The first one reached applies.
CHUNK_NODES = 512
CHUNK_SHINGLES = 2**19
CHUNK_BYTES = 4 * 2**20

# A bucket is skewed if more than this many nodes are outside its largest component.
CROWD_NODES = 512

_TILE = ("group", "left_chunk", "right_chunk")


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the document's connected component of near duplicates, and is null only if
    all those ids are null. ``kept`` is true when it equals ``doc_id``, so duplicate rows get the same value.
    """
    return _assign_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def deduplicate(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the row with the smallest id, or one of them if there is a tie."""
    duplicates = store(_assign_groups(docs, similarity).where("has_duplicates")).rows
    candidates = duplicates.where("kept").groupBy("component", "row_key").count()
    winners = store(
        candidates.groupBy("component").agg(
            F.min(F.struct("row_key", "count")).alias("winner")
        )
    )
    with_winners = skew_aware_join(duplicates, winners, "component")
    is_winner = F.col("row_key") == F.col("winner.row_key")
    is_repeated = F.col("winner.count") > 1

    # If the row to keep has identical copies, remove them all with the other duplicates and then restore one.
    keys_to_remove = store(
        with_winners.where(~is_winner | is_repeated)
        .select("row_key", is_winner.alias("returns"))
        .distinct()
    )
    unique_docs = filter_by_keys(docs, row_key("text"), keys_to_remove, "left_anti")
    keys_to_restore = store(keys_to_remove.rows.where("returns"))
    if not keys_to_restore.n_rows:
        return unique_docs
    repeated_docs = filter_by_keys(docs, row_key("text"), keys_to_restore, "left_semi")
    keyed_docs = repeated_docs.select(row_key("text"), F.struct("*").alias("document"))
    return unique_docs.union(
        keyed_docs.dropDuplicates(["row_key"]).select("document.*")
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    signature = batches.map_texts(
        "text",
        partial(odd_sketches.sign, similarity=similarity),
        odd_sketches.SIGNATURE_SCHEMA,
    )
    n_bytes = F.octet_length("text").alias("n_bytes")
    signatures = docs.select(
        "doc_id", row_key("text"), n_bytes, batches.expand_struct(signature)
    )
    signatures = store(
        signatures.withColumn("row", F.monotonically_increasing_id())
    ).rows

    has_shingles = F.col("n_shingles") > 0
    exact_duplicates = _min_per_duplicate_key(
        signatures.where(has_shingles), "set_digest", "row", "node"
    )
    rows = skew_aware_join(
        signatures, exact_duplicates, "set_digest", "left"
    ).withColumn("node", F.coalesce("node", "row"))
    components = _cluster_nodes(
        docs, rows.where(has_shingles & (F.col("row") == F.col("node"))), similarity
    )

    members = rows.select(
        "doc_id", "row_key", "n_shingles", F.col("node").alias("component")
    )
    members = store(relabel(members, "component", components)).rows
    min_ids = _min_per_duplicate_key(members, "component", "doc_id", "first_id")
    labeled = skew_aware_join(
        members,
        min_ids.select("*", F.lit(True).alias("has_duplicates")),
        "component",
        "left",
    )
    labeled = labeled.withColumn("component_id", F.coalesce("first_id", "doc_id"))
    return labeled.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _min_per_duplicate_key(
    rows: DataFrame, key: str, value: str, output_col: str
) -> MaterializedTable:
    """Return each key that occurs more than once, with its minimum ``value`` as ``output_col``."""
    key_stats = rows.groupBy(key).agg(
        F.min(value).alias(output_col), F.count("*").alias("n")
    )
    return store(key_stats.where(F.col("n") > 1).drop("n"))


def _cluster_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> MaterializedTable:
    """Return the connected components of the graph of verified near-duplicate edges."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_members = store(
        skew_aware_join(
            node_buckets,
            _min_per_duplicate_key(node_buckets, "bucket", "node", "leader"),
            "bucket",
        )
    ).rows

    # Only nodes that share a bucket are needed from here on.
    node_features = nodes.select("node", "row_key", "n_shingles", "n_bytes", "sketch")
    candidates = store(
        skew_aware_join(
            node_features,
            store(bucket_members.select("node").distinct()),
            "node",
            "left_semi",
        )
    )
    texts = skew_aware_join(
        docs.select(row_key("text"), "text"),
        candidates.select("row_key", "node"),
        "row_key",
    )
    texts = store(texts.select("node", batches.sanitize_text("text").alias("text")))
    # Duplicate rows give a node multiple copies of its text. Deduplicate on read to reuse the join's shuffle.
    texts = replace(texts, rows=texts.rows.dropDuplicates(["node"]))
    sketches = candidates.select("node", "n_shingles", "n_bytes", "sketch")
    find_edges = partial(_links, sketches=sketches, texts=texts, similarity=similarity)

    followers = _filter_followers(bucket_members)
    components = connected_components(find_edges(_group_by_leader(followers)))
    unresolved = _find_unresolved_buckets(followers, components)
    if (
        unresolved.n_rows > CROWD_NODES
        and (skewed_buckets := _find_skewed_buckets(unresolved)).n_rows
    ):
        skewed_nodes = store(
            skew_aware_join(followers, skewed_buckets, "bucket", "left_semi")
            .select("node")
            .distinct()
        )
        prefix_followers = _filter_followers(
            prefix_filter.assign_prefix_buckets(
                skew_aware_join(texts.rows, skewed_nodes, "node", "left_semi"),
                similarity,
            )
        )
        components = connected_components(
            find_edges(
                relabel(_group_by_leader(prefix_followers), "component", components)
            ),
            components,
        )
        rebucketed = skew_aware_join(
            followers, skewed_buckets, "bucket", "left_anti"
        ).unionByName(prefix_followers)
        # Without rare shingles, prefix filtering splits nothing and the original LSH buckets are cheaper.
        unresolved = min(
            (
                _find_unresolved_buckets(members, components)
                for members in (rebucketed, followers)
            ),
            key=_estimate_pair_count,
        )
    return (
        connected_components(find_edges(unresolved.rows), components)
        if unresolved.n_rows
        else components
    )


def _filter_followers(bucket_members: DataFrame) -> DataFrame:
    return bucket_members.where(F.col("node") != F.col("leader"))


def _group_by_leader(followers: DataFrame) -> DataFrame:
    """Build one group per leader, with its followers from all bands as passive members."""
    members = followers.select(
        F.col("leader").alias("group"),
        F.explode(F.array("leader", "node")).alias("node"),
    )
    return members.distinct().withColumns(
        {"component": F.col("node"), "passive": F.col("node") != F.col("group")}
    )


def _find_skewed_buckets(unresolved: MaterializedTable) -> MaterializedTable:
    active_counts = (
        unresolved.rows.where("NOT passive")
        .groupBy(F.col("group").alias("bucket"))
        .count()
    )
    return store(active_counts.where(F.col("count") > CROWD_NODES))


def _estimate_pair_count(members: MaterializedTable) -> float:
    """Estimate the total number of pairwise comparisons across all groups."""
    pair_counts = members.rows.groupBy("group").agg(
        (F.count_if(~F.col("passive")) * 1.0 * F.count("*")).alias("n")
    )
    return pair_counts.agg(F.zeroifnull(F.sum("n"))).first()[0]


def _find_unresolved_buckets(
    followers: DataFrame, components: MaterializedTable
) -> MaterializedTable:
    """Build one group per bucket whose followers span multiple components, marking the largest component as passive."""
    members = followers.select(
        F.col("bucket").alias("group"), "node", F.col("node").alias("component")
    )
    members = relabel(members, "component", components)
    component_sizes = members.groupBy("group", "component").count().groupBy("group")
    largest = component_sizes.agg(
        F.max(F.struct("count", "component")).component.alias("largest"),
        F.count("*").alias("n"),
    )
    unresolved = skew_aware_join(
        members, store(largest.where(F.col("n") > 1).drop("n")), "group"
    )
    return store(
        unresolved.withColumn("passive", F.col("component") == F.col("largest")).drop(
            "largest"
        )
    )


def _links(
    members: DataFrame,
    sketches: MaterializedTable,
    texts: MaterializedTable,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting the components of all near duplicates in each ``group`` of ``members``.

    Pairs that are both ``passive`` or already in the same ``component`` are skipped.
    """

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        left, right, candidate_mask = _find_candidate_pairs(tile, similarity)
        return tile.take(
            np.union1d(
                left[candidate_mask.any(axis=1)], right[candidate_mask.any(axis=0)]
            )
        )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(tile, similarity)

    tiles = _split_into_tiles(store(skew_aware_join(members, sketches, "node")).rows)
    candidates = store(
        tiles.groupBy(*_TILE).applyInArrow(prefilter_tile, tiles.schema.toNullable())
    ).rows
    return (
        skew_aware_join(candidates, texts, "node")
        .groupBy(*_TILE)
        .applyInArrow(verify_tile, "a long, b long")
    )


def _split_into_tiles(members: DataFrame) -> DataFrame:
    """Split large groups into chunks, active ones first, and replicate each chunk to one tile per chunk pair.

    Passive chunks are never paired together, so cost is linear in the passive members. A small group is a single tile.
    """
    # Repetitive text has few distinct shingles regardless of length, so account for byte size as well.
    relative_size = F.greatest(
        F.col("n_shingles") / CHUNK_SHINGLES, F.col("n_bytes") / CHUNK_BYTES
    )
    load = F.greatest(F.lit(1 / CHUNK_NODES), F.least(relative_size, F.lit(1.0)))

    def count_chunks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, load).otherwise(0))).cast("int")

    passive, chunk = F.col("passive"), F.col("chunk")
    group_sizes = members.groupBy("group").agg(
        count_chunks(~passive).alias("n_active"),
        count_chunks(passive).alias("n_passive"),
        F.sum(load).alias("load"),
    )
    with_sizes = skew_aware_join(
        members,
        store(group_sizes.where(F.col("load") > 1).drop("load")),
        "group",
        "left",
    )
    n_active = F.coalesce("n_active", F.lit(1))
    n_passive = F.coalesce("n_passive", F.lit(0))
    passive_chunk = F.when(
        passive & (n_passive > 0), n_active + F.pmod(F.hash("node"), n_passive)
    )
    chunked = with_sizes.withColumn(
        "chunk", passive_chunk.otherwise(F.pmod(F.hash("node"), n_active))
    )
    n_replicas = F.when(passive, n_active).otherwise(n_active + n_passive)
    replicated = chunked.select(
        *members.columns,
        "chunk",
        F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias("other"),
    )
    tile_cols = {
        "left_chunk": F.least(chunk, "other"),
        "right_chunk": F.greatest(chunk, "other"),
    }
    return replicated.withColumns(tile_cols).drop("other", "n_shingles", "n_bytes")


def _find_candidate_pairs(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a mask of the pairs that pass the odd sketch filter."""
    chunk = tile["chunk"].to_numpy()
    component = tile["component"].to_numpy()
    left = np.flatnonzero(
        (chunk == tile["left_chunk"][0].as_py()) & ~tile["passive"].to_numpy()
    )
    right = np.flatnonzero(chunk == tile["right_chunk"][0].as_py())
    sketches = batches.unpack(tile["sketch"], np.uint64)[0].reshape(tile.num_rows, -1)
    estimates = similarity.estimate(
        odd_sketches.pairwise_hamming_distances(sketches[left], sketches[right])
    )
    is_cross_component = component[left, None] != component[right]
    return (
        left,
        right,
        is_cross_component & (estimates >= similarity.lowest_plausible_estimate()),
    )


def _verify_candidate_pairs(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify a tile's candidate pairs by exact Jaccard similarity, skipping pairs already connected by earlier edges."""
    left, right, candidate_mask = _find_candidate_pairs(tile, similarity)
    shingles, offsets = odd_sketches.shingle_sets(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    encoded = pa.array(shingles).dictionary_encode()
    sets = np.split(encoded.indices.to_numpy(), offsets[1:-1])
    sizes = np.diff(offsets)
    in_left_set = np.zeros(len(encoded.dictionary), bool)
    component = tile["component"].to_numpy().copy()
    edges = []
    for row, row_mask in zip(left, candidate_mask):
        candidates = right[row_mask & (component[right] != component[row])]
        if not len(candidates):
            continue
        in_left_set[sets[row]] = True
        hits = in_left_set.take(
            np.concatenate([sets[candidate] for candidate in candidates])
        )
        in_left_set[sets[row]] = False
        n_shared = np.add.reduceat(
            hits, batches.sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        is_similar = 100 * n_shared >= similarity.percent * (
            sizes[row] + sizes[candidates] - n_shared
        )
        matched_components = np.unique(component[candidates[is_similar]])
        edges += [(component[row], label) for label in matched_components]
        component[np.isin(component, matched_components)] = component[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
