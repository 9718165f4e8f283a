"""Tests for near-duplicate grouping against an all-pairs reference, and for odd sketch accuracy."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelwash.llm import batches, near_duplicates, odd_sketches, prefix_filter
from panelwash.llm.odd_sketches import SimilarityConfig
from panelwash.skew.joins import store
from panelwash.sources.tables import create_small_table
from tests.compare import assert_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    replace_words,
    split_words,
)


def get_shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words(text)
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets, labels = [
        get_shingles(row[1], similarity.shingle_words) for row in rows
    ], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    ]
    canonical_ids = [min(ids, default=None) for ids in member_ids]
    return [
        (row[0], len(shingles), canonical_id, row[0] == canonical_id)
        for row, shingles, canonical_id in zip(rows, shingle_sets, canonical_ids)
    ]


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def make_edge_case_corpus() -> list[tuple]:
    """Build rows with duplicates, a transitive chain, a near-threshold cluster, and pairs at and just below the threshold."""
    rng = random.Random(0)
    original = generate_text("original", 200)
    cluster_text = generate_text("crowd", 150)
    texts = [original.upper().replace("Å", "å")] * 40 + [
        replace_words(original, [n], n) for n in range(0, 200, 5)
    ]
    texts += [
        make_numbered_words("chain", offset, offset + 150)
        for offset in range(0, 200, 10)
    ]
    texts += [
        replace_words(cluster_text, rng.sample(range(150), rng.choice([2, 3, 3, 4])), n)
        for n in range(60)
    ]
    texts += [
        make_numbered_words("tie", 0, 102),
        make_numbered_words("tie", 0, 87),
        make_numbered_words("miss", 0, 102),
        make_numbered_words("miss", 0, 86),
    ]
    texts += [
        "two words",
        "Two\n WORDS",
        "two",
        "words two",
        "É",
        "é",
        *(generate_text(n, 50) for n in range(20)),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, original), *make_edge_case_rows()]


def test_odd_sketches_estimate_high_jaccard_similarity_accurately():
    similarity, errors = SimilarityConfig(), []
    for pair in range(150):
        texts = [
            make_numbered_words(f"p{pair}w", 0, 404),
            make_numbered_words(f"p{pair}w", pair % 40, 404 + pair % 40),
        ]
        sketches = batches.unpack(
            odd_sketches.sign(pa.array(texts), similarity).field("sketch"), np.uint64
        )[0]
        estimate = similarity.estimate(
            odd_sketches.pairwise_hamming_distances(*sketches.reshape(2, 1, -1))
        ).item()
        errors.append(estimate - (400 - pair % 40) / (400 + pair % 40))
    assert abs(np.mean(errors)) < 0.006 and np.std(errors) < 0.025
    assert 0.6 < similarity.lowest_plausible_estimate() < 0.7


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_lsh_banding_bounds_false_negative_rate(percent):
    n_bands, band_size = SimilarityConfig(percent=percent).banding()
    assert (
        1 - (percent / 100) ** band_size
    ) ** n_bands <= 5e-5 and n_bands * band_size <= 256


def test_groups_match_brute_force_when_buckets_span_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK_NODES", 8)
    rows = make_edge_case_corpus()
    similarity = SimilarityConfig(shingle_words=3, percent=85)
    assert_rows(
        near_duplicates.find_duplicate_groups(
            create_documents_df(spark, rows), similarity
        ),
        brute_force_near_duplicates(rows, similarity),
    )


def test_deduplicate_keeps_one_row_per_group_without_broadcast_joins(
    spark, without_broadcasts
):
    original = generate_text("original", 200)
    rows = [(7, original)] * 6 + [
        (7, replace_words(original, [9])),
        (8, original),
        (None, original),
        *make_edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = near_duplicates.deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [7, *range(1000, 1009), 1008, None]
    assert_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "extra") for doc_id in expected_ids],
    )


def test_prefix_filter_assigns_every_similar_pair_to_a_shared_bucket(spark):
    rng = random.Random(2)
    similarity = SimilarityConfig(shingle_words=1, percent=75)
    buckets = defaultdict(set)
    word_sets = [
        set(rng.sample("abcdefghijkl", rng.randint(1, 9))) | {f"own{n // 2}"}
        for n in range(300)
    ]
    texts_df = create_small_table(
        spark, enumerate(map(" ".join, word_sets)), "node long, text string"
    ).coalesce(2)
    for row in prefix_filter.assign_prefix_buckets(texts_df, similarity).collect():
        buckets[row.node].add(row.bucket)
    pairs = combinations(range(300), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 4 * len(word_sets[a] & word_sets[b]) >= 3 * len(word_sets[a] | word_sets[b])
    ]
    assert len(similar_pairs) > 10 and all(
        buckets[a] & buckets[b] for a, b in similar_pairs
    )


def test_templated_documents_are_grouped_exactly_at_linear_cost(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWD_NODES", 4)
    pair_counts = []
    original_links = near_duplicates._links

    def links_spy(members, **kwargs):
        pair_counts.append(near_duplicates._estimate_pair_count(store(members)))
        return original_links(members, **kwargs)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    unique_word_counts = [i % 9 + 4 if i % 10 == 7 else i % 7 + 12 for i in range(600)]
    rows = [
        (
            n,
            f"{make_numbered_words('template', 0, 102)} {make_numbered_words(f'page{n}w', 0, size)}",
        )
        for n, size in enumerate(unique_word_counts)
    ]
    similarity = SimilarityConfig(shingle_words=3, percent=85)
    assert_rows(
        near_duplicates.find_duplicate_groups(
            create_documents_df(spark, rows), similarity
        ),
        brute_force_near_duplicates(rows, similarity),
    )
    assert sum(pair_counts) < 20 * len(rows)


def compute_tile_sizes(spark, n_members: int, n_bytes: int) -> np.ndarray:
    """Return the row count per tile for one group with three active members and nine distinct shingles per text."""
    columns = [
        "1 AS group",
        "id AS node",
        "id > 2 AS passive",
        "9 AS n_shingles",
        f"{n_bytes} AS n_bytes",
    ]
    tiles_df = near_duplicates._split_into_tiles(
        spark.range(n_members).selectExpr(*columns)
    )
    return (
        tiles_df.groupBy("left_chunk", "right_chunk")
        .count()
        .toArrow()["count"]
        .to_numpy()
    )


def test_tile_bytes_are_bounded_for_long_repetitive_texts(spark):
    assert (
        compute_tile_sizes(spark, 500, n_bytes=100_000).max() * 100_000
        < 2 * near_duplicates.CHUNK_BYTES
    )


def test_skewed_group_is_split_into_bounded_tiles_at_linear_cost(spark):
    sizes = compute_tile_sizes(spark, 20_000, n_bytes=60)
    assert sizes.max() < 1.3 * near_duplicates.CHUNK_NODES and sizes.sum() < 20_200
