"""Tests for the block-hashed prefix trie against a dict-based reference. All chat turns are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from panelwash.llm import prefix_trie
from panelwash.sources.tables import create_small_table
from tests.compare import assert_rows
from tests.llm.corpora import with_conflicting_columns
from tests.llm.tries import COLUMNS, in_order, build_reference_trie


def table(spark, rows):
    turns_df = create_small_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)
    return with_conflicting_columns(turns_df).withColumns(
        {name: F.lit("extra") for name in ("depth", "place", "count")}
    )


def make_conversations() -> list[tuple]:
    """Build turns with branches at every depth, duplicates, two long conversations that diverge late, and edge cases."""
    rng = random.Random(3)
    rows = [
        (
            conv_id,
            10 * turn,
            ("user", "assistant")[turn % 2],
            rng.choices(["yes", "nö😀"], [5, 1])[0],
        )
        for conv_id in range(-5, 120)
        for turn in range(rng.randint(1, 10))
    ]
    rows += [
        (conv_id, turn, "user", "again" * (turn < conv_id - 30))
        for conv_id in (150, 151)
        for turn in range(130)
    ]
    rows += [
        (200, None, "user", "b"),
        (200, None, "user", "a"),
        (200, 0, None, None),
        (200, 0, None, None),
    ]
    rows += [
        (201, 1, "user", "a"),
        (201, 2, "user", "b"),
        (201, 3, "", ""),
        (None, 0, "user", "a"),
    ]
    rows += [
        (202, 0, "usera", ""),
        (203, 0, "user", "long " * 100_000),
        (2**62, 0, "user", "long " * 100_000),
    ]
    rng.shuffle(rows)
    return rows


def test_nodes_match_reference_trie_including_empty_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE_BITS", 3)
    conv_ids_df = create_small_table(
        spark, [(-9,), (7,), (999,), (999,), (None,)], "conv_id int"
    )
    trie = prefix_trie.build_trie(table(spark, make_conversations()), conv_ids_df)
    assert_rows(
        trie.with_ending_digests().select(*COLUMNS),
        build_reference_trie(in_order(make_conversations()) | {-9: (), 999: ()}),
    )


def test_nodes_match_reference_trie_with_split_conversations_and_custom_block_size(
    cutting_spark,
):
    trie = prefix_trie.build_trie(
        table(cutting_spark, make_conversations()), block_turns=7
    )
    assert_rows(
        trie.with_ending_digests().select(*COLUMNS),
        build_reference_trie(in_order(make_conversations())),
    )


def test_supports_custom_token_count_expression(spark):
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in (1, 2, 3)
        for turn, text in enumerate(["a b c", str(conv_id)])
    ]
    nodes_df = prefix_trie.build_trie(
        table(spark, rows), n_tokens=F.size(F.split("text", " ")), block_turns=1
    ).nodes
    assert_rows(
        nodes_df.select("depth", "n_children", "saved_tokens"),
        [(0, 1, 6), (1, 3, 6), *[(2, 0, 0)] * 3],
    )


def test_empty_input_produces_no_nodes(spark):
    assert (
        prefix_trie.build_trie(table(spark, [])).with_ending_digests().collect() == []
    )
