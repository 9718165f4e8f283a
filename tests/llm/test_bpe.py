"""Tests for BPE with forced token boundaries, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelwash.llm import bpe
from panelwash.sources.tables import create_small_table
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from tests.plans import get_physical_plan

TEXT_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u3000'!.=a1²éß中😀",
    *"s t re ve m ll d S the <|endoftext|> <| |>".split(),
]


def get_tokenizer_path(filename: str = bpe.DEFAULT_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


def assert_encoding_matches_reference(
    reference: Tokenizer, vocabulary: bpe.Vocabulary, texts: list[str]
) -> None:
    token_ids = bpe.encode_batch(pa.array(["sliced away", *texts])[1:], vocabulary)
    assert token_ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert bpe.decode_batch(token_ids, vocabulary).to_pylist() == texts


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=12,
    )
)
def test_edge_case_texts_match_reference(library, vocabulary, texts):
    assert_encoding_matches_reference(library, vocabulary, texts)


def test_long_runs_without_word_boundaries_match_reference(library, vocabulary):
    genome = "".join(random.Random(0).choices("ACGT", k=20_000))
    unspaced = "".join(generate_text(0, 3000).split())
    assert_encoding_matches_reference(
        library,
        vocabulary,
        ["a" * 10_001, " " * 3000, "=" * 777, "0" * 999, genome, unspaced],
    )


def test_pretokenization_matches_reference_across_code_points(library, vocabulary):
    code_points = [cp for cp in range(0x34000) if not 0xD800 <= cp < 0xE000]
    assert_encoding_matches_reference(
        library, vocabulary, ["".join(f"{chr(cp)}'s" for cp in code_points)]
    )


def test_splits_word_at_byte_pair_absent_from_all_tokens(vocabulary):
    word = "helloQzworld"
    assert not any(b"Qz" in token for token in vocabulary.tokens.to_pylist())
    fragments = [
        word[start:stop]
        for start, stop in pairwise(bpe.fragment_offsets(pa.array([word]), vocabulary))
    ]
    assert (
        "".join(fragments) == word
        and fragments[0].startswith("hello")
        and "Qz" not in "|".join(fragments)
    )


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.Vocabulary.from_file(get_tokenizer_path("word_bpe_49k.json"))


def test_edge_case_documents_round_trip_without_shuffle(spark, library, vocabulary):
    rows = make_edge_case_rows()
    result_df = bpe.round_trip(create_documents_df(spark, rows), vocabulary)
    expected_ids = [library.encode(row[1] or "").ids for row in rows]
    assert result_df.collect() == [
        (row[0], len(ids), ids, row[1] or "", True)
        for row, ids in zip(rows, expected_ids)
    ]
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_column_functions_handle_nulls_unknown_ids_and_invalid_utf8(
    spark, library, vocabulary
):
    partial_emoji_ids = library.encode("😀").ids[:1]
    id_lists = [None, [], [31373, None, 99_999, -1, 50256], partial_emoji_ids]
    df = create_small_table(
        spark, zip(id_lists, [None, "", "hello", "a b"]), "i array<int>, t string"
    )
    decoded, encoded = zip(
        *df.select(bpe.decode("i", vocabulary), bpe.encode("t", vocabulary)).collect()
    )
    assert decoded == ("", "", "hello<|endoftext|>", library.decode(partial_emoji_ids))
    assert encoded == ([], [], [31373], library.encode("a b").ids)
