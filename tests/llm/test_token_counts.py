"""Tests comparing token counts with full-text encoding by the tokenizer libraries. Edge-case texts are synthetic."""

from __future__ import annotations

import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelwash.llm import encoders, token_counts
from panelwash.llm.token_counts import LengthTable, TokenCounter
from tests.compare import assert_rows
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from tests.plans import get_physical_plan

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
WHITESPACE_CHARS = [
    chr(codepoint) for codepoint in range(sys.maxunicode) if chr(codepoint).isspace()
] + ["\u180e", "\u200b", "\ufeff"]
TEXT_FRAGMENTS = [
    *"aZ7.,;:!?'<|>=\0éßİΣς字😀\u0301\u0338\u037e\u1100\u1161",
    "'s",
    "'LL",
    "the",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<s>",
    "</s>",
    "<unk>",
    "<0x0A>",
    "\u2581",
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(name: str, texts: list[str | None]) -> list[int]:
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=str(get_tokenizer_path(name)))
        return [len(model.encode(text or "")) for text in texts]
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_pre_tokenization_and_cache_eviction_preserve_counts(name):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(
                TEXT_FRAGMENTS * 3 + WHITESPACE_CHARS + [" "] * 25, k=rng.randrange(14)
            )
        )
        for _ in range(6000)
    ]
    texts += ["qzx" * 4000, "qzx" * 4000, " " * 3000]
    counter = TokenCounter(
        encoders.read_definition(get_tokenizer_path(name)),
        LengthTable.empty(0),
        cache_slots=1024,
    )
    counts = [
        counter.count(pa.array(texts)[start : start + 500])
        for start in range(0, len(texts), 500)
    ]
    assert np.concatenate(counts).tolist() == reference_token_counts(name, texts)
    assert counter.count(pa.array(["", ""])).tolist() == [0, 0]


def test_pre_tokenization_does_not_split_sentencepiece_tokens():
    definition = encoders.read_definition(get_tokenizer_path(TOKENIZER_FILES[2]))
    model = SentencePieceProcessor(model_proto=definition)
    tokens = [model.id_to_piece(token_id) for token_id in range(len(model))]
    texts = [f"x{token}y" for token in tokens] + [
        f"1{token}2".replace("\u2581", " ") for token in tokens
    ]
    counts = TokenCounter(definition, LengthTable.empty(0)).count(pa.array(texts))
    assert counts.tolist() == reference_token_counts(TOKENIZER_FILES[2], texts)

    pieces, _ = token_counts.pre_tokenize(
        pa.array(["one, two;\r\nthree"]), encoders.load(definition)
    )
    assert pieces.to_pylist() == [b" one", b",", b" two", b";\r\nthree"]


def test_full_bucket_keeps_first_entries_of_batch_then_evicts_oldest():
    table = LengthTable.empty(0)
    hashes = np.arange(1, 8, dtype=np.uint64) << np.uint64(20)
    table.put(hashes[:6], np.array([300, 0, 254, 3, 4, 5]))
    assert table.get(hashes).tolist() == [-1, 0, 254, 3, 4, -1, -1]
    table.put(hashes[6:], np.array([6]))
    assert table.get(hashes).tolist() == [-1, 0, 254, 3, -1, -1, 6]


def test_encodes_only_pieces_missing_from_both_cache_tiers(spark, monkeypatch):
    definition = get_tokenizer_path(TOKENIZER_FILES[0]).read_text()
    encoded_pieces = []
    original_lengths = encoders.JsonEncoder.lengths
    docs = create_documents_df(
        spark, [(doc_id, f"n{doc_id} often, often, often") for doc_id in range(9)]
    )
    counter = TokenCounter(
        definition, token_counts.build_frequent_length_table(docs, definition)
    )

    def spy_lengths(encoder, pieces):
        encoded_pieces.extend(pieces.to_pylist())
        return original_lengths(encoder, pieces)

    monkeypatch.setattr(encoders.JsonEncoder, "lengths", spy_lengths)
    for text in (" often, seldom", " seldom often never"):
        assert counter.count(pa.array([text])).tolist() == reference_token_counts(
            TOKENIZER_FILES[0], [text]
        )
    assert encoded_pieces == [b" seldom", b" never"]


@pytest.mark.parametrize("name", [TOKENIZER_FILES[0], TOKENIZER_FILES[2]])
def test_counts_edge_case_documents_without_truncation_or_shuffle(spark, name):
    rows = [
        *((doc_id, generate_text(doc_id, 90).title()) for doc_id in range(30)),
        (40, "a<|startoftext|>b"),
        *make_edge_case_rows(),
    ]
    docs = create_documents_df(spark, rows).withColumns(
        {"n_tokens": F.lit("clash"), "n_bytes": F.lit(-1)}
    )
    counts_df = token_counts.count_tokens(
        docs,
        None if name == token_counts.DEFAULT_FILE else str(get_tokenizer_path(name)),
    )
    expected = zip(rows, reference_token_counts(name, [row[1] for row in rows]))
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_rows(
        counts_df,
        [
            (row[0], len((row[1] or "").encode()), n_tokens)
            for row, n_tokens in expected
        ],
    )


def test_sentencepiece_returns_no_rows_for_empty_input(spark):
    assert_rows(
        token_counts.count_tokens(
            create_documents_df(spark, []), str(get_tokenizer_path(TOKENIZER_FILES[2]))
        ),
        [],
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither a .json"):
        token_counts.count_tokens(create_documents_df(spark, []), "ranks.tiktoken")


def test_rejects_tokenizer_with_multi_word_tokens(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER_FILES[1])))
    tokenizer.add_tokens(["New York"])
    tokenizer.save(str(tmp_path / "phrases.json"))
    with pytest.raises(ValueError, match="New York"):
        token_counts.count_tokens(
            create_documents_df(spark, []), str(tmp_path / "phrases.json")
        )
