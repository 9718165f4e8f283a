"""Byte-level BPE encoding and decoding that splits texts at guaranteed token boundaries.

No merge can join two bytes that are not adjacent in any vocabulary token, so a text can be split between them
without changing its tokens. Combined with the word boundaries from byte-level BPE pre-tokenization, this yields short
fragments even in text without spaces. The fragments of a batch are deduplicated and encoded independently, and
their tokens are concatenated. No shuffle is required.

The ids match those of the ``tokenizers`` library with ``add_special_tokens=False``; a special token that appears in
a text is encoded as its id. Null and empty texts produce no tokens, and long texts are never truncated. Rows are
processed independently, so null ids, duplicate rows and empty tables need no special handling.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.llm import batches

DEFAULT_FILE = "byte_bpe_50k.json"

# Contraction suffixes that byte-level BPE splits off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NO_MERGE = np.iinfo(np.uint32).max
_MERGED_SENTINEL = -1
_SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary stored as lookup arrays."""

    tokens: pa.Array  # token bytes, indexed by token id
    byte_ids: np.ndarray  # token id of each single byte
    pairs: pd.Index  # left id << 32 | right id of each merge, highest priority first
    merged_ids: np.ndarray  # token id produced by each merge
    joinable: (
        np.ndarray
    )  # indexed by first byte << 8 | second byte: whether the two are adjacent in any token
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory.

        The vocabulary is serialized with each task, so executors do not need access to the file.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE),
            encoding="utf-8",
        ) as file:
            spec = json.load(file)
        _validate_byte_level_spec(spec)
        ids = spec["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        merge_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
        if any(
            merge_ranks.get(part, -1) > rank
            for rank, merge in enumerate(merges)
            for part in merge
        ):
            raise ValueError(
                "every merge must come after the merges that make its parts"
            )

        tokens = {
            token_id: bytes(char_to_byte[char] for char in token)
            for token, token_id in ids.items()
        }
        joinable = np.zeros(2**16, bool)
        joinable[
            [
                first << 8 | second
                for token in tokens.values()
                for first, second in pairwise(token)
            ]
        ] = True
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        tokens |= {token_id: token.encode() for token, token_id in special.items()}
        return cls(
            tokens=pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
                pa.binary(),
            ),
            byte_ids=np.array(
                [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            pairs=pd.Index(
                [ids[left] << 32 | ids[right] for left, right in merges], dtype=np.int64
            ),
            merged_ids=np.array(
                [ids[left + right] for left, right in merges], np.int32
            ),
            joinable=joinable,
            special=special,
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode a text column as arrays of token ids."""
    return batches.map_texts(
        text, lambda texts: encode_batch(texts, vocabulary), "array<int>", _SLICE_BYTES
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode arrays of token ids to text.

    A null array is treated as empty, null or unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decoded(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in id_batches:
            for row_slice in batches.iter_slices(
                pc.list_value_length(id_lists).to_numpy()
            ):
                yield decode_batch(id_lists[row_slice], vocabulary)

    return decoded(F.coalesce(token_ids, F.array()).cast("array<int>"))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Encode and decode each row, returning ``doc_id``, ``n_tokens``, ``token_ids``, ``decoded`` and ``lossless``.

    With ``packed``, the ids are stored as one binary value of little-endian uint32s, the format trainers read.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode_batch(texts, vocabulary)
        output_ids = (
            batches.pack(ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy())
            if packed
            else ids
        )
        columns = [
            pc.list_value_length(ids).cast(pa.int64()),
            output_ids,
            decode_batch(ids, vocabulary),
        ]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "token_ids", "decoded"])

    result_type = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}, decoded string"
    result = batches.map_texts("text", encode_and_decode, result_type, _SLICE_BYTES)
    encoded_df = docs.select("doc_id", "text", batches.expand_struct(result))
    return encoded_df.withColumn(
        "lossless", F.col("decoded") == F.concat_ws("", "text")
    ).drop("text")


def encode_batch(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each text as a list of token ids."""
    data, offsets = batches.unpack(texts)
    split_offsets = fragment_offsets(texts, vocabulary)
    fragments = batches.pack(data, split_offsets).dictionary_encode()
    encoded = _encode_fragments(fragments.dictionary, vocabulary).take(
        fragments.indices
    )
    return batches.list_array(
        encoded.values,
        encoded.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)],
    )


def decode_batch(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to a string."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    )
    data, token_offsets = batches.unpack(token_bytes)
    offsets = token_offsets[
        batches.sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
    ]
    return pa.array(
        [
            str(data[start:stop], "utf-8", "replace")
            for start, stop in pairwise(offsets)
        ],
        pa.string(),
    )


def fragment_offsets(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Return the byte offsets in the concatenated texts that no token can span."""
    data, _ = batches.unpack(texts)
    code_points, text_offsets = batches.code_points(texts)
    byte_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    special_spans = _find_special_token_spans(
        str(data, "utf-8"), text_offsets, vocabulary
    )

    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[text_offsets] = is_boundary[special_spans] = True
    is_split = np.zeros(len(data) + 1, bool)
    is_split[byte_offsets[_mark_word_boundaries(code_points, is_boundary)]] = True
    is_split[1:-1] |= ~vocabulary.joinable.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    for start, stop in byte_offsets[special_spans]:
        is_split[start + 1 : stop] = False
    return np.flatnonzero(is_split)


def _find_special_token_spans(
    text: str, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    present_tokens = sorted(
        (token for token in vocabulary.special if token in text), key=len, reverse=True
    )
    spans = []
    if present_tokens:
        pattern = re.compile("|".join(map(re.escape, present_tokens)))
        spans = [
            match.span()
            for start, stop in pairwise(offsets)
            for match in pattern.finditer(text, start, stop)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _mark_word_boundaries(
    code_points: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of word starts.

    A word is a run of letters, numbers, whitespace or other characters. It never crosses ``is_boundary``.
    """
    classes = batches.map_characters(code_points, _classify_characters)
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split the last whitespace character before a word from its run. If it is a plain space, attach it to the word.
    before_word = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    is_start[before_word] = True
    is_start[before_word[code_points[before_word] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
        for offset, char in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(char))
                & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _classify_characters(characters: pa.Array) -> np.ndarray:
    is_space = pc.match_substring_regex(characters, r"[\t-\r\x{85}\pZ]")
    masks = [
        np.asarray(mask)
        for mask in (
            pc.utf8_is_alpha(characters),
            pc.utf8_is_numeric(characters),
            is_space,
        )
    ]
    return np.select(masks, [_LETTER, _NUMBER, _SPACE], _OTHER).astype(np.uint8)


def _encode_fragments(fragments: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode all fragments in vectorized passes, each applying every unfinished fragment's highest-priority merge."""
    data, offsets = batches.unpack(fragments)
    ids = vocabulary.byte_ids.take(data)
    is_regular = np.ones(len(ids), bool)
    for token, token_id in vocabulary.special.items():
        if (match_idx := fragments.index(token.encode()).as_py()) >= 0:
            span = slice(offsets[match_idx], offsets[match_idx + 1])
            is_regular[span], ids[span], ids[span.start] = (
                False,
                _MERGED_SENTINEL,
                token_id,
            )

    # For each symbol in an unfinished fragment, track its position in ids and the rank of its merge with the next one.
    pos, fragment_idx = (
        np.flatnonzero(is_regular),
        batches.offsets_to_row_indices(offsets)[is_regular],
    )
    rank, is_stale = np.empty(len(pos), np.uint32), np.ones(len(pos), bool)
    while len(pos):
        run_offsets = batches.run_offsets(fragment_idx)
        stale = np.flatnonzero(is_stale[:-1])
        rank[stale] = vocabulary.pairs.get_indexer(
            ids[pos[stale]].astype(np.int64) << 32 | ids[pos[stale + 1]]
        )
        rank[run_offsets[1:] - 1] = _NO_MERGE
        min_rank = np.repeat(
            np.minimum.reduceat(rank, run_offsets[:-1]), np.diff(run_offsets)
        )
        is_active = min_rank != _NO_MERGE
        left = _drop_overlapping_merges(np.flatnonzero(is_active & (rank == min_rank)))

        ids[pos[left]], ids[pos[left + 1]] = (
            vocabulary.merged_ids[rank[left]],
            _MERGED_SENTINEL,
        )
        is_active[left + 1] = False
        is_stale = np.zeros(len(pos), bool)
        is_stale[left - 1] = is_stale[left] = True
        active = np.flatnonzero(is_active)
        pos, fragment_idx, rank, is_stale = (
            array.take(active) for array in (pos, fragment_idx, rank, is_stale)
        )

    token_positions = np.flatnonzero(ids != _MERGED_SENTINEL)
    return batches.list_array(
        ids[token_positions], np.searchsorted(token_positions, offsets)
    )


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, from the left, so ``aaa`` merges into ``aa`` and ``a``."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) & 1 == 0]


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary file characters to bytes. Visible bytes represent themselves; the rest use U+0100 onwards."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, affixes, dropout or stripping"
        )
