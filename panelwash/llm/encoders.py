"""A common interface over ``tokenizers`` and ``sentencepiece`` that returns token counts rather than ids.

An encoder's *definition* is the text of a ``tokenizers`` file or the bytes of a ``sentencepiece`` model. It is plain
data, so it can be broadcast and executors do not need a copy of the file. Every encoder provides:

- ``prepared(texts)``: the texts after any preprocessing that the library must apply to the full text.
- ``joined[a, b]``: whether the vocabulary forbids splitting a prepared text between the bytes ``a`` and ``b``.
- ``lengths(pieces)``: the token count of each piece of a prepared text.
- ``length_of_whole(text)``: the library's own token count for an unsplit text.
- ``phrases``: strings that the library matches before any splitting.
"""

from __future__ import annotations

from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelwash.llm import batches

# An encoding uses far more memory than its text, so limit the number of bytes encoded per call.
_ENCODE_BATCH_SIZE = 2**16

# The symbol that sentencepiece uses to represent a space.
_SPACE_MARK = "▁"

# A model is a protobuf message, where the last value of a field wins. Appending these bytes overrides its normalizer
# (field 3) with an empty character map (2), no dummy prefix space (3) and no removal of extra whitespace (4).
_DISABLE_NORMALIZATION_PROTO = bytes(
    [3 << 3 | 2, 6, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0]
)


class JsonEncoder:
    """Wrapper for a ``tokenizers`` tokenizer. It does its own pre-tokenization, so ``joined`` forbids no splits."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.joined = np.zeros((256, 256), bool)
        self.phrases = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def prepared(self, texts: pa.Array) -> pa.Array:
        """Return the texts unchanged."""
        return texts

    def lengths(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each piece, encoded independently."""
        lengths = np.zeros(len(pieces), np.int64)
        for chunk in batches.iter_text_slices(pieces, _ENCODE_BATCH_SIZE):
            words = _to_string_list(pieces[chunk])
            word_ids = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            ).word_ids
            lengths[chunk] = np.bincount(
                np.array(word_ids, np.int64), minlength=len(words)
            )
        return lengths

    def length_of_whole(self, text: str) -> int:
        """Return the token count of an unsplit text. A special token in the text counts as one token."""
        return len(self._tokenizer.encode(text, add_special_tokens=False))


class PieceEncoder:
    """Wrapper for a ``sentencepiece`` model. It merges across the full text, so safe splits depend on its vocabulary.

    Normalization, which also adds a space before the first word, runs once per text and is disabled for pieces.
    """

    def __init__(self, definition: bytes):
        self._whole = SentencePieceProcessor(model_proto=definition)
        self._raw = SentencePieceProcessor(
            model_proto=definition + _DISABLE_NORMALIZATION_PROTO
        )
        self.joined = _mergeable_byte_pairs(self._raw)
        self.phrases = []

    def prepared(self, texts: pa.Array) -> pa.Array:
        """Normalize the texts and convert space markers back to plain spaces."""
        normalized = pa.array(
            map(self._whole.normalize, texts.to_pylist()), pa.string()
        )
        return pc.replace_substring(normalized, _SPACE_MARK, " ")

    def lengths(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each piece, encoded independently."""
        return np.fromiter(
            map(len, map(self._raw.encode, _to_string_list(pieces))),
            np.int64,
            len(pieces),
        )

    def length_of_whole(self, text: str) -> int:
        """Return the token count of an unsplit text. A special token in the text is treated as ordinary text."""
        return len(self._whole.encode(text))


Encoder = JsonEncoder | PieceEncoder


def read_definition(path: str | Path) -> str | bytes:
    """Read a definition from a ``.json`` or ``.model`` file. Any other extension raises a ``ValueError``."""
    file = Path(path)
    if file.suffix not in (".json", ".model"):
        raise ValueError(
            f"{file.name} is neither a .json file of tokenizers nor a .model file of sentencepiece"
        )
    return (
        file.read_text(encoding="utf-8")
        if file.suffix == ".json"
        else file.read_bytes()
    )


def load(definition: str | bytes) -> Encoder:
    """Create the encoder for a definition."""
    return (
        JsonEncoder(definition)
        if isinstance(definition, str)
        else PieceEncoder(definition)
    )


def _to_string_list(pieces: pa.Array) -> list[str]:
    return pieces.view(pa.string()).to_numpy(zero_copy_only=False).tolist()


def _mergeable_byte_pairs(model: SentencePieceProcessor) -> np.ndarray:
    """Return a boolean matrix marking the (last byte, first byte) pairs of characters adjacent in any token."""

    def get_byte_variants(char: str) -> list[bytes]:
        return [b" ", char.encode()] if char == _SPACE_MARK else [char.encode()]

    non_text_checks = (model.is_control, model.is_unknown, model.is_byte)
    tokens = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in non_text_checks)
    ]
    mergeable = np.zeros((256, 256), bool)
    for bigram in {pair for token in tokens for pair in pairwise(token)}:
        for left, right in product(*map(get_byte_variants, bigram)):
            mergeable[left[-1], right[0]] = True
    # A run of unknown characters collapses into one token. Splits only occur before ASCII characters.
    mergeable[
        :, [byte for byte in range(128) if model.unk_id() in model.encode(chr(byte))]
    ] = True
    return mergeable
