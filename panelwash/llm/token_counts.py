"""Exact token counting with a two-tier lookup of pre-token lengths, without producing token ids.

Each text is split into *pre-tokens* at boundaries the tokenizer never merges across, so its token count is the sum of
the pre-token counts. Each task looks up its pre-tokens locally:

1. A broadcast hash table holds the lengths of the corpus' frequent pre-tokens, at eight bytes per entry.
2. The rest go through a fixed-size cache that persists for the lifetime of the Python worker. Only cache misses are
   encoded by the tokenizer library (``tokenizers`` or ``sentencepiece``).

Pre-tokens are never shuffled. The frequent ones are selected from a sample of documents, which affects performance
but not results. Pre-tokens are compared by 64-bit hash.

No special tokens are added. Those that appear literally in a text follow the library default: one token in
``tokenizers``, ordinary text in ``sentencepiece``. Null texts are treated as empty, and long texts are not truncated.
Rows are processed independently, so ids may be null, duplicate rows get the same count and no tie-breaking is needed.
Columns other than ``doc_id`` and ``text`` are ignored, regardless of name. Empty input produces empty output.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwash.functions.evaluation import evaluated_once
from panelwash.llm import batches, encoders

DEFAULT_FILE = "word_bpe_49k.json"

SAMPLE_ROWS = 16_000
SAMPLE_TASKS = 8
MAX_FREQUENT = 2**17
CACHE_SLOTS = 2**22

_CACHE_ASSOCIATIVITY = 4
_LENGTH_MASK = np.uint64(0xFF)

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these values.
_MAY_PRECEDE_SPACE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A, 0xA0])

# Every concatenated pair of these strings must have the same token count with and without pre-tokenization.
_PROBE_STRINGS = (
    "a",
    "The",
    "12",
    " ",
    "  ",
    "\n",
    "\n\n",
    ".",
    "!?",
    "'s",
    " é",
    "\u0301",
    "\u00a0",
    "字",
    " of the",
)


@dataclass(frozen=True)
class LengthTable:
    """A fixed-size, set-associative hash table mapping a pre-token's hash to its token count.

    The low bits of a hash select its bucket, so each slot reuses those bits to store the length plus one. A full
    bucket evicts its oldest entry. Pre-tokens longer than 254 tokens are not stored.
    """

    slots: np.ndarray

    @classmethod
    def empty(cls, n_slots: int) -> LengthTable:
        """Create an empty table with at least ``n_slots`` slots."""
        return cls(
            np.zeros(
                (
                    max(1 << (n_slots // _CACHE_ASSOCIATIVITY - 1).bit_length(), 256),
                    _CACHE_ASSOCIATIVITY,
                ),
                np.uint64,
            )
        )

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the length stored for each hash, or -1 on a miss."""
        entries = self.slots.take(self._buckets(hashes), axis=0)
        hits, ways = np.nonzero((entries ^ hashes[:, None]) <= _LENGTH_MASK)
        lengths = np.full(len(hashes), -1)
        lengths[hits] = (entries[hits, ways] & _LENGTH_MASK).astype(np.int64) - 1
        return lengths

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        """Insert distinct hashes that are not yet in the table. If a bucket overflows, earlier inputs take priority."""
        storable = np.flatnonzero(lengths < _LENGTH_MASK)
        order = storable[np.argsort(self._buckets(hashes[storable]), kind="stable")]
        buckets = self._buckets(hashes[order])
        entries = hashes[order] & ~_LENGTH_MASK | (lengths[order] + 1).astype(np.uint64)
        rank_in_bucket = np.arange(len(order)) - np.searchsorted(buckets, buckets)
        for rank in reversed(range(_CACHE_ASSOCIATIVITY)):
            target_buckets = buckets[rank_in_bucket == rank]
            self.slots[target_buckets] = np.column_stack(
                [entries[rank_in_bucket == rank], self.slots[target_buckets, :-1]]
            )

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self.slots) - 1


class TokenCounter:
    """A per-worker token counter backed by the broadcast table of frequent pre-tokens and a local cache."""

    def __init__(
        self,
        definition: str | bytes,
        frequent_table: LengthTable,
        cache_slots: int = CACHE_SLOTS,
    ):
        self._encoder = encoders.load(definition)
        self._frequent = frequent_table
        self._cache = LengthTable.empty(cache_slots)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, offsets = pre_tokenize(texts, self._encoder)
        dict_encoded = pre_tokens.dictionary_encode()
        hashes = _hash_pre_tokens(dict_encoded.dictionary)
        lengths = self._frequent.get(hashes)
        table_misses = np.flatnonzero(lengths < 0)
        lengths[table_misses] = self._cache.get(hashes[table_misses])
        cache_misses = np.flatnonzero(lengths < 0)
        lengths[cache_misses] = self._encoder.lengths(
            dict_encoded.dictionary.take(cache_misses)
        )
        self._cache.put(hashes[cache_misses], lengths[cache_misses])
        return np.diff(
            batches.sizes_to_offsets(lengths.take(dict_encoded.indices.to_numpy()))[
                offsets
            ]
        )


def count_tokens(docs_df: DataFrame, path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs_df``.

    ``path`` is a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file, and defaults to
    ``DEFAULT_FILE`` in ``TOKENIZER_DIR``. The file is only needed on the driver. Raises ``ValueError`` if the
    tokenizer is found to merge across pre-token boundaries.
    """
    definition = encoders.read_definition(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    _validate_pre_token_independence(encoders.load(definition))
    payload = {
        "definition": definition,
        "slots": build_frequent_length_table(docs_df, definition).slots,
    }
    broadcast_payload = docs_df.sparkSession.sparkContext.broadcast(payload)

    def count_slice(texts: pa.Array) -> pa.Array:
        # Workers reuse their copy of a broadcast value across tasks, so a counter stored in it is reused too.
        worker_state = broadcast_payload.value
        if "counter" not in worker_state:
            worker_state["counter"] = TokenCounter(
                worker_state["definition"], LengthTable(worker_state["slots"])
            )
        return pa.array(worker_state["counter"].count(texts))

    n_tokens = batches.map_texts("text", count_slice, "long")
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return docs_df.select(
        "doc_id", n_bytes.alias("n_bytes"), evaluated_once(n_tokens).alias("n_tokens")
    )


def pre_tokenize(
    texts: pa.Array, encoder: encoders.Encoder
) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of the preprocessed texts, as a view of their bytes, and each text's offsets into them.

    Splits occur before whitespace that follows a visible character, and before punctuation that follows an ASCII
    letter or digit, unless the vocabulary merges the pair. The tokenizer may split a pre-token further.
    """
    data, text_offsets = batches.unpack(encoder.prepared(texts))
    candidates = np.flatnonzero((_IS_SPACE | _IS_PUNCTUATION).take(data))
    current, previous, second_previous = (
        data.take(candidates - lag, mode="clip") for lag in (0, 1, 2)
    )
    is_visible = np.where(
        previous < 128, previous > ord(" "), ~_MAY_PRECEDE_SPACE.take(second_previous)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        _IS_SPACE.take(current), is_visible, _IS_ALPHANUMERIC.take(previous)
    )
    is_boundary[candidates[encoder.joined[previous, current]]] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return batches.pack(data, boundaries), np.searchsorted(boundaries, text_offsets)


def build_frequent_length_table(
    docs_df: DataFrame, definition: str | bytes
) -> LengthTable:
    """Build a length table of up to ``MAX_FREQUENT`` pre-tokens that recur in a sample of about ``SAMPLE_ROWS`` documents.

    A fixed number of tasks count and encode the pre-tokens, and each sends at most ``MAX_FREQUENT`` to the driver.
    """
    limit = MAX_FREQUENT

    def merge_top_counts(partial_counts: list[pa.StructArray]) -> pa.StructArray:
        grouped = pa.Table.from_struct_array(pa.chunked_array(partial_counts)).group_by(
            "values", use_threads=False
        )
        top_counts = grouped.aggregate([("counts", "sum")]).sort_by(
            [("counts_sum", "descending")]
        )[:limit]
        return (
            top_counts.rename_columns({"counts_sum": "counts"})
            .to_struct_array()
            .combine_chunks()
        )

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = encoders.load(definition)
        partial_counts = []
        for batch in record_batches:
            for row_slice in batches.iter_text_slices(batch["text"]):
                partial_counts.append(
                    pre_tokenize(batch["text"][row_slice], encoder)[0].value_counts()
                )
                if sum(map(len, partial_counts)) > 8 * limit:
                    partial_counts = [merge_top_counts(partial_counts)]
        if any(map(len, partial_counts)):
            top_counts = merge_top_counts(partial_counts)
            pre_tokens, counts = top_counts.filter(
                pc.greater(top_counts.field("counts"), 1)
            ).flatten()
            lengths = encoder.lengths(pre_tokens)
            yield pa.record_batch(
                {
                    "hash": _hash_pre_tokens(pre_tokens).view(np.int64),
                    "length": lengths,
                    "n": counts,
                }
            )

    texts_df = docs_df.select(batches.sanitize_text("text").alias("text"))
    sample_df = texts_df.sample(
        min(1.0, SAMPLE_ROWS / max(docs_df.count(), 1)), seed=0
    ).repartition(SAMPLE_TASKS)
    collected = sample_df.mapInArrow(
        count_partition, "hash long, length long, n long"
    ).toArrow()
    hashes, first_indices, inverse = np.unique(
        collected["hash"].to_numpy(), return_index=True, return_inverse=True
    )
    top_indices = np.argsort(
        -np.bincount(inverse, collected["n"].to_numpy()), kind="stable"
    )[:limit]
    table = LengthTable.empty(2 * len(top_indices))
    table.put(
        hashes[top_indices].view(np.uint64),
        collected["length"].to_numpy()[first_indices[top_indices]],
    )
    return table


def _hash_pre_tokens(pre_tokens: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, pre_tokens.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(pre_tokens),
    )


def _validate_pre_token_independence(encoder: encoders.Encoder) -> None:
    texts = [
        f"so{left}{right}on" for left, right in product(_PROBE_STRINGS, repeat=2)
    ] + encoder.phrases
    pre_tokens, offsets = pre_tokenize(pa.array(texts), encoder)
    for text, summed_length in zip(
        texts, np.diff(batches.sizes_to_offsets(encoder.lengths(pre_tokens))[offsets])
    ):
        if summed_length != encoder.length_of_whole(text):
            raise ValueError(
                f"the tokenizer does not treat the words of {text!r} independently"
            )
