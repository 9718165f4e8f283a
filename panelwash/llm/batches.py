"""Executor-side helpers that split Arrow text batches into size-limited slices and view them as flat NumPy arrays.

Ragged data is stored as one flat array plus ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**20
SLICE_ROWS = 4096

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.concat_ws("", text))


def iter_slices(sizes: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices whose sizes sum to at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Apply :func:`iter_slices` to the byte lengths of the texts."""
    return iter_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the output of :func:`sanitize_text` one slice at a time, to limit memory usage."""

    @F.arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, max_bytes):
                yield func(texts[row_slice])

    return map_slices(sanitize_text(text))


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns without the optimizer re-evaluating it for each reference."""
    return F.inline(F.array(struct))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each row's values into one element of a binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    array: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a string or binary array. This is the inverse of :func:`pack`."""
    array = (
        array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    ).cast(pa.large_binary())
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of the texts as a flat array, along with its offsets."""
    utf32_bytes = str(unpack(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def map_characters(
    char_codes: np.ndarray, func: Callable[[pa.Array], np.ndarray | pa.Array]
) -> np.ndarray:
    """Map ``func`` over code points, evaluating it only once per distinct character."""
    counts = np.bincount(char_codes, minlength=1)
    distinct_codes = np.flatnonzero(counts)
    results = np.asarray(func(pa.array(map(chr, distinct_codes), pa.string())))
    lookup_table = np.zeros(len(counts), results.dtype)
    lookup_table[distinct_codes] = results
    return lookup_table.take(char_codes)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts.

    ``codes`` index into ``vocabulary``, which holds a 64-bit hash per distinct word. ``bounds`` holds the offsets
    of each text in ``codes``.
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lists(
        cls, lists: pa.Array, normalise: Callable[[pa.Array], pa.Array] | None = None
    ) -> TokenizedTexts:
        """Build from one list of words per text, dropping words that are empty after normalisation."""
        encoded = lists.flatten().dictionary_encode()
        terms = normalise(encoded.dictionary) if normalise else encoded.dictionary
        term_bytes = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocabulary = np.fromiter(
            map(xxhash.xxh3_64_intdigest, term_bytes), np.uint64, len(term_bytes)
        )
        codes = encoded.indices.to_numpy()
        is_empty = (pc.binary_length(terms).to_numpy() == 0).take(codes)
        offsets = sizes_to_offsets(pc.list_value_length(lists).to_numpy())
        return cls(
            vocabulary,
            codes[~is_empty],
            offsets - np.searchsorted(np.flatnonzero(is_empty), offsets),
        )

    @classmethod
    def lower_cased(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize by lowercasing ASCII letters and splitting on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, in text order."""
        return self.vocabulary.take(self.codes)


def extend_hash(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Combine the hashes of a prefix and the next word into the 64-bit polynomial hash of the extended sequence."""
    return prefix * _HASH_MULTIPLIER + word
