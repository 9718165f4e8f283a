"""MinHash signatures of word shingles, their LSH band keys, and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch is a bitmap in which every MinHash sample flips one bit. Samples shared by two documents cancel out in
the XOR of their sketches, so the Hamming distance depends only on the samples that differ. For high similarities, a
64-byte sketch is nearly as precise as the 1,024 bytes of samples it summarises.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from panelwash.llm import batches

SIGNATURE_SCHEMA = (
    "n_shingles long, set_digest binary, sketch binary, buckets array<long>"
)

# Number of standard deviations an estimate may fall below the threshold before the candidate pair is discarded.
_MARGIN_STDDEVS = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and accuracy settings for near-duplicate detection.

    Two texts are near duplicates when their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` percent. LSH banding misses a pair exactly at this threshold with a probability of at most
    ``miss_rate``, and misses more similar pairs far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    n_samples: int = 256
    sketch_bits: int = 512
    miss_rate: float = 5e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "shingle_words must be positive, percent from 1 to 100, and sketch_bits a multiple of 64"
            )

    def banding(self) -> tuple[int, int]:
        """Return ``(n_bands, band_size)`` for the most selective LSH banding that satisfies ``miss_rate``."""
        for band_size in range(self.n_samples, 0, -1):
            for n_bands in range(1, self.n_samples // band_size + 1):
                if (1 - (self.percent / 100) ** band_size) ** n_bands <= self.miss_rate:
                    return n_bands, band_size
        raise ValueError(
            f"{self.n_samples} samples cannot meet the miss rate at a similarity of {self.percent}%"
        )

    def estimate(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(
            1 - 2 * hamming_distances / self.sketch_bits, np.finfo(float).tiny
        )
        return np.maximum(
            1 + self.sketch_bits / (4 * self.n_samples) * np.log(parity_bias), 0
        )

    def lowest_plausible_estimate(self) -> float:
        """Return the similarity threshold minus a margin for MinHash sampling error and sketch error."""
        threshold = self.percent / 100
        n_bits = self.sketch_bits
        load_factor = 8 * self.n_samples * (1 - threshold) / n_bits
        sampling_variance = threshold * (1 - threshold) / self.n_samples
        sketch_variance = (
            n_bits * (math.expm1(load_factor) - load_factor) / (4 * self.n_samples) ** 2
        )
        return threshold - _MARGIN_STDDEVS * math.sqrt(
            sampling_variance + sketch_variance
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text as a flat array and its offsets.

    A non-empty text with fewer than ``shingle_words`` words produces a single shingle.
    """
    words = batches.TokenizedTexts.lower_cased(texts)
    hashes = words.hashes()
    shingles = hashes.copy()
    remaining_words = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(hashes)
    )
    for shift in range(1, shingle_words):
        extended = batches.extend_hash(shingles[:-shift], hashes[shift:])
        np.copyto(shingles[:-shift], extended, where=remaining_words[:-shift] > shift)
    hash_sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        sorted_hashes = np.sort(
            shingles[start : max(stop - shingle_words + 1, min(start + 1, stop))]
        )
        hash_sets.append(sorted_hashes[batches.run_offsets(sorted_hashes)[:-1]])
    return np.concatenate(hash_sets), batches.sizes_to_offsets(
        [len(hash_set) for hash_set in hash_sets]
    )


def sign(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Compute a ``SIGNATURE_SCHEMA`` struct for each text. ``buckets`` holds one key per LSH band."""
    shingles, offsets = shingle_sets(texts, similarity.shingle_words)
    samples = _min_hashes(shingles, offsets, similarity.n_samples)
    row_offsets = np.arange(len(texts) + 1)

    bit_indices = row_offsets[:-1, None] * similarity.sketch_bits + (
        samples % similarity.sketch_bits
    ).astype(np.int64)
    parities = (
        np.bincount(bit_indices.ravel(), minlength=len(texts) * similarity.sketch_bits)
        & 1
    )
    n_bands, band_size = similarity.banding()
    buckets = (
        samples[:, : n_bands * band_size]
        .reshape(-1, band_size)
        .sum(axis=1)
        .view(np.int64)
    )
    columns = {
        "n_shingles": np.diff(offsets),
        "set_digest": [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets)
        ],
        "sketch": batches.pack(
            np.packbits(parities), row_offsets * similarity.sketch_bits // 8
        ),
        "buckets": batches.list_array(buckets, row_offsets * n_bands),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between each left and each right sketch. A sketch is a row of 64-bit words."""
    distances = np.zeros((len(left), len(right)), np.int32)
    for left_words, right_words in zip(left.T, right.T):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def _min_hashes(
    shingles: np.ndarray, offsets: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return each set's minimum under each of ``n_samples`` permutations, hashed with the permutation index."""
    masks, multipliers = (
        _splitmix64(np.arange(1, 2 * n_samples + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(2, -1)
    )
    hashes = (_splitmix64(shingles) >> 32).astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    minima = np.zeros((n_samples, len(offsets) - 1), np.uint64)
    permuted = np.empty_like(hashes)
    for sample_index in range(n_samples):
        np.bitwise_xor(hashes, masks[sample_index], out=permuted)
        permuted *= multipliers[sample_index] | 1
        minima[sample_index, non_empty] = np.minimum.reduceat(
            permuted, offsets[non_empty]
        )
    return _splitmix64(minima.T | np.arange(n_samples, dtype=np.uint64) << 32)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
