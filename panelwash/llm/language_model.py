"""Document scoring with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of every order.
The mixture weights depend on a bucket, determined by the length and count of the longest context seen in training.
To fit the weights, a tenth of the training documents is held out from the counts, and expectation-maximisation
maximises their likelihood. Documents are then scored using the counts from all training documents.

The counts are exact, up to 64-bit hash collisions, and are never pruned, broadcast or collected:

1. Documents are tokenised once into materialised *blocks* of a few megabytes.
2. For each order, the blocks' n-gram counts are summed by tree aggregation, and each block receives the totals for its
   own n-grams. No task receives data from every block, even for hot keys; see ``ngram_totals``.
3. Each block is cogrouped with its count responses and its documents are scored.

Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended. A null or empty text consists
of just the end token, and long texts are not truncated. Duplicate rows are each counted and get equal scores; ids may
be null. Without training documents every score is 0. Empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.llm import batches, interpolation, ngram_totals
from panelwash.llm.ngram_totals import DELETED, RETAINED, SCORED_ONLY, ShardLayout
from panelwash.skew.joins import store

BLOCK_BYTES = 4 * 2**20
TOKENS_PER_SHARD = 2**20
DELETE_ONE_IN = 10

# Arbitrary sentinel hashes for the start and end tokens of a text.
_START = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)

_BLOCK = "role int, n_tokens long, doc_ids array<long>, bounds binary, vocabulary binary, codes binary"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class CorpusModel:
    """A tokenised corpus, the training counts of its n-grams, and the mixture ``weights`` (one row per bucket)."""

    blocks: DataFrame
    replies: DataFrame
    order: int
    n_train_tokens: int
    n_types: int
    weights: np.ndarray

    def scores(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and scores.

        ``score`` is the log10 probability under this model, and ``base_score`` under an add-one unigram baseline.
        """
        order = self.order
        n_train_tokens = self.n_train_tokens
        n_types = self.n_types
        weights = self.weights

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            counts, offsets = _lookup_token_counts(block, responses, order)
            probabilities, buckets = interpolation.estimates(
                counts, offsets, n_train_tokens, n_types
            )
            token_metrics = {
                "n_known": (counts[0] > 0).astype(np.int64),
                "base_score": np.log10(
                    (counts[0] + 1) / (n_train_tokens + n_types + 1)
                ),
                "score": np.log10(
                    interpolation.interpolate_probabilities(
                        probabilities, buckets, weights
                    )
                ),
            }
            doc_metrics = {
                name: np.add.reduceat(values, offsets[:-1])
                for name, values in token_metrics.items()
            }
            return pa.table(
                {
                    "doc_id": block["doc_ids"][0].values,
                    "n_tokens": np.diff(offsets),
                    **doc_metrics,
                }
            )

        return _cogroup_with_responses(
            self.blocks, self.replies, "totals"
        ).applyInArrow(score_block, _SCORES)


def fit(docs: DataFrame, training: Column | None = None, order: int = 3) -> CorpusModel:
    """Train on the rows where ``training`` is true (default: all), and prepare all rows for scoring."""
    if not 1 <= order <= interpolation.MAX_ORDER:
        raise ValueError(f"order must be from 1 to {interpolation.MAX_ORDER}")
    training = F.lit(True) if training is None else training
    role = F.when(
        training, F.when(is_held_out(), DELETED).otherwise(RETAINED)
    ).otherwise(SCORED_ONLY)
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        batches.sanitize_text("text").alias("text"),
        role.alias("role"),
    )
    packed_df = texts_df.mapInArrow(
        partial(_pack_blocks, block_bytes=BLOCK_BYTES), _BLOCK
    )
    stored = store(packed_df.withColumn("block", F.monotonically_increasing_id()))
    blocks_df = stored.rows
    tokens_by_role = dict(blocks_df.groupBy("role").sum("n_tokens").collect())
    n_retained = tokens_by_role.get(RETAINED, 0)

    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    level = ShardLayout.above(
        stored.n_rows,
        n_shards=max(n_partitions, sum(tokens_by_role.values()) // TOKENS_PER_SHARD),
    )
    responses_by_order = [
        _count_ngrams(blocks_df, length, level) for length in range(1, order + 1)
    ]
    responses_df = reduce(DataFrame.unionByName, responses_by_order)
    n_types = responses_by_order[0].agg(F.zeroifnull(F.sum("n_types"))).first()[0]

    def build_block_histogram(block: pa.Table, responses: pa.Table) -> pa.Table:
        counts, offsets = _lookup_token_counts(block, responses, order)
        return interpolation.build_histogram(
            *interpolation.estimates(counts, offsets, n_retained, n_types)
        )

    held_out = _cogroup_with_responses(
        blocks_df.where(F.col("role") == DELETED), responses_df, "retained"
    )
    weights = interpolation.fit_weights(
        held_out.applyInArrow(build_block_histogram, interpolation.cell_schema(order)),
        order,
    )
    return CorpusModel(
        blocks_df,
        responses_df,
        order,
        n_retained + tokens_by_role.get(DELETED, 0),
        n_types,
        weights,
    )


def is_held_out() -> Column:
    """Return a predicate for the training documents that are held out to fit the mixture weights."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(DELETE_ONE_IN)) == 0


def _count_ngrams(blocks_df: DataFrame, length: int, level: ShardLayout) -> DataFrame:
    """Return materialised count responses for one n-gram length. One length at a time limits shuffle disk usage."""
    senders_df = blocks_df.drop("doc_ids").withColumn("lot", F.xxhash64("block"))
    requests_df = senders_df.mapInArrow(
        partial(_build_count_requests, length=length, level=level), ngram_totals.REQUEST
    )
    return ngram_totals.answer(requests_df, level).withColumn("length", F.lit(length))


def _cogroup_with_responses(blocks_df: DataFrame, responses_df: DataFrame, counts: str):
    counts_df = responses_df.select(
        "sender", "length", "shard", F.col(counts).alias("counts")
    ).dropna(subset="counts")
    return blocks_df.groupBy("block").cogroup(counts_df.groupBy("sender"))


def _pack_blocks(
    task_batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's documents into blocks, each containing a single role."""
    buffers = {role: [] for role in (RETAINED, DELETED, SCORED_ONLY)}
    for batch in task_batches:
        for rows in batches.iter_text_slices(batch["text"], block_bytes // 4):
            for role, parts in buffers.items():
                parts.append(batch[rows].filter(pc.equal(batch["role"][rows], role)))
                if sum(part.nbytes for part in parts) >= block_bytes:
                    yield from _build_block(role, parts)
                    parts.clear()
    for role, parts in buffers.items():
        yield from _build_block(role, parts)


def _build_block(role: int, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not any(part.num_rows for part in parts):
        return
    docs = pa.concat_batches(parts)
    tokenized = batches.TokenizedTexts.lower_cased(docs["text"])
    codes = np.insert(tokenized.codes, tokenized.bounds[1:], len(tokenized.vocabulary))
    # Split the codes into byte planes, since the high-order bytes compress to almost nothing.
    byte_planes = codes.view(np.uint8).reshape(-1, 4).T.tobytes()
    columns = {
        "role": pa.array([role], pa.int32()),
        "n_tokens": [len(codes)],
        "doc_ids": batches.list_array(docs["doc_id"], np.array([0, docs.num_rows])),
        "bounds": [(tokenized.bounds + np.arange(docs.num_rows + 1)).tobytes()],
        "vocabulary": [np.append(tokenized.vocabulary, _END).tobytes()],
        "codes": [pa.compress(byte_planes, "zstd", asbytes=True)],
    }
    yield pa.record_batch(columns)


def _ngram_keys(
    block: pa.Table | pa.RecordBatch, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash of the n-gram ending at each token for each length up to ``order``, and the document offsets."""
    byte_planes = pa.decompress(
        block["codes"][0].as_buffer(), 4 * block["n_tokens"][0].as_py(), "zstd"
    )
    codes = np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.ravel().view(np.int32)
    token_hashes = np.frombuffer(block["vocabulary"][0].as_py(), np.uint64).take(codes)
    offsets = np.frombuffer(block["bounds"][0].as_py(), np.int64)
    keys = [token_hashes]
    while len(keys) < order:
        context_hashes = np.roll(keys[-1], 1)
        context_hashes[offsets[:-1]] = _START
        keys.append(batches.extend_hash(context_hashes, token_hashes))
    return keys, offsets


def _build_count_requests(
    task_batches: Iterator[pa.RecordBatch], length: int, level: ShardLayout
) -> Iterator[pa.RecordBatch]:
    for batch in task_batches:
        for row in range(batch.num_rows):
            keys, counts = np.unique(
                _ngram_keys(batch.slice(row, 1), length)[0][-1], return_counts=True
            )
            sender_fields = [
                batch[name][row].as_py() for name in ("block", "lot", "role")
            ]
            yield level.requests(
                *sender_fields, keys, counts.astype(np.uint32)[:, None]
            )


def _lookup_token_counts(
    block: pa.Table, responses: pa.Table, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Like :func:`_ngram_keys`, but replace each hash with its count from ``responses``."""
    keys, offsets = _ngram_keys(block, order)
    counts = []
    for length, ngrams in enumerate(keys, 1):
        counts_in_key_order = responses.filter(
            pc.equal(responses["length"], length)
        ).sort_by("shard")["counts"]
        counts.append(
            batches.unpack(counts_in_key_order, np.int64)[0].take(
                np.unique(ngrams, return_inverse=True)[1]
            )
        )
    return counts, offsets
