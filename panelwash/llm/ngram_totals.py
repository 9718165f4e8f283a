"""Aggregate n-gram counts across blocks and return to each block the global totals for its n-grams.

A *sender* range-partitions its sorted keys into one *request* per *shard* and receives *replies* aligned with those
keys. With an all-to-all exchange, the shard owning a frequent n-gram would receive requests from every block, and
requests would shrink as the corpus grows. To avoid this, a tree aggregation groups blocks into *cohorts* of about
``FAN_IN``, each with its own shards. Each shard computes partial sums and acts as a sender to the next level, which has
fewer cohorts and narrower key ranges. The single-cohort root level computes the totals, which propagate back down.

Regardless of corpus size, a shard has at most about ``FAN_IN`` senders, or twice that where key ranges straddle a
boundary. With 4 MB blocks, one level handles 64 GB of text and two levels handle a petabyte.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelwash.llm import batches
from panelwash.skew.joins import store

# Each level adds a shuffle. At this fan-in, a request to a million-token shard still contains dozens of keys.
FAN_IN = 2**14

# Sender roles, which determine how counts are aggregated. Shards send pairs of (total, retained) training counts.
RETAINED, DELETED, SCORED_ONLY, _SUMMED = range(4)

REQUEST = "shard long, sender long, role int, keys binary, counts binary"
_REPLY = "shard long, sender long, n_types long, totals binary, retained binary"


@dataclass(frozen=True)
class ShardLayout:
    """One aggregation level: about ``n_shards`` shards, divided evenly among ``n_cohorts`` cohorts."""

    n_shards: int
    n_cohorts: int

    @classmethod
    def above(cls, n_senders: int, n_shards: int) -> ShardLayout:
        """Return the layout of the level that aggregates ``n_senders`` blocks or cohorts."""
        return cls(n_shards, max(math.ceil(n_senders / FAN_IN), 1))

    @property
    def n_ranges(self) -> int:
        """Number of key ranges (shards) per cohort."""
        return math.ceil(self.n_shards / self.n_cohorts)

    def requests(
        self,
        sender: int,
        cohort_key: int,
        role: int,
        keys: np.ndarray,
        counts: np.ndarray,
    ) -> pa.RecordBatch:
        """Build requests for sorted ``keys``, each with a row of ``counts``. ``cohort_key`` selects the cohort."""
        range_ids = ((keys >> 32) * np.uint64(self.n_ranges) >> 32).astype(np.int64)
        offsets = batches.run_offsets(range_ids)
        columns = {
            "shard": cohort_key % self.n_cohorts * self.n_ranges
            + range_ids[offsets[:-1]],
            "sender": np.full(len(offsets) - 1, sender, np.int64),
            "role": np.full(len(offsets) - 1, role, np.int32),
            "keys": batches.pack(keys, offsets),
            "counts": batches.pack(counts.ravel(), offsets * counts.shape[1]),
        }
        return pa.record_batch(columns)


def answer(requests: DataFrame, level: ShardLayout) -> DataFrame:
    """Return a materialized reply for each request, containing the training ``totals`` for its keys.

    Replies to deleted blocks also include ``retained`` counts. ``n_types`` sums to the number of distinct training keys.
    """
    if level.n_cohorts == 1:
        return store(
            requests.groupBy("shard").applyInArrow(_aggregate_and_respond, _REPLY)
        ).rows
    parent_level = ShardLayout.above(level.n_cohorts, level.n_shards)

    def build_parent_requests(shard_requests: pa.Table) -> pa.Table:
        shard, (keys, _, sums) = shard_requests["shard"][0].as_py(), _sum_counts_by_key(
            shard_requests
        )
        order = np.argsort(keys)
        return pa.table(
            parent_level.requests(
                shard, shard // level.n_ranges, _SUMMED, keys[order], sums[order]
            )
        )

    def propagate_totals(shard_requests: pa.Table, replies: pa.Table) -> pa.Table:
        (keys, key_indices, sums), sorted_replies = _sum_counts_by_key(
            shard_requests
        ), replies.sort_by("shard")
        global_counts = [
            batches.unpack(sorted_replies[name], np.int64)[0]
            for name in ("totals", "retained")
        ]
        sums[np.argsort(keys)] = np.column_stack(global_counts)
        return _build_responses(
            shard_requests, key_indices, sums, pc.sum(replies["n_types"]).as_py()
        )

    parent_replies = answer(
        requests.groupBy("shard").applyInArrow(build_parent_requests, REQUEST),
        parent_level,
    )
    return store(
        requests.groupBy("shard")
        .cogroup(parent_replies.groupBy("sender"))
        .applyInArrow(propagate_totals, _REPLY)
    ).rows


def _sum_counts_by_key(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each requested key's index into them, and their total and retained counts."""
    keys, offsets = batches.unpack(requests["keys"], np.uint64)
    if requests["role"][0].as_py() == _SUMMED:
        count_columns = batches.unpack(requests["counts"], np.int64)[0].reshape(-1, 2).T
    else:
        counts, _ = batches.unpack(requests["counts"], np.uint32)
        roles = np.repeat(requests["role"].to_numpy(), np.diff(offsets))
        count_columns = counts * (roles != SCORED_ONLY), counts * (roles == RETAINED)
    encoded = pa.array(keys).dictionary_encode()
    key_indices = encoded.indices.to_numpy()
    return (
        encoded.dictionary.to_numpy(),
        key_indices,
        np.array(
            [np.bincount(key_indices, weights) for weights in count_columns], np.int64
        ).T,
    )


def _aggregate_and_respond(requests: pa.Table) -> pa.Table:
    _, key_indices, sums = _sum_counts_by_key(requests)
    return _build_responses(requests, key_indices, sums, np.count_nonzero(sums[:, 0]))


def _build_responses(
    requests: pa.Table, key_indices: np.ndarray, sums: np.ndarray, n_types: int
) -> pa.Table:
    offsets = batches.sizes_to_offsets(
        pc.binary_length(requests["keys"]).to_numpy() // 8
    )
    totals, retained = (
        batches.pack(column.take(key_indices), offsets) for column in sums.T
    )
    columns = {
        "shard": requests["shard"],
        "sender": requests["sender"],
        "n_types": np.pad([n_types], (0, requests.num_rows - 1)),
        "totals": totals,
        "retained": pc.if_else(
            np.isin(requests["role"], [DELETED, _SUMMED]), retained, None
        ),
    }
    return pa.table(columns)
