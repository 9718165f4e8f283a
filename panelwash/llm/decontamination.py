"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A *mask* such as ``1110111`` selects some words from a consecutive run and ignores the rest; the hash of the selected
words is a *seed*. Substituting an ignored word does not change the seed. Document seeds are joined with benchmark
seeds, and each hit is then verified by comparing the surrounding words position by position.

A size-bounded Bloom filter of the benchmark seeds lets each task discard nearly all document seeds before the join.
Document texts are never shuffled, and the benchmark can be of any size. To limit join skew, a seed shared by many
items is extended with a rare nearby word, so a boilerplate phrase does not pair every document with all those items.

Words are lowercased and stripped of punctuation before comparison. In scripts written without spaces, each character
is a word. An item shorter than every mask is hashed as a single seed. Items too short to indicate contamination are
reported in a warning and by :func:`find_unsearchable_items`.

Null and empty texts never match, on either side, and long texts are never truncated. The overlap threshold is
inclusive. Duplicate documents get the same result, duplicate items count once, and ids may be null. An empty document
table produces no rows, and with an empty benchmark every document is clean.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.functions.evaluation import evaluated_once
from panelwash.llm import batches
from panelwash.llm.row_keys import filter_by_keys, row_key
from panelwash.skew.joins import MaterializedTable, skew_aware_join, store

log = logging.getLogger(__name__)

MAX_BITMAP_BITS = 2**28

# Seeds occurring more often than this in the benchmark are extended as skewed keys. Affects performance, not results.
CROWDED_SEED = 32

_BITMAP_BITS_PER_SEED = 2048
_SEEDS_PER_BATCH = 2**15

# Each seed sets several bits in one word of the Bloom filter. Their indices are read from the seed at these offsets.
_BIT_PICKERS = (0, 46, 52, 58)

_UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)

# Padding values for context positions outside the text. They differ so that padded positions never match.
_OUTSIDE_DOCUMENT, _OUTSIDE_ITEM = 0, 1


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination criteria: at least ``min_matches`` of ``window`` consecutive words must match by position.

    The defaults detect every shared run of 13 words, even with up to three substituted words in between. Shorter
    items must match in full. Items with fewer than ``min_words`` words can match by chance and are skipped. The
    masks are validated to ensure that no overlap is missed.
    """

    window: int = 16
    min_matches: int = 13
    masks: tuple[str, ...] = ("1110111", "110100000111")
    min_words: int = 4

    def __post_init__(self) -> None:
        if (
            not 2 <= self.min_matches <= self.window <= 32
            or not 1 <= self.min_words <= self.min_matches
        ):
            raise ValueError(
                "2 <= min_matches <= window <= 32 and 1 <= min_words <= min_matches must hold"
            )
        if not all(mask.startswith("1") and mask.endswith("1") for mask in self.masks):
            raise ValueError("a mask must start and end with 1")
        shifted_masks = [
            int(mask, 2) << shift for mask in self.masks for shift in range(self.window)
        ]
        for length in range(self.min_matches, self.window + 1):
            for substituted in combinations(
                range(1, length - 1), length - self.min_matches
            ):
                matches = 2**length - 1 - sum(1 << pos for pos in substituted)
                if not any(matches & mask == mask for mask in shifted_masks):
                    raise ValueError(
                        f"the masks would miss an overlap with the pattern {matches:b}"
                    )

    @property
    def lead(self) -> int:
        """Maximum number of words between the start of a window and a seed it contains."""
        return self.window - min(map(len, self.masks))


def find_unsearchable_items(
    benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``item_id``, ``text`` and ``item_words`` for benchmark items that are too short to search for."""
    return _prepare_benchmark_items(benchmark).where(
        F.col("item_words") < overlap.min_words
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    ``first_word`` and ``last_word`` are the zero-based positions of the match in the document. ``n_matched`` is the
    number of item words matched, and ``coverage`` is ``n_matched / item_words``.
    """
    return _compute_overlaps(docs, benchmark, overlap).drop("row_key")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` matched and their maximum ``coverage`` per row of ``docs``."""
    by_document = _compute_overlaps(docs, benchmark, overlap).groupBy("row_key")
    doc_stats = store(
        by_document.agg(
            F.count("*").alias("n_items"), F.max("coverage").alias("coverage")
        )
    )
    flagged_df = skew_aware_join(
        docs.select("doc_id", row_key("text")), doc_stats, "row_key", "left"
    )
    flagged_df = flagged_df.fillna(0, ["n_items", "coverage"])
    return flagged_df.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "coverage"
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that do not overlap any benchmark item.

    One overlap is enough to drop a document, so the first pass checks a single item per seed. This cheaply removes
    documents containing a prompt shared by thousands of items. Only the remaining documents are joined with all items.
    """
    doc_seeds, item_seeds = _build_seed_tables(docs, benchmark, overlap)

    def find_matched_keys(
        seeds_df: DataFrame, benchmark_seeds: MaterializedTable
    ) -> DataFrame:
        return (
            _verified_hits(seeds_df, benchmark_seeds, overlap)
            .select("row_key")
            .distinct()
        )

    deduped_seeds = store(item_seeds.rows.dropDuplicates(["seed"]))
    matched = store(find_matched_keys(doc_seeds, deduped_seeds))
    if deduped_seeds.n_rows < item_seeds.n_rows:
        pending_df = store(
            skew_aware_join(doc_seeds, matched, "row_key", "left_anti")
        ).rows
        matched = store(
            matched.rows.union(
                find_matched_keys(
                    *_extend_skewed_seeds(pending_df, item_seeds, overlap)
                )
            )
        )
    return filter_by_keys(docs, row_key("text"), matched, "left_anti")


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Aggregate verified hits per document and benchmark item.

    An item's matched words are merged as bitmasks, one per block of 64 words. A hit spans at most two blocks.
    """
    hits = _verified_hits(
        *_extend_skewed_seeds(*_build_seed_tables(docs, benchmark, overlap), overlap),
        overlap,
    )
    hits = hits.withColumns(
        {
            "start": F.col("position") - overlap.lead,
            "shift": F.expr("int(item_position % 64)"),
        }
    )
    halves = F.expr(
        "array(shiftleft(matched, shift), shiftrightunsigned(shiftrightunsigned(matched, 1), 63 - shift))"
    )
    group_cols = ["row_key", "doc_id", "item_id", "item_words"]
    blocks_df = (
        hits.select("*", F.posexplode(halves).alias("half", "bits"))
        .groupBy(*group_cols, F.expr("item_position DIV 64 + half"))
        .agg(
            F.expr("min(start + bit_count((matched & -matched) - 1)) AS first_word"),
            F.expr("max(start + length(bin(matched)) - 1) AS last_word"),
            F.bit_count(F.bit_or("bits")).alias("n_matched"),
        )
    )
    aggregations = {"first_word": F.min, "last_word": F.max, "n_matched": F.sum}
    overlaps_df = blocks_df.groupBy(*group_cols).agg(
        *[agg(name).alias(name) for name, agg in aggregations.items()]
    )
    return overlaps_df.withColumn("coverage", F.col("n_matched") / F.col("item_words"))


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    n_words = batches.map_texts(
        "text", lambda texts: pa.array(np.diff(_tokenize(texts).bounds)), "long"
    )
    return (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("item_words", evaluated_once(n_words))
    )


def _build_seed_tables(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, MaterializedTable]:
    """Return the document seeds that pass the benchmark's Bloom filter, and all benchmark seeds.

    A contiguous mask is added for each item length that is too short for the spaced masks.
    """
    items = store(_prepare_benchmark_items(benchmark)).rows
    size = F.col("item_words")
    min_span = min(map(len, overlap.masks))
    short_counts = dict(
        items.where(size < max(min_span, overlap.min_words))
        .groupBy(size)
        .count()
        .collect()
    )
    if n_unsearchable := sum(
        n_items
        for length, n_items in short_counts.items()
        if length < overlap.min_words
    ):
        log.warning(
            "%d benchmark item(s) have under %d words and are not searched",
            n_unsearchable,
            overlap.min_words,
        )
    masks = [
        *overlap.masks,
        *(
            "1" * length
            for length in sorted(short_counts)
            if length >= overlap.min_words
        ),
    ]

    seeds = _extract_seeds(
        items.where(size >= overlap.min_words), overlap, masks, _OUTSIDE_ITEM
    )
    seeds = seeds.where(F.col("span") >= F.least(size, F.lit(min_span))).drop("span")
    item_seeds = store(
        seeds.withColumnsRenamed(
            {"position": "item_position", "context": "item_context"}
        )
    )
    texts = docs.select("doc_id", row_key("text"), "text")
    return (
        store(
            _extract_seeds(
                texts,
                overlap,
                masks,
                _OUTSIDE_DOCUMENT,
                _build_bloom_filter(item_seeds),
            ).drop("span")
        ).rows,
        item_seeds,
    )


def _extend_skewed_seeds(
    doc_seeds: DataFrame, item_seeds: MaterializedTable, overlap: OverlapConfig
) -> tuple[DataFrame, MaterializedTable]:
    """Return both seed tables with each skewed seed extended by individual context words. No overlap is lost.

    This is prefix filtering: if a window allows three mismatches, at least one of any four words must match. An item
    therefore emits join keys for only the four rarest words of each window, while a document probes with all its
    context words. An item keeps the original seed if its extended keys are together at least as frequent as that seed.
    """
    seed_counts = item_seeds.rows.groupBy("seed").agg(F.count("*").alias("crowd"))
    skewed = store(seed_counts.where(F.col("crowd") > CROWDED_SEED))
    if not skewed.n_rows:
        return doc_seeds, item_seeds

    def extend_seed(context_col: str) -> Column:
        return F.transform(context_col, lambda word, pos: F.xxhash64("seed", pos, word))

    def select_rarest(start: Column) -> Column:
        in_window = F.filter(
            "by_rarity",
            lambda entry: entry["place"].between(start, start + overlap.window - 1),
        )
        return F.slice(
            in_window,
            1,
            (
                overlap.window + 1 - F.least("item_words", F.lit(overlap.min_matches))
            ).cast("int"),
        )

    items = skew_aware_join(item_seeds.rows, skewed, "seed", "left")
    columns = item_seeds.rows.columns
    base_key = F.array("seed")
    words = items.where("crowd IS NOT NULL").select(
        "*", F.posexplode(extend_seed("item_context")).alias("place", "key")
    )
    # Padded positions never match, so they get a count of zero and sort as the rarest.
    n_items = F.count_if(F.get("item_context", "place") != _OUTSIDE_ITEM).alias("n")
    counted_df = skew_aware_join(words, store(words.groupBy("key").agg(n_items)), "key")
    by_rarity = F.sort_array(F.collect_set(F.struct("n", "place", "key"))).alias(
        "by_rarity"
    )
    rarest = F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(0), F.lit(overlap.lead)), select_rarest))
    )
    keys_df = counted_df.groupBy(*columns, "crowd").agg(by_rarity)
    keys_df = keys_df.withColumn(
        "offers", F.filter(rarest, lambda entry: entry["n"] > 0)
    )
    is_selective = F.aggregate(
        "offers.n", F.lit(0).cast("long"), lambda acc, n: acc + n
    ) < F.col("crowd")
    extended_df = keys_df.withColumn(
        "seed", F.explode(F.when(is_selective, F.col("offers.key")).otherwise(base_key))
    )

    probe_keys = F.when(F.isnull("crowd"), base_key).otherwise(
        F.concat(base_key, extend_seed("context"))
    )
    probe_df = (
        skew_aware_join(doc_seeds, skewed, "seed", "left")
        .withColumn("seed", F.explode(probe_keys))
        .drop("crowd")
    )
    return probe_df, store(
        items.where("crowd IS NULL").select(columns).union(extended_df.select(columns))
    )


def _verified_hits(
    doc_seeds: DataFrame, item_seeds: MaterializedTable, overlap: OverlapConfig
) -> DataFrame:
    """Return the seed hits that belong to an overlap. ``matched`` is a bitmask of the overlapping context words."""
    positions = range(overlap.lead + overlap.window)
    equal_bits = [
        F.shiftleft((F.col("context")[i] == F.col("item_context")[i]).cast("long"), i)
        for i in positions
    ]
    hits = skew_aware_join(doc_seeds, item_seeds, "seed").withColumn(
        "equal", evaluated_once(reduce(operator.add, equal_bits))
    )
    threshold = F.least("item_words", F.lit(overlap.min_matches))
    windows = [
        F.col("equal").bitwiseAND((2**overlap.window - 1) << start)
        for start in range(overlap.lead + 1)
    ]
    matched = reduce(
        Column.bitwiseOR,
        [F.when(F.bit_count(bits) >= threshold, bits).otherwise(0) for bits in windows],
    )
    return hits.withColumn("matched", matched).where(F.col("matched") != 0)


def _build_bloom_filter(seeds: MaterializedTable) -> Broadcast:
    """Broadcast a blocked Bloom filter of at most ``MAX_BITMAP_BITS`` bits. Each seed sets bits in one 64-bit word."""
    n_words = (
        min(MAX_BITMAP_BITS, _BITMAP_BITS_PER_SEED << seeds.n_rows.bit_length()) // 64
    )
    word_idx = F.shiftright("seed", 6).bitwiseAND(n_words - 1).alias("word")
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _BIT_PICKERS
        )
    )
    blocks = seeds.rows.groupBy(word_idx).agg(F.bit_or(bits).alias("bits")).toArrow()
    bitmap = np.zeros(n_words, np.int64)
    bitmap[blocks["word"].to_numpy()] = blocks["bits"].to_numpy()
    return seeds.rows.sparkSession.sparkContext.broadcast(bitmap)


def _extract_seeds(
    rows: DataFrame,
    overlap: OverlapConfig,
    masks: Sequence[str],
    pad_value: int,
    bitmap: Broadcast | None = None,
) -> DataFrame:
    """Return one row per seed of each ``text`` that passes the optional Bloom filter, with its context word hashes."""

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for chunk in batches.iter_text_slices(batch["text"]):
                yield from _iter_seed_batches(
                    batch[chunk],
                    overlap,
                    masks,
                    pad_value,
                    bitmap.value if bitmap else None,
                )

    passthrough_fields = [f"{name} {dtype}" for name, dtype in rows.drop("text").dtypes]
    schema = ", ".join(
        [
            *passthrough_fields,
            "seed long, position long, span long, context array<long>",
        ]
    )
    return rows.withColumn("text", batches.sanitize_text("text")).mapInArrow(
        process_partition, schema
    )


def _iter_seed_batches(
    batch: pa.RecordBatch,
    overlap: OverlapConfig,
    masks: Sequence[str],
    pad_value: int,
    bitmap: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    words = _tokenize(batch["text"])
    hashes = words.hashes()
    passthrough = batch.drop_columns("text")
    for mask in masks:
        n_starts = max(len(hashes) - len(mask) + 1, 0)
        selected_hashes = [
            hashes[offset : offset + n_starts]
            for offset, bit in enumerate(mask)
            if bit == "1"
        ]
        seeds = reduce(
            batches.extend_hash, selected_hashes, np.array([int(mask, 2)], np.uint64)
        ).view(np.int64)
        if bitmap is None:
            candidates = np.arange(n_starts)
        else:
            blocks = bitmap.take(seeds >> 6 & len(bitmap) - 1)
            candidates = np.flatnonzero(blocks)
            for shift in _BIT_PICKERS:
                candidates = candidates[
                    blocks[candidates] >> (seeds[candidates] >> shift & 63) & 1 == 1
                ]
        text_ends = words.bounds[
            np.searchsorted(words.bounds, candidates, side="right")
        ]
        candidates = candidates[candidates + len(mask) <= text_ends]

        for batch_start in range(0, len(candidates), _SEEDS_PER_BATCH):
            starts = candidates[batch_start : batch_start + _SEEDS_PER_BATCH]
            row_idx = np.searchsorted(words.bounds, starts, side="right") - 1
            begin = words.bounds[row_idx]
            end = words.bounds[row_idx + 1]
            context_idx = starts[:, None] + np.arange(-overlap.lead, overlap.window)
            in_bounds = (begin[:, None] <= context_idx) & (context_idx < end[:, None])
            contexts = np.where(
                in_bounds,
                hashes.view(np.int64).take(context_idx, mode="clip"),
                pad_value,
            )
            seed_cols = {
                "seed": seeds[starts],
                "position": starts - begin,
                "span": np.full(len(starts), len(mask)),
                "context": batches.list_array(
                    contexts.ravel(), np.arange(len(starts) + 1) * context_idx.shape[1]
                ),
            }
            yield pa.record_batch(
                {
                    name: passthrough[name].take(row_idx)
                    for name in passthrough.schema.names
                }
                | seed_cols
            )


def _tokenize(texts: pa.Array) -> batches.TokenizedTexts:
    data, _ = batches.unpack(texts)
    # Skip the regex when possible: unspaced scripts have UTF-8 lead bytes >= 0xE0, but never 0xE2 (typographic punctuation).
    if np.any(data[data >= 0xE0] != 0xE2):
        texts = pc.replace_substring_regex(texts, _UNSPACED_CHARACTER, r" \0 ")
    return batches.TokenizedTexts.from_lists(
        pc.utf8_split_whitespace(texts), _normalize_words
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    lowered = pc.utf8_lower(words)
    # Most words are alphanumeric, so run the expensive regex only on the rest.
    needs_stripping = pc.invert(pc.utf8_is_alnum(lowered))
    stripped = pc.replace_substring_regex(
        lowered.filter(needs_stripping), r"[^\pL\pM\pN]+", ""
    )
    return pc.replace_with_mask(lowered, needs_stripping, stripped)
