"""Tests for importance resampling against a brute-force reference on synthetic text."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelwash.llm import importance, radix_sort
from panelwash.llm.importance import ResamplingConfig
from panelwash.sources.tables import create_small_table
from tests.compare import assert_rows
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text


def brute_force_importance(
    rows: list[tuple], target_texts: list[str | None], config: ResamplingConfig
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        ngrams = [
            words[i : i + n]
            for n in range(1, config.max_ngram + 1)
            for i in range(len(words) - n + 1)
        ]
        return [
            zlib.crc32(" ".join(ngram).encode()) % config.n_buckets for ngram in ngrams
        ]

    features = [hash_ngrams(row[1]) for row in rows]
    source_counts = Counter(b for buckets in features for b in buckets)
    target_counts = Counter(b for text in target_texts for b in hash_ngrams(text))
    source_total = source_counts.total() + config.n_buckets
    target_total = target_counts.total() + config.n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored = []
    for (doc_id, *_), buckets in zip(rows, features):
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        id_hash = int(
            hashlib.sha256(
                f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append((doc_id, len(buckets), weight, weight + gumbel_noise))
    eligible = [
        i for i, row in enumerate(rows) if len(tokenize(row[1])) >= config.min_words
    ]
    eligible.sort(key=lambda i: (-scored[i][3], rows[i][0] is None, rows[i][0]))
    ranks = {
        i: rank
        for rank, i in enumerate(eligible[: len(eligible) * config.percent // 100], 1)
    }
    return [(*row, ranks.get(i)) for i, row in enumerate(scored)]


@pytest.mark.parametrize(
    "settings",
    [ResamplingConfig(), ResamplingConfig(3, 97, 0, 100, 7)],
    ids=["words", "all by trigrams"],
)
def test_weights_scores_and_ranks_match_brute_force(spark, settings):
    rows = [
        (
            doc_id,
            generate_text(doc_id, doc_id % 60, ("north", "south")[doc_id % 2]).title(),
        )
        for doc_id in range(-20, 200)
    ]
    rows += [(300, "a_b-C[d]`e{f}@9:Z/É"), *make_edge_case_rows()]
    target_texts = [
        None,
        "",
        *(generate_text(("target", i), 80, "south") for i in range(9)),
    ]
    ranked_df = importance.rank_documents(
        create_documents_df(spark, rows),
        create_documents_df(spark, enumerate(target_texts)),
        settings,
    )
    assert_rows(ranked_df, brute_force_importance(rows, target_texts, settings))


def test_sample_favors_target_distribution_and_preserves_columns(spark):
    docs_df = create_documents_df(
        spark,
        [
            (n, generate_text(n, 60, lang), lang)
            for n, lang in enumerate(["north", "south"] * 200)
        ],
    )
    sampled_df = importance.filter_sampled(
        docs_df,
        create_documents_df(spark, [(0, generate_text("target", 30_000, "south"))]),
    )
    lang_counts = Counter(row.lang for row in sampled_df.collect())
    assert (
        sampled_df.columns == docs_df.columns
        and lang_counts.total() == 40
        and lang_counts["south"] > 2 * lang_counts["north"]
    )


@pytest.mark.parametrize(
    ("firsts", "seconds"),
    [
        ([None, -3, 0, 0, 0, 70], [None, *range(-200, 200, 7)]),
        ([5], [-(2**63), -1, 0, 2**40, 2**63 - 1]),
        ([5], [5]),
    ],
    ids=["nulls and ties", "full range", "one key"],
)
def test_radix_sort_is_stable_across_blocks(spark, monkeypatch, firsts, seconds):
    monkeypatch.setattr(radix_sort, "BLOCK_ROWS", 16)
    rng = random.Random(1)
    rows = [
        (position, rng.choice(firsts), rng.choice(seconds)) for position in range(300)
    ]
    df = create_small_table(spark, rows, "position long, key int, digit long").coalesce(
        3
    )
    ranked_df = radix_sort.with_rank(df, [radix_sort.descending("key"), F.col("digit")])
    rows.sort(
        key=lambda row: (row[1] is None, -(row[1] or 0), row[2] is None, row[2] or 0)
    )
    assert_rows(ranked_df, [(*row, rank) for rank, row in enumerate(rows, 1)])
