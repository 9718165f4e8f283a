"""Tests for quality metrics, quantile sketches and adaptive thresholds. Low-quality text is synthetic."""

from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pytest

from panelwash.llm import quality_rules, quantile_sketch, queries
from panelwash.sources.tables import create_small_table
from tests.compare import assert_rows, assert_same_table
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from tests.plans import get_physical_plan


def insert_symbols(text: str) -> str:
    return text.replace(" ", "<> ", 30)


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (doc_id, generate_text(doc_id, 120), "north", "web") for doc_id in range(60)
    ]
    rows += [
        (doc_id, insert_symbols(generate_text(doc_id, 120)), "north", "code")
        for doc_id in range(100, 160)
    ]
    rows += [
        (doc_id, generate_text(doc_id, 120, "south"), "south", f"site {doc_id}")
        for doc_id in range(200, 260)
    ]
    rows += [
        (900, insert_symbols(generate_text(900, 120)), "north", "web"),
        (901, insert_symbols(generate_text(901, 120, "south")), "south", "a new site"),
        (902, generate_text(902, 120).replace(" ", "x" * 20 + " "), "north", "web"),
        (903, " ".join(generate_text(903, 20).replace(" ", "")), "north", "web"),
    ]
    return create_documents_df(spark, rows + make_edge_case_rows())


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c a b c d\n\nx #<\n \nx #<\nx #< ",
        "a a a a",
        "é😀 b\x0bc",
        "a b a b",
        "A b c a b c",
        None,
    ]
    metrics_df = quality_rules.compute_metrics(
        create_documents_df(spark, enumerate(texts))
    )
    counts_df = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    expected = [
        (13, 16, 6, 1, 12),
        (4, 4, 0, 0, 4),
        (2, 5, 0, 0, 0),
        (4, 4, 0, 0, 0),
        (6, 6, 0, 0, 0),
        (0, 0, 0, 0, 0),
    ]
    assert_rows(counts_df, [(doc_id, *row) for doc_id, row in enumerate(expected)])
    assert not {"Exchange", "Python"} & set(
        get_physical_plan(metrics_df).replace("ArrowEval", "").split()
    )


def test_metrics_match_python_reference(corpus):
    def compute_expected(text: str) -> tuple:
        words = [word.decode() for word in text.encode().split()]
        lines = [line for line in text.encode().split(b"\n") if line.split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
        n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
            words
        ) < 50 or 2 * len(repeated) > len(words)
        return (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated),
            failed,
        )

    metrics_df = quality_rules.compute_metrics(corpus).drop(
        "lang", "source", "row_key", "n_lines"
    )
    assert_rows(
        metrics_df,
        [(row.doc_id, *compute_expected(row.text or "")) for row in corpus.collect()],
    )


def test_base_thresholds_are_inclusive(spark):
    def make_text(n_unique: int, n_repeated: int) -> str:
        return " ".join([*map(str, range(n_unique)), *["again"] * n_repeated])

    metrics_df = quality_rules.compute_metrics(
        create_documents_df(
            spark, enumerate([make_text(25, 25), make_text(49, 0), make_text(25, 26)])
        )
    )
    assert_rows(
        metrics_df.select("doc_id", "base_failed"), [(0, False), (1, True), (2, True)]
    )


def test_merged_sketches_match_full_sketch_and_stay_within_error_bound(spark):
    values = np.concatenate(
        [np.zeros(300), np.random.default_rng(0).lognormal(0, 3, 2700)]
    )
    df = create_small_table(
        spark,
        [(0, n % 7, value) for n, value in enumerate(values)],
        "key int, part int, value double",
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketch(df, ["key", "part"], "value"), ["key"]
    )
    assert_rows(merged_df, quantile_sketch.build_sketch(df, ["key"], "value").collect())
    probabilities = {"low": 0.05, "median": 0.5, "high": 0.99, "top": 1.0}
    _, n, *estimates = quantile_sketch.quantiles(
        merged_df, ["key"], probabilities
    ).first()
    assert n == len(values)
    assert estimates == pytest.approx(
        np.quantile(values, list(probabilities.values()), method="lower"), rel=0.01
    )


def test_thresholds_adapt_per_source_and_fall_back_to_language(corpus):
    verdicts = quality_rules.evaluate_quality(corpus).toArrow()
    rejected = {
        row["doc_id"]: row["outside"] for row in verdicts.to_pylist() if not row["kept"]
    }
    assert rejected.keys() == {900, 901, 902, 903, *range(1000, 1006)}
    assert [rejected[doc_id] for doc_id in (900, 901, 902)] == [
        "symbols_per_word",
        "symbols_per_word",
        "word_length",
    ]
    with duckdb.connect() as connection:
        connection.register(
            "documents", corpus.select("doc_id", "text", "lang", "source").toArrow()
        )
        assert_same_table(
            verdicts, connection.sql(queries.JUDGE_QUALITY_SQL).to_arrow_table()
        )


def test_filter_preserves_full_rows_with_broadcast_disabled(corpus, without_broadcasts):
    filtered_df = quality_rules.keep_good(corpus)
    assert_same_table(
        filtered_df.toArrow(),
        corpus.where("doc_id IS NULL OR doc_id NOT BETWEEN 900 AND 1005").toArrow(),
    )
