"""Tests for the corpus pipeline, using a synthetic corpus that triggers every filter."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from panelwash.sources.tables import create_small_table
from tests.compare import assert_rows
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    replace_words,
)

BENCHMARK_ITEM = generate_text("item", 30, "south")
CLEAN_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 150, lang), lang)
    for doc_id, lang in enumerate(list(SYLLABLES) * 20)
]
LATIN_TO_GREEK = {
    letter: letter - ord("a") + ord("α") for letter in range(ord("a"), ord("z"))
} | {ord("å"): "ω"}


def write_corpus(spark, data_dir, rows) -> str:
    create_documents_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    create_small_table(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


@pytest.fixture
def stage_inputs(monkeypatch) -> list:
    """Capture the input DataFrame of each pipeline stage."""
    captured = []

    def spy_on(stage):
        return lambda spark, docs_df, data_dir: captured.append(docs_df) or stage(
            spark, docs_df, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return captured


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, stage_inputs):
    bad_rows = [
        (100, generate_text(100, 150).replace(" ", "### ")),
        (101, generate_text(101, 150).translate(LATIN_TO_GREEK), None),
        (102, CLEAN_DOCUMENTS[0][1]),
        (103, replace_words(CLEAN_DOCUMENTS[3][1], [70])),
        (
            104,
            f"{generate_text(104, 150)} {replace_words(BENCHMARK_ITEM, [7, 14, 21])}",
        ),
    ]
    result_df = corpus_pipeline.run(
        spark,
        write_corpus(
            spark, tmp_path, CLEAN_DOCUMENTS + bad_rows + make_edge_case_rows()
        ),
    )

    ids_by_stage = [
        {row.doc_id for row in docs_df.select("doc_id").collect()}
        for docs_df in stage_inputs
    ]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [{100, *range(1000, 1006)}, {101}, {102, 103}, {104}]
    assert all(docs_df.dtypes == stage_inputs[0].dtypes for docs_df in stage_inputs)
    expected_ids = [*range(len(CLEAN_DOCUMENTS)), 1006, 1007, 1008, 1008, None]
    assert_rows(
        result_df.select("doc_id", "lossless"),
        [(doc_id, True) for doc_id in expected_ids],
    )


@pytest.mark.parametrize(
    ("name", "removed"), [("near_dedup", [1007]), ("decontamination", []), ("bpe", [])]
)
def test_downstream_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, set_conf, name, removed
):
    set_conf(corpus_pipeline.ARROW_BATCH_SETTING, "64m")
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark,
        create_documents_df(spark, make_edge_case_rows()),
        write_corpus(spark, tmp_path, []),
    )
    expected_counts = Counter(row[0] for row in make_edge_case_rows()) - Counter(
        removed
    )
    assert_rows(
        result_df.select("doc_id"), [(doc_id,) for doc_id in expected_counts.elements()]
    )
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING) == "64m"
    assert (
        int(result_df.sparkSession.conf.get(corpus_pipeline.ARROW_BATCH_SETTING))
        == corpus_pipeline.ARROW_BATCH_BYTES
    )


def test_keeps_only_selected_languages_with_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1:2])
    unambiguous = [row for row in make_edge_case_rows() if row[0] not in (1003, 1005)]
    result_df = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, CLEAN_DOCUMENTS + unambiguous),
        languages=["south", "east"],
    )
    assert_rows(
        result_df.select("doc_id"),
        [(doc_id,) for doc_id, _, lang in CLEAN_DOCUMENTS if lang != "north"],
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "token_ids", "lossless"]
        and result_df.collect() == []
    )


def test_run_preserves_session_arrow_batch_size(spark, tmp_path, set_conf, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    set_conf(corpus_pipeline.ARROW_BATCH_SETTING, "48m")
    corpus_pipeline.run(spark, write_corpus(spark, tmp_path, CLEAN_DOCUMENTS[:1]))
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING) == "48m"
