"""Tests for the built-in queries on a generated corpus and on empty tables."""

from __future__ import annotations

import hashlib
import html
import inspect
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from panelwash.llm import bpe, queries, token_counts
from tests.compare import assert_rows, assert_same_table, run_sql

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if name[0] != "_"
]
QUERIES = [query for query in QUERIES if query.__module__ == queries.__name__]


@pytest.fixture(scope="module")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, corpus) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in (
        "documents.parquet",
        "labels.parquet",
        "pages.parquet",
        "benchmark.parquet",
    ):
        pq.write_table(
            pq.read_schema(Path(corpus, name)).empty_table(), corpus_dir / name
        )
    return str(corpus_dir)


def join_result_with_table(table_name: str, query, spark, corpus: str) -> pd.DataFrame:
    result = query(spark, corpus).toArrow().to_pandas()
    return result.merge(
        pd.read_parquet(f"{corpus}/{table_name}.parquet"), validate="1:1"
    )


def assign_folds(df: pd.DataFrame, n_folds: int) -> pd.Series:
    return df.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "name", ["judge_quality", "group_near_duplicates", "resample_towards_benchmark"]
)
def test_query_matches_reference_sql(spark, corpus, name):
    expected = run_sql(getattr(queries, f"{name.upper()}_SQL"), corpus)
    assert_same_table(getattr(queries, name)(spark, corpus).toArrow(), expected)


def test_token_digests(spark, corpus):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)
    )
    for row in join_result_with_table(
        "documents", queries.tokenize, spark, corpus
    ).itertuples():
        ids = np.array(tokenizer.encode(row.text).ids, "<u4")
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_token_counts(spark, corpus):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], token_counts.DEFAULT_FILE)
    )
    docs = pd.read_parquet(f"{corpus}/documents.parquet")
    sizes = [
        (row.doc_id, len(row.text.encode()), len(tokenizer.encode(row.text)))
        for row in docs.itertuples()
    ]
    assert_rows(
        queries.count_tokens(spark, corpus), [(*row, row[-1] > 2048) for row in sizes]
    )


def test_predicts_held_out_quality_labels(spark, corpus):
    df = join_result_with_table("labels", queries.classify_quality, spark, corpus)
    assert df.held_out.equals(assign_folds(df, 5) == 0)
    assert (df.predicted == df.quality)[df.held_out].mean() >= 0.97


def test_predicts_language_of_held_out_documents(spark, corpus):
    df = join_result_with_table("documents", queries.identify_languages, spark, corpus)
    assert df.held_out.equals(assign_folds(df, 4) == 2)
    assert (df.lang_pred == df.lang)[df.held_out].mean() >= 0.99


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, corpus
):
    df = join_result_with_table(
        "documents", queries.score_with_language_model, spark, corpus
    )
    assert df.held_out.equals(assign_folds(df, 7) == 2)
    assert set(df.train_tokens) == {df.n_tokens[~df.held_out].sum()}
    assert df.score[df.held_out].sum() > df.base_score[df.held_out].sum()


def test_extracted_main_text_matches_article_element(spark, corpus):
    for row in join_result_with_table(
        "pages", queries.extract_main_text, spark, corpus
    ).itertuples():
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        assert (row.text, row.n_chars) == (
            " ".join(html.unescape(article).split()),
            len(row.text),
        )


def test_detects_license_notices(spark, corpus):
    df = join_result_with_table("documents", queries.scan_licenses, spark, corpus)
    assert df.has_license.any()
    assert df.has_license.equals(
        df.text.str.contains("icensed under|MIT License|All rights reserved")
    )


def test_flags_documents_containing_benchmark_items(spark, corpus):
    df = join_result_with_table(
        "documents", queries.flag_benchmark_overlap, spark, corpus
    )
    items = [
        " ".join(text.split())
        for text in pd.read_parquet(f"{corpus}/benchmark.parquet").text
    ]
    contains_item = (
        df.text.str.split()
        .str.join(" ")
        .map(lambda text: any(item in text for item in items))
    )
    assert contains_item.any() and df.contaminated.equals(contains_item)
