"""From raw documents to token ids: quality rules, language filter, near-deduplication, decontamination and BPE.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables, and fits any
statistics it needs on its own input. Filters return the retained rows with all columns unchanged, including extra
ones. Any column may be null, texts are never truncated, and empty input produces empty output.
No stage leaves the caller's session configuration modified.
"""

from __future__ import annotations

import argparse
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from panelwash.llm import (
    bpe,
    decontamination,
    language_id,
    near_duplicates,
    quality_rules,
)
from panelwash.session import build_session, with_session_settings
from panelwash.sources.scratch import discarding_intermediates, new_scratch_path
from panelwash.sources.tables import load_table

# Each Arrow batch is copied several times outside the JVM heap, so Spark's 64 MB default adds up across stages.
ARROW_BATCH_BYTES = 4 * 2**20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, and outliers for their language and source.

    Duplicate rows are kept or dropped together, and values exactly on a threshold are kept.
    """
    return quality_rules.keep_good(docs)


def filter_by_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep texts where one of ``languages`` (default: any language in the corpus) has a probability above 0.5.

    The prediction uses only the text, so a null or incorrect ``lang`` does not cause a row to be dropped.
    Duplicate rows are kept or dropped together.
    """
    docs = _with_small_arrow_batches(docs)
    return language_id.fit(docs).keep_identified(docs, languages=languages)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster connected by 80% similarity of five-word shingles.

    Exact duplicate rows also form a cluster. Null and empty texts never match and are always kept.
    """
    return near_duplicates.deduplicate(_with_small_arrow_batches(docs))


def drop_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a passage from the ``benchmark`` table, including matches of exactly the minimum length.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    docs = _with_small_arrow_batches(docs)
    return decontamination.remove_contaminated(
        docs, load_table(docs.sparkSession, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``lossless`` (whether the ids decode to the text) per row.

    Null text is treated as empty. Duplicate rows are encoded identically, and tied merges are applied leftmost first.
    """
    return bpe.round_trip(
        _with_small_arrow_batches(docs), bpe.Vocabulary.from_file()
    ).drop("decoded")


def _with_small_arrow_batches(docs: DataFrame) -> DataFrame:
    return with_session_settings(docs, {ARROW_BATCH_SETTING: str(ARROW_BATCH_BYTES)})


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_overlap),
    ("bpe", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, languages: Collection[str] | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, optionally keeping only the given languages.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so losing an executor
    only reruns tasks of the current stage. These files are kept until the application exits.
    """
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        stage_kwargs = {"languages": languages} if stage is filter_by_language else {}
        with discarding_intermediates():
            result = stage(spark, docs, sf_dir, **stage_kwargs)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenize a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the token ids, as Parquet; it must not exist yet"
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--languages",
        nargs="+",
        metavar="LANG",
        help="keep only texts identified as one of these",
    )
    args = parser.parse_args()
    run(build_session(args.master), args.data_dir, args.languages).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
