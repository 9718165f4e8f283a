"""Quality rules with adaptive thresholds per language and source, using only built-in Spark functions.

Typical values vary between groups: German words are long, and programming forums contain many symbols. Each signal
therefore gets a quantile sketch per language and source, and a document fails if it is an outlier within its group.

A word is a run of characters other than ASCII whitespace. A null or empty text has no words and fails the base rules.
Texts are never truncated. A null language or source forms its own group. Duplicate rows are all counted and get the
same result, thresholds are inclusive, and an empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.llm import quantile_sketch
from panelwash.llm.row_keys import filter_by_keys, row_key
from panelwash.skew.joins import skew_aware_join, store

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

_INPUT_COLUMNS = ("text", "lang", "source")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts that is checked for high outliers, and also for low outliers if ``two_sided``.

    ``min_spread`` is a lower bound on the interquartile range. Without it, in a group where most documents have no
    symbols, every document containing one would be rejected.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null if the denominator is zero."""
        return F.try_divide(self.numerator, self.denominator)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the fixed base rules and the adaptive thresholds.

    Thresholds lie ``reach`` interquartile ranges outside the quartiles. If fewer than ``min_documents`` documents of a
    language and source pass the base rules, the group falls back to the thresholds of its language, then of the corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 5.0
    min_documents: int = 50
    signals: tuple[Signal, ...] = (
        Signal("word_length", "word_chars", "n_words", 0.25, two_sided=True),
        Signal("symbols_per_word", "n_symbols", "n_words", 0.02),
        Signal("dup_line_share", "n_dup_lines", "n_lines", 0.08),
        Signal("repeat_share", "n_repeat_words", "n_words", 0.08),
    )


def compute_metrics(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute the counts used by the signals, and the ``base_failed`` flag, for each document.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words covered by any word trigram that occurs more than once in the text.
    """
    text = F.concat_ws("", "text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(tokenized: Column) -> Column:
        counts = {
            "n_words": F.size(tokenized.words),
            "word_chars": F.length(F.concat_ws("", tokenized.words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(tokenized.lines),
            "n_dup_lines": F.size(tokenized.lines)
            - F.size(F.array_distinct(tokenized.lines)),
            "n_repeat_words": _count_repeated_ngram_words(tokenized.words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        lines.alias("lines"),
    )
    metrics = docs.select(
        "doc_id",
        "lang",
        "source",
        row_key(*_INPUT_COLUMNS),
        F.inline(F.transform(F.array(tokenized), compute_counts)),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal`` from the documents that pass the base rules."""
    signal_cols = [signal.value().alias(signal.name) for signal in rules.signals]
    signal_values = metrics.where(~F.col("base_failed")).unpivot(
        ["lang", "source"], signal_cols, "signal", "value"
    )
    return quantile_sketch.build_sketch(
        signal_values, ["lang", "source", "signal"], "value"
    )


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the ``<signal>_min`` and ``<signal>_max`` thresholds per ``lang`` and ``source``.

    ``sketches`` may be a union of sketches from several ingestion batches, in which case they are merged.
    """
    scopes = F.array(
        _null_safe_join_key("lang", "source"),
        _null_safe_join_key("lang"),
        F.lit("corpus"),
    )
    scoped = sketches.select("*", F.posexplode(scopes).alias("breadth", "scope"))
    merged = quantile_sketch.merge(scoped, ["scope", "signal"])
    quartiles = quantile_sketch.quantiles(
        merged, ["scope", "signal"], {"q1": 0.25, "q3": 0.75}
    )
    eligible_quartiles = quartiles.where(
        (F.col("n") >= rules.min_documents) | (F.col("scope") == "corpus")
    )

    thresholds = {}
    for signal in rules.signals:
        margin = rules.reach * F.greatest(
            F.col("q3") - F.col("q1"), F.lit(signal.min_spread)
        )
        lower_bound = F.col("q1") - margin if signal.two_sided else F.lit(0.0)
        thresholds[f"{signal.name}_min"] = F.when(
            F.col("signal") == signal.name, lower_bound
        )
        thresholds[f"{signal.name}_max"] = F.when(
            F.col("signal") == signal.name, F.col("q3") + margin
        )
    scope_thresholds = store(
        eligible_quartiles.groupBy("scope").agg(
            *[F.max(threshold).alias(name) for name, threshold in thresholds.items()]
        )
    )

    candidates = skew_aware_join(
        scoped.select("lang", "source", "breadth", "scope").distinct(),
        scope_thresholds,
        "scope",
    )
    return candidates.groupBy("lang", "source").agg(
        *[F.min_by(name, "breadth").alias(name) for name in thresholds]
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each row of ``docs``.

    Returns ``doc_id``, the counts from :func:`compute_metrics`, ``base_failed``, ``kept`` and ``outside``. For a
    document that passes the base rules, ``outside`` is a comma-separated list of the signals that are out of range.
    """
    return _apply_rules(docs, rules).select(
        "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "outside"
    )


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`evaluate_quality` marks as ``kept``."""
    rejected_keys = store(
        _apply_rules(docs, rules).where(~F.col("kept")).select("row_key").distinct()
    )
    return filter_by_keys(docs, row_key(*_INPUT_COLUMNS), rejected_keys, "left_anti")


def _apply_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = store(compute_metrics(docs, rules)).rows
    group_thresholds = compute_thresholds(
        store(sketch_signals(metrics, rules)).rows, rules
    )
    thresholds = store(
        group_thresholds.withColumn(
            "scope", _null_safe_join_key("lang", "source")
        ).drop("lang", "source")
    )
    joined = skew_aware_join(
        metrics.withColumn("scope", _null_safe_join_key("lang", "source")),
        thresholds,
        "scope",
        "left",
    )
    violations = [
        F.when(
            ~signal.value().between(
                F.col(f"{signal.name}_min"), F.col(f"{signal.name}_max")
            ),
            signal.name,
        )
        for signal in rules.signals
    ]
    evaluated = joined.withColumn(
        "outside",
        F.when(F.col("base_failed"), "").otherwise(F.concat_ws(",", *violations)),
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.col("outside") == "")
    )


def _null_safe_join_key(*columns: str) -> Column:
    """Build a non-null composite join key that distinguishes a null value from any string."""
    return F.to_json(F.array(*[F.col(name).cast("string") for name in columns]))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting the trigrams by their 64-bit hash makes duplicates adjacent, in O(n log n) time and without a shuffle.
    """

    def hash_trigram(word: Column, start: Column) -> Column:
        return F.struct(
            F.xxhash64(word, words[start + 1], words[start + 2]).alias("key"),
            start.alias("start"),
        )

    def find_duplicates(sorted_trigrams: Column) -> Column:
        return F.filter(
            sorted_trigrams,
            lambda trigram, i: trigram.key.isin(
                F.get(sorted_trigrams, i - 1).key, F.get(sorted_trigrams, i + 1).key
            ),
        )

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    repeated_trigrams = _bind(
        F.sort_array(F.transform(start_words, hash_trigram)), find_duplicates
    )
    covered_positions = F.flatten(
        F.transform(
            repeated_trigrams,
            lambda trigram: F.array(
                trigram.start, trigram.start + 1, trigram.start + 2
            ),
        )
    )
    return F.size(F.array_distinct(covered_positions))


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]
