"""Predefined ``(spark, data_dir)`` queries that apply each corpus operator to a full table.

``data_dir`` contains the ``documents``, ``labels``, ``pages`` and ``benchmark`` tables. Queries that train a model
hold out a fixed fold of the documents and flag it in the output for evaluation.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.llm import (
    bpe,
    decontamination,
    html_text,
    importance,
    language_id,
    language_model,
    licenses,
    near_duplicates,
    quality_classifier,
    quality_rules,
    token_counts,
    url_filter,
)
from panelwash.llm.odd_sketches import SimilarityConfig
from panelwash.llm.quality_rules import SYMBOL_PATTERN, WORD_PATTERN
from panelwash.llm.quantile_sketch import GROWTH
from panelwash.llm.url_filter import ALLOW, BLOCK, Rule
from panelwash.sources.tables import load_table

MIN_QUALITY_SCORE = 0.3
CONTEXT_TOKENS = 2048

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check it against the base rules and its group's adaptive thresholds."""
    return quality_rules.evaluate_quality(load_table(spark, data_dir, "documents"))


_SIGNALS = quality_rules.QualityRules().signals
_SIGNAL_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT serial, lang, source, base_failed, {index} AS place, '{signal.name}' AS signal,
               {signal.numerator} / nullif({signal.denominator}, 0) AS value,
               {signal.min_spread}::double AS min_spread, {signal.two_sided} AS two_sided FROM counted"""
    for index, signal in enumerate(_SIGNALS)
)

JUDGE_QUALITY_SQL = f"""
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, lang, source, body, regexp_extract_all(body, '{WORD_PATTERN}') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '{WORD_PATTERN}')) AS lines
    FROM (SELECT doc_id, lang, source, coalesce(text, '') AS body FROM documents)
), windows AS (
    SELECT serial, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS three_words
    FROM (SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
    WINDOW onward AS (PARTITION BY serial ORDER BY place)
), repeats AS (
    SELECT serial, count(DISTINCT place + step) AS n_covered
    FROM (FROM windows QUALIFY count(three_words) OVER (PARTITION BY serial, three_words) > 1), range(3) AS steps(step)
    GROUP BY serial
), counted AS MATERIALIZED (
    SELECT serial, doc_id, lang, source, len(words) AS n_words, len(lines) AS n_lines,
           length(coalesce(array_to_string(words, ''), '')) AS word_chars,
           len(regexp_extract_all(body, '{SYMBOL_PATTERN}')) AS n_symbols, n_lines - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM parts LEFT JOIN repeats USING (serial)
), scoped AS (
    SELECT *, [[lang, source], [lang], []][breadth] AS scope,
           if(value > 0, 2 * pow({GROWTH}e0, ceil(ln(value) / ln({GROWTH}e0))) / ({GROWTH}e0 + 1), 0) AS rounded
    FROM ({_SIGNAL_VALUES_SQL}), range(1, 4) AS breadths(breadth)
), quartiles AS (
    SELECT scope, signal, ordered[1 + (len(ordered) - 1) // 4] AS q1, ordered[1 + 3 * (len(ordered) - 1) // 4] AS q3
    FROM (SELECT scope, signal, list_sort(list(rounded)) AS ordered FROM scoped WHERE NOT base_failed GROUP BY ALL)
    WHERE len(ordered) >= 50 OR len(scope) = 0
), tested AS (
    SELECT serial, place, signal, 5 * greatest(q3 - q1, min_spread) AS margin,
           value > q3 + margin OR (two_sided AND value < q1 - margin) AS beyond
    FROM scoped JOIN quartiles USING (scope, signal)
    WHERE NOT base_failed QUALIFY breadth = min(breadth) OVER (PARTITION BY serial)
), failures AS (
    SELECT serial, string_agg(signal, ',' ORDER BY place) AS names FROM tested WHERE beyond GROUP BY serial
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND names IS NULL AS kept, coalesce(names, '') AS outside
FROM counted LEFT JOIN failures USING (serial)"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of the token ids and the decoded text."""
    encoded_df = bpe.round_trip(
        load_table(spark, data_dir, "documents"),
        bpe.Vocabulary.from_file(),
        packed=True,
    )
    digests = [
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return encoded_df.select("doc_id", "n_tokens", *digests)


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out one of five folds from training."""
    docs_df = load_table(spark, data_dir, "documents")
    held_out = _is_in_fold(folds=5, fold=0)
    model = quality_classifier.fit(
        docs_df, load_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return model.score(docs_df).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and compute its length in code points."""
    extracted_df = html_text.extract(
        load_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model, holding out one of seven folds from training."""
    held_out = _is_in_fold(folds=7, fold=2)
    model = language_model.fit(
        load_table(spark, data_dir, "documents"), training=~held_out
    )
    train_tokens = F.lit(model.n_train_tokens).cast("long").alias("train_tokens")
    columns = [
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    ]
    return model.scores().select(*columns)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, with the position and template coverage of every match."""
    scanned_df = licenses.scan(load_table(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id", (F.size("matches") > 0).alias("has_license"), "licenses", "matches"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with at least 85% Jaccard similarity on 3-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicates.find_duplicate_groups(
        load_table(spark, data_dir, "documents"), similarity
    )


GROUP_NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, holding out one of four folds from training."""
    docs_df = load_table(spark, data_dir, "documents")
    held_out = _is_in_fold(folds=4, fold=2)
    predictions_df = language_id.fit(docs_df.where(~held_out)).predict(docs_df)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def flag_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, verbatim or with a few words replaced."""
    docs_df, benchmark_df = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs_df, benchmark_df)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the spam rate of its path template."""
    return url_filter.classify_urls(
        load_table(spark, data_dir, "pages"),
        URL_RULES,
        url_filter.looks_like_spam(F.col("html")),
    )


def resample_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's importance weight for the benchmark word distribution and its rank in a 10% sample."""
    return importance.rank_documents(
        *(load_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


RESAMPLE_TOWARDS_BENCHMARK_SQL = rf"""
WITH features AS MATERIALIZED (
    SELECT doc_id, in_target, unnest(regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
                                                        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT doc_id, text, false AS in_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark)
), bit_strings AS (
    SELECT word, encode(word)::BIT AS bits FROM (SELECT DISTINCT word FROM features)
), buckets AS MATERIALIZED (
    -- CRC-32, bit by bit from the lowest of each byte
    SELECT word, xor(4294967295, list_reduce(
        [4294967295] || list_transform(range(bit_length(bits)), lambda n: get_bit(bits, xor(n, 7)::INT)),
        lambda crc, next_bit: xor(crc >> 1, (xor(crc, next_bit) & 1) * 3988292384))) % 10000 AS bucket
    FROM bit_strings
), gains AS (
    SELECT bucket,
           floor(1000 * ln((t + 1e0) * (sum(s) OVER () + 10000) / ((s + 1e0) * (sum(t) OVER () + 10000)))) AS gain
    FROM (SELECT bucket, count_if(NOT in_target) AS s, count_if(in_target) AS t
          FROM features JOIN buckets USING (word) GROUP BY bucket)
), scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(avg(gain)), 0)::BIGINT AS weight,
           weight + floor(-1000 * ln(-ln((('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5e0) / 2 ** 32))) AS score
    FROM documents LEFT JOIN (features JOIN buckets USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
)
SELECT doc_id, n_features, weight, score::BIGINT AS score,
       if(n_features >= 20 AND place <= n_alike * 10 // 100, place, NULL) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY n_features >= 20 ORDER BY score DESC, doc_id) AS place,
             count(*) OVER (PARTITION BY n_features >= 20) AS n_alike FROM scored)"""


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed ``CONTEXT_TOKENS``."""
    counts_df = token_counts.count_tokens(load_table(spark, data_dir, "documents"))
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def _is_in_fold(folds: int, fold: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` cast to a string. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
