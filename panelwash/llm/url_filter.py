"""URL filtering with explicit rules and a learned tree of path templates, using only built-in Spark functions.

Each host's paths form a tree, which is generalised top-down to any depth:

1. Numbers and long hexadecimal ids are replaced with ``{n}`` and ``{id}``.
2. Rare children of a high-fanout node are treated as values of a variable and collapsed into one wildcard, ``*``.
3. Labelled siblings whose bad-URL rate does not differ significantly from their parent's are merged into one branch.
   Those that do differ are merged with siblings of a similar rate, so a wildcard never hides a bad branch.

Merging branches also merges their subtrees. A template is rejected when its smoothed bad-label rate (``purity``) is
high, which also blocks its unlabelled URLs. All counts use partial aggregation, so a hot host is never concentrated in
one task. Non-branching levels are skipped, so the number of passes depends on a path's branch points, not its length.

For unlabelled data, :func:`looks_like_spam` derives a weak label from each page's HTML.

URLs that are null or lack ``://`` get an empty host and path. Paths may have any length. Duplicate rows are all counted
and get the same verdict. A purity equal to the threshold is rejected, and templates without labels are allowed. Empty
input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from panelwash.skew.joins import skew_aware_join, store

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HEX_ID = r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)\b"
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w{1,31}+;"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")

# Word count cap for the repetition check: past this length, even good text adds few distinct words.
_LONG_TEXT_WORDS = 5_000


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Thresholds for merging branches and rejecting templates."""

    min_fanout: int = (
        20  # at this fanout or above, children with at most 1/min_fanout of the URLs are rare
    )
    min_labels: int = 5  # minimum labels required to test a branch against its parent
    significance: float = (
        3.0  # z-score threshold for the difference between a branch's bad rate and its parent's
    )
    share_bands: int = (
        5  # number of bad-rate bins; significant siblings in the same bin are merged
    )
    prior_labels: float = (
        4.0  # pseudo-count, half of it bad, used to smooth each template's purity
    )
    min_purity: float = 0.8


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule] = (),
    is_bad: Column | None = None,
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each page.

    The longest matching rule applies, with ties broken by rule order. If none matches, the template sets the verdict.
    ``is_bad`` is the page's label. Where it is null, the matching rule's verdict is used as the label.
    """
    label = F.lit(None) if is_bad is None else is_bad
    urls_df = _apply_rules(
        pages_df.select(
            "page_id",
            *_parse_host_and_path("url"),
            label.cast("boolean").alias("is_bad"),
        ),
        rules,
    )
    urls_df = urls_df.withColumn(
        "is_bad", F.coalesce("is_bad", F.col("ruling") == BLOCK)
    )
    urls_df = store(urls_df.withColumn("shape", _url_shape())).rows

    scored_df = skew_aware_join(
        urls_df, store(_infer_templates(urls_df, config)), "shape", "left"
    )
    is_rejected = (F.col("n_labelled") > 0) & (F.col("purity") >= config.min_purity)
    verdict = F.coalesce("ruling", F.when(is_rejected, BLOCK).otherwise(ALLOW)).alias(
        "verdict"
    )
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict, "template", "purity"
    )


def looks_like_spam(
    html: Column,
    min_chars: int = 250,
    max_symbol_ratio: float = 0.03,
    min_distinct_ratio: float = 0.1,
) -> Column:
    """Return a weak spam label: true if the visible text is very short, symbol-heavy or repetitive. Null for null HTML."""

    def is_spam_text(text: Column) -> Column:
        words = F.split(text, r"\s+")
        n_chars, n_symbols = F.length(F.array_join(words, " ")), F.regexp_count(
            text, F.lit("[#*$%|]")
        )
        n_words = F.least(F.size(words), F.lit(_LONG_TEXT_WORDS))
        is_repetitive = F.size(F.array_distinct(words)) < min_distinct_ratio * n_words
        return (
            (n_chars < min_chars)
            | (n_symbols > max_symbol_ratio * n_chars)
            | is_repetitive
        )

    # Wrap the text in a single-element array so that the markup is stripped only once.
    return F.when(
        html.isNotNull(),
        F.exists(F.array(F.regexp_replace(html, _MARKUP, " ")), is_spam_text),
    )


def _parse_host_and_path(url_col: str) -> list[Column]:
    host, path = (
        F.regexp_extract(F.concat_ws("", url_col), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return [
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _apply_rules(urls_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the longest matching rule's name (``rule``) and verdict (``ruling``). Both are null if no rule matches."""
    host, rule_names, verdicts = F.col("host"), [], []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
            "path"
        ).startswith(rule.path)
        rule_names.append(F.when(is_match, rule.host + rule.path))
        verdicts.append(F.when(is_match, rule.verdict))
    null_string = F.lit(None).cast("string")
    return urls_df.withColumns(
        {
            "rule": F.coalesce(*rule_names, null_string),
            "ruling": F.coalesce(*verdicts, null_string),
        }
    )


def _url_shape() -> Column:
    """Join the host and path segments with slashes, replacing numbers and hex ids in the path with placeholders."""
    normalised_path = F.regexp_replace(
        F.regexp_replace("path", _HEX_ID, "{id}"), "[0-9]+", "{n}"
    )
    return F.concat_ws("/", "host", F.array_remove(F.split(normalised_path, "/"), ""))


def _infer_templates(urls_df: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Map each ``shape`` to its ``template``, with the template's ``n_labelled`` and smoothed ``purity``."""
    counts = [F.count("*"), F.count("is_bad"), F.count_if("is_bad")]
    shapes_df = _assign_tree_nodes(
        urls_df.groupBy("shape").agg(
            *[count.alias(name) for count, name in zip(counts, _COUNT_COLUMNS)]
        ),
        config,
    )

    min_segment = F.min("segment")
    max_segment = F.max("segment")
    segment_range = F.concat(
        F.lit("{"), min_segment, F.lit(".."), max_segment, F.lit("}")
    )
    is_wildcard = F.some(F.array_contains("wildcards", F.col("level")))
    name = (
        F.when(is_wildcard, "*")
        .when(min_segment == max_segment, min_segment)
        .otherwise(segment_range)
    )
    levels_df = _group_by_level(shapes_df).agg(
        name.alias("name"), *[F.sum(count).alias(count) for count in _COUNT_COLUMNS[1:]]
    )
    templates_df = levels_df.groupBy("node").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("level", "name")))["name"], "/"
        ).alias("template"),
        F.first("n_labelled").alias("n_labelled"),
        (
            (F.first("n_bad") + config.prior_labels / 2)
            / (F.first("n_labelled") + config.prior_labels)
        ).alias("purity"),
    )
    return skew_aware_join(
        shapes_df.select("shape", "node"), store(templates_df), "node"
    ).drop("node")


def _assign_tree_nodes(shapes_df: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Add each shape's terminal ``node`` and the levels on its path that became ``wildcards``.

    Each shape starts at its host's root node and advances one branch point per iteration until none remain.
    """
    root_cols = {
        "node": _node_id(_segments()[0]),
        "depth": F.lit(0),
        "wildcards": F.array().cast("array<int>"),
    }
    active_df = store(shapes_df.withColumns(root_cols)).rows
    finished_dfs = []
    while (branch_levels := store(_find_next_branch_levels(active_df))).n_rows:
        joined_df = skew_aware_join(
            active_df, branch_levels, "node", "left"
        ).withColumn("segment", F.get(_segments(), "fork"))
        finished_dfs.append(
            joined_df.where(F.isnull("segment")).select(*active_df.columns)
        )
        active_df = store(
            _descend(joined_df.where(F.isnotnull("segment")), config)
        ).rows
    return reduce(DataFrame.unionByName, finished_dfs, active_df).withColumn(
        "node", _node_id("node", F.size(_segments()))
    )


def _find_next_branch_levels(shapes_df: DataFrame) -> DataFrame:
    """Find the first level below each node at which its shapes have different segments. Nodes with none are omitted."""
    levels_df = _group_by_level(shapes_df, F.col("level") > F.col("depth")).agg(
        (F.min("segment") < F.max("segment")).alias("forks")
    )
    return levels_df.where("forks").groupBy("node").agg(F.min("level").alias("fork"))


def _group_by_level(
    shapes_df: DataFrame, condition: Column | str = "true"
) -> GroupedData:
    segments_df = shapes_df.select(
        "*", F.posexplode(_segments()).alias("level", "segment")
    )
    return segments_df.where(condition).groupBy("node", "level")


def _descend(shapes_df: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Advance each shape to the (possibly merged) child node for its ``segment`` at the ``fork`` level."""
    branches_df = store(
        shapes_df.groupBy("node", "segment").agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )
    ).rows
    parents_df = branches_df.groupBy("node").agg(
        F.count("*").alias("fanout"),
        F.sum("n_urls").alias("parent_urls"),
        F.try_divide(F.sum("n_bad"), F.sum("n_labelled")).alias("parent_share"),
    )
    merge_keys_df = skew_aware_join(branches_df, store(parents_df), "node").select(
        "node", "segment", _branch_merge_key(config).alias("kind")
    )
    wildcards = F.when(
        F.col("kind") == "*", F.array_append("wildcards", F.col("fork"))
    ).otherwise(F.col("wildcards"))
    child_cols = (
        _node_id("node", "kind").alias("node"),
        F.col("fork").alias("depth"),
        wildcards.alias("wildcards"),
    )
    return skew_aware_join(shapes_df, store(merge_keys_df), ["node", "segment"]).select(
        "shape", *_COUNT_COLUMNS, *child_cols
    )


def _branch_merge_key(config: TemplateTreeConfig) -> Column:
    """Build the merge key for a branch. Siblings with the same key are merged."""
    n_labelled = F.col("n_labelled")
    parent_rate = F.col("parent_share")
    bad_rate = F.try_divide("n_bad", n_labelled)
    has_enough_labels = n_labelled >= config.min_labels
    is_significant = n_labelled * F.pow(
        bad_rate - parent_rate, 2
    ) > config.significance**2 * parent_rate * (1 - parent_rate)
    rate_bin = F.least(
        F.floor(bad_rate * config.share_bands), F.lit(config.share_bands - 1)
    )
    is_rare = (F.col("fanout") >= config.min_fanout) & (
        F.col("n_urls") * config.min_fanout <= F.col("parent_urls")
    )
    return (
        F.when(has_enough_labels & is_significant, F.concat(F.lit("band "), rate_bin))
        .when(is_rare, "*")
        .when(has_enough_labels, "like its parent")
        .otherwise(F.concat(F.lit("only "), "segment"))
    )


def _segments() -> Column:
    """Split ``shape`` into the host (level 0) followed by the path segments."""
    return F.split("shape", "/")


def _node_id(*parts: Column | str) -> Column:
    return F.md5(F.concat_ws("/", *parts))
