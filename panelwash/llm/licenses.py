"""Detect licenses in documents by aligning their text with templates using patience diff.

A regex prefilter skips documents that contain no template keyword. In the remaining documents, candidate spans are
aligned with each template. A span matches if the alignment covers enough of the template and contains no excluded
word, such as "Lesser" for the General Public License. Matching tolerates names, dates and small edits, and licenses
that are only mentioned inside a full license text are not reported. SPDX tags are also parsed. No shuffle is needed.

Words are case-insensitive alphanumeric sequences or version numbers. Overlapping matches are ranked by aligned word
count, then coverage, then template order. Null or empty texts have no matches, and long texts are not truncated.
Rows are processed independently, so ids may be null and duplicate rows get the same result. Empty input produces
empty output.
"""

from __future__ import annotations

import heapq
import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwash.functions.evaluation import evaluated_once
from panelwash.llm import batches, patience
from panelwash.llm.license_templates import TEMPLATES, Template

_WORD_PATTERN = re.compile(
    r"(?i)[0-9]+(?:\.[0-9]+)+|[al]?gpl(?=v[0-9])|v(?=[0-9])|non[- ]commercial|no[- ]deriv\w+|share[- ]alike|[^\W_]+"
)

# Maps spelling variants to the form used in the templates.
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "noderivs": "noderivatives",
    **{f"non{sep}commercial": "noncommercial" for sep in "- "},
    **{f"share{sep}alike": "sharealike" for sep in "- "},
    **{
        f"no{sep}{word}": "noderivatives"
        for sep in "- "
        for word in ("derivs", "derivative", "derivatives")
    },
}

_SPDX_ID = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
_SPDX_TAG = re.compile(
    rf"(?i)SPDX-License-Identifier:[ \t(]*({_SPDX_ID}(?:[+ )]+(?:AND|OR|WITH)[ (]+{_SPDX_ID})*)"
)
_SPDX_TERM = re.compile(rf"(?i)WITH[ (]+{_SPDX_ID}|(?:AND|OR)(?=[ (])|({_SPDX_ID})")

# Maximum length of a match relative to its template.
_MAX_SPAN_RATIO = 1.5

# Templates with at least this many words are located by trigrams; a match must preserve this fraction of them.
_LONG_TEMPLATE_WORDS = 200
_MIN_RUN_SHARE = 0.15

_UNMATCHED_RUN = re.compile(b"\0+")
_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: int, end: int>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


@dataclass(frozen=True)
class Pattern:
    """A tokenized template. ``needed`` is the minimum number of words that a match must align."""

    license: str
    words: tuple[str, ...]
    counts: Counter[str]
    required: tuple[str, ...]
    excluded: frozenset[str]
    needed: int

    @classmethod
    def of(cls, template: Template, min_coverage: float) -> Pattern:
        """Tokenize and validate a template."""
        words, required, excluded = map(
            _tokenize, (template.text, template.required, template.excluded)
        )
        if not words or not set(required) <= set(words) or set(excluded) & set(words):
            raise ValueError(
                f"a template of {template.license} has an excluded word, or lacks one that it requires"
            )
        min_aligned = math.ceil(round(min_coverage * len(words), 9))
        return cls(
            template.license,
            words,
            Counter(words),
            required,
            frozenset(excluded),
            min_aligned,
        )

    def telltales(self) -> set[str]:
        """Return prefilter keywords and their spelling variants. Every match contains at least one.

        Uses the first required word or, if there is none, more template words than a match is allowed to omit.
        """
        keywords = set(
            self.required[:1] or sorted(self.words, key=len)[self.needed - 1 :]
        )
        return keywords | {
            variant
            for variant, word in _CANONICAL_SPELLINGS.items()
            if word in keywords
        }

    def align(self, span_words: list[str]) -> list[int]:
        """Return the positions in a span that align with the template, or an empty list if it does not match."""
        pairs = patience.align(span_words, self.words)
        if len(pairs) < self.needed or not set(self.required) <= {
            self.words[template_pos] for _, template_pos in pairs
        }:
            return []
        positions = [pos for pos, _ in pairs]
        return (
            positions
            if self.excluded.isdisjoint(span_words[positions[0] : positions[-1]])
            else []
        )


def scan(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, sorted distinct ``licenses``, and ``matches`` in text order for each row of ``docs``.

    Each match contains the ``license``, the template ``coverage``, and the code point offsets ``start`` (inclusive)
    and ``end`` (exclusive).
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    patterns = [Pattern.of(template, min_coverage) for template in templates]
    keyword_regex = "|".join(
        sorted(
            {
                "spdx",
                *(
                    re.escape(word)
                    for pattern in patterns
                    for word in pattern.telltales()
                ),
            }
        )
    )

    def match_batch(texts: pa.Array) -> pa.Array:
        has_keyword = pc.match_substring_regex(
            texts, f"(?i)(?:^|[^a-z])(?:{keyword_regex})(?:$|[^a-z]|v[0-9])"
        )
        candidates = pc.if_else(has_keyword, texts, "").to_pylist()
        return pa.array(
            [find_matches(text, patterns) if text else [] for text in candidates],
            pa.list_(_MATCH_ARROW_TYPE),
        )

    matches = batches.map_texts("text", match_batch, _MATCHES_SCHEMA)
    matches_df = docs.select("doc_id", evaluated_once(matches).alias("matches"))
    return matches_df.select(
        "doc_id",
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def find_matches(text: str, patterns: Sequence[Pattern]) -> list[dict]:
    """Return the license matches in a single text.

    Candidate spans enter a priority queue ranked by an upper bound on their score. Each is aligned lazily when popped
    and pushed back with its actual score, so most spans that overlap a match never need to be aligned.
    """
    tokens = list(_WORD_PATTERN.finditer(text))
    words = [_normalize_word(token[0]) for token in tokens]
    word_positions = defaultdict(list)
    for pos, word in enumerate(words):
        word_positions[word].append(pos)

    def make_queue_entry(
        n_words: int, pattern_idx: int, start: int, stop: int, aligned: bool
    ) -> tuple:
        return (
            -n_words,
            len(patterns[pattern_idx].words),
            pattern_idx,
            not aligned,
            stop - start,
            start,
        )

    queue = [
        make_queue_entry(upper_bound, pattern_idx, start, stop, aligned=False)
        for pattern_idx, pattern in enumerate(patterns)
        if len(words) >= pattern.needed
        and all(word in word_positions for word in pattern.required)
        for upper_bound, start, stop in _find_candidate_spans(
            words, word_positions, pattern
        )
    ]
    heapq.heapify(queue)
    matches = _parse_spdx_tags(text, patterns) if "spdx" in word_positions else []
    matched_mask = bytearray(len(words))
    for match in matches:
        start, stop = (
            bisect_left(tokens, match[field], key=re.Match.start)
            for field in ("start", "end")
        )
        matched_mask[start:stop] = b"\x01" * (stop - start)
    while queue:
        neg_n_words, n_template_words, pattern_idx, needs_alignment, length, start = (
            heapq.heappop(queue)
        )
        pattern, stop = patterns[pattern_idx], start + length
        if needs_alignment or matched_mask.find(1, start, stop) >= 0:
            for run_start, run_stop in (
                run.span() for run in _UNMATCHED_RUN.finditer(matched_mask, start, stop)
            ):
                if run_stop - run_start >= pattern.needed and (
                    hits := pattern.align(words[run_start:run_stop])
                ):
                    heapq.heappush(
                        queue,
                        make_queue_entry(
                            len(hits),
                            pattern_idx,
                            run_start + hits[0],
                            run_start + hits[-1] + 1,
                            True,
                        ),
                    )
        else:
            matched_mask[start:stop] = b"\x01" * length
            span = {"start": tokens[start].start(), "end": tokens[stop - 1].end()}
            matches.append(
                {
                    "license": pattern.license,
                    "coverage": -neg_n_words / n_template_words,
                    **span,
                }
            )
    return sorted(matches, key=lambda match: match["start"])


def _find_candidate_spans(
    words: list[str], word_positions: dict[str, list[int]], pattern: Pattern
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(overlap, start, stop)`` per candidate span, where ``overlap`` counts its template words in any order."""
    if len(pattern.words) >= _LONG_TEMPLATE_WORDS:
        yield from _find_long_candidate_spans(words, word_positions, pattern)
        return
    hits = sorted(
        pos for word in pattern.counts for pos in word_positions.get(word, ())
    )
    window_size = math.ceil(_MAX_SPAN_RATIO * len(pattern.words))
    window_counts = Counter()
    overlap = 0
    end = 0
    for start in hits:
        while end < len(hits) and hits[end] < start + window_size:
            word = words[hits[end]]
            window_counts[word] += 1
            overlap += window_counts[word] <= pattern.counts[word]
            end += 1
        if overlap >= pattern.needed:
            yield overlap, start, hits[end - 1] + 1
        overlap -= window_counts[words[start]] <= pattern.counts[words[start]]
        window_counts[words[start]] -= 1


def _find_long_candidate_spans(
    words: list[str], word_positions: dict[str, list[int]], pattern: Pattern
) -> Iterator[tuple[int, int, int]]:
    """Like :func:`_find_candidate_spans`, but yield one span per occurrence of a long template instead of one per word.

    Each trigram that is unique within the template votes for the offset at which an occurrence would start.
    """
    if (
        sum(
            min(count, len(word_positions.get(word, ())))
            for word, count in pattern.counts.items()
        )
        < pattern.needed
    ):
        return
    template_len = len(pattern.words)
    trigrams = _trigrams(pattern.words)
    unique_trigrams = patience.unique_word_positions(trigrams, range(len(trigrams)))
    votes = defaultdict(list)
    for pos, trigram in enumerate(_trigrams(words)):
        if trigram in unique_trigrams:
            votes[(pos - unique_trigrams[trigram]) * 4 // template_len].append(
                (pos, unique_trigrams[trigram])
            )
    for bucket in sorted(votes, key=lambda bucket: -len(votes[bucket])):
        nearby_votes = sorted(
            vote for delta in (-1, 0, 1) for vote in votes.pop(bucket + delta, ())
        )
        if len(
            chain := patience.longest_increasing_subsequence(nearby_votes)
        ) > _MIN_RUN_SHARE * len(unique_trigrams):
            start = max(chain[0][0] - math.ceil(_MAX_SPAN_RATIO * chain[0][1]), 0)
            stop = min(
                chain[-1][0]
                + math.ceil(_MAX_SPAN_RATIO * (template_len - chain[-1][1])),
                len(words),
            )
            yield (Counter(words[start:stop]) & pattern.counts).total(), start, stop


def _parse_spdx_tags(text: str, patterns: Sequence[Pattern]) -> list[dict]:
    """Return a match for each license in an SPDX tag expression, using the template's license name if one exists."""
    canonical_names = {pattern.license.lower(): pattern.license for pattern in patterns}
    terms = [
        term
        for tag in _SPDX_TAG.finditer(text)
        for term in _SPDX_TERM.finditer(text, *tag.span(1))
        if term[1]
    ]
    names = [re.sub("(?i)-(only|or-later)$", "", term[1]) for term in terms]
    return [
        {
            "license": canonical_names.get(name.lower(), name),
            "coverage": 1.0,
            "start": term.start(),
            "end": term.end(),
        }
        for term, name in zip(terms, names)
    ]


def _trigrams(words: Sequence[str]) -> list[tuple[str, str, str]]:
    return list(zip(words, words[1:], words[2:]))


def _normalize_word(word: str) -> str:
    lowered = word.lower()
    return _CANONICAL_SPELLINGS.get(lowered, lowered)


def _tokenize(text: str) -> tuple[str, ...]:
    return tuple(map(_normalize_word, _WORD_PATTERN.findall(text)))
