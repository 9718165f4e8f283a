"""Alignment of two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the index pairs of matching words, strictly increasing in both sequences.

    Words that occur exactly once on each side are anchors, and their longest common subsequence is kept. The gaps
    between anchors are aligned in the same way, since more words are unique within a gap. If a gap has no anchors,
    its first or last words are matched when equal and the remainder is retried.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        if not text_span or not template_span:
            continue
        text_positions, template_positions = unique_word_positions(
            text, text_span
        ), unique_word_positions(template, template_span)
        anchors = longest_increasing_subsequence(
            [
                (pos, template_positions[word])
                for word, pos in text_positions.items()
                if word in template_positions
            ]
        )
        anchors = anchors or _match_endpoints(text, template, text_span, template_span)
        if anchors:
            pairs += anchors
            boundaries = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            gaps += [
                (range(i1 + 1, i2), range(j1 + 1, j2))
                for (i1, j1), (i2, j2) in pairwise(boundaries)
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence whose second elements strictly increase, using patience sorting."""
    pile_tops: list[int] = []
    top_indices: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value)
        pile_tops[pile : pile + 1], top_indices[pile : pile + 1] = [value], [index]
        predecessors.append(top_indices[pile - 1] if pile else None)
    subsequence = []
    current = top_indices[-1] if pairs else None
    while current is not None:
        subsequence.append(pairs[current])
        current = predecessors[current]
    return subsequence[::-1]


def unique_word_positions(
    words: Sequence[Hashable], span: range
) -> dict[Hashable, int]:
    """Map each word that occurs exactly once within ``span`` to its position, in text order."""
    counts = Counter(words[span.start : span.stop])
    return {words[pos]: pos for pos in span if counts[words[pos]] == 1}


def _match_endpoints(
    text: Sequence[str], template: Sequence[str], text_span: range, template_span: range
) -> list[Pair]:
    """Return at most one index pair: the spans' first words if they match, otherwise their last words if those do."""
    endpoints = [(text_span[end], template_span[end]) for end in (0, -1)]
    return [(i, j) for i, j in endpoints if text[i] == template[j]][:1]
