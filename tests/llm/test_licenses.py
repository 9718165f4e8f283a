"""Tests for patience alignment against brute force, and for license detection in synthetic text."""

from __future__ import annotations

import re
from itertools import combinations, pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelwash.llm import licenses, patience
from panelwash.llm.license_templates import TEMPLATES, Template
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    replace_words,
)
from tests.plans import get_physical_plan

PATTERNS = [licenses.Pattern.of(template, 0.8) for template in TEMPLATES]
MIT_GRANT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)
FULL_LICENSE_TEXTS = {
    path.stem: path.read_text()
    for path in sorted(Path(licenses.__file__).parent.glob("license_texts/*"))
}


def find_license_names(text: str) -> list[str]:
    return [match["license"] for match in licenses.find_matches(text, PATTERNS)]


def rises(pairs) -> bool:
    return all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


@settings(deadline=None)
@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    pairs = list(enumerate(values))
    subsequence = patience.longest_increasing_subsequence(pairs)
    assert (
        rises(subsequence)
        and set(subsequence) <= set(pairs)
        and not any(map(rises, combinations(pairs, len(subsequence) + 1)))
    )


@settings(deadline=None)
@given(st.text("abcdef", max_size=25), st.text("abcdef", max_size=25))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience.align(text, template)
    assert rises(pairs) and all(
        text[text_index] == template[template_index]
        for text_index, template_index in pairs
    )
    assert len(patience.align(text, text)) == len(text)


def test_aligns_words_unique_only_within_a_gap():
    assert patience.align("x the y A z the w".split(), "p the q A r the s".split()) == [
        (1, 1),
        (3, 3),
        (5, 5),
    ]


def test_each_template_matches_only_its_own_license():
    for template in TEMPLATES:
        text = f"The {generate_text(1, 30)} under the\n{template.text.upper()}\nof the {generate_text(2, 30)}"
        assert [
            (m["license"], m["coverage"]) for m in licenses.find_matches(text, PATTERNS)
        ] == [(template.license, 1)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("It is distributed under the MIT license", ["MIT"]),
        ("Released under the Other License, mit uns.", []),
        ("All rights reserved. " * 3, ["All-Rights-Reserved"] * 3),
        ("Reserved seats for all, with rights.", []),
        ("All of the many rights that are reserved", []),
        (" ".join(reversed(MIT_GRANT.split())), []),
        (replace_words(MIT_GRANT, range(0, 80, 3)), []),
        (
            "Licensed under the GNU Lesser General Public License, version 2",
            ["LGPL-2.0"],
        ),
        ("Licensed under the GNU Affero General Public License, version 2", []),
        (
            "Released under the GPLv3, parts under the LGPL v2.1 licence",
            ["GPL-3.0", "LGPL-2.1"],
        ),
        ("It can be combined with software under the GPL. (2) Next", []),
        ("CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
        (
            "available under the Creative Commons Attribution-ShareAlike License 4.0",
            ["CC-BY-SA-4.0"],
        ),
        (
            "Creative Commons Attribution Non-Commercial No Derivative Works 3.0",
            ["CC-BY-NC-ND-3.0"],
        ),
        ("// SPDX-License-Identifier: mit\nOR not", ["MIT"]),
        (
            "SPDX-License-Identifier: (GPL-2.0-only WITH Some-note) OR CC-BY-4.0 */",
            ["GPL-2.0", "CC-BY-4.0"],
        ),
    ],
    ids=range(17),
)
def test_detects_license_variants_and_rejects_near_misses(text, expected):
    assert find_license_names(text) == expected


@pytest.mark.parametrize("name", FULL_LICENSE_TEXTS)
def test_detects_full_license_despite_edits_or_missing_appendix(name):
    terms = re.split(
        "END OF TERMS|ADDENDUM: How|\nExhibit A -|\nEXHIBIT A -",
        FULL_LICENSE_TEXTS[name],
    )[0]
    words = replace_words(terms, range(5, len(terms.split()), 17)).split()
    edited = " ".join(
        [
            generate_text(1, 900),
            *words[:300],
            generate_text(2, 150),
            *words[340:],
            generate_text(3, 900),
        ]
    )
    reserves_rights = "All Rights Reserved" in " ".join(
        FULL_LICENSE_TEXTS[name].split()
    )
    assert set(find_license_names(FULL_LICENSE_TEXTS[name])) == {
        name,
        *["All-Rights-Reserved"] * reserves_rights,
    }
    assert find_license_names(terms) == find_license_names(edited) == [name]
    assert find_license_names(" ".join(words[len(words) // 3 : len(words) // 2])) == []


def test_detects_multiple_similar_licenses_in_one_document():
    names = [
        "GPL-2.0",
        "LGPL-2.1",
        "LGPL-2.0",
        "GPL-2.0",
        "GPL-2.0",
        "GFDL-1.3",
        "GFDL-1.2",
    ]
    matches = licenses.find_matches(
        "".join(FULL_LICENSE_TEXTS[name] for name in names), PATTERNS
    )
    assert [
        match["license"] for match in matches if match["end"] - match["start"] > 5000
    ] == names


@settings(deadline=None)
@given(
    st.permutations([*"abcdef", "no", "x", "y", "z"]),
    st.lists(st.integers(0, 9), max_size=4),
)
def test_coverage_matches_longest_common_subsequence_over_all_windows(
    shuffled_words, positions
):
    words = list("abcdef")
    for word, position in zip(shuffled_words, positions):
        words = [other for other in words if other != word]
        words.insert(position, word)
    candidates = [
        indices
        for size in range(4, 7)
        for indices in combinations(range(len(words)), size)
    ]
    subsequences = {
        indices: "".join(words[i] for i in indices)
        for indices in candidates
        if indices[-1] - indices[0] < 9
    }
    common = [
        indices
        for indices, text in subsequences.items()
        if re.fullmatch("a?b?c?d?e?f?", text)
    ]
    matches = licenses.find_matches(
        " ".join(words), [licenses.Pattern.of(Template("X", "a b c d e f"), 0.6)]
    )
    assert [match["coverage"] for match in matches] == (
        [max(map(len, common)) / 6] if common else []
    )


def test_tie_resolves_to_first_template():
    patterns = [
        licenses.Pattern.of(Template(name, "free for all"), 0.8) for name in ("B", "A")
    ]
    assert [
        match["license"]
        for match in licenses.find_matches("It is free for all.", patterns)
    ] == ["B"]


def test_rejects_template_missing_required_words():
    with pytest.raises(ValueError, match="lacks one"):
        licenses.Pattern.of(Template("X", "some words", "other"), 0.8)


def test_scan_matches_per_document_alignment(spark):
    edited = replace_words(MIT_GRANT, range(4, 80, 8)).replace(
        "furnished", "furnished by Some Name"
    )
    licensed_rows = [
        (1, f"😀 {generate_text(1, 200_000)} {edited} All rights reserved"),
        (None, edited),
        (None, edited),
    ]
    rows = [*licensed_rows, *enumerate((template.text for template in TEMPLATES), 10)]
    rows += [
        (2, "under the GPLv2"),
        (3, "under the MIT licence"),
        (4, "SPDX-License-Identifier: X"),
        *make_edge_case_rows(),
    ]
    result_df = licenses.scan(create_documents_df(spark, rows))
    result_rows = result_df.toArrow().to_pylist()

    assert [row["matches"] for row in result_rows] == [
        licenses.find_matches(row[1] or "", PATTERNS) for row in rows
    ]
    assert (
        result_rows[0]["licenses"] == ["All-Rights-Reserved", "MIT"]
        and result_rows[-1]["licenses"] == []
    )
    match = result_rows[0]["matches"][0]
    assert (
        rows[0][1][match["start"] : match["end"]] == edited.removesuffix(".")
        and 0.85 < match["coverage"] < 0.9
    )
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )
