"""Tests for URL parsing, rule matching and the template tree against hand-computed results. Sites are fictional."""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from panelwash.llm import url_filter
from panelwash.llm.queries import URL_RULES, judge_urls
from panelwash.sources.tables import create_small_table
from tests.compare import assert_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

TWO_LETTER_NAMES = [
    "".join(letters) for letters in product(string.ascii_lowercase[6:14], repeat=2)
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, "page_id long, url string, spam boolean")
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 5000
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.ORG/es/1?x=/y#z",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=http://a.com/de/", "example.org", "", None, "allow"),
        ("http://É.com/de/\nx", "É.com", "/de/\nx", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://telecom/de/", "telecom", "/de/", None, "allow"),
        (f"http://com/fr{deep_path}", "com", f"/fr{deep_path}", "com/fr/", "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (None, cases[3]), (None, cases[3])]
    pages_df = create_pages_df(
        spark, [(page_id, case[0], None) for page_id, case in cases_with_ids]
    )
    result_df = url_filter.classify_urls(pages_df, URL_RULES)
    assert_rows(
        result_df.drop("template", "purity"),
        [(page_id, *case[1:]) for page_id, case in cases_with_ids],
    )
    assert result_df.where("host = 'com'").first().template == f"com/fr{deep_path}"


@pytest.mark.parametrize("broadcasting", [True, False], ids=["broadcast", "salted"])
def test_templates_generalise_merge_and_block_unlabelled_urls(
    spark, request, broadcasting
):
    if not broadcasting:
        request.getfixturevalue("without_broadcasts")
    groups = {
        ("a.test/tag/*", "block", 42 / 44): [
            (f"tag/{name}", True if n < 40 else None)
            for n, name in enumerate(TWO_LETTER_NAMES)
        ],
        ("a.test/{blog..news}/{n}.html", "allow", 2 / 64): [
            (f"{section}/{n}.html", False)
            for section in ("blog", "news")
            for n in range(30)
        ],
        ("a.test/help/{id}", "allow", 0.5): [("help/0123456789abcdef", None)],
        ("b.test/user/*", "allow", 2 / 68): [
            (f"user/{name}", False) for name in TWO_LETTER_NAMES
        ],
        ("b.test/user/spammer{n}", "block", 12 / 14): [
            (f"user/spammer{n}", n < 10 or None) for n in range(12)
        ],
        ("c.test/tag/x", "allow", 0.6): [("tag/x", True)],
        ("d.test/{n}", "block", 0.8): [(str(n), True) for n in range(6)],
        ("d.test", "allow", 0.5): [("", None)],
    }
    urls = [
        (key, f"http://{key[0][:6]}/{path}", spam)
        for key, members in groups.items()
        for path, spam in members
    ]
    result_df = url_filter.classify_urls(
        create_pages_df(spark, [(n, *url[1:]) for n, url in enumerate(urls)]),
        is_bad=F.col("spam"),
    )
    assert_rows(
        result_df.select("page_id", "template", "verdict", "purity"),
        [(n, *url[0]) for n, url in enumerate(urls)],
    )


def brute_force_purities(
    urls: list[tuple[int, list[str], bool | None]],
) -> dict[int, float]:
    """Recursively compute the purity of each page in a subtree from ``(page_id, remaining_segments, label)`` tuples."""

    def get_labels(members: list[tuple]) -> list[bool]:
        return [label for _, _, label in members if label is not None]

    terminal = [url for url in urls if not url[1]]
    descendants = [url for url in urls if url[1]]
    purities = {
        page_id: (sum(get_labels(terminal)) + 2) / (len(get_labels(terminal)) + 4)
        for page_id, _, _ in terminal
    }
    branches = defaultdict(list)
    merged = defaultdict(list)
    for page_id, segments, label in descendants:
        branches[segments[0]].append((page_id, segments[1:], label))
    base_rate = sum(get_labels(descendants)) / max(len(get_labels(descendants)), 1)
    for segment, members in branches.items():
        n = len(get_labels(members))
        spam_rate = sum(get_labels(members)) / max(len(get_labels(members)), 1)
        if n >= 5 and n * (spam_rate - base_rate) ** 2 > 9 * base_rate * (
            1 - base_rate
        ):
            merged[min(int(5 * spam_rate), 4)] += members
        elif len(branches) >= 20 and 20 * len(members) <= len(descendants):
            merged["/rare"] += members
        else:
            merged["/usual" if n >= 5 else segment] += members
    for members in merged.values():
        purities |= brute_force_purities(members)
    return purities


def test_purities_match_recursive_reference_with_branches_at_any_depth(spark):
    rng, paths = random.Random(4), []
    for _ in range(1500):
        prefix = rng.choice(
            ["shop", "blog", "news", "ads", "a/" * 5 + "b", "a/" * 68 + "b"]
        )
        leaf = rng.choice(
            [
                "",
                "good",
                "bad",
                "bad",
                rng.choice(TWO_LETTER_NAMES),
                str(rng.randrange(99)),
            ]
        )
        is_bad = rng.random() < (0.95 if prefix == "ads" or leaf == "bad" else 0.05)
        paths.append((f"{prefix}/{leaf}", is_bad if rng.random() < 0.7 else None))
    rows = [
        (page_id, f"http://a.test/{path}", label)
        for page_id, (path, label) in enumerate(paths)
    ]
    parsed = [
        (n, re.sub("[0-9]+", "0", path).rstrip("/").split("/"), label)
        for n, (path, label) in enumerate(paths)
    ]

    result_df = url_filter.classify_urls(
        create_pages_df(spark, rows), is_bad=F.col("spam")
    )
    purities = brute_force_purities(parsed)
    verdicts = {
        page_id: "block" if purity >= 0.8 else "allow"
        for page_id, purity in purities.items()
    }
    assert_rows(
        result_df.select("page_id", "verdict", "purity"),
        [(n, verdicts[n], purities[n]) for n in purities],
    )
    leaf_verdicts = {
        (len(segments), segments[-1], verdicts[n])
        for n, segments, _ in parsed
        if segments[-1] in ("good", "bad")
    }
    assert leaf_verdicts >= {
        (7, "good", "allow"),
        (7, "bad", "block"),
        (70, "good", "allow"),
        (70, "bad", "block"),
    }


def test_blocks_spam_template_when_no_rule_matches(spark, tmp_path):
    good = (
        f"<script>a = '{'#' * 500}'</script><p>{generate_text(0, 200)} &#38; more</p>"
    )
    spam = [
        "<p>Buy now",
        f"<p>{generate_text(1, 200).replace(' ', '$$$ ')}",
        f"<p>{'cheap pills ' * 300}",
    ] * 6
    sections = {
        "a.net/deal": [*spam, good, None],
        "a.net/story": [good] * 20 + spam[:2],
        "a.org/deal": spam,
    }
    rows = [
        (f"https://{section}/{n}", html)
        for section, pages in sections.items()
        for n, html in enumerate(pages)
    ]
    pages_df = create_small_table(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "page_id long, url string, html string",
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        ("a.net/deal/{n}", None, "block", 20),
        ("a.net/story/{n}", None, "allow", 22),
    ]
    expected.append(("a.org/deal/{n}", "org/", "allow", 18))
    assert_rows(
        judge_urls(spark, str(tmp_path)).groupBy("template", "rule", "verdict").count(),
        expected,
    )


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [
        url_filter.Rule("block", "test", "/ab"),
        url_filter.Rule("allow", "a.test", "/"),
    ]
    result_df = url_filter.classify_urls(
        create_pages_df(spark, [(1, "http://a.test/abc", None)]), rules
    )
    assert_rows(result_df.select("rule", "verdict"), [("test/ab", "block")])
