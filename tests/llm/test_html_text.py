"""Tests for main-text extraction, using synthetic HTML pages with known article text."""

from __future__ import annotations

from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelwash.llm import html_text
from panelwash.llm.html_text import ExtractionConfig, extract_page_text, surge_and_dive
from panelwash.sources.tables import create_small_table
from tests.llm.corpora import generate_text

BLOCKS = [
    "A title",
    "Short.",
    *(" ".join(generate_text(seed, 60).split()) for seed in range(3)),
    "The end.",
]
PARAGRAPHS = "".join(f"<p>{block}</p>\n" for block in BLOCKS[1:])
BODY = f"<h1>{BLOCKS[0]}</h1>{PARAGRAPHS}"
COMMENT = generate_text("comment", 90)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(30))
    + "</ul>"
)
NOTICE = "We use cookies, and by reading on you agree to all of them."
REMARK = generate_text("remark", 300)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{BODY}</article>
        <section id="readerComments"><article><p>{REMARK}</p></article></section></main>
        <aside><p>{REMARK}</p></aside><footer>&copy; Site</footer>""",
    "named boxes": f"""<div class="sidebar-layout"><div class=cookie-bar>{NOTICE}</div><div id="menu">{MENU}</div>
        <div class="post">{BODY}</div><div class="sidebar"><p>{NOTICE}</p></div></div>""",
    "unnamed boxes": f"<div>{NOTICE}</div><div>{MENU}</div><div>{BODY}</div><div>Imprint and contact</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{NOTICE}</tr><tr><td>Imprint</table>",
    "inside a form": f"<form><div>{MENU}</div><div>{BODY}</div><input value='x'><button>Send</button></form>",
    "box each": f"<div>{MENU}</div><div><h1>{BLOCKS[0]}</h1><div>{'</div><div>'.join(BLOCKS[1:])}</div></div>",
    "nested": f"""<div class="post has-comments tag-social"><div class="post-header"><h2>{BLOCKS[0]}</h2></div>
        <p>{" ".join(BLOCKS[1:5])}</p><table><tr><td>The</table><p>end.</p></div><div>{NOTICE}</div>""",
    "line breaks": f"<div id=a>{NOTICE}</div><div id=b>{'<br><br>'.join(BLOCKS)}</div><div id=c>Imprint</div>",
    "interrupted": f"""<article><header><h1>{BLOCKS[0]}</h1><p>By someone</p></header><p>{BLOCKS[1]}
        <div class="ad">Buy now</div><p>{BLOCKS[2]}<span class="sponsored">Buy</span><p hidden>Hidden<p>{BLOCKS[3]}
        <form><p>Sign up</p></form>{MENU}<blockquote>{BLOCKS[4]}</blockquote><ul><li>{BLOCKS[5]}</ul>""",
    "headline above": f'<h1>{BLOCKS[0]}</h1><article class="post social-issues">{PARAGRAPHS}</article><div>{NOTICE}',
    "misleading wrapper": f'<div class="content-sidebar-wrap"><h2>{BLOCKS[0]}</h2>{PARAGRAPHS}</div><div>{NOTICE}',
    "in a widget": f'<div class="widget"><h3>{BLOCKS[0]}</h3>{PARAGRAPHS}</div><div class="widget">{NOTICE}</div>',
    "form without headline": f"<form><h2>{BLOCKS[0]}</h2>{PARAGRAPHS}<div>{NOTICE}</div></form><div>Imprint</div>",
    "bare comment": f"<div>{BODY}</div><div>{NOTICE}</div><div>{COMMENT}</div>",
    "unnamed comment": f"<div>{BODY}</div><div><p>{NOTICE}</p></div><div><p>Someone</p><p>{COMMENT}</p></div>",
    "longer comment": f"<div>{BODY}</div><div><p>{NOTICE}</p></div><div><p>{REMARK}</p></div>",
    "comments inside": f'<article>{BODY}<div id="comments"><h3>Replies</h3><p>{REMARK}</p></div></article>',
    "split by an advert": f"""<div><h1>{BLOCKS[0]}</h1><p>{"<p>".join(BLOCKS[1:4])}</div><div class="ad-slot">Buy</div>
        <div><p>{"<p>".join(BLOCKS[4:])}</div><div>{NOTICE}</div>""",
    "headline and lead": f'<div id=a><h1>{BLOCKS[0]}</h1><p>{BLOCKS[1]}</div><article><p>{"<p>".join(BLOCKS[2:])}',
    "a box per kind": """<div id=page><h1>{}</h1><div class=intro><p>{}</div><div class=text><p>{}<p>{}</div>
        <div class=quote>{}</div><div class=text id=last><p>{}</div></div><div>Imprint</div>""".format(
        *BLOCKS
    ),
    "grid": f"<div class=row><p>{NOTICE}</div><div class=row>{BODY}</div><div class=row><p>Imprint</div>",
    "styled sections": """<main><h1>{}</h1><section class=a><p>{}<p>{}</section><section class=b><p>{}<p>{}</section>
        <section class=c><p>{}</section></main><section class=d><p>Imprint</section>""".format(
        *BLOCKS
    ),
    "headline in a header": f'<div class="page-header"><h1>{BLOCKS[0]}</h1></div><div>{PARAGRAPHS}</div>',
    "sections of the page": f"<section>{BODY}</section><div>{NOTICE}</div><section><p>{COMMENT}</section>",
    "aside with a headline": f"<article>{BODY}<aside><h1>Read on</h1><p>{COMMENT}</aside></article>",
    "titled menu": f"<div><h3>Sections</h3>{MENU}</div><div id=a>{BODY}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>s = "</p><p>no"</script></head>'
    assert extract_page_text(
        f"{head}<body><!-- <p>no</p> -->{LAYOUTS[layout]}</body>"
    ) == " ".join(BLOCKS)


@pytest.mark.parametrize("box", ["article", "div", "body"])
@pytest.mark.parametrize(
    ("part", "text"),
    [
        (
            '<section id="side-effects"><h2>Side effects</h2><p>Rare.</p></section>',
            "Side effects Rare.",
        ),
        (
            '<p>It was <span class="share-price">42 euros</span> today</p>',
            "It was 42 euros today",
        ),
        (
            "<ul><li>Read <a href=x>the installation guide</a></li></ul>",
            "Read the installation guide",
        ),
        ('<pre><span class="comment"># why</span></pre>', "# why"),
        ("<table><tr><th>Name<td><a href=x>Someone</a></table>", "Name Someone"),
    ],
    ids=["section", "span", "list item", "code", "table"],
)
def test_keeps_article_content_with_links_or_boilerplate_like_attributes(
    box, part, text
):
    page = f"<nav>{MENU}</nav><{box}>{BODY}{part}<p>More.</p>{part}</{box}><footer>{NOTICE}</footer>"
    assert extract_page_text(page) == " ".join([*BLOCKS, text, "More.", text])


@pytest.mark.parametrize(
    "layout", ["semantic", "unnamed boxes", "table", "unnamed comment"]
)
def test_boilerplate_remains_when_surge_and_dive_is_disabled(layout, monkeypatch):
    monkeypatch.setattr(
        html_text, "surge_and_dive", lambda lengths, _: (0, len(lengths))
    )
    assert len(extract_page_text(LAYOUTS[layout])) > len(" ".join(BLOCKS)) + len(NOTICE)


def test_surge_and_dive_selects_span_with_most_text_and_merges_only_short_gaps():
    short_gap, long_gap = [0] * 3, [0] * 6
    assert surge_and_dive(
        [20, *short_gap, 5, 0, 300, 4, *short_gap, 10, *short_gap, 300, 8],
        ExtractionConfig(),
    ) == (4, 8)
    assert surge_and_dive(
        [200, *short_gap, 300, *long_gap, 400], ExtractionConfig()
    ) == (0, 5)
    assert surge_and_dive([300, *long_gap, 300], ExtractionConfig()) == (0, 1)
    assert surge_and_dive([7], ExtractionConfig()) == (0, 1) and surge_and_dive(
        [], ExtractionConfig()
    ) == (0, 0)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 0, 3, 40, 100]), max_size=30), st.integers(1, 3)
)
def test_surge_and_dive_matches_brute_force(lengths, window):
    def max_window_sum(indices: list[int]) -> int:
        return max((sum(lengths[i : i + window]) for i in indices), default=0)

    def find_runs(indices: list[int], max_gap: int) -> list[list[int]]:
        spans = [
            indices[start:stop]
            for start, stop in combinations(range(len(indices) + 1), 2)
        ]
        return [
            span for span in spans if all(b - a <= max_gap for a, b in pairwise(span))
        ]

    nonempty = [i for i, length in enumerate(lengths) if length]
    dense = sorted(
        {
            i
            for run in find_runs(nonempty, window)
            if max_window_sum(run) >= 0.4 * max_window_sum(nonempty)
            for i in run
        }
    )
    best_run = max(
        find_runs(dense, 2 * window),
        key=lambda run: sum(lengths[i] for i in run),
        default=[0, -1],
    )
    assert surge_and_dive(lengths, ExtractionConfig(window)) == (
        best_run[0],
        best_run[-1] + 1,
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<P>un<B>brok</B>en \n\t &amp;lt; &#233;&#xE9;&eacute; 1 < 2",
            "unbroken &lt; ééé 1 < 2",
        ),
        (
            '<p title="a > b">see <a href="/x">this link</a> here</p><p>cut off <a href="',
            "see this link here cut off",
        ),
        ("<p><b>open<br><p>next</i></div></p>", "open next"),
        ("plain text", "plain text"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        (f"<nav>{MENU}</nav><footer>Only furniture</footer>", ""),
        ("<p>before<script>never closed <p>x", "before"),
    ],
    ids=range(7),
)
def test_handles_malformed_and_edge_case_markup(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "<a ", "<!--", "</p>", "<p x='", "<", "&"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert extract_page_text("<p>text" + piece * 30_000).startswith("text")


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <article> <h1> <form> <li> <a href=x> < > = ' x & #".split()
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_each_row_independently_without_truncation(spark):
    long_text = " ".join(generate_text("long", 200_000).split())
    rows = [
        (1, None),
        (2, ""),
        (None, LAYOUTS["table"]),
        (None, LAYOUTS["table"]),
        (3, f"<p>{long_text}"),
    ]
    pages_df = create_small_table(
        spark,
        [(*row, "stale") for row in rows],
        "page_id long, html string, text string",
    )
    expected = ["", "", " ".join(BLOCKS), " ".join(BLOCKS), long_text]
    assert html_text.extract(pages_df).collect() == [
        (row[0], text) for row, text in zip(rows, expected)
    ]
