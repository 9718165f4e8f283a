"""Tests for spaced-seed search against a brute-force sliding-window reference, using a synthetic benchmark."""

from __future__ import annotations

import random
import re

import pytest

from panelwash.llm import decontamination
from panelwash.llm.decontamination import OverlapConfig
from panelwash.sources.tables import create_small_table
from tests.compare import assert_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    replace_words,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (item_id, generate_text(("item", item_id), n_words, "south"))
    for item_id, n_words in enumerate([40, 16, 13, 9, 4])
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_small_table(spark, items, "item_id long, text string")
    )


def hidden(passage: str, seed: object = 0) -> str:
    return f"{generate_text((seed, 'before'), 12)} {passage} {generate_text((seed, 'after'), 7)}"


def brute_force_overlap(doc_text: str, item_text: str) -> tuple | None:
    doc_words, item_words = (
        re.sub(r"[^\w\s]", "", text.lower()).split() for text in (doc_text, item_text)
    )
    matched_pairs = set()
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            pos
            for pos, word in enumerate(item_words)
            if 0 <= pos + offset < len(doc_words) and doc_words[pos + offset] == word
        ]
        for start in matches:
            window = [pos for pos in matches if start <= pos < start + 16]
            if len(window) >= min(13, len(item_words)) >= 4:
                matched_pairs |= {(pos + offset, pos) for pos in window}
    if not matched_pairs:
        return None
    n_matched = len({pos for _, pos in matched_pairs})
    return (
        len(item_words),
        min(matched_pairs)[0],
        max(matched_pairs)[0],
        n_matched,
        n_matched / len(item_words),
    )


def test_rejects_masks_that_could_miss_an_overlap():
    OverlapConfig(window=8, min_matches=8, masks=("1" * 8,))
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(masks=("111111",))


def test_overlaps_match_brute_force(spark, without_broadcasts):
    rng, texts = random.Random(0), []
    for doc_id in range(200):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()
        excerpt = words[rng.choice([0, 0, 1, 3]) :][: rng.choice([12, 13, 16, 40])]
        edited = replace_words(
            " ".join(excerpt),
            rng.sample(range(len(excerpt)), min(doc_id % 5, len(excerpt))),
        )
        texts.append(
            rng.choice(
                [
                    edited,
                    hidden(edited, doc_id),
                    hidden(edited.upper().replace(" ", ",\n - ")),
                ]
            )
        )
    overlaps = [
        (doc_id, item_id, brute_force_overlap(text, item))
        for doc_id, text in enumerate(texts)
        for item_id, item in BENCHMARK_ITEMS
    ]
    expected = [
        (doc_id, item_id, *overlap) for doc_id, item_id, overlap in overlaps if overlap
    ]
    assert 30 < len(expected) < 150
    assert_rows(
        decontamination.find_overlaps(
            create_documents_df(spark, enumerate(texts)), create_benchmark_df(spark)
        ),
        expected,
    )


def test_handles_edge_case_documents_and_items(spark):
    item = BENCHMARK_ITEMS[0][1]
    item_words = BENCHMARK_ITEMS[1][1].split()
    contaminated = [
        (1, f"{generate_text('long', 200_000)} {item}"),
        (1008, hidden(item)),
        (None, item),
        (2, item),
        (2, item),
    ]
    rows = [
        *make_edge_case_rows(),
        (3, " ".join(item_words[:8])),
        (4, " ".join(item_words[8:])),
        *contaminated,
    ]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_benchmark_df(
        spark, [(None, item), (None, item), BENCHMARK_ITEMS[1], (7, None), (8, "")]
    )

    expected_flags = [
        (row[0], *((True, 1, 1.0) if row in contaminated else (False, 0, 0.0)))
        for row in rows
    ]
    assert_rows(
        decontamination.flag_contaminated(docs_df, benchmark_df), expected_flags
    )
    assert_rows(
        decontamination.remove_contaminated(docs_df, benchmark_df),
        docs_df.collect()[: -len(contaminated)],
    )


def test_shared_prompt_is_verified_against_only_one_item(spark, monkeypatch):
    prompt = generate_text("prompt", 20, "east")
    hit_counts = []
    original_verify = decontamination._verified_hits
    items = [
        (item_id, f"{prompt} {generate_text(item_id, 10, 'south')}")
        for item_id in range(100)
    ]
    rows = [
        *((doc_id, hidden(prompt, doc_id)) for doc_id in range(10)),
        (10, generate_text("clean", 40)),
    ]

    def spy_verified_hits(*args):
        hit_counts.append(original_verify(*args).count())
        return original_verify(*args)

    monkeypatch.setattr(decontamination, "_verified_hits", spy_verified_hits)
    clean_df = decontamination.remove_contaminated(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert_rows(clean_df.select("doc_id"), [(10,)])
    assert sum(hit_counts) < 10 * 20 * len(OverlapConfig().masks)


def test_high_frequency_seeds_do_not_cause_missed_overlaps(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "CROWDED_SEED", 2)
    rng, items, texts = random.Random(1), [], []
    for i in range(90):
        prefix, suffix = (
            generate_text((side, i), rng.choice([0, 1, 2, 9]), "south")
            for side in ("before", "after")
        )
        items.append(
            (i, f"{prefix} {generate_text(i % 3, (8, 12, 15)[i % 3], 'east')} {suffix}")
        )
        positions = rng.sample(range(len(items[-1][1].split())), i % 5)
        texts.append(hidden(replace_words(items[-1][1], positions), i))
    overlaps = [
        (doc_id, item_id, brute_force_overlap(text, item))
        for doc_id, text in enumerate(texts)
        for item_id, item in items
    ]
    expected = [
        (doc_id, item_id, *overlap) for doc_id, item_id, overlap in overlaps if overlap
    ]
    clean_ids = set(range(len(texts))) - {row[0] for row in expected}
    assert 10 < len(clean_ids) < 80

    docs_df = create_documents_df(spark, enumerate(texts))
    benchmark_df = create_benchmark_df(spark, items)
    assert_rows(decontamination.find_overlaps(docs_df, benchmark_df), expected)
    assert_rows(
        decontamination.remove_contaminated(docs_df, benchmark_df).select("doc_id"),
        list(zip(clean_ids)),
    )


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    phrase = generate_text("phrase", 10, "east")
    n_items = 400
    candidate_counts = []
    original_verify = decontamination._verified_hits
    items = [
        (item_id, f"{phrase} {generate_text(item_id, 20, 'south')}")
        for item_id in range(n_items)
    ]
    rows = [
        *((doc_id, hidden(phrase, doc_id)) for doc_id in range(n_items)),
        (n_items, hidden(items[7][1])),
    ]

    def spy_verified_hits(doc_seeds, item_seeds, config):
        candidate_counts.append(doc_seeds.join(item_seeds.rows, "seed").count())
        return original_verify(doc_seeds, item_seeds, config)

    monkeypatch.setattr(decontamination, "_verified_hits", spy_verified_hits)
    overlaps_df = decontamination.find_overlaps(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert_rows(
        overlaps_df.select("doc_id", "item_id", "coverage"), [(n_items, 7, 1.0)]
    )
    assert sum(candidate_counts) < 2 * n_items


def test_finds_item_whose_seeds_are_all_shared_with_other_items(spark):
    words = generate_text("whole", 13, "east").split()
    partial_items = [hidden(" ".join(words[i % 2 :][:12]), i) for i in range(60)]
    items = list(enumerate([*partial_items[:30], " ".join(words), *partial_items[30:]]))
    docs_df = create_documents_df(
        spark, [(1, " ".join(words)), (2, " ".join(words[:12]))]
    )
    assert_rows(
        decontamination.remove_contaminated(
            docs_df, create_benchmark_df(spark, items)
        ).select("doc_id"),
        [(2,)],
    )


def test_finds_short_long_and_cjk_items_and_reports_items_below_min_length(
    spark, caplog
):
    cjk_question = "一辆汽车每小时行驶六十公里，三小时一共能行驶多少公里？"
    long_item = generate_text("long item", 200, "south")
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, "What is the capital of France?"),
            (2, cjk_question),
            (3, "yes or no"),
            (4, long_item),
        ],
    )
    texts = ["what is the capital of france", f"请问{cjk_question}答案是"]
    texts += ["what is the capital of Spain", "yes or no", long_item]
    overlaps_df = decontamination.find_overlaps(
        create_documents_df(spark, enumerate(map(hidden, texts))), benchmark_df
    )
    assert_rows(
        overlaps_df,
        [
            (0, 1, 6, 12, 17, 6, 1.0),
            (1, 2, 25, 14, 38, 25, 1.0),
            (4, 4, 200, 12, 211, 200, 1.0),
        ],
    )
    assert "1 benchmark item(s) have under 4 words" in caplog.text
    assert_rows(
        decontamination.find_unsearchable_items(benchmark_df), [(3, "yes or no", 3)]
    )


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = decontamination.flag_contaminated(
        create_documents_df(spark, BENCHMARK_ITEMS[:1]), create_benchmark_df(spark, [])
    )
    assert_rows(flagged_df, [(0, False, 0, 0.0)])
