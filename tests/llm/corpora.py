"""Small test corpora. All languages, texts and malformed rows are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.sources.tables import create_small_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": "sk tr ond ber vik ul fj ost rå ny".split(),
    "south": "la mi ció ne ra do que si ña ve".split(),
    "east": "ka shi to mu ne zu ri ho wa yo".split(),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score kept label rank row_key document component component_id n_words lang_pred seed token_ids n_tokens role "
    "matches host path rule is_bad shape _salt _key_hash"
).split()


def generate_text(seed: object, n_words: int, lang: str = "north") -> str:
    """Generate random words of one to four syllables, in lines of about twenty words."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "".join(
        word + ("\n" if rng.random() < 0.05 else " ") for word in words
    ).strip()


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split()
    for position in positions:
        words[position] = f"changed{tag}x{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Lowercase the ASCII letters in ``text`` and split it on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def make_edge_case_rows() -> list[tuple]:
    """Return documents with ids from 1000 covering nulls, empty and very long texts, and duplicate rows and ids."""
    return [
        (1000, None, "north", "web"),
        (1001, "", None, None),
        (1002, " \t\r\n\x0b\x0c", "north", None),
        (1003, "One", None, "web"),
        (1004, "12 345 !!! #", "south", "web"),
        (1005, "Ärger über 😀 é \x00 İß\x1cx", "east", "web"),
        (1006, generate_text("long", 200_000), "north", "web"),
        (1007, generate_text("repeated", 80), "north", "web"),
        (1007, generate_text("repeated", 80), "north", "web"),
        (1008, generate_text("first of an id", 80), "north", "web"),
        (1008, generate_text("second of an id", 80), "north", "web"),
        (None, generate_text("no id", 80), None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus extra columns with conflicting names."""
    padded = [(*row, *("north", "web")[len(row) - 2 :]) for row in rows]
    return with_conflicting_columns(
        create_small_table(spark, padded, DOCUMENT_SCHEMA).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with those used by the operators."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, "with.dot")}
    )
