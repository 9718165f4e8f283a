"""Column expressions for raw string cells: missing-value detection, numeric parsing and range checks."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwash.schema import quote_identifier
from panelwash.study import Ranges

# Missing-value markers used by spreadsheets, R and pandas. They are matched exactly, without trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A decimal number with optional surrounding ASCII whitespace. Possessive quantifiers prevent backtracking, so
# matching takes linear time on long invalid input.
_NUMBER_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_INTEGER_PATTERN = r"^\s*+[+-]?+\d++(?:\.0*+)?+\s*+\z"

NUMBER_TYPES = ("bigint", "double")

_NEEDS_ESCAPING = re.compile(r"['\\$]")


def is_one_of(col_name: str, texts: Sequence[str] | None) -> Column:
    """Check whether the column equals one of ``texts``. Passing ``None`` matches every row.

    ``Column.isin`` makes several JVM calls per value, which would account for half the time spent building a
    cleaning plan. Strings that need no escaping are therefore sent as a single SQL ``IN`` list.
    """
    if texts is None:
        return F.lit(True)
    if not texts or _NEEDS_ESCAPING.search("".join(texts)):
        return F.col(quote_identifier(col_name)).isin(list(texts))
    return F.expr(f"{quote_identifier(col_name)} IN {sql_list(texts)}")


def sql_list(texts: Iterable[str]) -> str:
    """Format strings as a parenthesised SQL list. The strings must not need escaping."""
    return "(" + ", ".join(f"'{text}'" for text in texts) + ")"


def is_present(col_name: str) -> Column:
    """Check that the column is neither null nor a missing-value token. The result is never null."""
    return F.isnotnull(col_name) & _is_not_missing_token(col_name)


def null_if_missing(col_name: str) -> Column:
    """Replace missing-value tokens in the column with null, leaving other values unchanged."""
    return F.when(_is_not_missing_token(col_name), F.col(col_name))


def _is_not_missing_token(col_name: str) -> Column:
    """Check the length first: most ids and times are longer than any token, so they skip the hash lookup."""
    quoted_name = quote_identifier(col_name)
    max_token_length = max(map(len, MISSING_TOKENS))
    return F.expr(
        f"octet_length({quoted_name}) > {max_token_length} OR {quoted_name} NOT IN {sql_list(MISSING_TOKENS)}"
    )


def has_full_key() -> Column:
    """Check that ``id``, ``time`` and ``variable`` are all present. The result is never null."""
    return is_present("id") & is_present("time") & is_present("variable")


def to_number(cell: Column) -> Column:
    """Parse a string cell as a finite double, or return null.

    A plain cast would also accept ``1d``, ``0x1p3``, ``NaN`` and ``inf``, and a single NaN or infinity would
    corrupt the mean and the outlier fences of its whole series.
    """
    number = cell.try_cast("double")
    return F.when(cell.rlike(_NUMBER_PATTERN), F.when(F.abs(number) < math.inf, number))


def canonical_number(cell: Column, number_type: str) -> Column:
    """Normalise forms such as ``7``, ``+07`` and ``7.0`` to one string, or null if not a valid ``number_type``."""
    if number_type not in NUMBER_TYPES:
        raise ValueError(
            f"unknown number type {number_type!r}; choose one of {', '.join(NUMBER_TYPES)}"
        )
    number = to_number(cell)
    if number_type == "double":
        return (number + 0.0).cast("string")
    # Doubles represent integers exactly only below 2**53, so cast integer strings directly to bigint.
    exact_int = F.when(
        cell.rlike(_INTEGER_PATTERN), F.substring_index(cell, ".", 1).try_cast("bigint")
    )
    return exact_int.when(
        (number % 1 == 0) & (F.abs(number) < 2**53), number.try_cast("bigint")
    ).cast("string")


def is_out_of_range(variable: Column, value: Column, ranges: Ranges) -> Column:
    """Whether a number is outside the inclusive range of its variable. False for nulls, never null."""
    out_of_range = F.lit(False)
    for name, (low, high) in ranges.items():
        out_of_range |= (variable == name) & (
            (value < F.lit(low)) | (value > F.lit(high))
        )
    return F.coalesce(out_of_range, F.lit(False))
