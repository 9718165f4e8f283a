"""Reference parser for CSV exports, built on Python's ``csv`` module and used to verify the Spark reader."""

from __future__ import annotations

import csv
import io
from dataclasses import dataclass

from panelwash.functions.cells import MISSING_TOKENS
from panelwash.schema import RAW_COLUMNS

csv.field_size_limit(2**30)


@dataclass
class ParsedFile:
    """A file's ``accepted`` rows ``(file_id, record_no, *cells)`` and its row in the per-file ``report``."""

    accepted: list[tuple]
    report: tuple


def parse_export(file_id: int, content: str) -> ParsedFile:
    """Parse one CSV export record by record."""
    lines = io.StringIO(content.removeprefix("\ufeff"), newline="\n")
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    missing_columns = [name for name in RAW_COLUMNS if name not in header]
    accepted = []
    for record_no, record in enumerate(records, start=1):
        if not missing_columns and len(record) <= len(header):
            padded = record + [""] * len(header)
            cells = [padded[header.index(name)] for name in RAW_COLUMNS]
            accepted.append(
                (
                    file_id,
                    record_no,
                    *[None if cell in MISSING_TOKENS else cell for cell in cells],
                )
            )
    status = "empty" if not header else "bad_header" if missing_columns else "ok"
    n_short = sum(len(record) < len(header) for record in records)
    n_long = sum(len(record) > len(header) for record in records)
    n_null_key = sum(None in row[2:5] for row in accepted)
    report = (
        file_id,
        status,
        ",".join(missing_columns),
        len(records),
        n_short,
        n_long,
        len(accepted),
        n_null_key,
    )
    return ParsedFile(accepted, report)
