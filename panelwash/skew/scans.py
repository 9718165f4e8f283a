"""Running aggregates that can be computed chunk by chunk. All of them exclude the current row."""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``source``.

    ``running(name, window)`` evaluates the aggregate over a named column. ``summary(name, order)`` reduces a chunk to
    a partial aggregate, so applying ``running`` to the summaries gives the carry-over from other chunks.
    ``combine(local, carry)`` merges the result within a chunk with that carry-over.
    """

    source: Column
    running: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    combine: Callable[[Column, Column], Column]
    descending: bool = False


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(source: Column) -> RunningAggregate:
    """Sum ``source`` over the preceding rows, defaulting to 0."""
    return RunningAggregate(
        source,
        running=lambda name, window: F.coalesce(
            F.sum(name).over(_preceding_rows(window)), F.lit(0)
        ),
        summary=lambda name, order: F.sum(name),
        combine=operator.add,
    )


def sum_after(source: Column) -> RunningAggregate:
    """Sum ``source`` over the following rows, defaulting to 0."""
    return replace(sum_before(source), descending=True)


def count_before(condition: Column) -> RunningAggregate:
    """Count the preceding rows that satisfy ``condition``."""
    return sum_before(condition.cast("long"))


def max_before(source: Column) -> RunningAggregate:
    """Take the maximum of ``source`` over the preceding rows."""
    return RunningAggregate(
        source,
        running=lambda name, window: F.max(name).over(_preceding_rows(window)),
        summary=lambda name, order: F.max(name),
        combine=F.greatest,
    )


def last_before(source: Column) -> RunningAggregate:
    """Take the last non-null value from the preceding rows."""
    return RunningAggregate(
        source,
        running=lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summary=lambda name, order: F.max_by(
            name, F.when(F.col(name).isNotNull(), order)
        ),
        combine=F.coalesce,
    )


def first_after(source: Column) -> RunningAggregate:
    """Take the first non-null value from the following rows.

    ``lead`` does this in linear time without a second sort. A window frame from the current row to the end of
    the group would take quadratic time.
    """
    return RunningAggregate(
        source,
        running=lambda name, window: F.expr(f"lead({name}) IGNORE NULLS").over(window),
        summary=lambda name, order: F.min_by(
            name, F.when(F.col(name).isNotNull(), order)
        ),
        combine=F.coalesce,
    )
