"""Skew-tolerant window functions and exact quantiles for groups of any size.

Spark evaluates each window partition in a single task, which fails when one participant holds a third of the table.
These helpers detect oversized groups by sampling, split them into ordered chunks, and correct the results across
chunk boundaries. Regular groups use the standard path: one shuffle and native window functions.
"""

from panelwash.skew.groups import OrderedGroups
from panelwash.skew.joins import broadcast_if_small
from panelwash.skew.quantiles import exact_quantiles
from panelwash.skew.scans import (
    count_before,
    first_after,
    last_before,
    max_before,
    sum_after,
    sum_before,
)

__all__ = [
    "OrderedGroups",
    "broadcast_if_small",
    "count_before",
    "exact_quantiles",
    "first_after",
    "last_before",
    "max_before",
    "sum_after",
    "sum_before",
]
