"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluated_once(column: Column) -> Column:
    """Wrap an expression so that the optimizer does not inline it. Use the result in its own ``withColumn``.

    Predicate pushdown moves a filter below a projection by inlining the projection's expressions. A parsing
    expression used in a filter then runs twice, and a frequently referenced one can grow the generated code past
    the JVM's compilation limit. Exploding a one-element array prevents this while still allowing pushdown of
    filters on other columns.
    """
    return F.explode(F.array(column))
