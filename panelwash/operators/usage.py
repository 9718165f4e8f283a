"""Aggregate phone usage over a lookback window before each mood rating.

A range join of ratings to readings would be quadratic for a high-volume id. Instead, time is bucketed into blocks
the length of the lookback. A rating's window is then the head of its own block, up to its offset, plus the tail of
the previous block, from that offset on. The rating is replicated into both blocks and reads a running sum in each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.functions.cells import is_one_of
from panelwash.functions.evaluation import evaluated_once
from panelwash.functions.times import epoch_hour, parse_timestamp
from panelwash.skew import OrderedGroups, sum_after, sum_before
from panelwash.sources.scratch import materialize
from panelwash.study import APP_VARIABLES, CONTACT_VARIABLES

USAGE_VARIABLES = ("mood", "screen", "activity", *CONTACT_VARIABLES, *APP_VARIABLES)


def usage_before_mood(series: OrderedGroups, hours: int = 3) -> DataFrame:
    """Return one row per timestamped mood rating, with usage and activity aggregated over the preceding ``hours``."""
    numeric_value = F.col("value_numeric")
    kind = F.col("kind")
    measures = {
        "n_screen": (kind == "screen").cast("long"),
        "screen_seconds": F.when(kind == "screen", numeric_value),
        "app_seconds": F.when(kind == "app", numeric_value),
        "n_contacts": (kind == "contact").cast("long"),
        "n_activity": (kind == "activity").cast("long"),
        "total_activity": F.when(kind == "activity", numeric_value),
    }

    def sum_over_lookback(name: str) -> Column:
        partial_sum = F.when(
            F.col("blocks_back") == 0, F.col(f"head_{name}")
        ).otherwise(F.col(f"tail_{name}"))
        return F.sum(partial_sum).alias(name)

    return (
        _group_into_time_blocks(series, hours)
        .scan(
            **{
                f"head_{name}": sum_before(measure)
                for name, measure in measures.items()
            },
            **{
                f"tail_{name}": sum_after(measure) for name, measure in measures.items()
            },
        )
        .where(kind == "mood")
        .select("*")
        .groupBy("id", "time")
        .agg(F.first(numeric_value).alias("mood"), *map(sum_over_lookback, measures))
        .withColumn("mean_activity", F.try_divide("total_activity", "n_activity"))
        .drop("total_activity", "n_activity")
    )


def _group_into_time_blocks(series: OrderedGroups, hours: int) -> OrderedGroups:
    """Group timestamped values by id and block, ordered by offset. Each rating is also copied to the previous block."""
    numeric_value = F.col("value_numeric")
    timestamp = F.col("instant")
    is_usage = F.col("variable") != "mood"
    kind = (
        F.when(is_one_of("variable", APP_VARIABLES), "app")
        .when(is_one_of("variable", CONTACT_VARIABLES), "contact")
        .otherwise(F.col("variable"))
    )
    block_index = F.floor(epoch_hour(timestamp) / hours).cast("int")
    bucketed_df = (
        series.where(is_one_of("variable", USAGE_VARIABLES) & numeric_value.isNotNull())
        .select(
            "id",
            "time",
            "variable",
            numeric_value,
            evaluated_once(parse_timestamp(F.col("time"))).alias("instant"),
        )
        .where(timestamp.isNotNull())
        .select(
            "id",
            numeric_value,
            kind.alias("kind"),
            is_usage.alias("is_usage"),
            F.when(~is_usage, F.col("time")).alias("time"),
            block_index.alias("block"),
            (timestamp - F.make_dt_interval(hours=block_index * hours)).alias("offset"),
        )
        .withColumn(
            "blocks_back",
            F.explode(F.when(F.col("is_usage"), F.lit([0])).otherwise(F.lit([0, 1]))),
        )
        .withColumn("block", F.col("block") - F.col("blocks_back"))
    )

    # Sort a rating before readings at the same offset, so its window is start-inclusive and end-exclusive.
    # The few remaining ties are safe because their order does not affect any rating's sums.
    group_keys = ["id", "block"]
    order_by = ["offset", "is_usage"]
    if series.has_oversized_groups:
        return OrderedGroups.of(materialize(bucketed_df), group_keys, order_by)
    return OrderedGroups.of_small_groups(
        bucketed_df, group_keys, order_by, series.n_rows
    )
