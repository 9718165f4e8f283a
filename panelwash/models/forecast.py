"""Next-day mood forecasting, evaluated against a persistence baseline that carries today's value forward."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwash.functions.stats import clip
from panelwash.functions.times import parse_date
from panelwash.models.linear import weighted_sum
from panelwash.operators.selection import observed_values
from panelwash.operators.timeline import column_name
from panelwash.sources.scratch import checkpoint
from panelwash.study import MOOD_SCALE

# Filter on fixed valid ranges rather than outlier fences, since fitting the fences would leak future data.
_VARIABLE_RANGES = {
    "mood": MOOD_SCALE,
    "circumplex.valence": (-2, 2),
    "circumplex.arousal": (-2, 2),
    "activity": (0, 1),
}

# The ridge penalty acts as this many examples with no mood change, so small datasets shrink towards the baseline.
_PRIOR_SAMPLE_SIZE = 10.0


def forecast_next_day_mood(merged_df: DataFrame, holdout_parts: int = 5) -> DataFrame:
    """Return the ``actual`` mood, previous-day ``baseline`` and ``forecast`` for each held-out participant-day.

    An example is a day with a mood value whose previous day also has one. The latest ``1 / holdout_parts`` of
    each participant's examples are held out. A ridge regression trained on the rest predicts the change in mood
    from lag and calendar features.
    """
    examples_df, feature_cols = _build_examples(merged_df, holdout_parts)
    train_df = examples_df.where(~F.col("held_out")).withColumn(
        "label", F.col("actual") - F.col("baseline")
    )
    n_train = train_df.count()
    predicted_change = F.lit(0.0)
    if n_train:
        regression = LinearRegression(
            solver="normal", regParam=_PRIOR_SAMPLE_SIZE / n_train
        )
        model = regression.fit(
            VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
                train_df
            )
        )
        predicted_change = model.intercept + weighted_sum(
            model.coefficients, map(F.col, feature_cols)
        )

    forecast = clip(F.col("baseline") + predicted_change, *MOOD_SCALE)
    return examples_df.where("held_out").select(
        "id", "day", "actual", "baseline", forecast.alias("forecast")
    )


def forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    """Return a single row with the RMSE and MAE of the forecast and the baseline."""
    metrics = []
    for name in ("forecast", "baseline"):
        error = F.col(name) - F.col("actual")
        metrics += [
            F.sqrt(F.avg(error * error)).alias(f"{name}_rmse"),
            F.avg(F.abs(error)).alias(f"{name}_mae"),
        ]
    return forecasts_df.agg(F.count("*").alias("n"), *metrics)


def _build_examples(
    merged_df: DataFrame, holdout_parts: int
) -> tuple[DataFrame, list[str]]:
    """Return the examples and their feature column names. Windows run over one row per participant and day."""
    value, day = F.col("value_numeric"), F.col("day")
    means = [
        F.avg(
            F.when((F.col("variable") == name) & value.between(*bounds), value)
        ).alias(column_name(name))
        for name, bounds in _VARIABLE_RANGES.items()
    ]
    daily_df = (
        observed_values(merged_df, *_VARIABLE_RANGES)
        .groupBy("id", parse_date(F.col("time")).alias("day"))
        .agg(*means)
        .dropna(subset=["day", "mood"])
    )

    def is_weekend(date: Column) -> Column:
        return (F.weekday(date) >= 5).cast("double")

    window = Window.partitionBy("id").orderBy(day)
    features = {
        "baseline": F.lag("mood").over(window),
        "recent_mood": F.avg("mood").over(window.rowsBetween(-3, -1)),
        "usual_mood": F.avg("mood").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "is_weekend": is_weekend(day),
        "follows_weekend": is_weekend(F.date_sub(day, 1)),
    }
    for name in map(column_name, list(_VARIABLE_RANGES)[1:]):
        last_value = F.last(name, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        features[f"last_{name}"] = F.coalesce(last_value, F.lit(0.0))

    n_examples = F.count("*").over(Window.partitionBy("id"))
    examples_df = (
        daily_df.withColumns(
            {**features, "pause": F.datediff(day, F.lag(day).over(window))}
        )
        .where(F.col("pause") == 1)
        .withColumn(
            "held_out",
            (n_examples - F.row_number().over(window)) * holdout_parts < n_examples,
        )
        .select("id", day, F.col("mood").alias("actual"), "held_out", *features)
    )
    return checkpoint(examples_df), list(features)
