"""Multiple imputation of the daily panel, with pooled estimates that account for imputation uncertainty.

Each imputation uses its own bootstrap replicate of the participants, to which a multivariate normal model
is fitted by expectation maximisation (Honaker and King, 2010). A missing value is then drawn from its regression
on the variables observed that day. Imputations therefore reflect both residual noise and model uncertainty.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.functions.stats import clip, hashed_normal, hashed_uniform
from panelwash.models.normal_fit import (
    MultivariateNormal,
    impute_rows,
    fit_normal_models,
)
from panelwash.models.patterns import StandardizedPanel
from panelwash.operators.timeline import column_name
from panelwash.sources.scratch import checkpoint
from panelwash.study import VARIABLE_CATALOGUE

N_IMPUTATIONS = 10


def draw_imputations(
    panel: DataFrame,
    variables: Sequence[str] = VARIABLE_CATALOGUE,
    n_imputations: int = N_IMPUTATIONS,
    seed: int = 42,
) -> DataFrame:
    """Return one row per ``imputation``, participant-day and variable, with its ``value`` and ``is_imputed``.

    ``panel`` has ``id``, ``day`` and a column per variable. Draws are clipped to a variable's observed range and
    are deterministic given the data and ``seed``. Variables with no observed values produce no rows.
    """
    if n_imputations < 2:
        raise ValueError(f"pooling needs at least 2 imputations, not {n_imputations}")
    panel = checkpoint(panel)
    standardized = StandardizedPanel.of(panel, variables)
    replicated_df = panel.withColumn(
        "imputation", F.explode(F.sequence(F.lit(1), F.lit(n_imputations)))
    )
    value_ranges = panel.agg(
        *[F.array(F.min(name), F.max(name)) for name in map(column_name, variables)]
    ).first()

    def build_imputed_struct(
        variable: str, low: float | None, high: float | None
    ) -> Column:
        observed = F.col(column_name(variable))
        draw = F.lit(low)
        # Constant variables are excluded from the model and imputed with their constant value.
        if variable in standardized.variables:
            index = standardized.variables.index(variable)
            draw = clip(
                standardized.means[index]
                + standardized.deviations[index] * F.col("drawn")[index],
                low,
                high,
            )
        value = F.coalesce(observed, draw).alias("value")
        return F.struct(
            F.lit(variable).alias("variable"),
            value,
            observed.isNull().alias("is_imputed"),
        )

    if standardized.variables:
        replicated_df = replicated_df.withColumn(
            "drawn", _standardised_draws(replicated_df, standardized, seed)
        )
    structs = F.array(
        *[
            build_imputed_struct(variable, *bounds)
            for variable, bounds in zip(variables, value_ranges)
        ]
    )
    return replicated_df.select("imputation", "id", "day", F.inline(structs)).where(
        F.col("value").isNotNull()
    )


def _standardised_draws(
    replicated_df: DataFrame, standardized: StandardizedPanel, seed: int
) -> Column:
    """Fit one model per imputation and return an array column of standardised values with nulls imputed."""
    # Bayesian bootstrap via exponential weights. A participant's days share one weight, as they are not independent.
    hash_keys = (F.lit(seed), F.col("imputation"), F.col("id"))
    patterns = standardized.pattern_sums(
        replicated_df, F.col("imputation"), -F.log(hashed_uniform(*hash_keys))
    )
    models = fit_normal_models(
        patterns, MultivariateNormal.standard(len(standardized.variables))
    )

    @F.arrow_udf("array<double>")
    def impute_udf(
        imputations: pa.Array, values: pa.Array, noise: pa.Array
    ) -> pa.Array:
        return impute_rows(models, imputations, values, noise)

    indices = F.sequence(F.lit(1), F.lit(len(standardized.variables)))
    noise = F.transform(
        indices, lambda index: hashed_normal(*hash_keys, F.col("day"), index)
    )
    return impute_udf("imputation", F.array(*standardized.scaled_cells()), noise)


def pool_means(imputations_df: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Estimate each variable's mean over participant-days, pooled across imputations by Rubin's rules.

    The within-imputation variance is clustered by participant, and the degrees of freedom follow Barnard and
    Rubin (1999). ``missing_information`` is the fraction of the variance due to imputation. With a single
    participant, the uncertainty estimates are null.
    """
    value, n, total, is_imputed = map(F.col, ("value", "n", "total", "is_imputed"))
    per_participant = imputations_df.groupBy("variable", "imputation", "id").agg(
        F.count("*").alias("n"),
        F.sum(value).alias("total"),
        F.count_if(is_imputed).alias("n_imputed"),
        F.sum(F.when(~is_imputed, value)).alias("observed_total"),
    )

    # The residuals total - mean * n have mean zero, so their variance follows from the (co)variances of total and n.
    mean = F.sum(total) / F.sum(n)
    n_participants = F.count("*")
    residual_variance = (
        F.var_samp(total) - 2 * mean * F.covar_samp(total, n) + mean**2 * F.var_samp(n)
    )
    per_imputation = per_participant.groupBy("variable", "imputation").agg(
        n_participants.alias("people"),
        F.sum(n - F.col("n_imputed")).alias("n_observed"),
        F.sum("n_imputed").alias("n_imputed"),
        F.sum("observed_total").alias("observed_total"),
        mean.alias("mean"),
        (F.abs(residual_variance) * n_participants / F.sum(n) ** 2).alias("variance"),
    )

    m = F.col("n_imputations")
    within = F.col("within_variance")
    between = F.col("between_variance")
    missing_info = F.col("missing_information")
    estimate = F.col("estimate")
    std_error = F.col("std_error")
    complete_dof = F.col("people") - 1
    observed_dof = (
        (complete_dof + 1) / (complete_dof + 3) * complete_dof * (1 - missing_info)
    )
    dof = F.try_divide(observed_dof, 1 + observed_dof * missing_info**2 / (m - 1))
    margin = (
        _student_t_quantile((1 + confidence) / 2, F.col("degrees_of_freedom"))
        * std_error
    )
    return (
        per_imputation.groupBy("variable", "people", "n_observed", "n_imputed")
        .agg(
            F.count("*").cast("int").alias("n_imputations"),
            F.avg(F.col("observed_total") / F.col("n_observed")).alias("observed_mean"),
            F.avg("mean").alias("estimate"),
            F.avg("variance").alias("within_variance"),
            F.var_samp("mean").alias("between_variance"),
        )
        .withColumn("std_error", F.sqrt(within + (1 + 1 / m) * between))
        .withColumn(
            "missing_information", F.try_divide((1 + 1 / m) * between, std_error**2)
        )
        .withColumn("degrees_of_freedom", dof)
        .withColumns({"ci_low": estimate - margin, "ci_high": estimate + margin})
        .drop("people")
    )


def _student_t_quantile(probability: float, dof: Column) -> Column:
    """Approximate a Student's t quantile by Fisher's expansion (within 1% for ``dof >= 3`` at 95% confidence)."""
    z = NormalDist().inv_cdf(probability)
    terms = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    )
    return z + sum(
        F.try_divide(F.lit(term), dof**power)
        for power, term in enumerate(terms, start=1)
    )
