"""Estimate the effects of shipping mode, region and order month on delivery time, in days."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, concat, count, isnotnull, lit

from quayline.operators.reshape import create_literal_df
from quayline.semantic.attributes import with_attributes
from quayline.session import materialise

FACTORS = ("shipping_mode", "region", "order_month")
EFFECTS_SCHEMA = "factor string, level string, days double"


def fit_delay_effects(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit an additive least-squares model of actual shipping days, with one effect per factor.

    Returns the factor combinations with their mean and fitted days, and the effects. Effects are
    in days relative to each factor's last level; 'baseline' is the intercept. Each combination is
    aggregated to one weighted row, so the fit is the same but its size is independent of row count.
    """
    group_stats = materialise(
        with_attributes(lines, FACTORS)
        .filter(isnotnull("days_for_shipping_real"))
        .groupBy(*FACTORS)
        .agg(
            count("*").alias("lines"), avg("days_for_shipping_real").alias("mean_days")
        )
    ).dropna()
    # Prefix every level because MLlib rejects empty strings as category labels.
    prefixed = group_stats.withColumns(
        {f"{f}_level": concat(lit("="), f) for f in FACTORS}
    )
    indexer = StringIndexer(
        inputCols=_factor_columns(FACTORS, "level"),
        outputCols=_factor_columns(FACTORS, "index"),
        stringOrderType="alphabetAsc",
    ).fit(prefixed)
    levels = {
        f: [label[1:] for label in labels]
        for f, labels in zip(FACTORS, indexer.labelsArray)
    }

    # Skip single-level factors, which are collinear with the intercept.
    if varying_factors := [factor for factor in FACTORS if len(levels[factor]) > 1]:
        indexed = indexer.transform(prefixed)
        model = _build_regression_pipeline(varying_factors).fit(indexed)
        fitted = model.transform(indexed).select(*group_stats.columns, "fitted_days")
        coefficients = [model.stages[-1].intercept, *model.stages[-1].coefficients]
    else:
        fitted = group_stats.withColumn("fitted_days", col("mean_days"))
        coefficients = [row.mean_days for row in group_stats.take(1)]

    terms = [("baseline", None)] + [
        (f, level) for f in FACTORS for level in levels[f][:-1]
    ]
    effects = [(*term, float(effect)) for term, effect in zip(terms, coefficients)]
    effects += [
        (factor, reference, 0.0)
        for factor in FACTORS
        for reference in levels[factor][-1:]
    ]
    return fitted, create_literal_df(lines.sparkSession, EFFECTS_SCHEMA, effects)


def _factor_columns(factors: Sequence[str], suffix: str) -> list[str]:
    return [f"{factor}_{suffix}" for factor in factors]


def _build_regression_pipeline(factors: Sequence[str]) -> Pipeline:
    dummy_cols = _factor_columns(factors, "dummy")
    encoder = OneHotEncoder(
        inputCols=_factor_columns(factors, "index"), outputCols=dummy_cols
    )
    assembler = VectorAssembler(inputCols=dummy_cols, outputCol="features")
    # The iterative solver is only needed when factors are collinear or have thousands of levels.
    regression = LinearRegression(
        labelCol="mean_days",
        weightCol="lines",
        predictionCol="fitted_days",
        maxIter=2000,
        tol=1e-15,
    )
    return Pipeline(stages=[encoder, assembler, regression])
