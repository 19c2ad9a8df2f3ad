"""Shared helpers for binary classification models."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from quayline.operators.reshape import create_literal_df, union_by_name


def with_uniform_prior(training: DataFrame, label_column: str) -> DataFrame:
    """Add a low-weight featureless row per class, so training works even on empty input."""
    schema = f"{label_column} int, weight double"
    examples = [(0, 0.01), (1, 0.01)]
    return union_by_name(
        [training, create_literal_df(training.sparkSession, schema, examples)]
    )


def evaluate_classifier(
    predictions: DataFrame, label_column: str, probability_column: str
) -> DataFrame:
    """Return one row of ranking and calibration metrics, including ROC AUC and Brier score."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=probability_column, labelCol=label_column
    )
    auc = None if predictions.isEmpty() else evaluator.evaluate(predictions)
    return predictions.agg(
        count("*").alias("scored"),
        when(F.min(label_column) < F.max(label_column), lit(auc).cast("double")).alias(
            "area_under_roc"
        ),
        avg((col(probability_column) - col(label_column)) ** 2).alias("brier_score"),
        avg(probability_column).alias("mean_probability"),
        avg(label_column).alias("observed_share"),
    )
