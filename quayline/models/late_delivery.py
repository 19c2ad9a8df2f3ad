"""Predict late deliveries using only the features available when an order is placed."""

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofweek,
    isnotnull,
    log,
    month,
    trim,
    when,
    xxhash64,
)

from quayline.functions.text import tidy
from quayline.models.classification import with_uniform_prior
from quayline.session import materialise

HOLDOUT_START = datetime.date(2017, 7, 1)

# All features except basket size are categorical. Feature hashing handles unseen values.
FEATURES = ("mode", "second_mode", "region", "month", "weekday", "basket")


def build_order_features(lines: DataFrame) -> DataFrame:
    """Return one row per order with its features and ``is_late`` label, dropping undated orders."""
    # Hash the strings to numbers so Spark can aggregate by order without sorting the lines.
    mode_hash = xxhash64("shipping_mode")
    region_hash = xxhash64(trim(tidy("order_region")))
    order_date = F.min("order_date")
    categorical_features = {
        "mode": F.min(mode_hash),
        "second_mode": F.max(mode_hash),
        "region": F.min(region_hash),
        "month": month(order_date),
        "weekday": dayofweek(order_date),
    }
    orders = lines.groupBy("order_id").agg(
        order_date.alias("order_date"),
        F.max(when(col("late_delivery_risk") == 1, 1).otherwise(0)).alias("is_late"),
        *(
            value.cast("string").alias(name)
            for name, value in categorical_features.items()
        ),
        log(count("*")).alias("basket"),
    )
    return orders.filter(isnotnull("order_date"))


def train(orders: DataFrame) -> PipelineModel:
    """Fit a logistic regression on distinct feature and label rows, weighted by order count."""
    train_df = orders.groupBy(*FEATURES, "is_late").agg(count("*").alias("weight"))
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=1 << 14
    )
    regression = LogisticRegression(
        labelCol="is_late",
        weightCol="weight",
        regParam=0.002,
        standardization=False,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(
        materialise(with_uniform_prior(train_df, "is_late"))
    )


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Return each order's ``late_probability`` and its outcome so far."""
    probability = vector_to_array("probability")[1].alias("late_probability")
    return model.transform(orders).select("order_id", "is_late", probability)
