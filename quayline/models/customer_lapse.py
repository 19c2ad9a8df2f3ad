"""Predict which customers will make no purchase in the next six months.

The model trains on point-in-time customer snapshots taken 6 and 12 months before the scoring
date, each labelled from the following six months. To prevent leakage, data on or after the
scoring date is excluded from the features and the training labels.
"""

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    log1p,
    struct,
    when,
)

from quayline.models.classification import with_uniform_prior
from quayline.semantic.attributes import filter_purchases

SCORING_DAY = datetime.date(2017, 8, 1)
HORIZON_MONTHS = 6
MONTHS_BACK = (0, HORIZON_MONTHS, 12)
RECENT_DAYS = 182

FEATURES = (
    "log_recency",
    "log_tenure",
    "log_orders",
    "log_recent_orders",
    "log_missed_orders",
)


def build_customer_snapshots(
    lines: DataFrame, scoring_date: datetime.date = SCORING_DAY
) -> DataFrame:
    """Build features and a lapse label per customer and ``months_back`` from ``scoring_date``."""
    order_date = col("order_date")

    def build_order_snapshot(months_back: int) -> Column:
        snapshot_date = add_months(lit(scoring_date), -months_back)
        horizon_end = add_months(lit(scoring_date), HORIZON_MONTHS - months_back)
        age = when(order_date < snapshot_date, datediff(snapshot_date, order_date))
        return struct(
            lit(months_back).alias("months_back"),
            F.min(age).alias("age"),
            bool_or((order_date >= snapshot_date) & (order_date < horizon_end)).alias(
                "is_next"
            ),
        )

    customers = (
        filter_purchases(lines)
        .groupBy("customer_id", "order_id")
        .agg(array(*map(build_order_snapshot, MONTHS_BACK)).alias("views"))
        .select("customer_id", inline("views"))
        .groupBy("customer_id", "months_back")
        .agg(
            count("age").alias("past_orders"),
            count_if(col("age") <= RECENT_DAYS).alias("recent_orders"),
            F.min("age").alias("recency"),
            F.max("age").alias("tenure"),
            (~bool_or("is_next")).cast("int").alias("lapsed"),
        )
        .filter("past_orders > 0")
    )
    # Estimate missed orders as the historical order rate times the days since the last order.
    order_rate = col("past_orders") / (col("tenure") - col("recency") + RECENT_DAYS)
    inputs = (
        "recency",
        "tenure",
        "past_orders",
        "recent_orders",
        order_rate * col("recency"),
    )
    return customers.withColumns(
        {name: log1p(value) for name, value in zip(FEATURES, inputs)}
    )


def train(snapshots: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the snapshots whose label is known by the scoring date."""
    train_df = snapshots.filter("months_back > 0").select(
        *FEATURES, "lapsed", lit(1).alias("weight")
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(
        labelCol="lapsed", weightCol="weight", regParam=0.003, tol=1e-5
    )
    return Pipeline(stages=[assembler, regression]).fit(
        with_uniform_prior(train_df, "lapsed").fillna(0)
    )


def score(model: PipelineModel, snapshots: DataFrame) -> DataFrame:
    """Return each customer's ``lapse_probability`` on the scoring date and their outcome so far."""
    probability = vector_to_array("probability")[1].alias("lapse_probability")
    scored = model.transform(snapshots.filter("months_back = 0"))
    return scored.select("customer_id", "past_orders", "lapsed", probability)
