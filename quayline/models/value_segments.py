"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_distinct,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from quayline.functions.numbers import money_sum
from quayline.operators.reshape import explode_records
from quayline.semantic.attributes import filter_purchases
from quayline.session import run_concurrently, materialise

NUM_SEGMENTS = 5
RFM_FEATURES = ("recency_days", "orders", "net_sales")
# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost fit.
SEEDS = (11, 23, 47)


def build_rfm_features(lines: DataFrame) -> DataFrame:
    """Compute days since the last order, order count and net sales for each customer."""
    customers = materialise(
        filter_purchases(lines)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            count_distinct("order_id").alias("orders"),
            money_sum("net_sales").alias("net_sales"),
        )
    )
    latest_order_date = lit(customers.agg(F.max("last_order")).first()[0]).cast("date")
    rfm_df = customers.withColumn(
        "recency_days", datediff(latest_order_date, "last_order")
    )
    return rfm_df.select("customer_id", *RFM_FEATURES)


def segment_customers(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cluster customers on standardised log features, numbering segments by ascending mean sales.

    Returns the customers with ``segment_no``, and the ``centre`` per segment and feature with the
    ``mean`` and ``deviation`` needed to standardise new customers the same way.
    """
    log_features = [log1p(greatest(feature, lit(0))) for feature in RFM_FEATURES]
    stats = customers.agg(
        *(struct(avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    stats = [(mean or 0.0, stddev or 0.0) for mean, stddev in stats]
    scaled = [
        (x - mean) / stddev if stddev > 1e-9 else lit(0.0)
        for x, (mean, stddev) in zip(log_features, stats)
    ]
    clustered = _fit_predict_clusters(
        customers.withColumn("features", array_to_vector(array(*scaled)))
    )

    mean_sales = clustered.groupBy("prediction").agg(avg("net_sales").alias("sales"))
    sorted_ids = [
        row.prediction
        for row in sorted(mean_sales.collect(), key=lambda row: row[::-1])
    ]
    segment_no = array_position(
        lit(sorted_ids).cast("array<int>"), col("prediction")
    ).cast("int")
    segmented = clustered.select(*customers.columns, segment_no.alias("segment_no"))

    centroids = segmented.groupBy("segment_no").agg(
        array(*map(avg, scaled)).alias("centres")
    )
    centroid_records = (
        {
            "trait": feature,
            "centre": col("centres")[i],
            "mean": mean,
            "deviation": stddev,
        }
        for i, (feature, (mean, stddev)) in enumerate(zip(RFM_FEATURES, stats))
    )
    return segmented, explode_records(centroids, ["segment_no"], centroid_records)


def _fit_predict_clusters(df: DataFrame) -> DataFrame:
    if df.isEmpty():
        return df.withColumn("prediction", lit(0))
    estimators = {
        seed: KMeans(k=NUM_SEGMENTS, seed=seed, maxIter=50, tol=0.005) for seed in SEEDS
    }
    tasks = {
        seed: partial(kmeans.fit, df.select("features"))
        for seed, kmeans in estimators.items()
    }
    models = run_concurrently(df.sparkSession, tasks).values()
    return min(models, key=lambda model: model.summary.trainingCost).transform(df)
