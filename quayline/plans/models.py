"""Jobs that fit a model, save it to the warehouse's ``models`` layer and apply it."""

import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayline.models import (
    customer_lapse,
    late_delivery,
    sales_forecast,
    value_segments,
)
from quayline.models.classification import evaluate_classifier
from quayline.models.delay_effects import fit_delay_effects
from quayline.models.margin_erosion import fit_margin_on_discount
from quayline.plans.inputs import load_current_lines
from quayline.session import materialise
from quayline.sources.warehouse import Warehouse


def discount_margin_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each category's margin sensitivity to discounts and its break-even discount rate.

    Fits a linear regression of margin on discount rate, using lines with positive net sales.
    """
    return fit_margin_on_discount(load_current_lines(spark, data_dir, output))


def delay_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the additive effects of mode, region and season on delivery time, and the residuals.

    A combination whose ``mean_days`` exceeds its ``fitted_days`` is slower than its main effects
    predict. The fitted effects are saved.
    """
    combinations, effects = fit_delay_effects(
        load_current_lines(spark, data_dir, output)
    )
    Warehouse(spark, output).overwrite("models.delay_effects", effects)
    return combinations


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime.date = late_delivery.HOLDOUT_START,
) -> DataFrame:
    """Train on orders before ``as_of`` and predict late-delivery probability from that date on.

    Uses only features known at order time, so that high-risk orders can be expedited. The model
    and its evaluation metrics on the scored orders are saved.
    """
    warehouse = Warehouse(spark, output)
    orders = materialise(
        late_delivery.build_order_features(load_current_lines(spark, data_dir, output))
    )
    is_train = col("order_date") < as_of
    model = _save_and_reload_model(
        warehouse, "late_delivery", late_delivery.train(orders.filter(is_train))
    )
    predictions = late_delivery.score(model, orders.filter(~is_train))
    metrics = evaluate_classifier(predictions, "is_late", "late_probability")
    warehouse.overwrite("models.late_delivery_quality", metrics)
    return predictions


def customer_lapse_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime.date = customer_lapse.SCORING_DAY,
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the six months from ``as_of``.

    Used to prioritise retention work. The model and its evaluation metrics for that period are saved.
    """
    warehouse = Warehouse(spark, output)
    lines = load_current_lines(spark, data_dir, output)
    snapshots = materialise(customer_lapse.build_customer_snapshots(lines, as_of))
    model = _save_and_reload_model(
        warehouse, "customer_lapse", customer_lapse.train(snapshots)
    )
    predictions = customer_lapse.score(model, snapshots)
    metrics = evaluate_classifier(predictions, "lapsed", "lapse_probability")
    warehouse.overwrite("models.customer_lapse_quality", metrics)
    return predictions


def _save_and_reload_model(
    warehouse: Warehouse, name: str, model: PipelineModel
) -> PipelineModel:
    """Save a model and return the reloaded copy, matching what later scoring runs will load.

    Reloading also drops the training summary, which holds the SparkSession and isn't serialisable.
    """
    model_path = warehouse.path(f"models.{name}")
    model.write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def customer_value_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM).

    Segments are numbered by ascending mean sales. The centroids and scaling parameters are saved
    so that new customers can be assigned to a segment.
    """
    rfm_features = value_segments.build_rfm_features(
        load_current_lines(spark, data_dir, output)
    )
    customers, centroids = value_segments.segment_customers(rfm_features)
    Warehouse(spark, output).overwrite("models.value_segments", centroids)
    return customers


def net_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime.date = sales_forecast.FORECAST_START,
) -> DataFrame:
    """Forecast each market's net sales for the six months from ``as_of`` and save forecast errors.

    Includes the actuals and a baseline of last year's monthly mean for assessing accuracy.
    """
    warehouse = Warehouse(spark, output)
    forecast = sales_forecast.forecast_net_sales(
        load_current_lines(spark, data_dir, output), as_of
    )
    stored_forecast = warehouse.overwrite("models.net_sales_forecast", forecast)
    warehouse.overwrite(
        "models.net_sales_forecast_errors",
        sales_forecast.forecast_errors(stored_forecast),
    )
    return stored_forecast
