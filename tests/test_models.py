"""Test the models for holdout performance, data leakage and edge-case inputs."""

import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from quayline.functions.dates import parse_source_date
from quayline.models import customer_lapse, late_delivery
from quayline.models.delay_effects import FACTORS, fit_delay_effects
from quayline.models.sales_forecast import forecast_net_sales
from quayline.plans import models
from quayline.plans.inputs import load_typed_lines
from quayline.sources.raw import read_table, table_path
from tests.compare import assert_same_rows
from tests.helpers import create_silver_lines


def area_under_roc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    score_diffs = scores[labels == 1, None] - scores[labels == 0]
    return float(np.mean((score_diffs > 0) + 0.5 * (score_diffs == 0)))


def write_order_lines(lines_df, output_dir) -> str:
    lines_df.write.parquet(table_path(output_dir, "order_lines"))
    return str(output_dir)


def write_historical_lines(spark, data_dir, output_dir) -> str:
    lines_df = read_table(spark, data_dir, "order_lines")
    is_historical = (
        parse_source_date(col("order_date_dateorders")) < customer_lapse.SCORING_DAY
    )
    return write_order_lines(lines_df.filter(is_historical), output_dir)


def test_late_delivery_model_predicts_without_target_leakage(
    spark, sample_dir, warehouse, tmp_path
):
    scored = models.late_delivery_model(spark, sample_dir, warehouse.root).collect()
    order_ids, labels, probabilities = zip(*scored)
    assert area_under_roc(labels, probabilities) >= 0.67
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.06)
    metrics = warehouse.read("models.late_delivery_quality").first()
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(labels, probabilities), abs=0.005
    )

    post_order_cols = (
        "late_delivery_risk",
        "days_for_shipping_real",
        "shipping_date_dateorders",
    )
    masked_cols = {
        name: when(~col("order_id").isin(list(order_ids)), col(name))
        for name in (*post_order_cols, "delivery_status", "order_status")
    }
    masked_dir = write_order_lines(
        read_table(spark, sample_dir, "order_lines").withColumns(masked_cols), tmp_path
    )
    rescored = dict(
        models.late_delivery_model(spark, masked_dir).drop("is_late").collect()
    )
    assert rescored == pytest.approx(dict(zip(order_ids, probabilities)), abs=1e-9)

    saved_model = PipelineModel.load(warehouse.path("models.late_delivery"))
    predictions_df = late_delivery.score(
        saved_model,
        late_delivery.build_order_features(load_typed_lines(spark, sample_dir)),
    )
    assert_same_rows(
        predictions_df.filter(col("order_id").isin(list(order_ids))).collect(), scored
    )


def test_lapse_model_predicts_without_future_data(
    spark, sample_dir, warehouse, tmp_path
):
    scored = models.customer_lapse_model(spark, sample_dir, warehouse.root).collect()
    customer_ids, _, labels, probabilities = zip(*scored)
    assert area_under_roc(labels, probabilities) >= 0.80
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.10)
    assert warehouse.read("models.customer_lapse_quality").first().scored == len(scored)

    history_only_df = models.customer_lapse_model(
        spark, write_historical_lines(spark, sample_dir, tmp_path)
    )
    rescored = dict(
        history_only_df.select("customer_id", "lapse_probability").collect()
    )
    assert rescored == pytest.approx(dict(zip(customer_ids, probabilities)), abs=1e-9)


def test_scores_all_edge_case_orders_and_customers(spark, awkward_dir, awkward_lines):
    def run_sql(query):
        return spark.sql(query, lines=awkward_lines).collect()

    orders = models.late_delivery_model(spark, awkward_dir).collect()
    customers = models.customer_lapse_model(spark, awkward_dir).collect()
    assert all(0 <= row[-1] <= 1 for row in orders + customers)
    assert_same_rows(
        [row[:-1] for row in orders],
        run_sql(
            "SELECT order_id, max(if(late_delivery_risk = 1, 1, 0)) FROM {lines}"
            " GROUP BY order_id HAVING min(order_date) >= '2017-07-01'"
        ),
    )
    assert_same_rows(
        [row[:-1] for row in customers],
        run_sql(
            "SELECT customer_id,"
            " count(DISTINCT order_id) FILTER (WHERE order_date < '2017-08-01') AS past,"
            " min(if(order_date BETWEEN '2017-08-01' AND '2018-01-31', 0, 1))"
            " FROM {lines} WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING past > 0"
        ),
    )


def test_segments_are_compact_clusters_ordered_by_sales(spark, sample_dir, warehouse):
    rows = np.array(
        models.customer_value_segments(spark, sample_dir, warehouse.root).collect()
    )
    log_features = np.log1p(rows[:, 1:4].clip(0))
    segments = rows[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(1, 6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) + 1 == segments) >= 0.97
    assert ((points - centroids[segments - 1]) ** 2).sum() <= 0.35 * (points**2).sum()
    assert np.all(
        np.diff([rows[segments == segment, 3].mean() for segment in range(1, 6)]) > 0
    )
    saved_df = (
        warehouse.read("models.value_segments")
        .filter("trait = 'orders'")
        .orderBy("segment_no")
    )
    assert [row.centre for row in saved_df.collect()] == pytest.approx(
        list(centroids[:, 1])
    )


@pytest.mark.parametrize("source", ["sample_dir", "awkward_dir"])
def test_delay_effects_match_weighted_least_squares(spark, request, warehouse, source):
    cells = models.delay_effects(
        spark, request.getfixturevalue(source), warehouse.root
    ).collect()
    levels = sorted(
        {(factor, str(cell[factor])) for cell in cells for factor in FACTORS}
    )
    design = np.array(
        [[str(cell[factor]) == level for factor, level in levels] for cell in cells]
    )
    weights = np.sqrt([cell.lines for cell in cells])
    means = np.array([cell.mean_days for cell in cells])
    coefficients = np.linalg.lstsq(
        design * weights[:, None], means * weights, rcond=None
    )[0]
    fitted = [cell.fitted_days for cell in cells]
    assert fitted == pytest.approx(list(design @ coefficients), abs=1e-7)

    saved = {
        row[:2]: row.days for row in warehouse.read("models.delay_effects").collect()
    }
    effects = np.array([saved[level] for level in levels])
    assert fitted == pytest.approx(
        list(saved["baseline", None] + design @ effects), abs=1e-7
    )


def test_delay_effects_handle_collinear_factors(spark):
    lines = (
        {
            "shipping_mode": mode,
            "order_region": region,
            "order_date_dateorders": f"{month}/1/2016 0:00",
            "days_for_shipping_real": days,
        }
        for mode, region, month, days in [
            ("Air", "North", 1, 1),
            ("Sea", "South", 2, 9),
        ]
        * 2
    )
    fitted_df, _ = fit_delay_effects(create_silver_lines(spark, *lines))
    assert sorted(row.fitted_days for row in fitted_df.collect()) == pytest.approx(
        [1, 9], abs=1e-6
    )


def test_forecast_beats_naive_baseline_without_future_data(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.1")
    rows = models.net_sales_forecast(spark, data_dir).collect()
    actual, naive, forecast = np.array([row[2:] for row in rows]).T
    assert np.abs(forecast - actual).sum() < np.abs(naive - actual).sum()
    history_only_rows = models.net_sales_forecast(
        spark, write_historical_lines(spark, data_dir, tmp_path)
    ).collect()
    assert_same_rows(history_only_rows, [(*row[:2], 0.0, *row[3:]) for row in rows])


def test_forecast_handles_declining_and_new_markets(spark):
    def make_sale(market, month, year, amount):
        timestamp = f"{month}/1/{year} 0:00"
        return {
            "market": market,
            "order_date_dateorders": timestamp,
            "order_item_total": amount,
        }

    declining_sales = [
        make_sale("falling", month, 2016, 1300.0 - 100 * month)
        for month in range(1, 13)
    ]
    new_market_sales = [
        make_sale("young", 12, 2016, 60.0),
        make_sale("future", 2, 2017, 5.0),
    ]
    lines_df = create_silver_lines(spark, *declining_sales, *new_market_sales)
    rows = forecast_net_sales(lines_df, datetime.date(2017, 1, 1)).collect()
    assert_same_rows(
        [(row.market, row.naive_net_sales, row.forecast_net_sales) for row in rows],
        [("falling", 650.0, 0.0), ("young", 5.0, 60.0)] * 6,
    )


def test_forecast_extrapolates_linear_trend_from_partial_year(spark):
    sales = (
        {
            "market": "a",
            "order_date_dateorders": f"{m}/1/2016 0:00",
            "order_item_total": 10.0 * m,
        }
        for m in range(7, 13)
    )
    forecast_df = forecast_net_sales(
        create_silver_lines(spark, *sales), datetime.date(2017, 1, 1)
    )
    predictions = sorted(row.forecast_net_sales for row in forecast_df.collect())
    assert predictions == pytest.approx([130, 140, 150, 160, 170, 180])
