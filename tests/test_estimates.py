"""Tests for approximation error bounds and for unbiased, deterministic sampling."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import collect_list, trunc

from quayline.analytics.sketches import PERCENTILES
from quayline.medallion import enrichment
from quayline.plans import analytics, bronze
from quayline.plans.inputs import load_typed_lines
from quayline.semantic.attributes import filter_purchases
from quayline.sources.raw import read_table
from quayline.sources.schemas import ORDER_LINES_SCHEMA, PII_COLUMNS


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=3)


def test_column_profile_matches_raw_data(spark, data_dir):
    raw_columns = read_table(spark, data_dir, "order_lines").toArrow().to_pydict()
    profile = bronze.approx_column_profile(spark, data_dir).collect()
    assert {row.column_name for row in profile} == set(ORDER_LINES_SCHEMA) - set(
        PII_COLUMNS
    )
    for (
        name,
        row_count,
        null_count,
        corrupt_count,
        padded_count,
        max_length,
        distinct_count,
    ) in profile:
        values = [value for value in raw_columns[name] if value is not None]
        assert (row_count, null_count) == (
            len(raw_columns[name]),
            len(raw_columns[name]) - len(values),
        )
        assert distinct_count == approx_count(len(set(values)))
        if ORDER_LINES_SCHEMA[name] == "string":
            assert corrupt_count == sum("\ufffd" in value for value in values)
            assert padded_count == sum(value != value.strip(" ") for value in values)
            assert max_length == max(map(len, values))
        else:
            assert corrupt_count is padded_count is max_length is None


def test_active_customer_estimates_are_within_tolerance(spark, data_dir):
    purchases_df = filter_purchases(load_typed_lines(spark, data_dir))
    lines = purchases_df.select(
        "market", trunc("order_date", "month"), "customer_id"
    ).collect()
    estimates = analytics.approx_active_customers(spark, data_dir).collect()
    assert {row[:2]: row.lines for row in estimates} == Counter(
        line[:2] for line in lines
    )
    for market, end_month, _, *counts in estimates:
        purchase_ages = [
            (
                12 * (end_month.year - month.year) + end_month.month - month.month,
                customer,
            )
            for line_market, month, customer in lines
            if line_market == market
        ]
        for window_months, count in zip((1, end_month.month, 12), counts):
            assert count == approx_count(
                len(
                    {
                        customer
                        for age, customer in purchase_ages
                        if 0 <= age < window_months
                    }
                )
            )


def test_percentile_estimates_are_within_rank_error(spark, data_dir):
    metrics_df = load_typed_lines(spark, data_dir).selectExpr(
        "category_name",
        "stack(3, 'net_sales', net_sales, 'margin', if(net_sales > 0, profit / net_sales, NULL),"
        " 'delay_days', double(days_for_shipping_real - days_for_shipment_scheduled))"
        " AS (metric, value)",
    )
    grouped = metrics_df.dropna(subset="value").groupBy("category_name", "metric")
    values_by_group = {
        row[:2]: sorted(row[2]) for row in grouped.agg(collect_list("value")).collect()
    }
    estimates = analytics.approx_kpi_thresholds(spark, data_dir).collect()
    assert {row[:2] for row in estimates} == set(values_by_group)
    for row in estimates:
        values = values_by_group[row[:2]]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in PERCENTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * row.n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * row.n) + 1, row.n)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_unit_weights_match_distribution_regardless_of_partitioning(spark):
    products_df = spark.range(40_000).toDF("product_card_id")
    enriched_rows = enrichment.with_physical_attributes(products_df).collect()
    counts = Counter(row.unit_weight_kg for row in enriched_rows)
    expected = {
        weight: 400 * percent
        for weight, percent in enrichment.WEIGHT_DISTRIBUTION.items()
    }
    assert counts == pytest.approx(expected, abs=250)
    assert (
        sorted(
            enrichment.with_physical_attributes(products_df.repartition(5)).collect()
        )
        == enriched_rows
    )
