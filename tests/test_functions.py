"""Edge case tests for the column functions. All corrupted labels are synthetic."""

import datetime
import itertools
import re

import pytest
import regex
from pyspark.sql.functions import col, lit, when

from quayline.functions import alerts, dates, keys, numbers, tariffs, text
from tests.awkward import INVALID_TIMESTAMPS
from tests.compare import surrogate_key
from tests.helpers import apply_column_function, create_df

SHORT_TEXTS = [
    "".join(chars)
    for length in range(5)
    for chars in itertools.product(" \t\v\xa0é9.", repeat=length)
]


def test_tidy_normalizes_whitespace_in_short_strings(spark):
    expected = [
        re.sub(r"\s+", " ", value.strip(" "), flags=re.ASCII) for value in SHORT_TEXTS
    ]
    assert apply_column_function(spark, text.tidy, [*SHORT_TEXTS, None]) == [
        *expected,
        None,
    ]


def test_label_key_normalizes_short_strings(spark):
    cleaned = (regex.sub(r"[^\p{L}\p{N} ]", "", value) for value in SHORT_TEXTS)
    expected = [re.sub(" +", " ", value).upper() for value in cleaned]
    assert apply_column_function(spark, text.label_key, [*SHORT_TEXTS, None]) == [
        *expected,
        None,
    ]


def test_country_key_maps_only_known_aliases_to_usa(spark):
    labels = ["EE. UU.", "United States", "united states", "M\ufffdxico", None]
    expected = ["USA", "USA", "UNITED STATES", "MXICO", None]
    assert apply_column_function(spark, text.country_key, labels) == expected


def test_zipcode_key_maps_null_to_empty_string(spark):
    assert apply_column_function(spark, text.zipcode_key, ["00a-1", None]) == [
        "00A1",
        "",
    ]


def test_converts_headers_to_snake_case(spark):
    headers = ["Days for shipping (real)", "Tax %", "\ufeffOrder - Id", " a/b\t", "%"]
    expected = ["days_for_shipping_real", "tax_", "order_id", "a_b", ""]
    assert apply_column_function(spark, text.snake_case, headers) == expected


def test_unique_names_avoids_suffix_collisions(spark):
    names = [["a", "a", "a_1", "a"], ["", ""], []]
    expected = [["a", "a_1", "a_1_1", "a_2"], ["", "_1"], []]
    assert (
        apply_column_function(spark, text.unique_names, names, "array<string>")
        == expected
    )


def test_parses_timestamps_with_or_without_leading_zeros(spark):
    def parse_timestamp(column):
        return dates.parse_source_timestamp(column, dates.parse_source_date(column))

    timestamps = [
        "2/29/2016 9:05",
        "02/29/2016 09:05",
        "12/31/1969 23:59",
        "1/1/9999 0:00",
    ]
    expected = [
        datetime.datetime.strptime(f"{ts}Z", "%m/%d/%Y %H:%M%z") for ts in timestamps
    ]
    assert apply_column_function(spark, parse_timestamp, timestamps) == expected
    assert set(
        apply_column_function(spark, parse_timestamp, [*INVALID_TIMESTAMPS, None])
    ) == {None}


def test_date_keys_round_trip(spark):
    input_dates = [datetime.date(2016, 2, 29), datetime.date(2017, 12, 31), None]
    date_keys = apply_column_function(spark, dates.date_key, input_dates, "date")
    assert date_keys == [20160229, 20171231, None]
    assert (
        apply_column_function(spark, dates.date_of_key, date_keys, "bigint")
        == input_dates
    )


def test_surrogate_keys_are_chained_xxh64(spark):
    natural_keys = [
        ("ASIA", "NORTH", "SAME DAY"),
        (None, "A", ""),
        ("A", None, None),
        ("É" * 40, "", ""),
    ]
    hashed_df = create_df(spark, "a string, b string, c string", natural_keys).select(
        keys.surrogate_key(*"abc")
    )
    assert [row[0] for row in hashed_df.collect()] == [
        surrogate_key(key) for key in natural_keys
    ]


def test_discount_band_upper_bounds_are_inclusive(spark):
    rates = [-0.01, 0.0, 1e-9, 0.05, 0.050001, 0.10, 0.15, 0.20, 0.25, 0.250001, None]
    expected = [None, 1, 2, 2, 3, 3, 4, 5, 6, None, None]
    assert (
        apply_column_function(spark, keys.discount_band_key, rates, "double")
        == expected
    )


def test_rebate_tier_lower_bounds_are_exclusive(spark):
    sales = [-100.0, 1_000_000.0, 1_000_001.0, 5_000_000.0, 5_000_001.0]
    expected = [-1.0, 10_000.0, 30_000.03, 150_000.0, 250_000.05]
    assert apply_column_function(
        spark, tariffs.tiered_rebate, sales, "double"
    ) == pytest.approx(expected)


def test_ratio_is_null_when_denominator_sums_to_zero(spark):
    amounts_df = create_df(spark, "amount double", [[0.1], [0.2], [-0.3]])
    total = numbers.money_sum("amount")
    assert tuple(amounts_df.agg(total, numbers.ratio(lit(1), total)).first()) == (
        0.0,
        None,
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_preserves_cent_precision_for_large_totals(spark, partitions):
    amount = when(col("id") == 0, 4e12).otherwise(0.07)
    total = numbers.round_to_cents(numbers.money_sum(amount))
    assert (
        spark.range(0, 100_001, 1, partitions).agg(total).first()[0]
        == 4_000_000_007_000.0
    )


@pytest.mark.parametrize(
    "values, total",
    [([0.004] * 5, 0.02), ([None], 0.0), ([1.0, float("inf")], float("inf"))],
)
def test_money_sum_handles_fractional_cents_nulls_and_infinity(spark, values, total):
    amounts_df = create_df(spark, "amount double", [[value] for value in values])
    assert amounts_df.agg(numbers.money_sum("amount")).first()[0] == total


@pytest.mark.parametrize(
    "status, bands",
    [
        (
            alerts.late_rate_status,
            {0.449: "ok", 0.45: "amber", 0.599: "amber", 0.6: "red"},
        ),
        (
            alerts.discount_rate_status,
            {0.0999: "ok", 0.09999999: "amber", 0.125: "red"},
        ),
        (
            alerts.cost_ratio_status,
            {0.089: "ok", 0.09: "amber", 0.12: "amber", 0.1201: "red"},
        ),
        (alerts.returning_rate_status, {0.649: "red", 0.65: "ok"}),
        (alerts.loss_status, {-0.01: "red", 0.0: "ok"}),
        (alerts.watched_profit_status, {-0.01: "red", 0.0: "amber"}),
        (alerts.exposure_status, {0.0: "ok", 0.01: "red"}),
    ],
)
def test_alert_status_thresholds(spark, status, bands):
    assert apply_column_function(spark, status, [*bands, None], "double") == [
        *bands.values(),
        None,
    ]
