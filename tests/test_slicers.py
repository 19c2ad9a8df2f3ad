"""Test year slicers, customer history and comparisons. The email address is fictitious."""

import datetime

import pytest

from quayline import cli
from quayline.medallion import quality
from quayline.plans import analytics, reports
from quayline.plans.inputs import load_typed_lines
from quayline.plans.view import View
from quayline.reports import retention
from quayline.semantic.measures import glossary
from quayline.semantic.query import CALCULATIONS, MeasureQuery
from quayline.semantic.security import EXECUTIVE, MARKET_MANAGER, User
from tests.compare import assert_same_rows
from tests.helpers import get_physical_plan, write_tables

TWO_MARKET_MANAGER = User(MARKET_MANAGER, "ana@example.com")


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    purchases = [
        (1, "3/1/2016", "Europe", "tent", 10.0),
        (1, "3/1/2017", "LATAM", "tent", 20.0),
        (2, "3/1/2017", "Europe", "rope", 90.0),
        (3, "3/1/2017", "Africa", "rope", 500.0),
        (2, "1/9/2018", "Africa", "rope", 7.0),
    ]
    lines = [
        {
            "order_item_id": i,
            "order_id": i,
            "customer_id": customer_id,
            "market": market,
        }
        | {
            "order_date_dateorders": f"{day} 0:00",
            "product_name": name,
            "category_name": name,
        }
        | {"order_item_total": net_sales, "order_item_discount": 100 / net_sales}
        for i, (customer_id, day, market, name, net_sales) in enumerate(purchases)
    ]
    user_markets = [
        {"user_email": TWO_MARKET_MANAGER.email, "market": name}
        for name in ("Europe", "LATAM")
    ]
    view = {
        "view_id": 1,
        "user_role": MARKET_MANAGER,
        "user_email": TWO_MARKET_MANAGER.email,
    }
    tables = {
        "user_markets": user_markets,
        "report_views": [view | {"order_years": [2017, 2018]}],
    }
    return write_tables(tmp_path_factory.mktemp("shop"), order_lines=lines, **tables)


@pytest.fixture
def ask(spark, awkward_dir):
    def run_query(measures, data_dir=awkward_dir, user=User(EXECUTIVE), **options):
        query = MeasureQuery(measures, **options)
        return analytics.measure_query(spark, data_dir, None, query, user).collect()

    return run_query


def test_hidden_year_is_included_when_requested(spark, shop):
    def sum_net_sales(view):
        return sum(row.net_sales for row in view.lines(spark, shop).collect())

    views = [View(), View({"order_year": [2018]}), View(hidden_years=())]
    assert [sum_net_sales(view) for view in views] == [620, 7, 627]


def test_profit_bridge_effects_are_zero_for_identical_years(spark, tmp_path):
    sale_fields = {"order_item_quantity": 1, "sales": 9.0, "order_item_total": 8.0}
    lines = [
        {
            "order_item_id": year,
            "order_id": year,
            "order_date_dateorders": f"5/5/{year} 0:00",
        }
        | sale_fields
        | {"order_profit_per_order": 3.0}
        for year in (2017, 2018, 2019)
    ]
    bridge_df = analytics.profit_bridge(
        spark, write_tables(tmp_path, order_lines=lines)
    )
    expected = [(None, year, 3.0, *[0.0] * 5, 3.0) for year in (2018, 2019)]
    assert_same_rows(bridge_df.collect(), expected)


@pytest.mark.parametrize("calculation", ["YoY %", "Rolling 12M", "YTD"])
def test_year_slicer_filters_only_output_periods(ask, calculation):
    options = {
        "measures": ["net_sales", "orders"],
        "grain": "month",
        "calculation": calculation,
    }
    expected = [
        row[1:] for row in ask(by=["order_year"], **options) if row.order_year == 2017
    ]
    assert len(expected) > 6
    assert_same_rows(ask(include={"order_year": [2017]}, **options), expected)


def test_rolling_late_rate_includes_months_before_selected_year(spark, sample_dir):
    def get_late_rates(view):
        trend_df = reports.report_late_trend(spark, sample_dir, view)
        return trend_df.select("year_month", "late_rate", "late_rate_3m").collect()

    expected = [
        row for row in get_late_rates(View()) if row.year_month.startswith("2017")
    ]
    assert_same_rows(get_late_rates(View({"order_year": [2017]})), expected)


def test_december_ytd_new_customers_match_annual_count(ask, sample_dir):
    yearly_rows = ask(["new_customers"], sample_dir, by=["shipping_mode", "order_year"])
    ytd_options = {"grain": "month", "calculation": "YTD"}
    monthly_rows = ask(
        ["new_customers"], sample_dir, by=["shipping_mode"], **ytd_options
    )
    december_rows = [
        (mode, day.year, count) for mode, day, count in monthly_rows if day.month == 12
    ]
    assert_same_rows(
        december_rows,
        [row for row in yearly_rows if row.order_year in (2015, 2016, 2017)],
    )


@pytest.mark.parametrize("calculation", CALCULATIONS)
def test_numeric_measures_support_all_calculations(ask, shop, calculation):
    numeric_measures = glossary().keys() - {
        "last_refresh",
        "first_market",
        "last_market",
        "market_title",
    }
    assert ask(sorted(numeric_measures), shop, grain="month", calculation=calculation)

    options = {
        "grain": "month",
        "calculation": calculation,
        "start": datetime.date(2017, 3, 1),
    }
    customer_counts = ask(["new_customers", "returning_customers"], shop, **options)
    expected_march = {"Last Year": (1, 1), "YoY %": (1.0, 0.0)}.get(calculation, (2, 1))
    assert min(customer_counts) == (options["start"], *expected_march)


def test_custom_query_requires_user(spark, shop):
    with pytest.raises(ValueError, match="user"):
        analytics.measure_query(spark, shop, query=MeasureQuery(["lines"]))


def test_share_and_rank_respect_row_level_security_and_grouping(ask, shop):
    options = {"data_dir": shop, "user": TWO_MARKET_MANAGER, "compare": "product_name"}
    overall = ask(["net_sales"], by=["product_name"], **options)
    assert_same_rows(overall, [("rope", 90.0, 1, 0.75), ("tent", 30.0, 2, 0.25)])
    by_market = ask(["net_sales"], by=["market", "product_name"], **options)
    assert sorted(row.share for row in by_market) == [0.1, 0.9, 1.0]


def test_manager_view_aggregates_across_assigned_markets(spark, shop):
    view = View(user=TWO_MARKET_MANAGER)
    axes_df = reports.report_discount_axes(spark, shop, view).filter(
        "axis = 'Product Category'"
    )
    ranked = axes_df.select("category_name", "net_sales", "position").collect()
    assert_same_rows(ranked, [("tent", 30.0, 1), ("rope", 90.0, 2)])
    assert reports.report_retention_cards(spark, shop).collect() == [
        (1, 2, 1, 1, 0.5, 1.0, "red")
    ]
    costs_df = analytics.customer_cost_to_serve(spark, shop, view=view)
    assert_same_rows(
        costs_df.select("customer_id", "net_sales").collect(), [(1, 30.0), (2, 90.0)]
    )


def test_retention_cards_count_distinct_customers_across_years(spark, shop):
    assert_same_rows(
        retention.cards(load_typed_lines(spark, shop)).collect(),
        [(2016, 3, 3, 0, 0.0, 4 / 3, "red"), (2017, 3, 2, 1, 1 / 3, 1.0, "red")],
    )


def test_cli_preview_shows_top_ranked_row_first(spark, shop, capsys):
    assert (
        cli.main(["run", "report_discount_leakage", "--data", shop, "--show", "1"]) == 0
    )
    assert "tent" in capsys.readouterr().out


def test_cached_view_uses_in_memory_scan(spark, shop):
    view = View({"order_year": [2017]}).cached(spark, shop)
    page_df = reports.report_executive_overview(spark, shop, view)
    assert page_df.filter("level = 'total'").first().net_sales == 610
    assert "InMemoryTableScan" in get_physical_plan(page_df)
    view.cache.unpersist()
