"""Test report slicers, row-level security and what-if scenarios. The email is fictitious."""

import pytest

from quayline.plans import cross_checks, reports, storing
from quayline.plans.catalogue import JOBS
from quayline.plans.view import View
from quayline.semantic.measures import Scenario
from quayline.semantic.security import MARKET_MANAGER, User
from tests import awkward
from tests.compare import assert_matches_sql
from tests.helpers import create_silver_lines, write_tables

LATAM_MANAGER = User(MARKET_MANAGER, "bo@example.com")


@pytest.mark.parametrize(
    "name", ["report_executive_overview", "report_late_trend", "report_filter_domains"]
)
def test_filtered_page_matches_sql_on_prefiltered_input(
    spark, awkward_dir, tmp_path, name
):
    segments = ["Consumer", "Corporate"]
    filtered_lines = [
        line
        for line in awkward.tables()["order_lines"]
        if line["market"] == "LATAM" and line["customer_segment"] in segments
    ]
    page_df = JOBS[name](
        spark, awkward_dir, View({"customer_segment": segments}, LATAM_MANAGER)
    )
    filtered_dir = write_tables(tmp_path, order_lines=filtered_lines)
    assert_matches_sql(page_df, cross_checks.load_statement(name), filtered_dir)


@pytest.fixture(scope="module")
def two_customers(tmp_path_factory):
    purchases = [
        (1, 2015, "Europe"),
        (1, 2016, "LATAM"),
        (2, 2015, "LATAM"),
        (2, 2017, "LATAM"),
    ]
    lines = [
        {
            "order_item_id": i,
            "order_id": i,
            "customer_id": customer_id,
            "order_date_dateorders": f"3/1/{year} 0:00",
            "market": market,
        }
        for i, (customer_id, year, market) in enumerate(purchases)
    ]
    user_markets = [{"user_email": LATAM_MANAGER.email, "market": "LATAM"}]
    return write_tables(
        tmp_path_factory.mktemp("two"), order_lines=lines, user_markets=user_markets
    )


def test_customer_with_prior_order_in_another_market_is_returning(spark, two_customers):
    view = View({"order_year": [2016]}, LATAM_MANAGER)
    monthly_df = reports.report_new_returning(spark, two_customers, view)
    assert monthly_df.collect() == [("2016-03", 1, 0, 1, 1.0, 1.0)]
    yearly_df = reports.report_segment_retention(spark, two_customers, view).filter(
        "level = 'year'"
    )
    assert yearly_df.collect() == [("year", 2016, None, 1, 0, 1, 1.0, 1.0, "ok")]


def test_year_slicer_preserves_cohort_size(spark, two_customers):
    cohorts_df = reports.report_cohort_retention(
        spark, two_customers, View({"order_year": [2016]})
    )
    assert cohorts_df.drop("cohort_month").collect() == [(2016, 2, 1, 0.5)]


def test_scenario_recomputes_costs_from_published_lines(
    spark, two_customers, warehouse
):
    line = {
        "order_item_quantity": 2,
        "shipping_mode": "Same Day",
        "order_item_total": 100.0,
    }
    warehouse.overwrite(storing.CORRECTED_TABLE, create_silver_lines(spark, line))
    view = View(scenario=Scenario(0.5, 5, 0.02), warehouse=warehouse.root)
    total = reports.report_executive_overview(spark, two_customers, view).first()
    assert (total.cost_to_serve, total.rebate) == (2.5 + 2 * (0.5 + 8 * 1.5) + 25, 3.0)
