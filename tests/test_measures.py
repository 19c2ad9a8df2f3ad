"""Test ad-hoc measure queries against the same aggregations computed in plain Python.

All email addresses are fictitious.
"""

import datetime
from collections import defaultdict

import pytest
from quayline.operators.reshape import union_by_name
from quayline.plans import reports
from quayline.reports.cards import page_cards
from quayline.semantic.groups import evaluate
from quayline.semantic.measures import Scenario, glossary
from quayline.semantic.query import MeasureQuery, answer
from quayline.semantic.security import EXECUTIVE, MARKET_MANAGER, User
from quayline.sources.raw import read_table
from tests.compare import assert_same_rows
from tests.helpers import get_physical_plan, create_silver_lines

MEASURES = [
    "net_sales",
    "order_items",
    "late_rate",
    "revenue_at_risk",
    "active_customers",
    "repeat_customers",
    "true_net_profit",
]
WHAT_IF_SCENARIO = Scenario(freight_surcharge=0.25, moq_threshold=5, rebate_shift=0.01)
EXECUTIVE_USER = User(EXECUTIVE)
MANAGER_USER = User(MARKET_MANAGER, "Ana@Example.com")
MANAGER_MARKETS = ("Europe", "europe ", "LATAM")


def compute_expected_measures(lines, scenario=WHAT_IF_SCENARIO) -> tuple:
    def sum_amounts(amounts):
        return round(sum((amount or 0.0 for amount in amounts), 0.0), 6)

    order_ids = {line.order_id for line in lines}
    late_order_ids = {line.order_id for line in lines if line.late_delivery_risk == 1}
    net = sum_amounts(line.net_sales for line in lines)
    revenue_at_risk = sum_amounts(
        line.net_sales for line in lines if line.order_id in late_order_ids
    )
    lines_by_customer = group_lines(
        (line for line in lines if line.customer_id is not None), "customer_id"
    )
    cost = 2.5 * len(order_ids)
    for line in lines:
        freight = {"Same Day": 8, "First Class": 5, "Second Class": 3}.get(
            line.shipping_mode, 1.5
        )
        units = line.quantity or 0
        cost += units * (0.5 + freight * (1 + scenario.freight_surcharge))
        cost += 25 * (0 < scenario.moq_threshold > units)
    rebate = net * (
        (0.05 if net > 5e6 else 0.03 if net > 1e6 else 0.01) + scenario.rebate_shift
    )
    return (
        net,
        len({line.order_item_id for line in lines}),
        len(late_order_ids) / len(order_ids),
        revenue_at_risk,
        len(lines_by_customer),
        sum(
            len({line.order_id for line in group}) > 1
            for group in lines_by_customer.values()
        ),
        sum_amounts(line.profit for line in lines)
        - cost
        - 0.03 * revenue_at_risk
        - rebate,
    )


def group_lines(lines, *columns) -> dict[tuple, list]:
    groups = defaultdict(list)
    for line in lines:
        groups[tuple(line[column] for column in columns)].append(line)
    return groups


def months_between(start: datetime.date, end: datetime.date) -> int:
    return 12 * (end.year - start.year) + end.month - start.month


@pytest.fixture(scope="module")
def lines(awkward_lines):
    return awkward_lines.collect()


@pytest.fixture(scope="module")
def rights(spark, awkward_dir):
    return read_table(spark, awkward_dir, "user_markets")


@pytest.fixture(scope="module")
def ask(awkward_lines, rights):
    def run_query(
        measures=MEASURES, user=EXECUTIVE_USER, source=awkward_lines, **options
    ):
        query = MeasureQuery(measures, scenario=WHAT_IF_SCENARIO, **options)
        return answer(query, source, user, rights).collect()

    return run_query


def test_subtotals_are_recomputed_at_each_level(ask, lines):
    levels = {
        "shipping_mode": ("market", "shipping_mode"),
        "market": ("market",),
        "total": (),
    }
    expected = [
        (level, *(*key, None, None)[:2], *compute_expected_measures(group))
        for level, columns in levels.items()
        for key, group in group_lines(lines, *columns).items()
    ]
    assert_same_rows(ask(by=["market", "shipping_mode"], subtotals=True), expected)


def test_applies_filters_date_range_and_row_level_security(ask, lines):
    start = datetime.date(2016, 2, 29)
    end = datetime.date(2017, 6, 30)
    visible_lines = [
        line
        for line in lines
        if line.market in MANAGER_MARKETS
        and line.customer_segment in ("Consumer", "Corporate")
        and line.shipping_mode != "Drone"
        and line.ship_date
        and start <= line.ship_date <= end
    ]
    result = ask(
        user=MANAGER_USER,
        include={"customer_segment": ["Consumer", "Corporate"]},
        exclude={"shipping_mode": ["Drone"]},
        start=start,
        end=end,
        date_role="ship_date",
    )
    assert_same_rows(result, [compute_expected_measures(visible_lines)])


def test_returns_only_top_n_groups(ask, lines):
    sizes = {
        key[0]: len(group) for key, group in group_lines(lines, "category_name").items()
    }
    ranked = [
        (*item, 1 + sum(n > item[1] for n in sizes.values())) for item in sizes.items()
    ]
    assert_same_rows(
        ask(["lines"], by=["category_name"], top=5), [r for r in ranked if r[2] <= 5]
    )


MONTHLY_PERIOD_FILTERS = {
    "Current": lambda day, month: months_between(day, month) == 0,
    "YTD": lambda day, month: 0 <= months_between(day, month) < month.month,
    "Last Year": lambda day, month: months_between(day, month) == 12,
    "Rolling 3M": lambda day, month: 0 <= months_between(day, month) < 3,
    "Rolling 12M": lambda day, month: 0 <= months_between(day, month) < 12,
}


@pytest.mark.parametrize("calculation", MONTHLY_PERIOD_FILTERS)
def test_period_calculations_apply_to_each_measure(ask, lines, calculation):
    dated_lines = [line for line in lines if line.order_date]
    max_order_date = max(line.order_date for line in dated_lines)
    months = [
        datetime.date(year, month, 1)
        for year in range(2015, 2019)
        for month in range(1, 13)
    ]
    expected = [
        (*segment, month, *compute_expected_measures(period_lines))
        for segment, group in group_lines(dated_lines, "customer_segment").items()
        for month in months
        if month <= max_order_date
        and (
            period_lines := [
                x
                for x in group
                if MONTHLY_PERIOD_FILTERS[calculation](x.order_date, month)
            ]
        )
    ]
    assert_same_rows(
        ask(by=["customer_segment"], grain="month", calculation=calculation), expected
    )


def test_daily_mtd_includes_rows_before_start_date(ask, lines):
    days = [datetime.date(2016, 2, day) for day in range(20, 30)]
    month_start = datetime.date(2016, 2, 1)
    expected = [
        (
            day,
            *compute_expected_measures(
                [
                    x
                    for x in lines
                    if x.order_date and month_start <= x.order_date <= day
                ]
            ),
        )
        for day in days
    ]
    assert_same_rows(
        ask(grain="day", calculation="MTD", start=days[0], end=days[-1]), expected
    )


def test_yoy_maps_leap_day_to_february_28(spark, ask):
    sales = {"2/28/2016": 10.0, "2/29/2016": 30.0, "2/28/2017": 50.0}
    source_df = create_silver_lines(
        spark,
        *(
            {"order_date_dateorders": f"{d} 0:00", "order_item_total": sales[d]}
            for d in sales
        ),
    )
    growth = ask(["net_sales"], source=source_df, grain="day", calculation="YoY %")
    assert growth == [(datetime.date(2017, 2, 28), 0.25)]


def test_period_queries_support_subtotals(ask, lines):
    result = ask(
        by=["market"], grain="year", subtotals=True, include={"order_year": [2016]}
    )
    year_lines = [
        line for line in lines if line.order_date and line.order_date.year == 2016
    ]
    start = datetime.date(2016, 1, 1)
    expected = [
        ("market", *k, start, *compute_expected_measures(group))
        for k, group in group_lines(year_lines, "market").items()
    ]
    assert_same_rows(
        result,
        [*expected, ("total", None, start, *compute_expected_measures(year_lines))],
    )


def test_first_purchase_date_ignores_filters(ask, lines):
    purchases = [
        line for line in lines if line.order_date and line.customer_id is not None
    ]
    first_purchase_years = [
        min(line.order_date.year for line in customer_lines)
        for customer_lines in group_lines(purchases, "customer_id").values()
        if any(
            line.market == "LATAM" and line.order_date.year == 2016
            for line in customer_lines
        )
    ]
    filters = {"market": ["LATAM"], "order_year": [2016]}
    result = ask(["new_customers", "returning_customers"], include=filters)
    assert result == [
        (first_purchase_years.count(2016), first_purchase_years.count(2015))
    ]


def test_group_by_year_matches_year_grain_for_all_measures(ask):
    options = {"measures": list(glossary()), "include": {"order_year": [2016, 2017]}}
    assert_same_rows(ask(by=["year_start"], **options), ask(grain="year", **options))


@pytest.mark.parametrize(
    "options",
    [
        {"measures": []},
        {"measures": ["turnover"]},
        {"by": ["colour"]},
        {"grain": "decade"},
        {"calculation": "YTD"},
    ],
)
def test_invalid_query_raises_value_error(ask, options):
    with pytest.raises(ValueError):
        ask(**options)


def test_kpi_cards_match_overall_measures(awkward_lines, lines):
    cards = page_cards(awkward_lines, scenario=WHAT_IF_SCENARIO).collect()
    expected = dict(zip(MEASURES, compute_expected_measures(lines)))
    actual = [card for card in cards if card.card in expected]
    assert len(actual) == 9
    assert [card.value for card in actual] == pytest.approx(
        [expected[card.card] for card in actual]
    )
    assert {card.status for card in cards if card.card == "revenue_at_risk"} == {"red"}


def test_mixed_measures_use_one_scan_and_two_shuffles(awkward_lines):
    measures = ["true_net_profit", "late_rate", "repeat_rate"]
    plan = get_physical_plan(
        evaluate(awkward_lines, measures, levels={"market": ["market"], "total": []})
    )
    assert (plan.count(") Scan "), plan.count(") Exchange")) == (1, 2)


def test_report_scan_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(reports.report_late_trend(spark, sample_dir))
    assert (
        "struct<order_id:bigint,order_date_dateorders:string,late_delivery_risk:int>"
        in plan
    )


def test_empty_selection_returns_total_row(ask):
    no_match_filter = {"market": ["Atlantis"]}
    result = ask(
        ["net_sales", "late_rate"],
        by=["market"],
        subtotals=True,
        include=no_match_filter,
    )
    assert result == [("total", None, 0.0, None)]


def test_multi_level_aggregation_shuffles_order_ids_once_without_sums(awkward_lines):
    measures = ["orders", "lines", "net_sales"]
    group_cols = ["category_name", "shipping_mode"]
    levels = {
        "cell": group_cols,
        "category": group_cols[:1],
        "mode": group_cols[1:],
        "total": [],
    }
    multi_level_df = evaluate(awkward_lines, measures, levels=levels)
    plan_nodes = get_physical_plan(multi_level_df).split("\n\n")
    order_shuffles = [
        node for node in plan_nodes if ") Exchange" in node and "order_id" in node
    ]
    assert len(order_shuffles) == 1 and "sum#" not in order_shuffles[0]
    assert not any(") Expand" in node for node in plan_nodes)

    per_level_df = union_by_name(
        evaluate(awkward_lines, measures, levels={n: levels[n]}) for n in levels
    )
    assert_same_rows(multi_level_df.collect(), per_level_df.collect())
