"""Test the published report pack. All email addresses are fictitious."""

from collections import ChainMap
from itertools import combinations

import pytest

from quayline import cli
from quayline.operators.reshape import union_by_name
from quayline.plans import cross_checks, gold, reports
from quayline.reports import executive, operations, pack, retention, revenue, trust
from quayline.reports.selection import filter_reported_years
from quayline.semantic.security import EXECUTIVE, MARKET_MANAGER, User
from quayline.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows
from tests.helpers import create_df, create_silver_lines

EQUIVALENT_JOBS = {
    "overview": "report_executive_overview",
    **{
        name: f"report_{name}"
        for name in (
            *("margin_waterfall", "top_products", "top_categories", "dimension_switch"),
            *(
                "profitability_map",
                "discount_bands",
                "discount_leakage",
                "discount_by_market",
            ),
            *("trade_spend_trend", "late_trend", "risk_exposure", "operations_pivot"),
            *(
                "shipping_modes",
                "new_returning",
                "segment_retention",
                "cohort_retention",
            ),
            *("filter_domains", "discount_axes"),
        )
    },
}


@pytest.fixture(scope="module")
def published(spark, awkward_dir):
    warehouse = Warehouse(spark)
    gold.gold_check_matrix(spark, awkward_dir, warehouse.root)
    return (
        warehouse,
        reports.report_pack_publish(spark, awkward_dir, warehouse.root).collect(),
    )


@pytest.fixture
def snapshot(published):
    return pack.Snapshot(published[0])


def test_publishes_all_nine_pages_for_each_audience(published):
    manifest = [row for row in published[1] if row.page != "all_pages"]
    audiences = {(row.user_role, row.audience_market) for row in manifest}
    markets = {"europe", "latam", "pacific  asia", " africa", "", "europe + latam"}
    assert audiences == {
        (EXECUTIVE, None),
        *((MARKET_MANAGER, market) for market in markets),
    }
    assert len({(row.page, row.audience_market) for row in manifest}) == 9 * len(
        audiences
    )


@pytest.mark.parametrize("dataset", EQUIVALENT_JOBS)
def test_executive_report_is_unrestricted(snapshot, awkward_dir, dataset):
    actual_df = snapshot.read(dataset, User(EXECUTIVE)).drop(*pack.AUDIENCE_KEYS)
    assert_matches_sql(
        actual_df, cross_checks.load_statement(EQUIVALENT_JOBS[dataset]), awkward_dir
    )


def test_manager_report_is_restricted_to_assigned_market(snapshot, awkward_lines):
    expected_df = executive.overview(
        filter_reported_years(awkward_lines).filter("market = 'LATAM'")
    )
    actual_df = snapshot.read("overview", User(MARKET_MANAGER, "bo@example.com")).drop(
        *pack.AUDIENCE_KEYS
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())
    assert snapshot.read(
        "overview", User(MARKET_MANAGER, "nobody@example.com")
    ).isEmpty()


def test_multi_market_manager_gets_combined_report(snapshot, awkward_lines):
    visible_df = filter_reported_years(awkward_lines).filter(
        "market IN ('Europe', 'europe ', 'LATAM')"
    )
    actual_df = snapshot.read("overview", User(MARKET_MANAGER, "ana@example.com")).drop(
        *pack.AUDIENCE_KEYS
    )
    assert_same_rows(actual_df.collect(), executive.overview(visible_df).collect())


def test_gold_checks_are_visible_only_to_executives(snapshot, capsys):
    def get_cli_output(*options):
        assert (
            cli.main(
                ["page", "gold_checks", "--output", snapshot.warehouse.root, *options]
            )
            == 0
        )
        return capsys.readouterr().out

    assert "dim_category" in get_cli_output()
    assert "dim_category" not in get_cli_output("--manager", "bo@example.com")


def test_failed_publish_keeps_previous_snapshot(
    spark, awkward_dir, snapshot, monkeypatch
):
    def build_failing_pages(lines_df):
        return {
            "executive": {
                **original_pages(lines_df)["executive"],
                "broken": lambda: 1 / 0,
            }
        }

    original_pages = pack.pages
    monkeypatch.setattr(pack, "pages", build_failing_pages)
    with pytest.raises(ZeroDivisionError):
        reports.report_pack_publish(spark, awkward_dir, snapshot.warehouse.root)
    assert pack.Snapshot(snapshot.warehouse).name == snapshot.name


def test_snapshot_raises_before_first_publish(warehouse):
    with pytest.raises(LookupError):
        pack.Snapshot(warehouse)


def test_pages_read_each_line_once_per_audience_block(spark, warehouse, monkeypatch):
    def build_single_page(input_df):
        row_counts.append(input_df.count())
        return {"data_trust": original_pages(input_df)["data_trust"]}

    row_counts = []
    original_pages = pack.pages
    markets = "abcdefg"
    monkeypatch.setattr(pack, "pages", build_single_page)
    market_combos = [
        combo for size in (2, 3, 4) for combo in combinations(markets, size)
    ]
    user_markets = [
        ("".join(combo), market) for combo in market_combos for market in combo
    ]
    lines_df = create_silver_lines(
        spark, *({"market": market, "customer_id": 7} for market in markets)
    )
    pack.publish(
        warehouse,
        lines_df,
        create_df(spark, "user_email string, market string", user_markets),
    )

    # The 99 audiences span two blocks, and each line is visible to 43 audiences.
    assert row_counts == [2 * len(markets)]
    indicators_df = warehouse.read(
        f"report_pack.{pack.Snapshot(warehouse).name}.load_indicators"
    )
    assert_same_rows(
        indicators_df.select("audience_market", "orders", "active_customers").collect(),
        [
            (None, 7, 1),
            *(
                (" + ".join(combo), len(combo), 1)
                for combo in (*markets, *market_combos)
            ),
        ],
    )


def test_cross_market_orders_and_customers_are_counted_once(
    spark, warehouse, monkeypatch
):
    def make_line(i):
        return {
            "order_id": i % 11 or None,
            "customer_id": i % 7 or None,
            "market": ("a", "b", "c", None)[i * i % 13 % 4],
            "category_name": ("x", "y", None)[i % 3],
            "order_date_dateorders": f"{i % 4 + 1}/1/{2016 + i // 20} 0:00",
            "order_item_total": float(i * i % 17),
            "late_delivery_risk": int(i % 5 == 0),
        }

    def build_selected_pages(input_df):
        datasets = ChainMap(*original_pages(input_df).values())
        return {"some": {name: datasets[name] for name in visuals}}

    visuals = {
        "risk_exposure": operations.risk_exposure,
        "late_trend": operations.late_trend,
        "top_categories": revenue.top_categories,
        "retention_cards": retention.cards,
        "load_indicators": trust.load_indicators,
    }
    original_pages = pack.pages
    lines_df = create_silver_lines(spark, *map(make_line, range(40))).checkpoint()
    monkeypatch.setattr(pack, "pages", build_selected_pages)
    monkeypatch.setattr(revenue, "BEST_SELLERS", 2)
    user_markets = [
        (" + ".join(combo), market)
        for combo in ("a", "b", "c", "ab", "bc")
        for market in combo
    ]
    pack.publish(
        warehouse,
        lines_df,
        create_df(spark, "user_email string, market string", user_markets),
    )

    manager_lines_df = lines_df.join(
        create_df(spark, "audience_market string, market string", user_markets),
        "market",
    )
    for name, build_visual in visuals.items():
        actual_df = warehouse.read(
            f"report_pack.{pack.Snapshot(warehouse).name}.{name}"
        )
        expected_df = build_visual(
            union_by_name([lines_df, manager_lines_df]), ["audience_market"]
        )
        assert_same_rows(actual_df.drop("user_role").collect(), expected_df.collect())
