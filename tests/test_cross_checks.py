"""Tests that every job with an exact result matches its brute-force reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quayline.plans import cross_checks
from quayline.plans.catalogue import JOBS
from tests.compare import assert_matches_sql
from tests.helpers import get_physical_plan, settings

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir"])
def runs(request, spark):
    """Run selected jobs concurrently for speed; return the data directory and futures by job."""
    data_dir = request.getfixturevalue(request.param)
    test_items = (item for item in request.session.items if "runs" in item.fixturenames)
    job_names = sorted({item.callspec.params["name"] for item in test_items})

    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        return result_df, result_df.toArrow()

    with ThreadPoolExecutor(4) as pool:
        return data_dir, {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", cross_checks.names())
def test_job_matches_sql_and_avoids_unscalable_operators(runs, name):
    data_dir, futures = runs
    result_df, arrow_table = futures[name].result()
    assert_matches_sql(arrow_table, cross_checks.load_statement(name), data_dir)
    plan = get_physical_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name",
    [
        "bronze_ingest",
        "contract_tier_rebate",
        "geo_delay_hotspots",
        "gold_dim_product",
        "gold_fact_sales",
        "incremental_line_upsert",
        "report_saved_views",
        "silver_apply_fixes",
        "star_sales_slice",
        "text_fix_backlog",
    ],
)
def test_job_matches_sql_with_broadcast_joins_disabled(
    spark, awkward_dir, without_broadcasts, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), cross_checks.load_statement(name), awkward_dir
    )


@pytest.mark.parametrize(
    "name", ["silver_typed", "gold_dim_date", "stream_daily_late_rate"]
)
def test_job_matches_sql_in_non_utc_time_zone_with_ansi_disabled(
    spark, awkward_dir, name
):
    conf_overrides = {
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark, conf_overrides):
        result_df = JOBS[name](spark, awkward_dir)
        assert_matches_sql(result_df, cross_checks.load_statement(name), awkward_dir)
