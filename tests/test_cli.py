"""End-to-end CLI tests, from argument parsing to printed or saved results."""

import pytest

from quayline import cli
from quayline.errors import DataContractError
from quayline.plans import cross_checks
from quayline.plans.catalogue import JOBS
from tests.compare import assert_matches_sql


def test_lists_jobs_and_measures_with_descriptions(capsys):
    assert cli.main(["jobs"]) == cli.main(["glossary"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {*JOBS, "true_net_profit"} <= set(descriptions)


def test_run_saves_full_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["run", "fulfilment_kpis", "--data", awkward_dir, "--save", output_path]
        )
        == 0
    )
    reference_sql = cross_checks.load_statement("fulfilment_kpis")
    assert_matches_sql(spark.read.parquet(output_path), reference_sql, awkward_dir)


def test_ask_applies_row_level_security_for_manager(awkward_dir, awkward_lines, capsys):
    # The email address is synthetic.
    command = "ask lines --by market --include order_year=2016 --manager bo@example.com"
    assert cli.main([*command.split(), "--data", awkward_dir]) == 0
    line_count = awkward_lines.filter(
        "market = 'LATAM' AND year(order_date) = 2016"
    ).count()
    output = capsys.readouterr().out.replace(" ", "").splitlines()
    assert [row for row in output if row.startswith("|")] == [
        "|market|lines|",
        f"|LATAM|{line_count}|",
    ]


def test_watch_updates_all_streams(awkward_dir, warehouse):
    assert cli.main(["watch", "--data", awkward_dir, "--output", warehouse.root]) == 0
    for layer in ("bronze", "silver"):
        assert warehouse.read(f"{layer}.order_line_changes").count() == 200
    assert warehouse.exists("gold.daily_late_rate") and warehouse.exists(
        "gold.order_risk"
    )


@pytest.mark.parametrize(
    "command",
    [
        "run nothing",
        "run report_late_trend --batch-id x",
        "run rls_coverage_audit --manager someone",
        "run fulfilment_kpis --rebate-shift 0.01",
        "run time_rolling_12m --include order_year=2017",
        "ask turnover",
        "watch",
    ],
)
def test_usage_error_exits_with_code_2(command):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command.split(), "--data", "anywhere"])
    assert exc_info.value.code == 2


def test_data_contract_error_exits_with_code_1(spark, monkeypatch):
    def failing_job(spark, data_dir):
        raise DataContractError("row counts differ")

    monkeypatch.setitem(JOBS, "failing_job", failing_job)
    assert cli.main(["run", "failing_job", "--data", "anywhere"]) == 1
