"""Tests that change feed results are unaffected by batching, interruptions and replays."""

import os

import pyarrow.parquet as pq
import pytest

from quayline.operators.merge import ID_RANGE_BITS, MergeTable
from quayline.plans import cross_checks
from quayline.plans.catalogue import JOBS
from quayline.streaming.landing import BronzeIngest, SilverClean
from quayline.streaming.late_rate import DailyLateRate
from quayline.streaming.order_risk import OrderRisk
from tests import awkward
from tests.compare import assert_matches_sql
from tests.helpers import append_raw_file, write_tables

STREAMS = {
    "stream_bronze_ingest": BronzeIngest,
    "stream_silver_clean": SilverClean,
    "stream_daily_late_rate": DailyLateRate,
    "stream_order_risk": OrderRisk,
}
MERGES = ("incremental_line_upsert", "incremental_month_refresh")


class IncrementalJobHarness:
    """Run a job on input that arrives in three overlapping, out-of-order batches."""

    def __init__(self, name, warehouse, folder, table="order_line_feed"):
        tables = awkward.tables(seed=2, lines=200)
        rows = tables.pop(table)
        third = len(rows) // 3
        self.parts = [rows[:third], rows[third // 2 : 2 * third], rows[2 * third :]]
        self.name = name
        self.warehouse = warehouse
        self.table = table
        self.data_dir = write_tables(folder / "raw", **tables)

    def arrive(self):
        append_raw_file(self.data_dir, self.table, self.parts.pop(0))

    def run_and_check(self):
        result_df = JOBS[self.name](
            self.warehouse.spark, self.data_dir, self.warehouse.root
        )
        assert_matches_sql(
            result_df, cross_checks.load_statement(self.name), self.data_dir
        )

    def stop_after(self, monkeypatch, target_class, method_name):
        """Run the job, failing after ``method_name`` completes but before progress is committed."""
        original_method = getattr(target_class, method_name)

        def call_then_fail(*args, **kwargs):
            original_method(*args, **kwargs)
            raise InterruptedError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(target_class, method_name, call_then_fail)
            self.run_and_check()

    def play(self, monkeypatch, target_class, method_name):
        self.arrive()
        self.run_and_check()
        self.arrive()
        self.stop_after(monkeypatch, target_class, method_name)
        self.arrive()
        self.run_and_check()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_restarts_without_data_loss_or_duplicates(
    name, warehouse, tmp_path, monkeypatch
):
    harness = IncrementalJobHarness(name, warehouse, tmp_path)
    harness.play(monkeypatch, STREAMS[name], "absorb")

    monkeypatch.setattr(
        STREAMS[name], "absorb", lambda *_: pytest.fail("nothing has arrived")
    )
    harness.run_and_check()


@pytest.mark.parametrize("name", MERGES)
def test_merge_resumes_without_reapplying_batches(
    name, warehouse, tmp_path, monkeypatch
):
    harness = IncrementalJobHarness(name, warehouse, tmp_path)
    harness.play(monkeypatch, MergeTable, "replace_partitions")

    monkeypatch.setattr(
        MergeTable, "replace_partitions", lambda *_: pytest.fail("nothing is due")
    )
    harness.run_and_check()


def test_late_arriving_corrections_do_not_overwrite_newer_ones(
    warehouse, tmp_path, monkeypatch
):
    harness = IncrementalJobHarness(
        "text_fixes_upsert", warehouse, tmp_path, "text_fix_batches"
    )
    harness.play(monkeypatch, MergeTable, "replace_partitions")
    harness.run_and_check()


def test_summary_refresh_rewrites_only_affected_month_partitions(warehouse, tmp_path):
    def list_summary_files():
        return set(warehouse.read("gold.monthly_summary").inputFiles())

    harness = IncrementalJobHarness("incremental_month_refresh", warehouse, tmp_path)
    harness.run_and_check()
    files_before = list_summary_files()
    new_line = {"order_item_id": 10**6, "order_date_dateorders": "2/29/2016 8:00"}
    append_raw_file(
        harness.data_dir, "order_line_feed", [harness.parts[0][0] | new_line]
    )
    harness.run_and_check()
    assert {path.split("/")[-2] for path in list_summary_files() ^ files_before} == {
        "order_month_key=201602"
    }


@pytest.mark.parametrize("name", ["stream_order_risk", "incremental_line_upsert"])
def test_batch_skips_processed_files_and_prunes_other_id_ranges(
    name, warehouse, tmp_path
):
    harness = IncrementalJobHarness(name, warehouse, tmp_path)
    for day in range(1, 11):
        ids = dict.fromkeys(
            ["order_item_id", "order_id", "change_id"], 100 + day << ID_RANGE_BITS
        )
        append_raw_file(
            harness.data_dir, "order_line_feed", [harness.parts[0][0] | ids]
        )
        JOBS[name](warehouse.spark, harness.data_dir, warehouse.root)
        pending_files = tmp_path.glob("*/pending/**/*.parquet")
        assert not any(pq.read_metadata(path).num_rows for path in pending_files)
        # Corrupt the existing input and partition files so the next run fails if it reads any.
        for path in [
            *tmp_path.glob("raw/order_line*/*"),
            *tmp_path.glob("**/id_range=*/part-*"),
        ]:
            if path.read_bytes().startswith(b"PAR1"):
                file_stat = path.stat()
                path.write_bytes(bytes(file_stat.st_size))
                os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
