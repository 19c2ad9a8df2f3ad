"""Test the warehouse output of the load jobs and their behaviour on interruption or rerun."""

import csv
from collections import Counter
from pathlib import Path

import pytest
from quayline.medallion import quality
from quayline.plans import analytics, bronze, gold, silver, storing
from quayline.sources.schemas import ORDER_LINES_SCHEMA
from tests.compare import assert_same_rows
from tests.helpers import append_raw_file, write_tables


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


def stop(*_):
    raise SimulatedCrash


def read_exported_records(export_dir: str) -> list[dict]:
    records = []
    for part_file in Path(export_dir.removeprefix("file:")).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return sorted(records, key=repr)


@pytest.fixture
def delivered_files(tmp_path) -> str:
    """Write a landing CSV and a text fix to disk. The corrupted city name is synthetic."""
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text(
        "Order Item Id,Order Id,Market,Order City,Order Item Total,Category Id\n"
        "1,1,Europe,Berl\ufffdn,10.5,3\n2,1,Europe,Berlín,2,3\nbroken\n",
        encoding="utf-8-sig",
    )
    fix = {"field": "city", "bad_value": "Berl\ufffdn", "good_value": "Berlín"}
    append_raw_file(tmp_path, "text_fixes", [fix])
    return str(tmp_path)


def test_ingest_flags_malformed_rows_and_rerun_overwrites_bronze(
    spark, delivered_files, warehouse
):
    for batch_id in ("first", "second"):
        bronze.bronze_ingest(spark, delivered_files, warehouse.root, batch_id)
    bronze_df = warehouse.read(storing.DELIVERY_TABLE)
    assert {*ORDER_LINES_SCHEMA, "_ingest_ts"} <= set(bronze_df.columns)
    assert_same_rows(
        bronze_df.select("line_no", "outcome", "line", "_batch_id").collect(),
        [(2, "loaded", None, "second"), (3, "loaded", None, "second")]
        + [(4, "malformed", "broken", "second")],
    )
    log_df = warehouse.read("audit.ingestion_log").drop("logged_at")
    assert_same_rows(log_df.collect(), [("first", 2, 1, 46), ("second", 2, 1, 46)])


def test_quality_checks_validate_persisted_star_schema(spark, awkward_dir, warehouse):
    def get_failed_checks():
        checks_df = gold.gold_check_matrix(spark, awkward_dir, warehouse.root)
        assert checks_df.count() == 2 + 10 + 2 * 16
        return (
            checks_df.filter("status = 'FAIL'")
            .select("subject", "check_name", "observed")
            .collect()
        )

    gold.gold_star_build(spark, awkward_dir, warehouse.root)
    assert get_failed_checks() == []

    customers_df = (
        warehouse.read("gold.dim_customer").filter("customer_id <> 7").checkpoint()
    )
    warehouse.overwrite("gold.dim_customer", customers_df)
    orphan_count = warehouse.read("gold.fact_sales").filter("customer_id = 7").count()
    facts = ("fact_sales", "fact_fulfilment")
    assert_same_rows(
        get_failed_checks(),
        [(f"{fact}.customer", "orphan_keys", orphan_count) for fact in facts],
    )


def test_downstream_jobs_read_published_upstream_tables(spark, warehouse, tmp_path):
    line = {"order_item_id": 1, "order_id": 1, "order_city": "Oldtown"}
    fix = {"entry_id": 1, "batch_no": 1, "field": "city", "bad_value": "Oldtown"}
    batches = [fix | {"good_value": "Newtown"}]
    raw_dir = write_tables(
        tmp_path / "raw", order_lines=[line], text_fix_batches=batches
    )
    silver.text_fixes_upsert(spark, raw_dir, warehouse.root)
    cleaned_df = silver.silver_apply_fixes(spark, raw_dir, warehouse.root)
    assert cleaned_df.first().order_city_clean == "Newtown"

    empty_data_dir = write_tables(tmp_path / "later")
    assert gold.gold_fact_sales(spark, empty_data_dir, warehouse.root).count() == 1
    assert (
        analytics.geo_delay_hotspots(spark, empty_data_dir, warehouse.root).first().city
        == "Newtown"
    )


def test_duplicate_dimension_keys_are_written_to_audit_table(
    spark, awkward_dir, warehouse
):
    channels = gold.gold_dim_channel(spark, awkward_dir, warehouse.root).collect()
    key_counts = Counter(row.channel_key for row in channels).items()
    audit_rows = warehouse.read("audit.dim_channel_repeated_keys").collect()
    assert audit_rows
    assert_same_rows(
        audit_rows, [(key, count) for key, count in key_counts if count > 1]
    )
