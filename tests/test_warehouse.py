"""Tests for jobs that share a warehouse. The corrupted city name is synthetic test data."""

import datetime
from pathlib import Path

import pytest

from quayline.errors import DataContractError
from quayline.plans import gold, reports, silver, storing
from quayline.plans.view import View
from tests.compare import assert_same_rows
from tests.helpers import append_raw_file, write_tables

CITY_CORRECTION = {"field": "city", "bad_value": "Berl�n", "good_value": "Berlín"}
MONTH_PARTITIONED_TABLES = (
    storing.CORRECTED_TABLE,
    "gold.fact_sales",
    "gold.fact_fulfilment",
)


def make_order_line(record_id, order_date, net_sales, **overrides):
    ids = {
        "order_item_id": record_id,
        "order_id": record_id,
        "customer_id": 7,
        "category_id": 3,
    }
    return ids | {
        "order_date_dateorders": f"{order_date} 0:00",
        "order_item_total": net_sales,
        **overrides,
    }


def make_change(change_id, *args):
    timestamp = datetime.datetime(2018, 2, change_id, tzinfo=datetime.timezone.utc)
    return make_order_line(
        *args,
        change_id=change_id,
        changed_at=timestamp,
        received_at=timestamp,
        batch_id="feed",
    )


def make_csv_landing_rows(file_name, *records):
    lines = [
        "Order Item Id,Order Id,Order Date (DateOrders),Order Item Total",
        *records,
    ]
    return [
        {"file_name": file_name, "line_no": i, "line": text}
        for i, text in enumerate(lines)
    ]


@pytest.fixture
def raw(tmp_path):
    return write_tables(
        tmp_path / "raw",
        order_lines=[
            make_order_line(
                1, "1/5/2016", 1.0, order_city=CITY_CORRECTION["bad_value"]
            ),
            make_order_line(
                2, "2/5/2016", 2.0, order_city=CITY_CORRECTION["good_value"]
            ),
            make_order_line(3, "3/5/2017", 4.0),
        ],
        landing_lines=make_csv_landing_rows("a.csv", "4,4,3/6/2017 0:00,8", "broken"),
        order_line_feed=[make_change(2, 5, "4/1/2017", 16.0)],
        text_fix_batches=[CITY_CORRECTION | {"entry_id": 1, "batch_no": 1}],
    )


def get_reported_sales(warehouse, raw):
    report_df = reports.report_executive_overview(
        warehouse.spark, raw, View(warehouse=warehouse.root)
    )
    return report_df.filter("level = 'total'").first().net_sales


def list_stored_files(warehouse):
    return {
        path
        for table in MONTH_PARTITIONED_TABLES
        for path in warehouse.read(table).inputFiles()
    }


def parse_partition_months(paths):
    return {int(path.split("/")[-2].partition("=")[2]) for path in paths}


@pytest.mark.parametrize(
    "table, noticing",
    [
        (silver.TYPED_TABLE, silver.silver_standardise),
        (silver.STANDARDISED_TABLE, silver.silver_apply_fixes),
        (storing.CORRECTED_TABLE, silver.silver_quality_report),
    ],
)
def test_silver_jobs_raise_on_row_count_mismatch(
    spark, raw, warehouse, awkward_lines, table, noticing
):
    warehouse.overwrite(table, awkward_lines.limit(2))
    for job in {noticing, silver.silver_quality_report}:
        with pytest.raises(DataContractError, match="row counts differ"):
            job(spark, raw, warehouse.root)


def test_fact_order_item_audits_orphan_keys_against_stored_dimensions(
    spark, raw, warehouse
):
    warehouse.overwrite("gold.dim_customer", spark.range(1).toDF("customer_id"))
    gold.gold_fact_order_item(spark, raw, warehouse.root)
    coverage_df = warehouse.read("audit.fact_order_item_key_coverage").filter(
        "orphan_keys > 0"
    )
    assert coverage_df.select("dimension", "orphan_keys").collect() == [("customer", 3)]


def test_sales_and_fulfilment_facts_join_to_corrected_geo_dimension(
    spark, raw, warehouse
):
    append_raw_file(raw, "text_fixes", [CITY_CORRECTION])
    dim_geo_df = gold.gold_dim_geo_corrected(spark, raw)
    sales_df = gold.gold_fact_sales(spark, raw).join(dim_geo_df, "geo_key")
    totals_df = (
        sales_df.groupBy("corrected_geo_key", "city")
        .sum("net_sales")
        .drop("corrected_geo_key")
    )
    assert_same_rows(totals_df.collect(), [("Berlín", 3.0), (None, 4.0)])
    assert (
        gold.gold_fact_fulfilment(spark, raw).join(dim_geo_df, "geo_key").count() == 3
    )
