"""Tests for file ingestion, CSV exports, warehouse storage and Spark session setup."""

import csv
import gzip
import itertools
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quayline import session
from quayline.errors import DataContractError
from quayline.medallion.bronze import parse_records
from quayline.plans.bronze import bronze_ingest
from quayline.sources import files
from quayline.sources.csv_exchange import export_tables, read_csv
from tests.awkward import TEXTS
from tests.compare import assert_same_rows
from tests.helpers import append_raw_file, create_df, settings


def test_ingest_reports_outcome_for_each_landing_file(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    csv_bytes = b"Order Item Id\n1\n"
    contents = {
        "a.csv": csv_bytes,
        "B.CSV": csv_bytes,
        "c.csv.gz": gzip.compress(csv_bytes),
        "d": b"x\ny",
    }
    for name, content in contents.items():
        (tmp_path / "landing" / name).write_bytes(content)
    rows = bronze_ingest(spark, str(tmp_path)).collect()
    outcomes = {Path(row.file_name).name: row.outcome for row in rows}
    assert outcomes == dict.fromkeys(contents, "loaded") | {"d": "bad_id"}

    append_raw_file(tmp_path, "landing_lines", [])
    with pytest.raises(DataContractError, match="both"):
        bronze_ingest(spark, str(tmp_path))


def test_csv_export_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    rows = [
        (2**63 - 1 - i, text, 0.1 + i * 1e15)
        for i, text in enumerate([*TEXTS, "007", None])
    ]
    source_df = create_df(spark, "id bigint, text string, amount double", rows)
    export_tables(spark, {"things": source_df}, str(tmp_path))

    loaded_df = read_csv(spark, f"{tmp_path}/things", dict(source_df.dtypes))
    assert_same_rows(
        loaded_df.collect(), [(key, text or None, amount) for key, text, amount in rows]
    )
    stdlib_rows = []
    for part_file in (tmp_path / "things").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            stdlib_rows += [
                (record["id"], record["text"]) for record in csv.DictReader(csv_file)
            ]
    assert_same_rows(stdlib_rows, [(str(key), text or "") for key, text, _ in rows])


def test_read_csv_matches_columns_by_name(spark, tmp_path):
    path = tmp_path / "edited.csv"
    path.write_text(" ZIP ,extra,Id\n007,x,1\n")
    assert read_csv(spark, str(path), {"id": "bigint", "zip": "string"}).collect() == [
        (1, "007")
    ]
    with pytest.raises(DataContractError, match="price"):
        read_csv(spark, str(path), {"price": "double"})


def test_republished_view_reflects_overwritten_rows_and_schema(spark, warehouse):
    warehouse.overwrite("silver.things", create_df(spark, "a int", [[1], [2]]))
    warehouse.publish_view("silver.current", "silver.things")
    warehouse.overwrite("silver.things", create_df(spark, "b string", [["x"]]))
    view_df = warehouse.publish_view("silver.current", "silver.things")
    assert [row.asDict() for row in view_df.collect()] == [{"b": "x"}]


def test_find_raises_on_partially_written_table(spark, warehouse):
    assert warehouse.find("silver.things") is None
    files.create_marker(spark, f"{warehouse.path('silver.things')}/part-0.parquet")
    with pytest.raises(DataContractError, match="stopped"):
        warehouse.find("silver.things")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(session.CHECKPOINT_DIR_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df, metrics = session.materialise_with_metrics(spark.range(10), total=F.sum("id"))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert (df.count(), metrics) == (10, {"total": 45})
    with files.scratch_folder(spark) as scratch_dir:
        assert Path(scratch_dir).parent == checkpoint_dir and Path(scratch_dir).exists()
    assert not Path(scratch_dir).exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_SETTING):
        session.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_tuning_defaults_do_not_override_user_config(spark):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    with settings(spark, {config_key: "12345"}):
        assert session.apply_tuning_defaults(spark).conf.get(config_key) == "12345"
