"""Test the join, ranking, graph and merge operators against plain Python reference results."""

import datetime
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from quayline.errors import DataContractError
from quayline.operators import checks
from quayline.operators.calendar import fill_missing_periods
from quayline.operators.components import connected_components
from quayline.operators.joins import Lookup, lookup_join
from quayline.operators.merge import MergeTable
from quayline.operators.ranking import top_n_by_rank, with_rank
from tests.compare import assert_same_rows
from tests.helpers import create_df, get_physical_plan, settings

LEFT_ROWS = [(1, "hot"), (2, "hot"), (3, None), (4, "absent"), (5, "twice")]
LOOKUP_ROWS = [("hot", 10), (None, 20), ("twice", 30), ("twice", 31), ("unused", 40)]
MATCHED_ROWS = [
    (1, "hot", 10),
    (2, "hot", 10),
    (3, None, 20),
    (5, "twice", 30),
    (5, "twice", 31),
]
EXPECTED_BY_JOIN_TYPE = {
    "inner": MATCHED_ROWS,
    "left": [*MATCHED_ROWS, (4, "absent", None)],
    "semi": [row for row in LEFT_ROWS if row[1] != "absent"],
    "anti": [(4, "absent")],
}


def run_lookup(spark, how):
    left_df = create_df(spark, "id int, key string", LEFT_ROWS)
    lookup_df = create_df(spark, "key string, n int", LOOKUP_ROWS)
    return lookup_join(left_df, lookup_df, ["key"], how)


@pytest.mark.parametrize("how", EXPECTED_BY_JOIN_TYPE)
def test_small_lookup_uses_broadcast_join(spark, how):
    joined_df = run_lookup(spark, how)
    assert_same_rows(joined_df.collect(), EXPECTED_BY_JOIN_TYPE[how])
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", EXPECTED_BY_JOIN_TYPE)
def test_large_lookup_uses_shuffle_join(spark, without_broadcasts, how):
    joined_df = run_lookup(spark, how)
    assert_same_rows(joined_df.collect(), EXPECTED_BY_JOIN_TYPE[how])
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_skewed_key_is_spread_across_partitions(spark, without_broadcasts):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    left_df = spark.range(0, 30_000, 1, 32).select(join_key)
    lookup_df = spark.range(30_000).toDF("key")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(left_df, lookup_df, ["key"], "inner").withColumn(
            "task", spark_partition_id()
        )
        hot_key_counts = joined_df.filter("key = 0").groupBy("task").count().collect()
    assert sum(row["count"] for row in hot_key_counts) == 10_000
    assert max(row["count"] for row in hot_key_counts) < 3_500


def test_is_empty_detects_empty_lookup(spark):
    assert Lookup(spark.range(5).filter("id < 0"), ["id"]).is_empty
    assert not Lookup(spark.range(1), ["id"]).is_empty


def test_rank_within_group_matches_reference(spark):
    rng = random.Random(3)
    values = [
        0.0,
        -0.01,
        0.01,
        -5e6,
        1e12,
        *(round(rng.uniform(99, 103), 1) for _ in range(40)),
    ]
    rows = [(rng.choice(["a", "b", None]), rng.choice(values)) for _ in range(300)]
    scores_df = create_df(spark, "team string, score double", rows)
    expected = [(g, v, 1 + sum(h == g and w > v for h, w in rows)) for g, v in rows]
    assert_same_rows(
        with_rank(scores_df, "rank", col("score"), ["team"]).collect(), expected
    )


def test_top_n_keeps_ties_and_limits_before_shuffle(spark):
    scores_df = create_df(spark, "score int", [[9], [7], [7], [7], [1]]).repartition(3)
    top_df = top_n_by_rank(scores_df, "rank", col("score"), 2)
    assert_same_rows(top_df.collect(), [(9, 1), (7, 2), (7, 2), (7, 2)])
    assert "WindowGroupLimit" in get_physical_plan(top_df)


@pytest.mark.parametrize("shape", ["chain", "star", "random", "loops"])
def test_connected_components_match_min_label_propagation(spark, shape):
    rng = random.Random(5)
    nodes = rng.sample(range(1000), 120)
    edges = {
        "chain": list(zip(nodes, nodes[1:])),
        "star": [(max(nodes), node) for node in nodes],
        "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(70)],
        "loops": [(1, 1), (2, 3), (3, 2), (3, 2)],
    }[shape]
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    components_df = connected_components(
        create_df(spark, "a int, b int", edges), "a", "b"
    )
    assert_same_rows(
        components_df.collect(), [pair for pair in labels.items() if pair[0] != pair[1]]
    )


def test_fills_missing_periods_for_each_group(spark):
    months = [datetime.date(2016, month, 1) for month in (1, 2, 3)]
    rows = [("a", months[0], 1), (None, months[2], 2)]
    series_df = create_df(spark, "shop string, month date, n int", rows)
    filled_df = fill_missing_periods(series_df, ["shop"], "month", "1 month").select(
        "shop", "month", "n"
    )
    expected = [
        *zip("aaa", months, [1, None, None]),
        *zip([None] * 3, months, [None, None, 2]),
    ]
    assert_same_rows(filled_df.collect(), expected)


class TestMergeTable:
    SCHEMA = "id int, version int, value string, month int"
    FIRST = [(1, 1, "a", 1), (2, 5, "b", 1), (3, 1, "c", 2)]
    CHANGES = [
        (1, 3, "new", 9),
        (1, 2, "superseded", 9),
        (2, 4, "stale", 1),
        (4, 1, None, 3),
    ]
    MERGED = [(1, 3, "new", 1), (2, 5, "b", 1), (3, 1, "c", 2), (4, 1, None, 3)]

    def opened(self, warehouse):
        schema = create_df(warehouse.spark, self.SCHEMA, []).schema
        return MergeTable(warehouse, "silver.items", schema, "month")

    def merge(self, table, rows, **options):
        table.upsert(
            create_df(table.spark, self.SCHEMA, rows), ["id"], ["version"], **options
        )

    def test_upsert_keeps_latest_version_and_skips_unaffected_partitions(
        self, warehouse
    ):
        table = self.opened(warehouse)
        self.merge(table, self.FIRST)
        unaffected_partition = Path(table.folder.removeprefix("file:")) / "month=2"
        files_before = sorted(unaffected_partition.iterdir())
        for _ in range(2):
            self.merge(table, self.CHANGES)
            assert_same_rows(table.read().collect(), self.MERGED)
        assert sorted(unaffected_partition.iterdir()) == files_before

    def test_seed_is_used_only_on_initial_load(self, spark, warehouse):
        table = self.opened(warehouse)
        self.merge(table, self.CHANGES, seed=create_df(spark, self.SCHEMA, self.FIRST))
        self.merge(
            table, [], seed=create_df(spark, self.SCHEMA, [(8, 1, "ignored", 1)])
        )
        assert_same_rows(table.read().collect(), self.MERGED)

    def test_interrupted_upsert_is_recovered_on_open(self, warehouse, monkeypatch):
        table = self.opened(warehouse)
        self.merge(table, self.FIRST)
        monkeypatch.setattr(table, "_apply_pending", lambda: None)
        self.merge(table, self.CHANGES)
        assert_same_rows(table.read().collect(), self.FIRST)
        assert_same_rows(self.opened(warehouse).read().collect(), self.MERGED)

    def test_writes_do_not_require_success_markers(self, spark, warehouse):
        with settings(
            spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
        ):
            table = self.opened(warehouse)
            for row in self.FIRST:
                table.insert_new(create_df(spark, self.SCHEMA, [row]), ["id"])
            self.merge(table, self.CHANGES)
        assert_same_rows(table.read().collect(), self.MERGED)

    def test_insert_new_skips_existing_keys(self, spark, warehouse):
        table = self.opened(warehouse)
        for rows in ([], self.FIRST[:2] * 2, self.FIRST, []):
            table.insert_new(create_df(spark, self.SCHEMA, rows).distinct(), ["id"])
        assert_same_rows(table.read().collect(), self.FIRST)


def test_failed_checks_raise_data_contract_error(spark):
    df = create_df(spark, "id int, geo_key bigint", [(1, 5), (1, 6)])
    assert checks.require_equal_row_counts(first=df, second=df) == 2
    for failing_check in (
        lambda: checks.require_equal_row_counts(first=df, second=df.limit(0)),
        lambda: checks.require_unique(df, "id"),
        lambda: checks.require_string_columns(df, ["geo_key"]),
        lambda: checks.require_columns_absent(df, ["id"]),
    ):
        with pytest.raises(DataContractError):
            failing_check()
