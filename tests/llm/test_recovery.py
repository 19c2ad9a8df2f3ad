"""Tests that operators with shuffles return the same rows after simulated executor loss."""

import pytest
from pyspark.sql import functions as F

from quayline.llm.repeated_spans import remove_repeated_spans
from quayline.llm.simhash import drop_near_duplicates
from tests.llm.corpus import collect_by_doc_id, documents, generate_text


@pytest.fixture
def losses(spark, monkeypatch):
    """Drop all shuffle output and cached blocks after each checkpoint, and record each loss."""
    df_class = type(spark.range(0))
    java_context = spark.sparkContext._jsc
    loss_events = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        spark_env = java_context.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for cached_rdd in java_context.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        loss_events.append(checkpointed_df.columns)
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_executor_loss)
    return loss_events


def test_drop_near_duplicates_recovers_from_executor_loss(spark, losses):
    original = generate_text(1, 3000)
    docs_df = documents(
        spark, [original, generate_text(2, 50), original, f"{original} more"]
    )
    assert collect_by_doc_id(
        drop_near_duplicates(docs_df.repartition(3)), "doc_id"
    ) == [0, 1]
    assert losses


def test_remove_repeated_spans_recovers_from_executor_loss(spark, losses):
    shared_text = generate_text(1, 80)
    unique_text = generate_text(2, 80)
    docs_df = documents(spark, [f"a{shared_text}b", f"c{shared_text}d", unique_text])
    assert collect_by_doc_id(
        remove_repeated_spans(docs_df.repartition(3)), "kept_text"
    ) == ["ab", "cd", unique_text]
    assert losses
