"""Tests for the quality rule cascade and the rule-ensemble classifier."""

import duckdb
import pytest
from pyspark.sql.functions import avg, expr

from quayline.llm import cross_checks, queries
from quayline.llm.quality_classifier import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
)
from quayline.llm.quality_rules import (
    RULES,
    RuleProfile,
    Rule,
    Text,
    apply_quality_rules,
    order_rules,
    plan_cascade,
)
from quayline.llm.tables import read_corpus_table
from tests.helpers import create_df, get_physical_plan
from tests.llm.corpus import collect_by_doc_id, documents, generate_text

CLEAN_TEXT = generate_text(1, 200)
# Synthetic low-quality texts, keyed by the rule that should reject them.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(2, 19),
    "repeated_phrases": " ".join([generate_text(3, 12)] * 5),
    "repeated_lines": "".join(
        f"{generate_text(i, 2)}\nclick here to subscribe\n" for i in range(20)
    ),
    "echoed_words": "".join(f"{word} " * 3 for word in CLEAN_TEXT.split()),
    "many_symbols": CLEAN_TEXT.replace(" ", "## "),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "few_letters": " ".join(str(1000 + 7 * i) for i in range(50)),
    "short_words": " ".join(CLEAN_TEXT),
    "long_words": " ".join(generate_text(i, 9).replace(" ", "") for i in range(40)),
}


def assert_counts_match_sql(spark, data_dir, file_pattern):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/{file_pattern}'")
        expected = connection.sql(cross_checks.TEXT_COUNTS_SQL).fetchall()
    actual = queries.quality_rule_verdicts(spark, str(data_dir)).collect()
    assert sorted(row[:-1] for row in actual) == sorted(expected)
    assert not any(row.kept and row.base_failed for row in actual)


def test_counts_match_sql_on_sample_data(spark, sample_dir):
    assert_counts_match_sql(spark, sample_dir, "documents.parquet")


def test_counts_match_sql_on_edge_cases(spark, tmp_path):
    texts = [
        None,
        "",
        " \n \n",
        "a\r\na\na\r\n",
        "x " * 8,
        "x " * 9,
        "a\u00a0b\x0b😀\x1c",
    ]
    documents(spark, [*texts, *LOW_QUALITY_TEXTS.values()]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_counts_match_sql(spark, tmp_path, "documents.parquet/*.parquet")


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.name)
def test_rule_rejects_low_quality_text_and_accepts_clean_text(rule):
    assert rule.rejects(Text(LOW_QUALITY_TEXTS[rule.name].encode()))
    assert not rule.rejects(Text(CLEAN_TEXT.encode()))


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [Rule(name, bool) for name in ("slow", "twin", "best")]
    profiles = [
        RuleProfile([False, True, True], 50, [9.0, 1.1, 1.0]),
        RuleProfile([True, False, False], 60, [9.0, 1.1, 1.0]),
    ]
    assert [rule.name for rule in order_rules(rules, profiles)] == [
        "best",
        "slow",
        "twin",
    ]


def test_cascade_runs_cheaper_rule_first(spark):
    expensive_rule = Rule(
        "costly", lambda text: sum(range(200_000)) and b"spam" in text.data
    )
    rules = [expensive_rule, Rule("cheap", lambda text: b"spam" in text.data)]
    docs_df = documents(spark, ["spam", "ham"] * 10)
    assert [rule.name for rule in plan_cascade(docs_df, rules)] == ["cheap", "costly"]
    assert (
        collect_by_doc_id(apply_quality_rules(docs_df, rules), "rejected_by")
        == ["cheap", None] * 10
    )


def test_rule_verdicts_match_labels(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    rows = (
        queries.quality_rule_verdicts(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(row.kept == bool(row.quality) for row in rows if not row.base_failed)


def test_classifier_is_accurate_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    acceptance_rates = dict(
        held_out_df.groupBy("quality").agg(avg("predicted")).collect()
    )
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.08


def test_held_out_labels_do_not_leak_into_scores(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.001")
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = read_corpus_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    before, after = (
        collect_by_doc_id(queries.quality_scores(spark, d), "score")
        for d in (data_dir, tmp_path)
    )
    assert before == pytest.approx(after)


def test_lasso_model_is_sparse_and_scores_without_shuffle_or_python_udf(
    spark, sample_dir
):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_rule_ensemble(docs_df, labels_df, penalty=0.05)
    assert 0 < len(model.weights) <= 30
    assert len(str(model).splitlines()) == 1 + len(model.weights)
    plan = get_physical_plan(score_quality(docs_df, model))
    assert "Exchange" not in plan and "Python" not in plan


def test_rule_weight_applies_only_when_all_conditions_hold(spark):
    rule = (Condition("word_count", True, 1.0), Condition("upper_share", False, 0.5))
    scored_df = score_quality(
        documents(spark, ["a b", "A B", "a"]), RuleEnsemble(-50.0, {rule: 50.0})
    )
    assert collect_by_doc_id(scored_df, "score") == pytest.approx([0.5, 0, 0])


@pytest.mark.parametrize(
    "labels, score",
    [([], 1 / 2), ([(0, 1), (0, 1), (1, 0), (1, 1), (None, 0), (2, None)], 3 / 4)],
)
def test_score_falls_back_to_smoothed_prior_with_fewer_than_two_classes(
    spark, labels, score
):
    docs_df = documents(spark, ["a", None, "c"])
    model = fit_rule_ensemble(
        docs_df, create_df(spark, "doc_id bigint, quality int", labels)
    )
    assert collect_by_doc_id(score_quality(docs_df, model), "score") == pytest.approx(
        [score] * 3
    )
