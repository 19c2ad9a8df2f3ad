"""Tests for explicit URL rules and learned path templates. All URLs are synthetic."""

import duckdb
from pyspark.sql.functions import col

from quayline.llm import cross_checks, queries
from quayline.llm.tables import read_corpus_table
from quayline.llm.url_filter import TreeSettings, UrlRule, filter_urls
from tests.helpers import create_df, get_physical_plan

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/1",
        "://",
        "http://example.org",
        "http://example.org?x=/es/",
    ),
    *(
        "HTTP://WWW.Example.ORG/es/É#x",
        "http://example.org/ES/",
        "http://notexample.org/es/",
    ),
    *(
        "http://example.org:80/es/",
        "http://ÉX.com/de/\n1",
        "a://com/fr/?u=http://example.org/es/",
    ),
    *(
        "http://example.org/en/10",
        "http://example.org/en/2",
        "http://a.org/" + "x/" * 50_000,
    ),
]


def classify_urls(spark, labelled_urls, rules=(), settings=TreeSettings()):
    rows = [(i, url, is_spam) for i, (url, is_spam) in enumerate(labelled_urls)]
    pages_df = create_df(spark, "page_id bigint, url string, spam boolean", rows)
    results = filter_urls(pages_df, rules, col("spam"), settings).collect()
    return {row.host + row.path: (row.template, row.verdict) for row in results}


def test_hosts_paths_and_rules_match_sql(spark, sample_dir, tmp_path):
    edge_cases_df = create_df(
        spark, "page_id bigint, url string", list(enumerate(EDGE_CASE_URLS, 10**6))
    )
    pages_df = (
        read_corpus_table(spark, sample_dir, "pages")
        .drop("html")
        .union(edge_cases_df)
        .union(edge_cases_df)
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'"
        )
        expected = connection.sql(cross_checks.URL_RULE_MATCHES_SQL).fetchall()
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    actual = [(*row[:4], row.rule and row.verdict) for row in verdicts_df.collect()]
    assert sorted(actual) == sorted(expected)
    assert "Python" not in get_physical_plan(verdicts_df)


def test_merges_similar_branches_and_blocks_spam_template(spark, without_broadcasts):
    urls = [
        (f"http://a.test/{segment}/{i}", False)
        for segment in ("news", "sport")
        for i in range(30)
    ]
    urls += [(f"http://a.test/go/{'x' * i}", i > 1) for i in range(1, 21)]
    urls += [("http://a.test/go/unseen", None), ("http://b.test/go/unseen", None)]
    urls += [("http://a.test/news/99", True), ("http://a.test/go/help", True)]
    actual = classify_urls(spark, urls, [UrlRule("allow", "a.test", "/go/help")])
    assert actual["a.test/news/99"] == actual["a.test/sport/2"] == ("/*/{n}", "allow")
    assert actual["a.test/go/unseen"] == actual["a.test/go/x"] == ("/go/*", "block")
    assert actual["a.test/go/help"] == ("/go/*", "allow")
    assert actual["b.test/go/unseen"] == ("/go/unseen", "allow")


def test_applies_smoothing_id_placeholders_and_depth_limit(spark):
    urls = [("http://few.test/1", True), ("http://few.test/2", True)]
    urls += [(f"http://many.test/{i}f00dcafe9/a/b{i}", True) for i in range(10)]
    actual = classify_urls(spark, urls, settings=TreeSettings(levels=2))
    assert actual["few.test/1"] == ("/{n}", "allow")
    assert actual["many.test/3f00dcafe9/a/b3"] == ("/{id}/a/b{n}", "block")
