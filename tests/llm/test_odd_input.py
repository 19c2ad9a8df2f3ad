"""Tests for operators and stages on nulls, duplicates, large texts, column conflicts and empty input."""

import pytest
from pyspark.sql.functions import col, create_map, lit

import corpus_pipeline
from quayline.llm.decontamination import flag_contamination
from quayline.llm.html_extraction import extract_main_text
from quayline.llm.personal_data import find_personal_data
from quayline.llm.piece_encoding import encode_pieces
from quayline.llm.quality_classifier import Condition, RuleEnsemble, score_quality
from quayline.llm.quality_rules import apply_quality_rules
from quayline.llm.repeated_spans import remove_repeated_spans
from quayline.llm.simhash import near_duplicate_groups
from quayline.llm.tables import read_corpus_table
from quayline.llm.token_counts import count_tokens
from quayline.llm.url_filter import filter_urls
from tests.llm.corpus import generate_text

ITEM = generate_text(1, 30)
TWICE = generate_text(2, 80)
# The e-mail address is synthetic.
LARGE_TEXT = f"{generate_text(3, 60_000)} {'x' * 20_000} {ITEM} jo@mail.example"
ROWS = [
    (1, None),
    (2, ""),
    (3, TWICE),
    (3, TWICE),
    (4, LARGE_TEXT),
    (5, generate_text(5, 40)),
    (5, generate_text(6, 40)),
]
ROWS += [(None, generate_text(7, 40)), (None, None)]
CONFLICTING_COLUMNS = (
    "row id kept score spans fingerprint component_id first words chars carried cut found offset "
    "text_hash item_ids cosine n_tokens n_words kept_text host bad template a.b"
).split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("odd_corpus")
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMNS} | {
        "tags": create_map(lit(1), lit(2))
    }
    null_columns = {"lang": "string", "source": "string", "n_chars": "long"}
    docs_df = spark.createDataFrame(ROWS, "doc_id long, text string").coalesce(2)
    docs_df = docs_df.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in null_columns.items()}
        | extra_columns
    )
    docs_df.write.parquet(str(path / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(9, ITEM), (9, ITEM), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def operators(spark, folder, tagger, piece_model):
    benchmark_df = read_corpus_table(spark, folder, "benchmark")
    word_count_model = RuleEnsemble(
        0.0, {(Condition("word_count", True, 60_031),): 99.0}
    )

    def apply_url_filter(df):
        pages_df = df.withColumnsRenamed({"doc_id": "page_id", "text": "url"})
        return filter_urls(pages_df, [], lit(False)).withColumnRenamed(
            "page_id", "doc_id"
        )

    return {
        "item_ids": lambda df: flag_contamination(df, benchmark_df),
        "score": lambda df: score_quality(df, word_count_model),
        "component_id": near_duplicate_groups,
        "size(removed_spans)": remove_repeated_spans,
        "host || verdict": apply_url_filter,
        "kept": apply_quality_rules,
        "lossless AND n_tokens > 0": lambda df: encode_pieces(df, piece_model),
        "right(text, 7)": lambda df: extract_main_text(
            df.withColumn("html", col("text"))
        ),
        "spans.kind": lambda df: find_personal_data(df, tagger),
        "int(sign(n_tokens))": lambda df: count_tokens(df, ["x", "##x"]),
    }


# Maps each operator's SQL expression to its expected values for null, empty, duplicate and large text.
EXPECTED = {
    "item_ids": [[], [], [], [9]],
    "score": [0.5, 0.5, 0.5, 1.0],
    "component_id": [1, 1, 3, 4],
    "size(removed_spans)": [0, 0, 1, 1],
    "host || verdict": ["allow"] * 4,
    "kept": [False, False, True, True],
    "lossless AND n_tokens > 0": [False, False, True, True],
    "right(text, 7)": ["", "", TWICE[-7:], "example"],
    "spans.kind": [[], [], [], ["email"]],
    "int(sign(n_tokens))": [0, 0, 1, 1],
}


@pytest.mark.parametrize("expression", EXPECTED)
def test_operators_return_expected_values_for_edge_cases(
    spark, folder, operators, expression
):
    docs_df = read_corpus_table(spark, folder, "documents")
    result_df = operators[expression](docs_df)
    actual = result_df.selectExpr("doc_id", expression).collect()
    null_value, empty_value, duplicate_value, large_value = EXPECTED[expression]
    assert len(actual) == len(ROWS) and len(set(result_df.columns)) == len(
        result_df.columns
    )
    values = [
        value
        for _, value in sorted(row for row in actual if row.doc_id in (1, 2, 3, 4))
    ]
    assert values == [
        null_value,
        empty_value,
        duplicate_value,
        duplicate_value,
        large_value,
    ]


@pytest.mark.parametrize("expression", EXPECTED)
def test_operators_return_no_rows_for_empty_input(spark, folder, operators, expression):
    empty_df = read_corpus_table(spark, folder, "documents").filter("doc_id = -1")
    assert operators[expression](empty_df).selectExpr(expression).collect() == []


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [None, 3, 3, 4, 5, 5]),
        ("simhash_near_dedup", [None, 1, 3, 4, 5, 5]),
        ("benchmark_decontamination", [None, None, 1, 2, 3, 3, 5, 5]),
        ("pii_redaction", [None, None, 1, 2, 3, 3, 4, 5, 5]),
        ("sentencepiece_encoding", [None, None, 1, 2, 3, 3, 4, 5, 5]),
    ],
)
def test_stages_keep_expected_rows_and_preserve_columns(spark, folder, name, kept):
    docs_df = read_corpus_table(spark, folder, "documents")
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs_df, folder)
    actual = result_df.collect()
    assert (
        sorted((row.doc_id for row in actual), key=lambda doc_id: doc_id or 0) == kept
    )
    if stage is not corpus_pipeline.encode:
        assert result_df.dtypes == docs_df.dtypes
        assert {row[column] for row in actual for column in CONFLICTING_COLUMNS} == {
            "mine"
        }
    assert stage(spark, docs_df.limit(0), folder).collect() == []
