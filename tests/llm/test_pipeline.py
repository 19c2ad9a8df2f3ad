"""End-to-end tests that every stage is reflected in the corpus pipeline's tokenised output."""

import pytest
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from quayline.llm.__main__ import main
from quayline.llm.piece_encoding import decode_pieces
from tests.llm.corpus import documents, generate_text


def test_encodes_only_filtered_deduplicated_and_redacted_documents(
    spark, tmp_path, piece_model
):
    original = generate_text(1, 3000)
    item = generate_text(2, 30)
    pii_prefix = generate_text(3, 50)
    texts = [
        original,
        "too short",
        original,
        original + " more",
        f"{generate_text(4, 99)} {item}",
    ]
    # The e-mail address is synthetic.
    texts += [f"{pii_prefix} jo@mail.example", generate_text(5, 50).upper(), None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = spark.createDataFrame([(0, item)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    decoded_df = decode_pieces(corpus_pipeline.run(spark, str(tmp_path)), piece_model)
    assert sorted(decoded_df.select("doc_id", "text", "n_chars").collect()) == [
        (0, original, len(original)),
        (5, f"{pii_prefix} [EMAIL]", len(pii_prefix) + 8),
    ]


def test_interrupted_run_resumes_unless_input_changes(spark, tmp_path, monkeypatch):
    calls = []

    def make_append_stage(name, suffix):
        def stage(spark, docs, sf_dir):
            calls.append(name)
            return docs.withColumn("text", concat("text", suffix))

        return name, stage

    def run_pipeline(last_suffix):
        stages = [
            make_append_stage("first", lit("1")),
            make_append_stage("last", last_suffix),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        calls.clear()
        result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))
        return sorted(row.text for row in result_df.collect()), calls

    documents(spark, ["a"]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.range(0).write.parquet(str(tmp_path / "benchmark.parquet"))
    with pytest.raises(Exception, match="stopped midway"):
        run_pipeline(raise_error(lit("stopped midway")))
    assert run_pipeline(lit("2")) == (["a12"], ["last"])
    assert run_pipeline(lit("2")) == (["a12"], [])

    documents(spark, ["b"]).write.parquet(
        str(tmp_path / "documents.parquet"), mode="append"
    )
    assert run_pipeline(lit("2")) == (["a12", "b12"], ["first", "last"])


def test_cli_saves_job_output(spark, tmp_path):
    documents(spark, ["two words"]).write.parquet(str(tmp_path / "documents.parquet"))
    main(
        [
            "word_piece_counts",
            "--data",
            str(tmp_path),
            "--save",
            str(tmp_path / "counts"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "counts")).collect() == [(0, 2, 2, 0)]
