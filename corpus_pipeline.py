"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve the input columns. Every stage handles nulls, duplicate rows, extra columns, very long
texts and empty input; see the underlying operators for details.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quayline.llm.decontamination import drop_contaminated
from quayline.llm.personal_data import fit_tagger, redact_personal_data
from quayline.llm.personal_data_examples import generate_labelled_examples
from quayline.llm.piece_encoding import PieceModel, encode_pieces
from quayline.llm.quality_rules import drop_low_quality
from quayline.llm.simhash import drop_near_duplicates
from quayline.llm.stages import compute_input_version, load_or_compute_stage
from quayline.llm.tables import read_corpus_table
from quayline.session import new_scratch_path, apply_tuning_defaults


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    apply_tuning_defaults(spark)
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``, preserving all rows and nulls."""
    redacted = redact_personal_data(docs, fit_tagger(generate_labelled_examples(spark)))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids. Null and empty texts yield no tokens."""
    return encode_pieces(docs, PieceModel()).drop("text")


STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    Checkpoints go to a new path in the shared scratch directory. If ``work_folder`` is set, they
    go there instead, and stages already completed for the same input files are skipped. Code
    changes don't invalidate checkpoints, so use a new folder after changing the code.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint_dir = new_scratch_path(spark)
    if work_folder:
        checkpoint_dir = f"{work_folder}/{compute_input_version(spark, sf_dir, ['documents', 'benchmark'])}"
    for name, stage in STAGES:
        docs = load_or_compute_stage(
            spark, f"{checkpoint_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
