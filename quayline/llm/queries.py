"""Queries that run each corpus operator with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from quayline.llm import quality_rules
from quayline.llm.batches import to_utf8_bytes
from quayline.llm.decontamination import flag_contamination
from quayline.llm.html_extraction import extract_main_text
from quayline.llm.personal_data import PATTERN_PII_KINDS, find_personal_data, fit_tagger
from quayline.llm.personal_data_examples import generate_labelled_examples
from quayline.llm.piece_encoding import PieceModel, encode_pieces
from quayline.llm.quality_classifier import fit_rule_ensemble, score_quality
from quayline.llm.repeated_spans import remove_repeated_spans
from quayline.llm.simhash import near_duplicate_groups
from quayline.llm.tables import read_corpus_table
from quayline.llm.token_counts import count_tokens, load_wordpiece_vocabulary
from quayline.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

NUM_FOLDS = 5
MIN_GOOD_SCORE = 0.3

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# URL keywords that suggest ads, pornography, gambling, drug sales or spam.
SUSPECT_URL_WORDS = (
    "ads adult bets betting casino pills poker porn spam viagra xxx".split()
)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain ``benchmark`` items, verbatim or paraphrased."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contamination(_texts(spark, data_dir), benchmark).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a fifth of the ids."""
    documents = _texts(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    return score_quality(documents, fit_rule_ensemble(documents, train_labels)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in repeated passages and a hash of the remaining bytes."""
    n_bytes = length(to_utf8_bytes("text")).cast("long")
    return remove_repeated_spans(_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its path template.

    A suspect keyword is only a noisy label: it blocks nothing unless most URLs with the same
    template contain one.
    """
    is_suspect = lower("url").rlike(
        f"(?<![a-z])({'|'.join(SUSPECT_URL_WORDS)})(?![a-z])"
    )
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES, is_suspect
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the quality rules."""
    counts = {
        "n_words": quality_rules.n_words,
        "word_chars": quality_rules.word_chars,
        "n_symbols": quality_rules.n_symbols,
        "n_dup_lines": quality_rules.n_dup_lines,
        "n_repeat_words": quality_rules.n_repeat_words,
    }
    evaluated_df = quality_rules.apply_quality_rules(
        _texts(spark, data_dir), counts=counts
    )
    base_failed = expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return evaluated_df.select(
        "doc_id", *counts, base_failed.alias("base_failed"), "kept"
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with merge dropout and a round-trip check."""
    return encode_pieces(_texts(spark, data_dir), PieceModel()).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts, a hash of those matches, and all PII spans."""

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(items, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    tagger = fit_tagger(generate_labelled_examples(spark))
    return find_personal_data(_texts(spark, data_dir), tagger).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_PII_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, greedy WordPiece tokens and unknown words."""
    return count_tokens(_texts(spark, data_dir), load_wordpiece_vocabulary()).drop(
        "text"
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
