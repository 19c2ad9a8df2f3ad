"""Tests for subword encoding and token counts against the reference tokenizer libraries."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from quayline.llm import piece_encoding, queries
from quayline.llm.piece_encoding import decode_pieces, encode_pieces, load_processor
from quayline.llm.tables import read_corpus_table
from quayline.llm.token_counts import (
    WordPieceCounter,
    count_tokens,
    load_wordpiece_vocabulary,
)
from tests.llm.corpus import collect_by_doc_id, documents, generate_text

EDGE_CASE_TEXTS = ["", " ", "  two  spaces ", "a\tb\r\n\0", "😀𓀀 漢字", "<s>"]
EDGE_CASE_TEXTS += ["a" * 999, " " * 99, "the" * 99]


def build_wordpiece_tokenizer(vocabulary):
    token_to_id = {token: i for i, token in enumerate(["[UNK]", *vocabulary])}
    tokenizer = Tokenizer(models.WordPiece(token_to_id, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def encode_texts(model, texts, dropout):
    return model.encode(texts, np.arange(len(texts)) * 10**15, dropout)


def test_token_ids_match_sentencepiece_without_dropout(spark, sample_dir, piece_model):
    texts = (
        collect_by_doc_id(read_corpus_table(spark, sample_dir, "documents"), "text")
        + EDGE_CASE_TEXTS
    )
    encoded_df = encode_pieces(documents(spark, texts), piece_model, dropout=0)
    assert collect_by_doc_id(encoded_df, "token_ids") == load_processor().encode(texts)


def test_segmentation_is_determined_by_seed_and_round_trips(spark, piece_model):
    texts = [generate_text(1, 300), "a▁b ▁", *EDGE_CASE_TEXTS]
    docs_df = documents(spark, texts)
    seed1_df, seed2_df = (
        encode_pieces(docs_df, piece_model, seed=seed) for seed in (1, 2)
    )
    rerun_df = encode_pieces(docs_df.repartition(5), piece_model, seed=1)
    assert (
        collect_by_doc_id(rerun_df, "token_ids")
        == collect_by_doc_id(seed1_df, "token_ids")
        != collect_by_doc_id(seed2_df, "token_ids")
    )
    assert (
        collect_by_doc_id(decode_pieces(seed2_df.drop("text"), piece_model), "text")
        == texts
    )


@settings(max_examples=100, deadline=None, database=None)
@given(texts=st.lists(st.text(), min_size=1, max_size=4), dropout=st.floats(0, 1))
def test_arbitrary_text_round_trips(piece_model, texts, dropout):
    decoded = piece_model.decode(encode_texts(piece_model, texts, dropout))
    assert [data.decode() for data in decoded.to_pylist()] == texts


def test_token_count_increases_with_dropout_up_to_one_per_character(piece_model):
    text = "the quick brown fox jumps over the lazy dog " * 50
    counts = [
        len(encode_texts(piece_model, [text], dropout)[0])
        for dropout in (0, 0.1, 0.5, 1)
    ]
    assert counts == sorted(set(counts)) and counts[-1] == len(text) + 1


def test_merge_skip_rate_matches_dropout(piece_model):
    token_count = len(encode_texts(piece_model, [" ".join("a" * 20_000)], 0.25)[0])
    assert token_count / 20_000 == pytest.approx(1.25, abs=0.01)


def test_scan_and_heap_merge_strategies_match(piece_model, monkeypatch):
    texts = [generate_text(2, 300), *EDGE_CASE_TEXTS]
    results = []
    for limit in (1, 10**6):
        monkeypatch.setattr(piece_encoding, "_MAX_SCANNED_CHARS", limit)
        results.append(encode_texts(piece_model, texts, 0.3).to_pylist())
    assert results[0] == results[1]


def test_decode_handles_null_special_and_invalid_ids(spark, piece_model):
    id_lists = [None, [], [1, 2], [None, -5, 10**6], [int(piece_model.byte_ids[0xC3])]]
    tokens_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )
    assert collect_by_doc_id(decode_pieces(tokens_df, piece_model), "text") == [
        "",
        "",
        "",
        "\ufffd" * 3,
        "\ufffd",
    ]


def test_encoding_is_lossless_on_sample_data(spark, sample_dir):
    assert all(
        collect_by_doc_id(queries.piece_encodings(spark, sample_dir), "lossless")
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    vocabulary=st.sets(st.from_regex("(##)?[abc]{1,5}", fullmatch=True), max_size=20),
    letters=st.sets(st.sampled_from(["a", "b", "c", "##a", "##b", "##c"]), min_size=4),
    word=st.text("abc", min_size=1, max_size=14),
)
def test_wordpiece_counter_matches_greedy_tokenization(vocabulary, letters, word):
    tokens = build_wordpiece_tokenizer(vocabulary | letters).encode(word).tokens
    expected = 0 if tokens == ["[UNK]"] else len(tokens)
    assert WordPieceCounter(vocabulary | letters).count(word) == expected


def test_token_counts_match_reference_wordpiece_tokenizer(spark, sample_dir):
    texts = collect_by_doc_id(read_corpus_table(spark, sample_dir, "documents"), "text")
    vocabulary = load_wordpiece_vocabulary()
    edge_cases = [*EDGE_CASE_TEXTS, "“don't”—##a", "a\u00a0b\u3000c"]
    encodings = build_wordpiece_tokenizer(vocabulary).encode_batch(texts + edge_cases)
    actual = sorted(queries.word_piece_counts(spark, sample_dir).collect())
    actual += sorted(
        count_tokens(documents(spark, edge_cases), vocabulary).drop("text").collect()
    )
    expected = [
        (len(set(enc.word_ids)), len(enc.ids), enc.ids.count(0)) for enc in encodings
    ]
    assert [row[1:] for row in actual] == expected
