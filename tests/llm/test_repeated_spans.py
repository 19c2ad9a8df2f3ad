"""Tests for external suffix sorting and repeated span removal against brute-force references."""

import hashlib
import heapq
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quayline.llm import queries
from quayline.llm.external_memory import BlockStore, ExternalPriorityQueue
from quayline.llm.induced_sorting import StoredText, sort_suffixes
from quayline.llm.repeated_spans import remove_repeated_spans
from quayline.llm.tables import read_corpus_table
from tests.llm.corpus import collect_by_doc_id, documents, generate_text

runs = st.tuples(
    st.sampled_from([b"a", b"b", b"c", b"ab"]), st.sampled_from([1, 1, 2, 5, 15])
)
strings = st.lists(runs, max_size=25).map(
    lambda parts: b"".join(s * n for s, n in parts)
)


def assert_sorts(texts, store):
    stored_text = StoredText(store)
    for start in range(0, len(texts), 3):
        stored_text.append(
            np.frombuffer(b"\0".join([*texts[start : start + 3], b""]), np.uint8)
        )
    rows = [row for batch in sort_suffixes(stored_text) for row in batch.tolist()]
    joined = b"\0".join([*texts, b""])
    suffixes = [joined[row[0] : joined.index(0, row[0])] for row in rows]
    assert sorted(row[0] for row in rows) == [
        i for i, symbol in enumerate(joined) if symbol
    ]
    assert suffixes == sorted(suffixes, reverse=True)
    lcp_lengths = [len(commonprefix(pair)) for pair in pairwise([b"", *suffixes, b""])]
    assert [tuple(row[1:]) for row in rows] == list(pairwise(lcp_lengths))


def compute_reference_removal(texts, min_length):
    """Yield the removed spans and remaining bytes for each text, computed by brute force."""
    encoded_docs = [(text or "").encode() for text in texts]
    counts = Counter(
        doc[i : i + min_length]
        for doc in encoded_docs
        for i in range(len(doc) - min_length + 1)
    )
    for doc in encoded_docs:
        mask = bytearray(len(doc))
        for i in range(len(doc) - min_length + 1):
            if counts[doc[i : i + min_length]] > 1:
                mask[i : i + min_length] = b"x" * min_length
        kept_bytes = bytes(byte for byte, masked in zip(doc, mask) if not masked)
        yield [match.span() for match in re.finditer(b"x+", mask)], kept_bytes


def assert_removes(spark, texts, min_length, **options):
    result_df = remove_repeated_spans(
        documents(spark, texts), min_length, **options
    ).orderBy("doc_id")
    actual = [(row.removed_spans, row.kept_bytes) for row in result_df.collect()]
    assert actual == list(compute_reference_removal(texts, min_length))


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(strings, min_size=1, max_size=6))
def test_suffix_and_lcp_arrays_match_naive_sort(texts):
    assert_sorts(texts + texts[:2], BlockStore("", memory_bytes=1 << 30, block_rows=64))


def test_sort_spills_to_disk_when_shard_exceeds_memory_limit(tmp_path):
    texts = [generate_text(seed % 20, 40).encode() + b"-" * seed for seed in range(40)]
    with BlockStore(str(tmp_path), sum(map(len, texts)) // 20, block_rows=128) as store:
        assert_sorts(texts, store)
    assert store.spilled_blocks > 100
    assert not list(tmp_path.iterdir())


def test_external_priority_queue_matches_heapq(tmp_path):
    rng, heap = np.random.default_rng(0), []
    with BlockStore(str(tmp_path), memory_bytes=256, block_rows=4) as store:
        queue = ExternalPriorityQueue(store)
        for step in range(60):
            keys = [np.arange(50) + 50 * step, rng.integers(-99, 99, 50)]
            queue.push(np.column_stack(keys).astype(np.int32))
            heap = sorted(heap + list(zip(*(key.tolist() for key in keys[::-1]))))
            assert queue.pop(7)[:, ::-1].tolist() == [
                list(heapq.heappop(heap)) for _ in range(7)
            ]
        assert [
            tuple(row[::-1]) for batch in queue.drain() for row in batch.tolist()
        ] == sorted(heap)


def test_repeated_passages_match_brute_force_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.001")
    rows = read_corpus_table(spark, data_dir, "documents").collect()
    expected = [
        (
            row.doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, (spans, kept_bytes) in zip(
            rows, compute_reference_removal([row.text for row in rows], 200)
        )
        for size in [len(row.text.encode())]
    ]
    assert sorted(queries.repeated_passages(spark, data_dir).collect()) == sorted(
        expected
    )


def test_handles_length_threshold_overlaps_and_section_boundaries(spark):
    letters = "".join(random.Random(0).choices("abcdefghijklmnop", k=140_000))
    short = letters[:199]
    exact = letters[300:500]
    split = letters[600:900]
    long_text = letters[1000:]
    texts = [
        f"1{short}2",
        f"3{short}4",
        f"5{exact}6",
        exact,
        split[:150],
        split[150:],
        split,
    ]
    texts += [
        "z" * 200,
        "y" * 201,
        "é" + "uvw" * 70,
        long_text,
        long_text[65_400:65_900],
    ]
    assert_removes(spark, texts, 200)


def test_oversized_groups_and_sort_spills_do_not_affect_result(
    spark, without_broadcasts
):
    rng = random.Random(1)
    passage = generate_text(0, 25)
    texts = [
        f"{generate_text(i, 6)} {passage} {generate_text(100 + i, 6)}"
        for i in range(1, 40)
    ]
    texts += ["".join(rng.choices(["ab", "aab", "a" * 9], k=40)) for _ in range(10)]
    assert_removes(
        spark, texts, 40, max_group_pieces=3, shard_bytes=2000, sort_memory_bytes=999
    )


def test_partial_utf8_sequence_becomes_replacement_character(spark):
    shared_text = "".join(random.Random(2).choices("abcdefgh", k=250))
    result_df = remove_repeated_spans(
        documents(spark, [f"1{shared_text}é", f"2{shared_text}è"])
    )
    assert collect_by_doc_id(result_df, "kept_text") == ["1\ufffd", "2\ufffd"]
