"""Tests for SimHash fingerprints, edges and clusters against brute-force references."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from quayline.llm import queries
from quayline.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    near_duplicate_groups,
)
from quayline.llm.tables import read_corpus_table
from tests.helpers import create_df
from tests.llm.corpus import collect_by_doc_id, documents, generate_text


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_reference_clusters(fingerprints, radius=4):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return find_connected_components(fingerprints, edges)


def test_simhash_groups_match_brute_force_on_sample_data(spark, sample_dir):
    rows = read_corpus_table(spark, sample_dir, "documents").collect()
    fingerprints = {row.doc_id: plain_fingerprint(row.text) for row in rows}
    expected = [
        (i, f"{fingerprints[i]:016x}", cluster)
        for i, cluster in compute_reference_clusters(fingerprints).items()
    ]
    assert sorted(queries.simhash_groups(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_handles_case_whitespace_short_texts_and_tied_bits(spark):
    texts = [
        "A b\tC\x0bd",
        "a b c d",
        "É b",
        "é b",
        "a\u00a0b",
        "a b c d e",
        " \n",
        "",
        None,
    ]
    groups_df = near_duplicate_groups(documents(spark, texts))
    assert [f % 2**64 for f in collect_by_doc_id(groups_df, "fingerprint")] == [
        *map(plain_fingerprint, texts)
    ]
    assert collect_by_doc_id(groups_df, "component_id") == [0, 0, 2, 3, 4, 5, 6, 6, 6]


@pytest.mark.parametrize(
    "radius, corpus_size", [(0, 0), (1, 0), (3, 0), (4, 0), (4, 10**11)]
)
def test_hamming_edges_are_within_radius_and_match_reference_clusters(
    spark, radius, corpus_size
):
    rng, values = random.Random(radius), set()
    for _ in range(12):
        value, flippable_bits = rng.getrandbits(64), rng.sample(
            range(64), rng.choice([8, 64])
        )
        for _ in range(25):
            value ^= sum(
                1 << bit for bit in rng.sample(flippable_bits, rng.randint(1, 5))
            )
            values.add(value)
    signed_rows = [(value - (value >> 63 << 64),) for value in values]
    fingerprints_df = create_df(spark, "fingerprint bigint", signed_rows)
    edge_rows = build_hamming_edges(fingerprints_df, corpus_size, radius).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in edge_rows]
    assert len(edges) == len(set(edges))
    assert all((a ^ b).bit_count() <= radius for a, b in edges)
    assert find_connected_components(values, edges) == compute_reference_clusters(
        {v: v for v in values}, radius
    )


def test_large_cluster_is_deduplicated_to_one_document(spark, without_broadcasts):
    original = generate_text(1, 3000)
    duplicates = [original] * 100 + [f"{original} end{i}" for i in range(100)]
    texts = [generate_text(2, 50), *duplicates, generate_text(3, 50)]
    assert collect_by_doc_id(
        drop_near_duplicates(documents(spark, texts)), "doc_id"
    ) == [0, 1, 201]
