"""Tests that copied and paraphrased benchmark items are flagged and clean documents are not."""

import random

import numpy as np
import pytest

from quayline.llm import queries
from quayline.llm.decontamination import flag_contamination
from quayline.llm.latent_space import (
    SPLITS_PER_TASK,
    WordHasher,
    fit_latent_space,
    coalesce_input_splits,
)
from quayline.llm.tables import read_corpus_table
from tests.helpers import create_df
from tests.llm.corpus import collect_by_doc_id, documents, generate_text

BENCHMARK_ITEMS = [
    generate_text(1000 + i, num_words)
    for i, num_words in enumerate([15, 20, 30, 45, 60, 300] * 5)
]


def create_benchmark_df(spark, texts=BENCHMARK_ITEMS):
    return create_df(spark, "item_id bigint, text string", list(enumerate(texts)))


def make_contaminated_text(seed, passage):
    return f"{generate_text(seed, 10 + seed % 37)} {passage} {generate_text(5000 + seed, 60)}"


def reworded(text):
    """Simulate a paraphrase by replacing, deleting and inserting one word in every twelve."""
    edits = {2: "{0}x", 6: "", 9: "{0} indeed"}
    return " ".join(
        edits.get(i % 12, "{0}").format(word) for i, word in enumerate(text.split())
    )


def test_sample_leaks_match_substring_search(spark, sample_dir):
    items = (
        read_corpus_table(spark, sample_dir, "benchmark").orderBy("item_id").collect()
    )
    texts = collect_by_doc_id(read_corpus_table(spark, sample_dir, "documents"), "text")
    expected = [
        [i.item_id for i in items if i.text.upper() in text.upper()] for text in texts
    ]
    assert any(expected)
    assert (
        collect_by_doc_id(queries.benchmark_leaks(spark, sample_dir), "item_ids")
        == expected
    )


@pytest.mark.parametrize("block_bytes", [10_000, 1 << 20])
def test_flags_copies_and_paraphrases_but_not_shuffled_words(spark, block_bytes):
    def shuffle_words(text):
        return " ".join(random.Random(0).sample(text.split(), len(text.split())))

    transforms = [
        str,
        lambda text: text.upper().replace(" ", " — "),
        reworded,
        shuffle_words,
    ]
    texts = [
        make_contaminated_text(i, transform(item))
        for transform in transforms
        for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    texts += [
        make_contaminated_text(7, " ".join(BENCHMARK_ITEMS[5].split()[100:125])),
        generate_text(9, 60_000) + " " + BENCHMARK_ITEMS[0],
    ]
    flagged_df = flag_contamination(
        documents(spark, texts), create_benchmark_df(spark), block_bytes=block_bytes
    )
    expected_ids = [[i] for i in range(len(BENCHMARK_ITEMS))]
    assert collect_by_doc_id(flagged_df, "item_ids") == expected_ids * 3 + [[]] * len(
        BENCHMARK_ITEMS
    ) + [[5], [0]]


def test_flags_loose_paraphrase_only_with_matching_answer(spark):
    question = [f"term{i}" for i in range(30)]
    paraphrase = " ".join(
        word if i % 5 < 3 else "other" for i, word in enumerate(question)
    )
    item = (7, " ".join(question), "42 apples")
    benchmark_df = create_df(
        spark, "item_id bigint, text string, answer string", [item]
    )
    texts = [
        make_contaminated_text(1, f"{paraphrase}? 42 apples."),
        make_contaminated_text(2, f"{paraphrase}? 43 apples."),
        "42 apples",
    ]
    flagged_df = flag_contamination(documents(spark, texts), benchmark_df)
    assert collect_by_doc_id(flagged_df, "lcs_share") == [0.6, None, None]


@pytest.mark.parametrize("items", [[], [None, "", "too few words"]])
def test_benchmark_without_usable_items_flags_nothing(spark, items):
    docs_df = documents(spark, ["too few words", generate_text(1, 50), None])
    assert not any(
        collect_by_doc_id(
            flag_contamination(docs_df, create_benchmark_df(spark, items)),
            "contaminated",
        )
    )


def test_word_hasher_ignores_case_and_punctuation_and_splits_ideographs():
    words = WordHasher()(["Él, said—“hi”", "él said hi", "", "漢字x"])
    assert words.offsets.tolist() == [0, 3, 6, 6, 9]
    assert words.hashes[:3].tolist() == words.hashes[3:6].tolist()
    assert len(set(words.hashes.tolist())) == 6


def test_singular_values_reflect_topic_count(spark):
    topics = [" ".join(f"topic{t}word{i}" for i in range(24)) for t in range(3)]
    singular_values = fit_latent_space(documents(spark, topics * 3000)).singular_values
    assert np.all(np.diff(singular_values) <= 0)
    assert singular_values[2] > 2 * singular_values[3]


def test_partition_count_scales_with_input_splits(spark):
    num_tasks = 5 * spark.sparkContext.defaultParallelism
    input_df = spark.range(0, 10**6, 1, num_tasks * SPLITS_PER_TASK)
    assert coalesce_input_splits(input_df).rdd.getNumPartitions() == num_tasks
