"""Helpers for building small test corpora. All text is generated from random syllables."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import create_df

SYLLABLES = "ka lo mi ren sto va é bur ña dil pe qu os tü an wex".split()
FUNCTION_WORDS = "the of and to in is a that".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    separators = [" "] * 20 + [", ", ". ", ".\n"]
    return "".join(
        generate_word() + rng.choice(separators) for _ in range(num_words)
    ).rstrip()


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_df(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).coalesce(2)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]
