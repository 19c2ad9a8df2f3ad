"""Heuristic quality rules, run as a short-circuit cascade.

A document is rejected by the first rule it fails, so rule order affects cost but never whether it
is kept. :func:`plan_cascade` profiles every rule on a sample, then greedily orders the rules by
rejections per second on the documents that earlier rules have not rejected.
"""

import operator
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, struct

from quayline.llm.batches import (
    make_struct_array,
    to_valid_text,
    make_text_udf,
    with_struct_fields,
)

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
REPEAT_WINDOW_WORDS = 8
SAMPLE_ROWS = 2000


class Text:
    """A document's UTF-8 bytes. ``text[measure]`` lazily computes and caches a metric."""

    def __init__(self, data: bytes):
        self.data = data
        self._known: dict[Callable, object] = {}

    def __getitem__(self, measure: Callable):
        if measure not in self._known:
            self._known[measure] = measure(self)
        return self._known[measure]


class Rule(NamedTuple):
    """A named predicate that returns true for documents to reject."""

    name: str
    rejects: Callable[[Text], bool]


class RuleProfile(NamedTuple):
    """Document count and per-rule runtime for sampled documents that fail the same rules."""

    broken: Sequence[bool]
    documents: int
    seconds: Sequence[float]


def words(text: Text) -> list[bytes]:
    """Split the text on ASCII whitespace."""
    return text.data.split()


def n_words(text: Text) -> int:
    """Count the words."""
    return len(text[words])


def word_chars(text: Text) -> int:
    """Count code points, excluding ASCII whitespace."""
    return len(text.data.translate(None, WHITE_SPACE).decode())


def n_symbols(text: Text) -> int:
    """Count characters typical of markup and spam."""
    return len(text.data) - len(text.data.translate(None, SYMBOLS))


def line_counts(text: Text) -> Counter:
    """Count the occurrences of each non-blank line."""
    return Counter(filter(bytes.strip, text.data.split(b"\n")))


def n_dup_lines(text: Text) -> int:
    """Count non-blank lines that duplicate an earlier line."""
    return text[line_counts].total() - len(text[line_counts])


def dup_line_bytes(text: Text) -> int:
    """Count the bytes in non-blank lines that duplicate an earlier line."""
    return sum(len(line) * (count - 1) for line, count in text[line_counts].items())


def n_repeat_words(text: Text) -> int:
    """Count words covered by repeated 8-grams, including their first occurrences."""
    ngrams = list(zip(*(text[words][offset:] for offset in range(REPEAT_WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = np.flatnonzero(np.fromiter(map(counts.get, ngrams), np.int64) > 1)
    return REPEAT_WINDOW_WORDS + int(
        np.minimum(np.diff(starts), REPEAT_WINDOW_WORDS).sum()
    )


def n_echo_words(text: Text) -> int:
    """Count words that repeat the preceding word."""
    return sum(map(operator.eq, text[words], text[words][1:]))


def n_upper_words(text: Text) -> int:
    """Count words with at least one letter in A-Z and none in a-z."""
    return sum(map(bytes.isupper, text[words]))


def n_letter_words(text: Text) -> int:
    """Count words that contain an ASCII letter or any non-ASCII character."""
    return len(
        text.data.translate(
            None, ASCII_NON_LETTERS.translate(None, WHITE_SPACE)
        ).split()
    )


RULES = (
    Rule("too_few_words", lambda text: text[n_words] < 20),
    Rule(
        "repeated_phrases", lambda text: 100 * text[n_repeat_words] > 30 * text[n_words]
    ),
    Rule(
        "repeated_lines",
        lambda text: text[n_dup_lines] > 1
        and 100 * text[dup_line_bytes] > 30 * len(text.data),
    ),
    Rule("echoed_words", lambda text: 100 * text[n_echo_words] > 30 * text[n_words]),
    Rule("many_symbols", lambda text: 4 * text[n_symbols] > text[n_words]),
    Rule("mostly_capitals", lambda text: 10 * text[n_upper_words] > 6 * text[n_words]),
    Rule("few_letters", lambda text: 2 * text[n_letter_words] < text[n_words]),
    Rule("short_words", lambda text: text[word_chars] < 2 * text[n_words]),
    Rule("long_words", lambda text: text[word_chars] > 20 * text[n_words]),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    counts: Mapping[str, Callable[[Text], int]] | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and one column per entry in ``counts``.

    ``rejected_by`` is the first failing rule in the planned order. That order depends on timings,
    so the name may vary between runs for a text that fails several rules; ``kept`` is deterministic.

    Only ``text`` is read, without truncation. Null is treated as empty and fails ``too_few_words``.
    Duplicate rows get identical results, empty input gives empty output, and existing columns with
    the same names are overwritten.
    """
    counts = dict(counts or {})
    cascade = plan_cascade(documents, rules, sample_rows)
    return_type = ", ".join(
        [*(f"{name} long" for name in counts), "kept boolean, rejected_by string"]
    )
    evaluate_udf = make_text_udf(
        partial(_evaluate_cascade, cascade, counts), return_type
    )
    return with_struct_fields(
        documents, evaluate_udf(to_valid_text("text").cast("binary"))
    )


def drop_low_quality(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, with all columns unchanged."""
    packed_df = documents.select("text", struct("*").alias("row"))
    return apply_quality_rules(packed_df, rules).filter("kept").select("row.*")


def plan_cascade(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """Order the rules by their cost and selectivity on about ``sample_rows`` documents."""
    fraction = min(1.0, sample_rows / max(1, documents.count()))
    profile_udf = make_text_udf(
        partial(_profile_rules, rules), "broken array<boolean>, seconds array<double>"
    )
    timings_df = documents.sample(fraction, seed=0).select(
        profile_udf(to_valid_text("text").cast("binary"))
    )
    profiles_df = (
        timings_df.toDF("trial")
        .groupBy("trial.broken")
        .agg(
            F.count("*"),
            array(*(F.sum(get("trial.seconds", i)) for i in range(len(rules)))),
        )
    )
    return order_rules(rules, [RuleProfile(*row) for row in profiles_df.collect()])


def order_rules(rules: Sequence[Rule], profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Greedily order the rules by rejections per second on the remaining documents.

    Ties are broken by lower cost, then by original order.
    """

    def priority(rule_index: int) -> tuple[float, float]:
        n_rejected = sum(
            profile.documents for profile in profiles if profile.broken[rule_index]
        )
        seconds = sum(profile.seconds[rule_index] for profile in profiles)
        return n_rejected / max(seconds, 1e-9), -seconds

    remaining, cascade = list(range(len(rules))), []
    while remaining:
        best_index = max(remaining, key=priority)
        remaining.remove(best_index)
        cascade.append(rules[best_index])
        profiles = [profile for profile in profiles if not profile.broken[best_index]]
    return cascade


def _profile_rules(rules: Sequence[Rule], texts: pa.Array) -> pa.Array:
    """Time every rule on every text, using a fresh ``Text`` so cached metrics don't skew costs."""
    failed = np.zeros((len(texts), len(rules)), bool)
    seconds = np.zeros(failed.shape)
    for row, data in enumerate(texts.to_pylist()):
        for rule_index, rule in enumerate(rules):
            start_time = time.perf_counter()
            failed[row, rule_index] = rule.rejects(Text(data))
            seconds[row, rule_index] = time.perf_counter() - start_time
    return make_struct_array(
        broken=pa.array(list(failed)), seconds=pa.array(list(seconds))
    )


def _evaluate_cascade(
    cascade: Sequence[Rule], counts: Mapping[str, Callable], texts: pa.Array
) -> pa.Array:
    values = np.zeros((len(counts), len(texts)), np.int64)
    reasons = []
    for row, text in enumerate(map(Text, texts.to_pylist())):
        reasons.append(
            next((rule.name for rule in cascade if rule.rejects(text)), None)
        )
        values[:, row] = [text[count_fn] for count_fn in counts.values()]
    rejected_by = pa.array(reasons, pa.string())
    fields = dict(zip(counts, values))
    return make_struct_array(
        **fields, kept=rejected_by.is_null(), rejected_by=rejected_by
    )
