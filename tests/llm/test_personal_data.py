"""Tests for PII patterns, the CRF tagger and redaction. All names, numbers and keys are synthetic."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from quayline.llm import queries
from quayline.llm.crf import (
    CONTEXT_OFFSETS,
    LinearChainCRF,
    TokenSequences,
    compute_marginals,
)
from quayline.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    find_pattern_spans,
    redact_personal_data,
)
from quayline.llm.personal_data_examples import generate_labelled_examples
from quayline.llm.tables import read_corpus_table
from tests.llm.corpus import collect_by_doc_id, documents, generate_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"a@._ -+(1é", "b@c.d", "0255.", "256", "1.2.", "4111111111111111"]


def is_valid(kind, candidate):
    digits = [int(c) for c in candidate if c.isdigit()]
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text):
    matches = [
        (k, m) for k, pattern in PATTERNS.items() for m in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_linear_time_patterns_match_reference_regexes(parts):
    text = "".join(parts)
    assert [span[:3] for span in find_pattern_spans(text)] == find_reference_spans(text)


def test_sample_spans_include_all_pattern_matches_and_skip_clean_text(
    spark, sample_dir
):
    texts = collect_by_doc_id(read_corpus_table(spark, sample_dir, "documents"), "text")
    for text, row in zip(
        texts, sorted(queries.personal_data_spans(spark, sample_dir).collect())
    ):
        spans = sorted(find_reference_spans(text), key=lambda span: span[1])
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert set(serialised_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(spans or re.search("[0-9a-fA-F]{16}", text))


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    weights = np.zeros((len(CONTEXT_OFFSETS), 4, 3))
    weights[CONTEXT_OFFSETS.index(0)] = emissions = rng.normal(size=(4, 3))
    token_features = [(str(i),) for i in range(4)]
    feature_index = {feature: i for i, feature in enumerate(token_features)}
    model = LinearChainCRF(feature_index, weights, rng.normal(size=(3, 3)))
    lengths = np.array([3, 1, 5, 2, 5])
    tokens = rng.integers(0, 4, lengths.sum())
    best_paths, expected_marginals = [], []
    for sequence in np.split(tokens, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(sequence))))
        transition_scores = [
            sum(model.transitions[pair] for pair in pairwise(path)) for path in paths
        ]
        potentials = np.exp(emissions[sequence, paths].sum(axis=1) + transition_scores)
        best_paths.append(paths[np.isclose(potentials, potentials.max())].tolist())
        expected_marginals += np.tensordot(
            potentials / potentials.sum(), np.eye(3)[paths], 1
        ).tolist()
    sequences = TokenSequences(tokens, lengths)
    decoded = np.split(model.decode(token_features, sequences), np.cumsum(lengths)[:-1])
    assert all(
        path.tolist() in tied_paths for path, tied_paths in zip(decoded, best_paths)
    )
    marginals, _ = compute_marginals(model, np.eye(5, 4), sequences)
    assert marginals == pytest.approx(
        np.array(expected_marginals)[sequences.order], abs=1e-5
    )


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    held_out_df = generate_labelled_examples(spark, 500, seed=99).withColumnRenamed(
        "spans", "truth"
    )
    true_positives = predicted_positives = actual_positives = 0
    for row in find_personal_data(held_out_df, tagger).collect():
        truth, predicted = (
            {i for s in spans for i in range(s.start, s.end)} for spans in row[1:]
        )
        true_positives += len(truth & predicted)
        predicted_positives += len(predicted)
        actual_positives += len(truth)
    assert (
        true_positives / predicted_positives > 0.97
        and true_positives / actual_positives > 0.97
    )


def test_redaction_replaces_only_personal_data(spark, tagger):
    cases = {
        "😀 To jo@mail.example, or call (212) 555-0147.": "😀 To [EMAIL], or call [PHONE].",
        "We met Dr. Ada Quill at 12 Mill Street today": "We met Dr. [NAME] at [ADDRESS] today",
        'so token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" it is': 'so token = "[SECRET]" it is',
        "paid by 1234567812345678 from 10.0.0.1": "paid by [CARD] from [IP]",
        "win 1234567812345678$$$ or **212-555-0147**": "win [CARD]$$$ or **[PHONE]**",
        "use QZXW7K2M9PLD4TT6RB1C for it": "use [SECRET] for it",
        "pay into XY12ABCD34567890123456 today": "pay into [ACCOUNT] today",
        "see 10.0.0.1@mail.example now": "see [EMAIL] now",
    }
    clean_texts = [
        None,
        "",
        generate_text(1, 2000),
        "New York had 8,336,817 people in 2019, see Version 2.0.",
    ]
    redacted_df = redact_personal_data(documents(spark, [*cases, *clean_texts]), tagger)
    assert collect_by_doc_id(redacted_df, "text") == [*cases.values(), *clean_texts]


def test_untrained_tagger_returns_only_pattern_matches(spark):
    untrained_tagger = fit_tagger(
        generate_labelled_examples(spark, 5).filter(lit(False))
    )
    result_df = find_personal_data(
        documents(spark, ["a@b.c 212-555-0147"]), untrained_tagger
    )
    assert collect_by_doc_id(result_df, "spans") == [[("email", 0, 5, True)]]
