"""Detect and redact personally identifiable information (PII).

Strict regexes match well-formed email addresses, IP addresses, card numbers and phone numbers. A
conditional random field (CRF) over word-shape features then tags each line to catch what the
regexes miss: numbers in other formats or with an invalid check digit, account numbers, access
tokens, street addresses, and names that follow a title.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from quayline.llm.batches import (
    find_run_starts,
    split_words,
    to_valid_text,
    make_text_udf,
)
from quayline.llm.crf import LinearChainCRF, TokenFeatures, TokenSequences, fit_crf

PATTERN_PII_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*PATTERN_PII_KINDS, "account", "secret", "name", "address")
MAX_TRAINING_ROWS = 10_000

# Context words that often appear next to PII, grouped by cue category.
CUE_WORDS = {
    "title": "mr mrs ms dr prof dear",
    "name": "name",
    "street": "street avenue road lane boulevard",
    "secret": "token secret password key api_key apikey access_token bearer",
    "phone": "phone tel call fax mobile",
    "account": "account iban ssn",
    "card": "card",
}

_CUE_BY_WORD = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}
_PUNCTUATION = "\"'.,;:!?<>[]{}“”‘’«»#*$%&|"
# The email and IP regexes also consume invalid candidates, to stay linear on very long words.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IP_OCTET = re.compile(r"0*(?:1?[0-9]{1,2}|2[0-4][0-9]|25[0-5])")
_WORD_CORE = re.compile(r"[(+]*\w(?:\S*[\w)=])?")
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
# A word shape with more punctuation marks than this is reduced to its set of distinct marks.
_MAX_MARKS = 5
_CHUNK_BYTES = 1 << 22


class Span(NamedTuple):
    """A PII span in code point offsets, end exclusive."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def fit_tagger(
    examples: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> LinearChainCRF:
    """Train the CRF on a small table of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Uses at most ``max_training_rows`` rows, sampled by hash. Null texts, incomplete spans and kinds
    not in ``PII_KINDS`` are ignored. A tagger trained on no examples detects nothing.
    """
    rows = examples.select(to_valid_text("text").alias("text"), "spans")
    rows = (
        rows.orderBy(xxhash64("text"), "text", "spans")
        .limit(max_training_rows)
        .collect()
    )
    tokens = _Tokens(pa.array([row.text for row in rows], pa.string()))
    labels = []
    for index, (text, spans) in enumerate(rows):
        valid_spans = [
            s
            for s in spans or ()
            if s and s.kind in PII_KINDS and None not in (s.start, s.end)
        ]
        for start, end in tokens.extents(index, text):
            kinds = [
                span.kind
                for span in valid_spans
                if span.start < end and start < span.end
            ]
            labels.append(1 + PII_KINDS.index(kinds[0]) if kinds else 0)
    labels = np.array(labels, int)
    return fit_crf(tokens.descriptions, tokens.lines, labels, 1 + len(PII_KINDS))


def find_personal_data(documents: DataFrame, tagger: LinearChainCRF) -> DataFrame:
    """Add ``spans`` (``kind``, ``start``, ``end``, ``by_pattern``), sorted by start, then kind.

    Offsets are in code points, end exclusive. All regex matches are included, even when different
    kinds overlap. Spans from the tagger never overlap a regex match.

    Only ``text`` is read, without truncation; null and empty texts have no spans. Duplicate rows
    get identical spans, an existing ``spans`` column is overwritten, and empty input gives empty
    output.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(_detect_spans(tagger, texts)), pa.list_(_SPAN_TYPE))

    return_type = (
        "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    )
    return documents.withColumn(
        "spans",
        make_text_udf(detect_batch, return_type, _CHUNK_BYTES)(to_valid_text("text")),
    )


def redact_personal_data(documents: DataFrame, tagger: LinearChainCRF) -> DataFrame:
    """Replace each :func:`find_personal_data` span in ``text`` with a placeholder like ``[EMAIL]``.

    Overlapping or adjacent spans are merged and use the first span's placeholder. Null texts,
    texts without PII and all other columns are unchanged.
    """
    redacted = make_text_udf(partial(_redact, tagger), "string", _CHUNK_BYTES)(
        to_valid_text("text")
    )
    return documents.withColumn("text", coalesce(redacted, "text"))


def find_pattern_spans(text: str) -> list[Span]:
    """Return each regex's leftmost non-overlapping matches that pass validation."""
    validators = (
        (_EMAIL, lambda value: "@" in value),
        (
            _IP,
            lambda value: "." in value
            and all(map(_IP_OCTET.fullmatch, value.split("."))),
        ),
        (
            _CARD,
            lambda value: 12 <= len(digits := _extract_digits(value)) <= 19
            and _passes_luhn(digits),
        ),
        (_PHONE, lambda value: 9 <= len(_extract_digits(value)) <= 15),
    )
    return [
        Span(kind, *match.span(), by_pattern=True)
        for kind, (pattern, is_valid) in zip(PATTERN_PII_KINDS, validators)
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def extract_token_features(word: str) -> TokenFeatures:
    """Return a word's shape, length bucket, cue category and trailing punctuation."""
    stripped = word.strip(_PUNCTUATION)
    trailing_punctuation = word[-1] if word.endswith((".", ",", ":")) else ""
    if stripped.isalpha():
        shape = "a" if stripped.islower() else "Aa" if stripped.istitle() else "A"
        return shape, "", _CUE_BY_WORD.get(stripped.lower(), ""), trailing_punctuation
    char_classes = ["9" if c.isdigit() else "a" if c.isalpha() else c for c in stripped]
    shape = "".join(char_class for char_class, _ in groupby(char_classes))
    # Collapse alternating letters and digits: typical of keys, but the exact order has no signal.
    shape = re.sub("[a9]{4,}", "x", shape)
    n_digits = char_classes.count("9")
    n_letters = char_classes.count("a")
    length_bucket = f"{min(n_digits, 24)} digits"
    if n_letters:
        length_bucket = f"{min(len(stripped) // 8, 8)}, mostly {'digits' if n_digits > 2 * n_letters else 'letters'}"
    punctuation = re.sub("[a9x]", "", shape)
    if len(punctuation) > _MAX_MARKS:
        shape = "…" + "".join(sorted(set(punctuation)))
    return (
        shape,
        length_bucket,
        _CUE_BY_WORD.get(stripped.lower(), ""),
        trailing_punctuation,
    )


class _Tokens:
    """A tokenised batch of texts, with one sequence of token features per line."""

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(texts, "\n")
        self.words, self.indexes, line_ids = split_words(lines.flatten())
        self.rows = pc.list_parent_indices(lines).to_numpy()[line_ids]
        self.offsets = np.searchsorted(self.rows, np.arange(len(texts) + 1))
        features_to_id: dict[TokenFeatures, int] = {}
        feature_ids = [
            features_to_id.setdefault(extract_token_features(word), len(features_to_id))
            for word in self.words
        ]
        self.descriptions = list(features_to_id)
        lengths = np.diff(find_run_starts(line_ids), append=len(line_ids))
        self.lines = TokenSequences(
            np.array(feature_ids, np.int32)[self.indexes], lengths
        )

    def of_row(self, row: int) -> slice:
        return slice(self.offsets[row], self.offsets[row + 1])

    def extents(self, row: int, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each word in the row's text."""
        end = 0
        for index in self.indexes[self.of_row(row)].tolist():
            start = text.index(self.words[index], end)
            end = start + len(self.words[index])
            yield start, end


def _detect_spans(tagger: LinearChainCRF, texts: pa.Array) -> Iterator[list[Span]]:
    tokens = _Tokens(texts)
    labels = tagger.decode(tokens.descriptions, tokens.lines)
    tagged_rows = set(tokens.rows[labels > 0].tolist())
    for row, may_match in enumerate(
        pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    ):
        text = texts[row].as_py() if may_match or row in tagged_rows else ""
        spans = find_pattern_spans(text) if may_match else []
        if row in tagged_rows:
            labelled_tokens = zip(
                labels[tokens.of_row(row)].tolist(), tokens.extents(row, text)
            )
            spans += _build_tagged_spans(text, labelled_tokens, spans)
        yield sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def _build_tagged_spans(
    text: str, labelled_tokens: Iterable[tuple], pattern_spans: list[Span]
) -> list[Span]:
    """Build spans from tagged tokens outside regex matches, merging neighbours of the same kind."""
    chars = list(text)
    for span in pattern_spans:
        chars[span.start : span.end] = "\n" * (span.end - span.start)
    masked_text = "".join(chars)
    spans: list[Span] = []
    for label, offsets in labelled_tokens:
        for match in _WORD_CORE.finditer(masked_text, *offsets) if label else ():
            kind, (start, end) = PII_KINDS[label - 1], match.span()
            if (
                spans
                and spans[-1].kind == kind
                and masked_text[spans[-1].end : start] == " "
            ):
                start = spans.pop().start
            spans.append(Span(kind, start, end, by_pattern=False))
    return spans


def _redact(tagger: LinearChainCRF, texts: pa.Array) -> pa.Array:
    """Return the redacted texts, with null where no PII was detected."""
    redacted = [None] * len(texts)
    for row, spans in enumerate(_detect_spans(tagger, texts)):
        if spans:
            text, parts, end = texts[row].as_py(), [], 0
            for span in spans:
                if span.start > end or not parts:
                    parts += [text[end : span.start], f"[{span.kind.upper()}]"]
                end = max(end, span.end)
            redacted[row] = "".join([*parts, text[end:]])
    return pa.array(redacted, pa.string())


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
