"""A latent semantic space of passages: hashed TF-IDF, reduced by a distributed randomised SVD.

The passage-term matrix A is never materialised. The SVD uses the two-pass method of Halko,
Martinsson and Tropp, "Finding structure with randomness" (2011), and tasks return only fixed-size
partial sums:

1. Each task multiplies its rows of A by a random matrix, then by their transpose. This sketch of
   A^T A gives an orthonormal basis Q of the term space. The pass also counts document frequencies.
2. The small Gram matrix (AQ)^T (AQ) gives the singular values and rotates Q into singular vectors.

Between the passes, each term's row of Q is L2-normalised. Otherwise frequent terms would dominate
the rare terms that identify a passage.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayline.llm.batches import (
    to_code_points,
    chunk_batches,
    concat_ranges,
    to_valid_text,
)

# A passage is two strides long, so neighbouring passages overlap by half.
STRIDE_WORDS = 12
TERM_BITS = 15
NUM_TERMS = 1 << TERM_BITS
RANK = 112
OVERSAMPLING = 16
# Sized so that the arrays for one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 18
SPLITS_PER_TASK = 32

# Weight of the prior, in passages, that keeps the fit stable on a tiny corpus.
_SMOOTHING = 100
_NUM_SUM_PARTS = 256
_CACHE_BLOCK_ROWS = 512
_HASH_BASE = 0x9E3779B5
_JOINS = 1 << 21
# Kana and ideographs are written without spaces, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = (
    range(0x3040, 0x3100),
    range(0x3400, 0xA000),
    range(0x20000, 0x32400),
)


class HashedWords(NamedTuple):
    """Concatenated word hashes for a batch of texts, with the start offset of each text."""

    hashes: np.ndarray
    offsets: np.ndarray


class PassageEmbeddings(NamedTuple):
    """Unit vectors, with the indices of each passage's source text and first word."""

    vectors: np.ndarray
    texts: np.ndarray
    starts: np.ndarray


class WordHasher:
    """Tokenises text into alphanumeric words and hashes them case-insensitively."""

    def __init__(self):
        chars = map(chr, range(_UNSPACED_SCRIPT_RANGES[-1].stop + 1))
        # Lookup table: 0 for a separator, otherwise the lowercase code point, with the _JOINS
        # flag set if the character forms a word with its neighbours.
        values = [(ord(c.lower()[0]) | _JOINS) * c.isalnum() for c in chars]
        self.values = np.array(values, np.uint32)
        for block in _UNSPACED_SCRIPT_RANGES:
            self.values[block.start : block.stop] &= _JOINS - 1
        self.powers = self.inverse_powers = np.ones(0, np.uint32)

    def __call__(self, texts: list[str]) -> HashedWords:
        values = self.values.take(
            to_code_points(" ".join(["", *texts, ""])), mode="clip"
        )
        if len(values) > len(self.powers):
            self.powers, self.inverse_powers = (
                np.full(len(values) * 5 // 4, pow(_HASH_BASE, sign, 2**32)).cumprod(
                    dtype=np.uint32
                )
                for sign in (1, -1)
            )
        is_joining = values >= _JOINS
        starts = 1 + np.flatnonzero(
            (values[1:] > 0) & ~(is_joining[1:] & is_joining[:-1])
        )
        # Separators contribute 0, so a word's sum can safely extend to the start of the next word.
        values *= self.powers[: len(values)]
        hashes = (
            np.add.reduceat(values, starts, dtype=np.uint32)
            * self.inverse_powers[starts]
        )
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return HashedWords(hashes, np.searchsorted(starts, text_starts))


@dataclass(frozen=True)
class LatentSpace:
    """The singular values and one vector per hashed term, plus a final zero row for padding."""

    term_vectors: np.ndarray
    singular_values: np.ndarray

    def passages(self, words: HashedWords) -> PassageEmbeddings:
        """Embed overlapping passages that cover every word of every text."""
        terms, text_ids, starts = _build_term_rows(words, STRIDE_WORDS)
        stride_vectors = _sum_rows(self.term_vectors, terms)
        has_next = np.append(text_ids[1:] == text_ids[:-1], False)[: len(text_ids)]
        first_strides = np.flatnonzero(has_next | (starts == words.offsets[text_ids]))
        vectors = stride_vectors.take(first_strides + 1, 0, mode="clip")
        vectors[~has_next[first_strides]] = 0
        vectors += stride_vectors.take(first_strides, 0)
        return PassageEmbeddings(
            _l2_normalise(vectors), text_ids[first_strides], starts[first_strides]
        )


def fit_latent_space(
    documents: DataFrame, rank: int = RANK, seed: int = 0
) -> LatentSpace:
    """Fit the latent space on every passage in the corpus.

    Passages are folded in as left singular vectors, so all dimensions have equal weight and two
    passages aren't similar merely because they share a language.
    """
    texts = coalesce_input_splits(documents.select(to_valid_text("text").alias("text")))
    aggregate = partial(_aggregate_matrix, texts, WordHasher())
    sketch_dim = rank + OVERSAMPLING

    test_matrix = np.random.default_rng(seed).standard_normal(
        (NUM_TERMS + 1, sketch_dim), np.float32
    )
    test_matrix[-1] = 0
    counts, sketch = np.hsplit(
        aggregate(
            partial(_accumulate_sketch, test_matrix), (NUM_TERMS + 1, 1 + sketch_dim)
        ),
        [1],
    )
    idf = np.log((counts[-1] + _SMOOTHING) / (counts + 1))
    idf[-1] = 0
    # Ridge regularisation ensures full rank on any corpus and gives rare terms distinct directions.
    sketch = idf * sketch + test_matrix * (1 + np.mean(counts * idf))
    eigenvalues, eigenvectors = np.linalg.eigh(sketch.T @ sketch)
    basis = (
        idf * _l2_normalise(sketch @ (eigenvectors / np.sqrt(eigenvalues)))
    ).astype(np.float32)

    gram = aggregate(partial(_accumulate_gram, basis), (sketch_dim, sketch_dim))
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram + _SMOOTHING * np.mean(idf**2) * np.eye(sketch_dim)
    )
    singular_values = np.sqrt(eigenvalues[::-1][:rank])
    projection = (eigenvectors[:, ::-1][:, :rank] / singular_values).astype(np.float32)
    return LatentSpace(basis @ projection, singular_values)


def coalesce_input_splits(texts: DataFrame) -> DataFrame:
    """Coalesce input splits, since each task returns a full sketch regardless of its input size.

    Capping the splits per task limits the work to recompute after an executor is lost. The cap
    also preserves parallelism on a cluster whose executors haven't started yet.
    """
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.coalesce(
        max(2 * cores, -(-texts.rdd.getNumPartitions() // SPLITS_PER_TASK))
    )


def _aggregate_matrix(
    texts: DataFrame, hasher: WordHasher, add: Callable, shape: tuple
) -> np.ndarray:
    """Sum a matrix over all passages, splitting per-task sums into parts reduced in parallel."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.float32)
        for batch in batches:
            chunks = (
                hasher(rows["text"].to_pylist())
                for rows in chunk_batches([batch], CHUNK_BYTES)
            )
            add(
                total,
                np.concatenate(
                    [_build_term_rows(words, 2 * STRIDE_WORDS)[0] for words in chunks]
                ),
            )
        yield _to_record_batch(dict(enumerate(np.array_split(total, _NUM_SUM_PARTS))))

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(*batch.to_pydict().values()):
                totals[part] = totals.get(part, np.zeros(1)) + np.frombuffer(
                    values, np.float32
                )
        yield _to_record_batch(totals)

    schema = "part int, values binary"
    sums = (
        texts.mapInArrow(compute_partial_sums, schema)
        .repartition("part")
        .mapInArrow(merge_partial_sums, schema)
    )
    matrix = np.zeros(shape)
    parts = np.array_split(matrix, _NUM_SUM_PARTS)
    for part, values in sums.collect():
        parts[part].flat = np.frombuffer(values, np.float32)
    return matrix


def _to_record_batch(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = [part.astype(np.float32).tobytes() for part in parts.values()]
    columns = {
        "part": pa.array(list(parts), pa.int32()),
        "values": pa.array(values, pa.binary()),
    }
    return pa.record_batch(columns)


def _build_term_rows(
    words: HashedWords, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a row of distinct terms for every ``width`` words, padded with ``NUM_TERMS``.

    Returns the rows, with the indices of each row's source text and first word.
    """
    lengths = np.diff(words.offsets)
    row_counts = -(-lengths // width)
    terms = np.full(row_counts.sum() * width, NUM_TERMS, np.int32)
    mixed = (words.hashes ^ words.hashes >> 16) * _HASH_BASE
    terms[concat_ranges((np.cumsum(row_counts) - row_counts) * width, lengths)] = (
        mixed >> 32 - TERM_BITS
    )
    terms = np.sort(terms.reshape(-1, width))
    terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = NUM_TERMS
    text_ids = np.repeat(np.arange(len(row_counts)), row_counts)
    return (
        terms,
        text_ids,
        words.offsets[text_ids] + width * concat_ranges(0, row_counts),
    )


def _accumulate_sketch(
    test: np.ndarray, total: np.ndarray, passages: np.ndarray
) -> None:
    """Add each term's passage count to column 0, and its passages' projections to the rest."""
    projected = _sum_rows(test, passages)
    postings = (
        np.argsort(passages.astype(np.uint16), None, "stable") // passages.shape[1]
    )
    counts = np.bincount(passages.ravel(), minlength=NUM_TERMS + 1)[:-1]
    total[:, 0] += np.append(counts, len(passages))
    starts = np.cumsum(counts) - counts
    by_count = np.argsort(counts)
    # Terms with the same number of postings are summed in one batch.
    for terms in np.split(by_count, 1 + np.flatnonzero(np.diff(counts[by_count]))):
        if count := counts[terms[0]]:
            passage_ids = postings[np.arange(count)[:, None] + starts[terms]]
            total[terms, 1:] += projected.take(passage_ids, 0).sum(axis=0)


def _accumulate_gram(
    basis: np.ndarray, total: np.ndarray, passages: np.ndarray
) -> None:
    projected = _sum_rows(basis, passages)
    total += projected.T @ projected


def _sum_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``table`` selected by each row of ``indices``."""
    sums = np.empty((len(indices), table.shape[1]), table.dtype)
    step = _CACHE_BLOCK_ROWS // indices.shape[1]
    for start in range(0, len(indices), step):
        rows = slice(start, start + step)
        np.add.reduce(table.take(indices[rows].T, 0), out=sums[rows])
    return sums


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, 1e-30)[:, None]
