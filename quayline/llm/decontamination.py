"""Benchmark decontamination using latent semantic retrieval.

Each document passage is compared with the benchmark passages by cosine similarity, in a latent
space fitted on the corpus. Candidate pairs are then verified word by word, ignoring case and
punctuation. An item has leaked into a document if the text around the passage contains

* most of the item's words in order (longest common subsequence, LCS), which allows for
  paraphrases that substitute, delete or insert words; or
* half of the item's words in order, plus its answer; or
* a long verbatim run of the item's words.

The benchmark is processed in blocks of bounded size, with one corpus scan per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from quayline.llm.batches import chunk_batches, pack_row, concat_ranges, to_valid_text
from quayline.llm.latent_space import (
    STRIDE_WORDS,
    LatentSpace,
    WordHasher,
    HashedWords,
    fit_latent_space,
)
from quayline.operators.joins import lookup_join
from quayline.session import materialise

BENCHMARK_BLOCK_BYTES = 4 << 20

# Longer items are verified using an excerpt around each passage, with one bitmask bit per word.
_EXCERPT_WORDS = 64
_COSINE_BATCH_SIZE = 1 << 18
_VERIFY_BATCH_SIZE = 2048
_KEY_COLUMNS = ["doc_id", "text_hash"]
_MATCH_SCHEMA = (
    "doc_id long, text_hash long, item_id long, cosine float, lcs_share double"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for selecting candidate passages and confirming leaks."""

    min_cosine: float = 0.32
    """Minimum cosine similarity for a passage pair to be verified word by word."""
    min_lcs_share: float = 0.65
    """Fraction of an item's words that must occur in order, in a window 1.5 times its length."""
    min_lcs_share_with_answer: float = 0.5
    """Fraction required when the answer also appears nearby."""
    min_run_words: int = 13
    """Number of consecutive matching words that confirms a leak regardless of the LCS."""
    min_lcs_words: int = 8
    """Minimum LCS length, to rule out chance matches. Shorter items are never flagged."""
    closing_words: int = 4
    """Number of trailing words used as a fallback when an item has no answer."""


def flag_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add ``contaminated``, the leaked ``item_ids``, and their max ``cosine`` and ``lcs_share``.

    ``benchmark_df`` has columns ``item_id``, ``text`` and optionally ``answer``. Clean documents
    get an empty list and null scores.

    Documents and items are never truncated; null or empty text matches nothing. IDs may be null
    or non-unique, duplicate rows get identical results, and duplicate items are listed once. The
    output columns replace existing columns with the same names. An empty benchmark flags nothing,
    and an empty ``documents_df`` returns no rows.
    """
    output_cols = ("contaminated", "item_ids", "cosine", "lcs_share")
    keyed_df = documents_df.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        pack_row(documents_df, *output_cols),
    )
    texts_df = keyed_df.select(*_KEY_COLUMNS, to_valid_text("row.text").alias("text"))
    space = fit_latent_space(documents_df)
    match_dfs = [
        materialise(
            texts_df.mapInArrow(
                _BenchmarkIndex(items, space, criteria).run, _MATCH_SCHEMA
            )
        )
        for items in _iter_benchmark_blocks(benchmark_df, block_bytes)
    ]
    leaks_df = (
        reduce(DataFrame.unionByName, match_dfs)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            *(F.max(score).alias(score) for score in ("cosine", "lcs_share")),
        )
    )
    return lookup_join(keyed_df, leaks_df, _KEY_COLUMNS).select(
        "row.*",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        F.round(col("cosine").cast("double"), 2).alias("cosine"),
        "lcs_share",
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Drop documents flagged by :func:`flag_contamination`, leaving all columns unchanged."""
    packed_df = documents_df.select("doc_id", "text", struct("*").alias("row"))
    return (
        flag_contamination(packed_df, benchmark_df, criteria)
        .where("NOT contaminated")
        .select("row.*")
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield deduplicated items, hash-partitioned into blocks of roughly ``block_bytes``."""
    answer = to_valid_text("answer") if "answer" in benchmark_df.columns else lit("")
    items_df = benchmark_df.select(
        "item_id", to_valid_text("text").alias("text"), answer.alias("answer")
    )
    total_bytes = (
        items_df.agg(F.sum(8 + octet_length(concat("text", "answer")))).first()[0] or 0
    )
    n_blocks = 1 + total_bytes // block_bytes
    for block in range(n_blocks):
        yield items_df.where(
            pmod(xxhash64(*items_df), n_blocks) == block
        ).distinct().collect()


class _BenchmarkIndex:
    """Search index of passage vectors and their surrounding excerpts for one benchmark block."""

    def __init__(self, items: list[Row], space: LatentSpace, criteria: LeakCriteria):
        self.space = space
        self.criteria = criteria
        self.hasher = WordHasher()
        words = self.hasher([item.text for item in items])
        self.vectors, self.items, starts = space.passages(words)
        self.item_ids = pa.array([item.item_id for item in items], pa.int64())

        item_starts = words.offsets[self.items]
        item_ends = words.offsets[self.items + 1]
        self.lengths = np.minimum(item_ends - item_starts, _EXCERPT_WORDS)
        starts = np.clip(starts - STRIDE_WORDS, item_starts, item_ends - self.lengths)
        excerpt_ids = np.repeat(np.arange(len(starts)), self.lengths)
        codes, keys = pd.factorize(
            _word_key(excerpt_ids, words.hashes[concat_ranges(starts, self.lengths)])
        )
        # Position bitmask per (excerpt, word). The last entry is an empty mask for unmatched words.
        self.words = pd.Index(keys)
        self.places = np.zeros(len(keys) + 1, np.uint64)
        np.bitwise_or.at(
            self.places, codes, 1 << concat_ranges(0, self.lengths).astype(np.uint64)
        )

        answers = self.hasher([item.answer for item in items])
        self.answers = [
            (answer if len(answer) else text[-criteria.closing_words :]).tobytes()
            for text, answer in zip(
                *(np.split(w.hashes, w.offsets[1:-1]) for w in (words, answers))
            )
        ]

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per passage pair confirmed as a leak."""
        for batch in chunk_batches(batches):
            words = self.hasher(batch["text"].to_pylist())
            vectors, text_ids, starts = self.space.passages(words)
            for passage_ids, excerpt_ids, cosines in self._candidates(vectors):
                leak_indices, lcs_shares = self._check(
                    words, text_ids[passage_ids], starts[passage_ids], excerpt_ids
                )
                yield pa.record_batch(
                    {
                        key: batch[key].take(text_ids[passage_ids[leak_indices]])
                        for key in _KEY_COLUMNS
                    }
                    | {
                        "item_id": self.item_ids.take(
                            self.items[excerpt_ids[leak_indices]]
                        )
                    }
                    | {"cosine": cosines[leak_indices], "lcs_share": lcs_shares}
                )

    def _candidates(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (passage indices, excerpt indices, cosines) that meet ``min_cosine``."""
        step = max(64, _COSINE_BATCH_SIZE // max(1, len(self.vectors)))
        pair_ids = np.zeros(0, np.int64)
        scores = np.zeros(0, np.float32)
        for start in range(0, len(vectors), step):
            cosines = (vectors[start : start + step] @ self.vectors.T).ravel()
            match_indices = np.flatnonzero(cosines >= self.criteria.min_cosine)
            pair_ids = np.append(pair_ids, start * len(self.vectors) + match_indices)
            scores = np.append(scores, cosines[match_indices])
            while len(pair_ids) >= (
                _VERIFY_BATCH_SIZE if start + step < len(vectors) else 1
            ):
                batch_pair_ids, pair_ids = np.split(pair_ids, [_VERIFY_BATCH_SIZE])
                batch_scores, scores = np.split(scores, [_VERIFY_BATCH_SIZE])
                yield *np.divmod(batch_pair_ids, len(self.vectors)), batch_scores

    def _check(
        self,
        words: HashedWords,
        text_ids: np.ndarray,
        starts: np.ndarray,
        excerpt_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify candidates. Return the leak indices and the fraction of each excerpt matched."""
        criteria = self.criteria
        lengths = self.lengths[excerpt_ids]
        span_starts = np.maximum(starts - lengths, words.offsets[text_ids])
        span_ends = np.minimum(
            starts + 2 * STRIDE_WORDS + lengths, words.offsets[text_ids + 1]
        )
        masks = self._places(words, span_starts, span_ends, excerpt_ids)
        has_run = _has_consecutive_match(masks, criteria.min_run_words)
        min_lcs = np.maximum(
            criteria.min_lcs_share_with_answer * lengths, criteria.min_lcs_words
        )
        candidates = np.flatnonzero(has_run | (_lcs_lengths(masks) >= min_lcs))

        # Matches must also be close together, so use sliding windows on the few candidates left.
        window_counts = (span_ends - span_starts)[candidates] // 4
        pair_indices = np.repeat(candidates, window_counts)
        window_starts = span_starts[pair_indices] + 4 * concat_ranges(0, window_counts)
        window_ends = np.minimum(
            window_starts + lengths[pair_indices] * 3 // 2 + 3, span_ends[pair_indices]
        )
        best_lcs = np.zeros(len(text_ids), np.int64)
        np.maximum.at(
            best_lcs,
            pair_indices,
            _lcs_lengths(
                self._places(
                    words, window_starts, window_ends, excerpt_ids[pair_indices]
                )
            ),
        )

        lcs_shares = best_lcs / lengths
        is_leak = has_run | (
            (best_lcs >= min_lcs) & (lcs_shares >= criteria.min_lcs_share)
        )
        for i in np.flatnonzero((best_lcs >= min_lcs) & ~is_leak):
            answer = self.answers[self.items[excerpt_ids[i]]]
            search_end = (
                span_ends[i] + _EXCERPT_WORDS + len(answer) // words.hashes.itemsize
            )
            stop = min(search_end, words.offsets[text_ids[i] + 1])
            is_leak[i] = answer in words.hashes[span_starts[i] : stop].tobytes()
        return np.flatnonzero(is_leak), lcs_shares[is_leak]

    def _places(
        self,
        words: HashedWords,
        starts: np.ndarray,
        ends: np.ndarray,
        excerpt_ids: np.ndarray,
    ) -> np.ndarray:
        """Return excerpt position bitmasks, with one column per window and one row per word."""
        indices = starts + np.arange((ends - starts).max(initial=0))[:, None]
        in_window = indices < ends
        keys = _word_key(excerpt_ids, words.hashes.take(indices, mode="clip"))
        masks = np.zeros(indices.shape, np.uint64)
        masks[in_window] = self.places[self.words.get_indexer(keys[in_window])]
        return masks


def _word_key(excerpt_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return excerpt_ids << 32 | hashes


def _lcs_lengths(masks: np.ndarray) -> np.ndarray:
    """Compute the LCS length per column using the bit-parallel algorithm of Hyyrö (2004)."""
    unmatched = ~np.zeros(masks.shape[1], np.uint64)
    for word_masks in masks:
        matches = unmatched & word_masks
        unmatched = (unmatched + matches) | (unmatched - matches)
    return np.bitwise_count(~unmatched)


def _has_consecutive_match(masks: np.ndarray, min_length: int) -> np.ndarray:
    """Check each column for ``min_length`` consecutive words that match the excerpt verbatim."""
    run_length = 1
    while run_length < min_length:
        step = min(run_length, min_length - run_length)
        masks = masks[:-step] << step & masks[step:]
        run_length = run_length + step
    return masks.any(axis=0)
