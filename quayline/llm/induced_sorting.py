"""Suffix and longest-common-prefix (LCP) arrays by induced sorting in external memory.

The method follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External
Memory" (2013). A suffix is *L-type* if the next one is smaller, and *S-type* otherwise. A *seed*
is a leftmost S-type (LMS) suffix, that is, an S-type suffix that directly follows an L-type one.

1. Sample positions, which include all seeds, get lexicographic names from the symbols that
   follow them.
2. The reduced text of names, about a third as long, is sorted recursively. This orders the seeds,
   and their LCP values are converted from names to symbols.
3. Seeds go into a priority queue. Each popped suffix pushes the one that starts a symbol earlier,
   which yields the L-type suffixes in order. A reverse pass adds the S-type suffixes.

A queued tuple stores its LCP value and caches its preceding symbols, so the text is read
sequentially, except for the rare tuple that exhausts its cache. Only a few blocks per queue and
recursion level stay in memory; the rest are spilled to a :class:`BlockStore`.

A text is a list of single-column blocks of whole strings, each terminated by the symbol 0. No
common prefix extends past the end of a string. The text may have up to 2**30 symbols.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quayline.llm.batches import find_run_starts
from quayline.llm.external_memory import (
    BlockStore,
    ExternalPriorityQueue,
    rebatch_into_blocks,
    leading_key,
)

MAX_SYMBOLS = 1 << 30

# Number of symbols covered by a lexicographic name, and cached in each tuple.
_WINDOW_SYMBOLS = 7
_UNREAD = -1
_SMALL_BATCH_TUPLES = 128
_INFINITE_LCP = np.array([MAX_SYMBOLS], np.int32)
# Tuple columns. _BUCKET is twice the first symbol, plus 1 unless the tuple was induced in this
# pass. _ORDER is the rank of the inducing suffix, and _RUN is the run length of the first
# symbol. The columns from _BEFORE onwards hold the preceding symbols, nearest first.
_ORDER, _BUCKET, _POSITION, _LCP, _RUN, _BEFORE = range(6)
_NUM_COLUMNS = _BEFORE + _WINDOW_SYMBOLS


class StoredText:
    """A text backed by a block store."""

    def __init__(self, store: BlockStore):
        self.store = store
        self.blocks = []
        self.starts = [0]
        self.largest = 0

    def __len__(self) -> int:
        return self.starts[-1]

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start position and symbols of each block."""
        for start, block in zip(self.starts, self.blocks):
            yield start, self.store.read(block)[:, 0]

    def append(self, symbols: np.ndarray) -> None:
        """Append a block of whole strings."""
        if len(self) + len(symbols) > MAX_SYMBOLS:
            raise ValueError(f"a text may have at most {MAX_SYMBOLS} symbols")
        self.blocks.append(self.store.put(symbols.astype(np.int32)[:, None]))
        self.starts.append(len(self) + len(symbols))
        self.largest = max(self.largest, int(symbols.max()))

    def before(self, position: int, count: int = _WINDOW_SYMBOLS) -> np.ndarray:
        """Return the ``count`` symbols before a position, nearest first."""
        index = bisect_right(self.starts, position) - 1
        stop = position - self.starts[index]
        symbols = self.store.read(self.blocks[index], max(0, stop - count), stop)[
            ::-1, 0
        ]
        return symbols if stop >= count else np.pad(symbols, (0, count - stop))

    def discard(self) -> None:
        """Free the text's blocks."""
        while self.blocks:
            self.store.take(self.blocks.pop())


def sort_suffixes(text: StoredText) -> Iterator[np.ndarray]:
    """Yield batches of all nonempty suffixes in descending order. Consumes the text.

    The three columns are the suffix's position, its LCP with the previous suffix in the output,
    and its LCP with the next one.
    """
    block_rows = text.store.block_rows
    l_type_blocks = [
        text.store.put(rows.compress(rows[:, _BUCKET] & 1 == 0, 0))
        for rows in rebatch_into_blocks(
            _induce(text, _sort_seeds(text), direction=1), block_rows
        )
    ]
    mirrored = _mirror_suffixes(map(text.store.take, reversed(l_type_blocks)))
    batches = rebatch_into_blocks(_induce(text, mirrored, direction=-1), block_rows)
    for rows, next_rows in pairwise(
        chain(batches, [np.zeros((1, _NUM_COLUMNS), np.int32)])
    ):
        next_lcp = np.concatenate([rows[1:, _LCP], next_rows[:1, _LCP]])
        yield np.column_stack([rows[:, _POSITION], rows[:, _LCP], next_lcp])
    text.discard()


def find_repeat_starts(text: StoredText, length: int) -> Iterator[np.ndarray]:
    """Yield, per block, the ascending offsets of repeated substrings of ``length`` symbols."""
    by_position = ExternalPriorityQueue(text.store)
    counts = np.zeros(len(text.starts), np.int64)
    for rows in sort_suffixes(text):
        if len(positions := rows[np.maximum(rows[:, 1], rows[:, 2]) >= length, 0]):
            by_position.push(_stack_columns(positions, positions))
            np.add.at(counts, np.searchsorted(text.starts, positions, "right"), 1)
    for start, count in zip(text.starts, counts[1:]):
        yield by_position.pop(count)[:, 0] - start if count else np.zeros(0, np.int32)


def _find_sample_positions(symbols: np.ndarray) -> np.ndarray:
    """Return string ends, positions where symbols stop decreasing, and extra samples in long gaps.

    The ``_WINDOW_SYMBOLS`` symbols starting at a sample determine where the next sample is, so
    they can serve as its lexicographic name.
    """
    is_anchor = symbols == 0
    is_anchor[1:-1] |= (symbols[:-2] > symbols[1:-1]) & (symbols[1:-1] <= symbols[2:])
    positions = np.arange(len(symbols), dtype=np.int32)
    anchor_distance = positions - np.maximum.accumulate(
        np.where(is_anchor, positions, -1)
    )
    return np.flatnonzero(anchor_distance % (_WINDOW_SYMBOLS - 1) == 0)


def _get_symbol_windows(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return ``_WINDOW_SYMBOLS`` symbols from each position, zero-padded past its string's end."""
    windows = np.empty((_WINDOW_SYMBOLS, len(positions)), np.int32)
    for step in range(_WINDOW_SYMBOLS):
        symbols.take(positions, out=windows[step], mode="clip")
        positions = positions + (windows[step] != 0)
    return windows.T


def _stack_columns(*columns) -> np.ndarray:
    """Stack columns and column groups horizontally into an int32 array."""
    groups = [column.reshape(len(column), -1) for column in columns]
    rows = np.empty(
        (len(columns[0]), sum(group.shape[1] for group in groups)), np.int32
    )
    return np.concatenate(groups, axis=1, out=rows)


def _build_reduced_text(text: StoredText) -> StoredText | None:
    """Return the text of the samples' dense ranks, or None if all samples are string ends."""
    by_symbols = ExternalPriorityQueue(
        text.store, partial(leading_key, _WINDOW_SYMBOLS, text.largest)
    )
    by_index = ExternalPriorityQueue(text.store)
    offsets = [0]
    for _, symbols in text:
        samples = _find_sample_positions(symbols)
        by_symbols.push(
            _stack_columns(
                _get_symbol_windows(symbols, samples),
                offsets[-1] + np.arange(len(samples)),
            )
        )
        offsets.append(offsets[-1] + len(samples))

    last_name = 0
    prev_window = np.zeros((1, _WINDOW_SYMBOLS), np.int32)
    for rows in by_symbols.drain():
        windows = np.concatenate([prev_window, rows[:, :_WINDOW_SYMBOLS]])
        names = last_name + np.cumsum((windows[1:] != windows[:-1]).any(axis=1))
        by_index.push(_stack_columns(names, rows[:, _WINDOW_SYMBOLS]))
        last_name, prev_window = names[-1], windows[-1:]

    reduced = StoredText(text.store)
    for start, stop in pairwise(offsets):
        reduced.append(by_index.pop(stop - start)[:, 0])
    return reduced if last_name else reduced.discard()


def _sort_seeds(text: StoredText) -> Iterator[np.ndarray]:
    """Yield the tuples for string ends, followed by those for seeds, in ascending order."""
    reduced = _build_reduced_text(text)
    by_index = ExternalPriorityQueue(text.store)
    by_rank = ExternalPriorityQueue(text.store)
    rank = len(text)
    for rows in sort_suffixes(reduced) if reduced else ():
        by_index.push(_stack_columns(rank - np.arange(len(rows)), rows))
        rank -= len(rows)

    for start, symbols in text:
        samples = _find_sample_positions(symbols)
        tuples = _build_tuples(symbols, samples, start)
        yield tuples[symbols[samples] == 0]
        if len(indices := np.flatnonzero(symbols[samples])):
            ranks, _, succ_lcp, pred_lcp = by_index.pop(len(indices)).T
            tuples = tuples.take(indices, 0)
            succ_mismatch = samples[indices + succ_lcp]
            pred_mismatch = samples[indices + pred_lcp]
            tuples[:, _LCP] = pred_mismatch - samples[indices]
            tuples[:, _ORDER] = ranks
            # Adjacent suffixes diverge within their first differing name, so attach its symbols.
            by_rank.push(
                _stack_columns(
                    ranks,
                    ranks,
                    tuples,
                    _get_symbol_windows(symbols, pred_mismatch),
                    _get_symbol_windows(symbols, succ_mismatch),
                )
            )
    yield from _filter_seeds(by_rank.drain())


def _build_tuples(
    symbols: np.ndarray, positions: np.ndarray, block_start: int
) -> np.ndarray:
    """Build tuples for the given positions in a block. Non-seeds get a run length of 0."""
    padded = np.concatenate([np.zeros(_WINDOW_SYMBOLS, np.int32), symbols])
    preceding = sliding_window_view(padded, _WINDOW_SYMBOLS)[positions][:, ::-1]
    is_run_end = np.append(symbols[1:] != symbols[:-1], True)
    run_ends = np.flatnonzero(is_run_end)[
        (np.cumsum(is_run_end) - is_run_end)[positions]
    ]
    first = symbols[positions]
    is_seed = (preceding[:, 0] > first) & (
        symbols.take(run_ends + 1, mode="clip") > first
    )
    run_lengths = (run_ends + 1 - positions) * is_seed
    text_positions = block_start + positions
    return _stack_columns(
        text_positions,
        2 * first + 1,
        text_positions,
        np.zeros_like(text_positions),
        run_lengths,
        preceding,
    )


def _filter_seeds(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Compute exact LCP values for the sorted samples and keep only the seeds."""
    prev_window = np.zeros((1, _WINDOW_SYMBOLS), np.int32)
    min_lcp_since_seed = 0
    for rows in batches:
        tuples, pred_windows, succ_windows = np.split(
            rows[:, 2:], [_NUM_COLUMNS, _NUM_COLUMNS + _WINDOW_SYMBOLS], axis=1
        )
        is_equal = (
            pred_windows == np.concatenate([prev_window, succ_windows[:-1]])
        ) & (pred_windows != 0)
        lcp = np.append(tuples[:, _LCP] + is_equal.argmin(axis=1), MAX_SYMBOLS)
        lcp[0] = min(lcp[0], min_lcp_since_seed)
        seed_indices = np.flatnonzero(tuples[:, _RUN])
        minima = np.minimum.reduceat(lcp, np.append(0, seed_indices + 1))
        seeds = tuples[seed_indices]
        seeds[:, _LCP] = minima[:-1]
        prev_window = succ_windows[-1:]
        min_lcp_since_seed = minima[-1]
        yield seeds


def _mirror_suffixes(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Convert the L-type suffixes, given in reverse batch order, into the second pass's input."""
    rank, lcp = 0, np.zeros(1, np.int32)
    for batch in filter(len, batches):
        rows = batch[::-1].copy()
        rows[:, _ORDER] = np.arange(rank, rank + len(rows))
        rows[:, _BUCKET] = 1 - rows[:, _BUCKET]
        rows[:, _LCP] = np.concatenate([lcp, rows[:-1, _LCP]])
        rank, lcp = rank + len(rows), batch[:1, _LCP]
        yield rows


def _induce(
    text: StoredText, sorted_batches: Iterable[np.ndarray], direction: int
) -> Iterator[np.ndarray]:
    """Yield the input tuples and all tuples they induce, in order and with exact LCP values.

    Each step pops, as one batch, the tuples that sort before anything that batch induces.
    """
    queue = ExternalPriorityQueue(text.store)
    queue.push_sorted(sorted_batches)
    minima = _BucketMinima()
    rank = 0
    prev_row = np.zeros((1, _NUM_COLUMNS), np.int32)
    # A small alphabet has large buckets, so batches are large and targets can be radix-sorted.
    is_small_alphabet = text.largest < 1 << 10
    front_rows = (
        text.store.block_rows * 2 if is_small_alphabet else text.store.block_rows // 2
    )
    while len(front := queue.front(front_rows)):
        buckets = front[:, _BUCKET].copy()
        targets = front[:, _BEFORE] * (2 * direction)
        sources = ((targets >= buckets) & (targets != 0)).nonzero()[0]
        targets = targets[sources]
        count = buckets.searchsorted(
            np.minimum.reduce(targets, initial=buckets[-1]), "right"
        )
        rows = queue.pop(count)
        _fix_bucket_boundary_lcps(rows, prev_row)

        targets = targets[: sources.searchsorted(count)]
        if (
            count == len(targets) < min(len(front), _SMALL_BATCH_TUPLES)
            and targets.max() == buckets[0]
        ):
            run_rows, rows = np.split(_induce_through_runs(text, rows), [-count])
            if len(run_rows):
                minima.advance(
                    run_rows[:, _LCP], np.array([len(run_rows) - 1]), targets[:1]
                )
                yield run_rows
        if is_small_alphabet:
            order = targets.astype(np.int16).argsort(kind="stable")
        else:
            order = (targets.astype(np.int64) << 32 | sources[: len(targets)]).argsort()
        sources, targets = sources[order], targets[order]
        parents = rows.take(sources, 0)
        induced = np.empty_like(parents)
        induced.reshape(-1)[:-1] = parents.reshape(-1)[1:]
        induced[:, -1] = _UNREAD
        induced[:, _ORDER] = rank + sources
        induced[:, _BUCKET] = targets
        induced[:, _POSITION] = parents[:, _POSITION] - 1
        induced[:, _LCP] = 1 + minima.advance(rows[:, _LCP], sources, targets)
        induced[:, _RUN] = 1 + parents[:, _RUN] * (targets == parents[:, _BUCKET])
        for row in (induced[:, _BEFORE] == _UNREAD).nonzero()[0]:
            induced[row, _BEFORE:] = text.before(int(induced[row, _POSITION]))
        queue.push(induced)
        rank, prev_row = rank + count, rows[-1:]
        yield rows


def _induce_through_runs(text: StoredText, rows: np.ndarray) -> np.ndarray:
    """Induce a bucket's last tuples in bulk, up to the length of their shortest symbol run.

    They all induce into that same bucket, so they would otherwise be requeued in the same order
    once per repeated symbol, costing one step each time.
    """
    run_length = rows[0, _RUN]
    if run_length < 2 or rows[-1, _RUN] != run_length:
        return rows
    lookback = max(2, text.store.block_rows // len(rows))
    preceding = np.array(
        [text.before(position, lookback) for position in rows[:, _POSITION].tolist()]
    )
    num_repeats = np.append((preceding == rows[0, _BEFORE]).all(axis=0), False).argmin()
    extended = np.tile(rows, (num_repeats, 1))
    offsets = np.repeat(np.arange(num_repeats), len(rows))
    extended[:, _POSITION] -= offsets
    extended[:, _RUN] += offsets
    extended[:, _LCP] += offsets
    extended[len(rows) :: len(rows), _LCP] = run_length + np.arange(num_repeats - 1)
    for row in extended[-len(rows) :]:
        row[_BEFORE:] = text.before(int(row[_POSITION]))
    return extended


def _fix_bucket_boundary_lcps(rows: np.ndarray, prev_row: np.ndarray) -> None:
    """Set the LCP of the first tuple in each bucket, in place.

    At the boundary between a symbol's L-type and S-type suffixes, it is the shorter run length.
    """
    buckets = np.concatenate([prev_row[:, _BUCKET], rows[:, _BUCKET]])
    run_lengths = np.concatenate([prev_row[:, _RUN], rows[:, _RUN]])
    boundaries = (buckets[1:] != buckets[:-1]).nonzero()[0]
    same_symbol = buckets[boundaries] ^ buckets[boundaries + 1] == 1
    rows[boundaries, _LCP] = (
        np.minimum(run_lengths[boundaries], run_lengths[boundaries + 1]) * same_symbol
    )


class _BucketMinima:
    """Tracks the minimum LCP popped since the last push into each bucket. Zeros are not stored."""

    def __init__(self):
        self.buckets = self.minima = np.zeros(0, np.int32)

    def advance(
        self, lcp: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Process a popped batch whose rows ``sources`` induce into the sorted buckets ``targets``.

        Returns each source's LCP with the previous source that induced into the same bucket.
        """
        lcp = np.concatenate([lcp, _INFINITE_LCP])
        source_lcp = np.zeros(len(sources), np.int32)
        pair_starts = (targets[1:] == targets[:-1]).nonzero()[0]
        if len(pair_starts):
            source_lcp[pair_starts + 1] = _range_minima(
                lcp, sources[pair_starts] + 1, sources[pair_starts + 1] + 1
            )

        first_indices = targets.searchsorted(self.buckets)
        is_target = first_indices < targets.searchsorted(self.buckets, "right")
        prefix_min = np.minimum.accumulate(lcp)
        first_indices = first_indices[is_target]
        source_lcp[first_indices] = np.minimum(
            self.minima[is_target], prefix_min[sources[first_indices]]
        )

        last_indices = find_run_starts(targets) - 1
        suffix_min = np.minimum.accumulate(lcp[::-1])[::-1]
        buckets = np.concatenate([self.buckets[~is_target], targets[last_indices]])
        minima = np.concatenate(
            [
                np.minimum(self.minima[~is_target], suffix_min[0]),
                suffix_min[sources[last_indices] + 1],
            ]
        )
        nonzero_indices = minima.nonzero()[0]
        self.buckets, self.minima = buckets[nonzero_indices], minima[nonzero_indices]
        return source_lcp


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table. Ranges must be nonempty."""
    levels = np.log2(stops - starts).astype(np.intp)
    table = np.empty((levels.max() + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    offsets = levels * len(values)
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + stops - (1 << levels))
    )
