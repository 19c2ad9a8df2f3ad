"""Sequences and priority queues of integer rows that spill from task memory to disk.

Rows are stored in blocks of two-dimensional int32 arrays. Spill files are write-once, so they can
be stored in the cluster's shared directory on any file system.
"""

import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

BLOCK_ROWS = 8192
# A queue keeps one block per sorted run in memory, and merges runs when it exceeds this limit.
MAX_RUNS = 16
BLOCKS_PER_RUN = 16


class _SpillFile(NamedTuple):
    path: str
    columns: int


Block = np.ndarray | _SpillFile


class BlockStore:
    """Stores blocks in memory up to a budget, then spills to a new subdirectory of ``folder``."""

    def __init__(self, folder: str, memory_bytes: int, block_rows: int = BLOCK_ROWS):
        self.block_rows = block_rows
        self.spilled_blocks = 0
        self._free_bytes = memory_bytes
        self._folder = folder
        self._files: FileSystem | None = None

    def __enter__(self) -> "BlockStore":
        return self

    def __exit__(self, *_) -> None:
        if self._files:
            self._files.delete_dir(self._own_folder)

    def put(self, rows: np.ndarray) -> Block:
        """Store a copy of ``rows``, spilling to disk if it exceeds the remaining memory budget."""
        if rows.nbytes <= self._free_bytes:
            self._free_bytes -= rows.nbytes
            return rows.copy()
        if not self._files:
            filesystem, parent_dir = FileSystem.from_uri(self._folder)
            self._own_folder = f"{parent_dir}/spill-{uuid.uuid4().hex}"
            filesystem.create_dir(self._own_folder)
            self._files = filesystem
        self.spilled_blocks += 1
        spill_file = _SpillFile(
            f"{self._own_folder}/{self.spilled_blocks}", rows.shape[1]
        )
        with self._files.open_output_stream(spill_file.path) as stream:
            stream.write(rows.tobytes())
        return spill_file

    def read(self, block: Block, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Read rows ``start:stop`` from a block, or all rows by default."""
        if not isinstance(block, _SpillFile):
            return block[start:stop]
        row_bytes = 4 * block.columns
        with self._files.open_input_file(block.path) as file:
            file.seek(start * row_bytes)
            data = file.read(None if stop is None else (stop - start) * row_bytes)
        return np.frombuffer(bytearray(data), np.int32).reshape(-1, block.columns)

    def take(self, block: Block) -> np.ndarray:
        """Remove a block from the store and return its rows."""
        rows = self.read(block)
        if isinstance(block, _SpillFile):
            self._files.delete_file(block.path)
        else:
            self._free_bytes += rows.nbytes
        return rows


def pair_key(rows: np.ndarray) -> np.ndarray:
    """Build a sort key on the second column, then the first, which must be non-negative."""
    return rows[:, :2].view("<i8")[:, 0]


def leading_key(columns: int, largest: int, rows: np.ndarray) -> np.ndarray:
    """Build a sort key on the first ``columns`` columns, with values in ``[0, largest]``."""
    if (largest + 1) ** columns < 2**63:
        return rows[:, :columns] @ (largest + 1) ** np.arange(columns)[::-1]
    byte_width = 2 if largest < 2**16 else 4
    return (
        rows[:, :columns]
        .astype(f">u{byte_width}")
        .view(f"S{byte_width * columns}")[:, 0]
    )


def rebatch_into_blocks(
    batches: Iterable[np.ndarray], size: int
) -> Iterator[np.ndarray]:
    """Rebatch the input into blocks of ``size`` rows. The last block may be smaller."""
    pending, count = [], 0
    for rows in filter(len, batches):
        pending.append(rows)
        if (count := count + len(rows)) >= size:
            rows = np.concatenate(pending) if len(pending) > 1 else rows
            yield from (
                rows[start : start + size] for start in range(0, count - size + 1, size)
            )
            pending, count = [rows[count - count % size :]], count % size
    if count:
        yield np.concatenate(pending)


class ExternalPriorityQueue:
    """An external-memory queue that returns rows in key order and supports interleaved pushes.

    The smallest rows are kept in a sorted, in-memory ``front``. Other rows are buffered, then
    flushed to the store as a sorted run when the buffer is full or the front is empty.
    """

    def __init__(
        self, store: BlockStore, key: Callable[[np.ndarray], np.ndarray] = pair_key
    ):
        self._store, self._key = store, key
        self._front = np.empty((0, 0), np.int32)
        self._front_bound: np.ndarray | None = None
        self._buffer: list[np.ndarray] = []
        self._buffered_rows = 0
        self._runs: list[_Run] = []

    def push(self, rows: np.ndarray) -> None:
        """Add rows in any order."""
        if len(self._front):
            is_below_bound = self._key(rows) < self._front_bound
            if len(front_rows := rows.compress(is_below_bound, 0)):
                self._front = self._sorted([self._front, front_rows], "stable")
                rows = rows.compress(~is_below_bound, 0)
        self._buffer.append(rows)
        self._buffered_rows += len(rows)
        if self._buffered_rows >= BLOCKS_PER_RUN * self._store.block_rows:
            self._flush()

    def push_sorted(self, batches: Iterable[np.ndarray]) -> None:
        """Add presorted rows, which must sort after every row in the front."""
        self._add_run(batches)
        if len(self._runs) > MAX_RUNS:
            self._runs.sort(key=lambda run: -len(run.blocks))
            self._runs, shortest_runs = (
                self._runs[: MAX_RUNS // 2],
                self._runs[MAX_RUNS // 2 :],
            )
            self._add_run(self._merged(shortest_runs))

    def front(self, rows: int | None = None) -> np.ndarray:
        """Peek at a sorted batch of the smallest rows. It is empty only if the queue is empty.

        Inserting into a large front is slow, so callers that push should pass ``rows`` as a size
        hint.
        """
        if not len(self._front):
            self._flush()
            self._front = next(self._merged(self._runs, rows), self._front)
            self._front_bound = (
                self._key(self._front[-1:]) if len(self._front) else None
            )
        return self._front

    def pop(self, count: int) -> np.ndarray:
        """Remove and return the ``count`` smallest rows. Requires 1 <= ``count`` <= queue size."""
        chunks = []
        while count:
            chunks.append(self.front()[:count])
            self._front = self._front[count:]
            count -= len(chunks[-1])
        return chunks[0] if len(chunks) == 1 else np.concatenate(chunks)

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield all rows in sorted batches, performing an external sort."""
        while count := len(self.front()):
            yield self.pop(count)

    def _sorted(self, chunks: list[np.ndarray], kind: str | None = None) -> np.ndarray:
        rows = np.concatenate(chunks)
        return rows.take(self._key(rows).argsort(kind=kind), 0)

    def _flush(self) -> None:
        if self._buffered_rows:
            self.push_sorted([self._sorted(self._buffer)])
        self._buffer, self._buffered_rows = [], 0

    def _add_run(self, batches: Iterable[np.ndarray]) -> None:
        if blocks := deque(
            map(self._store.put, rebatch_into_blocks(batches, self._store.block_rows))
        ):
            self._runs.append(_Run(self._store, self._key, blocks))

    def _merged(
        self, runs: list["_Run"], rows: int | None = None
    ) -> Iterator[np.ndarray]:
        """Consume ``runs`` with a k-way merge, yielding sorted batches.

        Each batch has roughly ``rows`` rows, or by default as many as the loaded blocks allow.
        """
        while runs:
            bounds = [run.keys[-1] for run in runs if run.blocks]
            if rows:
                stride = max(1, rows // MAX_RUNS)
                sample_keys = np.sort(
                    np.concatenate([run.keys[stride:rows:stride] for run in runs])
                )
                bounds += list(sample_keys[MAX_RUNS - 2 :][:1])
            upper_bound = min(bounds) if bounds else max(run.keys[-1] for run in runs)
            chunks = [run.take_through(upper_bound) for run in runs]
            runs[:] = [run for run in runs if len(run.rows)]
            yield self._sorted(chunks, "stable") if len(chunks) > 1 else chunks[0]


class _Run:
    """A sorted run of rows with its first block loaded in memory."""

    def __init__(self, store: BlockStore, key: Callable, blocks: deque):
        self._store = store
        self._key = key
        self.blocks = blocks
        self._load()

    def take_through(self, upper_bound) -> np.ndarray:
        count = self.keys.searchsorted(upper_bound, "right")
        prefix, self.rows, self.keys = (
            self.rows[:count],
            self.rows[count:],
            self.keys[count:],
        )
        if not len(self.rows) and self.blocks:
            self._load()
        return prefix

    def _load(self) -> None:
        self.rows = self._store.take(self.blocks.popleft())
        self.keys = np.ascontiguousarray(self._key(self.rows))
