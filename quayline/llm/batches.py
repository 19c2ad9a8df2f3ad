"""Helpers for vectorised text processing over Arrow batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

CHUNK_BYTES = 1 << 20


def to_valid_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def to_utf8_bytes(column: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices that each cover roughly ``chunk_bytes`` of text."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    boundaries = [*find_run_starts(chunk_ids).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of roughly ``chunk_bytes``, measured on the ``text`` column."""
    return (
        batch[span]
        for batch in batches
        for span in iter_chunk_slices(batch["text"], chunk_bytes)
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *other_columns)`` on one chunk at a time.

    The UDF is marked nondeterministic only to stop the optimiser from evaluating it twice.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = iter_chunk_slices(columns[0], chunk_bytes)
        return pa.concat_arrays([func(*(c[span] for c in columns)) for span in slices])

    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = f"record_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def pack_row(df: DataFrame, *exclude: str) -> Column:
    """Pack columns not in ``exclude`` into a ``row`` struct to avoid clashes with temp columns."""
    names = df.drop(*exclude).columns
    return struct(*("`" + name.replace("`", "``") + "`" for name in names)).alias("row")


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(find_run_starts(batch[key].to_numpy())[-1])
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Tokenise on whitespace. Return the vocabulary and each token's vocabulary and row indices."""
    token_lists = pc.utf8_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    token_ids = tokens.indices.to_numpy()
    is_nonempty = pc.binary_length(tokens.dictionary).to_numpy()[token_ids] > 0
    row_indices = pc.list_parent_indices(token_lists).to_numpy()
    return (
        tokens.dictionary.to_pylist(),
        token_ids[is_nonempty],
        row_indices[is_nonempty],
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )
