"""Exact substring deduplication of a corpus using sharded suffix arrays.

A byte is removed if it lies in a window of ``min_bytes`` that also occurs elsewhere (Lee et al.,
"Deduplicating Training Data Makes Language Models Better", 2022). To avoid building one global
suffix array, equal windows are co-located in the same shard:

1. A window's *anchor* is its minimizer: the minimum hash of its fixed-length substrings. Adjacent
   windows with the same anchor form a *piece*. Equal windows have equal anchors regardless of
   position, so pieces whose anchor occurs only once are filtered out.
2. Identical pieces are counted and deduplicated, so only one copy is processed downstream.
3. Pieces in anchor groups that are still oversized are split again with longer anchors. An anchor
   as long as the window has only one distinct piece, so no group stays oversized.
4. Whole groups are assigned to shards. Small groups are keyed by the document of their first piece,
   so that overlapping pieces of near-duplicates are co-located and merged into contiguous ranges.
5. Each shard is suffix-sorted in external memory. Adjacent suffix array entries with a common
   prefix of ``min_bytes`` are the repeated windows.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from quayline.llm.batches import (
    to_utf8_bytes,
    chunk_batches,
    pack_row,
    concat_ranges,
    find_run_starts,
    make_struct_array,
    make_text_udf,
)
from quayline.llm.external_memory import BlockStore
from quayline.llm.induced_sorting import StoredText, find_repeat_starts
from quayline.operators.joins import skew_join
from quayline.session import (
    materialise,
    materialise_with_metrics,
    trigger_file_cleanup,
    get_checkpoint_dir,
)
from quayline.sources.files import qualify_path

MIN_BYTES = 200
MAX_GROUP_PIECES = 2048
SHARD_BYTES = 3 << 20
SORT_MEMORY_BYTES = 160 << 20

# Split long texts into overlapping sections to bound row and array sizes.
_SECTION_WINDOWS = 1 << 16
_BLOCK_BYTES = 1 << 16
_SMALL_GROUP_PIECES = 32
_KEY_COLUMNS = ["id", "text_hash"]
_SOURCE_KEY_COLUMNS = [*_KEY_COLUMNS, "offset"]
_SPAN_SCHEMA = "id long, text_hash int, start int, end int"
_PIECE_SCHEMA = (
    "id long, text_hash int, offset int, start int, end int, anchor long, digest binary, "
    "recurs boolean"
)
_RESULT_SCHEMA = "removed_spans array<struct<start: int, end: int>>, kept_bytes binary"


def remove_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_group_pieces: int = MAX_GROUP_PIECES,
    shard_bytes: int = SHARD_BYTES,
    sort_memory_bytes: int = SORT_MEMORY_BYTES,
) -> DataFrame:
    """Add each text's ``removed_spans`` and its remainder as ``kept_bytes`` and ``kept_text``.

    Spans are maximal, end-exclusive UTF-8 byte ranges. All occurrences are removed, including
    overlapping ones and those within one document, but matches never cross document boundaries.
    Partially removed characters become U+FFFD in ``kept_text``. Pieces with equal 128-bit digests
    are treated as identical.

    A shard may be far larger than ``sort_memory_bytes``, in which case the sort spills to the
    shared checkpoint directory. ``shard_bytes``, ``sort_memory_bytes`` and ``max_group_pieces``
    do not affect the result.

    Texts are never truncated, and null is treated as empty. Duplicate rows count as repeats of each
    other. IDs may be null or non-unique. The new columns overwrite any with the same names. Empty
    input returns an empty DataFrame.
    """
    text = to_utf8_bytes("text")
    keyed_df = documents.select(
        coalesce("doc_id", lit(0)).cast("long").alias("id"),
        F.hash(text).alias("text_hash"),
        pack_row(documents, "removed_spans", "kept_bytes", "kept_text"),
    )
    spark = documents.sparkSession
    new_store = partial(
        BlockStore, qualify_path(spark, get_checkpoint_dir(spark)), sort_memory_bytes
    )
    sort_fn = partial(_sort_shards, new_store, min_bytes)
    span_dfs = _find_spans(
        _split_into_sections(keyed_df, min_bytes),
        min_bytes,
        max_group_pieces,
        shard_bytes,
        sort_fn,
    )
    spans_df = (
        reduce(DataFrame.unionByName, span_dfs)
        .groupBy(*_KEY_COLUMNS)
        .agg(collect_set(struct("start", "end")).alias("found"))
    )
    removal_result = make_text_udf(_remove_spans, _RESULT_SCHEMA)(
        to_utf8_bytes("row.text"), coalesce("found", array())
    )
    return (
        keyed_df.join(spans_df, _KEY_COLUMNS, "left")
        .select("row", removal_result.alias("cut"))
        .select("row.*", "cut.*")
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
    )


def _split_into_sections(keyed_df: DataFrame, min_bytes: int) -> DataFrame:
    texts_df = keyed_df.select(*_KEY_COLUMNS, to_utf8_bytes("row.text").alias("text"))
    last_window = F.length("text") - min_bytes
    offsets = when(
        last_window >= 0, sequence(lit(0), last_window, lit(_SECTION_WINDOWS))
    )
    section = _slice_text(col("offset"), lit(_SECTION_WINDOWS + min_bytes - 1))
    return texts_df.withColumn("offset", explode(offsets)).withColumn("text", section)


def _slice_text(start: Column, length: Column) -> Column:
    return substring("text", start + 1, length)


def _find_spans(
    sources_df: DataFrame,
    min_bytes: int,
    max_group_pieces: int,
    shard_bytes: int,
    sort_fn: Callable,
) -> Iterator[DataFrame]:
    """Yield repeated spans, increasing the anchor length until no group is oversized."""
    spark = sources_df.sparkSession
    max_shift = 2 * min_bytes // 3
    while True:
        pieces_df = _find_shared_anchor_pieces(
            sources_df, min_bytes, anchor_bytes=min_bytes - max_shift
        )
        first_location = F.min(struct(*_SOURCE_KEY_COLUMNS, "start", "end")).alias(
            "place"
        )
        distinct_df = materialise(
            pieces_df.groupBy("anchor", "digest").agg(
                count("*").alias("copies"), first_location
            )
        )
        trigger_file_cleanup(spark)

        is_oversized = (col("group_size") > max_group_pieces) & lit(max_shift > 0)
        unresolved_df, metrics = materialise_with_metrics(
            _get_unresolved_pieces(distinct_df),
            crowded=count_if(is_oversized),
            size=F.sum(col("end") - col("start")),
        )
        num_shards = 1 + (metrics["size"] or 0) // shard_bytes
        merged_df = _with_text(
            _merge_overlapping_pieces(unresolved_df.filter(~is_oversized), num_shards),
            sources_df,
        )
        yield _find_duplicate_spans(pieces_df, distinct_df)
        trigger_file_cleanup(spark)

        num_partitions = min(4 * num_shards, 16 * spark.sparkContext.defaultParallelism)
        partitioned_df = merged_df.repartition(
            num_partitions, "shard"
        ).sortWithinPartitions("shard")
        yield materialise(partitioned_df.mapInArrow(sort_fn, _SPAN_SCHEMA))
        if not metrics["crowded"]:
            return
        oversized_df = unresolved_df.filter(is_oversized).select(
            *_SOURCE_KEY_COLUMNS, "start", "end"
        )
        sources_df = _with_text(oversized_df, sources_df)
        max_shift = max_shift // 8


def _find_shared_anchor_pieces(
    sources_df: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    pieces_df = materialise(
        sources_df.mapInArrow(
            partial(_split_into_pieces, min_bytes, anchor_bytes), _PIECE_SCHEMA
        )
    )
    is_shared = (count("*") > 1) | bool_or("recurs")
    shared_anchors_df = (
        pieces_df.groupBy("anchor").agg(is_shared.alias("shared")).filter("shared")
    )
    return materialise(
        skew_join(pieces_df.drop("recurs"), shared_anchors_df, ["anchor"], "semi")
    )


def _find_duplicate_spans(pieces_df: DataFrame, distinct_df: DataFrame) -> DataFrame:
    duplicates_df = skew_join(
        pieces_df, distinct_df.filter("copies > 1"), ["anchor", "digest"], "semi"
    )
    return materialise(
        duplicates_df.selectExpr(
            *_KEY_COLUMNS, "offset + start AS start", "offset + end AS end"
        )
    )


def _get_unresolved_pieces(distinct_df: DataFrame) -> DataFrame:
    """Return the distinct pieces of groups containing a unique piece, with shard key ``home``."""
    group_size = count("*")
    source_hash = xxhash64(*(f"place.{name}" for name in _SOURCE_KEY_COLUMNS))
    groups_df = distinct_df.groupBy("anchor").agg(
        group_size.alias("group_size"),
        F.min("copies").alias("fewest_copies"),
        when(group_size <= _SMALL_GROUP_PIECES, F.min(source_hash))
        .otherwise(col("anchor"))
        .alias("home"),
    )
    unresolved_df = skew_join(
        distinct_df, groups_df.filter("fewest_copies = 1"), ["anchor"]
    )
    return unresolved_df.select("home", "group_size", "place.*")


def _merge_overlapping_pieces(pieces_df: DataFrame, num_shards: int) -> DataFrame:
    """Merge overlapping pieces within each shard, so no window position is included twice."""
    partition_cols = ["shard", *_SOURCE_KEY_COLUMNS]
    window_spec = Window.partitionBy(*partition_cols).orderBy("start")
    follows_gap = col("start") > lag("end").over(window_spec)
    return (
        pieces_df.withColumn("shard", pmod(xxhash64("home"), num_shards))
        .withColumn("stretch", count_if(follows_gap).over(window_spec))
        .groupBy(*partition_cols, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("stretch")
    )


def _with_text(ranges_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Slice each range's source text from ``start`` to ``end``, producing new source rows."""
    start, end = col("start"), col("end")
    slice_cols = {
        "offset": col("offset") + start,
        "text": _slice_text(start, end - start),
    }
    sliced_df = ranges_df.join(sources_df, _SOURCE_KEY_COLUMNS).withColumns(slice_cols)
    return materialise(sliced_df.drop("start", "end").distinct())


def _split_into_pieces(
    min_bytes: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into pieces. ``recurs`` flags pieces that may contain the same window twice."""
    max_shift = min_bytes - anchor_bytes
    for batch in chunk_batches(batches, _BLOCK_BYTES):
        data = b"".join(batch["text"].to_pylist())
        text_ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        text_starts = np.append(0, text_ends[:-1])
        hashes = _hash_substrings(data, anchor_bytes)
        anchors = _reduce_sliding_windows(hashes, max_shift + 1, np.minimum)

        # Find runs of windows sharing an anchor in each text. Split long runs from periodic text.
        starts = np.union1d(find_run_starts(anchors), text_starts)
        row_indices = np.searchsorted(text_ends, starts, "right")
        stops = np.minimum(
            np.append(starts[1:], len(anchors)), text_ends[row_indices] - min_bytes + 1
        )
        piece_counts = np.maximum(0, (stops - starts + max_shift) // (max_shift + 1))
        starts = np.repeat(starts, piece_counts) + concat_ranges(0, piece_counts) * (
            max_shift + 1
        )
        stops = np.minimum(np.repeat(stops, piece_counts), starts + max_shift + 1)
        row_indices, ends = np.repeat(row_indices, piece_counts), stops + min_bytes - 1

        anchor_hits = np.flatnonzero(hashes[max_shift:] == anchors)
        digests = [
            xxh3_128_digest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in _SOURCE_KEY_COLUMNS}
            | {
                "start": (starts - text_starts[row_indices]).astype(np.int32),
                "end": (ends - text_starts[row_indices]).astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
                "digest": pa.array(digests, pa.binary()),
                "recurs": anchor_hits.searchsorted(stops)
                > anchor_hits.searchsorted(starts, "right"),
            }
        )


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce every sliding window with ``combine``, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    def mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * 0x9E3779B97F4A7C15
        mixed ^= mixed >> 29
        mixed += right
        mixed *= 0xBF58476D1CE4E5B9
        return mixed

    return _reduce_sliding_windows(
        np.frombuffer(data, np.uint8) + np.uint64(1), length, mix_hashes
    )


def _sort_shards(
    new_store: Callable[[], BlockStore],
    min_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream each shard's text into a block store, suffix-sort it and yield the repeated spans."""
    shard_slices = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            [*find_run_starts(batch["shard"].to_numpy()), len(batch)]
        )
    )
    for _, shard_batches in groupby(shard_slices, key=lambda batch: batch["shard"][0]):
        with new_store() as store:
            text, metadata_blocks = StoredText(store), []
            for chunk in chunk_batches(shard_batches, _BLOCK_BYTES):
                ends = np.cumsum(pc.binary_length(chunk["text"]).to_numpy())
                symbols = np.frombuffer(b"".join(chunk["text"].to_pylist()), np.uint8)
                text.append(np.insert(symbols + np.int32(1), ends, 0))
                key_columns = [
                    chunk[name].to_numpy()[:, None].view(np.int32)
                    for name in _SOURCE_KEY_COLUMNS
                ]
                starts = np.append(0, ends[:-1]) + np.arange(len(ends))
                metadata_blocks.append(
                    store.put(np.column_stack([*key_columns, starts]).astype(np.int32))
                )
            for block, window_starts in zip(
                metadata_blocks, find_repeat_starts(text, min_bytes)
            ):
                yield _windows_to_spans(store.take(block), window_starts, min_bytes)


def _windows_to_spans(
    metadata: np.ndarray, window_starts: np.ndarray, min_bytes: int
) -> pa.RecordBatch:
    """Convert the sorted start offsets of a block's repeated windows to document spans."""
    run_starts = find_run_starts(window_starts - np.arange(len(window_starts)))
    lengths = np.diff(run_starts, append=len(window_starts)) + min_bytes - 1
    metadata = metadata[
        np.searchsorted(metadata[:, -1], window_starts[run_starts], "right") - 1
    ]
    text_hashes, offsets, piece_starts = metadata[:, 2:].T
    starts = offsets + window_starts[run_starts] - piece_starts
    return pa.record_batch(
        {
            "id": metadata[:, :2].copy().view(np.int64)[:, 0],
            "text_hash": text_hashes,
            "start": starts.astype(np.int32),
            "end": (starts + lengths).astype(np.int32),
        }
    )


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Merge each text's overlapping and adjacent spans, and concatenate the bytes outside them."""
    removed_spans, kept_bytes = [], []
    for text, spans in zip(texts.to_pylist(), found):
        merged_spans, kept_parts, end = [], [], 0
        for start, stop in sorted(
            zip(*(f.to_numpy().tolist() for f in spans.values.flatten()))
        ):
            if start > end or not merged_spans:
                kept_parts.append(text[end:start])
                merged_spans.append({"start": start})
            merged_spans[-1]["end"] = end = max(end, stop)
        removed_spans.append(merged_spans)
        kept_bytes.append(b"".join([*kept_parts, text[end:]]))
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return make_struct_array(
        removed_spans=pa.array(removed_spans, pa.list_(span_type)),
        kept_bytes=pa.array(kept_bytes),
    )
