"""SentencePiece BPE encoding with seeded merge dropout, and lossless decoding.

BPE keeps a priority queue of candidate merges between adjacent symbols and always applies the
highest-scoring one, breaking ties by leftmost position. Dropout (Provilkov et al., "BPE-Dropout",
2020) skips some candidates. Here they are chosen by hashing the seed, document, position and
piece, so each seed gives a different segmentation and task retries are deterministic.

No piece can span two characters that are never adjacent in the vocabulary. Texts are split at
these boundaries into segments, mostly words, and merging is vectorised across segments with numpy.
"""

import heapq
import os
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from quayline.llm.batches import (
    to_code_points,
    make_struct_array,
    to_valid_text,
    make_text_udf,
    with_struct_fields,
)

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
SPACE_MARK = "▁"

# A queue entry packs the merge rank (high bits) and the left symbol's position (low bits).
_RANK_SHIFT = 32
_POSITION_MASK = (1 << _RANK_SHIFT) - 1
_NO_MERGE = np.iinfo(np.int64).max
_UINT64_MASK = (1 << 64) - 1
# Rescanning a segment for its best merge is quadratic, so longer segments use a heap.
_MAX_SCANNED_CHARS = 48
_CHUNK_BYTES = 1 << 18


def load_processor(model_file: str | None = None) -> SentencePieceProcessor:
    """Load a SentencePiece model, defaulting to the one in the ``TOKENIZER_DIR`` directory."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return SentencePieceProcessor(model_file=path)


class PieceModel:
    """Lookup tables for a BPE model with byte fallback and no input normalisation."""

    def __init__(self, model_file: str | None = None):
        processor = load_processor(model_file)
        self.size = processor.get_piece_size()
        self.unknown = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )
        if self.unknown in self.byte_ids:
            raise ValueError("lossless encoding needs a model with byte fallback")
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        vocab = {
            processor.id_to_piece(i).replace(SPACE_MARK, " "): i
            for i in range(self.size)
            if not any(is_special(i) for is_special in special_checks)
        }
        scores = np.array([processor.get_score(i) for i in range(self.size)])
        self.ranks = np.unique(-scores, return_inverse=True)[1]

        code_point_to_id = {
            ord(piece): i for piece, i in vocab.items() if len(piece) == 1
        }
        self.letter_ids = np.full(max(code_point_to_id) + 2, self.unknown, np.int32)
        self.letter_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        merges = {
            vocab[piece[:split]] * self.size + vocab[piece[split:]]: i
            for piece, i in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self.pairs = pd.Index(list(merges))
        self.merged = np.array(list(merges.values()))
        char_bigrams = {
            vocab[a] * self.size + vocab[b]
            for piece in vocab
            for a, b in pairwise(piece)
        }
        self.neighbours = pd.Index(sorted(char_bigrams))

        id_to_bytes = {i: piece.encode() for piece, i in vocab.items()}
        id_to_bytes |= {
            i: bytes([byte]) for byte, i in enumerate(self.byte_ids.tolist())
        }
        id_to_bytes[self.unknown] = "�".encode()
        self.surfaces = pa.array([id_to_bytes.get(i, b"") for i in range(self.size)])

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text as piece ids, using its 64-bit key to seed merge dropout."""
        prefixed_texts = [f" {text}" if text else "" for text in texts]
        lengths = np.array([len(text) for text in prefixed_texts])
        joined = "".join(prefixed_texts)
        symbols = _MergeState(
            self, to_code_points(joined), lengths, keys, dropout
        ).run()

        utf8 = np.frombuffer(joined.encode(), np.uint8)
        is_first_byte = utf8 & 0xC0 != 0x80
        char_indices = np.cumsum(is_first_byte) - 1
        symbols = symbols[char_indices]
        token_starts = np.flatnonzero(
            (symbols == self.unknown) | (is_first_byte & (symbols >= 0))
        )
        ids = np.where(
            symbols[token_starts] == self.unknown,
            self.byte_ids[utf8[token_starts]],
            symbols[token_starts],
        )
        offsets = np.searchsorted(
            char_indices[token_starts], np.r_[0, np.cumsum(lengths)]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of piece ids to UTF-8 bytes."""
        ids = token_ids.values.fill_null(self.unknown).to_numpy()
        pieces = self.surfaces.take(
            np.where((ids >= 0) & (ids < self.size), ids, self.unknown)
        )
        data = pc.binary_join(pa.ListArray.from_arrays(token_ids.offsets, pieces), b"")
        return pc.if_else(
            pc.starts_with(data, " "), pc.binary_replace_slice(data, 0, 1, b""), data
        )


def encode_pieces(
    documents: DataFrame, model: PieceModel, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids round-trip to the text).

    Without dropout the ids match the SentencePiece library's, except that a literal U+2581
    uses byte fallback, since it would otherwise decode as a space.

    Texts are never truncated; null and empty texts have no ids. Dropout is seeded by ``doc_id``,
    which may be null, and the text, so duplicate rows get identical ids. Existing columns with
    the same names are overwritten, and empty input gives empty output.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    return_type = "token_ids array<int>, n_tokens long, lossless boolean"
    encode_udf = make_text_udf(
        partial(_encode, model, dropout), return_type, _CHUNK_BYTES
    )
    dropout_key = xxhash64(lit(seed), "doc_id", "text")
    return with_struct_fields(documents, encode_udf(to_valid_text("text"), dropout_key))


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into ``text``, overwriting any existing column of that name.

    A null list is treated as empty. Control pieces are dropped; unknown or null ids and invalid
    UTF-8 decode to U+FFFD.
    """

    @arrow_udf("binary")
    def decode(token_ids: pa.Array) -> pa.Array:
        return model.decode(token_ids)

    decoded_bytes = decode(coalesce("token_ids", array()))
    return encoded_df.withColumn("text", make_valid_utf8(decoded_bytes.cast("string")))


def _encode(
    model: PieceModel, dropout: float, texts: pa.Array, keys: pa.Array
) -> pa.Array:
    ids = model.encode(texts.to_pylist(), keys.to_numpy(), dropout)
    return make_struct_array(
        token_ids=ids,
        n_tokens=ids.value_lengths().cast(pa.int64()),
        lossless=pc.equal(model.decode(ids), texts.cast(pa.binary())),
    )


def _splitmix_hash(position_keys, piece_ids):
    """Compute a 32-bit SplitMix64 hash of integers or unsigned integer arrays."""
    mixed = (position_keys + piece_ids * 0x9E3779B97F4A7C15) & _UINT64_MASK
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    return ((mixed ^ mixed >> 27) * 0x94D049BB133111EB & _UINT64_MASK) >> 32


class _MergeState:
    """BPE state for a batch of texts: linked lists of symbols and each symbol's candidate merge."""

    def __init__(
        self,
        model: PieceModel,
        letters: np.ndarray,
        lengths: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ):
        self.model = model
        self.skip_below = round(dropout * 2**32)
        self.symbols = model.letter_ids.take(letters, mode="clip").astype(np.int64)
        positions = np.arange(len(letters))
        text_starts = np.cumsum(lengths) - lengths
        self.places = (np.repeat(keys - text_starts, lengths) + positions).view(
            np.uint64
        )
        self.before = positions - 1
        self.after = positions + 1

        pairs = self.symbols[:-1] * model.size + self.symbols[1:]
        self.is_start = np.ones(len(letters) + 1, bool)
        self.is_start[1:-1] = model.neighbours.get_indexer(pairs) < 0
        self.is_start[text_starts] = True
        self.entries = np.full(len(letters) + 1, _NO_MERGE)
        self._offer(np.flatnonzero(~self.is_start[1:]))

    def run(self) -> np.ndarray:
        """Apply all merges and return the piece id starting at each character, or -1 if none."""
        boundaries = np.flatnonzero(self.is_start)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        for segment in np.flatnonzero(lengths > _MAX_SCANNED_CHARS):
            self._run_on_heap(boundaries[segment], boundaries[segment + 1])
        starts = starts[lengths > 1]
        while len(starts):
            best_entries = np.minimum.reduceat(self.entries, starts)
            has_merge = best_entries != _NO_MERGE
            starts = starts[has_merge]
            left = best_entries[has_merge] & _POSITION_MASK
            self._merge(left, self.model.pairs.get_indexer(self._pair(left)))
            non_final = left[~self.is_start[self.after[left]]]
            self.before[self.after[non_final]] = non_final
            self._offer(
                np.concatenate([non_final, self.before[left[~self.is_start[left]]]])
            )
        return self.symbols

    def _pair(self, left):
        return self.symbols[left] * self.model.size + self.symbols[self.after[left]]

    def _merge(self, left, merge_index) -> None:
        right = self.after[left]
        self.symbols[left], self.symbols[right] = self.model.merged[merge_index], -1
        self.entries[left] = self.entries[right] = _NO_MERGE
        self.after[left] = self.after[right]

    def _offer(self, left: np.ndarray) -> None:
        """Enqueue each symbol's merge with its right neighbour, unless dropout skips it."""
        merge_indices = self.model.pairs.get_indexer(self._pair(left))
        piece_ids = self.model.merged[merge_indices]
        keep_mask = (
            _splitmix_hash(self.places[left], piece_ids.view(np.uint64))
            >= self.skip_below
        )
        entries = self.model.ranks[piece_ids] << _RANK_SHIFT | left
        self.entries[left] = np.where(
            (merge_indices >= 0) & keep_mask, entries, _NO_MERGE
        )

    def _run_on_heap(self, start: int, stop: int) -> None:
        heap = np.sort(self.entries[start:stop]).tolist()
        while (entry := heapq.heappop(heap)) != _NO_MERGE:
            left = entry & _POSITION_MASK
            if self.entries[left] != entry:
                continue
            self._merge(left, self.model.pairs.get_loc(self._pair(left)))
            if self.after[left] < stop:
                self.before[self.after[left]] = left
                self._offer_on_heap(left, heap)
            if left > start:
                self._offer_on_heap(int(self.before[left]), heap)

    def _offer_on_heap(self, left: int, heap: list[int]) -> None:
        self.entries[left] = _NO_MERGE
        if (pair := self._pair(left)) in self.model.pairs:
            piece_id = int(self.model.merged[self.model.pairs.get_loc(pair)])
            if _splitmix_hash(int(self.places[left]), piece_id) >= self.skip_below:
                self.entries[left] = entry = (
                    int(self.model.ranks[piece_id]) << _RANK_SHIFT | left
                )
                heapq.heappush(heap, entry)
