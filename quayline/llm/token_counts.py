"""Linear-time WordPiece token counting, without materialising the tokens.

Greedy longest-match tokenisation backtracks whenever a match fails. The automaton of Song et al.,
"Fast WordPiece Tokenization" (2021), avoids this: each node of the vocabulary trie stores a failure
link to where matching resumes, and the tokens emitted by following it (its failure pops). Only the
number of pops is stored here, so a word costs one step per character.
"""

import re
import sys
import unicodedata
from collections import deque
from collections.abc import Iterable
from functools import partial
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayline.llm.batches import (
    split_words,
    make_struct_array,
    to_valid_text,
    make_text_udf,
    with_struct_fields,
)
from quayline.llm.piece_encoding import SPACE_MARK, load_processor

CONTINUATION = "##"

_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_DEAD_END = -1
_CHUNK_BYTES = 1 << 23


class WordPieceCounter:
    """Token-counting automaton for a vocabulary whose continuation pieces start with ``##``."""

    def __init__(self, vocabulary: Iterable[str]):
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self.failure = [_DEAD_END] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for char, node in self.children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = _CONTINUATION_ROOT, 1
                else:
                    self._link(parent, char, node)

    def count(self, word: str) -> int:
        """Return the number of tokens in ``word``, or 0 if it cannot be tokenised."""
        children = self.children
        failure = self.failure
        pop_counts = self.popped
        node, num_tokens = _WORD_ROOT, 0
        for char in word:
            while char not in children[node]:
                num_tokens += pop_counts[node]
                if (node := failure[node]) == _DEAD_END:
                    return 0
            node = children[node][char]
        while node > _CONTINUATION_ROOT:
            num_tokens += pop_counts[node]
            node = failure[node]
        return num_tokens if node == _CONTINUATION_ROOT else 0

    def _insert(self, piece: str) -> int:
        chars = piece.removeprefix(CONTINUATION) or piece
        node = _WORD_ROOT if chars == piece else _CONTINUATION_ROOT
        for char in chars:
            node = self.children[node].setdefault(char, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _link(self, parent: int, char: str, node: int) -> None:
        """Set the node's failure link and pop count by following the parent's links to ``char``."""
        target = self.failure[parent]
        pop_count = self.popped[parent]
        while target != _DEAD_END and char not in self.children[target]:
            target, pop_count = self.failure[target], pop_count + self.popped[target]
        if target != _DEAD_END:
            self.failure[node], self.popped[node] = (
                self.children[target][char],
                pop_count,
            )


def load_wordpiece_vocabulary(model_file: str | None = None) -> list[str]:
    """Load a SentencePiece model's vocabulary in WordPiece notation.

    Pieces with the space marker are word-initial and the rest are continuations. Single characters
    can be either, since the model allows them to follow a standalone space marker.
    """
    processor = load_processor(model_file)
    vocabulary = set()
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i):
            continue
        if piece.startswith(SPACE_MARK) or len(piece) == 1:
            vocabulary.add(piece.lstrip(SPACE_MARK))
        if not piece.startswith(SPACE_MARK):
            vocabulary.add(CONTINUATION + piece)
    return sorted(vocabulary - {""})


def count_tokens(documents: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``, overwriting any columns with those names.

    Words are split on whitespace, and each punctuation mark is a word. A word that cannot be
    tokenised counts as one unknown token. Case is preserved, and words and texts have no length
    limit. Only ``text`` is read; null and empty texts have counts of 0. Duplicate rows get equal
    counts. Empty input returns an empty DataFrame.
    """
    return_schema = "n_words long, n_tokens long, n_unknown long"
    count_fn = partial(
        _count_texts, WordPieceCounter(vocabulary), _build_word_pattern()
    )
    return with_struct_fields(
        documents,
        make_text_udf(count_fn, return_schema, _CHUNK_BYTES)(to_valid_text("text")),
    )


def _build_word_pattern() -> re.Pattern:
    """Build a regex matching a single punctuation mark or a run of other characters."""
    non_ascii_chars = map(chr, range(128, sys.maxunicode + 1))
    unicode_punctuation = "".join(
        char for char in non_ascii_chars if unicodedata.category(char)[0] == "P"
    )
    escaped_punctuation = re.escape(punctuation + unicode_punctuation)
    return re.compile(f"[{escaped_punctuation}]|[^{escaped_punctuation}]+")


def _count_texts(
    counter: WordPieceCounter, pattern: re.Pattern, texts: pa.Array
) -> pa.Array:
    """Compute the counts for each text, tokenising each distinct word in the batch once."""
    distinct_words, word_indices, row_indices = split_words(texts)
    word_parts = [
        [word] if word.isalnum() else pattern.findall(word) for word in distinct_words
    ]
    part_to_word = np.repeat(
        np.arange(len(word_parts)), np.fromiter(map(len, word_parts), np.int64)
    )
    token_counts = np.array(
        [counter.count(part) for parts in word_parts for part in parts]
    )

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        word_totals = np.bincount(part_to_word, weights, len(distinct_words))
        return np.bincount(row_indices, word_totals[word_indices], len(texts)).astype(
            np.int64
        )

    return make_struct_array(
        n_words=sum_per_text(None),
        n_tokens=sum_per_text(np.maximum(token_counts, 1)),
        n_unknown=sum_per_text(token_counts == 0),
    )
