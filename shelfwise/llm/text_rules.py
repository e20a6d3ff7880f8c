"""Text statistics and two heuristic quality filters: minimum length and maximum repetition."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col

from shelfwise.llm.arrays import among, mix64, parent_indices, window_hashes
from shelfwise.llm.blocks import TextBlock

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNTS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def text_counts(
    block: TextBlock, words: np.ndarray, n_words: np.ndarray
) -> list[np.ndarray]:
    """Compute the ``COUNTS_SCHEMA`` columns from a block and the output of its ``words()``.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts occurrences of ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the text.
    """
    is_space = block.is_space()
    is_continuation = block.data & np.uint8(0xC0) == 0x80
    word_chars = np.diff(block.bounds) - block.count(
        np.flatnonzero(is_space | is_continuation)
    )
    is_symbol = np.logical_or.reduce([block.data == symbol for symbol in SYMBOLS])
    n_symbols = block.count(np.flatnonzero(is_symbol))
    return [
        n_words,
        word_chars,
        n_symbols,
        _count_duplicate_lines(block, is_space),
        _count_repeated_words(words, n_words),
    ]


def fails_heuristic_rules() -> Column:
    """Return a predicate on the count columns that is true for texts that are too short or too repetitive."""
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _count_duplicate_lines(block: TextBlock, is_space: np.ndarray) -> np.ndarray:
    starts, ends = block.spans_between(block.data == ord("\n"))
    has_word = ~np.logical_and.reduceat(is_space, starts)
    starts, ends = starts[has_word], ends[has_word]
    n_lines = block.count(starts)
    row_idx = parent_indices(n_lines)
    _, unique_idx = np.unique(
        block.hashes(starts, ends) + mix64(row_idx), return_index=True
    )
    return n_lines - np.bincount(row_idx[unique_idx], minlength=len(block))


def _count_repeated_words(words: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    row_idx = parent_indices(n_words)
    ngram_hashes = window_hashes(words, REPEAT_WINDOW)
    starts = np.flatnonzero(
        row_idx[: len(ngram_hashes)] == row_idx[REPEAT_WINDOW - 1 :]
    )
    ngram_hashes = ngram_hashes[starts] + mix64(row_idx[starts])
    sorted_hashes = np.sort(ngram_hashes)
    repeat_starts = starts[
        among(ngram_hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
        >= 0
    ]
    newly_covered = np.minimum(np.diff(repeat_starts, append=len(words)), REPEAT_WINDOW)
    return np.bincount(row_idx[repeat_starts], newly_covered, len(n_words)).astype(
        np.int64
    )
