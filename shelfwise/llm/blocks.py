"""Size-limited text blocks that let tasks use vectorized operations instead of row-by-row processing."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from shelfwise.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    sliding_uint64_view,
    mix64,
    concat_ranges,
)

BLOCK_BYTES = 1 << 20

# Whitespace characters that delimit words, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class TextBlock:
    """A batch of texts in one contiguous byte buffer. Text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Create a view over an Arrow string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def parts(
        self, max_bytes: int = BLOCK_BYTES
    ) -> Iterator[tuple[slice, "TextBlock"]]:
        """Split on text boundaries, yielding (row slice, block) pairs. A text over ``max_bytes`` gets its own block."""
        start_row = 0
        while start_row < len(self):
            start_byte = self.bounds[start_row]
            end_row = max(
                start_row + 1,
                int(np.searchsorted(self.bounds, start_byte + max_bytes, "right")) - 1,
            )
            bounds = self.bounds[start_row : end_row + 1]
            yield slice(start_row, end_row), TextBlock(
                self.data[start_byte : bounds[-1]], bounds - start_byte
            )
            start_row = end_row

    def lower(self) -> "TextBlock":
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return TextBlock(self.data + is_upper * np.uint8(32), self.bounds)

    def is_space(self) -> np.ndarray:
        """Return a boolean mask of the ``WHITE_SPACE`` bytes."""
        return (self.data == 32) | (self.data - np.uint8(9) < 5)

    def spans_between(self, is_separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the maximal separator-free spans within each text."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[self.bounds] = True
        padded = np.concatenate(([True], is_separator, [True]))
        before, after = padded[:-1], padded[1:]
        return np.flatnonzero(~after & (before | is_boundary)), np.flatnonzero(
            ~before & (after | is_boundary)
        )

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions that fall in each text. ``positions`` must be in ascending order."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span's bytes. Spans must be non-empty."""
        n_chunks = (ends - starts + 7) // 8
        positions = concat_ranges(0, n_chunks) * 8 + np.repeat(starts, n_chunks)
        remaining = (np.repeat(ends, n_chunks) - positions).astype(np.uint64)
        chunks = (
            sliding_uint64_view(self.data)[positions]
            << (8 - np.minimum(remaining, 8)) * 8
        )
        return np.add.reduceat(
            mix64(mix64(chunks) + remaining * HASH_MULTIPLIER),
            lengths_to_offsets(n_chunks)[:-1],
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all words in order, and the word count of each text."""
        starts, ends = self.spans_between(self.is_space())
        return self.hashes(starts, ends), self.count(starts)


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name), lit("")))


def with_text_metrics(
    docs: DataFrame,
    metric_fn: Callable[[TextBlock], Sequence[np.ndarray]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed per block by ``metric_fn``. Only the text column is sent to Python."""
    return_type = StructType.fromDDL(schema)
    names = return_type.names

    @arrow_udf(return_type)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        blocks = (block for _, block in TextBlock.of(texts).parts(block_bytes))
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(metric_fn(block), names) for block in blocks]
        )

    metrics = compute_metrics(sanitize_text())
    return docs.withColumns({name: metrics[name] for name in names})
