"""Corpus tokenization with word-level deduplication and caching.

Texts are split into *chunks*: a word with its leading whitespace, or the punctuation after a word. Tokenizers that
never merge across these boundaries produce the same tokens chunk by chunk as for the full text. Most chunks are
duplicates, so only the distinct ones are tokenized.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfwise.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from shelfwise.llm.blocks import TextBlock
from shelfwise.llm.plain_words import PlainWords

BLOCK_BYTES = 4 << 20

# Per-worker cache limits. Uncached chunks are recomputed for every block that contains them.
MAX_CACHED_CHUNKS = 750_000
MAX_CACHED_CHUNK_BYTES = 32

_PUNCTUATION = b".,"
_CHUNKS_PER_CALL = 2_000
_PROBE_TEXT = "It's  a\tprobe,\n\n 12 345 isn't  it?\r\nÉté é ́x 中文 ... \n"


class WorkerSingleton:
    """An object built lazily from a tokenizer file, once per Python worker, and reused across tasks.

    The file is read on the driver and broadcast, so executors do not need a local copy.
    """

    def __init__(
        self, spark: SparkSession, path: str, factory: Callable[[str], object]
    ):
        self._shelf = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )
        self._build = factory

    def get(self):
        """Return this worker's instance, building it on first use."""
        state = self._shelf.value
        if "built" not in state:
            state["built"] = self._build(state["definition"])
        return state["built"]


@dataclass(frozen=True)
class Chunks:
    """A dictionary-encoded block: ``order`` indexes the ``distinct`` chunks, and ``bounds`` splits ``order`` by text."""

    distinct: pa.Array
    order: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, block: TextBlock, split_words: bool = True) -> "Chunks":
        """Split at text boundaries and, if ``split_words``, where whitespace starts or punctuation follows a-z."""
        is_boundary = np.zeros(len(block.data) + 1, bool)
        if split_words:
            # In UTF-8, all non-ASCII whitespace starts with C2 (two bytes) or with E1 to E3 (three bytes).
            padded = np.concatenate((np.zeros(3, np.uint8), block.data))
            may_follow_space = (
                (padded[2:-1] <= 32)
                | (padded[1:-2] == 0xC2)
                | (padded[:-3] - np.uint8(0xE1) < 3)
            )
            is_punctuation = np.logical_or.reduce(
                [block.data == mark for mark in _PUNCTUATION]
            )
            follows_letter = padded[2:-1] - np.uint8(ord("a")) < 26
            is_boundary[:-1] = (
                block.is_space() & ~may_follow_space | is_punctuation & follows_letter
            )
        is_boundary[block.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = binary_array(block.data, boundaries).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, block.bounds),
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum over the chunks of each text, given one value per distinct chunk."""
        return np.diff(lengths_to_offsets(values[self.order])[self.bounds])


class ChunkCache:
    """Per-worker cache of ``compute_fn`` results by chunk. Stops adding entries once full."""

    def __init__(
        self, compute_fn: Callable[[pa.Array], pa.Array], result_type: pa.DataType
    ):
        self._work = compute_fn
        self._chunks = pa.array([], pa.binary())
        self._results = pa.array([], result_type)

    def results(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return one result per chunk, computing only the cache misses."""
        input_idx = pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_chunks), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        is_miss = cache_idx < 0
        cached_results = self._results.take(cache_idx[~is_miss])
        misses = distinct_chunks.filter(is_miss)
        if not len(misses):
            return cached_results
        new_results = self._work(misses)
        if len(self._chunks) < MAX_CACHED_CHUNKS:
            is_cacheable = pc.less_equal(
                pc.binary_length(misses), MAX_CACHED_CHUNK_BYTES
            )
            self._chunks = pa.concat_arrays([self._chunks, misses.filter(is_cacheable)])
            self._results = pa.concat_arrays(
                [self._results, new_results.filter(is_cacheable)]
            )
        return _interleave_by_mask(
            pa.concat_arrays([cached_results, new_results]), is_miss
        )


class Encoder:
    """Encodes text to token ids with a ``tokenizers`` definition, without added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._at_words = supports_chunking(self._tokenizer)
        self._plain_words = PlainWords.of(self._tokenizer)
        self._memo = ChunkCache(self._encode_chunks, pa.binary())

    def encode(self, block: TextBlock, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts, with ``end_id`` appended to each text."""
        chunks = Chunks.of(block, self._at_words)
        encoded = TextBlock.of(self._memo.results(chunks.distinct))
        starts = encoded.bounds[:-1] // 4
        sizes = np.diff(encoded.bounds) // 4
        ids = encoded.data.view("<u4")[
            concat_ranges(starts[chunks.order], sizes[chunks.order])
        ]
        n_tokens = chunks.sums(sizes)
        return np.insert(ids, np.cumsum(n_tokens), end_id), n_tokens + 1

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        is_plain = PlainWords.among(chunks) & (self._plain_words is not None)
        fallback_chunks = chunks.filter(~is_plain).cast(pa.string()).to_pylist()
        batch_starts = range(0, len(fallback_chunks), _CHUNKS_PER_CALL)
        encoded = [
            self._ask_library(fallback_chunks[start : start + _CHUNKS_PER_CALL])
            for start in batch_starts
        ]
        if is_plain.any():
            encoded.append(self._plain_words.encode(chunks.filter(is_plain)))
        return _interleave_by_mask(pa.concat_arrays(encoded), is_plain)

    def _ask_library(self, chunks: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(chunks) + 1)
        )
        return binary_array(np.array(encoding.ids, "<u4"), bounds)


def supports_chunking(tokenizer: Tokenizer) -> bool:
    """Check that a probe text covering every boundary type encodes to the same ids with and without chunking.

    Texts are not split for tokenizers that fail this check.
    """
    chunks = Chunks.of(TextBlock.of(pa.array([_PROBE_TEXT])))
    chunk_texts = chunks.distinct.take(chunks.order).cast(pa.string()).to_pylist()
    chunked_encoding = tokenizer.encode(
        chunk_texts, is_pretokenized=True, add_special_tokens=False
    )
    return (
        chunked_encoding.ids
        == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    )


def tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, capacity: int, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Tokenize batches of ``doc_id`` and ``text``, splitting only documents longer than ``capacity`` tokens.

    Yields each block's piece metadata (``doc_id``, ``piece``, ``start``, ``length``) and concatenated token ids.
    """
    for batch in batches:
        for row_slice, block in TextBlock.of(batch["text"]).parts(BLOCK_BYTES):
            ids, n_tokens = encoder.encode(block, end_id)
            n_pieces = (n_tokens + capacity - 1) // capacity
            row = parent_indices(n_pieces)
            piece = concat_ranges(0, n_pieces)
            pieces = {
                "doc_id": batch["doc_id"][row_slice].take(row),
                "piece": piece.astype(np.int32),
                "start": piece * capacity,
                "length": np.minimum(n_tokens[row] - piece * capacity, capacity),
            }
            yield pa.record_batch(pieces), ids


def _interleave_by_mask(values: pa.Array, mask: np.ndarray) -> pa.Array:
    """Restore the original order of ``values``, which lists entries where ``mask`` is false before those where it is true."""
    return values.take(
        np.where(mask, np.cumsum(mask) + (~mask).sum(), np.cumsum(~mask)) - 1
    )
