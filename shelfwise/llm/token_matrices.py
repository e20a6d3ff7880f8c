"""Training-ready token matrices, packed with best-fit decreasing (Ding et al. 2024) to minimize document splits."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    monotonically_increasing_id,
    posexplode,
    substring,
)
from tokenizers import Tokenizer

from shelfwise.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    list_array,
    parent_indices,
    concat_ranges,
)
from shelfwise.llm.blocks import TextBlock, sanitize_text
from shelfwise.llm.tokenizing import Encoder, WorkerSingleton, tokenize_into_pieces

SCHEMA = "input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<bigint>, starts array<bigint>"

_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class MatrixFormat:
    """Binary layout of a packed row: ``capacity`` little-endian integers of ``id_bytes`` bytes each."""

    capacity: int
    end_id: int
    id_bytes: int

    @classmethod
    def for_tokenizer(
        cls, path: str, capacity: int = 2048, end_token: str = "<|endoftext|>"
    ) -> "MatrixFormat":
        """Build a format with 2-byte ids if all token ids and positions fit, and 4-byte ids otherwise."""
        tokenizer = Tokenizer.from_file(path)
        end_id = tokenizer.token_to_id(end_token)
        if end_id is None:
            raise ValueError(f"{path} has no token {end_token}")
        return cls(
            capacity,
            end_id,
            2 if max(tokenizer.get_vocab_size(), capacity) <= 1 << 16 else 4,
        )

    @property
    def dtype(self) -> str:
        return f"<u{self.id_bytes}"

    def matrix(self, column: pa.Array) -> np.ndarray:
        """Return a 2D view of an ``input_ids`` or ``position_ids`` column that a data loader read from Parquet."""
        return TextBlock.of(column).data.view(self.dtype).reshape(-1, self.capacity)

    def checksum(self, ids: Column | str) -> Column:
        """Compute the CRC-32 of binary ids as little-endian uint32, so the result is independent of ``id_bytes``."""
        if self.id_bytes == 4:
            return crc32(ids)

        @arrow_udf("bigint")
        def crc32_as_uint32(packed_ids: pa.Array) -> pa.Array:
            widened = (
                np.frombuffer(value.as_buffer(), self.dtype).astype("<u4")
                for value in packed_ids
            )
            return pa.array(map(zlib.crc32, widened), pa.int64())

        return crc32_as_uint32(ids)


def write_token_matrices(
    docs: DataFrame,
    tokenizer_path: str,
    output_path: str,
    layout: MatrixFormat,
    *,
    pool_tokens: int = 1 << 24,
) -> DataFrame:
    """Write one row per training sequence to a new Parquet directory at ``output_path``, and read it back.

    ``input_ids`` holds the sequence's segments, right-padded with ``end_id``. ``position_ids`` resets to 0 for each
    segment and is 0 on padding. ``cu_seqlens`` holds the cumulative segment lengths, starting at 0. ``doc_ids`` and
    ``starts`` record each segment's source document and offset, so that every document can be reconstructed.

    Each document ends with ``end_id``, so a null or empty text is one token. Only documents longer than a sequence
    are split. Duplicate rows are all packed, and equal lengths are packed in input order. Only ``doc_id`` and ``text``
    are read. Each task buffers and packs about ``pool_tokens`` tokens at a time, which avoids a shuffle and bounds memory.
    """
    encoder = WorkerSingleton(docs.sparkSession, tokenizer_path, Encoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_pieces, buffered_ids = [], []
        for pieces, ids in tokenize_into_pieces(
            batches, encoder.get(), layout.capacity, layout.end_id
        ):
            buffered_pieces.append(pieces)
            buffered_ids.append(ids.astype(layout.dtype))
            if sum(map(len, buffered_ids)) >= pool_tokens:
                yield from _build_sequence_batches(
                    pa.concat_batches(buffered_pieces),
                    np.concatenate(buffered_ids),
                    layout,
                )
                buffered_pieces, buffered_ids = [], []
        if buffered_pieces:
            yield from _build_sequence_batches(
                pa.concat_batches(buffered_pieces), np.concatenate(buffered_ids), layout
            )

    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )
    sequences = texts.mapInArrow(pack_partition, SCHEMA).select(
        monotonically_increasing_id().alias("sequence_id"), "*"
    )
    sequences.write.parquet(output_path, compression="zstd")
    return docs.sparkSession.read.schema(sequences.schema).parquet(output_path)


def unpack_segments(sequences: DataFrame, layout: MatrixFormat) -> DataFrame:
    """Unpack sequences into ``doc_id``, ``start``, ``length``, ``sequence_id``, ``offset`` and the binary ``ids``."""
    segments = sequences.select("*", posexplode("doc_ids").alias("nth", "doc_id"))
    segment_idx = col("nth")
    cu_seqlens = col("cu_seqlens")
    offset = cu_seqlens[segment_idx]
    length = cu_seqlens[segment_idx + 1] - cu_seqlens[segment_idx]
    return segments.select(
        "doc_id",
        col("starts")[segment_idx].alias("start"),
        length.cast("bigint").alias("length"),
        "sequence_id",
        offset.cast("bigint").alias("offset"),
        substring(
            "input_ids", offset * layout.id_bytes + 1, length * layout.id_bytes
        ).alias("ids"),
    )


class OpenBins:
    """Bins indexed by free space. Each segment tree node records whether any bin's free space falls in its range."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._is_used = [False] * (2 * self._n_leaves)
        self._bins: list[list[int]] = [[] for _ in range(self._n_leaves)]

    def put(self, bin_id: int, free_space: int) -> None:
        """Add a bin with the given free space."""
        self._bins[free_space].append(bin_id)
        self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and free space, or None if no bin fits."""
        node = self._n_leaves + length
        while not self._is_used[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._n_leaves:
            node = 2 * node + (not self._is_used[2 * node])
        free_space = node - self._n_leaves
        bin_id = self._bins[free_space].pop()
        self._update(free_space)
        return bin_id, free_space

    def _update(self, free_space: int) -> None:
        node = self._n_leaves + free_space
        self._is_used[node] = bool(self._bins[free_space])
        while node := node >> 1:
            self._is_used[node] = self._is_used[2 * node] or self._is_used[2 * node + 1]


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's bin id, assigning pieces longest first to the fullest bin with enough free space."""
    open_bins = OpenBins(capacity)
    bin_ids = np.zeros(len(lengths), np.int64)
    n_bins = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        bin_id, free_space = open_bins.take_tightest(length) or (n_bins, capacity)
        open_bins.put(bin_id, free_space - length)
        bin_ids[piece], n_bins = bin_id, max(n_bins, bin_id + 1)
    return bin_ids


def _build_sequence_batches(
    pieces: pa.RecordBatch, ids: np.ndarray, layout: MatrixFormat
) -> Iterator[pa.RecordBatch]:
    lengths = pieces["length"].to_numpy()
    bin_ids = best_fit_decreasing(lengths, layout.capacity)
    pieces_by_bin = np.argsort(bin_ids, kind="stable")
    token_offsets = lengths_to_offsets(lengths)
    bin_offsets = lengths_to_offsets(np.bincount(bin_ids))
    rows_per_batch = max(_TOKENS_PER_BATCH // layout.capacity, 1)
    for first_row in range(0, len(bin_offsets) - 1, rows_per_batch):
        bounds = bin_offsets[first_row : first_row + rows_per_batch + 1]
        piece_idx = pieces_by_bin[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        sizes = lengths[piece_idx]
        row = parent_indices(np.diff(bounds))
        batch_offsets = lengths_to_offsets(sizes)
        offsets = batch_offsets[:-1] - batch_offsets[bounds[row]]

        row_bounds = np.arange(len(bounds)) * layout.capacity
        flat_idx = concat_ranges(row_bounds[row] + offsets, sizes)
        input_ids, position_ids = (
            np.full(row_bounds[-1], padding, layout.dtype)
            for padding in (layout.end_id, 0)
        )
        input_ids[flat_idx], position_ids[flat_idx] = ids[
            concat_ranges(token_offsets[piece_idx], sizes)
        ], concat_ranges(0, sizes)
        cu_seqlens = np.insert(offsets + sizes, bounds[:-1], 0).astype(np.int32)
        yield pa.record_batch(
            {
                "input_ids": binary_array(input_ids, row_bounds),
                "position_ids": binary_array(position_ids, row_bounds),
                "cu_seqlens": list_array(cu_seqlens, bounds + np.arange(len(bounds))),
                "doc_ids": list_array(pieces["doc_id"].take(piece_idx), bounds),
                "starts": list_array(pieces["start"].take(piece_idx), bounds),
            }
        )
