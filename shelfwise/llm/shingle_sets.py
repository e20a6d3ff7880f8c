"""Build the word shingle set of each text in a corpus, sorted by ascending document frequency."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from shelfwise.llm.arrays import (
    among,
    lengths_to_offsets,
    list_array,
    mix64,
    parent_indices,
    concat_ranges,
    find_runs,
    window_hashes,
)
from shelfwise.llm.blocks import TextBlock
from shelfwise.llm.packets import PacketCodec
from shelfwise.llm.staging import stage_to_checkpoint

# To avoid bucket skew, shingles in roughly this many texts or more skip exact counting, up to MAX_COMMON_SHINGLES.
COMMON_SHINGLE_THRESHOLD = 1_000
MAX_COMMON_SHINGLES = 500_000

_COMMON_SAMPLE_FRACTION = 0.01
_SETS_SCHEMA = (
    "key bigint, size bigint, shared array<bigint>, scan_cost bigint, centrality double"
)

# Sentinel frequencies: the shingle is not yet counted, or the record holds the set size instead of a shingle.
_UNCOUNTED, _SIZE = 0, 1


def build_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction, n_buckets: int
) -> DataFrame:
    """Stage one row per text from ``stage_distinct_texts``, with its ``key`` and shingle set ``size``.

    ``shared`` holds the 64-bit hashes of the shingles that also occur in another text, rarest first. It is empty if
    there are too few to reach the Jaccard ``threshold`` with any set, as is true of most texts. ``scan_cost`` is the
    sum of the shingle frequencies in its prefix, and ``centrality`` is high for texts with few rare shingles.
    """
    codec = PacketCodec(n_buckets, shingle=np.uint64, key=np.int64, frequency=np.uint32)
    common_broadcast = texts.sparkSession.sparkContext.broadcast(
        _estimate_common_shingles(texts, width)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_shingles, estimates = common_broadcast.value
        for batch in batches:
            for row_slice, block in TextBlock.of(batch["content"]).parts():
                keys = batch["key"][row_slice].to_numpy()
                shingles, sizes = distinct_shingles(block, width)
                initial_frequency = np.append(estimates, _UNCOUNTED)[
                    among(shingles, common_shingles)
                ]
                shingle = np.concatenate((shingles, sizes.astype(np.uint64)))
                key = np.concatenate((np.repeat(keys, sizes), keys))
                frequency = np.concatenate(
                    (initial_frequency, np.full(len(keys), _SIZE))
                )
                partition_key = np.where(
                    frequency == _UNCOUNTED, shingle, key.astype(np.uint64)
                )
                yield codec.pack(partition_key, shingle, key, frequency)

    def count_shingles(
        shingle: np.ndarray, key: np.ndarray, frequency: np.ndarray
    ) -> pa.RecordBatch:
        uncounted = np.flatnonzero(frequency == _UNCOUNTED)
        uncounted = uncounted[np.argsort(shingle[uncounted])]
        _, n_texts = find_runs(shingle[uncounted])
        frequency = frequency.copy()
        frequency[uncounted] = np.repeat(
            np.where(n_texts > 1, n_texts, _UNCOUNTED), n_texts
        )
        keep_indices = np.flatnonzero(frequency != _UNCOUNTED)
        return codec.pack(
            key[keep_indices],
            shingle[keep_indices],
            key[keep_indices],
            frequency[keep_indices],
        )

    def build_sets(
        shingle: np.ndarray, key: np.ndarray, frequency: np.ndarray
    ) -> pa.RecordBatch:
        return _aggregate_sets(shingle, key, frequency, threshold)

    postings = texts.select("key", "content").mapInArrow(emit_postings, codec.schema)
    return stage_to_checkpoint(
        codec.per_bucket(
            codec.per_bucket(postings, count_shingles, codec.schema),
            build_sets,
            _SETS_SCHEMA,
        ),
        "sets",
    )


def distinct_shingles(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated in text order, and the count per text."""
    words, n_words = block.lower().words()
    # Zero-pad each text so that one with fewer than ``width`` words still produces a single shingle.
    offsets = lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = words
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    shingles = window_hashes(padded, width)[concat_ranges(offsets[:-1], n_shingles)]
    text_indices = parent_indices(n_shingles)

    dedup_keys = shingles + mix64(np.arange(len(block)))[text_indices]
    order = np.argsort(dedup_keys)
    keep_mask = np.zeros(len(order), bool)
    keep_mask[order[find_runs(dedup_keys[order])[0]]] = True
    return shingles[keep_mask], np.bincount(
        text_indices[keep_mask], minlength=len(block)
    )


def _estimate_common_shingles(
    texts: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingles common enough to skew a bucket, and their frequencies estimated from a sample.

    Any fixed shingle ordering produces the same similar pairs, so the estimates affect only performance.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in TextBlock.of(batch["content"]).parts():
                yield pa.record_batch(
                    {"shingle": distinct_shingles(block, width)[0].view(np.int64)}
                )

    sample = (
        texts.select("content")
        .sample(_COMMON_SAMPLE_FRACTION, seed=0)
        .mapInArrow(extract_shingles, "shingle bigint")
    )
    counts = (
        sample.groupBy("shingle")
        .count()
        .filter(
            col("count") >= max(COMMON_SHINGLE_THRESHOLD * _COMMON_SAMPLE_FRACTION, 2)
        )
    )
    common = (
        counts.orderBy(desc("count"), "shingle").limit(MAX_COMMON_SHINGLES).toArrow()
    )
    shingles = common["shingle"].to_numpy().view(np.uint64)
    estimates = np.minimum(
        common["count"].to_numpy() / _COMMON_SAMPLE_FRACTION, np.iinfo(np.uint32).max
    ).astype(np.int64)
    return np.sort(shingles), estimates[np.argsort(shingles)]


def _aggregate_sets(
    shingle: np.ndarray, key: np.ndarray, frequency: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    is_size = frequency == _SIZE
    key_order = np.argsort(key[is_size])
    keys = key[is_size][key_order]
    sizes = shingle[is_size][key_order].astype(np.int64)
    shingle = shingle[~is_size]
    frequency = frequency[~is_size]
    row = np.searchsorted(keys, key[~is_size])

    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared = np.bincount(row, minlength=len(keys))
    n_shared[n_shared < min_overlap] = 0
    keep_indices = np.flatnonzero(n_shared[row])
    keep_indices = keep_indices[
        np.lexsort((shingle[keep_indices], frequency[keep_indices], row[keep_indices]))
    ]
    shingle = shingle[keep_indices]
    frequency = frequency[keep_indices]
    row = row[keep_indices]

    in_prefix = concat_ranges(0, n_shared) <= (n_shared - min_overlap)[row]
    return pa.record_batch(
        {
            "key": keys,
            "size": sizes,
            "shared": list_array(shingle.view(np.int64), lengths_to_offsets(n_shared)),
            "scan_cost": np.bincount(row, frequency * in_prefix, len(keys)).astype(
                np.int64
            ),
            "centrality": np.bincount(row, np.log(frequency), len(keys))
            / np.maximum(sizes, 1),
        }
    )
