"""Exact substring deduplication across documents, using a sharded suffix array.

A *window* is a substring of ``min_bytes`` bytes, and its *anchor* is its winnowing fingerprint: the minimum hash of
its substrings of a fixed shorter length (Schleimer, Wilkerson and Aiken 2003). Identical windows have the same
anchor, and adjacent windows usually do too, so anchors serve as the partition key of the suffix array:

1. Drop windows whose long anchor occurs in no other text, as they cannot be duplicates. Merge the rest into *passages*.
2. Split passages into *fragments* whose windows share a short anchor, then partition and sort by that anchor. This
   co-locates all suffixes with the same first ``min_bytes`` bytes in one shard.
3. Build a suffix array per shard with the difference cover algorithm and compare adjacent prefixes. In each group of
   identical windows, keep those with the smallest document id.

Hashes only determine partitioning. Windows are compared byte for byte, so hash collisions cannot affect the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    desc,
    length,
    lit,
    struct,
    when,
)

from shelfwise.llm.arrays import (
    HASH_MULTIPLIER,
    among,
    binary_array,
    lengths_to_offsets,
    sliding_uint64_view,
    list_array,
    mix64,
    parent_indices,
    concat_ranges,
    find_runs,
    rebatch_by_key,
)
from shelfwise.llm.blocks import TextBlock
from shelfwise.llm.packets import PacketCodec, estimate_bucket_count
from shelfwise.llm.staging import (
    content_digest,
    stage_distinct_texts,
    doc_id_sort_key,
    stage_to_checkpoint,
    text_bytes,
    unnest_doc,
)
from shelfwise.llm.suffix_array import prefix_groups, sort_suffixes

# To limit skew, split any anchor with at least this many fragments and more than a quarter of the average bucket size.
HOT_ANCHOR_THRESHOLD = 2_000

_HOT_ANCHOR_SAMPLE_FRACTION = 0.05
_SPANS_TYPE = "array<struct<start:int,end:int>>"
_PASSAGES_SCHEMA = "key bigint, first_id bigint, start bigint, content binary"
_FRAGMENTS_SCHEMA = "shard bigint, key bigint, first_id bigint, start bigint, end bigint, content binary"


def remove_repeated_substrings(docs: DataFrame, *, min_bytes: int = 50) -> DataFrame:
    """Remove every window of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Adds ``removed_spans``, the maximal removed ranges as UTF-8 byte offsets (end exclusive), and ``kept_bytes``, the
    remaining content. The latter is binary because a span boundary may split a character. Windows never cross
    documents and are matched against the original input, not the deduplicated output. Null texts and texts shorter
    than ``min_bytes`` have nothing removed. Matches within one text or between rows with the same id, including
    duplicate rows, are ignored.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts, total_bytes = stage_distinct_texts(docs)
    spans = PacketCodec(
        estimate_bucket_count(docs.sparkSession, total_bytes),
        key=np.int64,
        start=np.int32,
        end=np.int32,
    )
    passages = _find_shared_passages(texts, min_bytes, spans)
    repeated_spans = _find_repeated_spans(
        _build_fragments(passages, min_bytes, spans.n_buckets), min_bytes, spans
    )
    first_occurrences = texts.join(repeated_spans, "key", "left").select(
        "digest",
        "first_id",
        coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans"),
    )

    # Including the id in the join key avoids skew on heavily duplicated texts. Unmatched rows are later duplicates.
    content = col("content")
    rows = docs.select(
        struct("*").alias("doc"),
        doc_id_sort_key().alias("first_id"),
        text_bytes().alias("content"),
    )
    rows = rows.withColumn("digest", content_digest(content))
    rows = rows.join(
        stage_to_checkpoint(first_occurrences, "repeats"),
        ["digest", "first_id"],
        "left",
    )
    full_span = array(struct(lit(0).alias("start"), length(content).alias("end")))
    removed_spans = coalesce(
        "spans",
        when(length(content) >= min_bytes, full_span),
        array().cast(_SPANS_TYPE),
    )
    return unnest_doc(
        rows,
        removed_spans=removed_spans,
        kept_bytes=arrow_udf(_remove_spans, "binary")(content, removed_spans),
    )


def _find_shared_passages(
    texts: DataFrame, width: int, spans: PacketCodec
) -> DataFrame:
    anchor_codec = PacketCodec(
        spans.n_buckets,
        anchor=np.uint32,
        key=np.int64,
        start=np.int32,
        size=np.int32,
        sure=np.bool_,
    )

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, block in TextBlock.of(batch["content"]).parts():
                anchor, row, start, size = _find_anchor_runs(
                    block, _window_anchors(block, width, 2 * width // 3), width
                )
                key = batch["key"][row_slice].to_numpy()[row]
                # To avoid skew, an anchor already shared within this block sends only one record to its own bucket.
                is_shared, is_first = _flag_shared_anchors(anchor, key)
                partition_key = np.where(
                    is_shared & ~is_first, key.astype(np.uint64), anchor
                )
                yield anchor_codec.pack(
                    partition_key,
                    anchor,
                    key,
                    start - block.bounds[row],
                    size,
                    is_shared,
                )

    def filter_shared(anchor, key, start, size, sure) -> pa.RecordBatch:
        shared_idx = np.flatnonzero(sure | _flag_shared_anchors(anchor, key)[0])
        return spans.pack(
            key[shared_idx],
            key[shared_idx],
            start[shared_idx],
            start[shared_idx] + size[shared_idx],
        )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, block in TextBlock.of(batch["content"]).parts():
                row, start, end = _flatten_spans(batch["spans"][row_slice])
                content = _extract_byte_ranges(
                    block, block.bounds[row] + start, end - start
                )
                id_columns = {
                    name: batch[name][row_slice].take(row)
                    for name in ("key", "first_id")
                }
                yield pa.record_batch(
                    {**id_columns, "start": start.astype(np.int64), "content": content}
                )

    anchor_packets = texts.select("key", "content").mapInArrow(
        emit_anchors, anchor_codec.schema
    )
    shared_spans = stage_to_checkpoint(
        _merged(
            anchor_codec.per_bucket(anchor_packets, filter_shared, spans.schema), spans
        ),
        "shared",
    )
    candidate_texts = texts.select("key", "first_id", "content").join(
        shared_spans, "key"
    )
    return stage_to_checkpoint(
        candidate_texts.mapInArrow(extract_passages, _PASSAGES_SCHEMA), "passages"
    )


def _build_fragments(passages: DataFrame, width: int, n_buckets: int) -> DataFrame:
    """Split passages into ``_FRAGMENTS_SCHEMA`` rows. Duplicates found within a block are emitted with empty content."""
    anchor_bytes = width // 3
    hot_anchors = passages.sparkSession.sparkContext.broadcast(
        _find_hot_anchors(passages, width, anchor_bytes, n_buckets)
    )

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, block in TextBlock.of(batch["content"]).parts():
                shard_keys = _window_anchors(block, width, anchor_bytes)
                # To avoid skew, shard the windows of a hot anchor by the hash of the full window instead.
                hot_starts = np.flatnonzero(among(shard_keys, hot_anchors.value) >= 0)
                shard_keys[hot_starts] = block.hashes(hot_starts, hot_starts + width)
                shard, row, start, size = _find_anchor_runs(block, shard_keys, width)
                key, first_id, passage_start = (
                    batch[name][row_slice].to_numpy()[row]
                    for name in ("key", "first_id", "start")
                )
                _, inverse, min_ids = _deduplicate_fragments(
                    _extract_byte_ranges(block, start, size), first_id
                )
                is_duplicate = first_id > min_ids[inverse]
                text_offset = passage_start + start - block.bounds[row]
                yield pa.record_batch(
                    {
                        "shard": np.where(is_duplicate, key, shard.view(np.int64)),
                        "key": key,
                        "first_id": first_id,
                        "start": text_offset,
                        "end": text_offset + size,
                        "content": _extract_byte_ranges(
                            block, start, np.where(is_duplicate, 0, size)
                        ),
                    }
                )

    return passages.mapInArrow(split_passages, _FRAGMENTS_SCHEMA)


def _find_hot_anchors(
    passages: DataFrame, width: int, anchor_bytes: int, n_buckets: int
) -> np.ndarray:
    """Find up to ``4 * n_buckets`` hot anchors by sampling. They affect only partitioning, never the result."""

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in TextBlock.of(batch["content"]).parts():
                anchor, *_ = _find_anchor_runs(
                    block, _window_anchors(block, width, anchor_bytes), width
                )
                yield pa.record_batch({"anchor": anchor.view(np.int64)})

    sample = (
        passages.select("content")
        .sample(_HOT_ANCHOR_SAMPLE_FRACTION, seed=0)
        .mapInArrow(emit_anchors, "anchor bigint")
    )
    anchor_counts = (
        sample.rollup("anchor")
        .count()
        .filter(col("count") >= HOT_ANCHOR_THRESHOLD * _HOT_ANCHOR_SAMPLE_FRACTION)
    )
    top_counts = dict(anchor_counts.orderBy(desc("count")).take(4 * n_buckets + 1))
    threshold = top_counts.pop(None, 0) / (4 * n_buckets)
    return np.sort(
        np.array(
            [anchor for anchor, count in top_counts.items() if count > threshold],
            np.int64,
        ).view(np.uint64)
    )


def _find_repeated_spans(
    fragments: DataFrame, width: int, spans: PacketCodec
) -> DataFrame:
    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "shard"):
            key, first_id, start, end = (
                shard[name].to_numpy() for name in ("key", "first_id", "start", "end")
            )
            row, offset, size = _find_duplicate_windows(
                shard["content"], first_id, width
            )
            known_duplicates = np.flatnonzero(
                pc.binary_length(shard["content"]).to_numpy() == 0
            )
            keys = np.concatenate((key[row], key[known_duplicates]))
            starts = np.concatenate((start[row] + offset, start[known_duplicates]))
            yield spans.pack(
                keys,
                keys,
                starts,
                np.concatenate((start[row] + offset + size, end[known_duplicates])),
            )

    return _merged(
        fragments.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(search_shards, spans.schema),
        spans,
    )


def _find_duplicate_windows(
    fragments: pa.Array, ids: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the (fragment, offset, size) ranges whose windows also occur in a fragment with a smaller id."""
    distinct, inverse, min_ids = _deduplicate_fragments(fragments, ids)
    block = TextBlock.of(distinct)
    sizes = np.diff(block.bounds)
    n_windows = np.maximum(sizes - width + 1, 0)
    is_window_start = np.zeros(len(block.data), bool)
    is_window_start[concat_ranges(block.bounds[:-1], n_windows)] = True

    suffixes = sort_suffixes(block.data)
    suffixes = suffixes[is_window_start[suffixes]]
    group_starts = prefix_groups(block.data, suffixes, width)
    window_min_ids = np.repeat(min_ids, sizes)
    group_min_ids = np.minimum.reduceat(window_min_ids[suffixes], group_starts)
    window_min_ids[suffixes] = np.repeat(
        group_min_ids, np.diff(group_starts, append=len(suffixes))
    )

    row = parent_indices(n_windows[inverse])
    offset = concat_ranges(0, n_windows[inverse])
    duplicate_idx = np.flatnonzero(
        window_min_ids[block.bounds[inverse][row] + offset] < ids[row]
    )
    run_starts, run_lengths = find_runs(
        row[duplicate_idx], duplicate_idx - np.arange(len(duplicate_idx))
    )
    return (
        row[duplicate_idx[run_starts]],
        offset[duplicate_idx[run_starts]],
        run_lengths + width - 1,
    )


def _merged(packets: DataFrame, spans: PacketCodec) -> DataFrame:
    """Merge overlapping or adjacent spans, returning one row per text. Input spans must not be nested."""

    def merge_spans(
        key: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> pa.RecordBatch:
        order = np.lexsort((start, key))
        key = key[order]
        start = start[order]
        end = end[order]
        group_starts = np.flatnonzero(
            np.concatenate(([True], (key[1:] != key[:-1]) | (start[1:] > end[:-1])))
        )
        merged = pa.StructArray.from_arrays(
            [start[group_starts], np.maximum.reduceat(end, group_starts)],
            ["start", "end"],
        )
        key_starts, n_spans = find_runs(key[group_starts])
        return pa.record_batch(
            {
                "key": key[group_starts[key_starts]],
                "spans": list_array(merged, lengths_to_offsets(n_spans)),
            }
        )

    return spans.per_bucket(packets, merge_spans, f"key bigint, spans {_SPANS_TYPE}")


def _window_anchors(block: TextBlock, width: int, anchor_bytes: int) -> np.ndarray:
    """Return the anchor of the window at each byte offset, with ``anchor_bytes`` rounded down to a multiple of 8."""
    n_words = max(anchor_bytes // 8, 1)
    if len(block.data) < width:
        return np.zeros(0, np.uint64)
    word_hashes = mix64(sliding_uint64_view(block.data))
    n_substrings = len(word_hashes) - 8 * n_words + 1
    hashes = word_hashes[:n_substrings].copy()
    for offset in range(8, 8 * n_words, 8):
        hashes *= HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + n_substrings]
    n_covered = 1
    hashes_per_window = width - 8 * n_words + 1
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _find_anchor_runs(
    block: TextBlock, anchors: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return each text's runs of consecutive windows with the same anchor, as (anchor, row, block offset, byte size)."""
    ends = np.maximum(block.bounds[1:] - width + 1, block.bounds[:-1])
    is_boundary = np.zeros(len(block.data) + 1, bool)
    is_boundary[1 : max(len(anchors), 1)] = anchors[1:] != anchors[:-1]
    is_boundary[block.bounds] = is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    row = parent_indices(block.count(boundaries[:-1]))
    in_bounds = boundaries[:-1] < ends[row]
    start = boundaries[:-1][in_bounds]
    return (
        anchors[start],
        row[in_bounds],
        start,
        np.diff(boundaries)[in_bounds] + width - 1,
    )


def _flag_shared_anchors(
    anchor: np.ndarray, key: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: records whose anchor also occurs in another text, and the first record of each anchor group."""
    order = np.argsort(anchor)
    run_starts, run_lengths = find_runs(anchor[order])
    keys = key[order]
    group = parent_indices(run_lengths)
    has_multiple_keys = np.zeros(len(run_starts), bool)
    has_multiple_keys[group[keys != keys[run_starts][group]]] = True
    is_shared, is_first = np.zeros((2, len(order)), bool)
    is_shared[order[has_multiple_keys[group]]] = is_first[order[run_starts]] = True
    return is_shared, is_first


def _deduplicate_fragments(
    fragments: pa.Array, ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct fragments, each input's index into them, and the minimum id per distinct fragment."""
    encoded = fragments.dictionary_encode()
    inverse = encoded.indices.to_numpy()
    min_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, inverse, ids)
    return encoded.dictionary, inverse, min_ids


def _extract_byte_ranges(
    block: TextBlock, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return binary_array(
        block.data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
    )


def _flatten_spans(spans: pa.Array) -> tuple[np.ndarray, ...]:
    start, end = spans.flatten().flatten()
    return (
        parent_indices(pc.list_value_length(spans).to_numpy()),
        start.to_numpy(),
        end.to_numpy(),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_blocks = []
    for row_slice, block in TextBlock.of(texts).parts():
        row, start, end = _flatten_spans(spans[row_slice])
        removed_idx = concat_ranges(block.bounds[row] + start, end - start)
        cleaned_blocks.append(
            binary_array(
                np.delete(block.data, removed_idx),
                block.bounds - np.searchsorted(removed_idx, block.bounds),
            )
        )
    return pa.concat_arrays(cleaned_blocks)
