"""Pack documents into as few training sequences as possible using minimum bin slack (Gupta and Ho 1999).

Pieces of equal length are interchangeable, so the whole corpus is packed at once from a length histogram, which
has at most ``capacity`` entries regardless of corpus size. Spark then assigns row numbers in length order and maps
each row number to a position in the plan. Token ids are excluded from these steps and joined back at the end.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
)

from shelfwise.llm.arrays import binary_array, lengths_to_offsets
from shelfwise.llm.blocks import sanitize_text
from shelfwise.llm.staging import stage_to_checkpoint, unnest_doc
from shelfwise.llm.token_matrices import MatrixFormat
from shelfwise.llm.tokenizing import Encoder, WorkerSingleton, tokenize_into_pieces
from shelfwise.operators.numbering import number_globally
from shelfwise.operators.skew import repartition_if_small

# Each entry is a bin pattern (piece count by length) and the number of bins that use it.
PackingPlan = list[tuple[Counter, int]]

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, layout: MatrixFormat
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and binary ``ids``.

    ``layout.end_id`` is appended to every document, so a null or empty text produces one token. Only documents
    longer than a sequence are split, into full-length pieces and a remainder. ``piece`` is zero-based, and ``start``
    is the piece's token offset in the document. Duplicate rows are processed separately. Other columns are not read.
    """
    encoder = WorkerSingleton(docs.sparkSession, tokenizer_path, Encoder)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces, ids in tokenize_into_pieces(
            batches, encoder.get(), layout.capacity, layout.end_id
        ):
            offsets = lengths_to_offsets(pieces["length"].to_numpy())
            yield pieces.append_column(
                "ids", binary_array(ids.astype(layout.dtype), offsets)
            )

    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )
    return repartition_if_small(texts).mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def pack_min_slack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, contiguous from 0.

    Requires ``doc_id``, ``piece`` and ``length``. Pieces of equal length are assigned in id order, nulls first, and
    duplicate rows are packed separately. Rows whose length is null, below 1 or above ``capacity`` get nulls.
    """
    doc = struct(*(pieces[f"`{name}`"] for name in pieces.columns)).alias("doc")
    sort_cols = ["length", "doc_id", "piece"]
    keyed = stage_to_checkpoint(
        pieces.select(doc, *sort_cols, monotonically_increasing_id().alias("key")),
        "pieces",
    )
    valid_pieces = keyed.drop("doc").filter(col("length").between(1, capacity))
    plan = plan_bins(dict(valid_pieces.groupBy("length").count().collect()), capacity)
    placements = stage_to_checkpoint(
        _assign_placements(
            number_globally(valid_pieces, [*sort_cols, "key"], "serial"), plan
        ),
        "places",
    )
    # Placements grow with the corpus, so force a sort-merge join instead of a broadcast.
    packed = keyed.join(placements.hint("merge"), "key", "left")
    return unnest_doc(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame, layout: MatrixFormat) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with the columns and padding of ``write_token_matrices``.

    Unassigned pieces are dropped. Each group is a single sequence, so its size is bounded by ``layout.capacity``.
    """

    def to_binary_literal(values: np.ndarray | list[int]) -> Column:
        return lit(np.array(values, layout.dtype).tobytes())

    def concat_and_pad(parts: Column, pad_value: int) -> Column:
        concatenated = aggregate(
            parts, to_binary_literal([]), lambda acc, part: concat(acc, part)
        )
        return rpad(
            concatenated,
            layout.capacity * layout.id_bytes,
            to_binary_literal([pad_value]),
        )

    def build_position_ids(length: Column) -> Column:
        return substring(
            to_binary_literal(np.arange(layout.capacity)),
            1,
            (length * layout.id_bytes).cast("int"),
        )

    sorted_parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    assigned = packed.filter(col("sequence_id").isNotNull())
    sequences = assigned.groupBy("sequence_id").agg(
        sorted_parts.alias("parts"), F.sum("length").alias("filled")
    )
    return sequences.select(
        "sequence_id",
        concat_and_pad(col("parts.ids"), layout.end_id).alias("input_ids"),
        concat_and_pad(transform("parts.length", build_position_ids), 0).alias(
            "position_ids"
        ),
        array_append("parts.offset", col("filled"))
        .cast("array<int>")
        .alias("cu_seqlens"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.start").alias("starts"),
    )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Greedily fill each bin with the combination of remaining lengths that leaves the least slack.

    An unconstrained choice can exhaust the short pieces and leave long ones that pack poorly, so the first plan
    seeds each bin with the longest piece (Fleszar and Hindi 2002). If its total slack is at least one bin, the
    unconstrained plan is also computed and the better one is returned.
    """

    def total_slack(plan: PackingPlan) -> int:
        return sum(
            n_bins * (capacity - sum(pattern.elements())) for pattern, n_bins in plan
        )

    plan = _fill_bins(histogram, capacity, longest_first=True)
    if total_slack(plan) < capacity:
        return plan
    return min(
        plan, _fill_bins(histogram, capacity, longest_first=False), key=total_slack
    )


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Select the pieces with the largest total length within ``capacity``. Ties favor the lengths listed first.

    ``sums`` is a bitset in which bit s is set if a subset of the pieces seen so far sums to s. Counts use binary
    splitting: pieces of one length are added in groups of 1, 2, 4 and so on, which can combine to form any count.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if length > capacity:
            continue
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, sums))
            sums |= sums << length * group_size & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if sums >> capacity:
            break
    selected, total = Counter(), sums.bit_length() - 1
    for length, group_size, prev_sums in reversed(steps):
        if not prev_sums >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _fill_bins(
    histogram: Mapping[int, int], capacity: int, longest_first: bool
) -> PackingPlan:
    available = dict(sorted(histogram.items(), reverse=True))
    plan = []
    while available:
        if longest_first:
            longest = next(iter(available))
            remaining = {**available, longest: available[longest] - 1}
            pattern = Counter([longest]) + solve_subset_sum(
                remaining, capacity - longest
            )
        else:
            pattern = solve_subset_sum(available, capacity)
        # Removing pieces cannot make a fuller bin possible, so reuse this pattern while enough pieces remain.
        n_bins = min(available[length] // count for length, count in pattern.items())
        plan.append((pattern, n_bins))
        for length, count in pattern.items():
            available[length] -= count * n_bins
            if not available[length]:
                del available[length]
    return plan


def _assign_placements(pieces: DataFrame, plan: PackingPlan) -> DataFrame:
    """Map each ``key`` to a sequence and offset using ``serial``, its one-based row number in length order."""
    groups, first_bin = [], 0
    for pattern, n_bins in plan:
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            groups.append((length, first_bin, offset, per_bin, per_bin * n_bins))
            offset += length * per_bin
        first_bin += n_bins
    lengths, first_bins, offsets, per_bin, n_pieces = (
        np.array(sorted(groups), np.int64).reshape(-1, 5).T
    )
    first_serials = lengths_to_offsets(n_pieces) + 1

    def lookup_placements(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            serial = batch["serial"].to_numpy()
            group = np.searchsorted(first_serials, serial, "right") - 1
            bin_index, piece_index = np.divmod(
                serial - first_serials[group], per_bin[group]
            )
            sequence_id = first_bins[group] + bin_index
            offset = offsets[group] + piece_index * lengths[group]
            yield pa.record_batch(
                {"key": batch["key"], "sequence_id": sequence_id, "offset": offset}
            )

    return pieces.select("key", "serial").mapInArrow(
        lookup_placements, "key bigint, sequence_id bigint, offset bigint"
    )
