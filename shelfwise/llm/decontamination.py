"""Detect benchmark passages in training documents, allowing for word substitutions.

A *spaced seed* (Ma, Tromp and Li 2002) hashes the words at a mask's 1 positions and ignores those at its 0
positions. The masks guarantee that every approximate match shares at least one seed, so an equi-join on seeds has no
false negatives and only the resulting candidates need word-by-word verification. Everything runs in the JVM.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    lit,
    lower,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfwise.llm.blocks import sanitize_text
from shelfwise.llm.staging import doc_id_sort_key, stage_to_checkpoint, unnest_doc
from shelfwise.operators.skew import lookup_join, repartition_if_small

# Maximum number of benchmark seeds (about 170 bytes each) to broadcast. Larger benchmarks use a shuffle join.
MAX_BROADCAST_SEEDS = 1_000_000

# Maximum number of 64-bit blocks (about 40 bytes each) in the broadcast Bloom filter applied before that shuffle.
BLOOM_FILTER_BLOCKS = 1 << 22

_ROW_KEYS = ["row_id", "row_hash"]
_SPANS_TYPE = "array<struct<start:int,end:int>>"


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedFamily:
    """Spaced seeds for matching sequences of ``window`` words with at most ``substitutions`` mismatches.

    The ``masks`` must be lossless: for any set of mismatch positions, some placement of a mask must avoid them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self):
        for mismatches in combinations(range(self.window), self.substitutions):
            placements = (
                {shift + position for position in _mask_positions(mask)}
                for mask in self.masks
                for shift in range(self.window - len(mask) + 1)
            )
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"the masks miss a match that differs at {mismatches}")

    @property
    def shortest(self) -> int:
        """Length of the shortest mask, i.e. the minimum number of words needed to produce a seed."""
        return min(map(len, self.masks))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Add ``contaminated``, ``n_overlap_words``, ``first_item_id`` (the minimum matched id) and ``overlap_spans``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Text is tokenized into lowercase alphanumeric words, so matching
    ignores case and punctuation. A document is contaminated if any of its windows matches a benchmark window.
    ``n_overlap_words`` counts the words covered by matching windows, and the spans are their maximal contiguous ranges,
    as zero-based, end-exclusive word indices. Items shorter than a window must match exactly and in full; items shorter
    than every mask are ignored as too short to indicate contamination. Null and empty texts never match, items with a
    null id match normally, and duplicate rows get identical results.
    """
    seeds = _explode_seeds(_benchmark_windows(benchmark, family), family)
    seeds = stage_to_checkpoint(
        seeds.selectExpr("seed", "item_id", "words AS wanted", "position AS shift"),
        "seeds",
    )

    text = sanitize_text()
    keyed_docs = docs.select(
        struct("*").alias("doc"),
        doc_id_sort_key().alias("row_id"),
        xxhash64(text).alias("row_hash"),
        text.alias("text"),
    )
    tokenized = repartition_if_small(keyed_docs.drop("doc")).select(
        *_ROW_KEYS, _word_hashes(col("text")).alias("words")
    )
    # Attach just enough context to each seed to verify its window, so candidates need no join back to the text.
    lookback = family.window - family.shortest
    context_start = greatest(col("position") - lookback, lit(0))
    context_cols = {
        "first": context_start,
        "words": F.slice("words", context_start + 1, lookback + family.window),
    }
    candidates = _join_seeds(
        _explode_seeds(tokenized, family).withColumns(context_cols), seeds
    )

    overlaps = stage_to_checkpoint(_verified_overlaps(candidates, family), "overlaps")
    return unnest_doc(
        keyed_docs.drop("text").join(overlaps, _ROW_KEYS, "left"),
        contaminated=col("n_overlap_words").isNotNull(),
        n_overlap_words=coalesce("n_overlap_words", lit(0)),
        first_item_id=col("first_item_id"),
        overlap_spans=coalesce("overlap_spans", array().cast(_SPANS_TYPE)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving the input columns."""
    other_cols = [name for name in docs.columns if name != "text"]
    nested = docs.select(
        "doc_id",
        "text",
        struct(*(docs[f"`{name}`"] for name in other_cols)).alias("others"),
    )
    clean = find_contamination(nested, benchmark, family).filter(~col("contaminated"))
    return clean.select(
        *(
            col("others")[name].alias(name) if name in other_cols else name
            for name in docs.columns
        )
    )


def bloom_prefilter(probes: DataFrame, seeds: DataFrame, n_blocks: int) -> DataFrame:
    """Keep probes whose ``seed`` is in ``seeds``, plus a few false positives, without shuffling the probes.

    Uses a blocked Bloom filter (Putze, Sanders and Singler 2007) stored as a table. A seed sets four bits in one block.
    """
    block_id = pmod("seed", lit(n_blocks))
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    blocks = (
        seeds.filter(col("seed").isNotNull())
        .groupBy(block_id.alias("cell"))
        .agg(bit_or(bits).alias("bits"))
    )
    joined = probes.withColumn("cell", block_id).join(broadcast(blocks), "cell")
    return joined.filter(col("bits").bitwiseAND(bits) == bits).select(*probes.columns)


def _join_seeds(probes: DataFrame, seeds: DataFrame) -> DataFrame:
    """Join document seeds to benchmark seeds, spreading frequent passages across tasks to avoid skew."""
    n_seeds = seeds.count()
    if n_seeds <= MAX_BROADCAST_SEEDS:
        return probes.join(broadcast(seeds), "seed")
    prefiltered = bloom_prefilter(
        probes, seeds, min(n_seeds // 4 + 1, BLOOM_FILTER_BLOCKS)
    )
    return lookup_join(stage_to_checkpoint(prefiltered, "likely-hits"), seeds, "seed")


def _word_hashes(text: Column) -> Column:
    words = array_remove(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")
    return transform(words, lambda word: xxhash64(word))


def _window_starts(words: Column, width: int) -> Column:
    """Return the start index of every window of ``width`` words, or null if there are too few words."""
    return when(size(words) >= width, sequence(lit(0), size(words) - width))


def _benchmark_windows(benchmark: DataFrame, family: SeedFamily) -> DataFrame:
    """Return deduplicated benchmark windows, so that phrases shared by many items do not cause join fan-out."""
    words = col("words")
    items = benchmark.select("item_id", _word_hashes(sanitize_text()).alias("words"))
    items = items.select(
        "*", explode_outer(_window_starts(words, family.window)).alias("start")
    )
    window = F.slice(words, coalesce("start", lit(0)) + 1, family.window)
    return items.groupBy(window.alias("words")).agg(F.min("item_id").alias("item_id"))


def _explode_seeds(df: DataFrame, family: SeedFamily) -> DataFrame:
    """Explode ``words`` into one row per ``position`` and mask, with the corresponding ``seed``."""
    words = col("words")
    position = col("position")
    seeds = (
        when(
            position + len(mask) <= size(words),
            xxhash64(
                lit(mask_index),
                *(words[position + offset] for offset in _mask_positions(mask)),
            ),
        )
        for mask_index, mask in enumerate(family.masks)
    )
    positions = df.select(
        "*", explode(_window_starts(words, family.shortest)).alias("position")
    )
    return positions.withColumn("seed", explode(array(*seeds)))


def _verified_overlaps(candidates: DataFrame, family: SeedFamily) -> DataFrame:
    """Verify each candidate against its benchmark window, and aggregate the confirmed overlaps per document."""
    start = col("position") - col("shift")
    context = col("words")
    expected = col("wanted")
    offset = start - col("first")
    is_equal = (
        get(context, offset + i) == get(expected, i) for i in range(family.window)
    )
    n_equal = reduce(add, (when(condition, 1).otherwise(0) for condition in is_equal))
    max_mismatches = when(
        size(expected) == family.window, family.substitutions
    ).otherwise(0)
    in_bounds = (start >= 0) & (offset + size(expected) <= size(context))
    matches = candidates.filter(
        in_bounds & (n_equal >= size(expected) - max_mismatches)
    )
    covered = matches.select(
        *_ROW_KEYS,
        "item_id",
        explode(sequence(start, start + size(expected) - 1)).alias("word"),
    )
    per_doc = covered.groupBy(*_ROW_KEYS).agg(
        sort_array(collect_set("word")).alias("covered"),
        F.min("item_id").alias("first_item_id"),
    )
    n_words = size("covered").cast("bigint")
    spans = _consecutive_spans(col("covered"))
    return per_doc.select(
        *_ROW_KEYS,
        n_words.alias("n_overlap_words"),
        "first_item_id",
        spans.alias("overlap_spans"),
    )


def _consecutive_spans(positions: Column) -> Column:
    """Merge consecutive values in an ascending array into end-exclusive spans of type ``_SPANS_TYPE``."""
    starts = F.filter(
        positions, lambda position, i: ~get(positions, i - 1).eqNullSafe(position - 1)
    )
    ends = F.filter(
        positions, lambda position, i: ~get(positions, i + 1).eqNullSafe(position + 1)
    )
    return zip_with(starts, ends, lambda start, end: struct(start, end + 1)).cast(
        _SPANS_TYPE
    )
