"""Exact Jaccard similarity self-join on word shingles, using the size-aware algorithm (Deng, Tao and Li 2018).

With shingles sorted rarest first, two similar sets share at least one shingle in their *prefixes*, and at least
two if the prefixes are extended by one. Candidate generation depends on set size:

- A *light* set, up to a size boundary, emits every two-shingle subset of its extended prefix. Sets that emit the same
  subset are candidates. Subsets stay selective even when the individual shingles are common.
- A *heavy* set would emit too many subsets, so its candidates come from the inverted lists of its prefix shingles.

The boundary minimises the estimated total cost. Candidate pairs are never materialised. Inverted lists with the same
leader are merged into a *cell*, cells are split into tiles of bounded size, and a task computes the exact overlaps
within a tile by scanning inverted lists. For clustering, it returns only enough edges to preserve connectivity.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfwise.llm.arrays import find_runs, rebatch_by_key
from shelfwise.llm.blocks import WHITE_SPACE
from shelfwise.llm.components import connected_components
from shelfwise.llm.inverted_lists import Tile, is_similar
from shelfwise.llm.packets import estimate_bucket_count
from shelfwise.llm.shingle_sets import build_shingle_sets
from shelfwise.llm.staging import (
    MAX_ID,
    join_text_results,
    content_digest,
    stage_distinct_texts,
    doc_id_sort_key,
    stage_to_checkpoint,
    text_bytes,
    unnest_doc,
)
from shelfwise.operators.skew import lookup_join, lookup_join_each

# Shuffling one row costs about as much as scanning this many entries of an inverted list.
ROW_COST = 500
MAX_BOUNDARY = 1_000

# Each side of a tile has about this many shingles or sets, whichever is reached first.
BLOCK_SHINGLES = 1 << 18
BLOCK_SETS = 256


def find_near_duplicate_clusters(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_shingles`` (shingle set size) and ``component_id`` (minimum id in the document's connected component).

    A shingle set holds the distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased; a shorter
    text forms a single shingle. Two documents match if their Jaccard similarity is greater than or equal to
    ``threshold``, which must be above 0.5. Null, empty and blank texts have empty sets and never match.
    Duplicate rows get identical results, and a cluster whose ids are all null has a null ``component_id``.
    """
    joined = join_text_results(docs, _cluster_texts(docs, shingle_words, threshold))
    component = when(col("size") == 0, col("doc.doc_id")).otherwise(
        nullif("component_id", lit(MAX_ID))
    )
    return unnest_doc(joined, n_shingles=col("size"), component_id=component)


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row, with the minimum id, from each ``find_near_duplicate_clusters`` cluster.

    Columns are unchanged. Texts without words form singleton clusters and are kept once per id.
    """
    clusters = _cluster_texts(docs, shingle_words, threshold)
    canonical = clusters.filter("is_first").select(
        "digest", col("component_id").alias("first_id"), "is_first"
    )
    deduped = docs.groupBy(
        content_digest(text_bytes()).alias("digest"),
        doc_id_sort_key().alias("first_id"),
    ).agg(first(struct("*")).alias("doc"))
    has_words = coalesce(col("doc.text").rlike(f"[^{WHITE_SPACE}]"), lit(False))
    return (
        deduped.join(canonical, ["digest", "first_id"], "left")
        .filter(col("is_first") | ~has_words)
        .select("doc.*")
    )


def similar_pairs(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each matching pair of distinct texts once: ``doc_id``, the larger ``other_id`` and ``similarity``.

    A text is identified by the minimum id among its exact duplicates. Shingling, matching and edge cases follow
    ``find_near_duplicate_clusters``. The pair count is quadratic in cluster size, so prefer clusters where they suffice.
    """
    ratio = _as_ratio(threshold)
    texts, sets = _build_texts_and_sets(docs, shingle_words, ratio)
    id_lookups = {
        side: texts.selectExpr(f"key AS {side}", f"first_id AS {side}_id")
        for side in "ab"
    }
    return lookup_join_each(_find_similar_set_pairs(sets, ratio), id_lookups).select(
        nullif(least("a_id", "b_id"), lit(MAX_ID)).alias("doc_id"),
        nullif(greatest("a_id", "b_id"), lit(MAX_ID)).alias("other_id"),
        "similarity",
    )


def count_links(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_links``, the number of other rows that match the document, including its exact duplicates.

    Shingling, matching and edge cases follow ``find_near_duplicate_clusters``. Exact duplicates are counted without
    pairing them, but all matching pairs of distinct texts are materialised, as in ``similar_pairs``.
    """
    ratio = _as_ratio(threshold)
    texts, sets = _build_texts_and_sets(docs, shingle_words, ratio)
    copy_counts = docs.groupBy(content_digest(text_bytes()).alias("digest")).agg(
        count("*").alias("n_copies")
    )
    nonblank_texts = texts.select("key", "digest").join(
        sets.filter("size > 0"), "key", "left_semi"
    )
    copy_counts = stage_to_checkpoint(
        nonblank_texts.join(copy_counts, "digest"), "copies"
    )
    edges = _find_similar_set_pairs(sets, ratio).selectExpr(
        "stack(2, a, b, b, a) AS (own, key)"
    )
    match_counts = (
        lookup_join(edges, copy_counts.drop("digest"), "key")
        .groupBy("own")
        .sum("n_copies")
        .toDF("key", "n_near")
    )
    counts = copy_counts.join(match_counts, "key", "left").selectExpr(
        "digest", "n_copies - 1 + zeroifnull(n_near) AS n_links"
    )
    return unnest_doc(
        join_text_results(docs, stage_to_checkpoint(counts, "link-counts")),
        n_links=zeroifnull("n_links"),
    )


def spanning_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges (``a``, ``b``) over ``build_shingle_sets`` keys with the same connectivity as all similar pairs."""
    members = _cell_members(sets, threshold)
    cells = stage_to_checkpoint(
        _match_to_leaders(members, sets.select("key", "size", "shared"), threshold),
        "cells",
    )
    leader_edges = cells.filter("settled").selectExpr("key AS a", "leader AS b")
    return _join_per_tile(
        cells, lambda tile: tile.spanning_links(threshold), "a bigint, b bigint"
    ).unionByName(leader_edges)


def choose_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Return the size cutoff that maximises the savings of subset enumeration over list scans, or 0 if none saves."""
    prefix_len = _prefix_length(threshold)
    heavy_cost = prefix_len * ROW_COST + col("scan_cost")
    light_cost = prefix_len * (prefix_len + 1) / 2 * ROW_COST
    savings_by_size = (
        sets.filter(col("size") <= MAX_BOUNDARY)
        .groupBy("size")
        .agg(F.sum(heavy_cost - light_cost))
    )
    sizes, savings = zip(*sorted([(0, 0.0), *map(tuple, savings_by_size.collect())]))
    return sizes[np.argmax(np.cumsum(savings))]


def _as_ratio(threshold: float) -> Fraction:
    if not 0.5 < threshold <= 1:
        raise ValueError("threshold must be above 0.5 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def _build_texts_and_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    texts, total_bytes = stage_distinct_texts(docs)
    return texts, build_shingle_sets(
        texts,
        shingle_words,
        threshold,
        estimate_bucket_count(docs.sparkSession, total_bytes),
    )


def _cluster_texts(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return ``digest``, set ``size``, ``component_id`` and ``is_first`` (cluster representative) per distinct text."""
    ratio = _as_ratio(threshold)
    texts, sets = _build_texts_and_sets(docs, shingle_words, ratio)
    roots = connected_components(spanning_links(sets, ratio)).withColumnRenamed(
        "node", "key"
    )

    with_roots = (
        texts.drop("content")
        .join(sets.select("key", "size"), "key")
        .join(roots, "key", "left")
    )
    with_roots = stage_to_checkpoint(
        with_roots.select(
            "digest", "first_id", "size", coalesce("root", "key").alias("root")
        ),
        "rooted",
    )
    canonical = stage_to_checkpoint(
        with_roots.groupBy("root").agg(
            F.min(struct("first_id", "digest")).alias("first")
        ),
        "firsts",
    )
    clusters = lookup_join(with_roots, canonical, "root").selectExpr(
        "digest",
        "size",
        "first.first_id AS component_id",
        "first.digest = digest AS is_first",
    )
    return stage_to_checkpoint(clusters, "classes")


def _find_similar_set_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each similar pair of sets once: the smaller key ``a``, the larger key ``b`` and their ``similarity``."""
    members = _cell_members(sets, threshold).join(
        sets.select("key", "size", "shared"), "key"
    )
    cells = stage_to_checkpoint(members.withColumn("settled", lit(False)), "cells")
    pairs = _join_per_tile(
        cells,
        lambda tile: tile.all_links(threshold),
        "a bigint, b bigint, similarity double",
    )
    return stage_to_checkpoint(pairs.distinct(), "links")


def _prefix_length(threshold: Fraction) -> Column:
    min_overlap = f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    return F.size("shared") - expr(min_overlap) + 1


def _signatures(sets: DataFrame, threshold: Fraction, boundary: int) -> DataFrame:
    """Emit one row per set and signature. Rows with ``probes`` false are indexed only as candidates for heavy sets."""
    size = col("size")
    prefix_len = _prefix_length(threshold).cast("int")
    base_cols = ["key", "centrality"]
    shingle_signatures = sets.filter(
        size >= math.ceil((boundary + 1) * threshold)
    ).select(
        *base_cols,
        (size > boundary).alias("probes"),
        explode(F.slice("shared", 1, prefix_len)).alias("signature"),
    )

    # A single-shingle set can only match an identical set, so pair its shingle with itself.
    extended_prefix = when(size == 1, concat("shared", "shared")).otherwise(
        F.slice("shared", 1, prefix_len + 1)
    )
    light_sets = sets.filter(size <= boundary).select(
        *base_cols, extended_prefix.alias("prefix")
    )
    light_sets = light_sets.select("*", posexplode("prefix").alias("nth", "one"))
    light_sets = light_sets.select(
        *base_cols, "one", explode(F.slice("prefix", 1, col("nth"))).alias("other")
    )
    subset_signatures = light_sets.select(
        *base_cols,
        lit(True).alias("probes"),
        xxhash64("one", "other").alias("signature"),
    )
    return shingle_signatures.unionByName(subset_signatures)


def _cell_members(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Map each ``key`` to the ``leader`` (highest centrality) of every inverted list in which it has a candidate."""
    sets = sets.filter(F.size("shared") > 0)
    signatures = stage_to_checkpoint(
        _signatures(sets, threshold, choose_boundary(sets, threshold)), "signatures"
    )
    signature_stats = signatures.groupBy("signature").agg(
        F.max(struct("centrality", "key"))["key"].alias("leader"),
        (bool_or("probes") & (count("*") > 1)).alias("has_candidates"),
    )
    leaders = stage_to_checkpoint(
        signature_stats.filter("has_candidates").select("signature", "leader"),
        "leaders",
    )
    return stage_to_checkpoint(
        lookup_join(signatures, leaders, "signature")
        .select("leader", "key")
        .distinct(),
        "members",
    )


def _match_to_leaders(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join members to their sets. In cells larger than one block, flag those that match the leader as ``settled``.

    These members are already connected through the leader and need no pairwise comparison, so a large group of
    near duplicates costs one comparison per member.
    """
    large_cells = (
        members.groupBy("leader")
        .count()
        .filter(col("count") > BLOCK_SETS)
        .select("leader")
    )
    leaders = stage_to_checkpoint(
        large_cells.join(sets.toDF("leader", "leader_size", "leader_shared"), "leader"),
        "crowded",
    )
    cells = lookup_join(
        members.join(sets, "key"), leaders, "leader", "left", hot=members
    )
    overlap = array_size(array_intersect("shared", "leader_shared")).cast("bigint")
    matches_leader = is_similar(overlap, col("size"), col("leader_size"), threshold)
    return cells.select(
        "leader", *sets.columns, coalesce(matches_leader, lit(False)).alias("settled")
    )


def _tiles(cells: DataFrame) -> DataFrame:
    """Replicate each member to its block's tiles: one per pair of blocks in a cell, unless both are ``settled``."""
    settled = col("settled")
    block = col("block")
    other_block = col("other")
    block_fraction = greatest(
        least(F.size("shared") / BLOCK_SHINGLES, lit(1.0)), lit(1 / BLOCK_SETS)
    )
    block_counts = cells.groupBy("leader").agg(
        ceil(F.sum(when(~settled, block_fraction).otherwise(0))).alias("n_open"),
        ceil(F.sum(when(settled, block_fraction).otherwise(0))).alias("n_settled"),
    )
    n_open = col("n_open")
    n_settled = col("n_settled")
    key_hash = xxhash64("key")
    blocks = lookup_join(
        cells, stage_to_checkpoint(block_counts.filter(n_open > 0), "blocks"), "leader"
    ).withColumn(
        "block",
        when(settled, n_open + pmod(key_hash, n_settled)).otherwise(
            pmod(key_hash, n_open)
        ),
    )
    n_replicas = when(settled, n_open).otherwise(n_open + n_settled)
    return blocks.withColumn("other", explode(sequence(lit(0), n_replicas - 1))).select(
        xxhash64(
            "leader", least(block, other_block), greatest(block, other_block)
        ).alias("tile"),
        (block <= other_block).alias("probes"),
        (block >= other_block).alias("is_listed"),
        "key",
        "size",
        "shared",
    )


def _join_per_tile(
    cells: DataFrame, join_fn: Callable[[Tile], pa.RecordBatch], schema: str
) -> DataFrame:
    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            tiles = (
                Tile(batch.slice(start, n_sets))
                for start, n_sets in zip(*find_runs(batch["tile"].to_numpy()))
            )
            yield pa.concat_batches(list(map(join_fn, tiles)))

    return (
        _tiles(cells)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(join_tiles, schema)
    )
