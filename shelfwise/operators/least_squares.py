"""Least-squares updates of user or book factors, with the other side's factors held fixed.

A target's vector x minimises ``sum(weight * dot(x, y)^2 - 2 * value * dot(x, y)) + reg * n * |x|^2`` over its n
rows, where y is each row's fixed vector. For explicit ratings the weight is 1 and the value is the rating. The
solution depends only on sums over rows, so a target with many rows can be aggregated across many tasks.

Each target's sums are packed into one array: the upper triangle of ``sum(weight * y y')`` in row-major order,
followed by ``sum(value * y)``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod, struct

from shelfwise.functions.arrays import from_matrix, run_starts, to_entries, to_matrix
from shelfwise.operators.grouping import SUMS_SCHEMA, TableFunction, merge_partial_sums
from shelfwise.operators.skew import find_hot_keys, is_broadcastable, lookup_join

_SOLVED_SCHEMA = "id bigint, n_rows bigint, features array<double>"
OTHER_SIDE = {"user": "book", "book": "user"}

# Target rows per block, and the minimum number of rows that justifies a separate task.
BLOCK_ROWS = 2_000_000
_MIN_BLOCK_ROWS = 100_000

# Rows joined with their vectors use more memory, so their blocks are smaller.
_BUNDLED_SCALE = 0.5

# Each target's link count is padded to a power of the ratio. Stacks hold about this many elements to fit in CPU cache.
_MAX_PADDING_RATIO = 1.25
_STACK_ELEMENTS = 1 << 16


def to_explicit_feedback(ratings: DataFrame) -> DataFrame:
    """Convert ratings to (user_id, book_id, weight, value) feedback."""
    value = col("rating").cast("double").alias("value")
    return ratings.select("user_id", "book_id", lit(1.0).alias("weight"), value)


def count_blocks(spark: SparkSession, n_rows: int, scale: float = 1) -> int:
    """Return a block count that caps blocks at ``scale * BLOCK_ROWS`` rows and uses all cores given enough data."""
    for_parallelism = min(
        spark.sparkContext.defaultParallelism - 1, n_rows // _MIN_BLOCK_ROWS
    )
    return 1 + max(int(n_rows / (scale * BLOCK_ROWS)), for_parallelism)


def partial_sums(feedback: DataFrame, side: str, fixed: DataFrame) -> DataFrame:
    """Compute ``SUMS_SCHEMA`` rows, usually one per target, from feedback whose other-side id is in ``fixed``.

    Targets are hash-partitioned into blocks, with hot keys salted across many. Within a block, rows that share a fixed
    vector are grouped into a *bundle*, so the vector is shuffled once per block rather than once per row.
    """
    rows = feedback.selectExpr(
        f"{side}_id AS target", f"{OTHER_SIDE[side]}_id AS id", "weight", "value"
    )
    n_blocks = count_blocks(rows.sparkSession, rows.count(), _BUNDLED_SCALE)
    salt = find_hot_keys(rows, ["target"]).salt(rows, 16 * n_blocks)
    blocks = rows.withColumn("block", pmod(F.hash("target", salt), lit(n_blocks)))
    links = collect_list(struct("target", "weight", "value")).alias("links")
    bundles = (
        blocks.repartitionById(n_blocks, "block").groupBy("block", "id").agg(links)
    )
    joined = lookup_join(
        bundles.select("block", "id", "links.target", "links.weight", "links.value"),
        fixed,
        "id",
        hot=rows,
    )
    partitioned = (
        joined if is_broadcastable(fixed) else joined.repartitionById(n_blocks, "block")
    )
    return partitioned.drop("id", "block").mapInArrow(_sum_bundles, SUMS_SCHEMA)


def sum_links(
    targets: np.ndarray,
    fixed: np.ndarray,
    sources: np.ndarray,
    weights: np.ndarray,
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate links sorted by target into (targets, link counts, sums). A link's vector is ``fixed[source]``."""
    rank, starts = fixed.shape[1], run_starts(targets)
    n_links = np.diff(starts, append=len(targets))
    sums, (rows, columns) = np.empty(
        (len(starts), rank * (rank + 3) // 2)
    ), np.triu_indices(rank)
    for indices, vectors, weighted, stack_values in _iter_padded_stacks(
        n_links, fixed, sources, weights, values
    ):
        sums[indices, :-rank] = (weighted.mT @ vectors)[:, rows, columns]
        sums[indices, -rank:] = (stack_values @ vectors)[:, 0]
    return targets[starts], n_links, sums


def fit_links(
    n_links: np.ndarray,
    fixed: np.ndarray,
    sources: np.ndarray,
    weights: np.ndarray,
    values: np.ndarray,
    penalties: np.ndarray,
    shared_gram: np.ndarray | None,
) -> np.ndarray:
    """Fit each target's vector from its ``n_links`` consecutive links, keeping only one stack's sums in memory.

    Without ``shared_gram``, the solution is a linear combination of the target's fixed vectors. If there are fewer of
    these than the rank, solving for their coefficients (the dual form) gives a smaller system.
    """
    rank = fixed.shape[1]
    fitted = np.empty((len(n_links), rank))
    for indices, vectors, weighted, stack_values in _iter_padded_stacks(
        n_links, fixed, sources, weights, values
    ):
        penalty = penalties[indices, None, None]
        length = vectors.shape[1]
        if shared_gram is None and length < rank:
            dual_coefs = np.linalg.solve(
                weighted @ vectors.mT + penalty * np.eye(length), stack_values.mT
            )
            fitted[indices] = (dual_coefs.mT @ vectors)[:, 0]
        else:
            gram = weighted.mT @ vectors + penalty * np.eye(rank)
            if shared_gram is not None:
                gram += shared_gram
            fitted[indices] = np.linalg.solve(gram, (stack_values @ vectors).mT)[
                :, :, 0
            ]
    return fitted


def solve_normal_equations(
    sums: np.ndarray,
    n_rows: np.ndarray,
    rank: int,
    reg: float,
    shared_gram: np.ndarray | None,
) -> np.ndarray:
    """Solve the regularised normal equations for each row of fully aggregated sums."""
    gram = _unpack_symmetric(sums, rank) + reg * n_rows[:, None, None] * np.eye(rank)
    if shared_gram is not None:
        gram += shared_gram
    return np.linalg.solve(gram, sums[:, -rank:, None])[:, :, 0]


def solve(
    partial_sums: DataFrame,
    rank: int,
    reg: float,
    shared_gram: np.ndarray | None = None,
) -> DataFrame:
    """Solve for (id, n_rows, features) per target. ``shared_gram`` is added to every target's Gram matrix."""
    solver = _make_solver(rank, reg, shared_gram)
    return merge_partial_sums(
        partial_sums,
        _SOLVED_SCHEMA,
        finish=lambda totals: solver(totals).drop_columns("sums"),
    )


def solve_keeping_sums(partial_sums: DataFrame, rank: int, reg: float) -> DataFrame:
    """Solve for (id, n_rows, sums, features) per target, retaining the sums for incremental updates."""
    return merge_partial_sums(
        partial_sums,
        f"{SUMS_SCHEMA}, features array<double>",
        finish=_make_solver(rank, reg, None),
    )


def gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the Gram matrix ``sum(y y')`` over the ``features`` column."""
    products = (
        f"zeroifnull(sum(double(features[{i}]) * features[{j}]))"
        for i, j in zip(*np.triu_indices(rank))
    )
    return _unpack_symmetric(
        np.array(vectors.selectExpr(f"array({', '.join(products)})").first()), rank
    )[0]


def _iter_padded_stacks(
    n_links: np.ndarray,
    fixed: np.ndarray,
    sources: np.ndarray,
    weights: np.ndarray,
    values: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (target indices, fixed vectors, weighted vectors, values as row vectors) in small batches.

    Targets with similar link counts are padded to the same length, so their sums are a batched matrix product.
    """
    rank = fixed.shape[1]
    starts = np.cumsum(n_links) - n_links
    lengths = (
        np.ceil(
            _MAX_PADDING_RATIO ** np.ceil(np.log(n_links) / np.log(_MAX_PADDING_RATIO))
        )
        .astype(np.int64)
        .clip(n_links)
    )
    for length in np.unique(lengths):
        bucket = np.flatnonzero(lengths == length)
        offsets = np.arange(length)
        n_stacks = min(
            len(bucket), 1 + len(bucket) * max(length, rank) * rank // _STACK_ELEMENTS
        )
        for indices in np.array_split(bucket, n_stacks):
            is_link = offsets < n_links[indices, None]
            links = starts[indices, None] + offsets * is_link
            vectors = fixed.take(sources[links], axis=0).astype(np.float64, copy=False)
            yield indices, vectors, vectors * (weights[links] * is_link)[:, :, None], (
                values[links] * is_link
            )[:, None]


def _sum_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-target partial sums, buffering about one block of bundles at a time."""
    buffer, n_links = [], 0
    for batch in batches:
        buffer.append(batch)
        n_links += len(batch["target"].values)
        if n_links > 2 * _BUNDLED_SCALE * BLOCK_ROWS:
            yield _sums_per_target(pa.Table.from_batches(buffer))
            buffer, n_links = [], 0
    if buffer:
        yield _sums_per_target(pa.Table.from_batches(buffer))


def _sums_per_target(bundles: pa.Table) -> pa.RecordBatch:
    fixed = np.asarray(pc.list_flatten(bundles["features"])).reshape(
        bundles.num_rows, -1
    )
    sources, targets = to_entries(bundles["target"])
    order = np.argsort(targets)
    sources, targets = sources[order], targets[order]
    weights, values = (
        np.asarray(pc.list_flatten(bundles[name]))[order]
        for name in ("weight", "value")
    )
    ids, n_rows, sums = sum_links(targets, fixed, sources, weights, values)
    return pa.record_batch({"id": ids, "n_rows": n_rows, "sums": from_matrix(sums)})


def _make_solver(
    rank: int, reg: float, shared_gram: np.ndarray | None
) -> TableFunction:
    if reg <= 0:
        raise ValueError(
            f"reg must be positive for every vector to be determined, not {reg}"
        )

    def append_features(totals: pa.Table) -> pa.Table:
        vectors = solve_normal_equations(
            to_matrix(totals["sums"]),
            np.asarray(totals["n_rows"]),
            rank,
            reg,
            shared_gram,
        )
        return totals.append_column("features", from_matrix(vectors))

    return append_features


def _unpack_symmetric(triangles: np.ndarray, rank: int) -> np.ndarray:
    packed_indices = np.zeros((rank, rank), dtype=int)
    rows, columns = np.triu_indices(rank)
    packed_indices[rows, columns] = packed_indices[columns, rows] = np.arange(len(rows))
    return triangles[:, packed_indices]
