"""K-core filtering of ratings, so that every remaining user and book has a minimum number of them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod, when

from shelfwise.defaults import MIN_RATINGS
from shelfwise.operators.feedback import PAIR_KEYS, SIDES, select_side
from shelfwise.operators.skew import (
    lookup_join,
    lookup_join_each,
    materialize_unless_small,
    get_shuffle_partitions,
)
from shelfwise.sources.scratch import RollingCheckpoint

_BIDIRECTIONAL_EDGES_EXPR = (
    "stack(2, 'user', user_id, 'book', book_id, 'book', book_id, 'user', user_id)"
)
_NODE_KEYS = ["side", "id"]


def filter_k_core(ratings: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Return the largest subset of rows in which every user and every book has at least ``min_ratings``.

    Removing a user can push a book below the threshold and vice versa, so pruning repeats until convergence. The
    ratings are scanned once before the loop and once after. The loop uses only node degrees and weighted edges
    bucketed by id. Each iteration reads just the buckets of the newly pruned nodes, and the edges are compacted
    whenever half of them have been removed.
    """
    bucket = pmod(
        F.hash(*_NODE_KEYS), lit(get_shuffle_partitions(ratings.sparkSession))
    )
    edge_checkpoint = RollingCheckpoint("core-links", partition_by="bucket")
    degree_checkpoint = RollingCheckpoint("core-counts")
    pairs = ratings.groupBy(*PAIR_KEYS).agg(count("*").alias("n_rows"))
    edges = pairs.selectExpr(
        f"{_BIDIRECTIONAL_EDGES_EXPR} AS (side, id, other_side, other_id)", "n_rows"
    ).withColumn("bucket", bucket)
    edges = edge_checkpoint.replace(edges.hint("rebalance", "bucket"))
    degrees, n_stored = degree_checkpoint.replace(_sum_rows_per_node(edges)), None

    is_below_min = col("n_rows") < min_ratings
    while True:
        n_remaining, affected_buckets = degrees.agg(
            F.sum("n_rows"), collect_set(when(is_below_min, bucket))
        ).first()
        if not affected_buckets:
            break
        n_stored = n_stored or n_remaining
        if 2 * n_remaining < n_stored:
            edges = edge_checkpoint.replace(
                lookup_join(edges, degrees.select(*_NODE_KEYS), _NODE_KEYS, "left_semi")
            )
            n_stored = n_remaining
        pruned_nodes = materialize_unless_small(
            degrees.filter(is_below_min).select(*_NODE_KEYS), "dropped"
        )
        pruned_edges = lookup_join(
            edges.filter(col("bucket").isin(affected_buckets)),
            pruned_nodes,
            _NODE_KEYS,
            "left_semi",
        )
        updated_degrees = _sum_rows_per_node(
            degrees.filter(~is_below_min).union(
                pruned_edges.selectExpr("other_side", "other_id", "-n_rows")
            )
        )
        # Already pruned nodes end up negative, and nodes at 0 have no edges left to subtract from their neighbours.
        degrees = degree_checkpoint.replace(updated_degrees.filter(col("n_rows") > 0))

    core_nodes = {f"{side}_id": select_side(degrees, side) for side in SIDES}
    return lookup_join_each(ratings, core_nodes, "left_semi").select(*ratings.columns)


def _sum_rows_per_node(df: DataFrame) -> DataFrame:
    return df.groupBy(*_NODE_KEYS).agg(F.sum("n_rows").alias("n_rows"))
