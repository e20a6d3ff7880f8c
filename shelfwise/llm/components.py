"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least

from shelfwise.llm.staging import stage_to_checkpoint
from shelfwise.operators.skew import lookup_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum id in its connected component.

    Each input row is an edge between the numeric ids ``a`` and ``b``. The edge count never increases, and the number
    of iterations is logarithmic in the component size.
    """
    edges = stage_to_checkpoint(_orient_edges(pairs), "edges")
    while not _is_star_forest(edges):
        edges = stage_to_checkpoint(
            _small_star(stage_to_checkpoint(_large_star(edges), "edges")), "edges"
        )
    return edges.toDF("node", "root")


def _orient_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    return edges.filter("high != low").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_ids = edges.groupBy(col("high").alias("low")).agg(F.min("low").alias("least"))
    return _orient_edges(
        lookup_join(edges, min_ids, "low", "left").selectExpr(
            "high AS a", "coalesce(least, low) AS b"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_ids = edges.groupBy("high").agg(F.min("low").alias("least"))
    return _orient_edges(
        lookup_join(edges, min_ids, "high").selectExpr(
            "if(low = least, high, low) AS a", "least AS b"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg((bool_or("is_high") & (count("*") > 1)).alias("inner"))
        .filter("inner")
        .isEmpty()
    )
