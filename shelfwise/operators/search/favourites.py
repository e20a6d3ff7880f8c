"""Detection of popular items: the vectors that appear in most top-k lists.

Under the inner product, the same few high-norm vectors are the best matches for most queries, but they are spread
across many shards. Scoring them first gives a query a threshold close to its final one, so all shards combined return
little more than k results. Popular items are found by running the search on a sample of the queries. The sample only
affects which vectors are scored first: every query is still searched against all vectors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, explode, xxhash64

from shelfwise.operators.search import index
from shelfwise.sources.scratch import materialize

N_SAMPLE_QUERIES = 2048

# Sampling pays off if queries outnumber the sample by this ratio and popular items cover this fraction of the top k.
_MIN_QUERY_TO_SAMPLE_RATIO = 4
_MIN_COVERAGE = 0.5

_POPULAR_ITEMS_PER_MATCH = 100


@dataclass(frozen=True)
class PopularItems:
    """Up to one shard of (id, features) vectors, and the fraction of a top-k list they are expected to cover."""

    vectors: DataFrame
    size: int
    coverage: float


def find_popular_items(
    queries: DataFrame,
    n_queries: int,
    items: DataFrame,
    k: int,
    search: Callable[[DataFrame], DataFrame],
) -> PopularItems | None:
    """Return the items that ``search`` matches most often, or None given too few queries or too little overlap."""
    if n_queries < _MIN_QUERY_TO_SAMPLE_RATIO * N_SAMPLE_QUERIES:
        return None
    sample_queries = materialize(
        queries.orderBy(xxhash64("id"), "id").limit(N_SAMPLE_QUERIES), "scouts"
    )
    match_counts = (
        search(sample_queries)
        .select(explode("matches").alias("id"))
        .groupBy("id")
        .count()
    )
    max_items = min(index.SHARD_ROWS, _POPULAR_ITEMS_PER_MATCH * k)
    top_items = materialize(
        match_counts.orderBy(desc("count"), "id").limit(max_items), "favourite-ids"
    )
    # An item's first occurrence is what got it selected, so only repeats predict coverage for unseen queries.
    size, n_repeats = top_items.agg(count("*"), F.sum(col("count") - 1)).first()
    coverage = (n_repeats or 0) / (N_SAMPLE_QUERIES * k)
    if size < k or coverage < _MIN_COVERAGE:
        return None
    vectors = items.join(broadcast(top_items), "id", "left_semi").select(
        "id", "features"
    )
    return PopularItems(materialize(vectors, "favourites"), size, coverage)
