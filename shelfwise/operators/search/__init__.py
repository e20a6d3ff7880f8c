"""Exact and approximate top-k vector search without a cross join.

* ``index`` clusters the vectors into *cells* and packs nearby cells into *shards* that fit in one task.
* ``boxes`` shards by k-d tree instead, where that saves an exact distance search many shard probes.
* ``routing`` routes each query to its best shard, and then to those that can still improve its results.
* ``favourites`` finds any vectors that dominate most result lists, so that the search can score them first.
* ``contenders`` then finds the few remaining candidates that a group of similar queries still has to score.
* ``tiles`` co-locates a block of queries with a shard in one task, and ``selection`` computes that task's top k.
* ``top_k`` orchestrates these steps.
"""

from shelfwise.operators.search.index import VectorIndex, build_index
from shelfwise.operators.search.measures import EUCLIDEAN, INNER_PRODUCT
from shelfwise.operators.search.top_k import (
    search_exact,
    search_exhaustive,
    search_index,
)

__all__ = [
    "EUCLIDEAN",
    "INNER_PRODUCT",
    "VectorIndex",
    "build_index",
    "search_exact",
    "search_exhaustive",
    "search_index",
]
