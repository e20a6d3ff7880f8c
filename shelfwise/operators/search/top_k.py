"""Top-k vector search.

Queries and items are (id, features) tables with distinct ids. A search returns one row per query:
(id, matches, merits, n_compared), with the best match first and ties broken by the smaller id. ``excluded`` takes
(id, match) pairs that must not be returned; they are filtered out before the results are truncated to ``k``.

``attached`` takes a table with distinct ids to join to the results. Where possible, it is joined before the final
top-k lists are built, since joining afterwards would shuffle every list.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, coalesce, col, get, lit

from shelfwise.operators.grouping import merge_partials, top_k
from shelfwise.operators.search import index as indexing
from shelfwise.operators.search.contenders import CandidateGroups, find_group_candidates
from shelfwise.operators.search.favourites import PopularItems, find_popular_items
from shelfwise.operators.search.measures import EUCLIDEAN, INNER_PRODUCT, Measure
from shelfwise.operators.search.routing import (
    NO_THRESHOLD,
    SearchContext,
    build_secondary_probes,
    build_primary_probes,
)
from shelfwise.operators.search.selection import TOP_K_SCHEMA, merge_lists
from shelfwise.operators.search.tiles import Shards
from shelfwise.sources.scratch import materialize


def search_exact(
    queries: DataFrame,
    items: DataFrame,
    measure: Measure,
    k: int,
    excluded: DataFrame | None = None,
    attached: DataFrame | None = None,
) -> DataFrame:
    """Return the exact top ``k``, using an index to prune only the cells that cannot affect the result."""
    index = indexing.build_index(items, measure, seed=0)
    # Per-shard results are merged by id, so the results for a duplicate query id would depend on the sharding.
    if (
        measure is EUCLIDEAN
        and (boxes := indexing.build_boxes_if_cheaper(index))
        and _have_distinct_ids(queries)
    ):
        index = index.in_boxes(boxes)
    return search_index(queries, index, k, 1.0, excluded, attached)


def search_exhaustive(
    queries: DataFrame, items: DataFrame, measure: Measure, k: int
) -> DataFrame:
    """Return the exact top ``k`` by tiled brute-force search, as a baseline for evaluating an index."""
    n_items = items.count()
    return _search(
        queries,
        items,
        _as_single_shard(items, n_items),
        1,
        SearchContext(measure, k),
        None,
    )


def search_index(
    queries: DataFrame,
    index: indexing.VectorIndex,
    k: int,
    effort: float,
    excluded: DataFrame | None = None,
    attached: DataFrame | None = None,
) -> DataFrame:
    """Search an index. An ``effort`` of 1 is exact; lower values prune more cells and may reduce recall.

    At any effort the scores are exact, and each query gets ``k`` matches unless the index has too few vectors. A query
    first searches the popular items or, if there are none, its primary shard. The k-th best score found there
    determines which other shards to probe.
    """
    cell_table = queries.sparkSession.sparkContext.broadcast(vars(index.cells))
    search = SearchContext(index.measure, k, effort, cell_table, index.boxes)
    sizes = index.shard_sizes()
    if not sizes:
        return _join_attached_columns(
            search_exhaustive(queries, index.postings, index.measure, k), attached
        )
    shards = (
        _drop_excess_duplicates(index, sizes, k)
        if excluded is None
        else Shards(index.postings, sizes)
    )
    return _search(
        queries, index.postings, shards, len(sizes), search, excluded, attached
    )


def _search(
    queries: DataFrame,
    items: DataFrame,
    shards: Shards,
    n_shards: int,
    search: SearchContext,
    excluded: DataFrame | None,
    attached: DataFrame | None = None,
) -> DataFrame:
    queries = queries.select("id", "features")
    search_from_primary = partial(
        _search_from_primary_shards, shards=shards, n_shards=n_shards, search=search
    )
    if search.measure is INNER_PRODUCT and (n_shards > 1 or not shards.are_whole):
        queries = materialize(queries, "queries")
        n_queries = queries.count()
        if popular_items := find_popular_items(
            queries, n_queries, items, search.k, search_from_primary
        ):
            return _search_from_popular_items(
                queries, n_queries, popular_items, shards, search, excluded, attached
            )
    return _join_attached_columns(
        search_from_primary(queries, excluded=excluded), attached
    )


def _search_from_primary_shards(
    queries: DataFrame,
    shards: Shards,
    n_shards: int,
    search: SearchContext,
    excluded: DataFrame | None = None,
) -> DataFrame:
    k = search.k
    primary_probes = _build_single_shard_probes(queries, search)
    exclusion_sets = None if excluded is None else shards.exclusion_sets(excluded)

    if n_shards == 1:
        results = shards.visit(
            primary_probes, {0: queries.count()}, search, exclusion_sets
        )
        return results if shards.are_whole else _merged(results, k)

    def run_probes(
        probes: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        return shards.visit(
            probes,
            _count_probes_per_shard(probes),
            search,
            exclusion_sets,
            kept=passthrough_cols,
        )

    exclusion_sets = (
        None if exclusion_sets is None else materialize(exclusion_sets, "exclusions")
    )
    primary_probes = materialize(primary_probes, "home-visits")
    threshold = coalesce(get("merits", k - 1), lit(NO_THRESHOLD)).alias("floor")
    if search.boxes and shards.are_whole:
        # Each id has exactly one primary result here, so pass the query columns through to avoid a threshold join.
        passthrough_cols = ["features", "home", "shard"]
        materialized = materialize(
            run_probes(primary_probes, passthrough_cols), "home-lists"
        )
        primary_results = materialized.drop(*passthrough_cols)
        with_thresholds = materialized.select("id", threshold, *passthrough_cols)
    else:
        primary_results = materialize(
            (
                run_probes(primary_probes)
                if shards.are_whole
                else _merged(run_probes(primary_probes), k)
            ),
            "home-lists",
        )
        with_thresholds = primary_probes.drop("floor").join(
            primary_results.select("id", threshold), "id"
        )
    secondary_probes = materialize(
        build_secondary_probes(with_thresholds, search), "further-visits"
    )
    return _merged(primary_results.unionByName(run_probes(secondary_probes)), k)


def _search_from_popular_items(
    queries: DataFrame,
    n_queries: int,
    popular_items: PopularItems,
    shards: Shards,
    search: SearchContext,
    excluded: DataFrame | None,
    attached: DataFrame | None,
) -> DataFrame:
    """Compute each query's score threshold from the popular items, then find the few other vectors that reach it.

    Those matches are shuffled with the query to the popular-items shard and merged into the final top-k there, which
    avoids shuffling full result lists.
    """
    popular_shard = _as_single_shard(popular_items.vectors, popular_items.size)
    other_shards = shards.without(popular_items.vectors)
    popular_exclusions = None
    if excluded is not None:
        excluded = materialize(excluded, "excluded-pairs")
        popular_exclusions = materialize(
            popular_shard.exclusion_sets(excluded), "exclusions"
        )

    popular_kwargs = {
        "load": {0: n_queries},
        "search": SearchContext(search.measure, search.k),
        "exclusion_sets": popular_exclusions,
    }
    thresholds = popular_shard.learn_floors(
        _build_single_shard_probes(queries, search).withColumn("shard", lit(0)),
        **popular_kwargs,
    )
    thresholds = materialize(thresholds, "floors")
    probes = thresholds.withColumn("shard", lit(0))
    if search.cell_table:
        candidates = find_group_candidates(
            thresholds, n_queries, other_shards.postings, search.cells
        )
    else:
        candidates = CandidateGroups(probes, {0: n_queries}, other_shards)
    exclusion_sets = (
        None
        if excluded is None
        else candidates.contenders.exclusion_sets(excluded, candidates.visits)
    )
    # Allow twice the expected number of matches outside the popular items, since the thresholds are slightly low.
    n_matches = min(
        search.k, math.ceil(2 * search.k * (1 / popular_items.coverage - 1))
    )
    other_matches = _merged(
        candidates.contenders.visit(
            candidates.visits, candidates.load, search, exclusion_sets, n_matches
        ),
        search.k,
    )
    passthrough_cols = [] if attached is None else attached.drop("id").columns
    return popular_shard.complete(
        _join_attached_columns(probes.join(other_matches, "id"), attached),
        **popular_kwargs,
        kept=passthrough_cols,
    )


def _have_distinct_ids(df: DataFrame) -> bool:
    return df.groupBy("id").count().filter(col("count") > 1).count() == 0


def _join_attached_columns(df: DataFrame, attached: DataFrame | None) -> DataFrame:
    return df if attached is None else df.join(attached, "id")


def _as_single_shard(items: DataFrame, size: int) -> Shards:
    return Shards(
        items.selectExpr("0 AS shard", "0 AS cell", "id", "features"), {0: size}
    )


def _build_single_shard_probes(queries: DataFrame, search: SearchContext) -> DataFrame:
    if search.cell_table:
        return build_primary_probes(queries, search)
    return queries.selectExpr(
        "id",
        "features",
        f"double('{NO_THRESHOLD}') AS floor",
        "0 AS home",
        "0 AS shard",
    )


def _count_probes_per_shard(probes: DataFrame) -> dict[int, int]:
    return dict(probes.groupBy("shard").count().collect())


def _merged(partial_results: DataFrame, k: int) -> DataFrame:
    return merge_partials(
        partial_results, "id", partial(merge_lists, k=k), TOP_K_SCHEMA
    )


def _drop_excess_duplicates(
    index: indexing.VectorIndex, sizes: dict[int, int], k: int
) -> Shards:
    """Keep at most ``k`` copies of each vector in oversized shards.

    Identical vectors tie, so only the ``k`` smallest ids among them can be returned.
    """
    oversized = [shard for shard, size in sizes.items() if size > indexing.SHARD_ROWS]
    if not oversized:
        return Shards(index.postings, sizes)
    is_oversized = col("shard").isin(oversized)
    pruned = top_k(
        index.postings.filter(is_oversized), ["features"], [asc("id")], k
    ).drop("rank")
    pruned = materialize(pruned, "thinned-postings")
    sizes = sizes | dict(pruned.groupBy("shard").count().collect())
    return Shards(index.postings.filter(~is_oversized).unionByName(pruned), sizes)
