"""Partition shard probes into tiles and distribute them across tasks.

A *tile* is one task's unit of work: a block of the queries that probe a shard, and that shard's vectors. A shard
with many probes is replicated across tiles, and one that is oversized because of a single large cell is split into
parts. Both sides of a tile are therefore bounded, regardless of skew in the vectors.
"""

import copy
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql.functions import broadcast, collect_set, xxhash64
from pyspark.sql.types import StructType

from shelfwise.operators.search import index
from shelfwise.operators.search.routing import SearchContext
from shelfwise.operators.search.selection import (
    TOP_K_SCHEMA,
    find_top_k_in_tile,
    merge_top_k_in_tile,
    compute_thresholds_in_tile,
)
from shelfwise.operators.skew import lookup_join, materialize_unless_small

# Limits on the number of queries in a tile and the number of matches it returns.
MAX_QUERIES_PER_TILE = 50_000
MAX_MATCHES_PER_TILE = 4_000_000

_MAX_TASKS = 100_000


class Shards:
    """Searchable (shard, cell, id, features) postings. ``sizes`` gives the vector count per shard.

    When a shard is split into parts, postings with the same ``partition_key`` go to the same part.
    """

    def __init__(
        self,
        postings: DataFrame,
        sizes: Mapping[int, int],
        partition_key: Column | str = "id",
    ):
        self.postings, self._lot = postings, partition_key
        self._parts = {
            shard: max(1, math.ceil(size / index.SHARD_ROWS))
            for shard, size in sizes.items()
        }

    @property
    def are_whole(self) -> bool:
        """Whether all shards are unsplit, so that each probe produces exactly one top-k list."""
        return max(self._parts.values()) == 1

    @property
    def _items(self) -> DataFrame:
        hashed_postings = self.postings.withColumn("lot", xxhash64(self._lot))
        return hashed_postings.selectExpr(
            "shard", "cell", "lot", "id AS match", "features AS vector"
        )

    def exclusion_sets(
        self, excluded: DataFrame, probes: DataFrame | None = None
    ) -> DataFrame:
        """Group (id, match) pairs into (id, shard, part, excluded) rows. No set exceeds one tile's vector count.

        If a vector appears in multiple shards, ``probes`` restricts a query's sets to the shard it probes.
        """
        items = _with_shard_constants(
            self._items, shard=list(self._parts), parts=list(self._parts.values())
        )
        item_locations = materialize_unless_small(
            items.selectExpr("match", "shard", "pmod(lot, parts) AS part"), "places"
        )
        pairs = excluded.select("id", "match")
        join_keys = ["match"]
        if probes is not None and len(self._parts) > 1:
            pairs = lookup_join(
                pairs,
                materialize_unless_small(probes.select("id", "shard"), "visited"),
                "id",
            )
            join_keys = ["match", "shard"]
        located_pairs = lookup_join(pairs, item_locations, join_keys)
        return located_pairs.groupBy("id", "shard", "part").agg(
            collect_set("match").alias("excluded")
        )

    def visit(
        self,
        probes: DataFrame,
        load: Mapping[int, int],
        search: SearchContext,
        exclusion_sets: DataFrame | None,
        n_matches: int | None = None,
        kept: Sequence[str] = (),
    ) -> DataFrame:
        """Return the top matches per probe and part as ``TOP_K_SCHEMA`` rows. ``load`` is the probe count per shard.

        Tiles are sized for ``n_matches`` matches per probe, ``k`` by default. The probe columns listed in ``kept``
        are passed through to the output.
        """
        tiles = self._tiles(probes, load, n_matches or search.k, exclusion_sets, *kept)
        schema = _build_top_k_schema(probes, kept)
        return tiles.applyInArrow(
            lambda queries, items: find_top_k_in_tile(queries, items, search, kept),
            schema,
        )

    def complete(
        self,
        probes: DataFrame,
        load: Mapping[int, int],
        search: SearchContext,
        exclusion_sets: DataFrame | None,
        kept: Sequence[str] = (),
    ) -> DataFrame:
        """Search an unsplit shard and merge in each probe's partial ``TOP_K_SCHEMA`` results to get the final top-k.

        The probe columns listed in ``kept`` are passed through to the output.
        """

        def merge_tile(queries: pa.Table, items: pa.Table) -> pa.Table:
            results = merge_top_k_in_tile(queries, items, search)
            query_indices = pc.index_in(results["id"], queries["id"])
            for name in kept:
                results = results.append_column(
                    queries.field(name), queries[name].take(query_indices)
                )
            return results

        tiles = self._tiles(
            probes,
            load,
            search.k,
            exclusion_sets,
            "matches",
            "merits",
            "n_compared",
            *kept,
        )
        return tiles.applyInArrow(merge_tile, _build_top_k_schema(probes, kept))

    def learn_floors(
        self,
        probes: DataFrame,
        load: Mapping[int, int],
        search: SearchContext,
        exclusion_sets: DataFrame | None,
    ) -> DataFrame:
        """Compute a score threshold that ``k`` matches reach for each probe of an unsplit shard.

        Returns (id, features, floor, home) rows, with the threshold in ``floor`` and without the matches.
        """
        schema = probes.select("id", "features", "floor", "home").schema
        tiles = self._tiles(probes, load, 1, exclusion_sets)
        return tiles.applyInArrow(
            lambda queries, items: compute_thresholds_in_tile(queries, items, search),
            schema,
        )

    def without(self, ids: DataFrame) -> "Shards":
        """Return a copy that excludes the given vector ids. ``ids`` must be small enough to broadcast."""
        filtered = copy.copy(self)
        filtered.postings = self.postings.join(
            broadcast(ids.select("id")), "id", "left_anti"
        )
        return filtered

    def _tiles(
        self,
        probes: DataFrame,
        load: Mapping[int, int],
        n_matches: int,
        exclusion_sets: DataFrame | None,
        *extra_cols: str,
    ) -> PandasCogroupedOps:
        n_parts = np.array([self._parts[shard] for shard in load], dtype=int)
        # Each block replicates its shard, and a split shard already occupies one core per part.
        cores_per_part = probes.sparkSession.sparkContext.defaultParallelism / n_parts
        n_blocks = _count_blocks(
            np.array(list(load.values())), n_matches, cores_per_part
        )
        n_tiles = n_blocks * n_parts
        layout = {
            "shard": list(load),
            "blocks": n_blocks,
            "parts": n_parts,
            "first_tile": np.cumsum(n_tiles) - n_tiles,
        }
        n_tasks = int(np.clip(n_tiles.sum(), 1, _MAX_TASKS))

        tiled_queries = _with_shard_constants(probes, **layout).selectExpr(
            "*",
            "pmod(xxhash64(id), blocks) AS block",
            "explode(sequence(0, parts - 1)) AS part",
        )
        # Without exclusions, omit the column instead of filling it with nulls: Spark's Arrow writer rescans a run of
        # nulls on every row.
        if exclusion_sets is not None:
            tiled_queries = tiled_queries.join(
                exclusion_sets, ["id", "shard", "part"], "left"
            )
            extra_cols = ("excluded", *extra_cols)
        tiled_items = _with_shard_constants(self._items, **layout).selectExpr(
            "*", "pmod(lot, parts) AS part", "explode(sequence(0, blocks - 1)) AS block"
        )
        grouped_queries = _group_by_tile(
            tiled_queries,
            n_tasks,
            *dict.fromkeys(["id", "features", "floor", "home", *extra_cols]),
        )
        return grouped_queries.cogroup(
            _group_by_tile(tiled_items, n_tasks, "cell", "match", "vector")
        )


def _build_top_k_schema(probes: DataFrame, kept: Sequence[str]) -> StructType:
    return StructType(
        [*StructType.fromDDL(TOP_K_SCHEMA), *(probes.schema[name] for name in kept)]
    )


def _count_blocks(load: np.ndarray, k: int, n_cores: int | np.ndarray) -> np.ndarray:
    """Return the number of query blocks per shard needed to keep tiles within their limits and use all cores."""
    blocks_for_size = np.ceil(
        load / max(1, min(MAX_QUERIES_PER_TILE, MAX_MATCHES_PER_TILE // k))
    )
    blocks_for_parallelism = np.minimum(
        load, np.rint(n_cores * load / max(load.sum(), 1))
    )
    return np.maximum(1, np.maximum(blocks_for_size, blocks_for_parallelism)).astype(
        int
    )


def _with_shard_constants(rows: DataFrame, shard: list[int], **per_shard) -> DataFrame:
    """Filter to the listed shards and add a column of per-shard constants for each keyword argument.

    The filter enables partition pruning. The broadcast table has at most one row per cell.
    """
    if len(shard) == 1:
        constants = (f"{values[0]}L AS {name}" for name, values in per_shard.items())
        return rows.where(f"shard = {shard[0]}").selectExpr("*", *constants)
    columns = {name: pa.array(values, pa.int64()) for name, values in per_shard.items()}
    constants_df = rows.sparkSession.createDataFrame(
        pa.table({"shard": pa.array(shard, pa.int32()), **columns})
    )
    shard_filter = f"shard IN ({', '.join(map(str, shard))})" if shard else "false"
    return rows.where(shard_filter).join(broadcast(constants_df), "shard")


def _group_by_tile(rows: DataFrame, n_tasks: int, *columns: str) -> GroupedData:
    """Group rows by tile, assigning tiles to tasks round-robin. Hash partitioning would distribute them unevenly."""
    tile_expr = "first_tile + block * parts + part"
    assigned = rows.selectExpr(
        f"{tile_expr} AS tile", f"int(({tile_expr}) % {n_tasks}) AS task", *columns
    )
    return assigned.repartitionById(n_tasks, "task").groupBy("task", "tile")
