"""Streaming table sinks with exactly-once semantics."""

import json
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, collect_set, lit, pmod
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelfwise.operators.grouping import get_latest_per_key
from shelfwise.operators.skew import materialize_unless_small, get_shuffle_partitions
from shelfwise.sources import files, store

# Number of layers in one tier that are compacted into a single layer of the next tier.
LAYERS_PER_TIER = 8

# Number of batches to retain an unreferenced layer, so that in-flight readers can finish.
GRACE_BATCHES = 16

# The hash function Spark uses for shuffle partitioning. Spark does not rebalance the output of a stateful stream,
# so with any other hash function each task writes a file to every bucket.
SHUFFLE_HASH = "hash"
_DEFAULT_HASH = "xxhash64"

_COMMIT_FILE = "_commit.json"


class BatchedTable:
    """A log-structured table in which each micro-batch writes one *layer*, a Parquet directory of that batch's rows.

    With ``keys``, reads return the latest row per key by ``order``, with ties going to the latest batch. Keys are
    hashed into buckets, by default one per shuffle partition. A batch reads and compacts only the buckets it touches,
    and compaction is tiered, so write amplification is logarithmic. Without keys, the table is append-only.
    The batch id is committed with the rows, making replays idempotent.

    ``key_hash`` names the SQL function that hashes the keys. An existing table keeps its original hash function.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        n_buckets: int | None = None,
        key_hash: str = _DEFAULT_HASH,
    ):
        self.path = path
        self._spark = spark
        self._keys = list(keys)
        self._order = list(order)
        self._schema = StructType.fromDDL(f"{schema}, _batch bigint")
        n_buckets = n_buckets or get_shuffle_partitions(spark)
        definition = {
            "schema": schema,
            "keys": self._keys,
            "order": self._order,
            "n_buckets": n_buckets,
            "key_hash": key_hash,
        }
        # ``buckets`` maps each bucket to the [name, tier] pairs of its layers, oldest first.
        self._state = _read_last_commit(spark, path) or {
            "definition": definition,
            "batch_id": -1,
            "buckets": {},
        }
        self._own_layers: dict[str, tuple[files.ManagedDirectory, int]] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "BatchedTable":
        """Open the streaming table at ``path`` at its latest commit, for reading from another job."""
        commit = _read_last_commit(spark, path)
        if commit is None:
            raise FileNotFoundError(f"no stream has written to {path}")
        return cls(spark, path, **commit["definition"])

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the table as of the last committed batch, optionally filtered to the keys in ``among``."""
        if not self._keys:
            layers = (
                layer
                for layer in _list_batch_dirs(self._spark, self.path)
                if _is_committed(self._spark, layer)
            )
            return self._scan([f"{layer}/rows" for layer in layers]).drop("_batch")
        buckets = self._state["buckets"]
        if among is not None and buckets:
            lookup_keys = materialize_unless_small(
                among.select(*self._keys).distinct(), "keys"
            )
            buckets = {
                bucket: buckets.get(bucket, [])
                for bucket in self._buckets_of(lookup_keys)
            }
            rows = self._read_buckets(buckets).join(
                lookup_keys, self._keys, "left_semi"
            )
        else:
            rows = self._read_buckets(buckets)
        needs_deduplication = any(len(layers) > 1 for layers in buckets.values())
        return (self._resolved(rows) if needs_deduplication else rows).drop("_batch")

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id <= self._state["batch_id"]

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Write and commit a batch unless it is already committed. ``rows`` must have at most one row per key."""
        if self.holds(batch_id):
            return
        name = f"batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        layer = files.ManagedDirectory(self._spark, f"{self.path}/{name}")
        rows = rows.withColumn("_batch", lit(batch_id)).to(self._schema)
        state = {**self._state, "batch_id": batch_id}
        if self._keys:
            state["buckets"] = self._upsert(rows, name)
        else:
            rows.write.parquet(f"{layer.path}/rows")
        files.create_text(
            self._spark, f"{layer.path}/{_COMMIT_FILE}", json.dumps(state)
        )
        self._state = state
        if self._keys:
            self._own_layers[name] = layer, batch_id
            self._retire_own_layers()

    def superseded(self) -> list[str]:
        """List unreferenced layers. A run cleans up its own layers; those of earlier runs are left to expire."""
        referenced = self._needed_layers()
        latest_prefix = f"{self.path}/batch-{self._state['batch_id']:012d}"
        older_layers = (
            layer
            for layer in _list_batch_dirs(self._spark, self.path)
            if layer < latest_prefix
        )
        return [
            layer
            for layer in older_layers
            if self._keys and layer.rpartition("/")[2] not in referenced
        ]

    def _upsert(self, rows: DataFrame, name: str) -> dict[str, list]:
        """Write the rows, merged with any layers due for compaction, and return the updated layers per bucket."""
        buckets = dict(self._state["buckets"])
        to_merge = {}
        rows = rows.persist()
        try:
            for bucket in self._buckets_of(rows):
                existing = retained = buckets.get(bucket, [])
                tier, merge_threshold = 0, LAYERS_PER_TIER - 1
                while [layer_tier for _, layer_tier in retained[-merge_threshold:]] == [
                    tier
                ] * merge_threshold:
                    retained, tier = retained[:-merge_threshold], tier + 1
                to_merge[bucket], buckets[bucket] = existing[len(retained) :], [
                    *retained,
                    [name, tier],
                ]
            layer = (
                self._resolved(rows.unionByName(self._read_buckets(to_merge)))
                if any(to_merge.values())
                else rows
            )
            layer = layer.withColumn("bucket", self._bucket).hint("rebalance", "bucket")
            layer.write.parquet(f"{self.path}/{name}/rows", partitionBy="bucket")
        finally:
            rows.unpersist()
        return buckets

    def _retire_own_layers(self) -> None:
        referenced = self._needed_layers()
        current_batch_id = self._state["batch_id"]
        for name, (layer, last_referenced_batch_id) in list(self._own_layers.items()):
            if name in referenced:
                self._own_layers[name] = layer, current_batch_id
            elif current_batch_id - last_referenced_batch_id > GRACE_BATCHES:
                layer.remove()
                del self._own_layers[name]

    def _needed_layers(self) -> set[str]:
        return {
            name for layers in self._state["buckets"].values() for name, _ in layers
        }

    @cached_property
    def _bucket(self) -> Column:
        key_cols = (col(key).cast(self._schema[key].dataType) for key in self._keys)
        definition = self._state["definition"]
        hash_col = call_function(definition.get("key_hash", _DEFAULT_HASH), *key_cols)
        return pmod(hash_col, lit(definition["n_buckets"])).cast("string")

    def _buckets_of(self, rows: DataFrame) -> list[str]:
        return rows.agg(collect_set(self._bucket)).first()[0]

    def _read_buckets(self, buckets: dict[str, list]) -> DataFrame:
        return self._scan(
            [
                f"{self.path}/{name}/rows/bucket={key}"
                for key in buckets
                for name, _ in buckets[key]
            ]
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _resolved(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(rows, self._keys, [*self._order, "_batch"])


def _list_batch_dirs(spark: SparkSession, path: str) -> list[str]:
    return files.list_matching_paths(spark, path, "batch-*")


def _is_committed(spark: SparkSession, layer: str) -> bool:
    return files.exists(spark, f"{layer}/{_COMMIT_FILE}")


def _read_last_commit(spark: SparkSession, path: str) -> dict | None:
    latest = next(
        (
            layer
            for layer in reversed(_list_batch_dirs(spark, path))
            if _is_committed(spark, layer)
        ),
        None,
    )
    return latest and json.loads(files.read_text(spark, f"{latest}/{_COMMIT_FILE}"))


def run_foreach_batch(
    stream: DataFrame,
    table: BatchedTable,
    transform: Callable[[DataFrame, int], DataFrame],
    interval: str | None,
) -> DataFrame:
    """Write ``transform(batch_df, batch_id)`` to the table for each micro-batch, and return the final table."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch exactly once, even on replay, because evaluation commits the stream's state.
        batch_df.persist().count()
        try:
            if not table.holds(batch_id):
                table.apply(transform(batch_df, batch_id), batch_id)
        finally:
            batch_df.unpersist()

    _run_streaming_query(
        stream.writeStream.outputMode("update").foreachBatch(write_batch),
        table.path,
        interval,
    )
    return table.read()


def run_append_stream(
    stream: DataFrame, target_path: str, interval: str | None
) -> DataFrame:
    """Append a stream to the Parquet table ``<target_path>/rows``, and return that table."""
    table_path = f"{target_path}/{store.MAIN_TABLE}"
    _run_streaming_query(
        stream.writeStream.format("parquet").option("path", table_path),
        target_path,
        interval,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(table_path)


def _run_streaming_query(
    writer: DataStreamWriter, target_path: str, interval: str | None
) -> None:
    """Process all available data and stop, or run indefinitely given a trigger ``interval`` such as '1 minute'.

    The checkpoint is stored under the target because batch ids are only valid for that checkpoint and table pair.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{target_path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
