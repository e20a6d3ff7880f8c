"""Batched shuffles for large numbers of small records, such as one per word of the corpus.

Spark's per-row overhead is several times the size of such a record, so a block's records for the same bucket
are packed into a single row with one binary column per field.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.arrays import binary_array, lengths_to_offsets, mix64, find_runs
from shelfwise.llm.blocks import TextBlock
from shelfwise.operators.skew import get_shuffle_partitions

# Target bytes of input text per bucket. A task holds all of a bucket's records in memory.
BUCKET_TEXT_BYTES = 8 << 20


def estimate_bucket_count(spark: SparkSession, text_bytes: int) -> int:
    """Return the number of buckets needed to keep each one small for a corpus of this size."""
    return max(get_shuffle_partitions(spark), math.ceil(text_bytes / BUCKET_TEXT_BYTES))


class PacketCodec:
    """Codec for records with the given NumPy field types, hash-partitioned into ``n_buckets`` buckets."""

    def __init__(self, n_buckets: int, **fields: type):
        self.n_buckets = n_buckets
        self.fields = fields
        self.schema = ", ".join(
            ["bucket int", *(f"`{name}` binary" for name in fields)]
        )

    def pack(self, keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into rows matching ``schema``, assigning equal ``keys`` to the same bucket."""
        bucket = (mix64(keys) % np.uint64(self.n_buckets)).astype(
            np.min_scalar_type(self.n_buckets)
        )
        order = np.argsort(bucket, kind="stable")
        starts, sizes = find_runs(bucket[order])
        packed = {
            name: binary_array(
                column.astype(dtype, copy=False)[order], lengths_to_offsets(sizes)
            )
            for (name, dtype), column in zip(self.fields.items(), columns, strict=True)
        }
        return pa.record_batch(
            {"bucket": bucket[order[starts]].astype(np.int32), **packed}
        )

    def per_bucket(
        self, packets: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Shuffle the packets and apply ``func`` to each bucket, passing one array per field."""

        def process_bucket(bucket: pa.Table) -> pa.Table:
            columns = (
                TextBlock.of(bucket[name].combine_chunks()).data for name in self.fields
            )
            return pa.Table.from_batches(
                [func(*map(np.frombuffer, columns, self.fields.values()))]
            )

        partitioned = packets.repartitionById(
            get_shuffle_partitions(packets.sparkSession), "bucket"
        )
        return partitioned.groupBy("bucket").applyInArrow(process_bucket, schema)
