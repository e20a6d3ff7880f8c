"""Change the number or size of a corpus's shards with minimal data movement.

A sharded corpus is a set of Parquet files and a manifest that assigns each file to a shard. Resharding solves a
minimum-cost flow over the shard sizes, converts each transfer into blocks of consecutive rows, and rewrites only
the files with a block that changes shard. Texts are never shuffled and nothing is deleted: the new manifest
references unchanged files at their existing paths.
"""

from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.llm.min_cost_flow import Transfer, plan_min_cost_transfers
from shelfwise.llm.staging import unnest_doc
from shelfwise.sources import files

# Bytes counted per row in addition to its text.
ROW_OVERHEAD = 16

_ROWS_PER_STRIP = 1024
_NEW_SHARD_COLUMN = "shelfwise_shard"
_MANIFEST_SCHEMA = "shard int, path string, n_rows bigint, n_bytes bigint"
_BLOCKS_SCHEMA = "path string, new_shard int, first_row bigint, last_row bigint"


class ShardFile(NamedTuple):
    """The manifest entry for one data file."""

    shard: int
    path: str
    n_rows: int
    n_bytes: int


@dataclass(frozen=True)
class ShardedCorpus:
    """Parquet files grouped into shards. The manifest has one entry per file, like Spark's own file listing."""

    spark: SparkSession
    schema: StructType
    manifest: Sequence[ShardFile]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> "ShardedCorpus":
        """Create a corpus from an unpartitioned Parquet table, with one shard per file in file name order."""
        df = spark.read.parquet(path)
        return cls(
            spark,
            df.schema,
            [
                ShardFile(shard, *stats)
                for shard, stats in enumerate(_collect_file_stats(df))
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ShardedCorpus":
        """Load a corpus written by ``reshard``."""
        schema = StructType.fromDDL(files.read_text(spark, f"{path}/schema.ddl"))
        entries = (
            spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest").collect()
        )
        return cls(spark, schema, sorted(ShardFile(*entry) for entry in entries))

    def sizes(self) -> list[int]:
        """Return each shard's size in bytes: the UTF-8 text length (0 for null) plus ``ROW_OVERHEAD`` per row."""
        sizes = Counter()
        for file in self.manifest:
            sizes[file.shard] += file.n_bytes
        return [sizes[shard] for shard in range(max(sizes, default=-1) + 1)]

    def equal_capacities(self, n_shards: int) -> list[int]:
        """Return shard capacities that sum to the corpus size and differ by at most one byte."""
        base_size, remainder = divmod(sum(self.sizes()), n_shards)
        return [base_size + (shard < remainder) for shard in range(n_shards)]

    def read(self) -> DataFrame:
        """Read all rows, adding ``size``, ``shard`` and ``slot`` (a contiguous, zero-based index within the shard)."""
        row_counts, file_offsets = Counter(), []
        for file in self.manifest:
            file_offsets.append((file.path, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.n_rows
        file_offsets = _create_local_df(
            self.spark, file_offsets, "path string, shard int, first_slot bigint"
        )
        df = self._rows_of(self.manifest).join(broadcast(file_offsets), "path")
        return unnest_doc(
            df,
            size=col("size"),
            shard=col("shard"),
            slot=col("first_slot") + col("row"),
        )

    def reshard(
        self,
        capacities: Sequence[int],
        output_dir: str,
        get_site: Callable[[int], Hashable] | None = None,
    ) -> "ShardedCorpus":
        """Reshard the corpus to the given capacities in bytes, writing to the new directory ``output_dir``.

        Pass ``get_site``, which maps a shard number to its storage site, to prefer transfers within a site. Rows are
        never split: each is assigned by its midpoint byte, so a shard can deviate from its capacity by half a row at
        each end of a transfer. Assignment is purely positional, so nulls, duplicates and skewed ids have no effect,
        and all columns are preserved. An empty corpus stays empty. The output is not visible to ``load`` until this
        method returns.
        """
        blocks = self._blocks(
            plan_min_cost_transfers(self.sizes(), capacities, get_site)
        )
        shard_by_path = {file.path: file.shard for file in self.manifest}
        affected_paths = {
            block.path
            for block in blocks
            if block.new_shard != shard_by_path[block.path]
        }

        blocks_df = _create_local_df(
            self.spark,
            (block for block in blocks if block.path in affected_paths),
            _BLOCKS_SCHEMA,
        )
        df = self._rows_of(
            file for file in self.manifest if file.path in affected_paths
        ).join(broadcast(blocks_df), "path")
        df = df.where("row BETWEEN first_row AND last_row").select(
            "doc.*", col("new_shard").alias(_NEW_SHARD_COLUMN)
        )
        df.write.parquet(
            f"{output_dir}/files", partitionBy=_NEW_SHARD_COLUMN, compression="zstd"
        )

        new_file_stats = _collect_file_stats(
            self.spark.read.schema(self.schema).parquet(f"{output_dir}/files")
        )
        manifest = [
            ShardFile(int(stats[0].split("/")[-2].rpartition("=")[2]), *stats)
            for stats in new_file_stats
        ]
        manifest = sorted(
            manifest
            + [file for file in self.manifest if file.path not in affected_paths]
        )
        _create_local_df(self.spark, manifest, _MANIFEST_SCHEMA).coalesce(
            1
        ).write.parquet(f"{output_dir}/manifest")
        files.create_text(self.spark, f"{output_dir}/schema.ddl", self.schema.toDDL())
        return ShardedCorpus(self.spark, self.schema, manifest)

    def _rows_of(self, shard_files: Iterable[ShardFile]) -> DataFrame:
        paths = [unquote(file.path) for file in shard_files]
        return _select_row_locations(
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _blocks(self, transfers: Sequence[Transfer]) -> list:
        """Return each file's row range per destination shard: at most one block per file plus one per transfer."""
        assigned_bytes, transfer_ranges = Counter(), []
        for old, new, n_bytes in sorted(
            transfers, key=lambda transfer: (transfer.old, transfer.new != transfer.old)
        ):
            transfer_ranges.append(
                (old, new, assigned_bytes[old], assigned_bytes[old] + n_bytes)
            )
            assigned_bytes[old] += n_bytes
        shard_offsets, file_ranges = Counter(), []
        for file in self.manifest:
            file_ranges.append(
                (
                    file.shard,
                    file.path,
                    shard_offsets[file.shard],
                    shard_offsets[file.shard] + file.n_bytes,
                )
            )
            shard_offsets[file.shard] += file.n_bytes
        transfer_ranges = _create_local_df(
            self.spark,
            transfer_ranges,
            "shard int, new_shard int, start bigint, end bigint",
        )
        file_ranges = _create_local_df(
            self.spark,
            file_ranges,
            "shard int, path string, file_start bigint, file_end bigint",
        )
        overlaps = file_ranges.join(transfer_ranges, "shard").where(
            "start < file_end AND end > file_start"
        )

        df = _with_midpoint_offsets(self._rows_of(self.manifest).drop("doc")).join(
            broadcast(overlaps), "path"
        )
        df = df.where("file_start + middle >= start AND file_start + middle < end")
        return df.groupBy("path", "new_shard").agg(F.min("row"), F.max("row")).collect()


def row_size() -> Column:
    """Return the row size in bytes: the text length plus ``ROW_OVERHEAD``."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_OVERHEAD


def _select_row_locations(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    row_struct = struct(*(df[f"`{name}`"] for name in df.columns))
    columns = {
        "doc": row_struct,
        "path": metadata["file_path"],
        "row": metadata["row_index"],
        "size": row_size(),
    }
    return df.select(*(column.alias(name) for name, column in columns.items()))


def _collect_file_stats(df: DataFrame) -> list[tuple[str, int, int]]:
    return sorted(
        map(
            tuple,
            _select_row_locations(df)
            .groupBy("path")
            .agg(count("*"), F.sum("size"))
            .collect(),
        )
    )


def _with_midpoint_offsets(df: DataFrame) -> DataFrame:
    """Add ``middle``, the byte offset of each row's midpoint within its file.

    Files can be very large, so the cumulative sum is computed in chunks of ``_ROWS_PER_STRIP`` rows.
    """
    size = col("size")
    df = df.withColumn("strip", floor(col("row") / _ROWS_PER_STRIP)).repartition(
        "path", "strip"
    )
    chunk_sizes = df.groupBy("path", "strip").agg(F.sum(size).alias("size"))
    chunk_offset = F.sum(size).over(Window.partitionBy("path").orderBy("strip")) - size
    offset_in_chunk = F.sum(size).over(
        Window.partitionBy("path", "strip").orderBy("row")
    ) - ceil(size / 2)
    df = df.join(
        chunk_sizes.select("path", "strip", chunk_offset.alias("before")),
        ["path", "strip"],
    )
    return df.withColumn("middle", col("before") + offset_in_chunk)


def _create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
