"""Skew-tolerant joins for data in which one user, book or file accounts for a large share of the rows."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import IntegralType

from shelfwise.sources.scratch import materialize

# A key is hot if it has more rows than this and would fill over a quarter of an average shuffle partition. So
# there are at most four hot keys per partition, and no other key can overload a task.
HOT_KEY_ROWS = 25_000
_HOT_KEYS_PER_PARTITION = 4
_SAMPLED_ROWS_PER_HOT_KEY = 250

# Target row count for a task that sorts or hashes its entire input.
TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """Hot key values, including null, stored as the results of a SQL hash expression. Falsy if there are none."""

    hash_sql: str = ""
    digests: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.digests)

    @property
    def condition(self) -> Column:
        """Whether a row's key is hot; never null."""
        literals = ", ".join(f"{digest}L" for digest in self.digests)
        return expr(f"{self.hash_sql} IN ({literals})" if literals else "false")

    def salt(self, rows: DataFrame, n_salts: int) -> Column:
        """Return a salt column: a value in ``[0, n_salts)`` for hot keys and 0 otherwise.

        The salt is derived from the row's ids and input partition, so it also distributes exact duplicates and,
        unlike ``rand``, is deterministic across task retries.
        """
        id_cols = [name for name, dtype in rows.dtypes if dtype == "bigint"]
        salt_value = pmod(F.hash(spark_partition_id(), *id_cols), lit(n_salts))
        return when(self.condition, salt_value).otherwise(0)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the hot keys in a sample of the rows. They affect only partitioning, never the results."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    # Cast integers to bigint so that both sides of a join hash identically even if their types differ.
    integer_cols = {
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    }
    key_exprs = (
        f"bigint(`{key}`)" if key in integer_cols else f"`{key}`" for key in keys
    )
    hash_sql = f"xxhash64({', '.join(key_exprs)})"
    sample = (
        rows.select(*keys).sample(fraction, seed=0).selectExpr(f"{hash_sql} AS digest")
    )
    key_counts = (
        sample.rollup("digest").count().filter(col("count") > HOT_KEY_ROWS * fraction)
    )
    max_hot_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    top_counts = dict(key_counts.orderBy(desc("count")).take(max_hot_keys + 1))
    total = top_counts.pop(None, 0)
    return HotKeys(
        hash_sql,
        tuple(
            digest
            for digest, count in top_counts.items()
            if count > total / max_hot_keys
        ),
    )


def lookup_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | DataFrame | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table that has at most a few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup table is broadcast if it is within the
    session's broadcast threshold. Otherwise hot keys are salted across the shuffle partitions and the lookup rows
    for those keys are replicated for each salt.

    Detecting hot keys recomputes ``rows``. If that is expensive, set ``hot`` to the precomputed keys or to a cheaper
    DataFrame with the same hot keys, such as the scan that ``rows`` is derived from.

    If ``n_tasks`` is set, the rows are always shuffled and the result has at least that many partitions.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"cannot look up with a {how} join")
    if is_broadcastable(lookup_table) and not n_tasks:
        return rows.join(broadcast(lookup_table), keys, how)

    def shuffle_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if n_tasks:
            left = left.repartition(n_tasks, *join_keys)
            right = right.repartition(n_tasks, *join_keys)
        return left.join(right, join_keys, how)

    if not isinstance(hot, HotKeys):
        source = rows if hot is None else hot
        hot = HotKeys() if is_broadcastable(source) else find_hot_keys(source, keys)
    if not hot:
        return shuffle_join(rows, lookup_table, keys)
    n_salts = get_shuffle_partitions(rows.sparkSession)
    max_salt = when(hot.condition, n_salts - 1).otherwise(0)
    salted_lookup = lookup_table.withColumn(
        "_salt", explode(sequence(lit(0), max_salt))
    )
    return shuffle_join(
        rows.withColumn("_salt", hot.salt(rows, n_salts)),
        salted_lookup,
        [*keys, "_salt"],
    ).drop("_salt")


def lookup_join_each(
    rows: DataFrame,
    lookup_tables: Mapping[str, DataFrame],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Apply ``lookup_join`` with one table per join key, without recomputing earlier joins to detect hot keys."""
    joined = rows
    for key, lookup_table in lookup_tables.items():
        joined = lookup_join(
            joined, lookup_table, key, how, rows if hot is None else hot
        )
    return joined


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def materialize_unless_small(table: DataFrame, label: str) -> DataFrame:
    """Materialize the table unless it is already known to be small enough to broadcast.

    Spark overestimates the size of a filtered, joined or aggregated table. Once materialized, its size is known, and
    ``lookup_join`` can broadcast it instead of shuffling the other side.
    """
    return table if is_broadcastable(table) else materialize(table, label)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before costly per-row work. Large inputs are already distributed."""
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        if is_broadcastable(rows)
        else rows
    )


def estimate_task_count(rows: DataFrame) -> int | None:
    """Return a task count that keeps each task within ``TASK_ROWS`` and uses all cores, or None if one task suffices.

    Spark sizes tasks by compressed bytes, which for a narrow table means tens of millions of rows per task.
    """
    n_tasks = math.ceil(rows.count() / TASK_ROWS)
    return (
        max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        if n_tasks > 1
        else None
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
