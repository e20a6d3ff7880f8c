"""Tests that search and recall evaluation avoid needlessly shuffling vectors, top-k lists and exclusions."""

import re

from pyspark.sql.functions import array, col, expr, lit

from shelfwise.operators.evaluation import search_recall
from shelfwise.operators.search import (
    EUCLIDEAN,
    INNER_PRODUCT,
    index,
    search_exact,
    search_exhaustive,
)
from shelfwise.operators.search.tiles import Shards
from tests.traffic import measure_shuffle_writes


def test_shard_with_one_partition_per_core_is_not_replicated(spark, monkeypatch):
    monkeypatch.setattr(index, "SHARD_ROWS", 1000)
    n_items = 1000 * spark.sparkContext.defaultParallelism
    rows = []
    items_df = spark.range(n_items).withColumn(
        "features", array(col("id") + 1.0, lit(1.0))
    )
    queries_df = items_df.filter("id < 50")
    shuffle_writes = measure_shuffle_writes(
        spark,
        lambda: rows.extend(
            search_exhaustive(queries_df, items_df, INNER_PRODUCT, 2).collect()
        ),
    )
    assert [row.matches for row in rows] == [[n_items - 1, n_items - 2]] * 50
    assert 0 < shuffle_writes.n_rows < 1.5 * n_items


def test_search_without_exclusions_omits_excluded_column(spark, capsys):
    items_df = spark.createDataFrame(
        [(1, [0.0]), (2, [1.0]), (2, [1.0]), (3, [5.0])],
        "id long, features array<float>",
    )
    queries_df = spark.createDataFrame(
        [(None, [4.0]), (7, [0.0]), (7, [0.0])], items_df.schema
    )
    top_k_df = search_exact(queries_df, items_df, EUCLIDEAN, 3)
    top_k_df.explain()
    (cogroup_node,) = re.findall("FlatMapCoGroupsInArrow.*", capsys.readouterr().out)
    assert [row[:2] for row in top_k_df.orderBy("id").collect()] == [
        (None, [3, 2, 2]),
        (7, [1, 2, 2]),
        (7, [1, 2, 2]),
    ]
    assert "floor" in cogroup_node and "excluded" not in cogroup_node


def test_search_recall_broadcasts_cutoffs_to_avoid_shuffle(spark):
    users_df = spark.range(5_000_000).filter("id % 10000 = 0").toDF("user_id")
    top_k_df = users_df.withColumn(
        "scores", expr("transform(sequence(1, 200), place -> sin(user_id + place))")
    )
    rows = []
    shuffle_writes = measure_shuffle_writes(
        spark, lambda: rows.extend(search_recall(top_k_df, top_k_df).collect())
    )
    assert [row.recall for row in rows] == [1.0] * 500
    assert shuffle_writes.n_bytes == 0


def test_exclusion_sets_cover_only_probed_shards(spark):
    replicated_df = spark.range(30).selectExpr(
        "int(id % 3) AS shard", "0 AS cell", "id DIV 3 AS id"
    )
    shards = Shards(
        replicated_df.withColumn("features", array(lit(1.0))),
        dict.fromkeys(range(3), 10),
    )
    pairs = [(1, 4), (1, 4), (1, 5), (1, 99), (2, 6), (2, None), (3, 7)]
    excluded_df = spark.createDataFrame(pairs, "id long, match long")
    rows = shards.exclusion_sets(
        excluded_df, spark.createDataFrame([(1, 2), (2, 0)], "id long, shard int")
    ).collect()
    assert sorted((row.id, row.shard, sorted(row.excluded)) for row in rows) == [
        (1, 2, [4, 5]),
        (2, 0, [6]),
    ]
