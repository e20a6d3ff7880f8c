"""Tests that large partial results are merged in bounded batches."""

import numpy as np

from shelfwise.operators.grouping import merge_partials
from shelfwise.operators.search.selection import TOP_K_SCHEMA, merge_lists


def test_large_partials_are_merged_in_batches(spark):
    def merge_batch(batch):
        assert batch.nbytes < 5_000_000
        return merge_lists(batch, 2)

    partials_df = spark.range(1000).selectExpr(
        "id % 2 AS id", "sequence(id * 2000, id * 2000 + 1999) AS matches"
    )
    partials_df = partials_df.selectExpr(
        "*", "CAST(matches AS array<double>) AS merits", "1L AS n_compared"
    )
    merged = (
        merge_partials(partials_df, "id", merge_batch, TOP_K_SCHEMA)
        .toArrow()
        .sort_by("id")
    )
    assert merged["matches"].to_pylist() == [
        [1_997_999, 1_997_998],
        [1_999_999, 1_999_998],
    ]
    assert np.array_equal(merged["n_compared"], [500, 500])
