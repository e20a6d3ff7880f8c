"""Tests for min-cost flow against its known optimum, and round-trip tests for resharding."""

import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import jobs
from shelfwise.llm.min_cost_flow import plan_min_cost_transfers
from shelfwise.llm.resharding import ShardedCorpus
from tests.llm.corpora import (
    create_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    load_docs,
)

AMOUNTS = st.lists(st.integers(0, 50), max_size=9)


def assert_slots_are_contiguous(rows: list) -> None:
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@settings(deadline=None, max_examples=500)
@given(AMOUNTS, AMOUNTS)
def test_transfers_minimize_total_and_cross_site_bytes(sizes, capacities):
    capacities = [*capacities, max(sum(sizes) - sum(capacities), 0)]
    transfers = plan_min_cost_transfers(sizes, capacities, lambda shard: shard % 3)
    for shard, size in enumerate(sizes):
        assert (
            sum(n_bytes for source, _, n_bytes in transfers if source == shard) == size
        )
    for shard, capacity in enumerate(capacities):
        assert (
            sum(n_bytes for _, target, n_bytes in transfers if target == shard)
            <= capacity
        )
    assert sum(
        n_bytes for source, target, n_bytes in transfers if source == target
    ) == sum(map(min, sizes, capacities))
    overflow = sum(
        max(sum(sizes[site::3]) - sum(capacities[site::3]), 0) for site in range(3)
    )
    assert (
        sum(
            n_bytes for source, target, n_bytes in transfers if source % 3 != target % 3
        )
        == overflow
    )


def test_insufficient_capacity_raises():
    with pytest.raises(ValueError, match="do not fit"):
        plan_min_cost_transfers([5, 5], [9])


def test_reshard_rewrites_only_files_that_lose_rows(spark, tmp_path):
    rows = [(id_, "x" * 84) for id_ in range(9000)]
    for part in range(3):
        create_docs_df(spark, rows[part::3]).coalesce(1).write.parquet(
            str(tmp_path / "old docs"), mode="append"
        )
    original = ShardedCorpus.of_table(spark, str(tmp_path / "old docs"))
    original.reshard([300_000, 350_000, 150_000, 100_000], str(tmp_path / "new"))
    resharded = ShardedCorpus.load(spark, str(tmp_path / "new"))

    assert resharded.sizes() == [300_000, 350_000, 150_000, 100_000]
    assert set(original.manifest) & set(resharded.manifest) == set(
        original.manifest[:2]
    )
    before, after = (
        dict(corpus.read().select("doc_id", "shard").collect())
        for corpus in (original, resharded)
    )
    assert sum(before[id_] != after[id_] for id_, _ in rows) == 1500

    merged = resharded.reshard(resharded.equal_capacities(2), str(tmp_path / "fewer"))
    assert merged.sizes() == [450_000] * 2
    assert_slots_are_contiguous(merged.read().collect())
    assert (
        merged.reshard(merged.sizes(), str(tmp_path / "same")).manifest
        == merged.manifest
    )


@pytest.mark.parametrize(
    "rows",
    [[], [*make_edge_case_docs(), *[(1, generate_text(300, 1))] * 500]],
    ids=["empty", "odd"],
)
def test_reshard_preserves_rows_and_columns(spark, tmp_path, rows):
    docs = create_docs_df(spark, rows, "path", "row", "_metadata", "shard")
    docs.write.parquet(str(tmp_path / "old"))
    original = ShardedCorpus.of_table(spark, str(tmp_path / "old"))
    resharded = original.reshard(
        original.equal_capacities(7), str(tmp_path / "new")
    ).read()
    assert sort_rows(resharded.drop("size", "shard", "slot")) == sort_rows(
        docs.drop("shard")
    )
    assert_slots_are_contiguous(resharded.collect())


def test_job_balances_shard_sizes_to_within_one_document(spark, small):
    rows = jobs.balanced_shards(spark, small).collect()
    expected = sort_rows(
        (id_, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for id_, text in load_docs(small)
    )
    assert sort_rows(row[:3] for row in rows) == expected
    assert_slots_are_contiguous(rows)
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(40)]
    assert max(abs(size - sum(sizes) / 40) for size in sizes) <= max(
        row.size for row in rows
    )
