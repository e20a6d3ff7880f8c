"""Tests for token counts, sequence packing and token matrices against the tokenizers library."""

import random
import string
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm import jobs
from shelfwise.llm.blocks import TextBlock
from shelfwise.llm.plain_words import PlainWords
from shelfwise.llm.slack_packing import (
    assemble_sequences,
    split_into_pieces,
    solve_subset_sum,
    pack_min_slack,
    plan_bins,
)
from shelfwise.llm.tables import tokenizer_file
from shelfwise.llm.token_counts import TokenCounter, count_tokens
from shelfwise.llm.token_matrices import (
    MatrixFormat,
    best_fit_decreasing,
    write_token_matrices,
)
from shelfwise.llm.tokenizing import Encoder
from tests.llm.corpora import (
    create_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    load_docs,
)

BYTES = tokenizer_file(jobs.BYTE_TOKENIZER)
WORDS = tokenizer_file(jobs.WORD_TOKENIZER)
REFERENCE_TOKENIZERS = {path: Tokenizer.from_file(path) for path in (BYTES, WORDS)}
ENCODERS = {path: Encoder(Path(path).read_text("utf-8")) for path in (BYTES, WORDS)}
COUNTER = TokenCounter(Path(BYTES).read_text("utf-8"))

EDGE_CASE_CHARS = [
    *"  \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u0301'sa1.Σİé中😀\0"
]
EDGE_CASE_CHARS += [",", "ll", "aaa", "the", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=2), max_size=25).map(
        "".join
    ),
    min_size=1,
)


def reference_token_ids(tokenizer_path: str, text: str | None) -> list[int]:
    return (
        REFERENCE_TOKENIZERS[tokenizer_path]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def expected_chunks(
    docs: list, tokenizer_path: str, capacity: int, eos_id: int
) -> list[tuple]:
    chunks = []
    for doc_id, text in docs:
        ids = np.array([*reference_token_ids(tokenizer_path, text), eos_id], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    return sort_rows(chunks)


def unpack_chunks(sequences: pa.Table, layout: MatrixFormat) -> list[tuple]:
    """Extract chunks from the token matrices as a data loader would, validating position ids and padding."""
    ids, positions = (
        layout.matrix(sequences[name].combine_chunks())
        for name in ("input_ids", "position_ids")
    )
    assert len(set(sequences["sequence_id"].to_pylist())) == len(ids)
    chunks = []
    for row, metadata in enumerate(
        sequences.select(["cu_seqlens", "doc_ids", "starts"]).to_pylist()
    ):
        bounds = metadata["cu_seqlens"]
        assert bounds[0] == 0
        assert (ids[row, bounds[-1] :] == layout.end_id).all() and not positions[
            row, bounds[-1] :
        ].any()
        for doc_id, doc_offset, start, end in zip(
            metadata["doc_ids"], metadata["starts"], bounds, bounds[1:]
        ):
            assert positions[row, start:end].tolist() == list(range(end - start))
            checksum = zlib.crc32(ids[row, start:end].astype("<u4"))
            chunks.append(
                (
                    doc_id,
                    doc_offset // layout.capacity,
                    doc_offset,
                    end - start,
                    checksum,
                )
            )
    return sort_rows(chunks)


def assert_valid_packing(
    rows: list, expected: list, capacity: int, max_overhead: float
) -> None:
    assert sort_rows(row[:5] for row in rows) == expected
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert (
        len(sequence_lengths)
        <= 1 + (1 + max_overhead) * sequence_lengths.total() / capacity
    )


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_token_counts_and_ids_match_reference_tokenizer(texts):
    block = TextBlock.of(pa.array(texts))
    assert COUNTER.count(block).tolist() == [
        len(reference_token_ids(BYTES, text)) for text in texts
    ]
    for path, encoder in ENCODERS.items():
        assert encoder.encode(block, 1)[0].tolist() == [
            id_ for text in texts for id_ in (*reference_token_ids(path, text), 1)
        ]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_plain_word_encoding_matches_reference_tokenizer(path):
    rng = random.Random(0)
    alphabets = ["a", "ab", "etaoinshr", "TheÀÉßÿñüÞ" + string.ascii_letters]
    words = [
        " " * (n % 3 > 0) + "".join(rng.choices(alphabets[n % 4], k=rng.randint(1, 25)))
        for n in range(20_000)
    ]
    assert (
        PlainWords.among(pa.array(words)).all()
        and not PlainWords.among(pa.array([" ", "a\n", "a×", "  a"])).any()
    )
    encoded = (
        PlainWords.of(REFERENCE_TOKENIZERS[path]).encode(pa.array(words)).to_pylist()
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        reference_token_ids(path, word) for word in words
    ]


def test_count_tokens_handles_edge_cases(spark):
    rows = [*make_edge_case_docs(), (1, " a" * 5), (2, " a" * 6)]
    token_counts = count_tokens(create_docs_df(spark, rows, "n_tokens"), BYTES, limit=5)
    expected = [
        (
            id_,
            len((text or "").encode()),
            n := len(reference_token_ids(BYTES, text)),
            n > 5,
        )
        for id_, text in rows
    ]
    assert sort_rows(
        token_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")
    ) == sort_rows(expected)
    assert count_tokens(create_docs_df(spark, []), BYTES).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(create_docs_df(spark, []), WORDS)


def test_token_counts_job_matches_reference_tokenizer(spark, tiny):
    rows = load_docs(tiny)
    expected = [
        (id_, len(text.encode()), n := len(reference_token_ids(BYTES, text)), n > 1024)
        for id_, text in rows
    ]
    assert sort_rows(jobs.token_counts(spark, tiny)) == sort_rows(expected)


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=10), st.integers(0, 60))
def test_subset_sum_matches_brute_force(lengths, capacity):
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    solution = solve_subset_sum(Counter(lengths), capacity)
    assert solution <= Counter(lengths)
    assert sum(solution.elements()) == max(total for total in sums if total <= capacity)


def test_bin_plan_for_billions_of_chunks_is_compact_and_complete():
    histogram = {length: 10**9 // length for length in range(1, 513)}
    plan = plan_bins(histogram, 512)
    packed_counts = Counter()
    for pattern, n_bins in plan:
        assert sum(pattern.elements()) <= 512
        packed_counts.update(
            {length: count * n_bins for length, count in pattern.items()}
        )
    assert packed_counts == histogram
    assert len(plan) < 5_000


def test_min_slack_uses_fewer_bins_when_best_fit_is_suboptimal():
    lengths = [5, 4, 3, 3, 3, 2]
    assert sum(n_bins for _, n_bins in plan_bins(Counter(lengths), 10)) == 2
    assert best_fit_decreasing(np.array(lengths), 10).max() + 1 == 3


def test_packing_preserves_extra_columns_and_unpackable_rows(spark):
    rows = [
        (id_, 0, length, "mine", "mine", "old")
        for id_, length in enumerate([6, 4, None, 0, 11])
    ]
    chunks = spark.createDataFrame(
        rows,
        "doc_id bigint, piece int, length int, key string, doc string, offset string",
    )
    assignments = [(0, 0), (0, 6), *[(None, None)] * 3]
    assert sort_rows(pack_min_slack(chunks, 10)) == [
        (*row[:5], *assignment) for row, assignment in zip(rows, assignments)
    ]


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_assembled_sequences_round_trip(spark, id_bytes):
    rows = [
        *make_edge_case_docs(),
        *((id_, generate_text(id_, id_)) for id_ in range(100)),
    ]
    layout = MatrixFormat(128, 1, id_bytes)
    packed = pack_min_slack(
        split_into_pieces(create_docs_df(spark, rows), WORDS, layout), 128
    )
    assert unpack_chunks(
        assemble_sequences(packed, layout).toArrow(), layout
    ) == expected_chunks(rows, WORDS, 128, 1)


def test_least_slack_job_produces_valid_packing(spark, tiny):
    expected = expected_chunks(load_docs(tiny), WORDS, 4096, 1)
    assert_valid_packing(
        jobs.least_slack_packing(spark, tiny).collect(), expected, 4096, 0
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_segment_tree_best_fit_matches_linear_scan(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 16), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    bins = best_fit_decreasing(np.array(lengths, np.int64), 16)
    assert sorted(np.bincount(bins, lengths)) == sorted(bin_loads)


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_token_matrices_round_trip(spark, tmp_path, id_bytes):
    rows = [
        *make_edge_case_docs(),
        *((id_, generate_text(id_, id_)) for id_ in range(100)),
    ]
    layout = MatrixFormat(128, 50256, id_bytes)
    write_token_matrices(
        create_docs_df(spark, rows, "input_ids"),
        BYTES,
        str(tmp_path / "out"),
        layout,
        pool_tokens=1000,
    )
    assert unpack_chunks(pq.read_table(tmp_path / "out"), layout) == expected_chunks(
        rows, BYTES, 128, 50256
    )
    assert (
        write_token_matrices(
            create_docs_df(spark, []), BYTES, str(tmp_path / "none"), layout
        ).collect()
        == []
    )


def test_token_matrix_job_produces_valid_packing(spark, tiny):
    expected = expected_chunks(load_docs(tiny), BYTES, 2048, 50256)
    assert_valid_packing(
        jobs.token_matrix_segments(spark, tiny).collect(), expected, 2048, 0.02
    )
