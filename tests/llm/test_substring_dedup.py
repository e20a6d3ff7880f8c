"""Tests for suffix sorting and substring deduplication against brute-force references."""

import hashlib
import math
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import jobs, substring_dedup
from shelfwise.llm.substring_dedup import remove_repeated_substrings
from shelfwise.llm.suffix_array import sort_suffixes
from tests.llm.corpora import (
    replace_random_words,
    create_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    load_docs,
)


def brute_force_dedup(docs: list, width: int) -> list[tuple]:
    """Return the id, removed spans and remaining bytes of each document."""
    rows = [
        (id_, math.inf if id_ is None else id_, (text or "").encode())
        for id_, text in docs
    ]
    first_occurrence = {}
    for _, sort_key, data in sorted(rows, key=lambda row: row[1]):
        for start in range(len(data) - width + 1):
            first_occurrence.setdefault(data[start : start + width], sort_key)
    results = []
    for id_, sort_key, data in rows:
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if first_occurrence[data[start : start + width]] < sort_key:
                is_removed[start : start + width] = True
        removed_runs = (
            list(run)
            for removed, run in groupby(range(len(data)), is_removed.__getitem__)
            if removed
        )
        kept_bytes = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        results.append(
            (id_, [(run[0], run[-1] + 1) for run in removed_runs], kept_bytes)
        )
    return results


def assert_equals_brute_force(docs, rows: list, width: int) -> None:
    result = remove_repeated_substrings(docs, min_bytes=width).collect()
    actual = (
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result
    )
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, width))


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from([0, 0, 1, 255, 2**30]), max_size=80))
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert sort_suffixes(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize("width", [8, 50])
def test_handles_duplicates_shared_passages_and_edge_cases(spark, width):
    base_text = generate_text(200, 1)
    passage = "0123456789" * 4 + "abcdefghij"
    rows = [
        *(
            (id_, replace_random_words(base_text, id_ % 7, id_))
            for id_ in range(10, 30)
        ),
        (3, f"<{passage}>"),
        (4, f"[{passage}]"),
        (5, f"({passage[:-1]})"),
        (6, passage + passage),
        (7, passage[:25]),
        (8, passage[25:]),
        (9100, "a" * 77),
        *make_edge_case_docs(),
    ]
    assert_equals_brute_force(
        create_docs_df(spark, rows, "content", "spans", "kept_bytes", "key", "doc"),
        rows,
        width,
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "short"), (2, None)],
        [(1, generate_text(50, 1)), (2, generate_text(50, 2))],
    ],
)
def test_handles_corpora_without_repeated_substrings(spark, rows):
    assert_equals_brute_force(create_docs_df(spark, rows), rows, 50)


def test_substring_dedup_job_matches_brute_force(spark, small):
    expected = []
    for id_, spans, kept_bytes in brute_force_dedup(load_docs(small), 50):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                id_,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sort_rows(jobs.substring_dedup(spark, small)) == sort_rows(expected)
