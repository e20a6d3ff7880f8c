"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from shelfwise.llm import jaccard_join, jobs
from shelfwise.llm.components import connected_components
from shelfwise.llm.jaccard_join import (
    choose_boundary,
    count_links,
    drop_near_duplicates,
    find_near_duplicate_clusters,
    similar_pairs,
)
from tests.llm.corpora import (
    replace_random_words,
    create_docs_df,
    sort_rows,
    make_edge_case_docs,
    load_docs,
    words,
)


def get_shingles(text: str | None, shingle_size: int) -> set[bytes]:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - shingle_size + 1, min(len(tokens), 1)))
    return {b" ".join(tokens[start : start + shingle_size]) for start in starts}


def brute_force_clusters(
    docs: list, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = [get_shingles(text, shingle_size) for _, text in docs]
    labels = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            if labels[i] != labels[j]:
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    ids = {label: [] for label in labels}
    for (id_, _), label in zip(docs, labels):
        ids[label] += [] if id_ is None else [id_]
    return [
        (id_, len(shingles), min(ids[label], default=None))
        for (id_, _), shingles, label in zip(docs, shingle_sets, labels)
    ]


def make_near_duplicate_docs() -> list:
    """Build document groups of varying text length with similarities around the threshold, plus a long chain."""
    rng, docs = random.Random(0), []
    for group, n_words in enumerate(
        [1, 3, 4, 5, 9, 10, 12, 20, 23, 30, 33, 36, 60, 120, 400]
    ):
        for _ in range(8):
            text = " ".join(words(n_words + rng.randrange(n_words // 5 + 2), group))
            docs.append(
                replace_random_words(text, rng.randrange(n_words // 40 + 1), len(docs))
            )
    docs += [" ".join(words(400, 77)[start : start + 50]) for start in range(0, 120, 3)]
    return list(zip(rng.sample(range(5000), len(docs)), docs))


@pytest.mark.parametrize("boundary", [0, 30, 1000])
def test_clusters_match_brute_force_for_any_boundary(spark, monkeypatch, boundary):
    monkeypatch.setattr(
        jaccard_join, "choose_boundary", lambda sets, threshold: boundary
    )
    rows = make_near_duplicate_docs() + make_edge_case_docs()
    docs = create_docs_df(spark, rows, "size", "digest", "component_id", "_salt")
    clusters = find_near_duplicate_clusters(docs, shingle_words=4, threshold=0.85)
    assert clusters.columns == [
        "doc_id",
        "text",
        "size",
        "digest",
        "_salt",
        "n_shingles",
        "component_id",
    ]
    assert sort_rows(
        clusters.select("doc_id", "n_shingles", "component_id")
    ) == sort_rows(brute_force_clusters(rows, 4, 85))


def test_similar_pairs_finds_all_matches_between_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 3)
    rows = make_near_duplicate_docs()
    min_id_by_text = {text: id_ for id_, text in sorted(rows, reverse=True)}
    shingle_sets = sorted(
        (id_, get_shingles(text, 5)) for text, id_ in min_id_by_text.items()
    )
    pairs = [
        (id_a, id_b, len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
    ]
    assert sort_rows(
        similar_pairs(create_docs_df(spark, [*rows, (None, None)]))
    ) == sort_rows(pair for pair in pairs if pair[2] >= 0.8)


def test_link_counts_include_exact_duplicates_on_both_sides(spark):
    rows = (
        make_near_duplicate_docs()
        + make_near_duplicate_docs()[::7]
        + make_edge_case_docs()
    )
    shingle_sets = [get_shingles(text, 5) for _, text in rows]
    expected = [0] * len(rows)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 5 * overlap >= 4 * (len(a) + len(b) - overlap):
            expected[i] += 1
            expected[j] += 1
    link_counts = count_links(
        create_docs_df(spark, rows, "n_links", "digest", "n_copies")
    )
    assert sort_rows(link_counts.select("doc_id", "n_links")) == sort_rows(
        zip((id_ for id_, _ in rows), expected)
    )


def test_boundary_increases_with_scan_cost(spark):
    def get_boundary(scan_cost: int) -> int:
        rows = [(size, list(range(size)), scan_cost) for size in (20, 100, 900)]
        shingle_sets = spark.createDataFrame(
            rows, "size bigint, shared array<bigint>, scan_cost bigint"
        )
        return choose_boundary(shingle_sets, Fraction(4, 5))

    assert [get_boundary(10), get_boundary(10**4), get_boundary(10**6)] == [0, 20, 100]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    tokens = words(14, 8)
    rows = [
        (5, " ".join(tokens)),
        (4, " ".join(tokens[:12])),
        (4, " ".join(tokens[:12])),
        (None, " ".join(tokens)),
    ]
    rows += [(6, None), (7, None), (8, " "), (None, "alone")]
    deduplicated = drop_near_duplicates(create_docs_df(spark, rows, "is_first", "doc"))
    assert sort_rows(deduplicated.drop("text")) == sort_rows(
        (id_, "mine", "mine") for id_ in (4, 6, 7, 8, None)
    )


def test_empty_corpus_returns_no_clusters(spark):
    assert find_near_duplicate_clusters(create_docs_df(spark, [])).collect() == []


def test_connected_components_handles_long_path(spark):
    nodes = random.Random(1).sample(range(100), 100)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (200, 201), (201, 200), (300, 300)],
        "a bigint, b bigint",
    )
    assert dict(connected_components(edges).collect()) == {
        **dict.fromkeys(range(1, 100), 0),
        201: 200,
    }


def test_jaccard_components_job_matches_brute_force(spark, tiny):
    assert sort_rows(jobs.jaccard_components(spark, tiny)) == sort_rows(
        brute_force_clusters(load_docs(tiny), 4, 85)
    )
