"""Tests for text counts against a pure-Python reference, and for the quality model on held-out labels."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import jobs
from shelfwise.llm.blocks import TextBlock
from shelfwise.llm.quality import (
    fit_quality_model,
    score_quality,
    drop_low_quality,
    ngram_features,
    platt_scaling,
)
from shelfwise.llm.tables import read_table
from shelfwise.llm.text_rules import text_counts
from tests.llm.corpora import (
    create_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    load_docs,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABELS_SCHEMA = "doc_id bigint, quality int"
TEXTS = st.lists(
    st.sampled_from(["a ", "a ", "é", "\n", "\t", "#", "\0", "a a a a "])
).map("".join)


def compute_expected_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1))
def test_text_counts_match_python_reference(texts):
    block = TextBlock.of(pa.array(texts))
    assert list(zip(*text_counts(block, *block.words()))) == [
        compute_expected_counts(text) for text in texts
    ]


def test_features_do_not_depend_on_neighbouring_texts():
    def get_features(texts: list[str], row_index: int) -> dict:
        block = TextBlock.of(pa.array(texts))
        row_indices, feature_indices, values = ngram_features(block, *block.words())
        return dict(
            zip(
                feature_indices[row_indices == row_index],
                values[row_indices == row_index],
            )
        )

    assert get_features(["before é", "", "the very text", "after"], 2) == get_features(
        ["the very text"], 0
    )


def test_platt_scaling_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    labels = rng.random(len(scores)) < 1 / (1 + np.exp(-(2 * scores - 1)))
    assert np.allclose(platt_scaling(scores, labels), (2, -1), atol=0.1)


def test_model_is_accurate_and_calibrated_on_held_out_labels(spark, small):
    docs = read_table(spark, small, "documents")
    labels = read_table(spark, small, "labels")
    model = fit_quality_model(docs, labels.where("doc_id % 3 != 0"))
    held_out = docs.join(labels.where("doc_id % 3 = 0"), "doc_id")
    predictions = score_quality(held_out, model).where("NOT base_failed").toPandas()
    assert predictions.kept[predictions.quality == 1].mean() > 0.98
    assert predictions.kept[predictions.quality == 0].mean() < 0.1
    assert ((predictions.quality_score - predictions.quality) ** 2).mean() < 0.02


def test_quality_verdicts_job_reports_every_document(spark, tiny):
    verdicts = jobs.quality_verdicts(spark, tiny).collect()
    expected = sort_rows(
        (id_, *compute_expected_counts(text)) for id_, text in load_docs(tiny)
    )
    assert sort_rows(row[:6] for row in verdicts) == expected
    for row in verdicts:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.quality_score >= 0.5)


def test_handles_edge_case_docs_and_labels(spark):
    clean = [(id_, generate_text(50, id_)) for id_ in range(30)]
    garbled = [
        (id_, generate_text(50, id_).replace(" ", "### ")) for id_ in range(30, 60)
    ]
    labels = [(id_, int(id_ < 30)) for id_ in range(5, 55)] + [
        (None, 1),
        (6, None),
        (7, 0),
        (8, 1),
        (777, 0),
    ]
    rows = clean + garbled + make_edge_case_docs()
    docs = create_docs_df(spark, rows, "kept", "label", "doc")
    model = fit_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=45
    )

    assert sort_rows(
        score_quality(docs, model).select("doc_id", *COUNT_COLUMNS, "label")
    ) == sort_rows((id_, *compute_expected_counts(text), "mine") for id_, text in rows)
    filtered_rows = drop_low_quality(docs, model).drop("text").collect()
    assert {row.doc_id for row in filtered_rows} == {*range(30), 9007, None, 2**62}
    assert {row[1:] for row in filtered_rows} == {("mine",) * 3}


def test_only_heuristic_rules_reject_when_labels_are_empty(spark):
    docs = create_docs_df(spark, [(1, generate_text(20, 1)), (2, generate_text(19, 2))])
    model = fit_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert sort_rows(score_quality(docs, model).select("quality_score", "kept")) == [
        (0.5, False),
        (0.5, True),
    ]
    assert score_quality(create_docs_df(spark, []), model).collect() == []
