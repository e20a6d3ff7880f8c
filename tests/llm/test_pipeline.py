"""End-to-end pipeline tests on a corpus with one case per stage. The garbled texts and the secret are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from shelfwise.llm.jobs import WORD_TOKENIZER
from shelfwise.llm.staging import stage_to_checkpoint
from shelfwise.llm.tables import SCHEMAS, read_table, tokenizer_file
from shelfwise.sources.catalog import table_path
from tests.llm.corpora import (
    replace_random_words,
    create_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
)

BENCHMARK_TEXT = generate_text(30, 500)
CLEAN_DOCS = [(id_, generate_text(200, id_)) for id_ in range(20)]
GARBLED_DOCS = [
    (id_, generate_text(200, id_).replace(" ", "### ")) for id_ in range(20, 40)
]
DUPLICATE_DOCS = [
    (40, CLEAN_DOCS[0][1]),
    (41, replace_random_words(CLEAN_DOCS[1][1], 2, 0)),
]
CONTAMINATED_DOC = (
    42,
    f"{generate_text(50, 42)} {replace_random_words(BENCHMARK_TEXT, 2, 0)}",
)
DOC_WITH_SECRET = (43, f"{generate_text(200, 43)} password=madeup123 end")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": [
            (id_, text, "en", "web", len(text))
            for id_, text in [
                *CLEAN_DOCS,
                *GARBLED_DOCS,
                *DUPLICATE_DOCS,
                CONTAMINATED_DOC,
                DOC_WITH_SECRET,
            ]
        ],
        "labels": [(id_, int(id_ < 20), 0) for id_ in range(5, 35)],
        "benchmark": [(1, BENCHMARK_TEXT)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir


def test_pipeline_packs_only_clean_documents(spark, corpus):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    expected_docs = [*CLEAN_DOCS, (43, f"{generate_text(200, 43)} [REDACTED] end")]
    expected = [
        (id_, [*tokenizer.encode(text, add_special_tokens=False).ids, 1])
        for id_, text in expected_docs
    ]
    packed = run(spark, corpus).collect()
    assert (
        sorted((row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in packed)
        == expected
    )


def test_each_stage_affects_only_target_rows_with_edge_cases(spark, corpus):
    rows = [
        *CLEAN_DOCS[:2],
        GARBLED_DOCS[-1],
        *DUPLICATE_DOCS,
        CONTAMINATED_DOC,
        DOC_WITH_SECRET,
        *make_edge_case_docs(),
    ]
    docs = create_docs_df(
        spark, rows, "n_chars", "doc", "kept", "digest", "findings", "length"
    )
    results = {
        name: stage_to_checkpoint(run_stage(spark, docs, corpus), name)
        for name, run_stage in STAGES
    }

    def get_output_ids(stage_name: str) -> list:
        return [row.doc_id for row in results[stage_name].select("doc_id").collect()]

    all_ids = {id_ for id_, _ in rows}
    assert all(results[name].columns == docs.columns for name, _ in STAGES[:-1])
    assert set(get_output_ids("quality_rules")) == {
        0,
        1,
        40,
        41,
        42,
        43,
        9007,
        2**62,
        None,
    }
    assert (
        all_ids - set(get_output_ids("jaccard_join")) == {40, 41, 9006}
        and get_output_ids("jaccard_join").count(9007) == 2
    )
    assert sort_rows(results["decontamination"]) == sort_rows(
        docs.filter("doc_id IS DISTINCT FROM 42")
    )
    redacted = results["secret_scan"].filter("doc_id = 43").first()
    assert (
        redacted.text == f"{generate_text(200, 43)} [REDACTED] end"
        and redacted.n_chars == len(redacted.text)
    )
    assert (
        len(get_output_ids("secret_scan"))
        == results["best_fit_packing"].filter("piece = 0").count()
        == len(rows)
    )


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, corpus, name):
    assert (
        dict(STAGES)[name](
            spark, read_table(spark, corpus, "documents").limit(0), corpus
        ).collect()
        == []
    )
