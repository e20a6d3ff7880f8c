"""Tests for the secret detection rules and the scan ledger. All credentials in this file are fake."""

import hashlib
import re

from shelfwise.llm import jobs
from shelfwise.llm.secret_ledger import SecretLedger
from shelfwise.llm.secret_rules import BASE_RULES, RULES, Rule
from tests.llm.corpora import create_docs_df, sort_rows, load_docs

HEX = "0123456789abcdef" * 2
AWS_ACCESS_KEY_ID = "AKIA" + "X" * 16
PRIVATE_KEY = (
    "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----"
)
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def collect_findings(ledger: SecretLedger, docs) -> list[tuple]:
    return sort_rows(
        (row.doc_id, list(map(tuple, row.findings)))
        for row in ledger.scan(docs).collect()
    )


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    ledger_dir = str(tmp_path / "ledger")
    history = [(1, f"a {HEX}"), (1, "a"), (2, f"a {HEX}")]
    extended_docs = create_docs_df(
        spark, [*history, (3, "a"), (3, f"pin 1234 {AWS_ACCESS_KEY_ID}")]
    )
    ledger = SecretLedger(spark, ledger_dir, BASE_RULES)
    assert ledger.scan(create_docs_df(spark, [])).collect() == []
    assert [
        ledger.catch_up(docs)
        for docs in (
            create_docs_df(spark, history),
            create_docs_df(spark, history),
            extended_docs,
        )
    ] == [6, 0, 3]

    updated_ledger = SecretLedger(
        spark,
        ledger_dir,
        (*BASE_RULES[:2], Rule("hex", "[0-9a-f]{40,}"), Rule("pin", r"pin \d+")),
    )
    assert updated_ledger.catch_up(extended_docs) == 6
    assert [
        row for row in collect_findings(updated_ledger, extended_docs) if row[1]
    ] == [(3, [("pin", 0, 8), ("access", 9, 29)])]
    assert ledger.catch_up(extended_docs) == 0
    assert [row[0] for row in collect_findings(ledger, extended_docs) if row[1]] == [
        1,
        2,
        3,
    ]


def test_redaction_removes_secrets_and_preserves_other_data(spark, tmp_path):
    docs = create_docs_df(
        spark,
        [
            (1, f'é token = "{HEX}" and {AWS_ACCESS_KEY_ID}'),
            (2, HEX),
            (3, None),
            (4, "clean"),
        ],
        "findings",
        "doc",
    )
    redacted = SecretLedger(spark, str(tmp_path / "ledger")).redact(docs)
    expected_texts = ['é [REDACTED]" and [REDACTED]', "[REDACTED]", None, "clean"]
    assert sort_rows(redacted) == [
        (id_, text, "mine", "mine") for id_, text in enumerate(expected_texts, 1)
    ]
    assert not any(
        list(rule.spans(text or "")) for rule in RULES for text in expected_texts
    )


def test_secret_findings_job_matches_regex_reference(spark, small):
    expected = []
    for doc_id, text in load_docs(small):
        matches = {
            "assign": [
                match
                for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
                if len(match[2]) >= 6
            ],
            "access": [
                match
                for match in re.finditer("AKIA[A-Z0-9]+", text)
                if len(match[0]) >= 20
            ],
            "hex": [
                match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
            ],
        }
        spans = sorted(
            ((rule, *match.span()) for rule in matches for match in matches[rule]),
            key=lambda span: span[1],
        )
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *map(len, matches.values()),
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert sort_rows(jobs.secret_findings(spark, small)) == sort_rows(expected)
