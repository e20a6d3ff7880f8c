"""Incrementally scan every document version for secrets without rescanning identical content.

A *blob* is a text addressed by its SHA-256 digest. For each blob, a ledger records the rule versions applied and their
match offsets. It stores no text, so it contains no secrets. Each run scans only the (blob, rule version) pairs missing
from the ledger and joins the findings back to all rows that contain the blob.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.llm.blocks import sanitize_text
from shelfwise.llm.secret_rules import RULES, Rule
from shelfwise.llm.staging import (
    join_text_results,
    content_digest,
    stage_to_checkpoint,
    text_bytes,
    unnest_doc,
)
from shelfwise.operators.skew import is_broadcastable
from shelfwise.sources import files

REDACTED = "[REDACTED]"

_FINDINGS_TYPE = "array<struct<kind:string,start:int,end:int>>"
_LEDGER_SCHEMA = "digest binary, scanned array<string>, matches array<struct<version:string,start:int,end:int>>"


@dataclass(frozen=True)
class SecretLedger:
    """An append-only Parquet ledger. An interrupted run leaves only complete entries, and the next run resumes."""

    spark: SparkSession
    folder: str
    rules: Sequence[Rule] = RULES

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add ``findings``: each secret's ``kind``, ``start`` and ``end`` in code points, sorted by start, then rule.

        Only ``text`` is required; paths, commits and ids pass through unchanged, even if null or duplicated.
        Null and empty texts have no findings. Spans of different kinds may overlap.
        """
        self.catch_up(docs)
        return unnest_doc(
            join_text_results(docs, self._findings()),
            findings=_findings_or_empty(col("findings")),
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each secret or group of overlapping secrets with ``REDACTED``, preserving all rows and columns."""
        self.catch_up(docs)
        joined = join_text_results(docs, self._findings())
        text = col("doc.text")
        findings = col("findings")
        text_to_redact = when(findings.isNotNull(), make_valid_utf8(text))
        redacted_text = coalesce(
            arrow_udf(_redact, "string")(text_to_redact, findings), text
        )
        return joined.select(
            col("doc").withField("text", redacted_text).alias("doc")
        ).select("doc.*")

    def catch_up(self, docs: DataFrame) -> int:
        """Scan and record the (blob, rule version) pairs missing from the ledger, and return their count."""
        blobs = docs.select(
            content_digest(text_bytes()).alias("digest"), sanitize_text().alias("text")
        )
        rule_versions = array(*(lit(rule.version) for rule in self.rules)).cast(
            "array<string>"
        )
        scanned = (
            self.entries()
            .groupBy("digest")
            .agg(flatten(collect_set("scanned")).alias("scanned"))
        )
        pending = blobs.select("digest").distinct().join(scanned, "digest", "left")
        pending = pending.select(
            "digest",
            coalesce(array_except(rule_versions, "scanned"), rule_versions).alias(
                "unseen"
            ),
        )
        pending = stage_to_checkpoint(pending.where(size("unseen") > 0), "pending")
        n_pairs = pending.agg(F.sum(size("unseen"))).first()[0] or 0
        if n_pairs:
            # When few blobs are pending, a broadcast semi join avoids shuffling texts that were already scanned.
            if is_broadcastable(pending):
                blobs = blobs.join(broadcast(pending), "digest", "left_semi")
            pending_blobs = blobs.dropDuplicates(["digest"]).join(pending, "digest")
            _scan_blobs(pending_blobs, self.rules).write.parquet(
                self.folder, mode="append"
            )
        return n_pairs

    def entries(self) -> DataFrame:
        """Read the ledger: one row per blob and run, with ``digest``, ``scanned`` rule versions and ``matches``."""
        paths = [self.folder] if files.exists(self.spark, self.folder) else []
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)

    def _findings(self) -> DataFrame:
        """Return findings for blobs that match the current rules, deduplicating entries from concurrent runs."""
        rule_versions = array(*(lit(rule.version) for rule in self.rules)).cast(
            "array<string>"
        )
        kinds = array(*(lit(rule.kind) for rule in self.rules)).cast("array<string>")
        matches = self.entries().select("digest", inline("matches"))
        matches = matches.withColumn(
            "rule", array_position(rule_versions, col("version")).cast("int")
        ).where("rule > 0")
        findings = transform(
            sort_array(collect_set(struct("start", "rule", "end"))),
            lambda match: struct(
                element_at(kinds, match["rule"]), match["start"], match["end"]
            ),
        )
        return stage_to_checkpoint(
            matches.groupBy("digest").agg(
                findings.cast(_FINDINGS_TYPE).alias("findings")
            ),
            "findings",
        )


def _findings_or_empty(findings: Column) -> Column:
    return coalesce(findings, array().cast(_FINDINGS_TYPE))


def _scan_blobs(pending_blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rule_by_version = {rule.version: rule for rule in rules}
    schema = to_arrow_schema(StructType.fromDDL(_LEDGER_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [
                [
                    (version, *span)
                    for version in versions
                    for span in rule_by_version[version].spans(text)
                ]
                for text, versions in zip(
                    map(pa.StringScalar.as_py, batch["text"]),
                    batch["unseen"].to_pylist(),
                )
            ]
            yield pa.record_batch(
                [batch["digest"], batch["unseen"], pa.array(matches, schema.types[2])],
                schema,
            )

    return pending_blobs.mapInArrow(scan_batches, _LEDGER_SCHEMA)


def _redact(texts: pa.Array, findings: pa.Array) -> pa.Array:
    def redact_spans(text: str, spans: list[dict]) -> str:
        segments, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                segments.append(text[cursor : span["start"]])
            cursor = max(cursor, span["end"])
        return REDACTED.join([*segments, text[cursor:]])

    pairs = zip(texts.to_pylist(), findings.to_pylist())
    return pa.array(
        [None if text is None else redact_spans(text, spans) for text, spans in pairs],
        pa.string(),
    )
