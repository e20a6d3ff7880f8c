"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve the input columns, regardless of their names. Texts are never truncated, null ids are allowed and sort last,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfwise.llm.decontamination import drop_contaminated
from shelfwise.llm.jaccard_join import drop_near_duplicates
from shelfwise.llm.jobs import checksummed_pieces
from shelfwise.llm.quality import fit_quality_model, drop_low_quality
from shelfwise.llm.secret_ledger import SecretLedger
from shelfwise.llm.slack_packing import pack_min_slack
from shelfwise.llm.staging import stage_to_checkpoint
from shelfwise.llm.tables import read_table
from shelfwise.sources.scratch import new_scratch_path

SEQUENCE_TOKENS = 4096


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristic rules or by a model trained on the labelled documents in ``sf_dir``.

    Null, empty and very short texts are dropped. Scores at the threshold pass, and duplicate rows get the same result.
    """
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    The similarity threshold is inclusive. Duplicate rows collapse to one, and texts with no words are kept once per id.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null texts, empty texts and clean duplicates are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and recompute ``n_chars``. No rows are dropped, and null texts remain null."""
    redacted = SecretLedger(spark, new_scratch_path(spark, "ledger")).redact(docs)
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token training sequences: one row per chunk, with its position and token ``ids``.

    Only documents longer than a sequence are split. A null or empty text becomes a single end token, and duplicate
    rows are packed separately.
    """
    packed = pack_min_slack(checksummed_pieces(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage_to_checkpoint(stage_fn(spark, docs, sf_dir), name)
    return docs
