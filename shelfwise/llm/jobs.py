"""Jobs that apply each corpus operator to a full table in a data directory and return a compact per-row report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    transform,
)

from shelfwise.llm.decontamination import find_contamination
from shelfwise.llm.jaccard_join import find_near_duplicate_clusters
from shelfwise.llm.quality import fit_quality_model, score_quality
from shelfwise.llm.resharding import ShardedCorpus
from shelfwise.llm.secret_ledger import SecretLedger
from shelfwise.llm.secret_rules import BASE_RULES
from shelfwise.llm.slack_packing import split_into_pieces, pack_min_slack
from shelfwise.llm.staging import text_bytes
from shelfwise.llm.substring_dedup import remove_repeated_substrings
from shelfwise.llm.tables import read_table, tokenizer_file
from shelfwise.llm.token_counts import count_tokens
from shelfwise.llm.token_matrices import (
    MatrixFormat,
    unpack_segments,
    write_token_matrices,
)
from shelfwise.llm.url_filter import classify_urls
from shelfwise.sources.catalog import table_path
from shelfwise.sources.scratch import new_scratch_path

__all__ = [
    "balanced_shards",
    "benchmark_contamination",
    "jaccard_components",
    "least_slack_packing",
    "quality_verdicts",
    "secret_findings",
    "substring_dedup",
    "token_counts",
    "token_matrix_segments",
    "url_verdicts",
]

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1

SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on the labelled documents and return each document's metrics, score and filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_score", "quality_tier"
    )


def substring_dedup(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 50
) -> DataFrame:
    """Remove substrings that occur in an earlier document; report the bytes removed and a digest of the remainder."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=min_bytes
    )
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for a few substituted words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text", "overlap_spans"
    )


def token_matrix_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = 2048,
    target: str | None = None,
) -> DataFrame:
    """Write the corpus as packed token matrices and return each written segment with a checksum of its token ids."""
    tokenizer = tokenizer_file(BYTE_TOKENIZER)
    layout = MatrixFormat.for_tokenizer(tokenizer, capacity)
    docs = read_table(spark, data_dir, "documents")
    sequences = write_token_matrices(
        docs, tokenizer, target or new_scratch_path(spark, "matrices"), layout
    )
    return unpack_segments(sequences, layout).select(
        "doc_id",
        floor(col("start") / capacity).cast("int").alias("piece"),
        "start",
        "length",
        layout.checksum("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def jaccard_components(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 4,
    threshold: float = 0.85,
) -> DataFrame:
    """Label each document with the minimum id in its connected component of near duplicates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_near_duplicate_clusters(
        docs, shingle_words=shingle_words, threshold=threshold
    ).drop("text")


def least_slack_packing(
    spark: SparkSession, data_dir: str, *, capacity: int = 4096
) -> DataFrame:
    """Pack documents into as few training sequences as possible, splitting only those that exceed ``capacity``."""
    pieces = checksummed_pieces(read_table(spark, data_dir, "documents"), capacity)
    return pack_min_slack(pieces.drop("ids"), capacity)


def checksummed_pieces(docs: DataFrame, capacity: int) -> DataFrame:
    """Split documents into pieces using the word tokenizer, with four-byte ``ids`` and an ``ids_crc32`` checksum."""
    tokenizer = tokenizer_file(WORD_TOKENIZER)
    layout = MatrixFormat(capacity, WORD_END_ID, id_bytes=4)
    return split_into_pieces(docs, tokenizer, layout).withColumn(
        "ids_crc32", layout.checksum("ids")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, *, n_shards: int = 40, target: str | None = None
) -> DataFrame:
    """Reshard the table's files into shards of roughly equal byte size and return each document's new location.

    Assignment is by size rather than id, so ``grown_shard`` (the assignment with one more shard) cannot be predicted.
    """
    corpus = ShardedCorpus.of_table(spark, table_path(data_dir, "documents"))
    resharded = corpus.reshard(
        corpus.equal_capacities(n_shards), target or new_scratch_path(spark, "shards")
    )
    return resharded.read().select(
        "doc_id",
        "size",
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(spark: SparkSession, data_dir: str, *, limit: int = 1024) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the model's context length."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file(BYTE_TOKENIZER), limit=limit).drop("text")


def secret_findings(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """List each document's secrets as kind:start:end. Pass a previous run's ``ledger`` to scan incrementally."""
    docs = read_table(spark, data_dir, "documents")
    scanned = SecretLedger(spark, ledger or new_scratch_path(spark, "ledger")).scan(
        docs
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings("findings").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to keywords in its URL."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "n_strict",
        "n_soft",
        "soft_weight",
    )
