"""A quality filter: logistic regression on hashed word and character n-grams, with calibrated probabilities."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, struct, when, xxhash64

from shelfwise.llm.arrays import parent_indices, find_runs, window_hashes
from shelfwise.llm.blocks import TextBlock, sanitize_text, with_text_metrics
from shelfwise.llm.staging import stage_to_checkpoint
from shelfwise.llm.text_rules import COUNTS_SCHEMA, fails_heuristic_rules, text_counts

WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 3)
FEATURE_BITS = 18

_BLOCK_BYTES = 1 << 18
_CALIBRATION_FOLDS = 5
_EXAMPLES_PER_TASK = 2_500
_INITIAL_LEARNING_RATE = 2.0
_INTERCEPT_INDEX = 1 << FEATURE_BITS


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model where the probability of good quality is ``sigmoid(weights . features + intercept)``."""

    weights: np.ndarray
    intercept: float

    def log_odds(
        self, block: TextBlock, words: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Return the logit for each text in a block."""
        rows, feature_ids, values = ngram_features(block, words, n_words)
        return (
            np.bincount(rows, self.weights[feature_ids] * values, len(block))
            + self.intercept
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    epochs: int = 15,
    seed: int = 0,
) -> QualityModel:
    """Train a model on the documents labelled good (1) or bad (0) in ``labels`` (``doc_id``, ``quality``).

    Up to ``max_examples`` labelled ids are sampled by hashing the id with ``seed``. 80% are used for training and
    the rest for calibration by Platt scaling. Null, conflicting and unmatched labels are ignored, and an id with
    several texts uses the lexicographically smallest. If either class is missing, no classifier can be trained and
    every text is scored with the smoothed positive rate, which is 0.5 if there are no examples.
    """
    examples = _sample_examples(docs, labels, max_examples, seed)
    counts = {
        (row.held_out, row.label): row["count"]
        for row in examples.groupBy("held_out", "label").count().collect()
    }
    n_negative, n_positive = (
        counts.get((False, label), 0) + counts.get((True, label), 0) for label in (0, 1)
    )
    if not (n_negative and n_positive):
        return QualityModel(
            np.zeros(1 << FEATURE_BITS, np.float32),
            math.log((n_positive + 1) / (n_negative + 1)),
        )

    # With few examples, a split may be missing a class. In that case, train and calibrate on all examples.
    can_split = len(counts) == 4
    train, held_out = (
        examples.filter(col("held_out") == is_held_out) if can_split else examples
        for is_held_out in (False, True)
    )
    base_model = _fit_regression(
        train, math.ceil((n_negative + n_positive) / _EXAMPLES_PER_TASK), epochs, seed
    )
    scored = with_text_metrics(
        held_out,
        lambda block: [base_model.log_odds(block, *block.words())],
        "score double",
    )
    scores = scored.select("score", "label").toArrow()
    slope, offset = platt_scaling(
        scores["score"].to_numpy(), scores["label"].to_numpy()
    )
    return QualityModel(
        base_model.weights * np.float32(slope), base_model.intercept * slope + offset
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    keep_from: float = 0.5,
    high_from: float = 0.9,
) -> DataFrame:
    """Add the ``text_rules`` counts, ``quality_score``, ``quality_tier``, ``base_failed`` and ``kept``.

    The score is the predicted probability. The tier is ``high``, ``medium`` or ``low``, with inclusive lower
    bounds. A document is kept if it passes the heuristic rules and is not ``low``. Null and empty texts have
    counts of 0 and fail the heuristic rules. Rows are scored independently, in one pass without a shuffle.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    intercept = model.intercept

    def compute_metrics(block: TextBlock) -> list[np.ndarray]:
        words = block.words()
        return [
            *text_counts(block, *words),
            _sigmoid(QualityModel(weights.value, intercept).log_odds(block, *words)),
        ]

    score = col("quality_score")
    return with_text_metrics(
        docs, compute_metrics, f"{COUNTS_SCHEMA}, quality_score double", _BLOCK_BYTES
    ).withColumns(
        {
            "quality_tier": when(score < keep_from, "low")
            .when(score < high_from, "medium")
            .otherwise("high"),
            "base_failed": fails_heuristic_rules(),
            "kept": ~fails_heuristic_rules() & (score >= keep_from),
        }
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, *, keep_from: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as ``kept``, with their columns unchanged."""
    wrapped = docs.select(struct("*").alias("doc"), "text")
    return (
        score_quality(wrapped, model, keep_from=keep_from)
        .filter("kept")
        .select("doc.*")
    )


def ngram_features(
    block: TextBlock, words: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return log-scaled n-gram counts, L2-normalised per row, as a sparse matrix in (row, feature, value) form."""
    characters = np.frombuffer(
        block.data.tobytes().decode().encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    n_characters = np.diff(block.bounds) - block.count(
        np.flatnonzero(block.data & np.uint8(0xC0) == 0x80)
    )
    index_dtype = np.min_scalar_type(len(block) << FEATURE_BITS)
    flat_indices = []
    for tokens, n_tokens, widths in (
        (words, n_words, WORD_NGRAMS),
        (characters, n_characters, CHARACTER_NGRAMS),
    ):
        row_bits = parent_indices(n_tokens).astype(index_dtype) << FEATURE_BITS
        for width in widths:
            feature_ids = (
                window_hashes(tokens, width) >> np.uint64(64 - FEATURE_BITS)
            ).astype(index_dtype)
            start_row_bits = row_bits[: len(feature_ids)]
            flat_indices.append(
                (start_row_bits | feature_ids)[start_row_bits == row_bits[width - 1 :]]
            )
    flat_indices = np.sort(np.concatenate(flat_indices))
    run_starts, counts = find_runs(flat_indices)
    flat_indices = flat_indices[run_starts].astype(np.int64)
    rows = flat_indices >> FEATURE_BITS
    values = 1 + np.log(counts)
    norms = np.sqrt(np.bincount(rows, values * values, len(block)))
    return rows, flat_indices & ((1 << FEATURE_BITS) - 1), values / norms[rows]


def platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to log odds (Platt 1999), using Newton's method with step halving."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    inputs = np.column_stack((scores, np.ones(len(scores))))

    def loss(params: np.ndarray) -> float:
        log_odds = inputs @ params
        return np.sum(np.logaddexp(0, log_odds) - targets * log_odds)

    params, improvement = np.zeros(2), np.inf
    while improvement > 1e-10:
        probs = _sigmoid(inputs @ params)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        best_params = min(
            (params + step / 2**halvings for halvings in range(20)), key=loss
        )
        params, improvement = best_params, loss(params) - loss(best_params)
    return float(params[0]), float(params[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    id_hash = xxhash64("doc_id", lit(seed))
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return stage_to_checkpoint(
        examples.withColumn("held_out", pmod(id_hash, lit(_CALIBRATION_FOLDS)) == 0),
        "examples",
    )


def _fit_regression(
    examples: DataFrame, n_partitions: int, epochs: int, seed: int
) -> QualityModel:
    """Train one model per partition in parallel and average the weights (Zinkevich et al. 2010)."""

    def fit_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("doc_id")
        weights = _run_sgd(
            TextBlock.of(partition["text"].combine_chunks()),
            partition["label"].to_numpy(),
            epochs,
            seed,
        )
        feature_ids = np.flatnonzero(weights)
        return pa.table(
            {"slot": feature_ids, "weight": weights[feature_ids] / n_partitions}
        )

    partition_id = pmod(F.hash("doc_id"), lit(n_partitions))
    grouped = (
        examples.withColumn("part", partition_id)
        .repartitionById(n_partitions, "part")
        .groupBy("part")
    )
    sums = (
        grouped.applyInArrow(fit_partition, "slot bigint, weight double")
        .groupBy("slot")
        .sum("weight")
        .toArrow()
    )
    weights = np.zeros(_INTERCEPT_INDEX + 1, np.float32)
    weights[sums[0].to_numpy()] = sums[1].to_numpy()
    return QualityModel(weights[:_INTERCEPT_INDEX], float(weights[_INTERCEPT_INDEX]))


def _run_sgd(
    texts: TextBlock, labels: np.ndarray, epochs: int, seed: int
) -> np.ndarray:
    """Minimise the logistic loss by stochastic gradient descent, decaying the learning rate linearly to zero."""
    features = []
    for _, block in texts.parts(_BLOCK_BYTES):
        rows, feature_ids, values = ngram_features(block, *block.words())
        for start, end in pairwise(np.searchsorted(rows, np.arange(len(block) + 1))):
            features.append(
                (
                    np.append(feature_ids[start:end], _INTERCEPT_INDEX),
                    np.append(values[start:end], 1),
                )
            )
    rng = np.random.default_rng(seed)
    sample_order = np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])
    weights = np.zeros(_INTERCEPT_INDEX + 1)
    for idx, learning_rate in zip(
        sample_order,
        np.linspace(_INITIAL_LEARNING_RATE, 0, len(sample_order), endpoint=False),
    ):
        feature_ids, values = features[idx]
        weights[feature_ids] += (
            learning_rate
            * (labels[idx] - _sigmoid(np.sum(weights[feature_ids] * values)))
            * values
        )
    return weights
