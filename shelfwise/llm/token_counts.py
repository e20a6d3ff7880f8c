"""BPE token counting using a heap and a linked list, without materializing token ids."""

import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from shelfwise.llm.blocks import TextBlock, with_text_metrics
from shelfwise.llm.tokenizing import (
    BLOCK_BYTES,
    Chunks,
    ChunkCache,
    WorkerSingleton,
    supports_chunking,
)

# With any of these options set, BPE merges alone would not reproduce the tokenizer's output.
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, limit: int = 1024
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, which is true if ``n_tokens`` exceeds ``limit``.

    ``tokenizer_path`` must be a byte-level BPE file from the ``tokenizers`` library, and counts match that library's.
    No special tokens are added, but one that appears literally in a text counts as one token. Null and empty texts
    have zero tokens. Rows are processed independently, in a single pass with no shuffle.
    """
    _require_byte_level(json.loads(Path(tokenizer_path).read_text("utf-8")))
    counter = WorkerSingleton(docs.sparkSession, tokenizer_path, TokenCounter)

    def compute_metrics(block: TextBlock) -> list[np.ndarray]:
        return [np.diff(block.bounds), counter.get().count(block)]

    docs_with_counts = with_text_metrics(
        docs, compute_metrics, "n_bytes bigint, n_tokens bigint", BLOCK_BYTES
    )
    return docs_with_counts.withColumn("over_limit", col("n_tokens") > limit)


def count_bpe_tokens(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE tokens in a word. The lowest-ranked adjacent pair merges first, with ties broken left to right."""
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing empty symbol is a sentinel for both ends of the linked list and never merges.
    symbols = [*word, ""]
    next_idx = list(range(1, len(symbols) + 1))
    prev_idx = list(range(-1, len(word)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_node = prev_idx[left]
        next_node = next_idx[right]
        next_idx[left], prev_idx[next_node] = next_node, left
        n_merges += 1
        if (rank := get_rank((symbols[prev_node], merged))) is not None:
            heappush(heap, (rank, prev_node))
        if (rank := get_rank((merged, symbols[next_node]))) is not None:
            heappush(heap, (rank, left))
    return len(word) - n_merges


class TokenCounter:
    """Counts tokens for a tokenizer definition. ``tokenizers`` only pre-tokenizes; BPE merges are applied here."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self._added_token = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._split_words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._at_words = supports_chunking(tokenizer)
        self._memo = ChunkCache(self._count_chunks, pa.int64())

    def count(self, block: TextBlock) -> np.ndarray:
        """Return the token count of each text in a block."""
        chunks = Chunks.of(block, self._at_words)
        return chunks.sums(self._memo.results(chunks.distinct).to_numpy())

    def _count_chunks(self, chunks: pa.Array) -> pa.Array:
        return pa.array(
            map(
                self._count_text,
                chunks.cast(pa.string()).to_numpy(zero_copy_only=False),
            ),
            pa.int64(),
        )

    def _count_text(self, text: str) -> int:
        segments = self._added_token.split(text)
        n_tokens = len(segments) - 1
        for segment in segments:
            for word, _ in self._split_words(segment):
                n_tokens += count_bpe_tokens(word, self._ranks)
        return n_tokens


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_unsupported_options = (
        config["normalizer"]
        or any(model.get(name) for name in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token[name]
            for token in config["added_tokens"]
            for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        )
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or has_unsupported_options
    ):
        raise ValueError("token counting needs a plain byte-level BPE tokenizer")
