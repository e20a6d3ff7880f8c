"""Vectorised byte-pair encoding (BPE) for plain words.

Most distinct chunks in a corpus are a space followed by a few letters. A per-byte lookup table replaces their
normalisation and pre-tokenization, and vectorised merging is several times faster than encoding them individually.
"""

import json
import re
import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfwise.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)
from shelfwise.llm.blocks import TextBlock

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = f"^ ?[{_LETTERS}]+$"
_MAX_WORD_BYTES = 64
_DROPPED = -1

# Batch size in bytes, chosen so that the working arrays fit in the CPU cache.
_CACHE_BYTES = 1 << 16


class PlainWords:
    """Byte-level BPE encoder for chunks of Latin letters with an optional leading space."""

    def __init__(self, tokenizer: Tokenizer, model: dict):
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._inner, self._last = np.full((2, 256), _DROPPED, np.int32)
        for letter in _LETTERS:
            for byte, symbol in zip(
                letter.encode(), _initial_symbols(tokenizer, letter)
            ):
                self._inner[byte], self._last[byte] = (
                    vocabulary[symbol],
                    vocabulary[symbol + suffix],
                )
        self._inner[ord(" ")] = vocabulary.get(
            _initial_symbols(tokenizer, " a")[:-1], _DROPPED
        )

        merges = np.array(
            [
                [vocabulary[token] for token in (*pair, "".join(pair))]
                for pair in model["merges"]
            ]
        )
        self._pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._merged = merges[:, 2]

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "PlainWords | None":
        """Build an encoder and validate it against the tokenizer, using every letter in every word position.

        Return None if the tokenizer is unsupported or the token ids differ.
        """
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = (token["content"] for token in config["added_tokens"])
        is_byte_level = model["type"] == "BPE" and '"ByteLevel"' in json.dumps(
            config["pre_tokenizer"]
        )
        if (
            not is_byte_level
            or model["continuing_subword_prefix"]
            or any(re.match(_PLAIN_WORD_PATTERN, token) for token in added_tokens)
        ):
            return None
        samples = [
            template.format(letter)
            for letter in _LETTERS
            for template in ("{}", " {}nother", " the{}", "in{}ing")
        ]
        expected = [
            np.array(
                tokenizer.encode(word, add_special_tokens=False).ids, "<u4"
            ).tobytes()
            for word in samples
        ]
        encoder = cls(tokenizer, model)
        return (
            encoder
            if encoder.encode(pa.array(samples)).to_pylist() == expected
            else None
        )

    @staticmethod
    def among(chunks: pa.Array) -> np.ndarray:
        """Return a boolean mask of the chunks that are plain words."""
        is_short = pc.less_equal(pc.binary_length(chunks), _MAX_WORD_BYTES)
        is_plain = pc.and_(
            is_short,
            pc.match_substring_regex(chunks.view(pa.string()), _PLAIN_WORD_PATTERN),
        )
        return is_plain.to_numpy(zero_copy_only=False)

    def encode(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as little-endian 32-bit integers."""
        return pa.concat_arrays(
            [self._merge(block) for _, block in TextBlock.of(words).parts(_CACHE_BYTES)]
        )

    def _merge(self, block: TextBlock) -> pa.Array:
        """Repeatedly merge the lowest-rank pair in each unfinished word, taking the leftmost on ties."""
        symbols = self._inner[block.data]
        word_ids = parent_indices(np.diff(block.bounds)).astype(np.int32)
        symbols[block.bounds[1:] - 1] = self._last[block.data[block.bounds[1:] - 1]]
        symbols, word_ids = symbols[symbols != _DROPPED], word_ids[symbols != _DROPPED]
        ranks = np.zeros(len(symbols), np.int64)
        is_stale = np.ones(len(symbols), bool)
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            starts, sizes = find_runs(word_ids)
            stale_idx = np.flatnonzero(is_stale[:-1])
            pair_ranks = self._pairs.get_indexer(
                symbols[stale_idx].astype(np.int64) << 32 | symbols[stale_idx + 1]
            )
            ranks[stale_idx] = np.where(pair_ranks < 0, len(self._pairs), pair_ranks)
            ranks[starts + sizes - 1] = len(self._pairs)

            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), starts
            )
            can_merge = best_pairs >> 32 < len(self._pairs)
            left_idx = best_pairs[can_merge] & 0xFFFFFFFF
            is_active = np.repeat(can_merge, sizes)
            finished_idx = np.flatnonzero(~is_active)
            finished.append((symbols[finished_idx], word_ids[finished_idx]))

            symbols[left_idx], is_active[left_idx + 1], is_stale[:] = (
                self._merged[ranks[left_idx]],
                False,
                False,
            )
            is_stale[left_idx] = is_stale[left_idx - 1] = True
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            word_ids = word_ids[active_idx]
            ranks = ranks[active_idx]
            is_stale = is_stale[active_idx]
        symbols, word_ids = map(np.concatenate, zip(*finished))
        token_ids = symbols[np.argsort(word_ids, kind="stable")].astype("<u4")
        return binary_array(
            token_ids, lengths_to_offsets(np.bincount(word_ids, minlength=len(block)))
        )


def _initial_symbols(tokenizer: Tokenizer, text: str) -> str:
    """Return the normalised, pre-tokenized symbols for ``text``, before any BPE merges."""
    normalized = (
        text
        if tokenizer.normalizer is None
        else tokenizer.normalizer.normalize_str(text)
    )
    return "".join(
        word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    )
