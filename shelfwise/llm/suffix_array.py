"""Vectorized suffix array construction with the DC3 algorithm (Kärkkäinen and Sanders 2003)."""

import numpy as np

from shelfwise.llm.arrays import sliding_uint64_view


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of a sequence of non-negative integers: suffix offsets in lexicographic order."""
    length = len(symbols)
    if length < 2:
        return np.arange(length)
    text = np.concatenate((symbols.astype(np.int64) + 1, [0, 0, 0]))
    alphabet_size = int(text.max()) + 1
    radix = max(alphabet_size, length + 2)
    pairs = text[:-1] * alphabet_size + text[1:]
    if alphabet_size * alphabet_size * radix >= 1 << 63:
        _, pairs = _sort_and_rank(pairs)

    # Sort the triples at positions 1 and 2 modulo 3. The mod-1 group always ends in a padded triple, which acts as
    # a separator between the two groups when their concatenated ranks are sorted recursively.
    mod1 = np.arange(1, length + 1, 3)
    sample = np.concatenate((mod1, np.arange(2, length, 3)))
    order, triple_ranks = _sort_and_rank(pairs[sample] * radix + text[sample + 2])
    if triple_ranks[order[-1]] + 1 < len(sample):
        order = sort_suffixes(triple_ranks)
    sample, is_mod1 = sample[order], order < len(mod1)
    rank = np.zeros(length + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * radix + rank[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * radix + rank[starts + 2]

    # Merge in the mod-0 suffixes. After one or two symbols, both suffixes being compared reach ranked positions.
    mod0 = np.arange(0, length, 3)
    mod0 = mod0[np.argsort(one_symbol_key(mod0))]
    n_padded = int(mod1[-1] == length)
    sample = sample[n_padded:]
    is_mod1 = is_mod1[n_padded:]
    merge_positions = (
        np.arange(len(mod0))
        + np.searchsorted(one_symbol_key(sample[is_mod1]), one_symbol_key(mod0))
        + np.searchsorted(two_symbol_key(sample[~is_mod1]), two_symbol_key(mod0))
    )
    merged = np.full(length, -1)
    merged[merge_positions] = mod0
    merged[merged < 0] = sample
    return merged


def prefix_groups(data: np.ndarray, suffixes: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of each group of sorted suffixes that share their first ``width`` bytes.

    ``width`` must be at least 8, and every suffix must be at least ``width`` bytes long.
    """
    words = sliding_uint64_view(data)
    matching_idx = np.arange(1, len(suffixes))
    for offset in (*range(0, width - 8, 8), width - 8):
        is_equal = (
            words[suffixes[matching_idx] + offset]
            == words[suffixes[matching_idx - 1] + offset]
        )
        matching_idx = matching_idx[is_equal]
    is_group_start = np.ones(len(suffixes), bool)
    is_group_start[matching_idx] = False
    return np.flatnonzero(is_group_start)


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ranks = np.zeros(len(keys), np.int64)
    ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
    return order, ranks
