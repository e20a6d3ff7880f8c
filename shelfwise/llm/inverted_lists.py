"""Compute exact set overlaps within one tile of the Jaccard join using an inverted index."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges


def is_similar(overlap, size, other_size, threshold: Fraction):
    """Check whether Jaccard similarity meets the threshold, using integer arithmetic. Accepts columns or arrays."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


class Tile:
    """An inverted index over sets, each with a ``key``, a ``size`` and ``shared`` shingles.

    Every set flagged ``probes`` (the probe side) is compared with every set flagged ``is_listed`` (the indexed side).
    """

    def __init__(self, batch: pa.RecordBatch):
        self._keys, self._sizes, is_probe, self._is_listed = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("key", "size", "probes", "is_listed")
        )
        lengths = pc.list_value_length(batch["shared"]).to_numpy()
        self._probes = np.flatnonzero(is_probe)
        self._bounds = lengths_to_offsets(lengths)
        set_ids = parent_indices(lengths)
        vocabulary, self._shingles = np.unique(
            batch["shared"].flatten().to_numpy(), return_inverse=True
        )
        is_indexed = self._is_listed[set_ids]
        self._entries = set_ids[is_indexed][np.argsort(self._shingles[is_indexed])]
        self._list_lengths = np.bincount(
            self._shingles[is_indexed], minlength=len(vocabulary)
        )
        self._list_starts = lengths_to_offsets(self._list_lengths)

    def spanning_links(self, threshold: Fraction) -> pa.RecordBatch:
        """Return at most one edge per set, from its key ``a`` to its component's representative ``b`` in this tile."""
        roots = np.arange(len(self._keys))
        for probe in self._probes:
            if (roots[self._is_listed] != roots[probe]).any():
                to_merge = np.zeros(len(roots), bool)
                to_merge[
                    roots[
                        is_similar(
                            self._overlaps(probe),
                            self._sizes,
                            self._sizes[probe],
                            threshold,
                        )
                    ]
                ] = True
                roots[to_merge[roots]] = roots[probe]
        is_non_root = roots != np.arange(len(roots))
        return pa.record_batch(
            {"a": self._keys[is_non_root], "b": self._keys[roots[is_non_root]]}
        )

    def all_links(self, threshold: Fraction) -> pa.RecordBatch:
        """Return all similar pairs, excluding self-pairs, as smaller key ``a``, larger key ``b`` and ``similarity``."""
        overlaps = np.array([self._overlaps(probe) for probe in self._probes]).reshape(
            -1, len(self._keys)
        )
        rows, cols = np.nonzero(
            is_similar(
                overlaps, self._sizes, self._sizes[self._probes, None], threshold
            )
        )
        pairs = np.stack((self._probes[rows], cols))
        overlap = overlaps[rows, cols]
        a, b = np.sort(self._keys[pairs], axis=0)
        similarity = overlap / (self._sizes[pairs].sum(axis=0) - overlap)
        return pa.record_batch({"a": a, "b": b, "similarity": similarity}).filter(
            a != b
        )

    def _overlaps(self, probe: int) -> np.ndarray:
        probe_shingles = self._shingles[self._bounds[probe] : self._bounds[probe + 1]]
        postings = self._entries[
            concat_ranges(
                self._list_starts[probe_shingles], self._list_lengths[probe_shingles]
            )
        ]
        return np.bincount(postings, minlength=len(self._keys))
