"""Binary vector quantization and Hamming-distance search using multi-index hashing."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallymark.llm.arrays import lengths_to_offsets, concat_ranges

CODE_BITS = 64

_ROTATION_STEPS = 30


class BinaryCoder(NamedTuple):
    """Binary encoder in which each bit records the side of a hyperplane through ``centre`` that a vector lies on."""

    centre: np.ndarray
    planes: np.ndarray

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each row as an unsigned 64-bit code."""
        return (
            np.packbits((vectors - self.centre) @ self.planes > 0, axis=1)
            .view(np.uint64)
            .ravel()
        )


def learn_coder(sample: np.ndarray) -> BinaryCoder:
    """Fit a coder using iterative quantization (ITQ; Gong and Lazebnik, 2011).

    The principal axes are rotated until the projected vectors lie near vertices of the binary hypercube.
    """
    centre = sample.mean(axis=0)
    centred = (sample - centre) / np.abs(sample).max()
    principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
    projected = centred @ principal_axes
    target = np.random.default_rng(0).standard_normal(
        (principal_axes.shape[1], CODE_BITS)
    )
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(target, full_matrices=False)
        rotation = u @ vt
        target = projected.T @ np.sign(projected @ rotation)
    return BinaryCoder(centre, principal_axes @ rotation)


class MultiIndex:
    """Index that splits codes into substrings, each with a lookup table from substring value to row indices.

    Two codes that differ in at most ``r`` bits differ in at most ``r // m`` bits of one of their ``m`` substrings
    (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
    """

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        # Substrings of about log2(rows) bits give about one row per bucket.
        num_substrings = math.ceil(CODE_BITS / min(max(len(codes).bit_length(), 8), 16))
        self._tables = [
            _SubstringTable(codes, int(bits[0]), len(bits))
            for bits in np.array_split(range(CODE_BITS), num_substrings)
        ]

    def rings(self, code: np.uint64) -> Iterator[np.ndarray]:
        """Yield the row indices at Hamming distance 0 from ``code``, then those at distance 1, and so on.

        Each radius needs just one more probe: tables are probed round-robin, with one more bit flipped each round.
        """
        is_seen = np.zeros(len(self._codes), bool)
        candidates = np.empty(0, np.int64)
        distances = np.empty(0, np.uint8)
        for radius in range(CODE_BITS + 1):
            num_flips, table_index = divmod(radius, len(self._tables))
            matches = self._tables[table_index].probe(code, num_flips)
            matches = matches[~is_seen[matches]]
            is_seen[matches] = True
            candidates = np.concatenate([candidates, matches])
            distances = np.concatenate(
                [distances, np.bitwise_count(self._codes[matches] ^ code)]
            )
            yield candidates[distances == radius]


class _SubstringTable:
    def __init__(self, codes: np.ndarray, shift: int, width: int):
        self._shift, self._mask = shift, (1 << width) - 1
        substrings = (codes >> shift & self._mask).astype(np.uint16)
        possible_values = np.arange(1 << width)
        self._rows = np.argsort(substrings, kind="stable")
        self._sizes = np.bincount(substrings, minlength=1 << width)
        self._starts = lengths_to_offsets(self._sizes)
        self._flips = [
            np.flatnonzero(np.bitwise_count(possible_values) == bits)
            for bits in range(width + 1)
        ]

    def probe(self, code: np.uint64, num_flips: int) -> np.ndarray:
        """Return the indices of rows whose substring differs from that of ``code`` in exactly ``num_flips`` bits."""
        buckets = self._flips[num_flips] ^ (int(code) >> self._shift & self._mask)
        return self._rows[concat_ranges(self._starts[buckets], self._sizes[buckets])]
