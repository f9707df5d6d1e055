"""Bin packing on a histogram of lengths: Martello and Toth's dominance reduction, then best fit decreasing.

Pieces of equal length are interchangeable, so the plan records only how many sequences hold each combination of
lengths. Plan size and planning time are bounded by the capacity, regardless of the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np

# A dominating set has at most three pieces, and the dominance test checks whether a fourth would fit.
_MAX_RELEVANT_COPIES = 4


class PackingPattern(NamedTuple):
    """A sequence layout, given as ``runs`` of ``(length, copies)``, and the number of ``sequences`` that use it."""

    sequences: int
    runs: tuple[tuple[int, int], ...]


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return the patterns guaranteed to be part of some optimal packing, and a histogram of the remaining pieces.

    A set of pieces dominates another if the other can be split into groups that each fit in place of one of its
    pieces. A set that dominates every feasible set with the same first piece can be fixed without losing optimality
    (Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem", 1990).
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns, previous_count = [], -1
    while len(fixed_patterns) > previous_count:
        previous_count = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (
                dominating_set := _find_dominating_set(counts, length, capacity)
            ):
                # Removing pieces only eliminates alternatives, so the set stays dominant until its pieces run out.
                runs = tuple(Counter(dominating_set).items())
                num_sequences = int(
                    min(counts[piece_length] // copies for piece_length, copies in runs)
                )
                np.subtract.at(counts, dominating_set, num_sequences)
                fixed_patterns.append(PackingPattern(num_sequences, runs))
    return fixed_patterns, {
        int(length): int(counts[length]) for length in np.flatnonzero(counts)
    }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place each piece, longest first, where it leaves the least free space. Identical sequences are filled in bulk."""
    get_free_space = itemgetter(0)
    bins = [(capacity, PackingPattern(sum(histogram.values()), ()))]
    for length, num_remaining in sorted(histogram.items(), reverse=True):
        while num_remaining:
            free_space, best_fit = bins.pop(
                bisect_left(bins, length, key=get_free_space)
            )
            copies = min(free_space // length, num_remaining)
            num_filled = min(best_fit.sequences, num_remaining // copies)
            insort(
                bins,
                (
                    free_space - copies * length,
                    PackingPattern(num_filled, (*best_fit.runs, (length, copies))),
                ),
                key=get_free_space,
            )
            if num_filled < best_fit.sequences:
                insort(
                    bins,
                    (
                        free_space,
                        PackingPattern(best_fit.sequences - num_filled, best_fit.runs),
                    ),
                    key=get_free_space,
                )
            num_remaining -= num_filled * copies
    return [pattern for _, pattern in bins if pattern.runs]


def _find_dominating_set(
    counts: np.ndarray, length: int, capacity: int
) -> list[int] | None:
    """Return up to three piece lengths that dominate every feasible set containing a piece of ``length``, or None."""
    free_space = capacity - length
    available = np.minimum(counts[: free_space + 1], _MAX_RELEVANT_COPIES)
    if length <= free_space:
        available[length] -= 1
    candidates = np.repeat(np.arange(free_space + 1), available)
    if not len(candidates):
        return [length]
    longest = int(candidates[-1])
    if (
        longest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [length, longest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two more pieces fit. Pair each candidate with the longest equal or shorter one that still fits, if any.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, side="right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    longer = candidates[pair_indices >= 0]
    shorter = candidates[pair_indices[pair_indices >= 0]]
    if (longer + shorter).max() <= longest:
        return [length, longest]
    if (
        longer[-1] == longest
        and ((shorter <= shorter[-1]) | (longer + shorter <= longest)).all()
    ):
        return [length, longest, int(shorter[-1])]
    return None
