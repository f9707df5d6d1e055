"""An R-tree over count vectors that generates candidates for set similarity search.

Each set's tokens are hashed into groups, and the per-group counts form a point. Within a group, two sets share at most
the smaller count, so the sum of the element-wise minima is an upper bound on their overlap. Computed against a bounding
box's upper corner, that sum bounds the overlap with every point inside, so boxes below the threshold can be pruned
(Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search", 2020).
"""

from typing import NamedTuple

import numpy as np

from tallymark.llm.arrays import concat_ranges

FANOUT = 8


class BoundingBoxes(NamedTuple):
    """The upper corner, minimum set size and minimum label of each box. A point is its own bounding box."""

    counts: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray


def find_candidate_pairs(
    points: BoundingBoxes, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices and similarity upper bounds of pairs whose Jaccard similarity may reach ``percent``.

    Each point is paired only with points that have a smaller label.
    """
    order = _bulk_load_order(points.counts, np.arange(len(points.sizes)))
    probes = np.arange(len(order))
    boxes = np.zeros(len(order), np.int64)
    for level in _build_levels(BoundingBoxes(*(values[order] for values in points))):
        child_counts = np.minimum(len(level.sizes) - boxes * FANOUT, FANOUT)
        probes = np.repeat(probes, child_counts)
        boxes = concat_ranges(boxes * FANOUT, child_counts)
        has_smaller_label = level.labels[boxes] < points.labels[probes]
        probes = probes[has_smaller_label]
        boxes = boxes[has_smaller_label]

        overlap = np.minimum(points.counts[probes], level.counts[boxes]).sum(
            axis=1, dtype=np.int64
        )
        union = points.sizes[probes] + np.maximum(level.sizes[boxes] - overlap, 0)
        is_candidate = 100 * overlap >= percent * union
        probes = probes[is_candidate]
        boxes = boxes[is_candidate]
        bounds = overlap[is_candidate] / union[is_candidate]
    return probes, order[boxes], bounds


def _bulk_load_order(counts: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by splitting on the highest-variance dimension until they fit in a leaf, keeping nodes full."""
    if len(indices) <= FANOUT:
        return indices
    indices = indices[
        np.argsort(counts[indices, counts[indices].var(axis=0).argmax()], kind="stable")
    ]
    split = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _bulk_load_order(counts, indices[:split]),
            _bulk_load_order(counts, indices[split:]),
        ]
    )


def _build_levels(points: BoundingBoxes) -> list[BoundingBoxes]:
    """Build the levels from the root's children down to the points. Children of box ``i`` start at ``i * FANOUT``."""
    levels = [points]
    while len(levels[0].sizes) > FANOUT:
        starts = np.arange(0, len(levels[0].sizes), FANOUT)
        reductions = zip((np.maximum, np.minimum, np.minimum), levels[0])
        levels.insert(
            0,
            BoundingBoxes(
                *(ufunc.reduceat(values, starts) for ufunc, values in reductions)
            ),
        )
    return levels
