"""Exact Jaccard similarity self-join of documents on their word shingles, using count-vector R-trees.

1. Identical texts are deduplicated into one node, and each node keeps the shingles it shares with other nodes.
2. A single tree over all points cannot be distributed across tasks, so nodes are assigned to blocks by their rarest
   shingles (prefix filtering). The prefix is long enough that any two similar nodes share a block.
3. Within each block, an R-tree bounds the overlaps, and the remaining candidate pairs are verified on their sets.

Near-duplicate clusters produce large blocks. These are split into tiles, and each node is first linked to the best
candidate in its own tiles. The exhaustive search then skips pairs that are already connected, so the cost is linear
in the cluster size. Nothing is capped or sampled; shingles are compared as 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    bit_xor,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tallymark.errors import ConfigError
from tallymark.functions.ordering import ascending, nulls_last_sort_key
from tallymark.llm.arrays import iter_groups, find_run_offsets
from tallymark.llm.count_tree import BoundingBoxes, find_candidate_pairs
from tallymark.llm.documents import (
    WORD_PATTERN,
    pack_columns,
    given,
    select_id_and_text,
    require_positive,
    text_key,
    unpack_columns,
    sanitize_text,
)
from tallymark.llm.shared_shingles import (
    count_distinct_shingles,
    build_shared_shingle_sets,
)
from tallymark.llm.tiles import (
    explode_tile_pairs,
    assign_single_tiles,
    find_unresolved_members,
)
from tallymark.operators.clusters import find_connected_components
from tallymark.operators.lookup import Master
from tallymark.operators.ranking import get_top_n_per_group
from tallymark.runtime.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metric,
)

_CELL_KEYS = ["block", "low_tile", "high_tile"]
_PAIRS_SCHEMA = "one long, other long, bound double"


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents are linked when their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    ``groups`` is the count vector length. Higher values prune more pairs without affecting the result.
    """

    width: int = 5
    percent: int = 75
    groups: int = 128

    def __post_init__(self) -> None:
        require_positive(width=self.width, groups=self.groups)
        if not 0 < self.percent <= 100:
            raise ConfigError(f"percent must lie between 1 and 100, not {self.percent}")


class _Nodes(NamedTuple):
    """The key, minimum id and set size of each distinct text, and the shingle sets of texts that may have a match."""

    texts: DataFrame
    sets: DataFrame


class JaccardJoin:
    """Similarity self-join over ``docs``. Intermediate results are computed once and shared across methods.

    Each document is represented by its distinct shingles, with ASCII letters lowercased. A text shorter than the
    shingle width is a single shingle. A text that is null or has no words has an empty set and matches nothing, not
    even another empty set. Each row is a separate document, even if its id is duplicated; null ids sort last.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
    ):
        self._docs = docs
        self._similarity = similarity

    def components(self) -> DataFrame:
        """Return every row with ``n_shingles`` and ``component_id``, the minimum id in its connected component.

        Also adds ``text_id``, the minimum id among identical texts. All three replace same-named input columns.
        """
        lookup_df = self._classes.select(
            "text_key", "n_shingles", "text_id", col("keeper.text_id").alias("least_id")
        )
        joined_df = Master(lookup_df, ["text_key"]).lookup(
            pack_columns(self._docs, text_key=text_key(sanitize_text()))
        )
        component_id = when(col("n_shingles") > 0, col("least_id")).otherwise(
            given("doc_id").cast("bigint")
        )
        result_cols = {
            "n_shingles": col("n_shingles"),
            "component_id": component_id,
            "text_id": col("text_id"),
        }
        return unpack_columns(joined_df, result_cols)

    def one_per_component(self) -> DataFrame:
        """Keep the row with the minimum id in each component, and only one row on ties. Columns are unchanged."""
        df = pack_columns(
            self._docs,
            text_key=text_key(sanitize_text()),
            has_words=sanitize_text().rlike(WORD_PATTERN),
        )
        deduped_df = get_top_n_per_group(
            df.filter("has_words"), ["text_key"], ascending(given("doc_id")), 1
        )
        canonical_keys = self._classes.filter(
            col("text_key") == col("keeper.text_key")
        ).select("text_key")
        return unpack_columns(deduped_df.join(canonical_keys, "text_key"), {}).union(
            unpack_columns(df.filter("NOT has_words"), {})
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct texts: ``text_id`` <= ``other_text_id``, ``overlap`` and ``similarity``.

        A cluster of n near-duplicates yields up to n * (n - 1) / 2 pairs; ``components`` avoids enumerating them.
        """
        pairs = self._verified(
            self._all_candidates(find_unresolved_members(self._blocks())[0])
        )
        for side in ("one", "other"):
            pairs = pairs.join(
                self._nodes.texts.select("node", "text_id").toDF(side, f"{side}_id"),
                side,
            )
        ids = array_sort(array("one_id", "other_id"))
        return pairs.select(
            ids[0].alias("text_id"),
            ids[1].alias("other_text_id"),
            "overlap",
            "similarity",
        )

    @cached_property
    def _nodes(self) -> _Nodes:
        """One node per distinct text. Texts stay materialized until the sets exist, so ids survive executor loss."""
        settings = self._similarity
        grouped_by_text = select_id_and_text(self._docs).groupBy("text")
        node_cols = {
            "node": monotonically_increasing_id(),
            "text_key": text_key(col("text")),
            "bytes": octet_length("text"),
            "n_shingles": count_distinct_shingles(col("text"), settings.width),
        }
        nodes_df = grouped_by_text.agg(F.min("doc_id").alias("text_id")).withColumns(
            node_cols
        )
        texts, text_bytes = materialize_with_metric(
            nodes_df, F.sum("bytes"), compression="zstd"
        )
        sets = materialize(
            build_shared_shingle_sets(
                texts, text_bytes, settings.width, settings.percent, settings.groups
            )
        )
        nodes = _Nodes(materialize(texts.drop("text", "bytes")), sets)
        delete_materialized(texts)
        return nodes

    @cached_property
    def _classes(self) -> DataFrame:
        """Each distinct text with its component's canonical text (``keeper``), which is the one with the minimum id."""
        labeled_df = materialize(
            _assign_component_labels(self._nodes.texts, self._stars())
        )
        canonical_df = materialize(
            labeled_df.groupBy("label").agg(
                F.min(nulls_last_sort_key("text_id", "text_key")).alias("keeper")
            )
        )
        return materialize(Master(canonical_df, ["label"]).lookup(labeled_df))

    def _stars(self) -> DataFrame:
        """Map each linked node (``child``) to the minimum node of its connected component (``parent``)."""
        (members, unresolved_size), previous_size = (
            find_unresolved_members(self._blocks()),
            math.inf,
        )
        components = members.select(
            col("node").alias("child"), col("label").alias("parent")
        ).limit(0)

        def merge_components(candidates: DataFrame) -> DataFrame:
            return find_connected_components(
                self._verified(candidates).select("one", "other").union(components),
                "one",
                "other",
            )

        while 0 < unresolved_size <= previous_size * 0.75:
            components, previous_size = (
                merge_components(self._best_candidates(members)),
                unresolved_size,
            )
            members, unresolved_size = find_unresolved_members(
                _assign_component_labels(
                    members.select("block", "node", "is_fringe"), components
                )
            )
        return merge_components(self._all_candidates(members))

    def _blocks(self) -> DataFrame:
        """Assign nodes to blocks by prefix filtering: the rarest shingle two similar sets share is in both prefixes.

        In the smaller set it falls within an even shorter prefix. ``is_fringe`` marks nodes whose ``block`` shingle
        lies beyond that shorter prefix.
        """
        percent = self._similarity.percent
        size = col("size").cast("bigint")
        min_overlaps = size * percent / 100, size * 2 * percent / (100 + percent)
        prefix_len, short_prefix_len = (
            (F.size("shared") - ceil(overlap) + 1).cast("int")
            for overlap in min_overlaps
        )
        members = self._nodes.sets.select(
            "node",
            short_prefix_len.alias("early"),
            posexplode(F.slice("shared", 1, prefix_len)).alias("place", "block"),
        ).select("block", "node", (col("place") >= col("early")).alias("is_fringe"))

        # Most shingles in a cluster occur in exactly the same nodes, so deduplicate blocks by membership.
        fingerprint = struct(
            count("*"), F.min("node"), bit_xor(xxhash64("node", "is_fringe"))
        ).alias("holders")
        has_pairs = ((count("*") > 1) & ~bool_and("is_fringe")).alias("has_pairs")
        candidate_blocks = (
            members.groupBy("block").agg(fingerprint, has_pairs).filter("has_pairs")
        )
        distinct_blocks = materialize(
            candidate_blocks.groupBy("holders")
            .agg(F.min("block").alias("block"))
            .select("block")
        )
        return materialize(
            members.join(distinct_blocks, "block").withColumn("label", col("node"))
        )

    def _best_candidates(self, members: DataFrame) -> DataFrame:
        """For each node, return the candidate with the highest similarity upper bound within its own tiles."""
        pairs = self._search(assign_single_tiles(members), best_only=True)
        return pairs.groupBy("one").agg(
            max_by("other", struct("bound", -col("other"))).alias("other")
        )

    def _all_candidates(self, members: DataFrame) -> DataFrame:
        """Return all unpruned candidate pairs whose nodes have different labels."""
        return (
            self._search(explode_tile_pairs(members), best_only=False)
            .select("one", "other")
            .distinct()
        )

    def _search(self, tiled_df: DataFrame, best_only: bool) -> DataFrame:
        """Run one R-tree search per cell, where a cell is a single tile or a pair of tiles within a block."""
        tile_cols = {
            "low_tile": least("tile", "other_tile"),
            "high_tile": greatest("tile", "other_tile"),
        }
        members = tiled_df.withColumns(tile_cols).select(
            *_CELL_KEYS, "tile", "node", "label"
        )
        points = members.join(self._nodes.sets.select("node", "size", "counts"), "node")
        search = partial(_search_cells, self._similarity.percent, best_only)
        return (
            points.repartition(*_CELL_KEYS)
            .sortWithinPartitions(_CELL_KEYS)
            .mapInArrow(search, _PAIRS_SCHEMA)
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        for side in ("one", "other"):
            sets = self._nodes.sets.select("node", "size", "shared").toDF(
                side, f"{side}_size", f"{side}_shared"
            )
            pairs = pairs.join(sets.hint("merge"), side)
        overlap = col("overlap")
        union = col("one_size") - overlap + col("other_size")
        return (
            pairs.withColumn(
                "overlap",
                F.size(array_intersect("one_shared", "other_shared")).cast("bigint"),
            )
            .filter(100 * overlap >= self._similarity.percent * union)
            .select("one", "other", overlap, (overlap / union).alias("similarity"))
        )


def _assign_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = nodes.join(components, col("node") == col("child"), "left")
    return joined_df.select(*nodes.columns, coalesce("parent", "node").alias("label"))


def _search_cells(
    percent: int, best_only: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cell in iter_groups(batches, _CELL_KEYS):
        nodes, tiles, sizes, labels = (
            cell[name].to_numpy() for name in ("node", "tile", "size", "label")
        )
        counts = cell["counts"].flatten().to_numpy()
        counts = counts.astype(np.min_scalar_type(counts.max())).reshape(len(cell), -1)
        left, right, bounds = find_candidate_pairs(
            BoundingBoxes(counts, sizes, labels), percent
        )
        if best_only:
            sort_order = np.lexsort((nodes[right], -bounds, left))
            selected = sort_order[find_run_offsets(left[sort_order])[:-1]]
        else:
            selected = (tiles[left] != tiles[right]) | (
                cell["low_tile"][0] == cell["high_tile"][0]
            )
        yield pa.record_batch(
            {
                "one": nodes[left[selected]],
                "other": nodes[right[selected]],
                "bound": bounds[selected],
            }
        )
