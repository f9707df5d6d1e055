"""Find connected components of bigint ids that are linked, directly or transitively, by shared values.

Edges point from a larger id (``child``) to a smaller one (``parent``). They are rewired by alternating large-star
and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) until every id points
to the minimum id of its component. The number of rounds is polylogarithmic in the component size.
Between rounds, each task also applies path compression within its own partition.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tallymark.functions.columns import column, columns
from tallymark.operators.lookup import Master
from tallymark.operators.skew import with_group_aggregates
from tallymark.runtime.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metric,
)

CLUSTER_ID = "cluster_id"
CLUSTER_SIZE = "cluster_size"

MAX_EDGES_IN_MEMORY = 1_000_000


def cluster_by_shared_values(
    df: DataFrame,
    id_col: str,
    shared_cols: Sequence[str],
    links_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Return one row per non-null id in ``id_col`` that shares its ``shared_cols`` values with another id.

    ``cluster_id`` is the minimum id in its connected component and ``cluster_size`` is the number of ids in it.
    ``links_in_memory`` is the number of edges a task processes at once.
    """
    children_df = df.select(
        *columns(shared_cols), column(id_col).cast("bigint").alias("_child")
    )
    # Linking each id to the minimum id for a value gives the same components as linking every pair.
    edges_df = with_group_aggregates(
        children_df, shared_cols, {"_parent": F.min("_child")}
    )
    edges_df = find_connected_components(edges_df, "_child", "_parent", links_in_memory)

    sizes_df = edges_df.groupBy("parent").agg((count("*") + 1).alias(CLUSTER_SIZE))
    members_df = Master(sizes_df, ["parent"], sized_by=edges_df).lookup(edges_df)
    roots_df = sizes_df.withColumn("child", col("parent"))
    return members_df.unionByName(roots_df).toDF(id_col, CLUSTER_ID, CLUSTER_SIZE)


def find_connected_components(
    pairs_df: DataFrame,
    src_col: str,
    dst_col: str,
    links_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Map each id linked in ``pairs_df`` (``child``) to the minimum id of its component (``parent``).

    The minimum id has no row of its own. Contraction rounds are skipped if all edges fit in one chunk.
    """
    endpoints = columns([src_col, dst_col])
    edges_df = pairs_df.select(
        greatest(*endpoints).alias("child"), least(*endpoints).alias("parent")
    ).filter("child > parent")
    edges_df, edge_count = materialize_with_metric(edges_df, count("*"))
    if edge_count <= links_in_memory:
        return materialize(_contract_edge_chunks(edges_df.coalesce(1), links_in_memory))
    return _contract_to_stars(
        materialize(_compress_paths(edges_df, links_in_memory)), links_in_memory
    )


def _contract_to_stars(edges_df: DataFrame, links_in_memory: int) -> DataFrame:
    """Rewire each edge to point to the minimum id of its component, preserving connectivity.

    Most ids are leaves with a single edge. They skip the contraction rounds and take their parent's root at the end.
    """
    non_leaf_df = materialize(_find_non_leaf_children(edges_df))
    if non_leaf_df.isEmpty():
        return edges_df
    flagged_df = Master(non_leaf_df, ["id"]).lookup(
        edges_df, ["child"], matched_as="is_tangled"
    )
    core_df, leaves_df = (
        flagged_df.filter(condition).select("child", "parent")
        for condition in ("is_tangled", "NOT is_tangled")
    )

    core_df = materialize(_compress_paths(core_df, links_in_memory))
    while not _find_non_leaf_children(core_df).isEmpty():
        previous_df = core_df
        core_df = materialize(
            _compress_paths(_run_contraction_round(core_df), links_in_memory)
        )
        delete_materialized(previous_df)

    leaves_df = Master(core_df, ["child"]).lookup(
        leaves_df, ["parent"], take={"parent": "root"}, sample_from=edges_df
    )
    return materialize(
        core_df.union(leaves_df.select("child", coalesce("root", "parent")))
    )


def _run_contraction_round(edges_df: DataFrame) -> DataFrame:
    """Point each edge to its parent's minimum parent, then attach each child's parents to the smallest of them."""
    child = col("child")
    parent = col("parent")
    min_parent = col("least")
    min_parents = Master(
        edges_df.groupBy(child).agg(F.min(parent).alias("least")),
        ["child"],
        sized_by=edges_df,
    )
    large_star_df = min_parents.lookup(edges_df, ["parent"]).select(
        child, coalesce(min_parent, parent).alias("parent")
    )
    return with_group_aggregates(
        large_star_df, ["child"], {"least": F.min(parent)}, sample_from=edges_df
    ).select(
        when(parent == min_parent, child).otherwise(parent).alias("child"),
        min_parent.alias("parent"),
    )


def _find_non_leaf_children(edges_df: DataFrame) -> DataFrame:
    """Return the child ids that appear in more than one edge. If there are none, every component is a star."""
    endpoints_df = edges_df.unpivot([], ["child", "parent"], "role", "id")
    degrees_df = endpoints_df.groupBy("id").agg(
        count("*").alias("links"), bool_or(col("role") == "child").alias("is_child")
    )
    return degrees_df.filter(col("is_child") & (col("links") > 1)).select("id")


def _compress_paths(edges_df: DataFrame, links_in_memory: int) -> DataFrame:
    partitioned_df = edges_df.distinct().repartitionByRange("parent", "child")
    return _contract_edge_chunks(
        partitioned_df.sortWithinPartitions("parent", "child"), links_in_memory
    )


def _contract_edge_chunks(edges_df: DataFrame, links_in_memory: int) -> DataFrame:
    """Replace each bounded chunk of edges with star graphs that connect the same ids."""

    # Both functions are nested so that they are serialized with the task and executors need not import this package.
    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        ids, endpoints = np.unique(
            np.stack([id_array.to_numpy() for id_array in chunk.columns]),
            return_inverse=True,
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(ids))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        is_child = ids != ids[root]
        return pa.record_batch({"child": ids[is_child], "parent": ids[root][is_child]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while len(buffer) >= links_in_memory:
                yield contract_chunk(buffer[:links_in_memory])
                buffer = buffer[links_in_memory:]
        if buffer:
            yield contract_chunk(buffer)

    return edges_df.mapInArrow(contract_partition, "child long, parent long")
