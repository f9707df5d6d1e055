"""Split the blocks of a similarity join into tiles, and pair only the tiles that could produce a new edge.

Each block member has a ``node``, its current component ``label``, and ``is_fringe``. Two members need no comparison if
both are in the block's largest component or both are fringe members. These two flags form a bitmask, the member's kind,
and two kinds are compared only if they have no bit in common. This avoids all-pairs comparisons within a large cluster
of near duplicates or among many texts that only share a template.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallymark.runtime.scratch import materialize_with_metric

TILE_NODES = 256

# A block is cheap to search exhaustively if at most this many members cover all of its unresolved pairs.
_MAX_UNRESOLVED_NODES = 32

_FRINGE, _MAIN, _KINDS = 1, 2, 4


def find_unresolved_members(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of blocks that still have pairs to compare, and a count of unresolved nodes.

    The count includes only blocks with more than ``_MAX_UNRESOLVED_NODES`` unresolved nodes.
    """
    n_nodes = col("nodes")
    n_fringe = col("fringe")
    n_main = col("main.nodes")
    n_main_fringe = col("main.fringe")
    kind_counts = [
        n_nodes - n_main - n_fringe + n_main_fringe,
        n_fringe - n_main_fringe,
        n_main - n_main_fringe,
        n_main_fringe,
    ]
    blocks = (
        members.groupBy("block", "label")
        .agg(count("*").alias("nodes"), count_if("is_fringe").alias("fringe"))
        .groupBy("block")
        .agg(F.max(struct(n_nodes, "label", n_fringe)), F.sum(n_nodes), F.sum(n_fringe))
        .toDF("block", "main", "nodes", "fringe")
        .withColumns(
            {
                "per_kind": array(*kind_counts),
                "open": kind_counts[0] + least(*kind_counts[1:3]),
            }
        )
        .filter(col("open") > 0)
    )
    blocks, n_unresolved = materialize_with_metric(
        blocks, F.sum(when(col("open") > _MAX_UNRESOLVED_NODES, col("open")))
    )
    return members.join(blocks, "block"), n_unresolved


def assign_single_tiles(members: DataFrame) -> DataFrame:
    """Assign each member from ``find_unresolved_members`` to one ``tile``, with ``other_tile`` set to the same tile."""
    tile = _hash_to_tile(col("nodes"))
    return members.withColumns({"tile": tile, "other_tile": tile})


def explode_tile_pairs(members: DataFrame) -> DataFrame:
    """Assign each member from ``find_unresolved_members`` a ``tile``, with one row per ``other_tile`` to compare to."""
    kind = (col("label") == col("main.label")).cast("int") * _MAIN + col(
        "is_fringe"
    ).cast("int") * _FRINGE

    def get_candidate_tiles(other_kind: int) -> Column:
        n_nodes = col("per_kind")[other_kind]
        tiles = sequence(
            lit(other_kind), _KINDS * ceil(n_nodes / TILE_NODES) - 1, lit(_KINDS)
        )
        return when(
            (kind.bitwiseAND(other_kind) == 0) & (n_nodes > 0), tiles
        ).otherwise(array())

    is_single_tile = col("nodes") <= TILE_NODES
    tile = when(is_single_tile, 0).otherwise(
        _KINDS * _hash_to_tile(col("per_kind")[kind]) + kind
    )
    other_tiles = when(is_single_tile, array(lit(0))).otherwise(
        concat(*map(get_candidate_tiles, range(_KINDS)))
    )
    return members.withColumns({"tile": tile, "other_tile": explode(other_tiles)})


def _hash_to_tile(n_nodes: Column) -> Column:
    """Hash each node to a tile. The assignment differs per block and changes as the block's nodes become connected."""
    return pmod(xxhash64("node", "block", "open"), ceil(n_nodes / TILE_NODES))
