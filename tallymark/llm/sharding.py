"""Hilbert curve sharding over several metadata columns, so that a filter on any of them can skip most files.

Uses only built-in DataFrame functions. Each dimension is quantised by its exact distribution, the cells are indexed
along the curve, and the rows are sorted by that index and split into contiguous ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    count,
    floor,
    get,
    grouping_id,
    lit,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tallymark.errors import ConfigError
from tallymark.functions.columns import column, columns
from tallymark.functions.ordering import ascending
from tallymark.llm.documents import pack_columns, require_positive, unpack_columns
from tallymark.operators.ranking import RANK, rank_rows
from tallymark.operators.running import with_running_aggregates_by_range, running_total
from tallymark.runtime.scratch import materialize_with_metric
from tallymark.sources.parquet import write_parquet

CELL_BITS = 8

# Cell boundaries are collected to the driver, and the curve index must fit in a bigint.
_MAX_CELL_BITS = 12
_MAX_INDEX_BITS = 62


def assign_shards(
    docs: DataFrame, dimensions: Sequence[str], n_shards: int, bits: int = CELL_BITS
) -> DataFrame:
    """Add or replace ``curve_index``, a zero-based ``shard``, and a zero-based, gapless ``slot`` within the shard.

    Shard row counts differ by at most one, even when a skewed value spans many shards. Each of the ``dimensions`` may
    have any orderable type and is quantised into ``2**bits`` cells of roughly equal row count, with nulls in the first.
    Rows within a cell are ordered by ``doc_id`` and then by content hash. Duplicate rows each get their own slot.
    """
    require_positive(shards=n_shards, dimensions=len(dimensions), bits=bits)
    if bits > _MAX_CELL_BITS or bits * len(dimensions) > _MAX_INDEX_BITS:
        raise ConfigError(
            f"a dimension may have {_MAX_CELL_BITS} bits, and all of them {_MAX_INDEX_BITS} together"
        )
    axes = {f"axis_{i}": column(name) for i, name in enumerate(dimensions)}
    atomic_columns = columns(
        field.name for field in docs.schema if isinstance(field.dataType, AtomicType)
    )
    # The partition id lets range partitioning split even a large group of identical rows.
    tiebreakers = {
        "doc_id": col("doc_id"),
        "content": xxhash64(*atomic_columns),
        "origin": spark_partition_id(),
    }
    quantised, n_rows = _quantise_axes(
        pack_columns(docs, **axes, **tiebreakers), list(axes), bits
    )
    indexed = quantised.withColumn(
        "curve_index", hilbert_index(columns(axes), bits)
    ).drop(*axes)
    ranked = rank_rows(indexed, ascending("curve_index", *tiebreakers))

    # Distribute the remainder by giving the first shards one extra row each.
    row_index, (base_size, n_large_shards) = col(RANK) - 1, divmod(n_rows, n_shards)
    is_in_large_shard = row_index < n_large_shards * (base_size + 1)
    adjusted_index = when(is_in_large_shard, row_index).otherwise(
        row_index - n_large_shards
    )
    shard_size = when(is_in_large_shard, base_size + 1).otherwise(base_size)
    shard = call_function("div", adjusted_index, shard_size).cast("int")
    return unpack_columns(
        ranked,
        {
            "curve_index": col("curve_index"),
            "shard": shard,
            "slot": adjusted_index % shard_size,
        },
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write one Parquet file per ``shard``, sorted by ``slot``, and return the written rows."""
    return write_parquet(
        sharded.repartition("shard").sortWithinPartitions("shard", "slot"),
        path,
        ["shard"],
    )


def hilbert_index(axes: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of the cell with the given bigint coordinates, each below ``2**bits``.

    Uses Skilling's method ("Programming the Hilbert curve", 2004): from the highest bit down, undo the reflections
    and swaps of the lower bits, then decode the interleaved bits as a Gray code.
    """
    steps = lit(
        [
            [1 << level, axis]
            for level in reversed(range(bits))
            for axis in range(len(axes))
        ]
    )

    def is_bit_set(point: Column, step: Column) -> Column:
        return point[step[1]].bitwiseAND(step[0]) != 0

    def reflect_or_swap(point: Column, step: Column) -> Column:
        low_mask, axis = step[0] - 1, step[1]
        differing_bits = point[0].bitwiseXOR(point[axis]).bitwiseAND(low_mask)

        def flip_bits(coordinate: Column, i: Column) -> Column:
            reflect_mask = when(i == 0, low_mask).otherwise(0)
            swap_mask = when((i == 0) | (i == axis), differing_bits).otherwise(0)
            return coordinate.bitwiseXOR(
                when(is_bit_set(point, step), reflect_mask).otherwise(swap_mask)
            )

        return transform(point, flip_bits)

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return 2 * index + (index + is_bit_set(point, step).cast("int")) % 2

        return aggregate(steps, lit(0).cast("bigint"), append_bit)

    return aggregate(
        steps, array(*axes).cast("array<bigint>"), reflect_or_swap, decode_gray_code
    )


def _quantise_axes(
    df: DataFrame, axes: Sequence[str], bits: int
) -> tuple[DataFrame, int]:
    """Return ``df`` with each of the ``axes`` replaced by its cell index, along with the row count.

    A value's cell is determined by the midpoint rank of its rows. Only each cell's minimum value is collected.
    """
    value_counts = df.groupingSets([[name] for name in axes], *axes)
    value_counts = value_counts.agg(
        grouping_id().alias("dimension"), count("*").alias("rows")
    )
    value_counts, total_count = materialize_with_metric(value_counts, F.sum("rows"))
    n_rows = total_count // len(axes)
    cell = floor((col("so_far") - col("rows") / 2) / max(n_rows, 1) * 2**bits).alias(
        "cell"
    )
    # Collect the boundaries as strings to avoid time zone conversion in Python.
    boundaries = (
        with_running_aggregates_by_range(
            value_counts, ["dimension"], axes, {"so_far": running_total(col("rows"))}
        )
        .groupBy("dimension", cell)
        .agg(*(F.min(name).cast("string").alias(name) for name in axes))
        .collect()
    )
    return (
        df.withColumns({name: _find_cell(df, name, boundaries) for name in axes}),
        n_rows,
    )


def _find_cell(df: DataFrame, axis: str, boundaries: Sequence[Row]) -> Column:
    """Binary search for the last cell whose lower bound is at or below the row's value."""
    cells, lower_bounds = zip(
        (0, None),
        *sorted(
            (row["cell"], row[axis]) for row in boundaries if row[axis] is not None
        ),
    )
    typed_bounds = lit(list(lower_bounds)).cast(
        f"array<{df.schema[axis].dataType.simpleString()}>"
    )

    def advance_index(index: Column, step: Column) -> Column:
        return when(
            get(typed_bounds, index + step) <= col(axis), index + step
        ).otherwise(index)

    steps = lit([1 << power for power in reversed(range(len(cells).bit_length()))])
    return get(lit(list(cells)), aggregate(steps, lit(0), advance_index)).cast("bigint")
