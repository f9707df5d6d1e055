"""Tests that shards are balanced, contiguous Hilbert curve ranges that allow data skipping on any dimension."""

import random
from collections import Counter
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest

from tallymark import ConfigError
from tallymark.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    documents,
    with_colliding_columns,
)
from tests.support import at, to_multiset, collect_tuples, get_physical_plan, table

METADATA_SCHEMA = "doc_id long, lang string, size double, seen timestamp_ntz"
DIMENSIONS = ["lang", "size", "seen"]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = [f"x{i}" for i in range(dimensions)]
    cells = [(*cell, list(cell)) for cell in product(range(2**bits), repeat=dimensions)]
    grid_df = table(
        spark,
        cells,
        ", ".join([*(f"{name} long" for name in axes), "cell array<long>"]),
    )
    indices, path = zip(
        *sorted(
            collect_tuples(
                grid_df.select(
                    hilbert_index([grid_df[name] for name in axes], bits), "cell"
                )
            )
        )
    )
    assert indices == tuple(range(len(cells)))
    assert {sum(abs(a - b) for a, b in zip(*step)) for step in pairwise(path)} == {1}


@pytest.mark.parametrize("count", [0, 3, 200])
def test_shards_are_balanced_and_contiguous_with_edge_case_rows(
    spark, either_route, count
):
    rng = random.Random(count)
    sizes = [None, float("nan"), float("-inf"), 0.5, *range(30)]
    rows = [
        (n, rng.choice([None, "", "de", "é"]), rng.choice(sizes), at(n % 9))
        for n in range(count)
    ]
    rows += [(None, "en", 1.0, None)] * (count // 2 + count % 2)
    sharded_df = assign_shards(
        with_colliding_columns(
            documents(spark, rows, METADATA_SCHEMA), "rank", "axis_0", "shard"
        ),
        DIMENSIONS,
        7,
    )
    assert to_multiset(sharded_df.select("doc_id", *DIMENSIONS)) == to_multiset(rows)
    assert "Python" not in get_physical_plan(sharded_df)
    if rows:
        assert_colliding_columns_unchanged(sharded_df, "rank", "axis_0")

    assignments = sorted(
        collect_tuples(sharded_df.select("shard", "slot", "curve_index"))
    )
    expected_counts = Counter(i % 7 for i in range(len(rows)))
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(7) for slot in range(expected_counts[shard])
    ]
    assert [row[2] for row in assignments] == sorted(row[2] for row in assignments)


def test_shard_files_cover_narrow_ranges_of_skewed_dimensions(spark, tmp_path):
    rows = [
        (x * 32 + y, f"host-{x:02d}", 1.5**y, None)
        for x in range(32)
        for y in range(32)
    ]
    write_shards(
        assign_shards(documents(spark, rows, METADATA_SCHEMA), ["lang", "size"], 16),
        str(tmp_path / "shards"),
    )
    shard_tables = [pq.ParquetFile(path).read() for path in tmp_path.rglob("*.parquet")]
    assert len(shard_tables) == 16
    for shard_table in shard_tables:
        assert (
            len(shard_table["lang"].unique()) == len(shard_table["size"].unique()) == 8
        )
        assert shard_table["slot"].to_pylist() == list(range(64))


def test_rejects_hilbert_index_wider_than_bigint(spark):
    with pytest.raises(ConfigError, match="bits"):
        assign_shards(documents(spark, [], METADATA_SCHEMA), DIMENSIONS * 2, 4, bits=11)
