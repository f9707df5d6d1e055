"""Tests for clustering IDs into connected components by shared values."""

import random

import pytest

from tallymark.operators.clusters import cluster_by_shared_values
from tests.support import to_multiset, table


def compute_expected_clusters(rows):
    clusters = []
    for value in {value for _, value in rows}:
        ids = {
            node_id
            for node_id, row_value in rows
            if row_value == value and node_id is not None
        }
        clusters = [cluster for cluster in clusters if not cluster & ids] + [
            ids.union(*(c for c in clusters if c & ids))
        ]
    return [
        (node_id, min(ids), len(ids))
        for ids in clusters
        if len(ids) > 1
        for node_id in ids
    ]


def build_chain(ids):
    return [
        (node_id, index + offset)
        for index, node_id in enumerate(ids)
        for offset in (0, 1)
    ]


rng = random.Random(0)
GRAPHS = {
    "ordered_chain": build_chain(range(100)),
    "shuffled_chain": build_chain(rng.sample(range(-50, 50), 100)),
    "one_shared_value": [
        (node_id, 0) for node_id in [None, -(2**63), 2**63 - 1, *range(50)]
    ]
    * 2,
    "random": [(rng.randrange(150), rng.randrange(150)) for _ in range(170)],
    "no_links": [(1, 1), (1, 1), (1, 2), (2, 3)],
}


@pytest.mark.parametrize("rows", GRAPHS.values(), ids=GRAPHS)
def test_clusters_match_reference_with_low_in_memory_edge_limit(spark, at_scale, rows):
    df = table(spark, rows, "id long, value int")
    assert to_multiset(
        cluster_by_shared_values(df, "id", ["value"], links_in_memory=5)
    ) == to_multiset(compute_expected_clusters(rows))


def test_long_chain_forms_single_cluster(spark):
    chain_df = spark.range(100_000).selectExpr(
        "id * 7919 % 100000 AS member", "explode(array(id, id + 1)) AS value"
    )
    clusters_df = cluster_by_shared_values(chain_df, "member", ["value"])
    assert to_multiset(
        clusters_df.groupBy("cluster_id", "cluster_size").count()
    ) == to_multiset([(0, 100_000, 100_000)])
