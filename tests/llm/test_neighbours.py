"""Tests for multi-index Hamming lookups and nearest-neighbour recall (at least 90% against brute force)."""

import math

import numpy as np
import pytest

from tallymark.llm import neighbours
from tallymark.llm.multi_index import MultiIndex
from tallymark.llm.neighbours import SearchSettings, find_nearest_neighbours
from tallymark.llm.queries import embedding_neighbours, read_table
from tests.llm.corpora import documents, with_colliding_columns
from tests.support import configured, collect_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(results, rows):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    hits = 0
    query_indices = np.flatnonzero(ids % 100 == 0)
    for query_idx in query_indices:
        distances = dict(zip(ids, np.linalg.norm(vectors - vectors[query_idx], axis=1)))
        del distances[ids[query_idx]]
        matches = sorted(row for row in results if row[0] == ids[query_idx])
        assert [rank for _, rank, _, _ in matches] == list(range(1, 11))
        assert [row[3] for row in matches] == pytest.approx(
            sorted(distances[row[2]] for row in matches), rel=1e-12
        )
        hits += len(
            {row[2] for row in matches}
            & set(sorted(distances, key=lambda i: (distances[i], i))[:10])
        )
    return hits / len(query_indices) / 10


@pytest.mark.parametrize("rows", [1, 300, 5_000])
def test_rings_group_codes_by_hamming_distance(rows):
    codes = np.random.default_rng(rows).integers(0, 2**64, rows, np.uint64)
    codes[-1] = ~codes[0]
    distances = np.bitwise_count(codes ^ codes[0])
    for radius, ring in enumerate(MultiIndex(codes).rings(codes[0])):
        assert sorted(ring) == np.flatnonzero(distances == radius).tolist()


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(8, 0.0), (64, 0.0), (64, 3.0), (200, 1.0)]
)
def test_recall_on_uniform_and_clustered_vectors(spark, dimensions, spread):
    rng = np.random.default_rng(dimensions)
    centres = 5 + spread * rng.standard_normal((20, dimensions))
    vectors = centres[rng.integers(0, 20, 3_000)] + rng.standard_normal(
        (3_000, dimensions)
    )
    vectors[1_000:2_000] = vectors[1_000]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    settings = SearchSettings(training_rows=500, shard_rows=1_000, block_rows=20)
    assert (
        compute_recall(
            collect_tuples(
                find_nearest_neighbours(
                    vectors_df, vectors_df.filter("vec_id % 100 = 0"), settings=settings
                )
            ),
            rows,
        )
        >= 0.9
    )


def test_multi_shard_search_preserves_recall_and_emits_top_k_per_query_and_shard_group(
    spark, monkeypatch
):
    rows = list(
        enumerate(np.random.default_rng(1).standard_normal((4_000, 16)).tolist())
    )
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    candidate_counts = []
    original_best = neighbours._best

    def spy_best(candidates_df, k):
        candidate_counts.append(candidates_df.count())
        return original_best(candidates_df, k)

    monkeypatch.setattr(neighbours, "_best", spy_best)
    two_group_settings = SearchSettings(shard_rows=100, block_rows=8, tour_shards=20)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        results = collect_tuples(
            find_nearest_neighbours(
                vectors_df,
                vectors_df.filter("vec_id % 100 = 0"),
                settings=two_group_settings,
            )
        )
    assert compute_recall(results, rows) >= 0.9
    assert candidate_counts == [40 * 2 * 10]


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = collect_tuples(
        read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    assert (
        compute_recall(collect_tuples(embedding_neighbours(spark, data_dir)), rows)
        >= 0.9
    )


@pytest.mark.parametrize("block_rows", [1, 4_096])
def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark, block_rows):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (5, [1, 1]),
        (5, [9, 9]),
        (3, [1, -1]),
        (4, [1, 0]),
        (-7, [-2, 4]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 0, 0],
    ]
    rows = [
        *valid_rows,
        (None, [1, 0]),
        *((100 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = with_colliding_columns(
        documents(spark, rows, VECTORS_SCHEMA), "shard", "score", "rank"
    )
    settings = SearchSettings(shard_rows=2, block_rows=block_rows)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), settings=settings
    )
    assert sorted(collect_tuples(result_df)) == [
        (0, 1, 4, 0.0),
        (0, 2, 3, 1.0),
        (0, 3, 5, 1.0),
        (0, 4, -7, 5.0),
    ]


def test_returns_empty_result_without_vectors_queries_or_candidates(spark):
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    single_row_df = documents(spark, [(0, [1.0])], VECTORS_SCHEMA)
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        result_df = find_nearest_neighbours(vectors_df, queries_df)
        assert collect_tuples(result_df) == []
        assert result_df.dtypes == [
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "double"),
        ]
