"""Tests for the ranking and top-N operators."""

import random

import pytest

from tallymark import ascending, descending, rank_rows, top_rows
from tallymark.operators.ranking import rank_rows_per_group, get_top_n_per_group
from tests.support import (
    to_multiset,
    collect_tuples,
    nulls_last,
    get_physical_plan,
    table,
)


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(0)
    return [
        (rng.choice([None, "a", "a", "b"]), rng.choice([None, 1, 1, 1, 9, 10]), row_id)
        for row_id in range(2_400)
    ]


@pytest.fixture
def frame(spark, scores):
    return table(spark, scores, "team string, score int, id int")


def best_first():
    return [*descending("score"), *ascending("id")]


def compute_expected_ranks(rows):
    ordered = sorted(rows, key=lambda row: nulls_last((row[1], -row[2])), reverse=True)
    return [(*row, rank) for rank, row in enumerate(ordered, 1)]


def compute_expected_ranks_per_team(rows):
    return [
        ranked
        for team in (None, "a", "b")
        for ranked in compute_expected_ranks([row for row in rows if row[0] == team])
    ]


def test_ranks_are_contiguous_and_unique(frame, scores, either_route):
    assert to_multiset(rank_rows(frame, best_first())) == to_multiset(
        compute_expected_ranks(scores)
    )


def test_ranks_restart_in_every_group(frame, scores, either_route):
    assert to_multiset(
        rank_rows_per_group(frame, ["team"], best_first())
    ) == to_multiset(compute_expected_ranks_per_team(scores))


def test_ranking_is_distributed_across_tasks(frame, at_scale):
    assert len(rank_rows(frame, best_first()).inputFiles()) == 4


@pytest.mark.parametrize("limit", [-1, 0, 3, 1_001, 2**40])
def test_top_rows_returns_first_n_ranked_rows(frame, scores, limit):
    top_df = top_rows(frame, best_first(), limit)
    assert collect_tuples(top_df) == compute_expected_ranks(scores)[: max(limit, 0)]
    assert top_df.dtypes[-1] == ("rank", "int")


@pytest.mark.parametrize("limit", [-1, 0, 3, 1_001])
def test_top_n_per_group(frame, scores, limit):
    expected = [
        row for row in compute_expected_ranks_per_team(scores) if row[-1] <= limit
    ]
    assert to_multiset(
        get_top_n_per_group(frame, ["team"], best_first(), limit)
    ) == to_multiset(expected)


def test_small_top_n_avoids_global_sort(frame):
    plan = get_physical_plan(top_rows(frame, best_first(), 10))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_strings_sort_by_code_point(spark):
    texts = ["", " a", "B", "a", "a ", "é", "ｚ", "🚲", None]
    df = table(spark, [(text,) for text in reversed(texts)], "text string")
    assert [
        text for text, _ in collect_tuples(top_rows(df, ascending("text"), 10))
    ] == texts
