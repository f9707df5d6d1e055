"""Tests for label co-occurrence counts and lift."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallymark.operators.cooccurrence import _bands, compute_cooccurrence
from tests.support import to_multiset, executed_plans, collect_tuples, table


@pytest.mark.parametrize("band_width", [3, 256])
def test_cooccurrence_matches_python_reference(spark, band_width):
    rng = random.Random(0)
    labels = [None, "", "ｚ", "🚲", *(f"label {i}" for i in range(20))]
    rows = [(rng.randrange(40), rng.choice(labels[:9])) for _ in range(150)] + [
        (None, label) for label in labels
    ] * 3

    groups = [
        {label for row_key, label in rows if row_key == group_key} - {None}
        for group_key in dict(rows)
    ]
    groups = [group for group in groups if group]
    label_counts = Counter(label for group in groups for label in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    expected = [
        (a, b, count, count * len(groups) / (label_counts[a] * label_counts[b]))
        for (a, b), count in pair_counts.items()
    ]

    df = table(spark, rows, "scene int, label string")
    assert to_multiset(
        compute_cooccurrence(df, ["scene"], "label", band_width)
    ) == to_multiset(expected)


def test_large_group_is_split_into_bands_without_python_udfs(spark):
    scene_df = spark.range(600).selectExpr("1 AS scene", "string(id) AS label")
    assert (
        max(
            len(labels)
            for labels, in collect_tuples(
                _bands(scene_df, ["scene"], "label", 50, scene_df).select("labels")
            )
        )
        < 100
    )
    with executed_plans(spark) as plans:
        assert (
            compute_cooccurrence(scene_df, ["scene"], "label", 50)
            .filter("groups = 1 AND lift = 1")
            .count()
            == 600 * 599 // 2
        )
    assert plans and not any(
        operator in plan for plan in plans for operator in ("Python", "Arrow", "Pandas")
    )
