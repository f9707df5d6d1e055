"""Tests that the Jaccard join finds the same links and connected components as a brute-force comparison."""

import random
import string
from itertools import combinations, permutations

import numpy as np
import pytest

from tallymark import ConfigError
from tallymark.llm import shared_shingles, tiles
from tallymark.llm.count_tree import BoundingBoxes, find_candidate_pairs
from tallymark.llm.jaccard_join import JaccardJoin, SimilaritySettings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    generate_words,
    with_colliding_columns,
    words,
)
from tests.support import to_multiset, collect_tuples, nulls_last

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text):
    tokens = words((text or "").translate(LOWER))
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {()}


def find_links_brute_force(rows):
    shingles = [get_shingles(text) for _, text in rows]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            yield left, right, overlap


def components(rows):
    groups = [{index} for index in range(len(rows))]
    for left, right, _ in find_links_brute_force(rows):
        merged = groups[left] | groups[right]
        for member in merged:
            groups[member] = merged
    min_doc_ids = [
        min(([rows[member][0]] for member in group), key=nulls_last)[0]
        for group in groups
    ]
    return [
        (doc_id, len(get_shingles(text)), component_id)
        for (doc_id, text), component_id in zip(rows, min_doc_ids)
    ]


def generate_near_duplicates(first_id, num_docs, num_words, max_edits):
    rng = random.Random(first_id)
    for doc_id in range(first_id, first_id + num_docs):
        tokens = generate_words(num_words, first_id)
        for _ in range(rng.randint(1, max_edits)):
            tokens[rng.randrange(num_words)] = f"edit{doc_id}"
        yield doc_id, " ".join(tokens)


def generate_mixed_rows():
    chain_words = [f"w{index}" for index in range(600)]
    long_text = generate_text(30_000, "long")
    chain_rows = [
        (900 - step, " ".join(chain_words[step * 10 : step * 10 + 100]))
        for step in range(40)
    ]
    return [
        *generate_near_duplicates(100, 120, 100, 4),
        *generate_near_duplicates(300, 6, 400, 9),
        *chain_rows,
        *((400 + index, generate_text(30, "copied")) for index in range(30)),
        *((500 + index, generate_text(40, index)) for index in range(20)),
        *[
            (600, long_text),
            (601, long_text[:-9_000]),
            (602, "One"),
            (603, "É"),
            (604, "é"),
            (605, " "),
        ],
        *[
            (610, "a b c d e f g"),
            (611, "A b c d e f g h"),
            (612, "p q r s t u"),
            (613, "p q r s t u v"),
        ],
        (None, generate_text(30, "copied")),
        *EDGE_CASE_ROWS,
    ]


def test_components_match_brute_force(spark, either_route, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_NODES", 16)
    rows = generate_mixed_rows()
    components_df = JaccardJoin(
        with_colliding_columns(
            documents(spark, rows), "node", "text_key", "component_id"
        )
    ).components()
    assert to_multiset(
        components_df.select("doc_id", "n_shingles", "component_id")
    ) == to_multiset(components(rows))
    assert_colliding_columns_unchanged(components_df, "node", "text_key")


def test_finds_all_links_between_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_NODES", 16)
    monkeypatch.setattr(shared_shingles, "BUCKET_BYTES", 5_000)
    monkeypatch.setattr(shared_shingles, "MOST_DIRECT_BUCKETS", 4)
    rows = [
        *generate_near_duplicates(0, 70, 80, 3),
        (70, "a b c d e f g"),
        (71, "a b c d e f g h"),
    ]
    links_df = JaccardJoin(documents(spark, rows)).links()
    assert to_multiset(
        links_df.select("text_id", "other_text_id", "overlap")
    ) == to_multiset(find_links_brute_force(rows))


def test_variable_length_texts_with_shared_lines_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_NODES", 8)
    rng = random.Random(5)
    lines = [generate_text(12, seed) for seed in range(12)]
    spans = [lines[rng.randrange(4) : rng.randint(5, 12)] for _ in range(200)]
    texts = {
        " ".join([*span, generate_text(index % 25, f"own {index}")])
        for index, span in enumerate(spans)
    }
    rows = list(enumerate(sorted(texts)))
    join = JaccardJoin(documents(spark, rows))
    assert to_multiset(
        join.links().select("text_id", "other_text_id", "overlap")
    ) == to_multiset(find_links_brute_force(rows))
    assert to_multiset(
        join.components().select("doc_id", "n_shingles", "component_id")
    ) == to_multiset(components(rows))


@pytest.mark.parametrize(
    ("label", "is_fringe"), [("if(id < 3, id, 3)", "false"), ("id", "id >= 3")]
)
def test_tiling_scales_linearly_for_connected_group_or_shared_template(
    spark, label, is_fringe
):
    members_df = (
        spark.range(50_000)
        .selectExpr("1", "id", label, is_fringe)
        .toDF("block", "node", "label", "is_fringe")
    )
    assert (
        tiles.explode_tile_pairs(tiles.find_unresolved_members(members_df)[0]).count()
        < 52_000
    )


def test_keeps_one_row_per_component(spark):
    text = generate_text(100, "kept")
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, "alone"),
        (9, ""),
        (10, None),
    ]
    docs_df = with_colliding_columns(documents(spark, rows), "rank", "text_key")
    deduplicated_df = JaccardJoin(docs_df).one_per_component()
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(3, f"{text} more"), (8, "alone"), (9, ""), (10, None)]
    )


def test_handles_empty_table(spark):
    join = JaccardJoin(documents(spark, []))
    assert (
        collect_tuples(join.components())
        == collect_tuples(join.one_per_component())
        == []
    )


@pytest.mark.parametrize("points", [1, 8, 9, 64, 150])
def test_count_tree_returns_only_pairs_whose_upper_bound_meets_threshold(points):
    rng = np.random.default_rng(points)
    counts = rng.integers(0, 9, (5, 6))[rng.integers(0, 5, points)] + rng.integers(
        0, 2, (points, 6)
    )
    sizes = counts.sum(axis=1) + rng.integers(0, 3, points)
    labels = rng.integers(0, 20, points)
    bounds = {
        pair: np.minimum(*counts[list(pair)]).sum()
        for pair in permutations(range(points), 2)
    }
    expected = [
        (left, right)
        for (left, right), bound in bounds.items()
        if labels[right] < labels[left]
        and 100 * bound >= 75 * (sizes[left] + sizes[right] - bound)
    ]
    assert (
        sorted(zip(*find_candidate_pairs(BoundingBoxes(counts, sizes, labels), 75)[:2]))
        == expected
    )


def test_rejects_out_of_range_threshold():
    with pytest.raises(ConfigError, match="percent"):
        SimilaritySettings(percent=0)
