"""The helpers that tasks use on blocks of texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymark.llm import words as word_arrays
from tallymark.llm.arrays import rebatch_by_bytes
from tallymark.llm.parcels import ShuffleRouter
from tallymark.llm.words import (
    dictionary_encode_words,
    build_shingle_sets,
    split_words,
    find_canonical_windows,
    sliding_windows,
)
from tests.llm.corpora import words

TEXTS = st.lists(st.text("ab é\t\n ", max_size=40), min_size=1, max_size=6)
NO_DEADLINE = settings(deadline=None)


@NO_DEADLINE
@given(TEXTS)
def test_words_are_split_at_ascii_white_space(texts):
    assert split_words(pa.array(texts)).to_pylist() == list(map(words, texts))


@NO_DEADLINE
@given(TEXTS)
def test_shingle_hashes_are_equal_just_where_shingles_are(texts):
    sets = [
        {tuple(own[at : at + 3]) for at in range(max(len(own) - 2, 1))} - {()}
        for own in map(words, texts)
    ]
    hashes, sizes = build_shingle_sets(pa.array(texts), 3)
    assert sizes.tolist() == list(map(len, sets))
    assert sorted(Counter(hashes.tolist()).values()) == sorted(
        Counter(s for own in sets for s in own).values()
    )


def test_windows_are_told_apart_even_if_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        word_arrays,
        "_rolling_hashes",
        lambda values, starts, width: np.zeros(len(starts), np.uint64),
    )
    block = dictionary_encode_words(split_words(pa.array(["a b c a b", "b c b a"])))
    classes = find_canonical_windows(block, sliding_windows(block, 2)[1], 2).tolist()
    assert [classes.index(own) for own in classes] == [0, 1, 2, 0, 1, 5, 6]


def test_blocks_are_bounded_and_keep_every_row_in_order():
    batches = [
        pa.record_batch({"text": [str(number) * 68 for number in range(size)]})
        for size in (1, 7, 2)
    ]
    blocks = list(rebatch_by_bytes(batches, "text", 300))
    assert list(map(len, blocks)) == [3, 3, 3, 1]
    assert pa.concat_batches(blocks) == pa.concat_batches(batches)


def test_parcels_bring_each_record_to_its_bucket_directly_or_through_hubs():
    records = pa.record_batch({"number": [1, None, 3, 4], "word": ["a", "b", "", "é"]})
    direct = ShuffleRouter(records.schema, buckets=1_000)
    relayed = ShuffleRouter(records.schema, buckets=1_000, hubs=2)
    hashes = np.array([700, 2, 1_700, 2], np.uint64)
    assert relayed.send(records, hashes)["bucket"].to_pylist() == [0]
    for parcels in (
        direct.send(records, hashes),
        *relayed.forward([relayed.send(records, hashes)]),
    ):
        assert parcels["bucket"].to_pylist() == [2, 700]
        assert list(direct.contents([parcels])) == [
            records.take([1, 3]),
            records.take([0, 2]),
        ]


def test_only_a_bucket_beyond_the_size_comes_in_portions():
    records = pa.record_batch({"number": range(10)})
    post = ShuffleRouter(records.schema, buckets=2)
    parcels = [post.send(records, np.full(10, bucket)) for bucket in (0, 0, 0, 1, 1)]
    portions = [
        (len(portion), is_whole) for portion, is_whole in post.portions(parcels, 150)
    ]
    assert portions == [(20, False), (10, False), (20, True)]
