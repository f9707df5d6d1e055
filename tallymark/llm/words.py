"""Word splitting, dictionary encoding and n-gram hashing for blocks of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymark.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    mix64,
    string_hashes,
)

# The polynomial hash base is odd so that it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


class DictionaryEncodedWords(NamedTuple):
    """Dictionary-encoded texts, where text ``i`` has the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each non-null text into words on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    if is_word.all():
        return token_lists
    return to_list_array(
        tokens.filter(is_word),
        offsets - np.searchsorted(np.flatnonzero(~is_word), offsets),
    )


def dictionary_encode_words(word_lists: pa.ListArray) -> DictionaryEncodedWords:
    """Dictionary-encode word lists so that each distinct word is stored once."""
    encoded = word_lists.flatten().dictionary_encode()
    return DictionaryEncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(word_lists.value_lengths().to_numpy()),
    )


def sliding_windows(
    words: DictionaryEncodedWords, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and the start offset in ``codes`` of every ``width``-word window within a text."""
    counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        words.bounds[:-1], counts
    )


def hash_ngrams(
    words: DictionaryEncodedWords, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Return a 64-bit hash of each n-gram that depends only on its words."""
    return _rolling_hashes(string_hashes(words.vocabulary)[words.codes], starts, widths)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingle hashes, concatenated in text order, and the count per text.

    A text shorter than ``width`` has a single shingle of all its words; a text without words has none.
    """
    words = dictionary_encode_words(split_words(texts))
    lengths = np.diff(words.bounds)
    widths = np.minimum(lengths, width)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    hashes = hash_ngrams(
        words, concat_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
    )
    for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
        text_hashes.sort()
    text_indices = np.repeat(np.arange(len(counts)), counts)
    distinct_indices = find_run_offsets(text_indices, hashes)[:-1]
    return hashes[distinct_indices], np.bincount(
        text_indices[distinct_indices], minlength=len(counts)
    )


def find_canonical_windows(
    words: DictionaryEncodedWords,
    starts: np.ndarray,
    width: int,
    scopes: np.ndarray | None = None,
) -> np.ndarray:
    """Map each window to the index of the canonical window among those with identical words.

    Windows are sorted by hash and then compared word by word, so collisions cost time but do not affect the result.
    If ``scopes`` is given, only windows in the same scope can match.
    """
    hashes = _rolling_hashes(
        mix64(np.arange(len(words.vocabulary), dtype=np.uint64))[words.codes],
        starts,
        width,
    )
    if scopes is not None:
        hashes += scopes.astype(np.uint64)
    canonical_indices = np.arange(len(starts))
    pending = np.argsort(hashes)
    while len(pending):
        run_offsets = find_run_offsets(hashes[pending])
        candidates = np.repeat(pending[run_offsets[:-1]], np.diff(run_offsets))
        pending, candidates = (
            pending[pending != candidates],
            candidates[pending != candidates],
        )
        pending_starts = starts[pending]
        candidate_starts = starts[candidates]
        is_equal = np.ones(len(pending), bool)
        for offset in range(width):
            is_equal &= (
                words.codes[offset:][pending_starts]
                == words.codes[offset:][candidate_starts]
            )
        canonical_indices[pending[is_equal]] = candidates[is_equal]
        pending = pending[~is_equal]
    return canonical_indices


def _rolling_hashes(
    values: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), _HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(np.full(len(values), _INVERSE_HASH_BASE, np.uint64))
    return mix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )
