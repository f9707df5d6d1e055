"""Count tokens under a unigram model, using a trie to share dynamic programming state between words.

The best segmentation of a prefix does not depend on what follows it. Each trie node therefore stores the forward score
and token count of its prefix, computed once for all words below that node. A word's token count is read from its
terminal node. Words are shuffled by prefix, so that words with a common prefix end up in the same trie.
"""

import math
from collections import deque
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallymark.llm.arrays import to_list_array, lengths_to_offsets, string_hashes
from tallymark.llm.word_shuffle import WordEncoder, encode_words
from tallymark.llm.words import split_words

# SentencePiece's word start marker, and its penalty for an unknown character relative to the lowest piece score.
WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_PENALTY = 10.0

# Deeper nodes are computed but not cached, which bounds trie memory even for multi-megabyte words.
_MAX_SHARED_PREFIX_LENGTH = 1_024

_ROUTING_PREFIX_LENGTH = 6

# If more words in a block share a prefix (e.g. "https:"), they are routed by full word hash to avoid skew.
_MAX_WORDS_PER_PREFIX = 256


@dataclass(frozen=True)
class UnigramModel:
    """The log-probability of each piece. With ``byte_fallback``, an unknown character is one token per UTF-8 byte."""

    scores: Mapping[str, float]
    byte_fallback: bool = True


def read_sentencepiece(path: str) -> UnigramModel:
    """Load the pieces and their scores from a SentencePiece model file.

    A unigram model provides log-probabilities directly. A BPE model has only merge ranks, so its log-probabilities are
    estimated with Zipf's law, and the resulting token counts only approximate the true BPE counts.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = range(len(model))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in ids
        if not any(check(i) for check in special_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
        ranked_pieces = enumerate(sorted(scores, key=scores.get, reverse=True), 1)
        scores = {
            piece: -math.log(rank * harmonic_sum) for rank, piece in ranked_pieces
        }
    return UnigramModel(scores, any(map(model.is_byte, ids)))


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``n_tokens`` for each row of ``docs``, using each word's best segmentation.

    Score ties go to the segmentation with fewer tokens. A null or empty text has zero words and zero tokens.
    Duplicate rows and null ids are preserved; other columns are not read.
    """
    # Index every suffix of every piece, so that the search for pieces ending at a node can stop early.
    suffix_scores = {
        piece[start:]: -math.inf
        for piece in model.scores
        for start in range(len(piece))
    } | dict(model.scores)
    counter = _TrieCounter(
        docs.sparkSession.sparkContext.broadcast(suffix_scores),
        longest_piece=max(map(len, model.scores), default=1),
        unknown_score=min(model.scores.values(), default=0.0) - UNKNOWN_PENALTY,
        byte_fallback=model.byte_fallback,
    )
    encoder = WordEncoder(split_words, counter.counts, _route_by_prefix)
    return encode_words(
        docs,
        encoder,
        _sum_counts_per_document,
        "doc_id long, n_words long, n_tokens long",
    )


def _route_by_prefix(words: pa.Array) -> np.ndarray:
    prefixes = pc.utf8_slice_codeunits(
        words, 0, _ROUTING_PREFIX_LENGTH
    ).dictionary_encode()
    prefix_indices = prefixes.indices.to_numpy()
    routing_keys = string_hashes(prefixes.dictionary)[prefix_indices]
    is_skewed = np.bincount(prefix_indices)[prefix_indices] > _MAX_WORDS_PER_PREFIX
    routing_keys[is_skewed] = string_hashes(words.filter(is_skewed))
    return routing_keys


@dataclass(frozen=True)
class _TrieCounter:
    """Token counter backed by a trie of ``(score, n_tokens, children)`` nodes."""

    endings: Broadcast
    longest_piece: int
    unknown_score: float
    byte_fallback: bool

    def counts(self, words: pa.Array) -> pa.ListArray:
        """Insert the words in sorted order and return the token count at each word's terminal node."""
        order = pc.sort_indices(words).to_numpy()
        counts = np.empty(len(words), np.int32)
        root = (0.0, 0, {})
        suffix_scores = self.endings.value
        sorted_words = words.take(order).to_numpy(zero_copy_only=False)
        counts[order] = [
            self._insert(root, WORD_START + word, suffix_scores)
            for word in sorted_words
        ]
        return to_list_array(counts, np.arange(len(words) + 1))

    def _insert(self, root: tuple, word: str, suffix_scores: dict[str, float]) -> int:
        node = root
        ancestors = deque(maxlen=self.longest_piece)
        for end, char in enumerate(word, 1):
            ancestors.appendleft(node)
            children = node[2]
            if (node := children.get(char)) is None:
                node = self._new_node(word, end, ancestors, suffix_scores)
                # Words are sorted, so earlier branches are never revisited and can be pruned.
                children.clear()
                if end <= _MAX_SHARED_PREFIX_LENGTH:
                    children[char] = node
        return node[1]

    def _new_node(
        self,
        word: str,
        end: int,
        ancestors: Iterable[tuple],
        suffix_scores: dict[str, float],
    ) -> tuple:
        best_score, best_n_tokens = -math.inf, 0
        for length, (score, n_tokens, _) in enumerate(ancestors, 1):
            piece_score = suffix_scores.get(word[end - length : end])
            if length == 1 and piece_score in (None, -math.inf):
                best_score = score + self.unknown_score
                best_n_tokens = n_tokens + (
                    len(word[end - 1].encode()) if self.byte_fallback else 1
                )
            if piece_score is None:
                break
            if (score := score + piece_score) > best_score or (
                score == best_score and n_tokens + 1 < best_n_tokens
            ):
                best_score, best_n_tokens = score, n_tokens + 1
        return best_score, best_n_tokens, {}


def _sum_counts_per_document(doc_ids: pa.Array, counts: pa.ListArray) -> pa.RecordBatch:
    offsets = counts.offsets.to_numpy().astype(np.int64)
    n_tokens = np.diff(lengths_to_offsets(counts.values.to_numpy())[offsets])
    return pa.record_batch(
        {"doc_id": doc_ids, "n_words": np.diff(offsets), "n_tokens": n_tokens}
    )
