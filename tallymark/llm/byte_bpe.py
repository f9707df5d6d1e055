"""Byte-level BPE: encode with a global shuffle of distinct pre-tokens, and decode with a map-side join."""

import base64
import sys
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    get,
    lit,
    split,
    transform,
    unhex,
)

from tallymark.errors import ConfigError
from tallymark.llm.arrays import to_list_array, lengths_to_offsets, find_run_offsets
from tallymark.llm.word_shuffle import WordEncoder, encode_words

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode().hex()


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary: a mapping from token bytes to rank (also the token id), and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ConfigError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )


def read_ranks(path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """Load a vocabulary from a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return ByteBpe(
        {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
        pattern,
    )


def encode(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Tokenize ``docs``, returning one row per input row with its ``doc_id`` and the token ``ids`` of its full text.

    Pre-tokens are encoded independently, and each distinct pre-token is encoded once for the whole corpus. There are
    no special tokens. Null or empty text yields no ids. Duplicate rows and null ids pass through; other columns are
    not read.
    """
    word_encoding = tiktoken.Encoding(
        "word", pat_str=r"(?s).+", mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    merges = docs.sparkSession.sparkContext.broadcast(word_encoding)
    pre_tokenizer = partial(
        _pre_tokenize, vocabulary.pattern, _build_unsupported_char_class()
    )
    encoder = WordEncoder(pre_tokenizer, partial(_apply_bpe_merges, merges))
    return encode_words(
        docs, encoder, _build_token_id_batch, "doc_id long, ids array<int>"
    )


def decode(encoded_df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode each row's ``ids`` to bytes, adding or replacing the binary column ``decoded``.

    Uses a map-side join against a lookup table of token bytes, indexed by token id. The table's size depends only on
    the vocabulary, so it is sent to every task and no explode or shuffle is needed. A null or unknown id decodes to
    U+FFFD, and a null array decodes to empty bytes.
    """
    hex_by_id = {rank: token.hex() for token, rank in vocabulary.ranks.items()}
    # Hex keeps partial UTF-8 characters valid as strings, and a single literal sends the table to Spark in one call.
    token_table = split(
        lit(
            ",".join(
                hex_by_id.get(i, _UNKNOWN_TOKEN) for i in range(max(hex_by_id) + 1)
            )
        ),
        ",",
    )
    tokens = transform("ids", lambda token_id: get(token_table, token_id))
    return encoded_df.withColumn(
        "decoded", unhex(coalesce(array_join(tokens, "", _UNKNOWN_TOKEN), lit("")))
    )


def _pre_tokenize(pattern: str, too_new: str, texts: pa.Array) -> pa.ListArray:
    compat_pattern = regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{too_new}]", pattern
    )
    find_all = {
        False: regex.compile(pattern).findall,
        True: regex.compile(compat_pattern, regex.VERSION1).findall,
    }
    needs_compat = pc.match_substring_regex(texts, too_new).to_pylist()
    token_lists = (
        find_all[compat](text.as_py(), concurrent=False)
        for text, compat in zip(texts, needs_compat)
    )
    token_arrays = [pa.array(tokens, pa.string()) for tokens in token_lists]
    return to_list_array(
        pa.concat_arrays(token_arrays), lengths_to_offsets(list(map(len, token_arrays)))
    )


@cache
def _build_unsupported_char_class() -> str:
    """Build a character class of letters and digits known to ``regex`` but not to tiktoken's older Unicode version."""
    byte_ranks = {bytes([value]): value for value in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=r"[\p{L}\p{N}]", mergeable_ranks=byte_ranks, special_tokens={}
    )
    regex_chars = "".join(
        regex.findall(r"[\p{L}\p{N}]+", "".join(map(chr, range(sys.maxunicode))))
    )
    unsupported_chars = set(regex_chars) - set(
        bytes(probe.encode_ordinary(regex_chars)).decode()
    )
    # The maximum code point is never a letter; including it keeps the class non-empty.
    code_points = np.array([*sorted(map(ord, unsupported_chars)), sys.maxunicode])
    runs = pairwise(find_run_offsets(code_points - np.arange(len(code_points))))
    return (
        "["
        + "".join(
            f"{chr(code_points[start])}-{chr(code_points[stop - 1])}"
            for start, stop in runs
        )
        + "]"
    )


def _apply_bpe_merges(merges: Broadcast, words: pa.Array) -> pa.ListArray:
    return pa.array(
        map(merges.value.encode_ordinary, words.to_numpy(zero_copy_only=False)),
        pa.list_(pa.int32()),
    )


def _build_token_id_batch(doc_ids: pa.Array, ids: pa.ListArray) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": doc_ids, "ids": ids})
