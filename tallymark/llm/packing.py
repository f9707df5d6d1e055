"""Pack tokenized documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

A single packing plan for the whole corpus is built from a histogram of piece lengths. Each piece is then assigned a
slot based on its rank by length, so no task ever holds more than its own range of pieces.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from tokenizers import Tokenizer

from tallymark.errors import ConfigError, InputError
from tallymark.functions.ordering import ascending
from tallymark.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from tallymark.llm.documents import pack_columns, require_positive, unpack_columns
from tallymark.llm.packing_plan import best_fit_decreasing, reduce_by_dominance
from tallymark.llm.word_shuffle import WordEncoder, encode_words
from tallymark.llm.words import split_words
from tallymark.operators.ranking import rank_rows
from tallymark.runtime.scratch import materialize

CAPACITY = 4096

_WORDS_PER_CALL = 500

# Sample text with mixed whitespace, used to check that a tokenizer encodes each word independently.
_PROBE_TEXT = " Two words,\tthen\n\n1  more "


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of ``capacity`` tokens plus any remainder.

    The output has ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``,
    encoded as little-endian uint32. A null or empty text yields one piece containing only ``end_id``. Duplicate rows
    and null ids are processed normally; other columns are not read.

    Each distinct word is tokenized once, so ``tokenizer`` must discard the whitespace between words.
    """
    require_positive(capacity=capacity)
    per_word_encoding = tokenizer.encode(
        _PROBE_TEXT.split(), is_pretokenized=True, add_special_tokens=False
    )
    if (
        tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        != per_word_encoding.ids
    ):
        raise ConfigError(
            "the tokenizer encodes white space, so its words cannot be tokenized one by one"
        )
    if tokenizer.truncation or tokenizer.padding:
        raise ConfigError("the tokenizer must neither truncate nor pad")
    encoder = WordEncoder(
        split_words,
        partial(_tokenize, docs.sparkSession.sparkContext.broadcast(tokenizer)),
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return encode_words(
        docs, encoder, partial(_build_piece_batch, end_id, capacity), schema
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset``, both 0-based with no gaps, and ``by_dominance``.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. ``by_dominance`` flags sequences
    fixed by the dominance reduction; the others are filled by best fit. Pieces of equal length are assigned in order
    of ``doc_id`` and ``piece``, and each duplicate row gets its own slot.
    """
    require_positive(capacity=capacity)
    sort_keys = {name: col(name) for name in ("length", "doc_id", "piece")} | {
        "origin": spark_partition_id()
    }
    materialized_df = materialize(pack_columns(pieces, **sort_keys))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InputError(
            f"{histogram[None]} pieces have a length that is not between 1 and {capacity}"
        )

    rank_ranges_df = broadcast(
        pieces.sparkSession.createDataFrame(_plan_rank_ranges(histogram, capacity))
    )
    index_in_run = col("rank") - col("first_rank")
    is_in_run = (
        (col("length") == col("run_length"))
        & (index_in_run >= 0)
        & (index_in_run < col("pieces"))
    )
    assigned_df = rank_rows(materialized_df, ascending(*sort_keys)).join(
        rank_ranges_df, is_in_run
    )
    output_columns = {
        "sequence_id": col("first_sequence")
        + call_function("div", index_in_run, col("copies")),
        "offset": col("first_offset") + index_in_run % col("copies") * col("length"),
        "by_dominance": col("is_fixed") == 1,
    }
    return unpack_columns(assigned_df, output_columns)


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``length``, its ``ids``, and its pieces' ordered ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .select(
            "sequence_id",
            "length",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _plan_rank_ranges(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build the packing plan as rank ranges ordered by length, one for each length in each pattern.

    Each length adds only a few patterns, and a pattern has fewer than ``sqrt(2 * capacity)`` distinct lengths, so the
    table size is bounded regardless of corpus size.
    """
    fixed_patterns, remaining_counts = reduce_by_dominance(histogram, capacity)
    runs, sequence_id = [], 0
    for i, pattern in enumerate(
        [*fixed_patterns, *best_fit_decreasing(remaining_counts, capacity)]
    ):
        offset = 0
        for length, copies in pattern.runs:
            runs.append(
                (
                    length,
                    sequence_id,
                    offset,
                    copies,
                    copies * pattern.sequences,
                    i < len(fixed_patterns),
                )
            )
            offset += length * copies
        sequence_id += pattern.sequences
    column_names = [
        "run_length",
        "first_sequence",
        "first_offset",
        "copies",
        "pieces",
        "is_fixed",
    ]
    columns = dict(
        zip(
            column_names,
            np.array(sorted(runs), np.int64).reshape(-1, len(column_names)).T,
        )
    )
    return pa.table(
        {**columns, "first_rank": lengths_to_offsets(columns["pieces"])[:-1] + 1}
    )


def _tokenize(tokenizer: Broadcast, words: pa.Array) -> pa.ListArray:
    ids = [np.empty(0, np.int32)]
    lengths = [np.empty(0, np.int64)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        word_batch = (
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoding = tokenizer.value.encode(
            word_batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        lengths.append(
            np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
            )
        )
    return to_list_array(
        np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
    )


def _build_piece_batch(
    end_id: int, capacity: int, doc_ids: pa.Array, ids: pa.ListArray
) -> pa.RecordBatch:
    tokens = np.insert(
        ids.flatten().to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:], end_id
    )
    doc_lengths = ids.value_lengths().to_numpy().astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": [
                piece.tobytes()
                for piece in np.split(tokens, lengths_to_offsets(piece_lengths)[1:-1])
            ],
        }
    )
