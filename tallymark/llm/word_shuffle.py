"""Encode every word of a corpus while processing each distinct word only once.

1. Each block of texts is dictionary-encoded into a vocabulary and a code for every word position.
2. The vocabularies are shuffled into buckets. A bucket encodes each of its words once for the whole corpus.
3. The encodings are joined back to their blocks and reassembled by position.

A word is shuffled once per block regardless of its frequency, so frequent words cannot skew a bucket. The positions,
which make up most of the data, are written once to a bucketed table and never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    sort_array,
    spark_partition_id,
    struct,
)

from tallymark.llm.arrays import (
    to_list_array,
    rebatch_by_bytes,
    lengths_to_offsets,
    argsort_and_group,
    find_run_offsets,
    string_hashes,
)
from tallymark.llm.documents import select_id_and_text
from tallymark.llm.parcels import (
    PAYLOAD_SCHEMA,
    shuffle_payloads,
    serialize_payloads,
    deserialize_payloads,
)
from tallymark.llm.words import dictionary_encode_words
from tallymark.runtime.session import get_fixed_partition_count
from tallymark.sources.bucketed import compute_bucket_count, materialize_bucketed

# Larger blocks reduce the number of times a word is shuffled.
BLOCK_BYTES = 12 << 20

# A bucket's cache of words and encodings is cleared when it exceeds this size, so some words are encoded again.
MEMORY_BYTES = 64 << 20

# Blocks with the same ``shelf`` key share a file and are reassembled together.
# More keys balance the load better; fewer keys write fewer files.
_BUCKETS_PER_TASK = 4

_POSITIONS_PER_BATCH = 250_000

# Payloads store concatenated words or encodings with their lengths, which compress far better than offsets.
_WORDS_SCHEMA = pa.schema({"lengths": pa.list_(pa.int32()), "content": pa.string()})
_ENCODINGS_SCHEMA = pa.schema(
    {"lengths": pa.list_(pa.int32()), "content": pa.list_(pa.int32())}
)
_BLOCKS_SCHEMA = (
    "block int, doc_ids array<long>, lengths array<long>, positions binary, routes binary, "
    "words array<struct<bucket: int, parcel: binary>>"
)

# Blocks are multi-megabyte rows that are already compressed. By default, Parquet buffers 100 rows before a size check.
_LARGE_ROW_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class WordEncoder:
    """Encoding callbacks: ``split`` splits texts into words, and ``translate`` maps each word to a list of int32s.

    ``route`` assigns an unsigned partition key to each distinct word in a block; words with equal keys share a bucket.
    """

    split: Callable[[pa.Array], pa.ListArray]
    translate: Callable[[pa.Array], pa.ListArray]
    route: Callable[[pa.Array], np.ndarray] = string_hashes


ResultBuilder = Callable[[pa.Array, pa.ListArray], pa.RecordBatch]


def encode_words(
    docs_df: DataFrame, translation: WordEncoder, finish: ResultBuilder, schema: str
) -> DataFrame:
    """Encode the words of each document and return the rows built by ``finish``, which must match ``schema``.

    ``finish`` receives a batch of doc ids and, for each document, the encoded values of its words in order.
    """
    spark = docs_df.sparkSession
    split_and_route = partial(
        _split_and_route_words,
        translation,
        get_fixed_partition_count(spark),
        BLOCK_BYTES,
    )
    bucket_key = (
        spark_partition_id() * _BUCKETS_PER_TASK + col("block") % _BUCKETS_PER_TASK
    )
    blocks_df = (
        select_id_and_text(docs_df)
        .mapInArrow(split_and_route, _BLOCKS_SCHEMA)
        .withColumn("shelf", bucket_key)
    )
    blocks_df = materialize_bucketed(blocks_df, "shelf", _LARGE_ROW_PARQUET_OPTIONS)

    encodings_df = (
        shuffle_payloads(blocks_df.select("shelf", "block", inline("words")))
        .mapInArrow(
            partial(_encode_payloads, translation.translate, MEMORY_BYTES),
            f"shelf int, block int, {PAYLOAD_SCHEMA}",
        )
        .repartition(compute_bucket_count(spark), "shelf")
        .groupBy("shelf", col("block").alias("answered"))
        .agg(
            sort_array(collect_list(struct("bucket", "parcel")))["parcel"].alias(
                "answers"
            )
        )
        .withColumnRenamed("shelf", "asker")
    )
    # An equality test would add the block to the join's partitioning keys, so Spark could not use the bucketing.
    join_condition = (col("shelf") == col("asker")) & col("block").between(
        col("answered"), col("answered")
    )
    joined_df = blocks_df.join(encodings_df.hint("merge"), join_condition, "left")
    return joined_df.select(
        "doc_ids", "lengths", "positions", "routes", "answers"
    ).mapInArrow(partial(_reassemble_documents, finish), schema)


def _split_and_route_words(
    translation: WordEncoder,
    buckets: int,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block_id, block in enumerate(rebatch_by_bytes(batches, "text", block_bytes)):
        words = dictionary_encode_words(translation.split(block["text"]))
        # Assign small codes to frequent words for better compression.
        frequency_order = np.argsort(-np.bincount(words.codes), kind="stable")
        vocabulary = words.vocabulary.take(frequency_order).cast(pa.string())
        word_buckets = translation.route(vocabulary) % buckets
        bucket_order, offsets = argsort_and_group(word_buckets)
        bucket_ids = word_buckets[bucket_order[offsets[:-1]]].astype(np.int32)
        payloads = pa.record_batch(
            {
                "bucket": bucket_ids,
                "parcel": _serialize_words(vocabulary.take(bucket_order), offsets),
            }
        )
        yield pa.record_batch(
            {
                "block": pa.array([block_id], pa.int32()),
                "doc_ids": to_list_array(block["doc_id"], [0, len(block)]),
                "lengths": to_list_array(np.diff(words.bounds), [0, len(block)]),
                "positions": [
                    _compress_uint32(_invert_permutation(frequency_order)[words.codes])
                ],
                "routes": [_compress_uint32(word_buckets)],
                "words": to_list_array(payloads.to_struct_array(), [0, len(payloads)]),
            }
        )


def _encode_payloads(
    translate: Callable[[pa.Array], pa.ListArray],
    memory_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each payload of words with a payload of their encodings."""
    cached_words, cached_encodings = empty_cache = pa.array([], pa.string()), pa.array(
        [], pa.list_(pa.int32())
    )
    for batch in rebatch_by_bytes(batches, "parcel"):
        if cached_words.nbytes + cached_encodings.nbytes > memory_bytes:
            cached_words, cached_encodings = empty_cache
        word_arrays = list(
            map(
                _deserialize_words,
                deserialize_payloads(batch["parcel"].to_pylist(), _WORDS_SCHEMA),
            )
        )
        # Dictionary indices follow the order of first occurrence, so cached words keep their indices.
        dict_array = pa.concat_arrays([cached_words, *word_arrays]).dictionary_encode()
        cached_encodings = pa.concat_arrays(
            [cached_encodings, translate(dict_array.dictionary[len(cached_words) :])]
        )
        payloads = _serialize_encodings(
            cached_encodings.take(dict_array.indices[len(cached_words) :]),
            lengths_to_offsets(list(map(len, word_arrays))),
        )
        cached_words = dict_array.dictionary
        yield batch.drop_columns("parcel").append_column("parcel", payloads)


def _reassemble_documents(
    finish: ResultBuilder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, doc_lengths, positions, word_buckets, payloads in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        encoding_batches = deserialize_payloads(
            payloads.as_py() or [], _ENCODINGS_SCHEMA
        )
        encoding_lengths, values = (
            column.combine_chunks().flatten()
            for column in pa.Table.from_batches(encoding_batches, _ENCODINGS_SCHEMA)
        )
        encodings = to_list_array(
            values, lengths_to_offsets(encoding_lengths.to_numpy())
        ).take(
            _invert_permutation(
                argsort_and_group(_decompress_uint32(word_buckets.as_py()))[0]
            )
        )
        codes = _decompress_uint32(positions.as_py())
        doc_offsets = lengths_to_offsets(doc_lengths.values.to_numpy())
        for start, stop in pairwise(
            find_run_offsets(doc_offsets[:-1] // _POSITIONS_PER_BATCH)
        ):
            word_encodings = encodings.take(
                codes[doc_offsets[start] : doc_offsets[stop]]
            )
            value_offsets = word_encodings.offsets.to_numpy()[
                doc_offsets[start : stop + 1] - doc_offsets[start]
            ]
            yield finish(
                doc_ids.values[start:stop],
                to_list_array(word_encodings.values, value_offsets),
            )


def _serialize_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    columns = [
        to_list_array(pc.binary_length(words), offsets),
        pc.binary_join(to_list_array(words, offsets), ""),
    ]
    return serialize_payloads(
        pa.record_batch(columns, _WORDS_SCHEMA), np.arange(len(offsets))
    )


def _deserialize_words(parcel: pa.RecordBatch) -> pa.Array:
    offsets = lengths_to_offsets(parcel["lengths"].flatten().to_numpy()).astype(
        np.int32
    )
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), parcel["content"][0].as_buffer()
    )


def _serialize_encodings(encodings: pa.ListArray, offsets: np.ndarray) -> pa.Array:
    content = to_list_array(encodings.values, encodings.offsets.to_numpy()[offsets])
    columns = [to_list_array(encodings.value_lengths(), offsets), content]
    return serialize_payloads(
        pa.record_batch(columns, _ENCODINGS_SCHEMA), np.arange(len(offsets))
    )


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.uint32)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _compress_uint32(values: np.ndarray) -> bytes:
    """Compress uint32 values with zstd after a byte shuffle that groups bytes of equal significance."""
    return zstandard.compress(
        values.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_uint32(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(4, -1)
        .T.flatten()
        .view("<u4")
    )
