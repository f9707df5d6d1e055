"""Reduce each text's shingle set to the shingles shared with other texts, as only those can be in an intersection.

Shingles are counted across the whole corpus. A text with too many unique shingles cannot reach the similarity
threshold, which prunes most texts. Frequent shingles bypass the count and are partitioned by text to avoid bucket skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tallymark.llm.arrays import (
    to_list_array,
    rebatch_by_bytes,
    find_run_offsets,
    mix64,
    iter_text_blocks,
)
from tallymark.llm.frequent_shingles import (
    lookup_doc_freqs,
    broadcast_frequent_shingles,
)
from tallymark.llm.parcels import (
    PAYLOAD_SCHEMA,
    ShuffleRouter,
    shuffle_payloads,
    create_router,
)
from tallymark.llm.words import build_shingle_sets

# Bytes of input text per shingle bucket.
BUCKET_BYTES = 10 << 20

# Above this limit, a block would send only a few dozen shingles to each bucket.
MOST_DIRECT_BUCKETS = 8_192

_ENTRIES_SCHEMA = pa.schema(
    {
        "shingle": pa.uint64(),
        "node": pa.int64(),
        "size": pa.int32(),
        "holders": pa.int64(),
    }
)
_SETS_SCHEMA = "node long, size int, shared array<long>, counts array<int>"


def count_distinct_shingles(text: Column, width: int) -> Column:
    """Count the distinct shingles in a non-null text."""

    @arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    build_shingle_sets(pc.ascii_lower(block), width)[1]
                    for block in iter_text_blocks(texts)
                ]
            )
        )

    return count_shingles(text)


def build_shared_shingle_sets(
    texts: DataFrame, text_bytes: int, width: int, percent: int, groups: int
) -> DataFrame:
    """Return one row, keyed by ``node``, for each text that shares at least ``percent`` percent of its shingles.

    ``size`` is the size of the full shingle set. ``shared`` lists the shared shingles in a global order from rare to
    common, and ``counts`` holds how many of them hash into each of the ``groups``.
    """
    router = create_router(
        texts.sparkSession,
        _ENTRIES_SCHEMA,
        text_bytes / BUCKET_BYTES,
        MOST_DIRECT_BUCKETS,
    )
    route_shingles = partial(
        _route_by_shingle, router, width, broadcast_frequent_shingles(texts, width)
    )
    entries = shuffle_payloads(
        texts.select("node", "text").mapInArrow(route_shingles, PAYLOAD_SCHEMA), router
    )
    shared = shuffle_payloads(
        entries.mapInArrow(
            partial(_route_shared_shingles_by_node, router), PAYLOAD_SCHEMA
        ),
        router,
    )
    return shared.mapInArrow(
        partial(_assemble_sets, router, percent, groups), _SETS_SCHEMA
    )


def _route_by_shingle(
    post: ShuffleRouter,
    width: int,
    frequent: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_bytes(batches, "text"):
        shingles, sizes = build_shingle_sets(pc.ascii_lower(block["text"]), width)
        nodes = np.repeat(block["node"].to_numpy(), sizes)
        doc_freqs = lookup_doc_freqs(frequent, shingles)
        entries = pa.record_batch(
            [shingles, nodes, np.repeat(sizes.astype(np.int32), sizes), doc_freqs],
            _ENTRIES_SCHEMA,
        )
        yield post.send(
            entries, np.where(doc_freqs > 0, mix64(nodes.view(np.uint64)), shingles)
        )


def _route_shared_shingles_by_node(
    post: ShuffleRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entries in post.contents(batches):
        estimated_freqs = entries["holders"].to_numpy()
        exact_freqs = _count_occurrences(entries["shingle"].to_numpy())
        doc_freqs = np.where(estimated_freqs > 0, estimated_freqs + 1, exact_freqs)
        shared = (
            entries.drop_columns("holders")
            .append_column("holders", pa.array(doc_freqs))
            .filter(doc_freqs > 1)
        )
        yield post.send(shared, mix64(shared["node"].to_numpy().view(np.uint64)))


def _assemble_sets(
    post: ShuffleRouter, percent: int, groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entries in post.contents(batches):
        thresholds = percent * entries["size"].to_numpy().astype(np.int64)
        entries = entries.filter(
            100 * _count_occurrences(entries["node"].to_numpy()) >= thresholds
        )
        entries = entries.sort_by(
            [(name, "ascending") for name in ("node", "holders", "shingle")]
        )
        shingles = entries["shingle"].to_numpy()
        node_offsets = find_run_offsets(entries["node"].to_numpy())
        count_offsets = np.arange(len(node_offsets)) * groups
        bin_indices = np.repeat(count_offsets[:-1], np.diff(node_offsets)) + (
            mix64(shingles) % groups
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "node": entries["node"].take(node_offsets[:-1]),
                "size": entries["size"].take(node_offsets[:-1]),
                "shared": to_list_array(shingles.view(np.int64), node_offsets),
                "counts": to_list_array(
                    np.bincount(bin_indices, minlength=count_offsets[-1]).astype(
                        np.int32
                    ),
                    count_offsets,
                ),
            }
        )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the number of times each element occurs in ``values``, in input order."""
    order = np.argsort(values)
    counts = np.empty(len(values), np.int64)
    run_lengths = np.diff(find_run_offsets(values[order]))
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts
