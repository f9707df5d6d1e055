"""Shuffle large numbers of small records by batching them into a few rows.

One row per word or shingle would cost several times the corpus in shuffle bytes and Spark's per-row overhead. Instead,
the records that one block sends to one bucket are serialized into a compressed columnar payload, stored in the
``parcel`` column of a single row.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from tallymark.llm.arrays import rebatch_by_bytes, argsort_and_group
from tallymark.runtime.session import get_fixed_partition_count

PAYLOAD_SCHEMA = "bucket int, parcel binary"

_HUB_BUFFER_BYTES = 8 << 20


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records with a given ``schema`` to a fixed number of hash ``buckets``.

    With millions of buckets, a block has at most one record per bucket. The shuffle then runs in two stages: records
    first go to one of the ``hubs``, intermediate buckets that each combine many blocks' records for a subset of the
    final buckets. This keeps payloads large in both stages at any scale.
    """

    schema: pa.Schema
    buckets: int
    hubs: int = 0

    def send(self, records: pa.RecordBatch, hashes: np.ndarray) -> pa.RecordBatch:
        """Partition records into payloads so that equal ``hashes`` are routed to the same bucket."""
        bucket_ids = hashes % self.buckets
        if not self.hubs:
            return _partition_by_bucket(records, bucket_ids)
        return _partition_by_bucket(
            records.append_column("bucket", pa.array(bucket_ids, pa.uint32())),
            bucket_ids % self.hubs,
        )

    def forward(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repartition the payloads received by a hub into payloads for their final buckets."""
        schema_with_bucket = self.schema.append(pa.field("bucket", pa.uint32()))
        for batch in rebatch_by_bytes(batches, "parcel", _HUB_BUFFER_BYTES):
            records = pa.concat_batches(
                list(
                    deserialize_payloads(
                        batch["parcel"].to_pylist(), schema_with_bucket
                    )
                )
            )
            yield _partition_by_bucket(
                records.drop_columns("bucket"), records["bucket"].to_numpy()
            )

    def contents(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one record batch per bucket from a partition of ``shuffle_payloads`` output."""
        return (records for records, _ in self.portions(batches, math.inf))

    def portions(
        self, batches: Iterable[pa.RecordBatch], max_bytes: float
    ) -> Iterator[tuple[pa.RecordBatch, bool]]:
        """Yield ``contents`` in chunks of up to about ``max_bytes``, each flagged with whether it is a whole bucket."""
        rows = (
            row
            for batch in batches
            for row in zip(batch["bucket"].to_pylist(), batch["parcel"])
        )
        for _, bucket_rows in groupby(rows, itemgetter(0)):
            buffer = []
            remaining_bytes = max_bytes
            is_whole_bucket = True
            for records in deserialize_payloads(
                (payload.as_buffer() for _, payload in bucket_rows), self.schema
            ):
                if remaining_bytes <= 0:
                    yield _drain_buffer(buffer), False
                    remaining_bytes = max_bytes
                    is_whole_bucket = False
                buffer.append(records)
                remaining_bytes -= records.get_total_buffer_size()
            yield _drain_buffer(buffer), is_whole_bucket


def create_router(
    spark: SparkSession,
    schema: pa.Schema,
    min_buckets: float,
    max_direct_buckets: float = math.inf,
) -> ShuffleRouter:
    """Create a router with at least ``min_buckets`` buckets, divided evenly among partitions.

    The router uses a two-stage shuffle if the bucket count exceeds ``max_direct_buckets``.
    """
    num_partitions = get_fixed_partition_count(spark)
    num_buckets = num_partitions * max(math.ceil(min_buckets / num_partitions), 1)
    return ShuffleRouter(
        schema,
        num_buckets,
        math.isqrt(num_buckets) if num_buckets > max_direct_buckets else 0,
    )


def shuffle_payloads(
    payloads_df: DataFrame, router: ShuffleRouter | None = None
) -> DataFrame:
    """Shuffle payloads, assigning buckets to partitions round-robin and sorting each partition by bucket."""
    num_partitions = get_fixed_partition_count(payloads_df.sparkSession)
    if router and router.hubs:
        # A hub's records need not be co-located, so salt by source partition to spread a hub over several tasks.
        salted_df = payloads_df.withColumn(
            "branch", spark_partition_id() % math.ceil(num_partitions / router.hubs)
        )
        hub_df = salted_df.repartitionById(
            num_partitions, col("bucket") + col("branch") * router.hubs
        )
        payloads_df = hub_df.sortWithinPartitions("bucket").mapInArrow(
            router.forward, PAYLOAD_SCHEMA
        )
    return payloads_df.repartitionById(num_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )


def serialize_payloads(records: pa.RecordBatch, offsets: np.ndarray) -> pa.Array:
    """Split ``records`` at ``offsets`` and serialize each slice as a compressed payload."""
    compress = zstandard.ZstdCompressor(level=1).compress
    chunks = (
        records.slice(start, stop - start) for start, stop in pairwise(offsets.tolist())
    )
    return pa.array(
        (compress(chunk.serialize()) for chunk in chunks),
        pa.binary(),
        size=len(offsets) - 1,
    )


def deserialize_payloads(
    payloads: Iterable[bytes], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decompress and deserialize each payload into a record batch."""
    decompress = zstandard.ZstdDecompressor().decompress
    return (
        pa.ipc.read_record_batch(pa.py_buffer(decompress(payload)), schema)
        for payload in payloads
    )


def _partition_by_bucket(
    records: pa.RecordBatch, bucket_ids: np.ndarray
) -> pa.RecordBatch:
    """Return one payload per non-empty bucket, in ascending bucket order, preserving record order within each."""
    order, offsets = argsort_and_group(bucket_ids)
    distinct_bucket_ids = pa.array(bucket_ids[order[offsets[:-1]]], pa.int32())
    return pa.record_batch(
        {
            "bucket": distinct_bucket_ids,
            "parcel": serialize_payloads(records.take(order), offsets),
        }
    )


def _drain_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the buffered batches and clear the buffer so the records are not held in memory twice."""
    combined = pa.concat_batches(buffer)
    buffer.clear()
    return combined
