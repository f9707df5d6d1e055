"""Approximate nearest neighbours by multi-index hashing, reranked by exact Euclidean distance.

The index is hash-partitioned into shards and the queries into blocks, both on id and vector, so a task holds a bounded
number of each however many vectors are similar. Each query expands its Hamming radius until it would cover a vector
as close as its k-th best with the requested confidence. The radius therefore adapts to the data: it stays small where
neighbours are close, and grows where they are barely closer than other vectors.

A search group (the ``tour`` column) pairs a query block with many shards, which are scanned in sequence while keeping
a running top k. Queries and results are thus shuffled once per group, and later shards need a smaller radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallymark.errors import ConfigError
from tallymark.functions.ordering import ascending
from tallymark.llm.arrays import iter_groups
from tallymark.llm.documents import require_positive
from tallymark.llm.multi_index import CODE_BITS, BinaryCoder, MultiIndex, learn_coder
from tallymark.operators.ranking import get_top_n_per_group
from tallymark.runtime.session import get_fixed_partition_count
from tallymark.sources.parquet import create_empty_df

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"

_SEARCH_GROUP_KEYS = ["tour", "shard"]

# Sentinel shard id that sorts a search group's queries before its index shards.
_QUERY_SHARD = -1


@dataclass(frozen=True)
class SearchSettings:
    """Settings for approximate nearest-neighbour search.

    ``confidence`` is the probability of finding the k-th neighbour; closer ones are more likely to be found.
    The rotation is fitted on at most ``training_rows`` vectors, sampled by hash, and every vector is indexed.
    A task holds about ``shard_rows`` vectors and ``block_rows`` queries at a time, and a search group has at most
    ``tour_shards`` shards.
    """

    confidence: float = 0.95
    training_rows: int = 10_000
    shard_rows: int = 16_384
    block_rows: int = 4_096
    tour_shards: int = 64

    def __post_init__(self) -> None:
        require_positive(
            training_rows=self.training_rows,
            shard_rows=self.shard_rows,
            block_rows=self.block_rows,
        )
        require_positive(tour_shards=self.tour_shards)
        if not 0 < self.confidence < 1:
            raise ConfigError(
                f"confidence must lie between 0 and 1, not {self.confidence}"
            )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query. Both inputs need ``vec_id`` and ``embedding``.

    The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision Euclidean distance.
    Ties go to the smaller id. A query never matches its own id, and gets all others if there are fewer than ``k``.

    A row is skipped if its id or vector is null, or if the vector is zero, contains a null or non-finite value, or
    does not have the most common dimension in ``vectors``. Duplicate ids count once, at their minimum distance. Other
    columns are not read.
    """
    require_positive(k=k)
    spark, vectors, queries = (
        vectors.sparkSession,
        _select_valid_vectors(vectors),
        _select_valid_vectors(queries),
    )
    length_counts_df = vectors.groupBy(size("embedding").alias("length")).count()
    if (
        most_common := length_counts_df.orderBy(desc("count"), "length").first()
    ) is None:
        return create_empty_df(spark, StructType.fromDDL(_RESULT_SCHEMA))
    vectors, queries = (
        df.filter(size("embedding") == most_common["length"])
        for df in (vectors, queries)
    )

    num_sample_buckets = max(most_common["count"] // settings.training_rows, 1)
    sample = (
        vectors.filter(_hash_partition_id(num_sample_buckets) == 0)
        .orderBy(_vector_hash())
        .limit(settings.training_rows)
        .toArrow()
    )
    if not sample:
        sample = vectors.orderBy(_vector_hash()).limit(1).toArrow()
    coder = spark.sparkContext.broadcast(
        tuple(learn_coder(np.unique(_to_embedding_matrix(sample), axis=0)))
    )

    search = _NeighbourSearch(coder, k, NormalDist().inv_cdf(settings.confidence))
    return _best(
        _build_search_groups(
            vectors, most_common["count"], queries, settings
        ).mapInArrow(search.on_tours, _CANDIDATES_SCHEMA),
        k,
    )


def _build_search_groups(
    vectors: DataFrame, vector_count: int, queries: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Build contiguous search groups, each a query block followed by its shards. Each block-shard pair occurs once."""
    num_partitions = get_fixed_partition_count(vectors.sparkSession)
    num_shards = math.ceil(vector_count / settings.shard_rows)
    num_blocks = max(math.ceil(queries.count() / settings.block_rows), 1)
    groups_per_block = min(
        math.ceil(max(num_shards / settings.tour_shards, num_partitions / num_blocks)),
        num_shards,
    )
    shards_df = (
        vectors.distinct()
        .withColumns(
            {
                "shard": _hash_partition_id(num_shards),
                "block": _explode_partition_ids(num_blocks),
            }
        )
        .withColumn("turn", col("shard") % groups_per_block)
    )
    query_blocks_df = queries.distinct().withColumns(
        {
            "shard": lit(_QUERY_SHARD),
            "block": _hash_partition_id(num_blocks),
            "turn": _explode_partition_ids(groups_per_block),
        }
    )
    group_id = (col("block") * groups_per_block + col("turn")).alias("tour")
    groups_df = shards_df.unionByName(query_blocks_df).select(
        group_id, "shard", "vec_id", "embedding"
    )
    # Groups are small but compute-heavy, so assign them round-robin to partitions that Spark cannot coalesce.
    return groups_df.repartitionById(
        num_partitions, (col("tour") % num_partitions).cast("int")
    ).sortWithinPartitions(_SEARCH_GROUP_KEYS)


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: (F.abs(x) < math.inf).eqNullSafe(True))
    is_nonzero = exists(vector, lambda x: x != 0)
    valid_df = rows.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(
        col("vec_id").cast("bigint").alias("vec_id"), vector.alias("embedding")
    )


def _vector_hash() -> Column:
    return xxhash64("vec_id", "embedding")


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(_vector_hash(), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(num_partitions - 1)))


def _best(found: DataFrame, k: int) -> DataFrame:
    deduplicated_df = found.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked_df = get_top_n_per_group(
        deduplicated_df, ["query_id"], ascending("score", "vec_id"), k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


class _Nearest(NamedTuple):
    """The running top-k neighbours of a query, nearest first."""

    ids: np.ndarray
    scores: np.ndarray

    def with_candidates(
        self, ids: np.ndarray, scores: np.ndarray, k: int
    ) -> "_Nearest":
        """Merge in the candidates and return the top ``k``, keeping the minimum score for each id."""
        within_cutoff = scores <= (self.scores[-1] if len(self.ids) == k else np.inf)
        if not within_cutoff.any():
            return self
        ids = np.concatenate([self.ids, ids[within_cutoff]])
        scores = np.concatenate([self.scores, scores[within_cutoff]])
        order = np.lexsort((ids, scores))
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
        return _Nearest(ids[order], scores[order])


@dataclass(frozen=True)
class _NeighbourSearch:
    coder: Broadcast
    k: int
    deviations: float

    def on_tours(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each search group, yield the top ``k`` neighbours of each query across the group's shards."""
        for _, group_batches in groupby(
            iter_groups(batches, _SEARCH_GROUP_KEYS),
            lambda batch: batch["tour"][0].as_py(),
        ):
            block = next(group_batches)
            if block["shard"][0].as_py() != _QUERY_SHARD:
                continue
            found = [_Nearest(np.empty(0, np.int64), np.empty(0))] * len(block)
            for shard in group_batches:
                found = list(self._in_shard(shard, block, found))
            query_ids = np.repeat(
                block["vec_id"].to_numpy(), [len(nearest.ids) for nearest in found]
            )
            yield pa.record_batch(
                [query_ids, *map(np.concatenate, zip(*found))],
                ["query_id", "vec_id", "score"],
            )

    def _in_shard(
        self, shard: pa.RecordBatch, block: pa.RecordBatch, found: list[_Nearest]
    ) -> Iterator[_Nearest]:
        coder = BinaryCoder(*self.coder.value)
        vectors = _to_embedding_matrix(shard)
        ids = shard["vec_id"].to_numpy()
        index = MultiIndex(coder.codes(vectors))
        norms = np.linalg.norm(vectors - coder.centre, axis=1)
        norm_range = (norms.min(), norms.max())
        queries = _to_embedding_matrix(block)
        for query_id, query, code, nearest in zip(
            block["vec_id"].to_numpy(), queries, coder.codes(queries), found
        ):
            query_norm = np.linalg.norm(query - coder.centre)
            for radius, candidates in enumerate(index.rings(code)):
                if len(candidates := candidates[ids[candidates] != query_id]):
                    distances = np.sqrt(
                        np.square(vectors[candidates] - query).sum(axis=1)
                    )
                    nearest = nearest.with_candidates(
                        ids[candidates], distances, self.k
                    )
                if len(nearest.ids) == self.k and radius >= self._radius_for(
                    nearest.scores[-1], query_norm, *norm_range
                ):
                    break
            yield nearest

    def _radius_for(
        self, distance: float, query_norm: float, min_norm: float, max_norm: float
    ) -> float:
        """Return the Hamming radius that covers a vector at ``distance`` from a query with the requested confidence.

        A hyperplane separates two vectors with probability angle / pi. This assumes the widest angle that the norms
        of the shard's vectors allow.
        """
        vector_norm = min(
            max(math.sqrt(max(query_norm**2 - distance**2, 0)), min_norm), max_norm
        )
        cosine = (
            (query_norm**2 + vector_norm**2 - distance**2)
            / (2 * query_norm * vector_norm)
            if query_norm * vector_norm
            else -1
        )
        flip_prob = math.acos(min(max(cosine, -1), 1)) / math.pi
        return CODE_BITS * flip_prob + self.deviations * math.sqrt(
            CODE_BITS * flip_prob * (1 - flip_prob)
        )
