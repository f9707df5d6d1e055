"""Detect hot shingles: word n-grams that occur in enough documents to skew a bucket.

Frequencies are estimated from a sample. Operators use them only to route records, so results remain exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod

from tallymark.functions.ordering import descending
from tallymark.llm.arrays import rebatch_by_bytes
from tallymark.llm.words import build_shingle_sets
from tallymark.operators.ranking import get_top_n_per_group
from tallymark.runtime.settings import get_hot_key_threshold

# Keep only the most frequent shingles per hash slice, which caps the collected and broadcast table at 8 MB.
_SLICES = 500
_FREQUENT_PER_SLICE = 1_000

# A shingle shared by this many documents never turns its bucket into a straggler.
_DEFAULT_HEAVY_KEY_THRESHOLD = 1_000

_SAMPLED_DOC_FREQ = 8


def get_heavy_key_threshold(texts: DataFrame) -> int:
    """How many documents may send one shingle to one bucket: ``spark.tallymark.heavyKeyRows`` if that is set."""
    return get_hot_key_threshold(texts.sparkSession) or _DEFAULT_HEAVY_KEY_THRESHOLD


def broadcast_frequent_shingles(texts: DataFrame, width: int) -> Broadcast:
    """Broadcast a table of the most frequent ``width``-word shingles in the ``text`` column.

    The ``holders`` column contains each shingle's estimated document frequency.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            shingles, doc_freqs = np.unique(
                build_shingle_sets(batch["text"], width)[0], return_counts=True
            )
            yield pa.record_batch(
                {"shingle": shingles.view(np.int64), "holders": doc_freqs}
            )

    threshold = get_heavy_key_threshold(texts)
    fraction = min(1.0, _SAMPLED_DOC_FREQ / threshold)
    frequent_df = (
        texts.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(count_doc_freqs, "shingle long, holders long")
        .groupBy("shingle")
        .agg(ceil(F.sum("holders") / fraction).alias("holders"))
        .filter(col("holders") * 2 >= threshold)
        .withColumn("slice", pmod("shingle", lit(_SLICES)))
    )
    top_df = get_top_n_per_group(
        frequent_df, ["slice"], descending("holders", "shingle"), _FREQUENT_PER_SLICE
    )
    return texts.sparkSession.sparkContext.broadcast(
        top_df.select("shingle", "holders").toArrow().combine_chunks()
    )


def lookup_doc_freqs(frequent_shingles: Broadcast, shingles: np.ndarray) -> np.ndarray:
    """Return each shingle hash's document frequency as estimated by ``broadcast_frequent_shingles``, or 0 if absent."""
    indices = pc.index_in(shingles.view(np.int64), frequent_shingles.value["shingle"])
    return frequent_shingles.value["holders"].take(indices).fill_null(0).to_numpy()
