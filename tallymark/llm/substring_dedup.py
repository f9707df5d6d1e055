"""Remove passages that also occur in an earlier document, by partitioning word windows into super-k-mers.

A window's minimiser is the minimum hash of its word n-grams. Equal windows have equal minimisers, and consecutive
windows usually share one. Such a run of windows is sent to the minimiser's bucket as a single string, a super-k-mer,
so the shuffle is about three times the text size instead of one copy per window. Each bucket sorts its windows and
compares their words, so hash collisions cannot affect the result.

Frequent n-grams sort last in the minimiser order, so the windows around a common line do not all land in one bucket.
Windows made up entirely of frequent n-grams are salted. Each salt forwards only the earliest document's copy of each
distinct window, and these candidates are compared in a second, much smaller shuffle keyed by window hash. A bucket
that is still too large is processed in chunks, each treated as a separate salt.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    make_valid_utf8,
    octet_length,
    struct,
    when,
    xxhash64,
)

from tallymark.llm.arrays import (
    to_list_array,
    rebatch_by_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    mix64,
    string_hashes,
)
from tallymark.llm.documents import (
    WORD_PATTERN,
    pack_columns,
    given,
    select_id_and_text,
    nondeterministic_arrow_udf,
    require_positive,
    unpack_columns,
    sanitize_text,
)
from tallymark.llm.frequent_shingles import (
    lookup_doc_freqs,
    broadcast_frequent_shingles,
    get_heavy_key_threshold,
)
from tallymark.llm.parcels import (
    PAYLOAD_SCHEMA,
    ShuffleRouter,
    shuffle_payloads,
    create_router,
)
from tallymark.llm.words import (
    DictionaryEncodedWords,
    dictionary_encode_words,
    hash_ngrams,
    split_words,
    find_canonical_windows,
    sliding_windows,
)
from tallymark.operators.lookup import Master
from tallymark.runtime.scratch import materialize, materialize_with_metric

WINDOW_WORDS = 50
BUCKET_BYTES = 8 << 20

_MINIMISER_WORDS = 4
_SHUFFLE_AMPLIFICATION = 3
_BUCKETS_PER_CHUNK = 2
_WINDOWS_PER_BATCH = 20_000

# ``text_key`` distinguishes texts with the same id, and ``start`` is the index of the first word in its document.
_SUPER_KMER_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_key": pa.int64(),
        "start": pa.int32(),
        "words": pa.string(),
        "is_salted": pa.bool_(),
    }
)

# Each row is a span to remove or, if ``words`` is set, a candidate window still to be compared across salts.
_MATCHES_SCHEMA = "doc_id long, text_key long, start int, stop int, words string"

_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_REMOVAL_RESULT_SCHEMA = (
    "text string, spans array<struct<start: int, stop: int>>, words long"
)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from each row of ``docs`` every run of ``window`` words that also occurs in a document with a smaller id.

    ``text`` keeps the remaining words with their trailing whitespace. ``removed_spans`` lists the removed word index
    ranges, from ``start`` (inclusive) to ``stop`` (exclusive), and ``n_removed`` counts their words; both overwrite
    existing columns of the same name. Windows are matched against the original input, and repeats within a single
    document are kept.

    Null, empty and short texts are returned unchanged. Rows with the same id are not deduplicated against each other.
    Null ids sort last.
    """
    require_positive(window=window)
    join_keys = ["doc_id", "text_key"]
    spans = _find_repeated_spans(
        select_id_and_text(docs).withColumn("text_key", xxhash64("text")), window
    )
    spans_by_doc = materialize(
        spans.groupBy(join_keys).agg(
            collect_set(struct("start", "stop")).alias("spans")
        )
    )

    packed = pack_columns(
        docs, doc_id=col("doc_id").cast("bigint"), text_key=xxhash64(sanitize_text())
    )
    text = given("text")
    has_spans = col("spans").isNotNull()
    removal = nondeterministic_arrow_udf(_remove_spans_batch, _REMOVAL_RESULT_SCHEMA)(
        when(has_spans, make_valid_utf8(text)), "spans"
    )
    output_columns = {
        "text": when(has_spans, col("cut.text")).otherwise(text),
        "removed_spans": col("cut.spans"),
        "n_removed": col("cut.words"),
    }
    return unpack_columns(
        Master(spans_by_doc, join_keys).lookup(packed).withColumn("cut", removal),
        output_columns,
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the word ranges covered by windows that also occur in an earlier document. Ranges may overlap."""
    spark = texts.sparkSession
    minimiser_width = min(_MINIMISER_WORDS, (window + 1) // 2)
    shuffle_bytes = _SHUFFLE_AMPLIFICATION * (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    )
    router = create_router(spark, _SUPER_KMER_SCHEMA, shuffle_bytes / BUCKET_BYTES)
    splitter = _SuperKmerSplitter(
        window,
        minimiser_width,
        router,
        broadcast_frequent_shingles(texts, minimiser_width),
        get_heavy_key_threshold(texts),
    )

    def shuffle_and_match(
        payloads: DataFrame, portion_bytes: float = math.inf
    ) -> DataFrame:
        return shuffle_payloads(payloads).mapInArrow(
            partial(_find_matches, router, window, portion_bytes), _MATCHES_SCHEMA
        )

    matches = shuffle_and_match(
        texts.mapInArrow(splitter.parcels, PAYLOAD_SCHEMA),
        _BUCKETS_PER_CHUNK * BUCKET_BYTES,
    )
    matches, candidate_bytes = materialize_with_metric(
        matches, F.sum(octet_length("words"))
    )
    if candidate_bytes:
        route_windows = partial(
            _route_by_window,
            create_router(spark, _SUPER_KMER_SCHEMA, candidate_bytes / BUCKET_BYTES),
        )
        candidates = matches.dropna(subset=["words"]).mapInArrow(
            route_windows, PAYLOAD_SCHEMA
        )
        matches = matches.filter(col("words").isNull()).union(
            shuffle_and_match(candidates)
        )
    return matches.drop("words")


@dataclass(frozen=True)
class _SuperKmerSplitter:
    window: int
    minimiser: int
    post: ShuffleRouter
    frequent: Broadcast
    holders_per_salt: int

    def parcels(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split documents into super-k-mers and route each to its bucket."""
        for block in rebatch_by_bytes(batches, "text"):
            words = dictionary_encode_words(split_words(block["text"]))
            row_indices, starts = sliding_windows(words, self.window)
            if not len(starts):
                continue
            hashes = hash_ngrams(
                words, np.arange(len(words.codes) - self.minimiser + 1), self.minimiser
            )
            doc_freqs = lookup_doc_freqs(self.frequent, hashes)
            # Cap the salt count at sqrt(document frequency), or the second shuffle would get more copies per key
            # than the first.
            n_salts = np.ceil(
                np.minimum(doc_freqs / self.holders_per_salt, np.sqrt(doc_freqs))
            )
            # The salt count (0 unless the n-gram is frequent) goes in the high bits, so it is the primary sort key
            # and can be read back from the minimiser.
            minimisers = _sliding_minima(
                n_salts.astype(np.uint64) << 44 | hashes >> 20,
                self.window - self.minimiser + 1,
            )
            run_offsets = find_run_offsets(row_indices, minimisers[starts])
            row_indices, starts, minimisers = (
                row_indices[run_offsets[:-1]],
                starts[run_offsets[:-1]],
                minimisers[starts[run_offsets[:-1]]],
            )

            text_keys = block["text_key"].take(row_indices)
            salt = mix64(
                (text_keys.to_numpy() + TaskContext.get().partitionId()).view(np.uint64)
            )
            salt %= np.maximum(minimisers >> 44, 1)
            starts_in_doc = (starts - words.bounds[row_indices]).astype(np.int32)
            super_kmers = _joined(words, starts, np.diff(run_offsets) + self.window - 1)
            arrays = [
                block["doc_id"].take(row_indices),
                text_keys,
                starts_in_doc,
                super_kmers,
                minimisers >> 44 > 1,
            ]
            yield self.post.send(
                pa.record_batch(arrays, _SUPER_KMER_SCHEMA), mix64(minimisers) + salt
            )


def _route_by_window(
    post: ShuffleRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_bytes(batches, "words"):
        arrays = [
            *block.select(_SUPER_KMER_SCHEMA.names[:-1]).columns,
            np.zeros(len(block), bool),
        ]
        yield post.send(
            pa.record_batch(arrays, _SUPER_KMER_SCHEMA), string_hashes(block["words"])
        )


def _find_matches(
    post: ShuffleRouter,
    window: int,
    portion_bytes: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for bucket, is_complete in post.portions(batches, portion_bytes):
        yield from _find_bucket_matches(
            bucket,
            window,
            bucket["is_salted"].to_numpy(zero_copy_only=False) | (not is_complete),
        )


def _find_bucket_matches(
    bucket: pa.RecordBatch, window: int, is_salted: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the spans in a bucket that duplicate an earlier document, then the salted windows with no such match."""
    words = dictionary_encode_words(split_words(bucket["words"]))
    row_indices, starts = sliding_windows(words, window)
    canonical_indices = find_canonical_windows(words, starts, window)
    doc_ranks = pc.rank(bucket["doc_id"], tiebreaker="dense").to_numpy()[row_indices]
    min_ranks = doc_ranks.copy()
    np.minimum.at(min_ranks, canonical_indices, doc_ranks)
    is_duplicate = doc_ranks > min_ranks[canonical_indices]

    def build_match_batch(
        first_windows: np.ndarray, n_windows: np.ndarray | int, window_texts: pa.Array
    ) -> pa.RecordBatch:
        source_rows = bucket.select(["doc_id", "text_key", "start"]).take(
            row_indices[first_windows]
        )
        start = (
            source_rows["start"].to_numpy()
            + starts[first_windows]
            - words.bounds[row_indices[first_windows]]
        )
        span = [
            start.astype(np.int32),
            (start + n_windows + window - 1).astype(np.int32),
        ]
        return pa.record_batch(
            [*source_rows.columns[:2], *span, window_texts],
            ["doc_id", "text_key", "start", "stop", "words"],
        )

    run_offsets = find_run_offsets(row_indices, is_duplicate)
    is_duplicate_run = is_duplicate[run_offsets[:-1]]
    yield build_match_batch(
        run_offsets[:-1][is_duplicate_run],
        np.diff(run_offsets)[is_duplicate_run],
        pa.nulls(is_duplicate_run.sum(), pa.string()),
    )

    candidates = np.flatnonzero(is_salted[row_indices] & ~is_duplicate)
    for offset in range(0, len(candidates), _WINDOWS_PER_BATCH):
        batch_indices = candidates[offset : offset + _WINDOWS_PER_BATCH]
        yield build_match_batch(
            batch_indices,
            1,
            _joined(words, starts[batch_indices], np.full(len(batch_indices), window)),
        )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _joined(
    words: DictionaryEncodedWords, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    selected_words = words.vocabulary.cast(pa.string()).take(
        words.codes[concat_ranges(starts, lengths)]
    )
    return pc.binary_join(
        to_list_array(selected_words, lengths_to_offsets(lengths)), " "
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    empty_result = (None, [], 0)
    rows = (
        (
            _remove_spans(text.as_py(), text_spans.values)
            if text_spans.is_valid
            else empty_result
        )
        for text, text_spans in zip(texts, spans)
    )
    return pa.array(
        rows,
        pa.struct(
            {"text": pa.string(), "spans": _SPANS_ARROW_TYPE, "words": pa.int64()}
        ),
    )


def _remove_spans(
    text: str, spans: pa.StructArray
) -> tuple[str, list[tuple[int, int]], int]:
    """Return the remaining text, the spans merged where overlapping or adjacent, and the number of words removed."""
    merged = []
    for start, stop in sorted(
        zip(*(field.to_numpy().tolist() for field in spans.flatten()))
    ):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    char_offsets = [
        *(match.start() for match in re.finditer(WORD_PATTERN, text)),
        len(text),
    ]
    boundaries = [
        0,
        *(char_offsets[word_index] for span in merged for word_index in span),
        len(text),
    ]
    remaining_text = "".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    return remaining_text, merged, sum(stop - start for start, stop in merged)
