"""NumPy and Arrow helpers for vectorized processing of size-bounded batches within a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 2 << 20

# Fixed per-row overhead added to the content size, so that a block of empty rows is also bounded.
_ROW_BYTES = 32


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, ending each with the row at which ``column`` reaches ``target_bytes`` in total."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def iter_text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split an array of non-null strings into blocks using ``rebatch_by_bytes``."""
    return (
        block["text"]
        for block in rebatch_by_bytes(pa.table({"text": texts}).to_batches(), "text")
    )


def iter_groups(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of consecutive rows with equal ``key_columns``, which must be numeric and non-null."""

    def iter_keyed_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            keys = [batch[column].to_numpy() for column in key_columns]
            for start, stop in pairwise(find_run_offsets(*keys)):
                yield [key[start] for key in keys], batch.slice(start, stop - start)

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in group])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows with equal ``keys``, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def argsort_and_group(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of small unsigned integers and the run offsets of the sorted values."""
    # Downcast first, because NumPy sorts narrow integers in linear time.
    sort_indices = np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )
    return sort_indices, find_run_offsets(values[sort_indices])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. The strings must be non-null."""
    as_bytes = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
