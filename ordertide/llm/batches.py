"""Helpers for tasks that process Arrow batches with bounded memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Return consecutive slices, each totalling under `target_weight` excluding its last item."""
    slice_ids = sizes_to_offsets(weights)[:-1] // target_weight
    boundaries = [
        *np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(),
        len(weights),
    ]
    return map(slice, boundaries, boundaries[1:])


def split_text_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `slice_bytes` in `column`, which must be non-null."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy(), slice_bytes
        ):
            yield batch[row_slice]
    # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive `values` into a list array whose lists have the given `sizes`."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


def dictionary_encode_words(
    word_lists: pa.ListArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct non-empty words, and each occurrence's dictionary index and row index."""
    words = word_lists.flatten()
    row_indices = np.repeat(
        np.arange(len(word_lists)), word_lists.value_lengths().to_numpy()
    )
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = pc.dictionary_encode(words.filter(non_empty))
    return encoded.dictionary, encoded.indices.to_numpy(), row_indices[non_empty]
