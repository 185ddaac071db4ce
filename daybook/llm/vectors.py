"""Small NumPy and Arrow routines for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays are many times the size of their text, so a task takes this much at a time.
SLICE_BYTES = 2 << 20

_OBJECTS_PER_CHUNK = 10_000


def release_memory() -> None:
    """Hand freed Arrow buffers back to the system. The allocator would otherwise keep them for the process's life."""
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The indexes of the rows that differ from the row before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def hash_pairs(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each ordered pair, by the SplitMix64 finaliser."""
    bits = left.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(
        right, np.int64
    ).view(np.uint64)
    bits ^= bits >> 30
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits.view(np.int64)


def digests(strings: pa.Array) -> np.ndarray:
    """The 64-bit xxHash of each string. Null is empty."""
    whole = strings.cast(pa.large_binary()).fill_null(b"")
    slices = (
        whole.slice(start, _OBJECTS_PER_CHUNK)
        for start in range(0, len(whole), _OBJECTS_PER_CHUNK)
    )
    values = chain.from_iterable(own.to_numpy(zero_copy_only=False) for own in slices)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values), np.uint64, len(whole)
    ).view(np.int64)


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and their offsets. Null is empty."""
    array = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The binary strings that ``offsets`` cut out of ``data``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative 32-bit ints at seven bits a byte, and their offsets. A high bit says that more bytes follow."""
    offsets = lengths_to_offsets(
        sum((values >= 1 << bits for bits in (7, 14, 21, 28)), np.int8(1))
    )
    data = np.empty(offsets[-1], np.uint8)
    places = offsets[:-1]
    while len(values):
        more = values > 127
        data[places] = values.astype(np.uint8) | more.view(np.uint8) << 7
        values, places = values[more] >> 7, places[more] + 1
    return data, offsets


def from_varints(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The ints that ``to_varints`` wrote, and how many of them lie before each of the byte offsets."""
    bounds = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    values = (data[bounds[:-1]] & 127).astype(np.int32)
    longer = np.flatnonzero(np.diff(bounds) > 1)
    step = 1
    while len(longer):
        following = data[bounds[longer] + step]
        values[longer] |= (following & 127).astype(np.int32) << 7 * step
        longer, step = longer[following > 127], step + 1
    return values, np.searchsorted(bounds, offsets)


def slice_bounds(
    sizes: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Start and end of consecutive runs of whole rows, each of about ``limit`` in total size."""
    return pairwise(
        [*find_run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
    )


def byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).fill_null(0).to_numpy()


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes of ``text``. No text is cut."""
    for batch in batches:
        for start, end in slice_bounds(byte_lengths(batch["text"]), limit):
            yield batch.slice(start, end - start)
    release_memory()
