"""Task-side helpers for converting between Arrow text columns and flat NumPy arrays."""

import ctypes
import platform
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

_WHITESPACE = re.compile(rb"\s|\Z")
_SPLIT_BYTES = 1 << 20


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Split ``text`` on ASCII whitespace, yielding the words in chunks of about 1 MB."""
    start = 0
    while start < len(text):
        end = _WHITESPACE.search(text, start + _SPLIT_BYTES).end()
        yield text[start:end].split()
        start = end


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a ``data`` buffer and its byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(rows: Sequence[np.ndarray]) -> pa.Array:
    """Build an Arrow ``list<int64>`` array from one or more rows of 64-bit integers."""
    offsets = lengths_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


def struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row where a column differs from the previous row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of rows that are equal in all ``columns``."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def iter_chunk_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Yield slices of items spanning at most ``size``. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values that mixes all bits."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def release_memory() -> None:
    """Release freed memory to the OS. The allocators would otherwise retain it indefinitely."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
