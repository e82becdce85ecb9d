"""Vectorized helpers for processing Arrow batches on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Distance matrices are computed in blocks of this many entries so that they fit in the CPU cache.
_MAX_MATRIX_ENTRIES = 1 << 15

# Scale factor that pads the strip search radius, so that rounding cannot exclude a neighbour.
_STRIP_MARGIN = 1.001


def chunks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Rebatch a partition into tables of at least ``rows`` and fewer than ``2 * rows`` rows.

    A smaller table is yielded only if the whole partition has fewer than ``rows`` rows.
    """
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        while buffered_rows >= 2 * rows:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, rows)
            buffer = table.slice(rows).to_batches()
            buffered_rows = buffered_rows - rows
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays, which may be read-only."""
    return [table.column(name).to_numpy(zero_copy_only=False) for name in names]


def sort_by_column(table: pa.Table, name: str) -> pa.Table:
    """Sort ascending by a numeric column using NumPy, which is several times faster than Arrow."""
    return table.combine_chunks().take(np.argsort(*columns_to_numpy(table, name)))


def append_columns(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Return the table with the given columns appended."""
    for name, values in columns.items():
        table = table.append_column(name, pa.array(values))
    return table


def to_list_array(values: np.ndarray) -> pa.ListArray:
    """Wrap ``values`` in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def list_columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named list columns of a single-row table as NumPy arrays."""
    return [
        table.column(name)[0].values.to_numpy(zero_copy_only=False) for name in names
    ]


def squared_distances(x, y, other_x, other_y) -> np.ndarray:
    """Compute ``dx*dx + dy*dy`` with NumPy broadcasting."""
    dx, dy = x - other_x, y - other_y
    dx *= dx
    dy *= dy
    dx += dy
    return dx


def distances(x, y, other_x, other_y) -> np.ndarray:
    """Compute Euclidean distances that are bitwise identical to those of the SQL expression."""
    squared = squared_distances(x, y, other_x, other_y)
    return np.sqrt(squared, out=squared)


def row_slices(rows: int, columns: int) -> Iterator[slice]:
    """Return row slices that split a ``rows`` by ``columns`` matrix into cache-sized blocks."""
    step = max(1, _MAX_MATRIX_ENTRIES // max(1, columns))
    return (slice(start, start + step) for start in range(0, rows, step))


def iter_neighbor_blocks(
    x: np.ndarray,
    y: np.ndarray,
    radii: np.ndarray,
    other_x: np.ndarray,
    other_y: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield small blocks of nearby points, each with its candidate neighbours within ``radii``.

    Both are index arrays. Candidates index ``other_x`` and ``other_y`` and are sorted ascending.
    """
    stack = [(np.arange(len(x)), np.arange(len(other_x)))]
    while stack:
        block, candidates = stack.pop()
        block_x = x[block]
        block_y = y[block]
        cand_x = other_x[candidates]
        cand_y = other_y[candidates]
        min_x = block_x.min()
        max_x = block_x.max()
        min_y = block_y.min()
        max_y = block_y.max()
        dist_to_box = distances(
            cand_x, cand_y, cand_x.clip(min_x, max_x), cand_y.clip(min_y, max_y)
        )
        candidates = candidates[dist_to_box <= radii[block].max()]
        if len(block) == 1 or len(block) * len(candidates) <= _MAX_MATRIX_ENTRIES:
            yield block, candidates
            continue
        mid = len(block) // 2
        block = block[
            (block_x if max_x - min_x > max_y - min_y else block_y).argpartition(mid)
        ]
        stack += [(block[:mid], candidates), (block[mid:], candidates)]


def find_nearest_centers(
    x: np.ndarray, y: np.ndarray, center_x: np.ndarray, center_y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to each point's nearest centre. Ties go to the first."""
    nearest_idx = np.zeros(len(x), dtype=np.intp)
    min_dist = np.full(len(x), np.inf)
    for center_idx, center in enumerate(zip(center_x, center_y)):
        dist = distances(x, y, *center)
        nearest_idx[dist < min_dist] = center_idx
        np.minimum(min_dist, dist, out=min_dist)
    return nearest_idx, min_dist


def min_component_labels(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``0 .. size - 1`` with the lowest node id in its connected component."""
    parent = np.arange(size)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return parent


class StripIndex:
    """Spatial index of sorted vertical strips, where a radius query scans one range per strip."""

    def __init__(
        self, x: np.ndarray, y: np.ndarray, radius: float, strips_per_radius: int
    ) -> None:
        self._reach = radius * _STRIP_MARGIN
        self._per_radius = strips_per_radius
        self._width = self._reach / strips_per_radius
        # Complex numbers sort by real part, then imaginary part, giving a (strip, y) sort key.
        keys = np.floor(x / self._width) + 1j * y
        self._order = np.argsort(keys, kind="stable")
        self._keys, self._x, self._y = keys[self._order], x[self._order], y[self._order]
        self._radius = radius

    def weight_near(
        self, x: np.ndarray, y: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sum the ``weights`` of indexed points within the radius of each query, in bounded memory."""
        weights, totals, scaled_x = (
            weights[self._order],
            np.zeros(len(x), weights.dtype),
            x / self._width,
        )
        for offset in range(-self._per_radius, self._per_radius + 1):
            strip = np.floor(scaled_x) + offset
            x_gap = (
                np.maximum(strip - scaled_x, scaled_x - strip - 1).clip(0)
                / self._per_radius
            )
            half_height = self._reach * np.sqrt(1 - x_gap.clip(max=1) ** 2)
            range_starts = np.searchsorted(self._keys, strip + 1j * (y - half_height))
            counts = (
                np.searchsorted(self._keys, strip + 1j * (y + half_height), "right")
                - range_starts
            )
            probes = np.flatnonzero(counts * (strip - np.floor(scaled_x) == offset))
            splits = (
                np.flatnonzero(np.diff(counts[probes].cumsum() // _MAX_MATRIX_ENTRIES))
                + 1
            )
            for batch in np.split(probes, splits) if len(probes) else ():
                sizes = counts[batch]
                segment_starts = sizes.cumsum() - sizes
                candidates = np.repeat(
                    range_starts[batch] - segment_starts, sizes
                ) + np.arange(sizes.sum())
                query_x = np.repeat(x[batch], sizes)
                query_y = np.repeat(y[batch], sizes)
                in_radius = (
                    distances(
                        query_x, query_y, self._x[candidates], self._y[candidates]
                    )
                    <= self._radius
                )
                totals[batch] += np.add.reduceat(
                    weights[candidates] * in_radius, segment_starts
                )
        return totals
