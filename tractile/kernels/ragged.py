"""Index arithmetic for ragged arrays: variable-length lists stored as flat values and offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def owners_to_offsets(parent_idx: np.ndarray, n_lists: int) -> np.ndarray:
    """Convert sorted parent list indices to offsets; the inverse of :func:`owners`."""
    return counts_to_offsets(np.bincount(parent_idx, minlength=n_lists))


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into (range index, value) pairs."""
    offsets = counts_to_offsets(counts)
    range_idx = owners(offsets)
    return range_idx, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_idx]


def argmax(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the flat index of the first maximum in each list. All lists must be non-empty."""
    if not len(values):
        return np.zeros(0, np.int64)
    maxima = np.repeat(np.maximum.reduceat(values, offsets[:-1]), np.diff(offsets))
    max_idx = np.flatnonzero(~(values < maxima))
    return max_idx[np.searchsorted(max_idx, offsets[:-1])]


def unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten(), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def nest(
    items: pa.Array, offsets: np.ndarray, is_null: np.ndarray | None = None
) -> pa.Array:
    """Build an Arrow list array from items and offsets."""
    mask = None if is_null is None else pa.array(is_null, pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items, mask=mask)


def struct(**fields) -> pa.StructArray:
    """Build an Arrow struct array from named NumPy or Arrow arrays."""
    arrays = [
        value if isinstance(value, pa.Array) else pa.array(value)
        for value in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(fields))


def numbers(array: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy, copying if necessary."""
    return array.to_numpy(zero_copy_only=False)


def struct_to_points(array: pa.StructArray, x: str = "x", y: str = "y") -> np.ndarray:
    """Convert two coordinate fields of an Arrow struct array to complex points."""
    points = np.empty(len(array), np.complex128)
    points.real, points.imag = numbers(array.field(x)), numbers(array.field(y))
    return points


def batch_slices(weights: np.ndarray, batch_weight: int = 100_000) -> Iterator[slice]:
    """Split rows into consecutive slices of about ``batch_weight`` each, to keep temporary arrays small."""
    breaks = (
        np.flatnonzero(np.diff(counts_to_offsets(weights)[:-1] // batch_weight)) + 1
    )
    bounds = [0, *breaks.tolist(), len(weights)]
    return (
        slice(start, stop) for start, stop in zip(bounds, bounds[1:]) if start < stop
    )


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes ``0 .. n_nodes - 1`` of an undirected graph with the smallest node in their component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        src, dst = root[src], root[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return root
