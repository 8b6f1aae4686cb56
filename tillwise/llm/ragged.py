"""Helpers for ragged arrays (variable-length lists stored as flat values plus offsets), for use inside tasks."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array, missing: pa.Array | None = None
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=missing)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort 64-bit keys and return them with their original indices.

    `sort` is several times faster than `argsort`, so each key's low bits are replaced with its index for a first sort.
    A stable `argsort` then only has to reorder the few keys that tie on their high bits.
    """
    index_bits = len(keys).bit_length()
    indices = (
        np.sort(
            keys >> index_bits << index_bits | np.arange(len(keys), dtype=keys.dtype)
        )
        & (2**index_bits - 1)
    ).view(np.int64)
    keys = keys[indices]
    final_order = np.argsort(keys, kind="stable")
    return keys[final_order], indices[final_order]


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of `values` for each key."""
    keys, indices = sort_with_indices(keys)
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], np.diff(lengths_to_offsets(values[indices])[offsets])
