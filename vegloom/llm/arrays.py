"""Vectorized helpers for variable-length runs stored contiguously in flat arrays."""

from collections.abc import Iterator

import numpy as np


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into ``(range_ids, indices)``, with one entry per index in each range."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Return consecutive slices totalling about ``target_weight`` each. Items are never split."""
    batch_ids = (np.cumsum(weights, dtype=np.int64) - weights) // target_weight
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def slice_by_count(count: int, batch_size: int) -> Iterator[slice]:
    """Return consecutive slices of up to ``batch_size`` items, with a minimum size of one."""
    batch_size = max(batch_size, 1)
    return (
        slice(start, min(start + batch_size, count))
        for start in range(0, count, batch_size)
    )


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first item and every item that differs from the previous in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def positions_in_run(groups: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position within its run of equal values."""
    indices = np.arange(len(groups))
    return indices - np.maximum.accumulate(np.where(is_run_start(groups), indices, 0))
