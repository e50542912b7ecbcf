"""NumPy steps on 64-bit keys and ragged arrays, for use inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15).astype(np.int64)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_TALLIED_KEYS = 500_000


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """A one-to-one hash of int64 keys, in which every bit depends on every other."""
    mixed = keys.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of runs of these lengths, its run and its place in that run."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - lengths_to_offsets(lengths)[run]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    changes = np.ones(len(values), dtype=bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(values[order], starts)


def iter_partial_counts(
    chunks: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Partial counts of the keys in ``chunks``, handed over whenever they grow large."""
    keys = counts = nothing = np.empty(0, np.int64)
    for chunk in chunks:
        new_keys, new_counts = np.unique(chunk, return_counts=True)
        keys, counts = sum_by_key(
            np.append(keys, new_keys), np.append(counts, new_counts)
        )
        if len(keys) >= _TALLIED_KEYS:
            yield keys, counts
            keys = counts = nothing
    if len(keys):
        yield keys, counts


class VectorizedHashMap:
    """A hash map from distinct integer keys to numbers, which is asked an array at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float = 0):
        self._index = pd.Index(keys)
        self._values = np.append(values, default)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._index.get_indexer(keys)]
