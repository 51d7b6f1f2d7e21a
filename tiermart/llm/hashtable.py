"""A compact, read-only hash table with vectorized lookups."""

from collections.abc import Sequence
from functools import reduce

import numpy as np

from tiermart.llm.strings import splitmix64


class PackedHashTable:
    """Maps keys of one or more unsigned 64-bit parts to positive integers using linear probing.

    Full keys are stored, so a hash collision never returns another key's value.
    """

    def __init__(self, keys: Sequence[np.ndarray], values: np.ndarray):
        """Build the table. `keys` has one array per key part, and keys must be unique."""
        size = 1 << (3 * len(values)).bit_length()
        self._keys = [np.zeros(size, np.uint64) for _ in keys]
        self._values = np.zeros(size, np.int32)
        pending = np.arange(len(values))
        slots = self._home(keys)
        while len(pending):
            unique_slots, first_indices = np.unique(slots, return_index=True)
            to_insert = first_indices[self._values[unique_slots] == 0]
            for target, source in zip([*self._keys, self._values], [*keys, values]):
                target[slots[to_insert]] = source[pending[to_insert]]
            pending = np.delete(pending, to_insert)
            slots = self._after(np.delete(slots, to_insert))

    def get(self, keys: Sequence[np.ndarray]) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        slots = self._home(keys)
        values, pending = self._probe(keys, slots)
        slots = slots[pending]
        while len(pending):
            slots = self._after(slots)
            values[pending], collisions = self._probe(
                [part[pending] for part in keys], slots
            )
            pending, slots = pending[collisions], slots[collisions]
        return values

    def _probe(self, keys: Sequence[np.ndarray], slots: np.ndarray):
        """Return the values in `slots` and the indices of lookups that collided with another key."""
        values = self._values.take(slots)
        mismatches = (
            stored.take(slots) != part for stored, part in zip(self._keys, keys)
        )
        return values, np.flatnonzero(reduce(np.logical_or, mismatches) & (values != 0))

    def _home(self, keys: Sequence[np.ndarray]) -> np.ndarray:
        hashes = reduce(lambda acc, part: splitmix64(acc ^ part), keys, np.uint64(0))
        return hashes.view(np.int64) & (len(self._values) - 1)

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._values) - 1)
