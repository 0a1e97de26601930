"""Minimal perfect hashing of 128-bit keys (Limasset, Rizk, Chikhi and Peterlongo, SEA 2017).

Each level hashes keys into an array of cells. Collision-free keys occupy their cell, and colliding
keys are rehashed at the next level. A key's slot is the rank of its cell among the occupied cells.
"""

import numpy as np
import pyarrow as pa

_CELLS_PER_KEY = 2


class PerfectHash:
    """Maps the n distinct rows of ``keys``, each a pair of ``uint64``, to slots 0 to n - 1.

    The mapping depends only on the set of keys. ``self.keys`` holds the keys in slot order.
    """

    def __init__(self, keys: np.ndarray):
        self._levels: list[np.ndarray] = []
        pending = _distinct_keys(keys)
        assigned = [keys[:0]]
        next_slot = 0
        while len(pending):
            slots = np.full(_CELLS_PER_KEY * len(pending), -1, np.int32)
            cells = _hash_to_cells(pending, len(self._levels), len(slots))
            has_one_key = np.bincount(cells, minlength=len(slots)) == 1
            collision_free = has_one_key[cells]
            assigned.append(pending[collision_free][np.argsort(cells[collision_free])])
            slots[has_one_key] = next_slot + np.arange(len(assigned[-1]))
            self._levels.append(slots)
            pending = pending[~collision_free]
            next_slot = next_slot + len(assigned[-1])
        self.keys = np.concatenate(assigned)

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, verified against the stored key. Unknown keys raise KeyError."""
        result = np.full(len(keys), -1, np.int32)
        pending = np.arange(len(keys))
        for level, slots in enumerate(self._levels):
            result[pending] = slots[_hash_to_cells(keys[pending], level, len(slots))]
            pending = pending[result[pending] < 0]
        if len(pending) or (self.keys[result] != keys).any():
            raise KeyError("a key is not among those that the hash was built for")
        return result


def _distinct_keys(keys: np.ndarray) -> np.ndarray:
    packed = pa.Array.from_buffers(
        pa.binary(16), len(keys), [None, pa.py_buffer(keys.tobytes())]
    )
    distinct = packed.unique()
    return np.frombuffer(distinct.buffers()[1], np.uint64, 2 * len(distinct)).reshape(
        -1, 2
    )


def _hash_to_cells(keys: np.ndarray, level: int, num_cells: int) -> np.ndarray:
    hashes = _splitmix64_mix(
        _splitmix64_mix(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]
    )
    return (hashes % np.uint64(num_cells)).astype(np.intp)


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
