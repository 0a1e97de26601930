"""NumPy port of ``numeric.uniform``, so tasks and column expressions generate identical values.

Spark's ``xxhash64`` hashes its arguments in order, using each result as the seed for the next.
"""

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5


def seed_hash(seed: int) -> np.ndarray:
    """Return the hash state of ``uniform(seed, ...)`` before any keys are hashed."""
    update_hash = with_int if -(2**31) <= seed < 2**31 else with_bigint
    return update_hash(np.array([42], np.uint64), seed)


def with_int(hashes: np.ndarray, keys: np.ndarray | int) -> np.ndarray:
    """Return the hashes updated with a 32-bit key."""
    mixed = (hashes + _PRIME_5 + 4) ^ ((_to_uint64(keys) & 0xFFFFFFFF) * _PRIME_1)
    return _avalanche(_rotate_left(mixed, 23) * _PRIME_2 + _PRIME_3)


def with_bigint(hashes: np.ndarray, keys: np.ndarray | int) -> np.ndarray:
    """Return the hashes updated with a 64-bit key."""
    mixed = (hashes + _PRIME_5 + 8) ^ (
        _rotate_left(_to_uint64(keys) * _PRIME_2, 31) * _PRIME_1
    )
    return _avalanche(_rotate_left(mixed, 27) * _PRIME_1 + _PRIME_4)


def hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to uniform values in [0, 1)."""
    return (hashes >> 11).view(np.int64) / 2**53


def _to_uint64(keys: np.ndarray | int) -> np.ndarray:
    return np.atleast_1d(np.asarray(keys, np.int64)).view(np.uint64)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def _avalanche(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> 33)) * _PRIME_2
    hashes = (hashes ^ (hashes >> 29)) * _PRIME_3
    return hashes ^ (hashes >> 32)
