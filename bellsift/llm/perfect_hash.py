"""A minimal perfect hash function that maps n distinct keys to the slots 0 to n - 1.

Keys are hashed into a bit vector. Keys without a collision set their bit, and colliding keys are rehashed into
a smaller vector with a different seed. A key's slot is its rank, the number of set bits before its own (Limasset,
Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from bellsift.llm.arrays import sizes_to_bounds, splitmix64

_BITS_PER_KEY = 4
_SEED_STEP = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class PerfectHash:
    """Concatenated bit vectors packed into 64-bit `words`, with their `bounds` in bits and the `keys` in slot order."""

    bounds: tuple[int, ...]
    words: np.ndarray
    bits_before: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for the given 64-bit keys. Key order and duplicates do not affect the result."""
        pending_keys = np.unique(np.asarray(keys, np.int64))
        bounds = [0]
        bit_vectors = [np.zeros(0, bool)]
        assigned_keys = [pending_keys[:0]]
        while len(pending_keys):
            n_bits = max(64, 1 << (_BITS_PER_KEY * len(pending_keys) - 1).bit_length())
            positions = _hash_to_slots(pending_keys, bounds[-1], n_bits)
            bit_vectors.append(np.bincount(positions, minlength=n_bits) == 1)
            is_collision_free = bit_vectors[-1][positions]
            assigned_keys.append(
                pending_keys[is_collision_free][
                    np.argsort(positions[is_collision_free])
                ]
            )
            pending_keys = pending_keys[~is_collision_free]
            bounds.append(bounds[-1] + n_bits)
        words = np.packbits(np.concatenate(bit_vectors), bitorder="little").view("<u8")
        return cls(
            tuple(bounds),
            words,
            sizes_to_bounds(np.bitwise_count(words)),
            np.concatenate(assigned_keys),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot and verify it against the stored key. Raise `KeyError` for an unknown key."""
        slots = np.zeros(len(keys), np.int64)
        pending_idx = np.arange(len(keys))
        for start, stop in pairwise(self.bounds):
            positions = start + _hash_to_slots(keys[pending_idx], start, stop - start)
            prefix_bits = self.words[positions >> 6] << (~positions & 63).view(
                np.uint64
            )
            slots[pending_idx] = (
                self.bits_before[positions >> 6] + np.bitwise_count(prefix_bits) - 1
            )
            pending_idx = pending_idx[prefix_bits >> 63 == 0]
        if len(pending_idx) or (self.keys[slots] != keys).any():
            raise KeyError(
                "a key is not among those that the hash function was built for"
            )
        return slots


def _hash_to_slots(keys: np.ndarray, seed: int, n_bits: int) -> np.ndarray:
    return (
        splitmix64(keys.view(np.uint64) + np.uint64(seed * _SEED_STEP % 2**64))
        & np.uint64(n_bits - 1)
    ).view(np.int64)
