"""Minimal perfect hashing of integer keys: n keys, n slots, no collision.

Keys are spread over small buckets.  Buckets with several keys, largest first,
get the first displacement that sends their keys to free slots; buckets with
one key name their slot outright.  A slot keeps a 32-bit fingerprint of its
key, so a key that was never stored is turned away (but for one in 2**32).
"""

from __future__ import annotations

import numpy as np

KEYS_A_BUCKET = 4


def mix(keys: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """64 well-mixed bits of each key (the finaliser of SplitMix64)."""
    x = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * (np.atleast_1d(salt).astype(np.uint64) + np.uint64(1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _buckets(keys: np.ndarray, count: int) -> np.ndarray:
    return (mix(keys, 0) % np.uint64(count)).astype(np.int64)


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, 1) >> np.uint64(32)).astype("<u4")


def build(keys: np.ndarray) -> np.ndarray:
    """Displacements (one a bucket) of distinct ``keys``; negative ones name a slot."""
    n = len(keys)
    shifts = np.zeros(-(-n // KEYS_A_BUCKET), "<i4")
    if not n:
        return shifts
    bucket = _buckets(keys, len(shifts))
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=len(shifts))
    ends = np.cumsum(sizes)
    free = np.ones(n, bool)
    for b in np.argsort(-sizes, kind="stable"):
        if sizes[b] < 2:
            break
        own, shift = keys[order[ends[b] - sizes[b] : ends[b]]], 2
        while True:
            tries = np.arange(shift, shift + 64)
            slots = (mix(own[None, :], tries[:, None]) % np.uint64(n)).astype(np.int64)
            spread = np.sort(slots, axis=1)
            fits = free[slots].all(axis=1) & (spread[:, 1:] != spread[:, :-1]).all(axis=1)
            if fits.any():
                break
            shift += 64
        shifts[b] = tries[fits.argmax()]
        free[slots[fits.argmax()]] = False
    single = np.flatnonzero(sizes == 1)
    shifts[single] = -1 - np.flatnonzero(free)[: len(single)]
    return shifts


def slots(keys: np.ndarray, shifts: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key among ``n``; an unknown key gets some slot."""
    if not n:
        return np.zeros(len(keys), np.int64)
    shift = shifts[_buckets(keys, len(shifts))].astype(np.int64)
    moved = (mix(keys, np.maximum(shift, 0)) % np.uint64(n)).astype(np.int64)
    return np.where(shift < 0, -1 - shift, moved)
