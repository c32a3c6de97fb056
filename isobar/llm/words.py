"""Hashes of all words of many texts at once."""

from __future__ import annotations

import hashlib

import numpy as np

from isobar.llm.frames import mix

#: Bytes between words: ASCII white space.
SPACES = bytes([9, 10, 11, 12, 13, 32])
#: From so many bytes on a word is hashed by itself.
LONG_WORD = 256
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_flags(chosen: bytes) -> np.ndarray:
    """For every byte value, whether it is one of ``chosen``."""
    flags = np.zeros(256, bool)
    flags[list(chosen)] = True
    return flags


def word_hashes(raw: np.ndarray, ends: np.ndarray,
                breaks: bytes = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased, split at the bytes ``breaks``), each
    row's offsets among them, and where in ``raw`` each word starts and stops.

    Memory beyond two copies of ``raw`` goes by the number of words.
    """
    n = len(raw)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64), np.zeros((2, 0), np.int64)
    inside = ~byte_flags(breaks)[raw]
    first = np.zeros(n + 1, bool)
    first[ends] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:n]
    at = np.flatnonzero(starts)
    inside[:-1] &= ~inside[1:] | first[1:n]
    to = np.flatnonzero(inside) + 1
    return hash_ranges(_LOWER[raw], at, to), np.searchsorted(at, ends), np.stack([at, to])


def hash_ranges(raw: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of ``raw`` in every range."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(raw) + 1,), "<u8", padded, strides=(1,))  # the eight bytes from every place on
    size = to - at
    found = mix(size.astype(np.uint64))
    left, done = np.flatnonzero(size < LONG_WORD), 0
    while len(left):
        part = eight[at[left] + done] & _FIRST[np.minimum(size[left] - done, 8)]
        found[left] = mix(found[left] * np.uint64(0x9E3779B97F4A7C55) + part)
        done += 8
        left = left[size[left] > done]
    for i in np.flatnonzero(size >= LONG_WORD).tolist():
        found[i] = int.from_bytes(hashlib.blake2b(raw[at[i]:to[i]], digest_size=8).digest(), "little")
    return found
