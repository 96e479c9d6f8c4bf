"""Vectorized fingerprinting of millions of fixed-width text windows, without a Python call per window."""

from __future__ import annotations

import numpy as np

_NUM_HASHES = 4
_EXACT_BITS = 53
_WORDS_PER_PASS = 1 << 15


def hash_windows(text: bytes, starts: np.ndarray, width: int) -> np.ndarray:
    """Return three 32-bit hashes for the ``width``-byte window at each offset in ``starts``.

    Uses multilinear hashing: a window's 8- or 16-bit words are summed under four sets of random weights. The weights
    are small enough for float64 to hold every sum exactly, so the matrix product is deterministic across machines. For
    200-byte windows the weights have 30 bits, and the probability of a collision on all sums is at most 2 ** -120.
    """
    word_dtype = np.dtype("u1" if width % 2 else "<u2")
    n_words = width // word_dtype.itemsize
    rng = np.random.PCG64(width)
    weight_bits = _EXACT_BITS - 8 * word_dtype.itemsize - n_words.bit_length()
    weights = (rng.random_raw((n_words, _NUM_HASHES)) >> 64 - weight_bits).astype(
        np.float64
    )
    windows = np.ndarray(max(len(text) - width + 1, 0), f"V{width}", text, strides=1)
    sums = np.empty((len(starts), _NUM_HASHES), np.int64)
    batch_size = max(1, _WORDS_PER_PASS // n_words)
    for offset in range(0, len(starts), batch_size):
        words = (
            windows[starts[offset : offset + batch_size]]
            .view(word_dtype)
            .reshape(-1, n_words)
        )
        sums[offset : offset + batch_size] = words.astype(np.float64) @ weights
    return (sums.view(np.uint64) @ (rng.random_raw((_NUM_HASHES, 3)) | 1) >> 32).astype(
        np.uint32
    )
