"""Encode bytes as a much shorter sequence of phrase symbols that preserves matches between identical passages.

Every position has an anchor (its minimizer): the one of the next ``span`` positions with the lowest byte n-gram hash.
Identical windows have anchors at the same offset, so only suffixes that start at anchors need sorting. An anchor's
phrase is the bytes from the anchor onwards that determine the position of the next anchor. A phrase's symbol packs the
hash of those bytes and the distance to the next anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from clickworth.llm.ragged import lengths_to_offsets, run_starts

_STEP_MASK = 0xFF
_POSITIONS_PER_PASS = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PhraseScheme:
    """A phrase encoding for finding duplicate windows of ``window`` bytes."""

    window: int

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError("a repeat must have at least 2 bytes")

    @property
    def span(self) -> int:
        return min(max(1, 3 * self.window // 10), _STEP_MASK)

    @property
    def gram(self) -> int:
        return min(max(1, self.window // 8), 8)

    @property
    def depth(self) -> int:
        """Phrases starting fewer than this many bytes after an anchor lie within every window with that anchor."""
        return self.window - (self.span - 1) - (self.span + self.gram) + 1

    def parse(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's phrase symbol and the number of consecutive positions that map to it, in text order."""
        n_positions = len(text) + self.span
        hashes = self._gram_hashes(text, n_positions + 2 * self.span)
        anchor_by_pos = np.empty(n_positions, np.uint32)
        for start in range(0, n_positions, _POSITIONS_PER_PASS):
            anchor_by_pos[start : start + _POSITIONS_PER_PASS] = self._anchors(
                hashes, start
            )[: n_positions - start]
        run_offsets = np.flatnonzero(run_starts(anchor_by_pos))
        anchors = anchor_by_pos[run_offsets]
        phrase_hashes = hashes[anchors[:-1]]
        prefix_sums = np.cumsum(hashes, dtype=np.uint32, out=hashes)
        phrase_hashes += (
            prefix_sums[anchors[:-1] + self.span] - prefix_sums[anchors[:-1]]
        )
        return phrase_hashes & ~np.uint32(_STEP_MASK) | np.diff(anchors), np.diff(
            run_offsets
        ).astype(np.uint8)

    def cores(self, symbols: np.ndarray) -> np.ndarray:
        """Checksum each anchor's core: the symbols within ``depth`` bytes, which identical windows have in common."""
        mixed = symbols * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
        mixed *= _HASH_MULTIPLIER
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(mixed, out=prefix_sums[1:])
        return prefix_sums[self.core_ends(symbols)] - prefix_sums[:-1]

    def core_ends(
        self, symbols: np.ndarray, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the index of the first symbol after each selected anchor's core."""
        anchors = lengths_to_offsets(symbols & _STEP_MASK)[:-1]
        return np.searchsorted(anchors, anchors[selection] + self.depth)

    def _gram_hashes(self, text: bytes, count: int) -> np.ndarray:
        uint64_windows = np.ndarray(
            count, "<u8", text.ljust(count + 8, b"\0"), strides=1
        )
        hashes = np.empty(count, np.uint32)
        for start in range(0, count, _POSITIONS_PER_PASS):
            mixed = uint64_windows[start : start + _POSITIONS_PER_PASS] & np.uint64(
                256**self.gram - 1
            )
            mixed *= _HASH_MULTIPLIER
            mixed >>= np.uint64(32)
            hashes[start : start + _POSITIONS_PER_PASS] = mixed
        return hashes

    def _anchors(self, hashes: np.ndarray, start: int) -> np.ndarray:
        """Compute a sliding-window argmin by doubling, over a chunk that fits in CPU cache. Ties go to the leftmost."""
        chunk = hashes[start : start + _POSITIONS_PER_PASS + self.span - 1]
        minima = chunk & np.uint32(0xFFFF0000) | np.arange(len(chunk), dtype=np.uint32)
        width = 1
        while width < self.span:
            shift = min(width, self.span - width)
            minima = np.minimum(minima[:-shift], minima[shift:])
            width = width + shift
        return (minima & np.uint32(0xFFFF)) + np.uint32(start)
