"""Word-level tokenizer cache. Most words in a corpus repeat, so each distinct word is tokenized once and reused."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickworth.llm.ragged import RaggedArray

_WORDS_PER_CALL = 4096

# Possible final UTF-8 bytes of a whitespace character or SentencePiece's space marker.
_WHITESPACE_FINAL_BYTES = {
    char.encode()[-1]
    for char in map(chr, range(0x3001))
    if char.isspace() or char == "▁"
}
_NON_WHITESPACE_END_MASK = bytes(
    byte not in _WHITESPACE_FINAL_BYTES for byte in range(256)
)


def find_word_starts(text_bytes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word boundaries: spaces guaranteed to follow a non-whitespace character."""
    starts = text_bytes == ord(" ")
    starts[1:] &= np.frombuffer(
        text_bytes[:-1].tobytes().translate(_NON_WHITESPACE_END_MASK), bool
    )
    return starts


class WordCache:
    """Applies ``translate`` to rows word by word, calling it only on cache misses.

    ``translate`` maps one Arrow array of byte strings to another. When the cache exceeds ``max_bytes``, the least
    frequently used half of its entries is evicted. Eviction affects performance only, never the result.
    """

    def __init__(
        self,
        translate: Callable[[pa.Array], pa.Array],
        max_bytes: int = 40 * 1024 * 1024,
    ):
        self._translate = translate
        self._max_bytes = max_bytes
        self._words = self._results = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)

    def __call__(self, rows: RaggedArray, starts: np.ndarray) -> pa.LargeBinaryArray:
        """Return each row's concatenated word results. Words begin at row offsets and wherever ``starts`` is true."""
        is_boundary = np.append(starts, True)
        is_boundary[rows.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = RaggedArray(rows.values, word_offsets).as_bytes().dictionary_encode()
        results = RaggedArray.of_bytes(
            self._look_up(encoded.dictionary).take(encoded.indices)
        )
        self._forget()
        return RaggedArray(
            results.values, results.offsets[np.searchsorted(word_offsets, rows.offsets)]
        ).as_bytes()

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        # Look up cached words in the input, not the reverse, so the hash table is built on the smaller side.
        input_indices = pc.index_in(self._words, distinct_words)
        hit_indices = pc.indices_nonzero(input_indices.is_valid()).to_numpy()
        self._uses[hit_indices] += 1
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = hit_indices
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        batches = (
            misses.slice(offset, _WORDS_PER_CALL)
            for offset in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._results = pa.concat_arrays(
            [self._results, *map(self._translate, batches)]
        )
        self._words, self._uses = pa.concat_arrays([self._words, misses]), np.pad(
            self._uses, (0, len(misses))
        )
        return self._results.take(cache_indices)

    def _forget(self) -> None:
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            keep = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            )
            self._words, self._results, self._uses = (
                self._words.take(keep),
                self._results.take(keep),
                self._uses[keep],
            )
