"""Re-Pair compression of token ids (Larsson and Moffat, 2000), and the file format for compressed shards.

Re-Pair repeatedly replaces the most frequent pair of adjacent symbols with a new symbol. This implementation replaces
many pairs per pass, preferring the more frequent pair where two overlap. Every symbol's expansion length is stored, so
any range of ids can be decoded from just the symbols that cover it.

File layout (little-endian): ``MAGIC``; the terminal, rule, symbol and document counts (int64); the document ids, then
their end offsets (int64); a seek index with the token offset of every 256th symbol (int64); each rule's expansion
length (uint32); and finally the rule pairs and the symbols, both bit-packed to the width of the largest symbol.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickworth.llm.ragged import RaggedArray, lengths_to_offsets

MAGIC = b"REPAIR01"
# A rule takes about as much space as four symbols.
MIN_USES = 5
MIN_PASS_GAIN = 0.01

_SYMBOLS_PER_MARK = 256
_SYMBOLS_IN_CACHE = 1 << 16
_TOMBSTONE = 2**32 - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Grammar(NamedTuple):
    """Symbols below ``n_terminals`` are token ids. Symbol ``n_terminals + i`` expands to the pair ``rules[i]``."""

    n_terminals: int
    rules: np.ndarray
    rule_lengths: np.ndarray

    @property
    def symbol_bits(self) -> int:
        return (self.n_terminals + len(self.rules)).bit_length()

    def lengths(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's expansion length in tokens."""
        length_indices = symbols.astype(np.int64) - self.n_terminals + 1
        return np.insert(self.rule_lengths, 0, 1).take(length_indices, mode="clip")

    def with_rules(self, pairs: np.ndarray) -> Grammar:
        lengths = np.append(
            self.rule_lengths, self.lengths(pairs).sum(axis=1, dtype=np.uint32)
        )
        return Grammar(self.n_terminals, np.vstack([self.rules, pairs]), lengths)

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Expand symbols into token ids. Each distinct input symbol is expanded only once."""
        encoded = pa.array(symbols).dictionary_encode()
        pending = encoded.dictionary.to_numpy()
        offsets = lengths_to_offsets(self.lengths(pending))
        ids = np.empty(offsets[-1], np.uint32)
        starts = offsets[:-1]
        while len(pending):
            is_rule = pending >= self.n_terminals
            ids[starts[~is_rule]] = pending[~is_rule]
            (left, right), starts = (
                self.rules[pending[is_rule] - self.n_terminals].T,
                starts[is_rule],
            )
            pending = np.concatenate([left, right])
            starts = np.concatenate([starts, starts + self.lengths(left)])
        return RaggedArray.of_bytes(
            RaggedArray(ids, offsets).as_bytes().take(encoded.indices), np.uint32
        ).values


def compress(ids: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Compress token ids into a grammar and a symbol sequence, stopping once a pass saves at most ``MIN_PASS_GAIN``."""
    symbols = ids.astype(np.uint32)
    grammar = Grammar(
        int(symbols.max(initial=0)) + 1,
        np.empty((0, 2), np.uint32),
        np.empty(0, np.uint32),
    )
    while len(symbols) > MIN_USES:
        pairs, positions, pair_indices = _frequent_pairs(symbols)
        is_frequent = np.bincount(pair_indices, minlength=len(pairs)) >= MIN_USES
        new_symbols = (
            grammar.n_terminals + len(grammar.rules) + np.cumsum(is_frequent) - 1
        )
        to_replace = np.flatnonzero(is_frequent.take(pair_indices))
        positions = positions.take(to_replace)
        symbols[positions], symbols[positions + 1] = (
            new_symbols.take(pair_indices.take(to_replace)),
            _TOMBSTONE,
        )
        symbols = symbols.compress(symbols != _TOMBSTONE)
        grammar = grammar.with_rules(pairs[is_frequent])
        if len(positions) <= MIN_PASS_GAIN * len(symbols):
            break
    return grammar, symbols


def _frequent_pairs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the most frequent pairs, taking them until they cover about half of all pair occurrences.

    Return the pairs, their non-overlapping positions, and the index of the pair at each position.
    """
    # A 64-bit view with a stride of one symbol turns each adjacent pair into a single key.
    keys = np.ndarray(
        len(symbols) - 1, np.uint64, symbols, strides=symbols.itemsize
    ).copy()
    sorted_keys = np.sort(keys)
    has_min_uses = sorted_keys[MIN_USES - 1 :] == sorted_keys[: 1 - MIN_USES]
    starts, ends = (
        np.flatnonzero(np.diff(has_min_uses, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    by_count = np.argsort(starts - ends, kind="stable")
    counts = (ends - starts)[by_count] + MIN_USES - 1
    frequent_keys = sorted_keys[
        starts[by_count[lengths_to_offsets(counts)[:-1] <= len(keys) // 2]]
    ]

    rank = _lookup_key_indices(frequent_keys, keys)
    is_selected = rank < len(frequent_keys)
    is_selected[1:] &= rank[1:] <= rank[:-1]
    is_selected[:-1] &= rank[:-1] <= rank[1:]
    # All pairs tie within a run of one symbol, so keep those at even positions.
    tied = np.flatnonzero(is_selected[:-1] & is_selected[1:])
    is_selected[tied | 1] = False
    positions = np.flatnonzero(is_selected)
    return (
        frequent_keys.view(np.uint32).reshape(-1, 2),
        positions,
        rank.take(positions).astype(np.int64),
    )


def _lookup_key_indices(table_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``table_keys``, or ``len(table_keys)`` if it is missing.

    On a hash collision, the later entry is treated as missing, which defers its pair to a later compression pass.
    """
    slot_bits = (8 * len(table_keys) + 1).bit_length()

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        slots = values * _HASH_MULTIPLIER
        slots >>= np.uint64(64 - slot_bits)
        return slots.view(np.int64)

    table = np.full(
        1 << slot_bits, len(table_keys), np.min_scalar_type(len(table_keys))
    )
    np.minimum.at(
        table, hash_to_slots(table_keys), np.arange(len(table_keys), dtype=table.dtype)
    )
    indices = np.empty(len(keys), table.dtype)
    expected = np.append(table_keys, keys[0])
    for offset in range(0, len(keys), _SYMBOLS_IN_CACHE):
        chunk = slice(offset, offset + _SYMBOLS_IN_CACHE)
        found = table.take(hash_to_slots(keys[chunk]))
        indices[chunk] = np.maximum(
            found,
            (expected.take(found) != keys[chunk]) * table.dtype.type(len(table_keys)),
        )
    return indices


def write_shard(
    stream: pa.NativeFile, doc_ids: np.ndarray, token_ids: RaggedArray
) -> None:
    grammar, symbols = compress(token_ids.values)
    header = grammar.n_terminals, len(grammar.rules), len(symbols), len(doc_ids)
    seek_index = lengths_to_offsets(grammar.lengths(symbols))[:-1:_SYMBOLS_PER_MARK]
    stream.write(MAGIC)
    stream.write(
        np.concatenate([header, doc_ids, token_ids.offsets[1:], seek_index]).astype(
            "<i8"
        )
    )
    stream.write(grammar.rule_lengths.astype("<u4"))
    for values in grammar.rules.ravel(), symbols:
        for offset in range(0, len(values), _SYMBOLS_IN_CACHE):
            bits = np.unpackbits(
                values[offset : offset + _SYMBOLS_IN_CACHE].view(np.uint8),
                bitorder="little",
            )
            stream.write(
                np.packbits(
                    bits.reshape(-1, 32)[:, : grammar.symbol_bits], bitorder="little"
                )
            )


class ShardReader:
    """Random-access shard reader that loads the metadata and grammar up front and reads symbols on demand."""

    def __init__(self, file: pa.NativeFile):
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a grammar-compressed token shard")
        self._file = file
        n_terminals, n_rules, self._n_symbols, n_documents = self._read(
            4, "<i8"
        ).tolist()
        self.doc_ids, self.doc_offsets = self._read(n_documents, "<i8"), np.append(
            0, self._read(n_documents, "<i8")
        )
        self._marks = self._read(-(-self._n_symbols // _SYMBOLS_PER_MARK), "<i8")
        lengths = self._read(n_rules, "<u4")
        bit_width = (n_terminals + n_rules).bit_length()
        self.grammar = Grammar(
            n_terminals,
            self._read_packed(2 * n_rules, bit_width).reshape(-1, 2),
            lengths,
        )
        self._symbols_at = file.tell()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Decode the shard's token ids in the range ``[start, end)``."""
        first_mark, last_mark = np.searchsorted(
            self._marks, [start + 1, end + 1]
        ).tolist()
        first = (first_mark - 1) * _SYMBOLS_PER_MARK
        bit_width = self.grammar.symbol_bits
        self._file.seek(self._symbols_at + first * bit_width // 8)
        symbols = self._read_packed(
            min(last_mark * _SYMBOLS_PER_MARK, self._n_symbols) - first, bit_width
        )
        token_offsets = self._marks[first_mark - 1] + lengths_to_offsets(
            self.grammar.lengths(symbols)
        )
        first, last = np.searchsorted(token_offsets, [start + 1, end]) - [1, 0]
        return self.grammar.expand(symbols[first:last])[
            start - token_offsets[first] : end - token_offsets[first]
        ]

    def _read(self, count: int, dtype: str) -> np.ndarray:
        return np.frombuffer(
            self._file.read(count * np.dtype(dtype).itemsize), dtype, count
        )

    def _read_packed(self, count: int, bit_width: int) -> np.ndarray:
        data = np.pad(self._read(-(-count * bit_width // 8), "u1"), (0, 8))
        bit_offsets = np.arange(count) * bit_width
        words = np.ndarray(len(data) - 7, "<i8", data, strides=1)[bit_offsets >> 3]
        return (words >> (bit_offsets & 7) & 2**bit_width - 1).astype(np.uint32)
