"""Compute the exact token count of every prefix of a text under a byte-level BPE tokenizer, by dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the BPE encoding of that pair's
bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So among the tokens that end at a given byte,
exactly one can follow the last token of the preceding prefix, and the count is that prefix's count plus one. A single
pass yields all counts, and token budget and truncation queries become lookups in the stored array.
"""

from __future__ import annotations

import json
import math
import re
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from clickworth.llm.ragged import RaggedArray
from clickworth.llm.tasks import map_texts
from clickworth.llm.vocabularies import read_tokenizer_file
from clickworth.llm.word_memo import WordCache, find_word_starts

_N_BYTES = 256
_PAIR_CACHE_SIZE = 1 << 18


def count_prefixes(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each document's ``n_bytes``, ``n_tokens`` and ``prefix_counts``, which has one entry per character.

    Entry ``i`` is the token count of the first ``i + 1`` characters encoded on their own. No special tokens are added,
    and any that appear in the text count as one token each. A null or empty text has no entries or tokens.
    """
    spark = documents.sparkSession
    counter = spark.sparkContext.broadcast(
        PrefixCounter(read_tokenizer_file(spark, tokenizer_path))
    )

    def count_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "n_bytes": RaggedArray.of_bytes(texts).lengths(),
            "prefix_counts": counter.value.count(texts).as_lists(),
        }

    counts_df = map_texts(
        documents, count_batch, "n_bytes long, prefix_counts array<int>"
    )
    n_tokens = tokens_in_prefix(F.size("prefix_counts")).alias("n_tokens")
    return counts_df.select("doc_id", "n_bytes", n_tokens, "prefix_counts")


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Look up the token count of the first ``n_chars`` characters in ``prefix_counts``, clamped to the text length."""
    last_index = F.least(F.lit(n_chars), F.size("prefix_counts")).cast("int") - 1
    return F.coalesce(F.get("prefix_counts", last_index), F.lit(0)).cast("long")


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most ``budget`` tokens, using ``prefix_counts``.

    Counts can decrease as a word is completed, so find the last prefix that fits instead of stopping at the first one
    over budget.
    """
    n_chars = F.size("prefix_counts")
    pos_from_end = F.array_position(
        F.transform(F.reverse("prefix_counts"), lambda count: count <= budget), True
    )
    # array_position returns 0 when no prefix fits, and the modulo maps that case to length 0.
    prefix_length = (n_chars + 1 - pos_from_end) % (n_chars + 1)
    return (
        F.when(tokens_in_prefix(n_chars) <= budget, n_chars)
        .otherwise(prefix_length)
        .cast("long")
    )


def truncate_to_token_budget(budget: Column | int) -> Column:
    """Truncate ``text`` to its longest prefix with at most ``budget`` tokens, using ``prefix_counts``."""
    return F.left("text", longest_prefix_within(budget).cast("int"))


class PrefixCounter:
    """Prefix token counter for one tokenizer file. Byte tokens are numbered first, then the rest in merge order."""

    def __init__(self, tokenizer_file: bytes):
        self._file = tokenizer_file
        config = json.loads(tokenizer_file)
        _require_plain_byte_level(config)
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

        vocab = {char: token for token, char in enumerate(ByteLevel.alphabet())}
        self._parts = [(token, token) for token in range(_N_BYTES)]
        self._merges: dict[tuple[int, int], int] = {}
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                left in vocab
                and right in vocab
                and self._stay_apart(vocab[left], vocab[right])
            ):
                vocab[left + right] = self._merges[vocab[left], vocab[right]] = len(
                    self._parts
                )
                self._parts.append((vocab[left], vocab[right]))
        self._endings = ahocorasick.Automaton()
        for token_text, token in vocab.items():
            self._endings.add_word(token_text, (token, len(token_text)))
        self._endings.make_automaton()
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._steps = WordCache(self._steps_of_words)

    def __reduce__(self) -> tuple[type, tuple[bytes]]:
        return PrefixCounter, (self._file,)

    def count(self, texts: pa.Array) -> RaggedArray:
        """Return the token count of every character prefix of each text."""
        text_bytes = RaggedArray.of_bytes(texts)
        deltas = RaggedArray.of_bytes(
            self._steps(text_bytes, find_word_starts(text_bytes.values)), np.int16
        )
        counts = RaggedArray(deltas.values.astype(np.int32), deltas.offsets)
        for row in counts.rows():
            np.cumsum(row, out=row)
        return counts

    def _steps_of_words(self, words: pa.Array) -> pa.Array:
        """Return the token count delta for each character of each word."""
        counts = RaggedArray.of_lists(
            list(map(self._count_word, words.cast(pa.string()).to_pylist())), np.int32
        )
        deltas = np.diff(counts.values, prepend=0)
        deltas[counts.offsets[:-1]] = counts.values[counts.offsets[:-1]]
        return RaggedArray(deltas.astype(np.int16), counts.offsets).as_bytes()

    def _count_word(self, word: str) -> list[int]:
        counts = [0]
        for match in self._specials.finditer(word):
            # An incomplete special token is encoded as ordinary text.
            self._extend(counts, word[len(counts) - 1 : match.end() - 1])
            counts.append(counts[match.start()] + 1)
        self._extend(counts, word[len(counts) - 1 :])
        return counts[1:]

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the prefix counts for ordinary text, which is split into pre-tokens that are encoded independently."""
        offset, prev_start = len(counts) - 1, 0
        base_count = prev_base_count = counts[-1]
        for pretoken, (start, end) in self._split(text):
            counts_by_byte = self._count_bytes(pretoken, base_count)
            if len(pretoken) == end - start:
                counts += counts_by_byte[1:]
            else:
                counts += [
                    counts_by_byte[pos]
                    for pos in accumulate(
                        len(char.encode()) for char in text[start:end]
                    )
                ]
            # Two kinds of prefix are pre-tokenized differently from the full text: trailing whitespace stays in a
            # single run, and a prefix that ends inside 'll, 're or 've does not match the contraction yet.
            if start and text[start - 1 : start + 1].isspace():
                counts[offset + start + 1] = prev_base_count + self._count_whole(
                    text[prev_start : start + 1]
                )
            if pretoken in ("'ll", "'re", "'ve"):
                counts[offset + start + 2] = base_count + self._count_whole(
                    pretoken[:2]
                )
            prev_start = start
            prev_base_count = base_count
            base_count = counts_by_byte[-1]

    def _count_whole(self, text: str) -> int:
        return sum(
            self._count_bytes(pretoken, 0)[-1] for pretoken, _ in self._split(text)
        )

    def _count_bytes(self, pretoken: str, base_count: int) -> list[int]:
        """Return ``base_count`` plus the token count of each byte prefix of ``pretoken``, including the empty one."""
        counts = [base_count]
        last_tokens = [0]
        resolved_pos = -1
        can_follow = self._can_follow
        for pos, (token, length) in self._endings.iter(pretoken):
            if pos > resolved_pos:
                start = pos + 1 - length
                if not start or can_follow(last_tokens[start], token):
                    counts.append(counts[start] + 1)
                    last_tokens.append(token)
                    resolved_pos = pos
        return counts

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as those same two tokens.

        Their merges are undone in reverse order. The pair is valid unless, at some stage, the two tokens at the
        boundary would merge before the next of those merges. Between merges of equal rank, the leftmost applies first.
        """
        next_merge = math.inf
        while self._merges.get((left, right), math.inf) >= next_merge:
            if max(left, right) < _N_BYTES:
                return True
            if left > right:
                next_merge, left = left, self._parts[left][1]
            else:
                next_merge = right + 1
                right = self._parts[right][0]
        return False


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config["normalizer"]
    )
    has_standard_split = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_plain_special_tokens = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in token["content"]
        for token in config["added_tokens"]
    )
    if (
        not (is_plain_bpe and has_standard_split and has_plain_special_tokens)
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError(
            "prefix counts need a byte-level BPE tokenizer with the standard split and no normaliser"
        )
