"""Batch text encoding for any ``tokenizers`` tokenizer, with per-word caching where it gives identical results."""

from __future__ import annotations

import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickworth.llm.ragged import RaggedArray
from clickworth.llm.word_memo import WordCache, find_word_starts

# Pre-tokenizer that keeps contractions, runs of letters, single digits and runs of other non-whitespace characters.
_LETTER_RUN_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers whose effects never cross whitespace, or the boundary from an ASCII letter to an ASCII non-letter.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_OTHER, _LETTER, _MARK, _BLANK = range(4)
_END_OF_LATIN = 0x250


def _classify_char(char: str) -> int:
    if char in string.whitespace:
        return _BLANK
    return (
        _LETTER if char in string.ascii_letters else _MARK if char.isascii() else _OTHER
    )


_BYTE_CLASSES = bytes(_classify_char(chr(byte)) for byte in range(256))


def create_encoder(tokenizer_json: bytes) -> TextEncoder:
    """Return the fastest encoder known to produce the same token ids as this tokenizer."""
    config = json.loads(tokenizer_json)

    def get_steps(section: str, key: str) -> list[dict]:
        return config[section].get(key, [config[section]]) if config[section] else []

    def is_byte_level(step: dict, use_regex: bool) -> bool:
        return (
            step["type"] == "ByteLevel"
            and step.get("use_regex", True) == use_regex
            and not step["add_prefix_space"]
        )

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    if config["model"].get("dropout") or any(
        token["normalized"] for token in config["added_tokens"]
    ):
        return TextEncoder(tokenizer_json)
    if (
        not normalizers
        and len(pre_tokenizers) == 1
        and is_byte_level(pre_tokenizers[0], use_regex=True)
    ):
        return SpaceDelimitedEncoder(tokenizer_json)
    splits_runs = pre_tokenizers[:1] == [_LETTER_RUN_SPLIT] and all(
        is_byte_level(step, False) for step in pre_tokenizers[1:]
    )
    if splits_runs and all(step in _LOCAL_NORMALIZERS for step in normalizers):
        return LetterRunEncoder(tokenizer_json)
    return TextEncoder(tokenizer_json)


class TextEncoder:
    """Encodes whole texts without truncation, padding or added special tokens. Pickled as the tokenizer file bytes."""

    def __init__(self, tokenizer_json: bytes):
        self._file = tokenizer_json
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __reduce__(self) -> tuple[type, tuple[bytes]]:
        return type(self), (self._file,)

    def encode(self, texts: pa.Array) -> RaggedArray:
        return RaggedArray.of_lists(self._ids_of(texts.to_pylist()), np.uint32)

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class SpaceDelimitedEncoder(TextEncoder):
    """Caching encoder for tokenizers that split at each word's leading space.

    Texts that contain an added token are encoded whole.
    """

    def __init__(self, tokenizer_json: bytes):
        super().__init__(tokenizer_json)
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> RaggedArray:
        ids = self._memo(*self._cut(RaggedArray.of_bytes(texts)))
        if self._added:
            has_added_token = pc.match_substring_regex(
                texts, "|".join(map(re.escape, self._added)), ignore_case=True
            )
            ids = pc.replace_with_mask(
                ids,
                has_added_token,
                super().encode(texts.filter(has_added_token)).as_bytes(),
            )
        return RaggedArray.of_bytes(ids, np.uint32)

    def _cut(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        return texts, find_word_starts(texts.values)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return super().encode(words.cast(pa.string())).as_bytes()


class LetterRunEncoder(SpaceDelimitedEncoder):
    """Caching encoder for tokenizers that drop whitespace and split letters from digits and punctuation.

    This lets "word" and "Word," share a cache entry when the tokenizer lowercases.
    """

    def __init__(self, tokenizer_json: bytes):
        super().__init__(tokenizer_json)
        # Probe each Latin letter inside a word to find the form in which the tokenizer passes it to its model.
        probes = {
            code_point: self._parts_of(f"a{chr(code_point)}a")
            for code_point in range(_END_OF_LATIN)
        }
        self._spelling = {
            code_point: parts[0][1:-1]
            for code_point, parts in probes.items()
            if len(parts) == 1
        }
        self._is_one_run = re.compile(
            f" ?[{''.join(map(chr, self._spelling))}]+"
        ).fullmatch
        replacements = " " * len(string.whitespace) + string.ascii_uppercase.translate(
            self._spelling
        )
        self._folding = bytes.maketrans(
            (string.whitespace + string.ascii_uppercase).encode(), replacements.encode()
        )

    def _parts_of(self, text: str) -> list[str]:
        normalized = (
            self._tokenizer.normalizer.normalize_str(text)
            if self._tokenizer.normalizer
            else text
        )
        return [
            part
            for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _cut(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        normalized = texts.values.tobytes().translate(self._folding)
        byte_classes = np.frombuffer(normalized.translate(_BYTE_CLASSES), np.uint8)
        is_word_start = byte_classes == _BLANK
        is_word_start[1:] |= (byte_classes[:-1] == _LETTER) & (
            byte_classes[1:] == _MARK
        )
        return (
            RaggedArray(np.frombuffer(normalized, np.uint8), texts.offsets),
            is_word_start,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, passing single runs of Latin letters directly to the model, which is three times as fast."""
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if self._is_one_run(word):
                return [
                    token.id
                    for token in tokenize(word.lstrip(" ").translate(self._spelling))
                ]
            return self._tokenizer.encode(word, add_special_tokens=False).ids

        return RaggedArray.of_lists(
            list(map(encode_word, words.cast(pa.string()).to_pylist())), np.uint32
        ).as_bytes()
