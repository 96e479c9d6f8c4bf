"""Parse a SentencePiece model file and rebuild the model from ``tokenizers`` components."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Algorithm(IntEnum):
    """Tokenization algorithms, with the enum values used in the model file."""

    UNIGRAM = 1
    BPE = 2
    WORD = 3
    CHARACTER = 4


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType

    def spelling(self) -> str:
        """Return this piece's token string in the ``tokenizers`` vocabulary.

        Pre-tokenization replaces spaces with the marker, so a leading space stops special tokens such as ``<s>`` from
        matching input text. User-defined pieces are matched before that replacement, so they use literal spaces.
        """
        if self.kind in (PieceType.UNKNOWN, PieceType.CONTROL):
            return " " + self.text
        return (
            self.text.replace(SPACE_MARKER, " ")
            if self.kind is PieceType.USER_DEFINED
            else self.text
        )


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and tokenizer settings parsed from a model file. A piece's id is its index in ``pieces``."""

    pieces: tuple[Piece, ...]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        """Parse the protobuf. Field numbers and defaults follow SentencePiece's published ``ModelProto``."""
        fields = list(_iter_protobuf_fields(data))
        entries = (
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        )
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        model = cls(
            pieces=tuple(
                Piece(
                    entry[1].decode(),
                    struct.unpack("<f", entry.get(2, bytes(4)))[0],
                    PieceType(entry.get(3, 1)),
                )
                for entry in entries
            ),
            algorithm=Algorithm(trainer_spec.get(3, 1)),
            byte_fallback=bool(trainer_spec.get(35, False)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer_spec.get(2, b""),
            adds_prefix=bool(normalizer_spec.get(3, True)),
            squeezes_spaces=bool(normalizer_spec.get(4, True)),
        )
        whitespace_as_suffix = trainer_spec.get(24, False)
        escape_whitespaces = normalizer_spec.get(5, True)
        if (
            model.algorithm not in (Algorithm.UNIGRAM, Algorithm.BPE)
            or whitespace_as_suffix
            or not escape_whitespaces
        ):
            raise ValueError(
                "only unigram and BPE models that mark the starts of words can be rebuilt"
            )
        if model.ids_of(PieceType.UNUSED) or len(model.ids_of(PieceType.UNKNOWN)) != 1:
            raise ValueError(
                "a model must have exactly one unknown piece, and no unused ones"
            )
        return model

    def ids_of(self, *piece_types: PieceType) -> list[int]:
        return [
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind in piece_types
        ]

    def encodes_words_alone(self) -> bool:
        """Return whether words can be encoded independently because no piece crosses a word boundary."""
        texts = {piece.text for piece in self.pieces}
        return SPACE_MARKER in texts and not any(
            SPACE_MARKER in text.lstrip(SPACE_MARKER) for text in texts
        )

    def normalizer(self) -> normalizers.Normalizer:
        """Build a normalizer that maps characters, removes extra whitespace and adds a prefix space, as configured."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps += [
                normalizers.Replace(Regex(" {2,}"), " "),
                normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""),
            ]
        if self.adds_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that converts between normalised text and token ids."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm is Algorithm.UNIGRAM else self._bpe()
        )
        tokens = self._spellings()
        tokenizer.add_tokens(
            [tokens[piece_id] for piece_id in self.ids_of(PieceType.USER_DEFINED)]
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, prepend_scheme="never", split=False
        )
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(tokens[self._unknown_id()], self.unknown_surface),
                decoders.Metaspace(SPACE_MARKER, prepend_scheme="never"),
                decoders.ByteFallback(),
            ]
        )
        return tokenizer

    def _unknown_id(self) -> int:
        return self.ids_of(PieceType.UNKNOWN)[0]

    def _spellings(self) -> list[str]:
        return [piece.spelling() for piece in self.pieces]

    def _unigram(self) -> models.Unigram:
        # A byte token such as <0x41> must score lower than any other segmentation of its six literal characters.
        byte_score = 7 * min(0.0, *(piece.score for piece in self.pieces)) - 1
        scores = [
            byte_score if piece.kind is PieceType.BYTE else piece.score
            for piece in self.pieces
        ]
        return models.Unigram(
            list(zip(self._spellings(), scores)), self._unknown_id(), self.byte_fallback
        )

    def _bpe(self) -> models.BPE:
        """Build the BPE model, inferring the merges because the model file does not store them.

        Any two pieces that concatenate to a third can merge, and higher-scoring results take priority.
        """
        tokens = self._spellings()
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind is PieceType.NORMAL
        }
        merges = [
            (text[:split], text[split:])
            for text in scores
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        ]
        # On tied scores (e.g. runs of spaces) the leftmost pair merges first, so prefer the longest left piece.
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        return models.BPE(
            {text: piece_id for piece_id, text in enumerate(tokens)},
            merges,
            cache_capacity=0,
            unk_token=tokens[self._unknown_id()],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a protobuf message, with varints as ints and other values as bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("not a SentencePiece model file")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, start + index + 1
    raise ValueError("not a SentencePiece model file")
