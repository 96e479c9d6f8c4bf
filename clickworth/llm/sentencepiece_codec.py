"""Encode and decode a corpus with a SentencePiece model running on the ``tokenizers`` library.

Each task passes uncached words to the library in batches, which it processes on ``spark.task.cpus`` threads (at least
two). ``round_trip`` validates each full text against the reference SentencePiece implementation.
"""

from __future__ import annotations

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickworth.llm.ragged import RaggedArray, lengths_to_offsets
from clickworth.llm.sentencepiece_model import SPACE_MARKER, PieceType, PieceModel
from clickworth.llm.tasks import Batches, map_batches, map_texts
from clickworth.llm.vocabularies import read_tokenizer_file
from clickworth.llm.word_memo import WordCache, find_word_starts

_ROWS_PER_DECODE = 1000
# The arrays of words, ids and decoded pieces use roughly 20 times the memory of the input text.
_TEXT_BYTES_PER_STEP = 1024 * 1024
# Each worker has its own cache, which is searched and copied on every step.
_MAX_CACHE_BYTES = 8 * 1024 * 1024
_ENCODED_SCHEMA = "ids array<int>, n_tokens long"


def encode(documents: DataFrame, model_path: str) -> DataFrame:
    """Return each document's ``ids`` and ``n_tokens``, without BOS or EOS. Null and empty texts have no tokens."""
    codec = _broadcast_codec(documents.sparkSession, model_path)

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids = codec.value.encode(texts)
        return {"ids": ids.as_lists(), "n_tokens": ids.lengths()}

    return map_texts(
        documents, encode_batch, _ENCODED_SCHEMA, step_bytes=_TEXT_BYTES_PER_STEP
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Null arrays, null elements and control ids produce no text, and invalid UTF-8 bytes decode to U+FFFD.
    Out-of-vocabulary ids raise an error.
    """
    codec = _broadcast_codec(encoded.sparkSession, model_path)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_DECODE):
                rows = batch.slice(start, _ROWS_PER_DECODE)
                ids = RaggedArray(
                    rows["ids"].flatten().to_numpy(),
                    lengths_to_offsets(rows["ids"].value_lengths().to_numpy()),
                )
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "text": codec.value.decode(ids)}
                )

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>").alias("ids")
    return map_batches(
        encoded.select(F.col("doc_id").cast("long"), ids),
        decode_batches,
        "doc_id long, text string",
    )


def round_trip(documents: DataFrame, model_path: str) -> DataFrame:
    """Return the output of ``encode`` with two validation flags per document.

    ``parity`` is true if the SentencePiece library produces the same ids for the full text. ``lossless`` is true if
    decoding restores the text, which is impossible if normalisation changes it or it contains the marker ▁.
    """
    codec = _broadcast_codec(documents.sparkSession, model_path)

    def encode_and_validate(texts: pa.Array) -> dict[str, pa.Array]:
        ids = codec.value.encode(texts)
        return {
            "ids": ids.as_lists(),
            "n_tokens": ids.lengths(),
            "parity": codec.value.agrees_with_sentencepiece(texts, ids),
            "lossless": pc.equal(codec.value.decode(ids), texts),
        }

    schema = f"{_ENCODED_SCHEMA}, parity boolean, lossless boolean"
    return map_texts(
        documents, encode_and_validate, schema, step_bytes=_TEXT_BYTES_PER_STEP
    )


def _broadcast_codec(spark: SparkSession, model_path: str) -> Broadcast[PieceCodec]:
    return spark.sparkContext.broadcast(
        PieceCodec(read_tokenizer_file(spark, model_path))
    )


class PieceCodec:
    """SentencePiece codec, pickled as the model file's bytes. Each worker reuses its copy across a stage's tasks."""

    def __init__(self, model_file: bytes):
        if task_context := TaskContext.get():
            # By default, the library would start one thread per machine core in every task.
            os.environ.setdefault("RAYON_NUM_THREADS", str(max(2, task_context.cpus())))
        self._file = model_file
        self._model = PieceModel.parse(model_file)
        self._normalizer, self._tokenizer = (
            self._model.normalizer(),
            self._model.tokenizer(),
        )
        self._by_words = self._model.encodes_words_alone()
        self._opens_word = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in self._model.pieces]
        )
        self._is_space = np.array(
            [piece.text == SPACE_MARKER for piece in self._model.pieces]
        )
        self._is_byte = np.array(
            [piece.kind is PieceType.BYTE for piece in self._model.pieces]
        )
        self._is_control = np.array(
            [piece.kind is PieceType.CONTROL for piece in self._model.pieces]
        )
        self._encoded = WordCache(self._encode_words, _MAX_CACHE_BYTES)
        self._decoded = WordCache(self._decode_words, _MAX_CACHE_BYTES)

    def __reduce__(self) -> tuple[type, tuple[bytes]]:
        return PieceCodec, (self._file,)

    def encode(self, texts: pa.Array) -> RaggedArray:
        normalized = RaggedArray.of_bytes(self._normalize(texts))
        return RaggedArray.of_bytes(
            self._encoded(
                normalized, find_word_starts(normalized.values) & self._by_words
            ),
            np.int32,
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        if len(ids.values) and not 0 <= ids.values.min() <= ids.values.max() < len(
            self._model.pieces
        ):
            raise ValueError(
                f"ids must lie between 0 and {len(self._model.pieces) - 1}"
            )
        ids = self._without_silent(ids)
        # Consecutive byte pieces must be decoded together; all other pieces decode independently.
        is_byte = self._is_byte.take(ids.values)
        texts = self._decoded(ids, ~(is_byte & np.roll(is_byte, 1)))
        if self._model.adds_prefix or self._model.squeezes_spaces:
            has_prefix = self._opens_word[np.append(ids.values, 0)[ids.offsets[:-1]]]
            texts = pc.if_else(
                has_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts
            )
        return texts.cast(pa.string())

    def agrees_with_sentencepiece(self, texts: pa.Array, ids: RaggedArray) -> pa.Array:
        expected = map(self._sentencepiece.encode_as_numpy, texts.to_pylist())
        return pa.array(map(np.array_equal, ids.rows(), expected), pa.bool_())

    @cached_property
    def _sentencepiece(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._file)

    def _without_silent(self, ids: RaggedArray) -> RaggedArray:
        """Drop ids that produce no text: control ids, and leading spaces if the model removes extra whitespace."""
        drop_mask = self._is_control.take(ids.values)
        if self._model.squeezes_spaces:
            n_visible = lengths_to_offsets(~drop_mask & ~self._is_space[ids.values])
            drop_mask |= n_visible[1:] == np.repeat(
                n_visible[ids.offsets[:-1]], ids.lengths()
            )
        return RaggedArray(
            ids.values[~drop_mask],
            ids.offsets - np.searchsorted(np.flatnonzero(drop_mask), ids.offsets),
        )

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self._model.character_map or self._model.squeezes_spaces:
            return pa.array(
                map(self._normalizer.normalize_str, texts.to_pylist()),
                pa.large_string(),
            )
        # Only the prefix space remains. Add it in Arrow to avoid the library's per-character alignment tracking.
        prefixed = pc.binary_replace_slice(texts, 0, 0, " " * self._model.adds_prefix)
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            words.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        return RaggedArray.of_lists(
            [encoding.ids for encoding in encodings], np.int32
        ).as_bytes()

    def _decode_words(self, words: pa.Array) -> pa.Array:
        ids = [word.tolist() for word in RaggedArray.of_bytes(words, np.int32).rows()]
        return pa.array(
            self._tokenizer.decode_batch(ids, skip_special_tokens=False),
            pa.large_binary(),
        )
