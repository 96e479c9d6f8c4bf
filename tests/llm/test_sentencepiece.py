from __future__ import annotations

import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from clickworth.llm import queries
from clickworth.llm.ragged import RaggedArray
from clickworth.llm.sentencepiece_codec import PieceCodec, decode, encode, round_trip
from clickworth.llm.sentencepiece_model import Algorithm, PieceType, PieceModel
from clickworth.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_sample_texts,
)

FRAGMENTS = [*" \n\tab1é日🙂▁ﬁ", "  ", " " * 15, "ab", "the", "<s>", "<0x41>", "<sep>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5
)


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
    )


def encode_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    return encode_varint(field_number * 8) + encode_varint(value)


def make_synthetic_model(
    algorithm: Algorithm,
    byte_fallback: bool,
    normalizer: bytes,
    extra_pieces: tuple[str, ...] = (),
) -> bytes:
    """Build a serialized SentencePiece model with synthetic pieces and scores."""
    rng = random.Random(5)
    normal_pieces = [
        "▁",
        *"abthe<>s0x41fi",
        "▁a",
        "ab",
        "▁ab",
        "ba",
        "th",
        "he",
        "the",
        "▁the",
        "abab",
        *extra_pieces,
    ]
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
    ]
    pieces += [("<sep>", 0.0, PieceType.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [
        (text, -score / 64, PieceType.NORMAL)
        for text, score in zip(normal_pieces, rng.sample(range(64, 640), 99))
    ]
    entries = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + encode_field(2, score)
            + encode_field(3, piece_type),
        )
        for text, score, piece_type in pieces
    )
    return (
        b"".join(entries)
        + encode_field(
            2, encode_field(3, algorithm) + encode_field(35, int(byte_fallback))
        )
        + encode_field(3, normalizer)
    )


def make_nfkc_normalizer() -> bytes:
    normalizer_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    return (
        normalizer_spec + encode_field(3, 1) + encode_field(4, 1) + encode_field(5, 1)
    )


MODELS = {
    "public": lambda: Path(resolve_tokenizer_path(queries.PIECE_MODEL)).read_bytes(),
    "unigram with bytes": lambda: make_synthetic_model(
        Algorithm.UNIGRAM, True, encode_field(4, 0)
    ),
    "unigram with a character map": lambda: make_synthetic_model(
        Algorithm.UNIGRAM, False, make_nfkc_normalizer()
    ),
    "unigram across words": lambda: make_synthetic_model(
        Algorithm.UNIGRAM, True, b"", ("a▁b", "the▁a")
    ),
    "bpe without a prefix": lambda: make_synthetic_model(
        Algorithm.BPE, False, encode_field(3, 0) + encode_field(4, 0)
    ),
}


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module", params=MODELS)
def codecs(request):
    model_bytes = MODELS[request.param]()
    return PieceCodec(model_bytes), SentencePieceProcessor(model_proto=model_bytes)


def assert_parity(codecs, texts):
    codec, reference = codecs
    ids = codec.encode(pa.array(texts, pa.string()))
    expected = [reference.encode(text) for text in texts]
    assert [row.tolist() for row in ids.rows()] == expected
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row) if row else "" for row in expected
    ]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(texts=TEXTS)
def test_codec_matches_sentencepiece(codecs, texts):
    assert_parity(codecs, texts)


def test_parity_for_consecutive_spaces_with_tied_scores(codecs):
    assert_parity(
        codecs,
        [
            left + " " * n + right
            for n in range(70)
            for left in ("", "a")
            for right in ("", "a", "1")
        ],
    )


def test_decode_skips_control_ids_and_rejects_out_of_range_ids(codecs):
    codec, reference = codecs
    rows = [[1, *reference.encode("the ab"), 2], [2], [1, 0, *reference.encode("a")]]
    assert codec.decode(
        RaggedArray.of_lists(rows, np.int32)
    ).to_pylist() == reference.decode(rows)
    with pytest.raises(ValueError, match="ids must lie"):
        codec.decode(RaggedArray.of_lists([[-1]], np.int32))


def test_parity_check_detects_mismatched_ids(codecs):
    codec, _ = codecs
    ids = codec.encode(pa.array(["the", "ab"]))
    assert codec.agrees_with_sentencepiece(
        pa.array(["the", "the"]), ids
    ).to_pylist() == [True, False]


@pytest.mark.parametrize(
    "data",
    [b"", b"{}", b"\x0a\x7fabc", make_synthetic_model(Algorithm.WORD, False, b"")],
)
def test_rejects_malformed_or_unsupported_model_files(data):
    with pytest.raises(ValueError):
        PieceModel.parse(data)


def test_round_trips_edge_case_texts(spark, model_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    documents = make_documents(spark, texts)
    round_trip_rows = collect_by_id(round_trip(documents, model_path))
    decoded = collect_by_id(decode(encode(documents, model_path), model_path))
    for doc_id, text in enumerate(text or "" for text in texts):
        assert (
            round_trip_rows[doc_id]["parity"],
            round_trip_rows[doc_id]["lossless"],
        ) == (True, "▁" not in text)
        assert decoded[doc_id]["text"] == text.replace("▁", " ")


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, model_path):
    encoded_df = encode(make_documents(spark, ["the"] * 3, [7, 7, None]), model_path)
    assert sorted(map(tuple, encoded_df.collect()), key=str) == [
        (7, [272], 1),
        (7, [272], 1),
        (None, [272], 1),
    ]
    null_tokens_df = spark.createDataFrame(
        [(1, None), (2, [None, 272])], "doc_id long, ids array<long>"
    )
    assert sorted(map(tuple, decode(null_tokens_df, model_path).collect())) == [
        (1, ""),
        (2, "the"),
    ]
    assert round_trip(make_documents(spark, []), model_path).isEmpty()


def test_query_token_ids_match_sentencepiece(spark, small_exports, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    actual = collect_by_id(queries.sentencepiece_round_trip(spark, small_exports))
    for doc_id, text in read_sample_texts(small_exports).items():
        ids = reference.encode(text)
        assert actual[doc_id] == {
            "doc_id": doc_id,
            "ids": ids,
            "n_tokens": len(ids),
            "parity": True,
            "lossless": True,
        }
