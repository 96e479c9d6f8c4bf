from __future__ import annotations

import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickworth.llm import grammar, queries
from clickworth.llm.ragged import RaggedArray
from clickworth.llm.text_encoder import (
    LetterRunEncoder,
    SpaceDelimitedEncoder,
    TextEncoder,
    create_encoder,
)
from clickworth.llm.token_shards import (
    read_documents,
    read_manifest,
    read_slices,
    write_token_shards,
)
from clickworth.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_texts,
)

FRAGMENTS = [
    *" \n\t\x0b\x1c\x01\xa0'sAΣİÉßǅª×»<1-e\u0301\u0338日🙂",
    "  ",
    "The",
    "'LL",
]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]
ENCODERS = {
    queries.WORD_TOKENIZER: LetterRunEncoder,
    queries.BYTE_TOKENIZER: SpaceDelimitedEncoder,
    "with a prefix": TextEncoder,
}
RUNS = st.tuples(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=4),
    st.integers(1, 300),
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=ENCODERS)
def encoders(request):
    if request.param == "with a prefix":
        tokenizer_config = json.loads(
            Path(resolve_tokenizer_path(queries.BYTE_TOKENIZER)).read_bytes()
        )
        tokenizer_bytes = json.dumps(
            tokenizer_config | {"normalizer": {"type": "Prepend", "prepend": "x"}}
        ).encode()
    else:
        tokenizer_bytes = Path(resolve_tokenizer_path(request.param)).read_bytes()
    encoder = create_encoder(tokenizer_bytes)
    assert type(encoder) is ENCODERS[request.param]
    return encoder, Tokenizer.from_buffer(tokenizer_bytes)


def encode_shard(ids):
    stream = pa.BufferOutputStream()
    grammar.write_shard(stream, np.array([7]), RaggedArray.of_lists([ids], np.uint32))
    return stream.getvalue()


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        row.tolist() for row in encoder.encode(pa.array(texts, pa.string())).rows()
    ] == expected


@settings(max_examples=100, deadline=None, derandomize=True)
@given(runs=st.lists(RUNS, min_size=1, max_size=8), data=st.data())
def test_any_shard_slice_decodes_to_original_ids(runs, data):
    ids = [token for pattern, n_repeats in runs for token in pattern * n_repeats]
    reader = grammar.ShardReader(pa.BufferReader(encode_shard(ids)))
    start = data.draw(st.integers(0, len(ids) - 1))
    end = data.draw(st.integers(start + 1, len(ids)))
    assert reader.ids(0, len(ids)).tolist() == ids
    assert reader.ids(start, end).tolist() == ids[start:end]


def test_compression_builds_nested_grammar_rules():
    rules, symbols = grammar.compress(np.tile(np.arange(50), 2000))
    assert len(symbols) < 100 and rules.rule_lengths.max() > 1000


def test_reads_slice_without_reading_entire_shard():
    ids = np.random.default_rng(0).zipf(1.5, 50_000).clip(max=999).tolist()
    shard = encode_shard(ids)
    assert shard.size < len(ids) * 10 / 8
    reader = grammar.ShardReader(pa.BufferReader(shard[:-5000]))
    assert all(
        reader.ids(start, start + 30).tolist() == ids[start : start + 30]
        for start in range(0, 3000, 7)
    )


def test_documents_and_slices_round_trip_in_doc_id_order(spark, tmp_path, path, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        *(generate_text(seed, 300) for seed in range(30)),
        "b",
        "a",
        "a",
        "no id",
    ]
    doc_ids = [*range(40, 40 - len(texts) + 4, -1), 99, 99, 99, None]
    shard_dir = str(tmp_path / "token shards")
    write_token_shards(
        make_documents(spark, texts, doc_ids),
        shard_dir,
        path,
        end_id=1,
        shard_text_bytes=2000,
    )
    expected = sorted(
        (doc_id, text or "")
        for doc_id, text in zip(doc_ids, texts)
        if doc_id is not None
    )
    token_stream = [token for _, text in expected for token in ids_of(text)]

    documents = read_documents(spark, shard_dir).orderBy("start").collect()
    assert read_manifest(spark, shard_dir).count() > 10
    assert [(row.doc_id, row.ids) for row in documents] == [
        (doc_id, ids_of(text)) for doc_id, text in expected
    ]
    assert all(
        token_stream[row.start : row.start + row.n_tokens] == row.ids
        for row in documents
    )

    valid_ranges = [
        (0, len(token_stream)),
        (-5, 9),
        (5000, 1),
        (5000, 1),
        (3000, 9000),
        (len(token_stream) - 3, 2**63 - 1),
    ]
    invalid_ranges = [(None, 3), (3, None), (3, 0), (len(token_stream), 5)]
    slices = read_slices(
        spark.createDataFrame(valid_ranges + invalid_ranges, "start long, length long"),
        shard_dir,
    ).collect()
    assert sorted(map(tuple, slices)) == [
        (start, n, token_stream[max(start, 0) : start + n])
        for start, n in sorted(set(valid_ranges))
    ]
    with pytest.raises(FileExistsError):
        write_token_shards(make_documents(spark, ["again"]), shard_dir, path, end_id=1)


def test_handles_empty_input(spark, tmp_path, path):
    write_token_shards(make_documents(spark, []), str(tmp_path), path, end_id=1)
    assert read_documents(spark, str(tmp_path)).isEmpty()


def test_query_offsets_counts_and_checksums_match_reference_tokenizer(
    run_losing_shuffles, small_exports, ids_of
):
    ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in sorted(read_sample_texts(small_exports).items())
    }
    actual = run_losing_shuffles(queries.token_shard_round_trip)
    for (doc_id, token_ids), start in zip(
        ids_by_doc.items(), accumulate(map(len, ids_by_doc.values()), initial=0)
    ):
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
