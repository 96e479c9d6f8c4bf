from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickworth.llm import queries
from clickworth.llm.prefix_counts import (
    PrefixCounter,
    count_prefixes,
    tokens_in_prefix,
    truncate_to_token_budget,
)
from clickworth.llm.ragged import RaggedArray
from clickworth.llm.vocabularies import resolve_tokenizer_path
from clickworth.llm.word_memo import WordCache, find_word_starts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_sample_texts,
)

FRAGMENTS = [
    *" \n\t\x1c 'lrevsa1-!é日🙂",
    "  ",
    "the",
    "ing",
    "'ll",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def counter(path):
    return PrefixCounter(Path(path).read_bytes())


@pytest.fixture(scope="module")
def n_tokens(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def brute_force_prefix_counts(count_tokens, text):
    return [count_tokens(text[: i + 1]) for i in range(len(text or ""))]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=20)
)
def test_prefix_counts_match_brute_force_encoding(counter, n_tokens, text):
    assert counter.count(pa.array([text])).values.tolist() == brute_force_prefix_counts(
        n_tokens, text
    )


def test_handles_edge_case_texts(spark, path, n_tokens):
    actual = collect_by_id(count_prefixes(make_documents(spark, EDGE_CASE_TEXTS), path))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert actual[doc_id]["prefix_counts"] == brute_force_prefix_counts(
            n_tokens, text
        )
        assert (actual[doc_id]["n_bytes"], actual[doc_id]["n_tokens"]) == (
            len((text or "").encode()),
            n_tokens(text),
        )


def test_handles_very_long_texts_and_words(counter, n_tokens):
    texts = [generate_text(1, 100_000), generate_text(2, 30_000).replace(" ", "")]
    for text, counts in zip(texts, counter.count(pa.array(texts)).rows()):
        assert (counts[77_776], counts[-1]) == (n_tokens(text[:77_777]), n_tokens(text))


@pytest.mark.parametrize("budget", [0, 1, 5])
def test_truncation_keeps_longest_prefix_within_budget(spark, path, n_tokens, budget):
    texts = [
        "international understanding",
        "🙂 " * 9,
        *filter(None, EDGE_CASE_TEXTS),
        "",
    ]
    documents = make_documents(spark, texts)
    counts_df = count_prefixes(documents, path).join(documents, "doc_id")
    for text, truncated, n_prefix_tokens in counts_df.select(
        "text", truncate_to_token_budget(budget), tokens_in_prefix(10)
    ).collect():
        assert truncated == max(
            (
                text[:end]
                for end in range(len(text) + 1)
                if n_tokens(text[:end]) <= budget
            ),
            key=len,
        )
        assert n_prefix_tokens == n_tokens(text[:10])


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, path):
    counts_df = count_prefixes(
        make_documents(spark, ["a b"] * 3, [7, 7, None]), path
    ).select("doc_id", "n_tokens")
    assert sorted(map(tuple, counts_df.collect()), key=str) == [
        (7, 2),
        (7, 2),
        (None, 2),
    ]
    assert count_prefixes(make_documents(spark, []), path).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(Path(resolve_tokenizer_path("word_bpe_49k.json")).read_bytes())


def test_word_cache_eviction_does_not_change_results():
    cache = WordCache(
        lambda words: pa.array(
            [word.upper() for word in words.to_pylist()], pa.large_binary()
        ),
        2000,
    )
    for seed in range(5):
        texts = [generate_text(seed, 300), "", generate_text(seed + 1, 5)]
        rows = RaggedArray.of_bytes(pa.array(texts))
        assert cache(rows, find_word_starts(rows.values)).to_pylist() == [
            text.upper().encode() for text in texts
        ]


def test_query_counts_match_reference_tokenizer(spark, small_exports, n_tokens):
    actual = collect_by_id(queries.token_counts(spark, small_exports))
    for doc_id, text in read_sample_texts(small_exports).items():
        row = actual[doc_id]
        prefix_length = actual[doc_id]["chars_within_limit"]
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), n_tokens(text))
        assert (
            row["over_limit"] == (row["n_tokens"] > 512) == (prefix_length < len(text))
        )
        assert not row["over_limit"] or n_tokens(
            text[:prefix_length]
        ) <= 512 < n_tokens(text[: prefix_length + 1])
