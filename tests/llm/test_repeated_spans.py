from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from clickworth.llm import difference_cover, queries
from clickworth.llm.exchange import row_keys
from clickworth.llm.fingerprints import hash_windows
from clickworth.llm.phrases import PhraseScheme
from clickworth.llm.repeated_spans import remove_repeats, find_repeats
from clickworth.sources.scratch import materialize
from tests.comparing import executed_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_sample_texts,
)


def repeated_byte_masks(texts, window_size):
    """Return a boolean mask per text, marking bytes covered by a window that occurs more than once in the corpus."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                mask[i : i + window_size] = True
    return masks


def spans_of(mask):
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    return [{"start": start, "end": end} for start, end in boundaries.tolist()]


def remove_masked_bytes(text, mask):
    return np.frombuffer((text or "").encode(), np.uint8)[~mask].tobytes()


@pytest.fixture
def many_buckets(monkeypatch):
    monkeypatch.setattr("clickworth.llm.exchange.RECORDS_PER_BUCKET", 400)
    monkeypatch.setattr("clickworth.llm.repeated_spans.BLOCK_BYTES", 3000)


@pytest.mark.parametrize("rank_type, depth", [(np.uint32, 20), (np.uint64, 3)])
def test_suffixes_are_sorted_across_strings_and_buckets(
    spark, many_buckets, rank_type, depth
):
    rng = random.Random(1)
    strings = [
        rng.choices([1, 2, 2**32 - 1], [5, 2, 1], k=n)
        for n in (0, 1, 2, 3, 4, 5, 700, 701, 702)
    ]
    strings += [[2] * 4000, [1, 1, 2] * 300, strings[-1]]
    rows = [
        (block, np.array(symbols, np.uint32).tobytes())
        for block, symbols in enumerate(strings)
    ]
    blocks_df = materialize(
        spark.createDataFrame(rows, "block long, symbols binary").coalesce(2)
    )
    symbol_blocks = difference_cover.SymbolBlocks(
        blocks_df, np.uint32, len(strings), sum(map(len, strings))
    )
    suffix_array = sorted(
        (rank, strings[row.block][i : i + depth])
        for row in difference_cover.rank_suffixes(
            symbol_blocks, depth, rank_type
        ).collect()
        for i, rank in enumerate(np.frombuffer(row.ranks, rank_type).tolist())
    )
    prefixes = [
        symbols[i : i + depth] for symbols in strings for i in range(len(symbols))
    ]
    assert [prefix for _, prefix in suffix_array] == sorted(prefixes)
    assert len({rank for rank, _ in suffix_array}) == len(
        {(rank, *prefix) for rank, prefix in suffix_array}
    )
    # Buckets must not be skewed, even though over half of the suffixes compare equal.
    assert (
        max(
            Counter(
                rank // difference_cover.ranks_per_bucket() for rank, _ in suffix_array
            ).values()
        )
        < 1200
    )


def test_row_keys_sort_wide_rows_lexicographically():
    rows = np.random.default_rng(0).choice(
        np.array([0, 5, 2**40, 2**64 - 1], np.uint64), (300, 4)
    )
    assert rows[np.argsort(row_keys(rows))].tolist() == sorted(rows.tolist())


@pytest.mark.parametrize("width", [1, 7, 200])
def test_fingerprints_match_iff_windows_are_equal(width):
    text = (
        bytes(300)
        + b"\x80"
        + bytes(300)
        + b"\xff" * 300
        + b"\xfe"
        + b"\xff" * 300
        + generate_text(1, 200).encode() * 2
    )
    starts = np.arange(len(text) - width + 1)
    windows = [text[i : i + width] for i in starts]
    fingerprints = list(map(tuple, hash_windows(text, starts, width)))
    assert (
        len(set(windows))
        == len(set(fingerprints))
        == len(set(zip(windows, fingerprints)))
    )


def test_equal_windows_have_equal_cores():
    scheme = PhraseScheme(200)
    passage = generate_text(1, 60).encode()[:200]
    cores = set()
    for seed in range(50):
        prefix = generate_text(seed + 2, 7000 if seed == 0 else seed).encode()
        symbols, anchored_counts = scheme.parse(
            prefix + passage + generate_text(seed + 100, seed % 3 * 20).encode()
        )
        cores.add(np.repeat(scheme.cores(symbols), anchored_counts)[len(prefix)])
    assert len(cores) == 1


def test_find_repeats_matches_brute_force_search(spark, many_buckets):
    rng = random.Random(2)
    passage = generate_text(1, 200)

    def generate_noise(length):
        return "".join(rng.choices("ab", k=length))

    texts = [
        *EDGE_CASE_TEXTS,
        "z" * 200,
        "y" * 201,
        generate_text(2, 4000) + passage + generate_text(3, 1500),
        passage[300:700],
    ]
    texts += [
        f"{delimiter}{generate_text(length, 99)[:length]}{delimiter}"
        for length in (199, 200, 201)
        for delimiter in "<>"
    ]
    # Whether these repeats reach 200 bytes depends on both the random prefix and the random suffix.
    texts += [
        generate_noise(12) + generate_text(4, 99)[:188] + generate_noise(12)
        for _ in range(120)
    ]
    texts += [generate_text(5, 700)] * 3 + [generate_text(6, 50) * 2]
    actual = collect_by_id(find_repeats(make_documents(spark, texts)))
    for doc_id, (text, mask) in enumerate(zip(texts, repeated_byte_masks(texts, 200))):
        expected = {
            "n_bytes": len(mask),
            "spans": spans_of(mask),
            "n_removed": mask.sum(),
            "kept": remove_masked_bytes(text, mask),
        }
        assert actual[doc_id] == {"doc_id": doc_id, **expected}


def test_sorts_only_candidate_suffixes(spark, monkeypatch):
    rng = random.Random(4)
    passage = generate_text(1, 100)
    symbol_counts = []
    rank_suffixes = difference_cover.rank_suffixes

    def rank_suffixes_spy(symbol_blocks, *args):
        symbol_counts.append(symbol_blocks.n_symbols)
        return rank_suffixes(symbol_blocks, *args)

    monkeypatch.setattr(difference_cover, "rank_suffixes", rank_suffixes_spy)
    texts = [
        rng.randbytes(2000).hex() + (passage if doc_id < 2 else "")
        for doc_id in range(20)
    ]
    actual = collect_by_id(find_repeats(make_documents(spark, texts)))
    assert [actual[doc_id]["spans"] for doc_id in range(20)] == list(
        map(spans_of, repeated_byte_masks(texts, 200))
    )
    assert (
        0
        < symbol_counts[0]
        < len(PhraseScheme(200).parse("".join(texts).encode())[0]) / 10
    )


def test_non_broadcast_join_uses_precomputed_join_key(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("clickworth.operators.skew.BROADCAST_BYTES", 0)
    documents = make_documents(
        spark, ["1 shared 2", "3 shared 4", "unlike", None], [1, None, 1, 2]
    )
    deduplicated_df = remove_repeats(documents, min_bytes=4)
    sort_nodes = [
        line
        for line in executed_plan(deduplicated_df).splitlines()
        if " Sort [" in line
    ]
    assert sort_nodes and not any("xxhash64" in line for line in sort_nodes)
    assert deduplicated_df.columns == documents.columns
    rows = sorted(
        map(tuple, deduplicated_df.select("doc_id", "text").collect()), key=str
    )
    assert rows == [(1, "12"), (1, "unlike"), (2, None), (None, "34")]


def test_remove_repeats_keeps_valid_utf8_and_handles_null_and_duplicate_ids(spark):
    # The pairs ä ö and é ĩ share one of their two UTF-8 bytes.
    texts = [
        "1é shared words ä1",
        "2ĩ shared words ö2",
        "an entire copy",
        "an entire copy",
        "some other text",
        None,
    ]
    documents = make_documents(spark, texts, [1, None, 3, 3, 3, 4])
    deduplicated_df = remove_repeats(documents, min_bytes=10)
    assert deduplicated_df.columns == documents.columns
    rows = sorted(
        map(tuple, deduplicated_df.select("doc_id", "text").collect()), key=str
    )
    assert rows == [
        (1, "11"),
        (3, ""),
        (3, ""),
        (3, "some other text"),
        (4, None),
        (None, "22"),
    ]


def test_handles_long_text_with_many_repeats(spark):
    rng = random.Random(3)
    passage = generate_text(1, 60)[:200]
    unique_chunks = [rng.randbytes(150).hex() for _ in range(15_000)]
    text = passage.join(unique_chunks)
    row = find_repeats(make_documents(spark, [text])).first()
    assert len(row.spans) == len(unique_chunks) - 1 and 200 * len(
        row.spans
    ) <= row.n_removed < 210 * len(row.spans)
    assert (
        passage[:20].encode() not in row.kept
        and len(row.kept) == len(text.encode()) - row.n_removed
    )


def test_handles_empty_input(spark):
    assert find_repeats(make_documents(spark, []), min_bytes=4).isEmpty()


def test_query_matches_brute_force_search(run_losing_shuffles, small_exports):
    texts = read_sample_texts(small_exports)
    actual = run_losing_shuffles(queries.repeated_passages)
    for (doc_id, text), mask in zip(
        texts.items(), repeated_byte_masks(texts.values(), 200)
    ):
        digest = hashlib.sha256(remove_masked_bytes(text, mask)).hexdigest()
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            len(mask),
            mask.sum(),
            len(spans_of(mask)),
            digest,
        )
