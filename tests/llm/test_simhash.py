from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from clickworth.llm import queries
from clickworth.llm.simhash import (
    Embedding,
    drop_near_duplicates,
    compute_simhashes,
    group_fingerprints,
)
from clickworth.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_sample_texts,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    components = {doc_id: doc_id for doc_id in fingerprints}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    while any(components[a] != components[b] for a, b in edges):
        for a, b in edges:
            components[a] = min(components[a], components[b])
    return components


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "one two three four five", generate_text(1, 140_000)]
    actual = collect_by_id(compute_simhashes(make_documents(spark, texts)))
    assert [
        actual[doc_id]["fingerprint"] % 2**64 for doc_id in range(len(texts))
    ] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(
    "distance, segment_bits, groups_per_grid",
    [(4, 2, 4), (4, 2, 6), (3, 4, 1), (0, 8, 2)],
)
def test_nearby_points_share_grid_cell_and_pass_lower_bound_filter(
    distance, segment_bits, groups_per_grid
):
    rng = random.Random(1)
    embedding = Embedding(distance, segment_bits, groups_per_grid)
    left = [rng.getrandbits(64) for _ in range(2000)]
    right = [flip_random_bits(rng, value, distance) for value in left]
    diff_bits = embedding.points(np.array(left, np.uint64)) ^ embedding.points(
        np.array(right, np.uint64)
    )

    def count_bits_per_segment(value):
        return np.array(
            [
                (value >> shift & 2**segment_bits - 1).bit_count()
                for shift in range(0, 64, segment_bits)
            ]
        )

    assert np.bitwise_count(diff_bits).tolist() == [
        np.abs(count_bits_per_segment(a) - count_bits_per_segment(b)).sum()
        for a, b in zip(left, right)
    ]
    assert np.bitwise_count(diff_bits).max() <= distance
    assert (diff_bits[:, None] & embedding.grids() == 0).any(axis=1).all()


def test_groups_match_all_pairs_comparison_when_cells_are_split(spark, monkeypatch):
    monkeypatch.setattr("clickworth.llm.simhash.TILE_POINTS", 16)
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(50)] + [0] * 150 + [2**64 - 1]
    values += [flip_random_bits(rng, values[0], rng.randint(3, 6)) for _ in range(200)]
    for step in range(60):
        values.append(flip_random_bits(rng, values[-1], 5 if step % 20 == 0 else 4))
    fingerprints = dict(zip(rng.sample(range(-500, 500), len(values)), values))
    signed_rows = zip(fingerprints, np.array(values, np.uint64).view(np.int64).tolist())
    fingerprints_df = materialize(
        spark.createDataFrame(signed_rows, "doc_id long, fingerprint long")
    )
    actual = collect_by_id(group_fingerprints(fingerprints_df, Embedding()))
    assert {
        doc_id: row["component_id"] for doc_id, row in actual.items()
    } == reference_components(fingerprints, 4)


def test_keeps_one_document_per_near_duplicate_group(spark):
    original = generate_text(1, 3000)
    texts = [
        original + " more",
        original.upper(),
        original,
        generate_text(2, 50),
        generate_text(2, 50),
        None,
        "",
        original,
    ]
    documents = make_documents(spark, texts, [5, 2, 9, 3, 3, 7, 8, None])
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert [
        row.doc_id
        for row in deduplicated_df.orderBy(F.asc_nulls_last("doc_id")).collect()
    ] == [2, 3, 7]


def test_rows_with_duplicate_or_null_ids_are_deduplicated_by_text(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr("clickworth.operators.skew.BROADCAST_BYTES", 0)
    first, second, third, fourth = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (1, first),
        (2, first),
        (2, second),
        (None, third),
        (None, third.upper()),
        *[(4, fourth)] * 300,
    ]
    ids, texts = zip(*rows)
    documents = make_documents(spark, texts, ids).withColumn(
        "row", F.create_map(F.lit("part"), F.spark_partition_id())
    )
    deduplicated_df = drop_near_duplicates(materialize(documents))
    assert deduplicated_df.dtypes == documents.dtypes
    actual = sorted(
        ((row.doc_id, row.text.lower()) for row in deduplicated_df.collect()), key=str
    )
    assert actual == [(1, first), (2, second), (4, fourth), (None, third)]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_all_pairs_comparison(run_losing_shuffles, small_exports):
    fingerprints = {
        doc_id: plain_fingerprint(text)
        for doc_id, text in read_sample_texts(small_exports).items()
    }
    components = reference_components(fingerprints, 4)
    actual = sorted(
        tuple(row.values())
        for row in run_losing_shuffles(queries.simhash_groups).values()
    )
    assert actual == sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
