from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickworth.llm import queries
from clickworth.llm.hnsw import HnswGraph
from clickworth.llm.nearest_neighbours import build_index, search_index
from clickworth.sources.scratch import materialize


def make_vectors_df(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(
        pa.table(
            columns | dict.fromkeys(["shard", "dimensions", "block"], columns["vec_id"])
        )
    )


def collect_neighbours(result_df):
    neighbours_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def verify_and_compute_recall(neighbours_by_query, ids, vectors, k):
    """Return recall@k, asserting that scores are exact and results are sorted by descending score, then ID."""
    vectors = vectors.astype(np.float64)
    position_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = np.cumsum(vectors * vectors[position_by_id[query_id]], axis=1)[:, -1]
        exact_top_k = [
            ids[i] for i in np.lexsort([ids, -scores]) if ids[i] != query_id
        ][:k]
        assert len(neighbours) == k and all(
            score == scores[position_by_id[vec_id]] for vec_id, score in neighbours
        )
        assert neighbours == sorted(neighbours, key=lambda pair: (-pair[1], pair[0]))
        hits += len(set(exact_top_k) & set(dict(neighbours)))
    return hits / (k * len(neighbours_by_query))


def generate_vectors(kind, n=2500):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(n, 32))
    if kind == "tight clusters":
        vectors = vectors[rng.integers(40, size=n)] + 0.02 * rng.normal(
            size=vectors.shape
        )
    if kind == "a third nearly equal":
        vectors[rng.random(n) < 1 / 3] *= 0.001
        vectors[np.abs(vectors).max(axis=1) < 0.1] += rng.normal(size=32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        vectors * (rng.lognormal(size=(n, 1)) if kind == "varied norms" else 1)
    ).astype(np.float32)


@pytest.mark.parametrize(
    "kind", ["even", "varied norms", "tight clusters", "a third nearly equal"]
)
def test_hnsw_graph_finds_nearest_neighbours(kind):
    vectors = generate_vectors(kind)
    graph = HnswGraph.build(vectors, 16, 64)
    assert [layer.shape for layer in graph.layers] == [(2500, 32), (156, 16), (9, 16)]
    candidates = HnswGraph.of_flat(vectors, graph.flat_neighbours(), 16).search(
        vectors[-200:], 128
    )
    exact_top_k = np.argsort(-vectors[-200:].astype(np.float64) @ vectors.T, axis=1)[
        :, :20
    ]
    assert (
        np.mean(
            [
                np.isin(expected, row).mean()
                for expected, row in zip(exact_top_k, candidates)
            ]
        )
        >= 0.9
    )


def test_merges_shard_and_block_results_and_breaks_ties_by_id(spark, monkeypatch):
    monkeypatch.setattr("clickworth.llm.nearest_neighbours.QUERIES_PER_BLOCK", 40)
    vectors = generate_vectors("even", 1500)
    ids = list(range(3000, 0, -2))
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, list(zip(ids, vectors)))
    index = materialize(build_index(vectors_df, shard_vectors=400))
    neighbours = collect_neighbours(
        search_index(index, vectors_df.filter("vec_id % 40 = 0"), 20)
    )
    assert index.count() == 4 and len(neighbours) == 75
    assert verify_and_compute_recall(neighbours, ids, vectors, 20) >= 0.95
    assert [vec_id for vec_id, _ in neighbours[120]] == [
        vec_id for vec_id in range(6, 127, 6) if vec_id != 120
    ]


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_rows = [(1, None), (2, []), (3, [0, 0]), (None, [1, 1])]
    invalid_rows += [(4, [1, None]), (5, [1, math.nan]), (6, [-math.inf, 1])]
    vectors_df = make_vectors_df(
        spark,
        [
            *invalid_rows,
            (7, [1, 0]),
            (7, [1, 0]),
            (8, [-2, 0]),
            (9, [0, 2.0**120]),
            (10, [1, 1, 1]),
        ],
    )
    neighbours = collect_neighbours(
        search_index(materialize(build_index(vectors_df)), vectors_df, 20)
    )
    assert neighbours == {
        7: [(9, 0.0), (8, -2.0)],
        8: [(9, 0.0), (7, -2.0)],
        9: [(7, 0.0), (8, 0.0)],
    }


def test_handles_empty_input(spark):
    empty_df = make_vectors_df(spark, [])
    assert search_index(materialize(build_index(empty_df)), empty_df, 20).isEmpty()


def test_query_recall_is_at_least_90_percent(spark, small_exports):
    table = pq.read_table(f"{small_exports}/embeddings.parquet")
    ids = table["vec_id"].to_pylist()
    vectors = np.array(table["embedding"].to_pylist())
    neighbours = collect_neighbours(queries.embedding_neighbours(spark, small_exports))
    assert set(neighbours) == {vec_id for vec_id in ids if vec_id % 20 == 0}
    assert verify_and_compute_recall(neighbours, ids, vectors, 20) >= 0.9
