"""Approximate maximum inner product search, with one HNSW graph per shard.

Vectors are hash-partitioned by id, so clusters and duplicate vectors cannot skew the shards. The index is a table with
one row of flat arrays per shard, and can be persisted like any other. Queries run against every shard in blocks, and
each shard's top candidates are rescored exactly and merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickworth.llm.hnsw import NO_NODE, SEARCH_BATCH_SIZE, HnswGraph
from clickworth.llm.ragged import lengths_to_offsets, concat_ranges, run_starts
from clickworth.llm.tasks import ship_package, repartition_evenly
from clickworth.sources.scratch import materialize

SHARD_VECTORS = 8192
QUERIES_PER_BLOCK = 2048

_INDEX_SCHEMA = "dimensions int, shard long, degree int, vectors binary, neighbours binary, member_offsets binary, members binary"


def build_index(
    vectors: DataFrame,
    shard_vectors: int = SHARD_VECTORS,
    degree: int = 16,
    beam_width: int = 64,
) -> DataFrame:
    """Build an index over ``vec_id`` and ``embedding``, with about ``shard_vectors`` vectors per shard.

    Each node has ``2 * degree`` links in the base layer, found by a search that keeps ``beam_width`` candidates.
    Duplicate vectors share a node. Rows with a null id are skipped, as are vectors that are null, all zero, or contain
    a null or non-finite value. Vectors of different dimensions are indexed separately.
    """
    if degree < 2:
        raise ValueError("a graph needs a degree of at least 2")
    ship_package(vectors.sparkSession)
    valid_df = _filter_valid_vectors(vectors)
    n_shards = max(1, math.ceil(valid_df.count() / shard_vectors))

    def build_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, matrix = _to_numpy_arrays(table)
        unique_vectors, inverse = np.unique(matrix, axis=0, return_inverse=True)
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        node_vectors = unique_vectors[order]
        node_ids = np.argsort(order)[inverse.ravel()]
        arrays = {
            "vectors": node_vectors,
            "neighbours": HnswGraph.build(
                _scale_to_float32(node_vectors), degree, beam_width
            ).flat_neighbours(),
            "member_offsets": lengths_to_offsets(np.bincount(node_ids)),
            "members": ids[np.lexsort([ids, node_ids])],
        }
        metadata = {
            "dimensions": [key[0]],
            "shard": [key[1]],
            "degree": pa.array([degree], pa.int32()),
        }
        return pa.table(
            metadata | {name: [array.tobytes()] for name, array in arrays.items()}
        )

    sharded = valid_df.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))
    )
    return (
        repartition_evenly(sharded, "dimensions", "shard")
        .groupBy("dimensions", "shard")
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, beam_width: int = 128
) -> DataFrame:
    """Search a stored index for each query's top ``k``, returning ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product of the original vectors. Ties are broken by the smaller id, and a
    query never matches its own id. Queries are filtered as in ``build_index`` and compared only with vectors of the
    same dimension. Duplicate ids count once, with their best score. A larger ``beam_width`` trades speed for recall.
    """
    ship_package(index.sparkSession)
    queries = materialize(_filter_valid_vectors(queries))
    n_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    last_shard = index.agg(F.max("shard")).first()[0] or 0

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [
            pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        ]
        for index_shard in map(_IndexShard, shard.to_pylist()):
            batches = (
                block.slice(start, SEARCH_BATCH_SIZE)
                for start in range(0, len(block), SEARCH_BATCH_SIZE)
            )
            results += [
                index_shard.nearest(*_to_numpy_arrays(batch), k, max(beam_width, 2 * k))
                for batch in batches
            ]
        return _top_k_per_query(pa.concat_tables(results), k)

    shards = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1).cast("long")))
    )
    blocks = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)))
    blocks = blocks.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard).cast("long")))
    )
    keys = "dimensions", "shard", "block"
    cogrouped = (
        repartition_evenly(shards, *keys)
        .groupBy(*keys)
        .cogroup(repartition_evenly(blocks, *keys).groupBy(*keys))
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class _IndexShard:
    """A searchable shard, deserialised from one row of the index."""

    def __init__(self, row: dict):
        self._vectors = np.frombuffer(row["vectors"], np.float64).reshape(
            -1, row["dimensions"]
        )
        self._offsets, self._members = (
            np.frombuffer(row[name], np.int64) for name in ("member_offsets", "members")
        )
        neighbours = np.frombuffer(row["neighbours"], np.int32)
        self._graph = HnswGraph.of_flat(
            _scale_to_float32(self._vectors), neighbours, row["degree"]
        )

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, beam_width: int
    ) -> pa.Table:
        candidates = self._graph.search(_scale_to_float32(queries, axis=1), beam_width)
        query_rows = np.nonzero(candidates != NO_NODE)[0]
        nodes = candidates[candidates != NO_NODE]
        # Sum from left to right so that duplicate vectors get bit-identical scores in every shard.
        scores = np.zeros(len(nodes))
        for query_values, node_values in zip(queries.T, self._vectors.T):
            scores += query_values[query_rows] * node_values[nodes]
        # Only a node's k smallest ids can reach the top k. Take one extra in case the query's own id is among them.
        starts = self._offsets[nodes]
        ends = np.minimum(self._offsets[nodes + 1], self._offsets[nodes] + k + 1)
        columns = (
            np.repeat(query_ids[query_rows], ends - starts),
            self._members[concat_ranges(starts, ends)],
        )
        pairs = pa.table(
            [*columns, np.repeat(scores, ends - starts)],
            ["query_id", "vec_id", "score"],
        )
        return pairs.filter(columns[0] != columns[1])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.withColumn("dimensions", F.size("embedding"))


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), table[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _scale_to_float32(matrix: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to [-1, 1] and cast to float32. Scaling prevents overflow and preserves the ranking by inner product."""
    return (matrix / np.abs(matrix).max(axis=axis, keepdims=True)).astype(np.float32)


def _top_k_per_query(pairs: pa.Table, k: int) -> pa.Table:
    deduplicated = pairs.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    deduplicated = deduplicated.sort_by(
        [
            ("query_id", "ascending"),
            ("score_max", "descending"),
            ("vec_id", "ascending"),
        ]
    )
    is_group_start = run_starts(deduplicated["query_id"].to_numpy())
    rank = (
        np.arange(len(deduplicated))
        - np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]
    )
    return deduplicated.filter(rank < k).rename_columns({"score_max": "score"})
