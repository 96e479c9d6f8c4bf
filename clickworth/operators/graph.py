"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworth.operators.skew import salted_join_groups, salted_join, salt_mask
from clickworth.sources.scratch import materialize

# With Arrow's default batch size of 10,000 rows, a task holds at most a million edges at a time.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``, given undirected ``(node, neighbour)`` edges.

    Uses iterative graph contraction. Each task contracts its local components to one root each, and roots that share
    a node form the next, smaller graph. Roots are chosen in a new pseudo-random order on every iteration, so a constant
    fraction of the nodes is eliminated each time and even a long chain converges in O(log n) iterations.
    """
    label_history: list[DataFrame] = []
    while True:
        roots = materialize(_find_local_roots(edges, seed=len(label_history)))
        root_aggs = F.min("root").alias("component"), (
            F.min("root") != F.max("root")
        ).alias("shared")
        labels = materialize(roots.groupBy("node").agg(*root_aggs, salt_mask("root")))
        label_history.append(labels.select("node", "component"))
        if labels.filter("shared").isEmpty():
            break
        links = salted_join_groups(
            roots, labels.filter("shared"), ["node"], ["root"], "inner"
        ).filter("root != component")
        edges = links.select(
            F.col("root").alias("node"), F.col("component").alias("neighbour")
        ).distinct()

    components = label_history.pop()
    for labels in reversed(label_history):
        label_mapping = components.select(
            F.col("node").alias("component"), F.col("component").alias("merged_into")
        )
        joined = salted_join(labels, label_mapping, ["component"], ["node"])
        components = materialize(
            joined.select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        )
    return components


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    # Rebalancing co-locates each node's edges, but splits high-degree nodes across several tasks.
    ranked = symmetric_edges.hint("rebalance", "node").select(
        "*",
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_rank")
            for endpoint in ("node", "neighbour")
        ),
    )
    node_type = edges.schema["node"].dataType.simpleString()
    return ranked.mapInArrow(
        _make_graph_contractor(_BATCHES_PER_CHUNK),
        f"node {node_type}, root {node_type}",
    )


def _make_graph_contractor(
    batches_per_chunk: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function as a closure, so that executors do not need this package installed."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(
                table["node"].chunks + table["neighbour"].chunks
            ).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            ranks = np.empty(len(endpoints.dictionary), np.int64)
            ranks[codes] = np.concatenate(
                [table["node_rank"].to_numpy(), table["neighbour_rank"].to_numpy()]
            )
            order = np.argsort(ranks, kind="stable")
            left, right = np.split(np.argsort(order)[codes], 2)

            parent = np.arange(len(order))
            while (parent[left] != parent[right]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[left], parent[right]),
                    np.minimum(parent[left], parent[right]),
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]

            nodes = endpoints.dictionary.take(order)
            yield pa.record_batch({"node": nodes, "root": nodes.take(parent)})

    return contract_partition
