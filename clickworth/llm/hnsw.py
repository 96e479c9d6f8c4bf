"""Per-shard HNSW graph (Malkov and Yashunin, 2018) for maximum inner product search.

Nodes arrive in random order, and each layer holds a prefix of the nodes in the layer below. A layer is a dense array
with a fixed number of neighbour slots per node. Searches and insertions are batched and vectorised with NumPy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from clickworth.llm.ragged import run_starts

NO_NODE = -1
SEARCH_BATCH_SIZE = 256

_EXPANDED_PER_STEP = 8
_CANDIDATES_PER_STEP = 8
_ROWS_IN_CACHE = 16


class HnswGraph(NamedTuple):
    """``layers[level][node]`` lists a node's neighbours, padded with ``NO_NODE``. Node 0 is in every layer."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        """Build the graph by inserting nodes in order, in batches that are small relative to its current size."""
        graph = cls(
            vectors,
            [
                np.full(shape, NO_NODE, np.int32)
                for shape in _layer_shapes(len(vectors), degree)
            ],
        )
        start = 0
        while start < len(vectors):
            end = min(
                len(vectors), start + min(max(degree, start // 4), SEARCH_BATCH_SIZE)
            )
            graph._insert(start, end, beam_width)
            start = end
        return graph

    @classmethod
    def of_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, degree: int
    ) -> HnswGraph:
        shapes = _layer_shapes(len(vectors), degree)
        layers = np.split(
            neighbours.astype(np.int32),
            np.cumsum([n * n_slots for n, n_slots in shapes]),
        )
        return cls(
            vectors, [layer.reshape(shape) for layer, shape in zip(layers, shapes)]
        )

    def flat_neighbours(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes found per query, by descending score and padded with ``NO_NODE``."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points, _ = self._search_layer(layer, queries, entry_points, 1)
        return self._search_layer(self.layers[0], queries, entry_points, beam_width)[0]

    def _scores(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Compute the inner product of each query with each node in its row."""
        scores = np.empty((*nodes.shape, 1), np.float32)
        for start in range(0, len(nodes), _ROWS_IN_CACHE):
            batch = slice(start, start + _ROWS_IN_CACHE)
            np.matmul(
                self.vectors.take(nodes[batch], axis=0),
                queries[batch, :, None],
                out=scores[batch],
            )
        return scores[:, :, 0]

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search, expanding the top unexpanded nodes until none remain in the beam."""
        nodes = np.pad(
            entry_points, ((0, 0), (0, beam_width - 1)), constant_values=NO_NODE
        )
        scores = np.full(nodes.shape, -np.inf, np.float32)
        scores[:, :1] = self._scores(entry_points, queries)
        # Each query has one flag per node, preceded by one for NO_NODE, which is marked as visited and expanded.
        visited, expanded = np.zeros((2, len(queries) * (len(layer) + 1)), bool)
        active = np.arange(len(queries))
        offsets = np.arange(1, len(visited), len(layer) + 1)[:, None]
        visited[offsets + entry_points] = visited[offsets + NO_NODE] = expanded[
            offsets + NO_NODE
        ] = True
        while len(active):
            to_expand = np.argsort(
                expanded.take(offsets + nodes[active]), kind="stable"
            )[:, :_EXPANDED_PER_STEP]
            frontier = nodes[active[:, None], to_expand]
            expanded[offsets + frontier] = True
            links = np.where(
                frontier[:, :, None] == NO_NODE, NO_NODE, layer.take(frontier, axis=0)
            ).reshape(len(active), -1)
            links = _deduplicate_nodes(
                _mask_nodes(links, visited.take(offsets + links))
            )
            visited[offsets + links] = True
            merged_scores = np.hstack(
                [scores[active], self._scores(links, queries[active])]
            )
            nodes[active], scores[active] = _top_k_nodes(
                np.hstack([nodes[active], links]), merged_scores, beam_width
            )
            unfinished = ~expanded.take(offsets + nodes[active]).all(axis=1)
            active = active[unfinished]
            offsets = offsets[unfinished]
        return nodes, scores

    def _insert(self, start: int, end: int, beam_width: int) -> None:
        queries = self.vectors[start:end]
        entry_points = np.zeros((end - start, 1), np.int32)
        for layer in reversed(self.layers):
            new_nodes = np.arange(start, min(end, len(layer)), dtype=np.int32)
            nodes, scores = self._search_layer(
                layer, queries, entry_points, beam_width if len(new_nodes) else 1
            )
            entry_points = nodes[:, :1]
            if not len(new_nodes):
                continue
            # Nodes in the same batch are not yet reachable through the graph, so compare them directly.
            batch_peers = np.where(new_nodes == new_nodes[:, None], NO_NODE, new_nodes)
            nodes = np.hstack(
                [np.where(nodes < start, nodes, NO_NODE)[: len(new_nodes)], batch_peers]
            )
            scores = np.hstack(
                [
                    scores[: len(new_nodes)],
                    self.vectors[new_nodes] @ self.vectors[new_nodes].T,
                ]
            )
            layer[new_nodes] = self._select(
                new_nodes, _top_k_nodes(nodes, scores, beam_width)[0], layer.shape[1]
            )
            self._link_back(layer, new_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse links from the top half of each new node's neighbours, then prune their neighbour lists."""
        n_slots = layer.shape[1]
        targets = layer[new_nodes, : n_slots // 2].T.ravel()
        sources = np.tile(new_nodes, n_slots // 2)
        needs_link = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.flatnonzero(needs_link)[
            np.argsort(targets[needs_link], kind="stable")
        ]
        is_group_start = run_starts(targets[order])
        unique_targets = targets[order][is_group_start]
        group_ids = np.cumsum(is_group_start) - 1
        rank_in_group = (
            np.arange(len(order)) - np.flatnonzero(is_group_start)[group_ids]
        )
        new_links = np.full(
            (len(unique_targets), rank_in_group.max(initial=0) + 1), NO_NODE, np.int32
        )
        new_links[group_ids, rank_in_group] = sources[order]
        for start in range(0, new_links.shape[1], _CANDIDATES_PER_STEP):
            rows = np.flatnonzero(new_links[:, start] != NO_NODE)
            candidates = np.hstack(
                [
                    layer[unique_targets[rows]],
                    new_links[rows, start : start + _CANDIDATES_PER_STEP],
                ]
            )
            layer[unique_targets[rows]] = self._select(
                unique_targets[rows], candidates, n_slots
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, n_slots: int
    ) -> np.ndarray:
        """Select neighbours, preferring candidates closer to the node than to any higher-ranked selected neighbour.

        This heuristic preserves links between clusters. Remaining slots are filled with the nearest pruned candidates.
        """
        selected = np.full((len(nodes), n_slots), NO_NODE, np.int32)
        for start in range(0, len(nodes), SEARCH_BATCH_SIZE):
            batch = slice(start, start + SEARCH_BATCH_SIZE)
            scores = self._scores(candidates[batch], self.vectors[nodes[batch]])
            ranked, scores = _top_k_nodes(candidates[batch], scores, scores.shape[1])
            vectors = self.vectors.take(ranked, axis=0)
            # Put the candidate axis first in both arrays so that the loop below works on contiguous memory.
            dominates = (
                (vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :])
                .transpose(1, 2, 0)
                .copy()
            )
            pruned = (ranked == NO_NODE).T.copy()
            for rank in range(len(pruned) - 1):
                pruned[rank + 1 :] |= dominates[rank, rank + 1 :] & ~pruned[rank]
            preferred = np.take_along_axis(
                ranked, np.argsort(pruned.T, kind="stable")[:, :n_slots], axis=1
            )
            selected[batch, : preferred.shape[1]] = preferred
        return selected


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return (nodes, slots) per layer. Layer 0 has twice the slots, and layers shrink by a factor of ``degree``."""
    shapes = [(n_nodes, 2 * degree)]
    while shapes[-1][0] >= 2 * degree:
        shapes.append((shapes[-1][0] // degree, degree))
    return shapes


def _mask_nodes(nodes: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Replace masked nodes with ``NO_NODE``. It has all bits set, so a bitwise OR avoids a branch per node."""
    return nodes | -mask.view(np.int8)


def _deduplicate_nodes(nodes: np.ndarray) -> np.ndarray:
    """Deduplicate the nodes in each row and trim the padding to fit the longest row."""
    nodes = np.sort(nodes)
    nodes[:, 1:] = _mask_nodes(nodes[:, 1:], nodes[:, 1:] == nodes[:, :-1])
    nodes.sort()
    return nodes[:, np.argmax(nodes.max(axis=0) != NO_NODE) :]


def _top_k_nodes(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    scores = np.where(nodes == NO_NODE, -np.inf, scores)
    order = (
        np.argsort(-scores, axis=1)[:, :k]
        + np.arange(0, nodes.size, nodes.shape[1])[:, None]
    )
    return nodes.take(order), scores.take(order)
