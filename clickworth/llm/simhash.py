"""Near-duplicate detection with SimHash, using an exact similarity join over a segment-popcount embedding.

A fingerprint is split into segments, and each segment's popcount is one coordinate of a point. Flipping a bit changes
one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming distance between
their fingerprints. Points within distance ``d`` differ in at most ``d`` coordinates. If the coordinates are divided
into groups, with one grid for every way to omit ``d`` groups, such points share a cell in at least one grid. Candidate
pairs in a cell are filtered by the lower bound and then verified by Hamming distance. No step has false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworth.llm.documents import select_one_per_key, drop_by_key
from clickworth.llm.ragged import run_starts
from clickworth.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    repartition_evenly,
    rebatch_by_key,
)
from clickworth.operators.graph import connected_components
from clickworth.operators.skew import join_lookup, with_group_totals
from clickworth.sources.scratch import materialize, materialize_with_cleanup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_POINTS = 1024

_SEED = 42
_SHINGLES_PER_STEP = 1 << 15


def compute_simhashes(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, keyed: bool = False
) -> DataFrame:
    """Compute each document's 64-bit ``fingerprint``: the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words is
    a single shingle. A null text or one with no words has fingerprint 0. If ``keyed`` is set, a ``key`` derived from
    the id and text replaces ``doc_id``.
    """

    def hash_texts(texts: pa.Array) -> dict[str, np.ndarray]:
        fingerprints = (
            _simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return {"fingerprint": np.frombuffer(b"".join(fingerprints), np.int64)}

    return map_texts(documents, hash_texts, "fingerprint long", keyed)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all texts with no words
    form one group. Rows with a null id are matched like any other, and a group of only such rows has a null id.
    """
    return group_fingerprints(
        materialize(compute_simhashes(documents, shingle_words)),
        Embedding(max_distance),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one document per near-duplicate group, the one with the smallest id, with all its columns.

    A row with a null id is kept only if every id in its group is null. Ties are broken by hashes of the row values, so
    exact duplicates are kept once, and rows that share only an id are each deduplicated by their own text.
    """

    def find_duplicate_keys() -> DataFrame:
        hashes = materialize(compute_simhashes(documents, shingle_words, keyed=True))
        precedence = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
        groups = group_fingerprints(
            hashes.select(precedence.alias("doc_id"), "fingerprint"),
            Embedding(max_distance),
        )
        flagged = groups.select(
            "doc_id.key", (F.col("doc_id") == F.col("component_id")).alias("leads")
        )
        return (
            flagged.groupBy("key", "leads")
            .count()
            .filter("NOT leads OR count > 1")
            .drop("count")
        )

    duplicate_keys = materialize_with_cleanup(
        documents.sparkSession, find_duplicate_keys
    )
    deduplicated = drop_by_key(documents, duplicate_keys)
    keys_to_restore = duplicate_keys.filter("leads")
    return (
        deduplicated
        if keys_to_restore.isEmpty()
        else deduplicated.union(select_one_per_key(documents, keys_to_restore))
    )


def group_fingerprints(fingerprints: DataFrame, space: Embedding) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``fingerprint`` and a ``doc_id`` of any orderable type."""

    def label_components() -> DataFrame:
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        edges = materialize(
            _find_near_duplicate_edges(
                repartition_evenly(distinct.select("fingerprint"), "fingerprint"), space
            )
        )
        members = (
            connected_components(edges)
            .withColumnRenamed("node", "fingerprint")
            .join(distinct, "fingerprint")
        )
        with_leader = with_group_totals(
            materialize(members),
            ["component"],
            ["fingerprint"],
            F.min("first_id").alias("leader"),
        )
        labelled = distinct.join(
            with_leader.select("fingerprint", "leader"), "fingerprint", "left"
        )
        return labelled.select(
            "fingerprint", F.coalesce("leader", "first_id").alias("component_id")
        )

    labels = materialize_with_cleanup(fingerprints.sparkSession, label_components)
    return join_lookup(fingerprints, labels, ["fingerprint"], ["doc_id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


@dataclass(frozen=True)
class Embedding:
    """Maps fingerprints to per-segment popcounts, and defines grids in which points within ``max_distance`` collide.

    Each grid uses ``groups_per_grid`` groups of coordinates. More groups or narrower segments give more, finer grids,
    which affects the cost but never the result. The defaults give 70 grids of about six million cells each.

    A point is packed into one integer, with each coordinate unary-encoded in its segment's bits, so the Manhattan
    distance between two points equals the Hamming distance between those integers.
    """

    max_distance: int = MAX_DISTANCE
    segment_bits: int = 2
    groups_per_grid: int = 4

    def __post_init__(self) -> None:
        if (
            64 % self.segment_bits
            or not 0
            <= self.max_distance
            <= 64 // self.segment_bits - self.groups_per_grid
        ):
            raise ValueError(
                "segments must divide 64 bits evenly, and be enough for the groups and the distance"
            )

    def points(self, fingerprints: np.ndarray) -> np.ndarray:
        points = np.zeros(len(fingerprints), np.uint64)
        for shift in range(0, 64, self.segment_bits):
            popcount = np.bitwise_count(
                fingerprints & np.uint64(self._segment << shift)
            )
            points |= (np.uint64(1) << popcount) - np.uint64(1) << np.uint64(shift)
        return points

    def grids(self) -> np.ndarray:
        """Return one bitmask per grid, selecting that grid's coordinates."""
        shifts = range(0, 64, self.segment_bits)
        n_groups = self.groups_per_grid + self.max_distance
        group_masks = [
            sum(self._segment << shift for shift in shifts[group::n_groups])
            for group in range(n_groups)
        ]
        return np.array(
            list(map(sum, combinations(group_masks, self.groups_per_grid))), np.uint64
        )

    @property
    def _segment(self) -> int:
        return 2**self.segment_bits - 1


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes()


def _find_near_duplicate_edges(fingerprints: DataFrame, space: Embedding) -> DataFrame:
    """Return enough edges to connect, possibly transitively, all distinct fingerprints within the maximum distance."""

    def embed(batches: Batches) -> Batches:
        for batch in batches:
            points = space.points(batch["fingerprint"].to_numpy().view(np.uint64))
            yield batch.append_column("point", pa.array(points.view(np.int64)))

    masks = F.lit(space.grids().view(np.int64))
    embedded = map_batches(
        fingerprints, embed, "fingerprint long, point long"
    ).withColumn("grid", F.explode(masks))
    cells = embedded.select(
        "fingerprint",
        F.xxhash64("grid", F.col("point").bitwiseAND(F.col("grid"))).alias("cell"),
    )
    tiles = (
        _split_cells_into_tiles(cells).repartition("tile").sortWithinPartitions("tile")
    )
    return map_batches(
        tiles, partial(_find_edges_in_tiles, space), "node long, neighbour long"
    ).distinct()


def _split_cells_into_tiles(cells: DataFrame) -> DataFrame:
    """Hash-partition each skewed cell into parts, with one tile per pair of parts. Any other cell is a single tile."""
    skewed_cells = cells.groupBy("cell").count().filter(F.col("count") > TILE_POINTS)
    skewed_cells = materialize(
        skewed_cells.select(
            "cell", F.ceil(2 * F.col("count") / TILE_POINTS).alias("n_parts")
        )
    )
    n_parts = F.coalesce("n_parts", F.lit(1))
    paired = (
        join_lookup(cells, skewed_cells, ["cell"], ["fingerprint"])
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), n_parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .filter((F.col("part") != F.col("other")) | (n_parts == 1))
    )
    tile = F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other"))
    return paired.select(tile.alias("tile"), "fingerprint")


def _find_edges_in_tiles(space: Embedding, batches: Batches) -> Batches:
    """Compare all pairs of points within each tile by increasing row offset, vectorized across tiles.

    Matches are merged into a union-find forest. Only its edges are emitted, so a tile yields fewer edges than points.
    """
    for batch in rebatch_by_key(batches, "tile"):
        hashes = batch["fingerprint"].to_numpy().view(np.uint64)
        points = space.points(hashes)
        roots = np.arange(len(hashes))
        is_tile_end = np.append(run_starts(batch["tile"].to_numpy())[1:], True)
        left, offset = np.flatnonzero(~is_tile_end), 1
        while len(left):
            candidates = left[
                np.bitwise_count(points[left] ^ points[left + offset])
                <= space.max_distance
            ]
            matches = candidates[
                np.bitwise_count(hashes[candidates] ^ hashes[candidates + offset])
                <= space.max_distance
            ]
            roots = _union_components(roots, matches, matches + offset)
            left = left[~is_tile_end[left + offset]]
            offset = offset + 1
        children = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "node": hashes[children].view(np.int64),
                "neighbour": hashes[roots[children]].view(np.int64),
            }
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
