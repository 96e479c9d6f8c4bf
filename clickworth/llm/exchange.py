"""Scatter-gather shuffle for billions of small records, returning a result for each record to its source block.

Spark's shuffle overhead is about a microsecond and 30 bytes per row, several times the cost of a record of three or
four integers. All records sent from one block to one bucket are therefore packed into a single binary row (a cell).
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession

from clickworth.llm.ragged import RaggedArray, run_starts
from clickworth.llm.tasks import Batches, iter_rows, map_batches, map_groups

RECORDS_PER_BUCKET = 500_000

_CELL_SCHEMA = "block long, bucket long, packed binary"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bucket_count(n_records: int) -> int:
    return max(1, math.ceil(n_records / RECORDS_PER_BUCKET))


def exchange(
    blocks: DataFrame,
    extract_records: Callable[[dict], np.ndarray],
    assign_buckets: Callable[[np.ndarray], np.ndarray],
    process_bucket: Callable[[int, np.ndarray], np.ndarray],
    record_type: DTypeLike,
    output_col: str,
    distinct: bool = False,
) -> DataFrame:
    """Process records by bucket and return the packed results for each non-empty ``block`` in ``output_col``.

    ``extract_records`` converts a row of ``blocks`` to a matrix with one ``record_type`` record per row.
    ``process_bucket`` takes a bucket id and all of its records, and returns one number per record. With ``distinct``,
    records are deduplicated within each block before the shuffle, so that a very frequent one cannot skew its bucket.
    """

    def scatter(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            records = extract_records(row)
            if not len(records):
                continue
            routing = {}
            if distinct:
                unique_indices, inverse = distinct_rows(records)
                records, routing["copy_of"] = records.take(
                    unique_indices, axis=0
                ), inverse.astype(np.uint32)
            buckets = assign_buckets(records)
            routing["buckets"] = buckets = buckets.astype(
                np.min_scalar_type(buckets.max())
            )
            order = np.argsort(buckets, kind="stable")
            starts = np.flatnonzero(run_starts(buckets[order]))
            cells = RaggedArray(
                records.take(order, axis=0).ravel(),
                np.append(starts, len(order)) * records.shape[1],
            )
            yield _build_cell_batch(
                row["block"], buckets[order[starts]], cells.as_bytes()
            )
            # Send the routing metadata needed to restore record order through a dedicated negative bucket id.
            np.savez(buffer := io.BytesIO(), **routing)
            yield _build_cell_batch(
                row["block"],
                np.array([-1 - row["block"]]),
                pa.array([buffer.getvalue()]),
            )

    def process_cells(cells: pa.Table) -> pa.Table:
        bucket = cells["bucket"][0].as_py()
        if bucket < 0:
            return cells
        cells = cells.sort_by("block")
        packed = RaggedArray.of_bytes(cells["packed"].combine_chunks())
        results = process_bucket(bucket, np.frombuffer(packed.values, record_type))
        block_results = RaggedArray(
            results, packed.offsets // np.dtype(record_type).itemsize
        )
        return cells.set_column(2, "packed", block_results.as_bytes().cast(pa.binary()))

    def gather(cells: pa.Table) -> pa.Table:
        packed_routing, *packed_results = cells.sort_by("bucket")["packed"].to_pylist()
        routing = np.load(io.BytesIO(packed_routing))
        order = np.argsort(routing["buckets"], kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        results = np.frombuffer(b"".join(packed_results), np.uint8).reshape(
            len(order), -1
        )
        results = results.take(
            inverse_order[routing["copy_of"]] if distinct else inverse_order, axis=0
        )
        return pa.table({"block": cells["block"][:1], output_col: [results.tobytes()]})

    result_cells = map_groups(
        map_batches(blocks, scatter, _CELL_SCHEMA),
        "bucket",
        process_cells,
        _CELL_SCHEMA,
    )
    return map_groups(result_cells, "block", gather, f"block long, {output_col} binary")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query. Only use for steps whose results are materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def row_keys(records: np.ndarray) -> np.ndarray:
    """Encode each matrix row as an integer sort key that preserves lexicographic order."""
    keys = records[:, 0].astype(np.uint64)
    for column in records.T[1:]:
        if _max_bit_length(keys) + _max_bit_length(column) > 64:
            keys = np.unique(keys, return_inverse=True)[1].astype(np.uint64)
        if _max_bit_length(keys) + _max_bit_length(column) > 64:
            column = np.unique(column, return_inverse=True)[1].astype(np.uint64)
        keys <<= np.uint64(_max_bit_length(column))
        keys |= column
    return keys


def distinct_rows(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct row, and the inverse indices that reconstruct the input."""
    keys = row_keys(records)
    order = np.argsort(keys)
    is_run_start = run_starts(keys[order])
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_run_start) - 1
    return order[is_run_start], inverse


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _build_cell_batch(
    block: int, buckets: np.ndarray, packed: pa.Array
) -> pa.RecordBatch:
    columns = (
        np.full(len(buckets), block, np.int64),
        buckets.astype(np.int64),
        packed.cast(pa.binary()),
    )
    return pa.record_batch(list(columns), ["block", "bucket", "packed"])
