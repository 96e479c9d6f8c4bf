"""Helpers for running this package's NumPy and Arrow functions inside Spark tasks."""

from __future__ import annotations

import ctypes
import io
import sys
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickworth.llm.documents import KEY_TYPE, document_key, texts_of
from clickworth.sources.files import TemporaryFolder, qualify_path, write_bytes_atomic
from clickworth.sources.scratch import get_checkpoint_dir

Batches = Iterator[pa.RecordBatch]

TEXT_BYTES_PER_STEP = 6 * 1024 * 1024

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so that it need not be installed on them."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    # A package imported from an archive was supplied through --py-files and is already on the executors.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = TemporaryFolder(spark, get_checkpoint_dir(spark)).path
        zip_path = f"{folder}/{Path(folder).name}.zip"
        write_bytes_atomic(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(qualify_path(spark, zip_path))
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that depends on this package."""
    ship_package(df.sparkSession)

    def wrapper(batches: Batches) -> Batches:
        yield from func(batches)
        release_freed_memory()

    return df.mapInArrow(wrapper, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that depends on this package. The caller must limit groups to a few MB."""
    ship_package(df.sparkSession)

    def wrapper(group: pa.Table) -> pa.Table:
        result = func(group)
        release_freed_memory()
        return result

    return df.groupBy(key).applyInArrow(wrapper, schema)


def release_freed_memory() -> None:
    """Return unused memory held by the Arrow pool and the C allocator to the operating system.

    Python workers outlive their tasks, and an executor can have more workers than cores. Without this, each worker
    would stay close to its peak memory usage, even while idle.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array], dict[str, pa.Array]],
    schema: str,
    keyed: bool = False,
    step_bytes: int = TEXT_BYTES_PER_STEP,
) -> DataFrame:
    """Return each document's ``doc_id`` (or ``key`` if ``keyed``) with the columns ``func`` computes from its text.

    ``func`` receives whole texts in batches of about ``step_bytes`` bytes.
    """
    id_name, id_type, id_col = (
        ("key", KEY_TYPE, document_key())
        if keyed
        else ("doc_id", "long", F.col("doc_id"))
    )

    def transform(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", step_bytes):
            yield pa.record_batch({id_name: batch[id_name], **func(batch["text"])})

    return map_batches(
        texts_of(documents).select(id_col.alias(id_name), "text"),
        transform,
        f"{id_name} {id_type}, {schema}",
    )


def repartition_evenly(df: DataFrame, *keys: str) -> DataFrame:
    """Spread small but compute-heavy rows across all shuffle partitions, which Spark would otherwise coalesce."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Convert rows to dicts one at a time, for tables whose rows are megabytes each."""
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Rebatch rows in order, ending each batch with the row at which ``column`` reaches ``target_bytes`` in total."""
    pending: list[pa.RecordBatch] = []
    remaining_bytes = target_bytes
    for batch in batches:
        # Count one extra byte per row so that empty values also fill a batch.
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + 1, dtype=np.int64
        )
        first_row, consumed_bytes = 0, 0
        while first_row < len(end_offsets):
            last_row = min(
                int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)),
                len(end_offsets) - 1,
            )
            pending.append(batch.slice(first_row, last_row + 1 - first_row))
            remaining_bytes -= end_offsets[last_row] - consumed_bytes
            first_row = last_row + 1
            consumed_bytes = end_offsets[last_row]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch rows already sorted by ``key`` so that no group spans batches. The caller must limit group size."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
