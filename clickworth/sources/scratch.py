"""Materialize intermediate DataFrames to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickworth.sources.files import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage, deleted when its ``scratch_scope`` or the application exits."""
    return _create_temp_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so that they do not accumulate in long-running jobs."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.release()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to Parquet and reading it back.

    Unlike ``checkpoint()``, Parquet allows downstream column pruning and gives the optimizer accurate size statistics.
    """
    return _write_and_reload(create_scratch_folder(df.sparkSession), df)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate scratch tables it created."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _write_and_reload(folder, build_df())


class IterationCheckpoint:
    """A checkpoint for iterative computations that retains only the latest version of a DataFrame."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write the new checkpoint before deleting the previous one, since ``df`` may depend on it."""
        previous, self._latest = self._latest, _create_temp_folder(df.sparkSession)
        materialized = _write_and_reload(self._latest.path, df)
        if previous:
            previous.release()
        return materialized


def materialize_sequentially(
    spark: SparkSession, builders: Iterable[Callable[[], DataFrame]]
) -> DataFrame | None:
    """Materialize the union of the builders' results, one query plan at a time. Return None if there are none."""
    folder = create_scratch_folder(spark)
    materialized = None
    for build_df in builders:
        with scratch_scope():
            materialized = _write_and_reload(folder, build_df())
    return materialized


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    _scoped_folders.get([]).append(folder)
    return folder


def _write_and_reload(folder: str, df: DataFrame) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
