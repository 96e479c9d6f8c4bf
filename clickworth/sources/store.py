"""Parquet tables with atomic multi-table commits.

Overwriting Parquet in place can leave a partition partially written if a job fails, and cannot mark a batch as
applied atomically with its data. Instead, every write goes to a new folder, and a small commit file lists the
folders that currently make up each table::

    root/sessions/write_id=v0000000007-3f9c/shard=12/part-00000.parquet
    root/_commits/0000000007.json

Readers see the latest commit. A failed job leaves only unreferenced folders behind, and nothing is ever deleted.
A store supports a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickworth.config import SettingsError
from clickworth.sources import files

# Each Parquet file that a task has open uses 1-2 MB of buffers, provided the page size is small.
MAX_OPEN_FILES = 64
_SMALL_PAGE_BYTES = 64 * 1024

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_UNPARTITIONED = ""
_WRITE_ID_PREFIX = "write_id=v"
_FOLDERS_PER_MERGE = 4


class TableStore:
    """Tables under one root folder. Writes are visible to this instance immediately, and to others after ``commit``.

    Tables are partitioned by at most one non-null, low-cardinality column, such as a date or shard number.
    ``notes`` holds a job's progress metadata and is committed with the tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.version = self._count_commits()
        last_commit = (
            json.loads(files.read_text(spark, self._commit_file(self.version)))
            if self.version
            else {}
        )
        self.notes: dict[str, Any] = last_commit.get("notes", {})
        self._tables: dict[str, dict[str, Any]] = last_commit.get("tables", {})

    @staticmethod
    def owns(spark: SparkSession, folder: str) -> bool:
        """Return whether the folder holds a store-managed table, which must not be read as plain Parquet."""
        return bool(files.list_folder(spark, folder, f"{_WRITE_ID_PREFIX}*"))

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def partitions(self, table: str) -> list[str]:
        """Return the table's partition values as strings."""
        return sorted(self._folders(table))

    def partition_column(self, table: str) -> str | None:
        """Return the table's partition column, or None if it has no partitions."""
        first_folder = next(iter(self._folders(table).values()), [""])[0]
        return first_folder.partition("/")[2].partition("=")[0] or None

    def read(self, table: str, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given partitions. Files in other partitions are not listed."""
        if table not in self:
            raise LookupError(
                f"no table named {table} has been committed under {self.root}"
            )
        schema = StructType.fromJson(self._tables[table]["schema"])
        folders = self._folders(table)
        selected = folders if partitions is None else set(map(str, partitions))
        return self._read(
            table,
            [folder for value in sorted(selected) for folder in folders.get(value, [])],
            schema,
        )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame backed by the written files."""
        self._tables[table] = {
            "schema": df.schema.jsonValue(),
            "folders": self._write(table, df, None),
        }
        return self.read(table)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        clear: Iterable[object] = (),
        *,
        gather: bool = True,
    ) -> list[str]:
        """Overwrite the partitions in ``df`` and return their values. Other partitions in ``clear`` are emptied.

        With ``gather=False`` the rows are neither shuffled nor sorted, and each task writes a file to every partition
        it has rows for. Use this when no task writes to more than ``MAX_OPEN_FILES`` partitions.
        """
        written = self._write(table, df, partition_by, gather)
        self.clear_partitions(table, clear)
        self._tables[table] = {
            "schema": df.schema.jsonValue(),
            "folders": self._folders(table) | written,
        }
        return sorted(written)

    def append(self, table: str, df: DataFrame, partition_by: str) -> list[str]:
        """Append ``df`` to the table and return the affected partition values.

        Each partition uses tiered compaction: four single-append folders are merged into one, then four of those,
        and so on. After n appends it has about log n folders, and each row has been rewritten about log n times.
        """
        folders, append_counts = self._folders(table), self._tables.get(table, {}).get(
            "appends", {}
        )
        appended = self._write(table, df, partition_by)
        to_compact = []
        for value, written in appended.items():
            existing = folders.get(value, [])
            append_counts[value] = (
                append_counts.get(value, len(existing)) if existing else 0
            ) + 1
            folders[value], n_retained = (
                existing + written,
                _digit_sum(append_counts[value]) - 1,
            )
            if n_retained < len(existing):
                folders[value], to_compact = (
                    existing[:n_retained],
                    to_compact + existing[n_retained:] + written,
                )
        if to_compact:
            for value, written in self._write(
                table, self._read(table, to_compact, df.schema), partition_by
            ).items():
                folders[value] += written
        append_counts = {
            value: append_counts[value] for value in folders if value in append_counts
        }
        self._tables[table] = {
            "schema": df.schema.jsonValue(),
            "folders": folders,
            "appends": append_counts,
        }
        return sorted(appended)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        """Upsert ``df``, rewriting only the affected partitions, and return their values.

        ``merge`` receives the union of the existing and new rows in those partitions and reduces it to one row per
        key. ``df`` is evaluated twice, so it should be cheap to compute.
        """
        if table not in self:
            return self.replace_partitions(table, merge(df), partition_by)
        affected = get_partition_values(df, partition_by)
        return self.replace_partitions(
            table,
            merge(df.unionByName(self.read(table, affected))),
            partition_by,
            clear=affected,
        )

    def clear_partitions(self, table: str, partitions: Iterable[object]) -> None:
        """Drop partitions from the table without deleting their files."""
        for value in partitions:
            self._folders(table).pop(str(value), None)

    def pin_settings(self, settings: Mapping[str, Any]) -> None:
        """Record the settings used to build the tables. Raise ``SettingsError`` if a pinned value has changed."""
        pinned = self.notes.setdefault("settings", {})
        changed = [
            name
            for name, value in settings.items()
            if pinned.setdefault(name, value) != value
        ]
        if changed:
            raise SettingsError(
                f"{self.root} was built with other values of: {', '.join(changed)}"
            )

    def commit(self) -> None:
        """Atomically publish ``notes`` and all writes since the last commit."""
        state = json.dumps({"notes": self.notes, "tables": self._tables})
        files.write_text_atomic(self.spark, self._commit_file(self.version + 1), state)
        self.version += 1

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned folders for a retention policy to remove. In-progress writes are excluded."""
        committed = TableStore(self.spark, self.root)
        unused = []
        for table in committed._tables:
            active = {
                folder
                for folders in committed._folders(table).values()
                for folder in folders
            }
            write_folders = files.list_folder(
                self.spark, f"{self.root}/{table}", f"{_WRITE_ID_PREFIX}*"
            )
            for write_folder in (
                name
                for name in write_folders
                if name < committed._next_write and name not in active
            ):
                parts = {
                    f"{write_folder}/{name}"
                    for name in self._partition_folders(table, write_folder)
                }
                unused += [
                    f"{self.root}/{table}/{folder}"
                    for folder in (parts - active if parts & active else [write_folder])
                ]
        return sorted(unused)

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _count_commits(self) -> int:
        """Return the latest commit version. Versions are contiguous, so a binary search avoids listing them all."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_file(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    @property
    def _next_write(self) -> str:
        return f"{_WRITE_ID_PREFIX}{self.version + 1:010d}"

    def _folders(self, table: str) -> dict[str, list[str]]:
        return self._tables[table]["folders"] if table in self else {}

    def _partition_folders(self, table: str, write_folder: str) -> list[str]:
        return files.list_folder(
            self.spark, f"{self.root}/{table}/{write_folder}", "*=*"
        )

    def _read(self, table: str, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.range(0).select(
                *(
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in schema
                )
            )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        return reader.parquet(
            *(f"{self.root}/{table}/{folder}" for folder in folders)
        ).select(*schema.names)

    def _write(
        self, table: str, df: DataFrame, partition_by: str | None, gather: bool = True
    ) -> dict[str, list[str]]:
        write_folder = f"{self._next_write}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{table}/{write_folder}"
        if partition_by is None:
            df.write.parquet(path)
            return {_UNPARTITIONED: [write_folder]}
        if gather:
            # Rebalancing produces full-sized files for each partition and splits skewed partitions across tasks.
            df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(
                path
            )
        else:
            with _concurrent_file_writers(df.sparkSession):
                df.write.option("parquet.page.size", _SMALL_PAGE_BYTES).partitionBy(
                    partition_by
                ).parquet(path)
        return {
            name.partition("=")[2]: [f"{write_folder}/{name}"]
            for name in self._partition_folders(table, write_folder)
        }


def get_partition_values(df: DataFrame, partition_by: str) -> list[str]:
    """Return the distinct values of the partition column as strings."""
    return [
        row[0]
        for row in df.select(F.col(partition_by).cast("string")).distinct().collect()
    ]


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task keep one file open per partition instead of sorting its rows by partition."""
    original_limit = spark.conf.get(_MAX_WRITERS_CONF)
    # Spark falls back to sorting as soon as this limit is reached.
    spark.conf.set(_MAX_WRITERS_CONF, MAX_OPEN_FILES + 1)
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, original_limit)


def _digit_sum(number: int) -> int:
    return number and number % _FOLDERS_PER_MERGE + _digit_sum(
        number // _FOLDERS_PER_MERGE
    )
