"""Hadoop FileSystem helpers for file operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves consistently on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_folder(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of entries matching a glob pattern, or an empty list if the folder does not exist."""
    if not is_folder(spark, folder):
        return []
    fs, glob_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return sorted(status.getPath().getName() for status in fs.globStatus(glob_path))


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    write_bytes_atomic(spark, path, text.encode())


def write_bytes_atomic(spark: SparkSession, path: str, data: bytes) -> None:
    """Create a file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(data)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job in the meantime")


class TemporaryFolder:
    """A new, uniquely named folder that is deleted on ``release()`` or when the Spark application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/clickworth-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def release(self) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
