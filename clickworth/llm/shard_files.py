"""Binary file I/O for Spark tasks on shared storage: a mounted folder, HDFS, S3 or Google Cloud Storage."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from clickworth.sources import files


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI. It must be empty or absent to avoid mixing files from different runs."""
    if files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return files.qualify_path(spark, folder)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a file for an atomic write. A retried task overwrites the output of its previous attempt."""
    filesystem, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Spark URI, which is unescaped and may use ``s3a`` or ``s3n``."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))
