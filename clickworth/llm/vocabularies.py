"""Locate and read tokenizer files. They are read once and broadcast, so executors need no local copy."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from clickworth.sources.files import read_bytes


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of ``file_name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return f"{folder.rstrip('/')}/{file_name}"


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a local path on the driver, or from a URI on any file system that Spark supports."""
    return read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
