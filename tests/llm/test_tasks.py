from __future__ import annotations

import platform
import re
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import SparkFiles

from clickworth.llm.tasks import (
    rebatch_by_bytes,
    release_freed_memory,
    ship_package,
    rebatch_by_key,
)


def test_ships_package_to_executors_once(spark):
    for _ in range(2):
        ship_package(spark)
    (archive,) = Path(SparkFiles.getRootDirectory()).glob("clickworth-*.zip")
    assert {"clickworth/__init__.py", "clickworth/llm/tasks.py"} <= set(
        zipfile.ZipFile(archive).namelist()
    )


def test_rebatch_by_bytes_splits_at_byte_limit():
    batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in (["aaaa"], [], ["b", "c" * 30, ""])
    ]
    rebatched = rebatch_by_bytes(batches, "text", 7)
    assert [batch["text"].to_pylist() for batch in rebatched] == [
        ["aaaa", "b"],
        ["c" * 30],
        [""],
    ]


def test_rebatch_by_key_never_splits_groups():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3], [4], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
        [4, 4],
    ]


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="only this C library is asked to give memory back",
)
def test_releases_freed_memory_to_os():
    def read_rss_kb():
        return int(
            re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
        )

    # Retain every 100th block to fragment the heap, so it is not trimmed automatically.
    blocks = [b"x" * size for size in [50_000] * 2000]
    blocks = blocks[99::100]
    rss_before = read_rss_kb()
    release_freed_memory()
    assert read_rss_kb() < rss_before - 50_000
