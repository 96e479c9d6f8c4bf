"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces   and a tail  ",
    "\n\nlines\n\n\nand\ttabs \t x\r\n",
    "word",
    "word",
    "We'll see: they're here, I've won, it's 'really' so",
    "ÄÖÜ Straße İstanbul ΟΔΟΣ K é 日本語のテキスト 🙂🙂 \U00020000",
    "nul\x00byte\x1c \x1f\x85 no break   wide　 ",
    "a<|endoftext|>b <|endoftext|> !<|endoftext|><|startoftext|> <s> </s> <unk> <0x41>",
    "▁marker ▁ ▁▁ x",
    "-" * 300 + " " * 70 + "a" * 500,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "findings key spans start end words position salt fingerprint weight kept bucket quality".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a deterministic sequence of synthetic words that differs between seeds."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu an el in or us".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], ids: Iterable[int | None] = ()
) -> DataFrame:
    """Build a three-partition documents DataFrame that includes ``CONFLICTING_COLUMNS``. IDs default to 0, 1, ..."""
    texts = pa.array(texts, pa.string())
    ids = pa.array(list(ids) or range(len(texts)), pa.int64())
    extra_columns = {
        name: pa.array([name] * len(texts), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).repartition(3)


def read_sample_texts(folder: str) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def plain_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
