"""Word n-gram matching using built-in Spark functions, without shuffling the corpus."""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworth.llm.documents import document_key, select_texts
from clickworth.sources.scratch import materialize

# Every non-alphanumeric ASCII character is a word separator. They are listed individually because Java's regex engine
# checks listed characters against a single bitmap, but checks ranges sequentially.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD = f"[^{SEPARATORS}]+"
BROADCAST_BYTES = 64 * 1024 * 1024


def split_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters only."""
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text))
    lowercased = lowercased.otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def build_ngram_index(sources: DataFrame, ngram_size: int, origin: Column) -> DataFrame:
    """Materialize each distinct word n-gram in the sources' ``text``, with its hash and ``origins``.

    A source shorter than ``ngram_size`` words yields one n-gram, and a source with no words yields none. ``origin``
    describes an occurrence and may reference the source's columns and the n-gram's ``start``.
    """
    if ngram_size < 1:
        raise ValueError("a window must have at least one word")
    tokenized = sources.withColumn("words", split_words(select_texts())).filter(
        F.size("words") > 0
    )
    ngrams = _explode_ngrams(
        tokenized, F.array(F.least(F.size("words"), F.lit(ngram_size)))
    )
    grouped = ngrams.groupBy("window_hash", "length", _ngram_text().alias("wording"))
    return materialize(grouped.agg(F.collect_set(origin).alias("origins")))


def find_ngram_matches(
    documents: DataFrame, index: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return every n-gram match as ``key``, ``start`` and ``end`` word offsets, and ``origins``.

    Document n-grams are broadcast-joined by hash to an ``index`` from ``build_ngram_index``, then compared by text to
    rule out collisions. The index is measured first and hash-partitioned into enough shards to keep each near
    ``broadcast_bytes``. Each shard requires one scan of the corpus.
    """
    size_expr = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    n_bytes, lengths = index.agg(
        size_expr, F.sort_array(F.collect_set("length"))
    ).first()
    n_shards = math.ceil((n_bytes or 1) / broadcast_bytes)
    tokenized = documents.select(
        document_key().alias("key"), split_words(select_texts()).alias("words")
    )
    ngrams = _explode_ngrams(tokenized, F.lit(lengths).cast("array<int>"))
    # Spark would add a plain equality to the join key and build the text of every n-gram, not just the hash matches.
    is_exact_match = F.array_contains(F.array("wording"), _ngram_text())

    def match_shard(shard_id: int) -> DataFrame:
        lookup = index.filter(F.pmod("window_hash", F.lit(n_shards)) == shard_id).drop(
            "length"
        )
        matches = ngrams.join(F.broadcast(lookup), "window_hash").filter(is_exact_match)
        return materialize(
            matches.select(
                "key",
                "start",
                (F.col("start") + F.col("length")).alias("end"),
                "origins",
            )
        )

    return reduce(DataFrame.unionByName, map(match_shard, range(n_shards)))


def _explode_ngrams(tokenized: DataFrame, lengths: Column) -> DataFrame:
    last_start = F.size("words") - F.col("length")
    return (
        tokenized.withColumn(
            "word_hashes", F.transform("words", lambda word: F.xxhash64(word))
        )
        .withColumn("length", F.explode(lengths))
        .withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .withColumn(
            "window_hash",
            F.xxhash64(F.slice("word_hashes", F.col("start") + 1, "length")),
        )
    )


def _ngram_text() -> Column:
    return F.array_join(F.slice("words", F.col("start") + 1, "length"), " ")
