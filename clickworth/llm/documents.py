"""Helpers for joining operator results back to their source documents and for working with spans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickworth.operators.skew import fits_broadcast

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def select_texts() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def texts_of(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), select_texts().alias("text")
    )


def document_key() -> Column:
    """Return the join key for findings. The text hash distinguishes different texts with duplicate or null ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(select_texts()).alias("text_hash"),
    )


def join_findings(
    documents: DataFrame, findings: DataFrame, how: str = "left"
) -> tuple[DataFrame, Column]:
    """Join ``findings`` to the documents as a uniquely named struct column, and return the result and that column.

    ``findings`` must be materialized, with one row per ``key``. If small, it is broadcast to avoid shuffling the texts.
    """
    name = _unique_column_name(documents, "findings")
    packed = findings.select(F.struct("*").alias(name))
    struct = F.col(name)
    if fits_broadcast(findings):
        return (
            documents.join(F.broadcast(packed), document_key() == struct["key"], how),
            struct,
        )
    # Precompute the join key as a column, or the sort-merge join would rehash both texts for every comparison.
    key = _unique_column_name(documents, "document_key")
    return (
        documents.withColumn(key, document_key())
        .join(packed, F.col(key) == struct["key"], how)
        .drop(key),
        struct,
    )


def _unique_column_name(documents: DataFrame, name: str) -> str:
    while name in map(str.lower, documents.columns):
        name += "_"
    return name


def drop_by_key(documents: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` is in the materialized table ``keys_to_drop``."""
    return join_findings(documents, keys_to_drop.select("key"), "left_anti")[0]


def select_one_per_key(documents: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Select one document per ``key`` in the materialized table ``keys_to_keep``, breaking ties by row hash."""
    joined, findings = join_findings(documents, keys_to_keep.select("key"), "inner")
    row = F.struct(documents["*"])
    return (
        joined.groupBy(findings)
        .agg(F.min_by(row, F.xxhash64(F.to_json(row))).alias("row"))
        .select("row.*")
    )


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent half-open ``[start, end)`` spans for each ``key``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spans.withColumn("opens", F.col("start") > prev_end).withColumn(
        "run", F.count_if("opens").over(window)
    )
    return numbered.groupBy("key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *aggregates
    )


def collect_sorted_spans() -> Column:
    """Return an aggregate expression that collects a document's spans into a sorted array."""
    return F.sort_array(F.collect_list(F.struct("start", "end")))


def spans_or_empty(spans: Column) -> Column:
    return F.coalesce(spans, F.array().cast("array<struct<start: int, end: int>>"))


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted disjoint spans, each as a 1-based ``first`` and a ``size``."""
    return F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], length),
        lambda start, end: F.struct(
            (start + 1).alias("first"), (end - start).alias("size")
        ),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it for every array element."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]
