"""Five-stage pipeline from raw documents to training tokens. Each stage consumes the previous stage's full output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.llm import (
    decontamination,
    importance_resampling,
    repeated_spans,
    sentencepiece_codec,
    simhash,
)
from clickworth.llm.queries import PIECE_MODEL, table
from clickworth.llm.vocabularies import resolve_tokenizer_path
from clickworth.sources.scratch import materialize_with_cleanup


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those marked good in ``labels`` as the target distribution."""
    return importance_resampling.keep_resampled(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster. All documents with no words form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring and recompute ``n_chars``. Documents left empty are retained."""
    return repeated_spans.remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have n-gram overlap with the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as SentencePiece IDs, validated against the library and by decoding. Null text has no IDs."""
    return sentencepiece_codec.round_trip(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
