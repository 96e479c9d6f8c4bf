"""Corpus operators exposed as named queries over a directory of ``<name>.parquet`` input tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.llm import (
    decontamination,
    importance_resampling,
    licenses,
    nearest_neighbours,
    prefix_counts,
    repeated_spans,
    sentencepiece_codec,
    simhash,
    token_shards,
    warc,
)
from clickworth.llm.license_templates import BASE_PHRASES, STANDARD_TEMPLATES
from clickworth.llm.vocabularies import resolve_tokenizer_path
from clickworth.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    create_scratch_folder,
)

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
TOKEN_LIMIT = 512
QUERY_ID_STEP = 20
N_NEIGHBOURS = 20


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query, written for clarity rather than scale."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def sentencepiece_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document and check that its ids match SentencePiece and decode to the original text."""
    return sentencepiece_codec.round_trip(
        table(spark, sf_dir, "documents"),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )


def quality_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled good, and whether it is sampled."""
    return importance_resampling.resample_by_labels(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )


def token_shard_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token shards and read back each document's location, length and checksum."""
    folder = create_scratch_folder(spark)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_shards.write_token_shards(
        table(spark, sf_dir, "documents"), folder, tokenizer_path, END_ID
    )
    return token_shards.read_documents(spark, folder, with_ids=False)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and how many characters fit in a 512-token context."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return prefix_counts.count_prefixes(
        table(spark, sf_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        prefix_counts.longest_prefix_within(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages as WARC and read back each page's payload size, digest and revisit target."""

    def write_and_read_records() -> DataFrame:
        folder = create_scratch_folder(spark)
        warc.write_warc(table(spark, sf_dir, "pages"), folder)
        payload_columns = F.length("payload").cast("long").alias("n_bytes"), F.sha2(
            "payload", 256
        ).alias("digest")
        return warc.read_warc(spark, folder).select(
            "page_id", "record_id", "record_type", "refers_to", *payload_columns
        )

    return warc.resolve_revisits(
        materialize_with_cleanup(spark, write_and_read_records),
        "page_id",
        "n_bytes",
        "digest",
    ).select(
        "page_id",
        F.coalesce("original.n_bytes", "n_bytes").alias("payload_bytes"),
        F.coalesce("original.digest", "digest").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and summarise the matching items."""
    contamination = decontamination.find_contamination(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes in each document covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    return repeated_spans.find_repeats(table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence labels, base phrase positions and best similarity score (0 if no match)."""

    def join_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_template_ids = list(map(STANDARD_TEMPLATES.index, BASE_PHRASES))
    scanned = licenses.scan_licenses(table(spark, sf_dir, "documents"))
    return scanned.withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(base_template_ids)),
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        join_labels(F.col("base")).alias("base_labels"),
        join_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index all embeddings and query every 20th one for its top 20 neighbours by inner product, excluding itself."""
    embeddings = table(spark, sf_dir, "embeddings")
    index = materialize(nearest_neighbours.build_index(embeddings))
    return nearest_neighbours.search_index(
        index, embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0), N_NEIGHBOURS
    )
