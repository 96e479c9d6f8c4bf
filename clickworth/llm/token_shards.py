"""Store a tokenized corpus as a single stream of token ids in grammar-compressed, random-access shards.

A folder holds the shards (see ``grammar``) and a Parquet ``manifest`` with each shard's start offset in the stream. The
manifest is written last and lists only files from completed tasks, so readers never see a partial or duplicate shard.
"""

from __future__ import annotations

import zlib
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.llm.documents import texts_of
from clickworth.llm.grammar import ShardReader, write_shard
from clickworth.llm.ragged import RaggedArray
from clickworth.llm.shard_files import create_file, prepare_output_folder, open_file
from clickworth.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    iter_rows,
    map_batches,
    repartition_evenly,
)
from clickworth.llm.text_encoder import create_encoder
from clickworth.llm.vocabularies import read_tokenizer_file
from clickworth.operators.ranking import with_exclusive_prefix_sum
from clickworth.sources.files import qualify_path
from clickworth.sources.scratch import materialize, scratch_scope

SHARD_TEXT_BYTES = 6 * 1024 * 1024

_TOKENS_PER_CELL = 1 << 20
_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, n_documents long, n_tokens long, n_bytes long"
)


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each text without adding special tokens, append ``end_id``, and write the ids in ``doc_id`` order.

    A shard ends with the document that brings it to ``shard_text_bytes`` of text. A null or empty text produces only
    ``end_id``. Rows with duplicate ids are all written, ordered by text. Rows with a null id are dropped.
    """
    spark = documents.sparkSession
    folder_uri = prepare_output_folder(spark, folder)
    encoder = spark.sparkContext.broadcast(
        create_encoder(read_tokenizer_file(spark, tokenizer_path))
    )

    def write_partition(batches: Batches) -> Batches:
        for shard_index, batch in enumerate(
            rebatch_by_bytes(batches, "text", shard_text_bytes)
        ):
            doc_ids = batch["doc_id"].to_numpy()
            ids = encoder.value.encode(batch["text"])
            ids = RaggedArray(
                np.insert(ids.values, ids.offsets[1:], end_id),
                ids.offsets + np.arange(len(ids.offsets)),
            )
            file_name = (
                f"tokens-{TaskContext.get().partitionId():07d}-{shard_index:05d}.repair"
            )
            with create_file(f"{folder_uri}/{file_name}") as stream:
                write_shard(stream, doc_ids, ids)
                stats = {
                    "n_documents": [len(batch)],
                    "n_tokens": [len(ids.values)],
                    "n_bytes": [stream.tell()],
                }
            yield pa.record_batch(
                {"file": [file_name], "first_doc_id": doc_ids[:1], **stats}
            )

    texts = texts_of(documents).dropna(subset="doc_id")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with scratch_scope():
        shards = materialize(
            map_batches(sorted_texts, write_partition, _MANIFEST_SCHEMA)
        )
        with_exclusive_prefix_sum(
            shards, [F.col("file")], F.col("n_tokens"), "start"
        ).write.parquet(_manifest_path(folder))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        _manifest_path(folder)
    )


def read_documents(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode all shards into each document's ``start`` offset, ``n_tokens``, ``ids_crc32`` and, optionally, ``ids``.

    The checksum is computed over the token ids as little-endian 32-bit integers, including the end id.
    """
    folder_uri = qualify_path(spark, folder)

    def decode_shards(batches: Batches) -> Batches:
        for shard in iter_rows(batches):
            with open_file(f"{folder_uri}/{shard['file']}") as file:
                reader = ShardReader(file)
                ids = RaggedArray(
                    reader.ids(0, shard["n_tokens"]).view("<i4"), reader.doc_offsets
                )
            columns = {
                "doc_id": reader.doc_ids,
                "start": shard["start"] + ids.offsets[:-1],
                "n_tokens": ids.lengths(),
                "ids_crc32": list(map(zlib.crc32, ids.rows())),
            }
            yield pa.record_batch(
                columns | ({"ids": ids.as_lists()} if with_ids else {})
            )

    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    return map_batches(
        repartition_evenly(read_manifest(spark, folder)), decode_shards, schema
    )


def read_slices(requests: DataFrame, folder: str) -> DataFrame:
    """Return the token ``ids`` for each distinct ``start`` and ``length``, decoding only the symbols that cover them.

    A slice may span documents and shards, and is clipped to the bounds of the stream. Requests that contain a null or
    do not overlap the stream produce no row.
    """
    folder_uri = qualify_path(requests.sparkSession, folder)

    def explode_cells(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(
                F.floor(start / _TOKENS_PER_CELL), F.floor((end - 1) / _TOKENS_PER_CELL)
            )
        )

    def decode_slices(batches: Batches) -> Batches:
        for batch in batches:
            ids = []
            for file_name, spans in groupby(batch.to_pylist(), itemgetter("file")):
                with open_file(f"{folder_uri}/{file_name}") as file:
                    reader = ShardReader(file)
                    ids += [
                        reader.ids(
                            span["first"] - span["base"], span["last"] - span["base"]
                        )
                        for span in spans
                    ]
            yield batch.select(["start", "length", "first"]).append_column(
                "ids", pa.array(ids, pa.list_(pa.int32()))
            )

    shards = read_manifest(requests.sparkSession, folder).selectExpr(
        "file", "start AS base", "start + n_tokens AS top"
    )
    n_tokens = shards.agg(F.max("top")).first()[0] or 0
    distinct_requests = (
        requests.selectExpr("bigint(start)", "bigint(length)").dropna().distinct()
    )
    start = F.greatest("start", F.lit(0))
    end = F.least(F.try_add("start", "length"), F.lit(n_tokens))
    spans = (
        distinct_requests.filter(start < end)
        .withColumn("cell", explode_cells(start, end))
        .join(
            shards.withColumn("cell", explode_cells(F.col("base"), F.col("top"))),
            "cell",
        )
        .withColumns({"first": F.greatest(start, "base"), "last": F.least(end, "top")})
        .filter(
            (F.col("first") < F.col("last"))
            & (F.floor(F.col("first") / _TOKENS_PER_CELL) == F.col("cell"))
        )
    )
    spans_by_shard = spans.hint("rebalance", "file").sortWithinPartitions("file")
    decoded = map_batches(
        spans_by_shard,
        decode_slices,
        "start long, length long, first long, ids array<int>",
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("first", "ids")))
    return decoded.groupBy("start", "length").agg(
        F.flatten(sorted_spans["ids"]).alias("ids")
    )


def _manifest_path(folder: str) -> str:
    return f"{folder}/manifest"
