"""Streaming file sources and exactly-once micro-batch processing."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickworth.config import SUMMARY_SETTINGS, AttributionConfig
from clickworth.sources.exports import (
    check_columns,
    is_plain_parquet,
    read_source,
    required_columns,
)
from clickworth.sources.scratch import materialize, scratch_scope
from clickworth.sources.store import TableStore

_FILE_COLUMN = "arrived_file"
_MAX_CONCURRENT_FILE_CHECKS = 8


class FeedStreams(NamedTuple):
    """A feed's data stream, and a metadata stream listing each input file and its required columns."""

    rows: DataFrame
    files: DataFrame


@dataclass(frozen=True)
class Feed:
    """A landing folder for one export's Parquet files, with an optional limit on files per micro-batch."""

    folder: str
    files_per_batch: int | None = None

    def read(
        self, spark: SparkSession, schema: StructType, required: Iterable[str] = ()
    ) -> FeedStreams:
        # By default Spark skips files that are a week older than the newest one, which would drop late-arriving data.
        reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        stream = reader.parquet(self.folder)
        file_info = F.struct(
            "_metadata.file_path",
            F.lit(self.folder),
            F.lit(sorted(required_columns(schema, required))),
        )
        return FeedStreams(
            stream.select(*schema.names),
            stream.filter("_metadata.row_index = 0").select(
                file_info.alias(_FILE_COLUMN)
            ),
        )


def replay_export(
    source: str, schema: StructType, store: TableStore, n_batches: int = 3
) -> Feed:
    """Return a feed that replays a completed export in about ``n_batches`` batches, to backfill a streaming table.

    A plain Parquet folder with enough files is streamed in place. Any other source is first copied into smaller files
    under the store. The feed is recorded in the store, so a restarted stream reads the same files.
    """
    spark = store.spark
    feeds = store.notes.setdefault("replayed_sources", {})
    if source not in feeds:
        df = read_source(spark, source, schema)
        folder = source
        if not is_plain_parquet(spark, source) or len(df.inputFiles()) < n_batches:
            folder = f"{store.root}/replay-{uuid.uuid4().hex}"
            rows_per_file = math.ceil(
                df.count() / n_batches / max(df.rdd.getNumPartitions(), 1)
            )
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
            df = spark.read.schema(schema).parquet(folder)
        feeds[source] = [folder, math.ceil(len(df.inputFiles()) / n_batches)]
        store.commit()
    return Feed(*feeds[source])


def apply_batches(
    stream: DataFrame,
    sources: Sequence[FeedStreams],
    root: str,
    process_batch: Callable[[DataFrame, TableStore], None],
    config: AttributionConfig,
    every: str | None = None,
    pre_aggregate: Callable[[DataFrame, str], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store under ``root``, which also holds the checkpoint.

    Spark may replay its last batch on restart. The batch ID is committed with the batch's changes, so a batch is
    reapplied only if it was not committed. With a trigger interval such as ``every="5 minutes"`` the query runs
    until stopped; otherwise it processes all available data and terminates.

    A column missing from a file in ``sources`` would be read as nulls, and the file would never be reprocessed. The
    query therefore fails before applying that batch. Replace the file and restart the query to ingest it.

    Spark recomputes a batch for every action. ``pre_aggregate`` reduces it to fewer rows, and must include the given
    column in its grouping keys. The result is materialized, so validation and processing scan the files only once.
    """

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, root)
        # Batch IDs are only meaningful within one checkpoint, so pin the store to that checkpoint's query ID.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        store.pin_settings(
            config.to_dict(SUMMARY_SETTINGS) | {"stream_checkpoint": query_id}
        )
        if batch_id > store.notes.get("last_batch", -1):
            with scratch_scope():
                batch_df = (
                    materialize(pre_aggregate(batch_df, _FILE_COLUMN))
                    if pre_aggregate
                    else batch_df
                )
                _validate_file_schemas(
                    batch_df.filter(F.isnotnull(_FILE_COLUMN)).select(
                        f"{_FILE_COLUMN}.*"
                    )
                )
                process_batch(
                    batch_df.filter(F.isnull(_FILE_COLUMN)).drop(_FILE_COLUMN), store
                )
            store.notes["last_batch"] = batch_id
            store.commit()

    for source in sources:
        stream = stream.unionByName(source.files, allowMissingColumns=True)
    writer = stream.writeStream.foreachBatch(apply_once).option(
        "checkpointLocation", f"{root}/_checkpoint"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def _validate_file_schemas(files_df: DataFrame) -> None:
    def validate_file(file_info: Row) -> None:
        uri, folder, required = file_info
        check_columns(
            uri,
            files_df.sparkSession.read.option("basePath", folder).parquet(unquote(uri)),
            set(required),
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_FILE_CHECKS) as pool:
        list(pool.map(validate_file, files_df.collect()))
