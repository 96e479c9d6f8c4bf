"""Streaming queries that replay a folder's exports in micro-batches until all input is processed.

To process files continuously as they arrive, run the ``clickworth.streaming`` jobs on a ``Feed`` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickworth.config import AttributionConfig
from clickworth.jobs.session_table import OUTCOMES_TABLE, read_sessions
from clickworth.presets import COBALT_WREN
from clickworth.queries.shared import QueryInputs
from clickworth.sources import schemas
from clickworth.sources.exports import ExportFolder
from clickworth.sources.scratch import create_scratch_folder
from clickworth.sources.store import TableStore
from clickworth.streaming import attribution, events
from clickworth.streaming.feeds import replay_export

_SCHEMAS = {
    "search_export": schemas.SEARCH_EXPORT,
    "analytics_export": schemas.ANALYTICS_EXPORT,
    "analytics_intraday": schemas.ANALYTICS_INTRADAY,
}


def _run_stream_to_completion(
    job: Callable[..., StreamingQuery],
    spark: SparkSession,
    folder: str,
    config: AttributionConfig,
    output: str | None,
    exports: Sequence[str] = ("analytics_intraday",),
) -> TableStore:
    export_folder = ExportFolder(spark, folder)
    root = output or create_scratch_folder(spark)
    feeds = [
        replay_export(
            export_folder.source(name), _SCHEMAS[name], TableStore(spark, root)
        )
        for name in exports
    ]
    job(spark, *feeds, root, config).awaitTermination()
    return TableStore(spark, root)


def stream_event_ingest(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
) -> DataFrame:
    """Flatten and deduplicate the intraday event export, dropping events with invalid dates."""
    return _run_stream_to_completion(
        events.stream_event_ingest, spark, folder, config, output
    ).read(events.FLAT_EVENTS)


def stream_conversion_monitor(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
) -> DataFrame:
    """Aggregate conversions and revenue by hour to detect when tracking stops sending values."""
    store = _run_stream_to_completion(
        events.stream_conversion_monitor, spark, folder, config, output
    )
    return events.read_hourly_conversions(store)


def stream_sessions(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
) -> DataFrame:
    """Sessionize the intraday event export, updating sessions as late events arrive."""
    return read_sessions(
        _run_stream_to_completion(events.stream_sessions, spark, folder, config, output)
    )


def stream_outcome_buckets(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
) -> DataFrame:
    """Incrementally aggregate organic sessions, conversions and revenue by landing page, day and device."""
    job = partial(
        events.stream_outcome_buckets,
        countries=QueryInputs(spark, folder, config).countries(),
    )
    return _run_stream_to_completion(job, spark, folder, config, output).read(
        OUTCOMES_TABLE
    )


def stream_search_buckets(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the search buckets for all dates as export files arrive."""
    store = _run_stream_to_completion(
        attribution.stream_search_buckets,
        spark,
        folder,
        config,
        output,
        ["search_export"],
    )
    return store.read(attribution.SEARCH_BUCKETS)


def stream_attribution(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the attribution table as the search and analytics exports arrive independently."""
    job = partial(
        attribution.stream_attribution,
        countries=QueryInputs(spark, folder, config).countries(),
    )
    store = _run_stream_to_completion(
        job, spark, folder, config, output, ["search_export", "analytics_export"]
    )
    return attribution.read_attribution(store)
