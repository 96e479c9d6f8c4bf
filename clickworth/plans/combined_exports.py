"""Attribution from the daily event export, the streaming event export, or both."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig
from clickworth.functions.events import exported_within
from clickworth.plans.attribution import (
    Attribution,
    read_event_export,
    read_search_export,
)
from clickworth.sources import schemas
from clickworth.sources.exports import SourceError, latest_event_day, latest_search_day
from clickworth.sources.scratch import materialize
from clickworth.sources.store import get_partition_values

_log = logging.getLogger(__name__)


def attribute_combined(
    spark: SparkSession,
    search_source: str,
    daily_source: str | None,
    streamed_source: str | None,
    config: AttributionConfig,
    loaded_through: date | None = None,
    countries: DataFrame | None = None,
) -> DataFrame:
    """Build the attribution table, falling back to streamed events for dates missing from the daily export.

    All sources are checked up front, so an unreadable source fails fast with its own error. After that, only dates in
    the window are read. Daily rows loaded after ``loaded_through`` are treated as missing.
    """
    event_sources = list(filter(None, (daily_source, streamed_source)))
    if not event_sources:
        raise SourceError("name the daily event export, the streamed one, or both")
    latest_days = {"search": [latest_search_day(spark, search_source)]}
    latest_days["analytics"] = [
        latest_event_day(spark, source) for source in event_sources
    ]
    for name, days in latest_days.items():
        if not any(day and day >= config.window.end for day in days):
            _log.warning(
                "no %s export reaches the window's end, %s", name, config.window.end
            )

    daily = streamed = None
    if daily_source and loaded_through:
        daily = read_event_export(spark, daily_source, config, "load_date").filter(
            F.col("load_date") <= loaded_through
        )
    elif daily_source:
        daily = read_event_export(spark, daily_source, config)
    if streamed_source:
        streamed = read_event_export(spark, streamed_source, config)
    search = read_search_export(spark, search_source, config)
    return Attribution.of(
        search, combine_events(daily, streamed), config, countries
    ).table


def combine_events(daily: DataFrame | None, streamed: DataFrame | None) -> DataFrame:
    """Union all daily rows, including duplicates, with deduplicated streamed events for dates with no daily rows."""
    if streamed is None:
        return daily.select(*schemas.EVENT.names)
    streamed = streamed.select(*schemas.EVENT.names)
    # Events are counted before sessionization, so materialize them to avoid deduplicating twice.
    if daily is None:
        return materialize(streamed.distinct())
    loaded_days = get_partition_values(
        daily.filter(exported_within(None)), "event_date"
    )
    fallback_events = streamed.filter(~F.col("event_date").isin(loaded_days))
    return daily.select(*schemas.EVENT.names).unionByName(
        materialize(fallback_events.distinct())
    )
