"""Flatten nested analytics events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig, DateWindow
from clickworth.functions.dates import to_local_date, timestamp_in_window
from clickworth.functions.events import (
    event_value,
    parse_export_date,
    exported_within,
    get_event_param,
)
from clickworth.operators.search import normalize_pages


def is_conversion(config: AttributionConfig) -> Column:
    """Check whether the event name exactly matches a configured conversion event."""
    return F.col("event_name").isin(*config.conversion_events)


def dated_events(
    events: DataFrame, config: AttributionConfig, window: DateWindow | None
) -> DataFrame:
    """Filter nested events to ``window`` and add ``data_date``. Without a window, keep all events with a valid date."""
    offset = config.event_utc_offset_hours
    if offset is None:
        return events.filter(exported_within(window)).withColumn(
            "data_date", parse_export_date()
        )
    if window:
        events = events.filter(
            timestamp_in_window(F.col("event_timestamp"), window, offset)
        )
    return events.withColumn(
        "data_date", to_local_date(F.col("event_timestamp"), offset)
    )


def event_revenue(events: DataFrame) -> DataFrame:
    """Add ``event_value``, the monetary value of each nested event."""
    return events.withColumn("event_value", event_value())


def flatten_events(
    events: DataFrame,
    config: AttributionConfig,
    window: DateWindow | None,
    *extra_cols: Column | str,
) -> DataFrame:
    """Flatten ``dated_events`` to one row per event, appending any ``extra_cols`` from the nested row."""
    # Select all nested fields in one projection right after the scan, so that Spark can prune the unused ones.
    flattened = dated_events(events, config, window).select(
        "user_pseudo_id",
        get_event_param("ga_session_id", "int_value").alias("session_id"),
        "data_date",
        F.lower("device.category").alias("device"),
        get_event_param("page_location", "string_value").alias("page"),
        "event_name",
        "event_timestamp",
        get_event_param("medium", "string_value").alias("medium"),
        event_value().alias("event_value"),
        *extra_cols,
    )
    return normalize_pages(flattened, url="page", repair=config.repair_urls)
