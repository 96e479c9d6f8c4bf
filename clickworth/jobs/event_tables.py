"""Load the daily and streaming event exports into date-partitioned tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworth.config import DateWindow
from clickworth.functions.events import (
    event_value,
    parse_export_date,
    exported_within,
    shard_name,
)
from clickworth.functions.measures import total
from clickworth.sources import schemas
from clickworth.sources.store import MAX_OPEN_FILES, TableStore

EVENT_SHARDS_TABLE = "event_shards"
MERGED_EVENTS_TABLE = "merged_events"

_QUARANTINE = "quarantine"


def load_event_shards(events: DataFrame, store: TableStore) -> None:
    """Write the nested events unchanged as one shard per ``event_date``, overwriting the days they cover.

    Rows with an invalid date go to a quarantine shard, with the raw date string kept in ``unusable_date``. They replace
    only quarantined rows with the same date string. Valid and invalid rows are written in one pass, so the export,
    which is the largest table, is read only once.
    """
    is_valid = exported_within(None)
    raw = F.col("event_date")
    date_cols = {
        "event_date": F.when(is_valid, raw).otherwise(_QUARANTINE),
        "unusable_date": F.when(~is_valid, raw),
    }
    existing = (
        store.read(EVENT_SHARDS_TABLE, [_QUARANTINE])
        if _QUARANTINE in store.partitions(EVENT_SHARDS_TABLE)
        else None
    )
    replaced_partitions = store.replace_partitions(
        EVENT_SHARDS_TABLE, events.withColumns(date_cols), "event_date"
    )
    if existing is not None and _QUARANTINE in replaced_partitions:
        loaded = (
            store.read(EVENT_SHARDS_TABLE, [_QUARANTINE])
            .select(F.col("unusable_date").alias("loaded"))
            .distinct()
        )
        store.append(
            EVENT_SHARDS_TABLE,
            existing.join(loaded, F.expr("unusable_date <=> loaded"), "left_anti"),
            "event_date",
        )
    store.commit()


def read_event_shards(store: TableStore, window: DateWindow) -> DataFrame:
    """Read only the shards in the window, returning them with the export's original schema."""
    return store.read(EVENT_SHARDS_TABLE, map(shard_name, window.days())).drop(
        "unusable_date"
    )


def read_quarantined_events(store: TableStore) -> DataFrame:
    """Return the rows with an invalid ``event_date``, as originally exported."""
    quarantined = store.read(EVENT_SHARDS_TABLE, [_QUARANTINE])
    return quarantined.withColumn("event_date", F.col("unusable_date")).drop(
        "unusable_date"
    )


def event_shard_summary(store: TableStore, window: DateWindow) -> DataFrame:
    """Return the status and control totals for each raw ``event_date``, for reconciliation against the export."""
    valid_events = (
        store.read(EVENT_SHARDS_TABLE)
        .filter(exported_within(None))
        .drop("unusable_date")
    )
    by_status = {
        "in_window": read_event_shards(store, window),
        "outside_window": valid_events.filter(~exported_within(window)),
        "quarantined": read_quarantined_events(store),
    }
    return (
        reduce(
            DataFrame.unionByName,
            (
                df.withColumn("status", F.lit(status))
                for status, df in by_status.items()
            ),
        )
        .groupBy("event_date", "status")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_pseudo_id").alias("users"),
            total(F.array_size("event_params")).alias("param_entries"),
            total("ecommerce.purchase_revenue").alias("purchase_revenue"),
            F.min("event_timestamp").alias("first_timestamp"),
            F.max("event_timestamp").alias("last_timestamp"),
        )
    )


def _with_origin(events: DataFrame, origin: str) -> DataFrame:
    valid_df = events.filter(exported_within(None))
    return valid_df.select(
        *schemas.EVENT.names,
        F.lit(origin).alias("origin"),
        parse_export_date().alias("data_date"),
    )


def _max_days_per_task(events: DataFrame) -> int:
    """Return the maximum number of distinct valid dates in any Spark partition. Only ``event_date`` is read."""
    task_dates = events.select(
        F.spark_partition_id().alias("task"), "event_date"
    ).distinct()
    days_per_task = task_dates.groupBy("task").agg(
        F.count_if(exported_within(None)).alias("days")
    )
    return days_per_task.agg(F.max("days")).first()[0] or 0


def apply_daily_events(events: DataFrame, store: TableStore) -> None:
    """Overwrite each date partition covered by the daily export, keeping duplicate rows.

    Exports usually arrive roughly clustered by date, so they are written without a shuffle. An export is only shuffled
    if its dates are scattered across tasks, since each task would otherwise write a small file for every date.
    """
    needs_shuffle = _max_days_per_task(events) > MAX_OPEN_FILES
    days = store.replace_partitions(
        MERGED_EVENTS_TABLE,
        _with_origin(events, "daily"),
        "data_date",
        gather=needs_shuffle,
    )
    store.notes["days_with_daily_export"] = sorted(
        {*store.notes.get("days_with_daily_export", []), *days}
    )
    store.commit()


def apply_intraday_events(events: DataFrame, store: TableStore) -> None:
    """Upsert and deduplicate streamed events for days whose daily export has not arrived yet."""
    finalized_dates = [
        day.replace("-", "") for day in store.notes.get("days_with_daily_export", [])
    ]
    pending = _with_origin(
        events.filter(~F.col("event_date").isin(finalized_dates)), "intraday"
    )
    store.upsert(MERGED_EVENTS_TABLE, pending, "data_date", lambda df: df.distinct())
    store.commit()


def merged_event_summary(store: TableStore) -> DataFrame:
    """Summarize event counts, users and event value in the merged table by date, event name and origin."""
    return (
        store.read(MERGED_EVENTS_TABLE)
        .groupBy("data_date", "event_name", "origin")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_pseudo_id").alias("users"),
            F.sum(event_value()).alias("event_value"),
        )
    )
