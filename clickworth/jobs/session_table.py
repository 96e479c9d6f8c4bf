"""Incrementally maintain the session table and its derived outcome buckets, including late-arriving events."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworth.config import SUMMARY_SETTINGS, AttributionConfig
from clickworth.operators.allocation import METRICS
from clickworth.operators.sessions import (
    event_fragments,
    merge_fragments,
    merge_summaries,
    outcome_buckets,
    resolve_sessions,
)
from clickworth.sources.exports import SourceError
from clickworth.sources.scratch import materialize
from clickworth.sources.store import TableStore, get_partition_values

SESSIONS_TABLE = "sessions"
SHARD_OUTCOMES_TABLE = "outcomes_by_shard"
OUTCOMES_TABLE = "outcome_buckets"

# Analytics tags use the session's start time in seconds as its ID. Sharding by start day means a batch rewrites only
# the few shards with recent sessions. Other ID schemes still work, but shard less efficiently.
_SHARD_EXPR = "int(pmod(session_id div 86400, 128))"


def upsert_sessions(
    fragments: DataFrame,
    store: TableStore,
    *extra_keys: str,
    merge: Callable[..., DataFrame] = merge_fragments,
) -> list[str]:
    """Upsert fragments into the session table and return the changed shards. ``fragments`` is evaluated twice."""
    sharded = fragments.withColumn("shard", F.expr(_SHARD_EXPR))
    return store.upsert(
        SESSIONS_TABLE, sharded, "shard", lambda df: merge(df, "shard", *extra_keys)
    )


def read_sessions(store: TableStore) -> DataFrame:
    """Read and resolve the stored sessions, dropping the shard column."""
    return resolve_sessions(store.read(SESSIONS_TABLE).drop("shard"))


def ingest_event_batch(
    events: DataFrame, config: AttributionConfig, store: TableStore
) -> None:
    """Merge a batch of the daily export into the session table. The batch must contain complete load dates.

    Each ingested ``load_date`` is recorded and skipped afterwards, so ingestion is idempotent however batches are split
    or overlap. A recorded date with a different row count raises an error, because its new rows cannot be identified.
    """
    store.pin_settings(config.to_dict(SUMMARY_SETTINGS))
    ingested_counts = store.notes.setdefault("rows_per_load_date", {})
    batch_counts = dict(
        events.groupBy(F.col("load_date").cast("string")).count().collect()
    )
    if None in batch_counts:
        raise SourceError(f"{batch_counts[None]} events have no load_date")
    if mismatched_days := sorted(
        day
        for day, count in batch_counts.items()
        if ingested_counts.get(day, count) != count
    ):
        raise SourceError(
            f"{store.root} took in other rows for these load dates: {', '.join(mismatched_days)}"
        )
    new_days = [
        date.fromisoformat(day) for day in batch_counts if day not in ingested_counts
    ]
    if not new_days and SESSIONS_TABLE in store:
        return
    load_date = F.col("load_date")
    new_events = events.filter(load_date.isin(new_days))
    fragments = event_fragments(
        new_events,
        config,
        None,
        load_date,
        first_load_date=load_date,
        last_load_date=load_date,
    )
    upsert_sessions(
        materialize(merge_fragments(fragments)), store, merge=merge_summaries
    )
    ingested_counts.update(batch_counts)
    store.commit()


def recompute_shard_outcomes(
    sessions: DataFrame,
    shards: Sequence[str],
    config: AttributionConfig,
    store: TableStore,
    countries: DataFrame | None = None,
) -> DataFrame:
    """Recompute and store these shards' outcomes from their merged sessions, and return the changed bucket keys."""
    before = (
        store.read(SHARD_OUTCOMES_TABLE, shards)
        if SHARD_OUTCOMES_TABLE in store
        else None
    )
    buckets = outcome_buckets(
        resolve_sessions(sessions), config, countries, scope=["shard"]
    )
    store.replace_partitions(SHARD_OUTCOMES_TABLE, buckets, "shard", clear=shards)
    after = store.read(SHARD_OUTCOMES_TABLE, shards)
    if before is not None:
        # Symmetric difference: an unchanged bucket appears in both snapshots, so its count is 2.
        after = (
            after.unionByName(before)
            .groupBy(*after.columns)
            .count()
            .filter("count = 1")
        )
    return after.select(*config.signals)


def sum_outcomes(shard_outcomes: DataFrame, config: AttributionConfig) -> DataFrame:
    """Aggregate per-shard outcomes into totals per bucket."""
    return shard_outcomes.groupBy(*config.signals).agg(
        *(F.sum(name).alias(name) for name in METRICS)
    )


def update_outcomes(
    shards: Sequence[str],
    config: AttributionConfig,
    store: TableStore,
    countries: DataFrame | None = None,
) -> None:
    """Refresh ``OUTCOMES_TABLE`` from the changed session shards.

    Date partitions with a changed bucket are fully re-aggregated. This removes a corrected session from its old
    bucket without any subtraction, and drops buckets that have no sessions left.
    """
    changed_days = get_partition_values(
        recompute_shard_outcomes(
            store.read(SESSIONS_TABLE, shards), shards, config, store, countries
        ),
        "data_date",
    )
    shard_outcomes = store.read(SHARD_OUTCOMES_TABLE).filter(
        F.col("data_date").isin(list(map(date.fromisoformat, changed_days)))
    )
    store.replace_partitions(
        OUTCOMES_TABLE,
        sum_outcomes(shard_outcomes, config),
        "data_date",
        clear=changed_days,
    )
