"""Streaming jobs for the intraday event export, which has at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickworth.config import AttributionConfig
from clickworth.functions.dates import to_local_date, hour_start
from clickworth.functions.events import exported_within, row_hash
from clickworth.jobs.session_table import update_outcomes, upsert_sessions
from clickworth.operators.events import event_revenue, flatten_events, is_conversion
from clickworth.operators.sessions import event_fragments
from clickworth.plans.attribution import required_event_columns
from clickworth.sources import schemas
from clickworth.sources.scratch import materialize
from clickworth.sources.store import TableStore, get_partition_values
from clickworth.streaming.feeds import Feed, apply_batches

FLAT_EVENTS = "events"
QUARANTINE = "quarantine"
HOURLY_CONVERSIONS = "hourly_conversions"

_SEEN_EVENTS = "seen_events"
# The Bloom filter has at most 2^20 64-bit words, giving about 1% false positives for a batch of 3 million events.
_FILTER_WORD_BITS = 20


def deduplicate_new_events(batch_df: DataFrame, store: TableStore) -> DataFrame:
    """Return the distinct events not yet seen by this store, with a ``utc_day`` column, and record them as seen.

    Rows that differ only in ``received_at`` are duplicates. Fingerprints are retained indefinitely, so a
    redelivered event is deduplicated no matter how late it arrives.
    """
    dated_events = batch_df.drop("received_at").withColumn(
        "utc_day", to_local_date(F.col("event_timestamp"), 0)
    )
    events = dated_events.withColumn(
        "fingerprint", row_hash(schemas.EVENT.names)
    ).dropDuplicates(["fingerprint"])
    if _SEEN_EVENTS in store:
        events = events.join(
            _read_candidate_fingerprints(dated_events, store),
            "fingerprint",
            "left_anti",
        )
    events = materialize(events)
    store.append(
        _SEEN_EVENTS,
        events.select("fingerprint", "event_timestamp", "utc_day"),
        "utc_day",
    )
    return events.drop("fingerprint")


def _read_candidate_fingerprints(events: DataFrame, store: TableStore) -> DataFrame:
    """Read the stored fingerprints that could match these events, given that duplicates share an event timestamp.

    Only the matching day partitions are read. A fixed-size Bloom filter on the timestamps then drops nearly all other
    fingerprints before the shuffle, so the join scales with the batch size rather than the partition size.
    """
    ts_hash = F.xxhash64("event_timestamp")
    word_index = F.shiftrightunsigned(ts_hash, 64 - _FILTER_WORD_BITS).alias("word")
    bit1, bit2 = (
        F.call_function(
            "shiftleft", F.expr("1L"), F.pmod(ts_hash, F.lit(n)).cast("int")
        )
        for n in (63, 64)
    )
    mask = bit1.bitwiseOR(bit2)
    days = F.collect_set("utc_day").alias("days")
    bloom_filter = materialize(
        events.groupBy(word_index).agg(F.bit_or(mask).alias("set"), days)
    )
    stored = store.read(
        _SEEN_EVENTS,
        get_partition_values(
            bloom_filter.select(F.explode("days").alias("day")), "day"
        ),
    )
    candidates = stored.select("*", word_index).join(
        F.broadcast(bloom_filter.drop("days")), "word"
    )
    return candidates.filter(F.col("set").bitwiseAND(mask) == mask).select(
        "fingerprint"
    )


def stream_event_ingest(
    spark: SparkSession,
    feed: Feed,
    root: str,
    config: AttributionConfig,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate, flatten and append events to ``FLAT_EVENTS``. Events with an invalid date go to ``QUARANTINE``."""

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        events = deduplicate_new_events(batch_df, store)
        store.append(
            FLAT_EVENTS,
            flatten_events(events.filter(exported_within(None)), config, None),
            "data_date",
        )
        store.append(QUARANTINE, events.filter(~exported_within(None)), "utc_day")

    source = feed.read(spark, schemas.ANALYTICS_INTRADAY)
    return apply_batches(source.rows, [source], root, process_batch, config, every)


def stream_conversion_monitor(
    spark: SparkSession,
    feed: Feed,
    root: str,
    config: AttributionConfig,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain conversion counts, zero-value counts and revenue per UTC hour of event time, including late events."""
    metrics = {
        "conversions": "1L",
        "without_value": "IF(event_value = 0, 1L, 0L)",
        "revenue": "event_value",
    }

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start", "event_name", "utc_day").agg(
            *(F.sum(name).alias(name) for name in metrics)
        )

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        event_metrics = event_revenue(deduplicate_new_events(batch_df, store)).select(
            hour_start(F.col("event_timestamp")).alias("hour_start"),
            "event_name",
            "utc_day",
            *(F.expr(expression).alias(name) for name, expression in metrics.items()),
        )
        store.upsert(HOURLY_CONVERSIONS, event_metrics, "utc_day", sum_metrics)

    source = feed.read(spark, schemas.ANALYTICS_INTRADAY)
    return apply_batches(
        source.rows.filter(is_conversion(config)),
        [source],
        root,
        process_batch,
        config,
        every,
    )


def read_hourly_conversions(store: TableStore) -> DataFrame:
    """Read the table maintained by ``stream_conversion_monitor``."""
    return store.read(HOURLY_CONVERSIONS).drop("utc_day")


def stream_sessions(
    spark: SparkSession,
    feed: Feed,
    root: str,
    config: AttributionConfig,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the session table. An earlier event that arrives late still sets a session's landing page and medium."""

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        upsert_sessions(
            event_fragments(deduplicate_new_events(batch_df, store), config, None),
            store,
        )

    source = feed.read(
        spark, schemas.ANALYTICS_INTRADAY, required_event_columns(config)
    )
    return apply_batches(source.rows, [source], root, process_batch, config, every)


def stream_outcome_buckets(
    spark: SparkSession,
    feed: Feed,
    root: str,
    config: AttributionConfig,
    every: str | None = None,
    countries: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain the session table and its outcome buckets. A late event can move a session to a different bucket."""

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        shards = upsert_sessions(
            event_fragments(deduplicate_new_events(batch_df, store), config, None),
            store,
        )
        update_outcomes(shards, config.by_day(), store, countries)

    source = feed.read(
        spark, schemas.ANALYTICS_INTRADAY, required_event_columns(config)
    )
    return apply_batches(source.rows, [source], root, process_batch, config, every)
