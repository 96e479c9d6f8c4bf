"""Sessionize flattened events and aggregate organic outcomes per bucket.

Each event becomes a *fragment*: a partial aggregate of its session. Fragments are merged using only min, max and sum,
so merging is associative and commutative. Map-side aggregation makes a very long bot session as cheap as any other,
and late-arriving events can be merged into a stored session without rereading its earlier events.

A column's prefix determines its merge function:

* ``earliest_x`` is a time-ordered struct whose minimum provides the session's ``x``;
* ``first_x`` uses min, while ``last_x`` and ``any_x`` use max;
* all other columns are summed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig, DateWindow, SettingsError
from clickworth.operators.events import flatten_events
from clickworth.operators.skew import join_lookup

# session_id comes first because merging sorts by this key, and numbers sort much faster than strings.
SESSION_KEY = ("session_id", "user_pseudo_id")

# Each task sorts its events to merge them, using about 350 bytes per event.
MOST_EVENTS_PER_TASK = 1_000_000

_TIME_BUCKET_MICROSECONDS = 10 * 60 * 1_000_000
_MERGE_AGG_BY_PREFIX = {"earliest": F.min, "first": F.min, "last": F.max, "any": F.max}


def earliest(column: str, order: str = "event_timestamp") -> Column:
    """Build a struct whose minimum holds the first non-null value by ``order``. Ties resolve to the smaller value."""
    return F.expr(f"IF({column} IS NULL, NULL, struct({order}, {column} AS value))")


def conversion_metrics(names: Sequence[str], suffix: str = "") -> dict[str, Column]:
    """Return per-event ``conversions`` and ``revenue`` expressions for the given conversion event names."""
    is_conversion = F.col("event_name").isin(*names)
    return {
        f"conversions{suffix}": F.when(is_conversion, 1).otherwise(0).cast("long"),
        f"revenue{suffix}": F.when(is_conversion, F.col("event_value")).otherwise(0.0),
    }


def rebalance_events(flat: DataFrame) -> DataFrame:
    """Repartition events if any partition exceeds ``MOST_EVENTS_PER_TASK``. Streaming input is returned unchanged.

    The input split size cannot enforce this limit because row groups are never split. Events are therefore counted
    first, which reads only the filter columns. Partitioning by session and time bucket keeps short sessions co-located
    for map-side aggregation, while distributing very long sessions across all tasks.
    """
    if flat.isStreaming:
        return flat
    partition_counts = (
        flat.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    max_count, total_count = partition_counts.agg(
        F.max("count"), F.sum("count")
    ).first()
    if (max_count or 0) <= MOST_EVENTS_PER_TASK:
        return flat
    # Target a quarter of the limit per partition to leave headroom for skewed time buckets.
    n_partitions = math.ceil(4 * total_count / MOST_EVENTS_PER_TASK)
    return flat.repartition(
        n_partitions,
        *SESSION_KEY,
        F.expr(f"event_timestamp div {_TIME_BUCKET_MICROSECONDS}"),
    )


def session_fragments(
    flat: DataFrame,
    config: AttributionConfig,
    *,
    need_id: bool = True,
    **traits: Column,
) -> DataFrame:
    """Build one fragment per event. ``traits`` adds columns, named using the prefixes in the module docstring.

    Events without a session id are dropped. If ``need_id`` is false, they form one session per user instead.
    """
    columns = {
        "earliest_data_date": earliest("data_date"),
        "earliest_device": earliest("device"),
        "earliest_landing_page": earliest("page"),
        "earliest_medium": earliest(
            "medium", "event_name != 'session_start' AS after_start, event_timestamp"
        ),
        "events": F.lit(1).cast("long"),
        **conversion_metrics(config.conversion_events),
        **traits,
    }
    rebalanced = rebalance_events(flat)
    filtered = rebalanced.filter("session_id IS NOT NULL") if need_id else rebalanced
    return filtered.select(
        *SESSION_KEY, *(column.alias(name) for name, column in columns.items())
    )


def event_fragments(
    events: DataFrame,
    config: AttributionConfig,
    window: DateWindow | None,
    *extra: Column | str,
    need_id: bool = True,
    **traits: Column,
) -> DataFrame:
    """Build ``session_fragments`` from nested events, with the columns the configured organic rule and signals need."""
    if config.organic_rule == "any_event":
        extra += (
            F.lower("session_traffic_source_last_click.channel_group").alias(
                "channel_group"
            ),
        )
        channel_match = F.col("channel_group").isNotNull() & F.col(
            "channel_group"
        ).isin(*config.organic_channel_groups)
        traits["any_organic"] = has_organic_medium(config) | channel_match
    if "country" in config.signals:
        extra += (F.col("geo.country").alias("country_name"),)
        traits["earliest_country_name"] = earliest("country_name")
    return session_fragments(
        flatten_events(events, config, window, *extra),
        config,
        need_id=need_id,
        **traits,
    )


def merge_fragments(fragments: DataFrame, *apart: str) -> DataFrame:
    """Merge fragments by session key and any additional grouping columns in ``apart``."""
    keys = (*SESSION_KEY, *apart)
    aggs = (
        merge_aggregate(name, F.col(name)).alias(name)
        for name in fragments.columns
        if name not in keys
    )
    return fragments.groupBy(*keys).agg(*aggs)


def merge_summaries(fragments: DataFrame, *apart: str) -> DataFrame:
    """Apply ``merge_fragments`` to pre-aggregated input, where even the longest session has only a few fragments.

    Repartitions first because map-side aggregation would save nothing here and make each task sort its entire input.
    """
    return merge_fragments(fragments.repartition(*SESSION_KEY), *apart)


def merge_aggregate(name: str, column: Column) -> Column:
    """Aggregate ``column`` using the merge function for the prefix of ``name``, defaulting to sum."""
    return _MERGE_AGG_BY_PREFIX.get(name.partition("_")[0], F.sum)(column)


def resolve_sessions(fragments: DataFrame) -> DataFrame:
    """Convert fully merged fragments to session rows by unpacking the ``earliest_*`` structs."""
    value_cols = [
        (
            F.col(name)["value"].alias(name.removeprefix("earliest_"))
            if name.startswith("earliest_")
            else name
        )
        for name in fragments.columns
        if name not in SESSION_KEY
    ]
    return fragments.select("user_pseudo_id", "session_id", *value_cols)


def sessionize(
    flat: DataFrame, config: AttributionConfig, **traits: Column
) -> DataFrame:
    """Return one row per user and session id: earliest date, device and page, plus medium, conversions and revenue.

    Sessions are defined by id, not by an inactivity timeout. Events with a null user and the same id form one session.
    """
    return resolve_sessions(merge_fragments(session_fragments(flat, config, **traits)))


def session_landing_page(flat: DataFrame, config: AttributionConfig) -> DataFrame:
    """Return each session's earliest page, regardless of event name."""
    return sessionize(flat, config).select(
        "user_pseudo_id", "session_id", "landing_page"
    )


def session_medium(flat: DataFrame, config: AttributionConfig) -> DataFrame:
    """Return each session's medium from ``session_start``, falling back to the earliest medium on any event."""
    return sessionize(flat, config).select("user_pseudo_id", "session_id", "medium")


def session_conversions(flat: DataFrame, config: AttributionConfig) -> DataFrame:
    """Return each session's conversion count and conversion revenue."""
    return sessionize(flat, config).select(
        "user_pseudo_id", "session_id", "conversions", "revenue"
    )


def has_organic_medium(config: AttributionConfig) -> Column:
    """Check whether an event or session ``medium`` is organic (case-insensitive, untrimmed). Null is not organic."""
    return F.col("medium").isNotNull() & F.lower("medium").isin(*config.organic_mediums)


def is_organic(config: AttributionConfig) -> Column:
    """Whether a session came from organic search, by the configured rule."""
    return (
        F.col("any_organic")
        if config.organic_rule == "any_event"
        else has_organic_medium(config)
    )


def organic_sessions(sessions: DataFrame, config: AttributionConfig) -> DataFrame:
    """Filter to sessions eligible for attribution: organic sessions with a landing page."""
    return sessions.filter(F.col("landing_page").isNotNull() & is_organic(config))


def with_country_code(sessions: DataFrame, countries: DataFrame | None) -> DataFrame:
    """Add ``country``, the search log's code for the session's ``country_name``, or null if it is not in the lookup."""
    if countries is None:
        raise SettingsError(
            "the country signal needs a lookup from country names to codes"
        )
    codes = countries.select("country_name", F.lower("alpha3").alias("country"))
    return join_lookup(sessions, codes, ["country_name"], SESSION_KEY)


def outcome_buckets(
    sessions: DataFrame,
    config: AttributionConfig,
    countries: DataFrame | None = None,
    scope: Sequence[str] = (),
    tallies: Sequence[str] = ("conversions", "revenue"),
) -> DataFrame:
    """Count organic sessions and sum the ``tallies`` columns per bucket, using the landing page as ``page``."""
    organic = organic_sessions(sessions, config).withColumnRenamed(
        "landing_page", "page"
    )
    if "country" in config.signals:
        organic = with_country_code(organic, countries)
    sums = (F.sum(name).alias(name) for name in tallies)
    return organic.groupBy(*scope, *config.signals).agg(
        F.count("*").alias("sessions"), *sums
    )
