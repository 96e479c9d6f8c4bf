"""Analytics tracking diagnostics for choosing conversion events and explaining missing revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig
from clickworth.functions.dates import to_local_date
from clickworth.functions.events import get_event_param, purchase_revenue
from clickworth.functions.measures import total
from clickworth.operators.events import (
    dated_events,
    event_revenue,
    flatten_events,
    is_conversion,
)
from clickworth.operators.sessions import has_organic_medium, organic_sessions
from clickworth.operators.skew import with_group_totals
from clickworth.operators.summaries import add_placeholder_rows
from clickworth.plans.attribution import window_sessions
from clickworth.presets import SEARCH_UTC_OFFSET_HOURS
from clickworth.sources.scratch import materialize

_PARAM_VALUE_TYPES = ("string", "int", "double")


def event_name_discovery(events: DataFrame, config: AttributionConfig) -> DataFrame:
    """Return event, user and session counts, the date range and a conversion flag for each event name."""
    date_range_aggs = F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )
    # Aggregate by session, then user, then event name, since multiple distinct counts would expand every event row.
    return (
        flatten_events(events, config, config.window)
        .withColumns(dict.fromkeys(("first_date", "last_date"), F.col("data_date")))
        .groupBy("event_name", "user_pseudo_id", "session_id")
        .agg(F.count("*").alias("events"), *date_range_aggs)
        .groupBy("event_name", "user_pseudo_id")
        .agg(
            F.sum("events").alias("events"),
            F.count("session_id").alias("sessions"),
            *date_range_aggs,
        )
        .groupBy("event_name")
        .agg(
            F.sum("events").alias("events"),
            F.count("user_pseudo_id").alias("users"),
            F.sum("sessions").alias("sessions"),
            *date_range_aggs,
        )
        .withColumn("is_conversion", is_conversion(config))
    )


def revenue_coverage(events: DataFrame, config: AttributionConfig) -> DataFrame:
    """Report, per conversion event name, which field holds the value and how much integer-only revenue is ignored."""
    int_value = get_event_param("value", "int_value")
    categories = (
        "with_purchase_revenue",
        "with_double_value",
        "only_integer_value",
        "without_value",
    )
    value_sources = (
        purchase_revenue(),
        get_event_param("value", "double_value"),
        int_value,
        F.lit(0),
    )
    category = F.coalesce(
        *(
            F.when(source.isNotNull(), name)
            for name, source in zip(categories, value_sources)
        )
    )
    conversions = event_revenue(
        dated_events(events, config, config.window).filter(is_conversion(config))
    )
    classified = conversions.select(
        "event_name", "event_value", category.alias("kind"), int_value.alias("integer")
    )
    return (
        add_placeholder_rows(classified, "event_name", config.conversion_events)
        .groupBy("event_name")
        .agg(
            F.count("kind").alias("events"),
            *(F.count_if(F.col("kind") == name).alias(name) for name in categories),
            total("event_value").alias("counted_revenue"),
            total(
                F.col("integer").cast("double"), F.col("kind") == "only_integer_value"
            ).alias("ignored_revenue"),
        )
    )


def medium_discovery(events: DataFrame, config: AttributionConfig) -> DataFrame:
    """Aggregate sessions and outcomes by lowercased medium to reveal search traffic the organic filter excludes."""
    sessions = window_sessions(
        events,
        config,
        any_start_medium=F.expr("event_name = 'session_start' AND medium IS NOT NULL"),
        any_organic_event=has_organic_medium(config),
    )
    return sessions.groupBy(
        F.lower("medium").alias("medium"),
        has_organic_medium(config).alias("is_organic"),
    ).agg(
        F.count("*").alias("sessions"),
        F.sum("conversions").alias("conversions"),
        F.sum("revenue").alias("revenue"),
        F.count_if("any_start_medium").alias("from_session_start"),
        F.count_if("any_organic_event").alias("with_organic_event"),
        F.count_if(F.isnull("landing_page")).alias("without_landing_page"),
    )


def event_param_profile(events: DataFrame, config: AttributionConfig) -> DataFrame:
    """Count, per event name, how often each parameter key is present, duplicated, empty or set for each value type."""
    # Sorting each event's entries by key makes duplicates adjacent, which avoids needing an event ID to shuffle on.
    entries = (
        dated_events(events, config, config.window)
        .select("event_name", F.sort_array("event_params").alias("entries"))
        .select(
            "event_name", "entries", F.posexplode_outer("entries").alias("at", "entry")
        )
    )
    is_new_key = F.expr("NOT entry.key <=> get(entries, at - 1).key")
    has_value = {
        value_type: F.isnotnull(f"entry.value.{value_type}_value")
        for value_type in _PARAM_VALUE_TYPES
    }
    key_counts = materialize(
        entries.groupBy("event_name", F.col("entry.key").alias("param_key")).agg(
            F.count_if(F.expr("nvl(at, 0) = 0")).alias("events_counted_here"),
            F.count_if(is_new_key).alias("events_with_key"),
            F.count_if(
                is_new_key & F.expr("entry.key = get(entries, at + 1).key")
            ).alias("events_repeating_key"),
            *(
                F.count_if(has_value[value_type]).alias(f"{value_type}_entries")
                for value_type in _PARAM_VALUE_TYPES
            ),
            F.count_if(~F.greatest(*has_value.values())).alias("empty_entries"),
        )
    )
    profile = with_group_totals(
        key_counts,
        ["event_name"],
        ["param_key"],
        F.sum("events_counted_here").alias("events"),
    )
    return profile.filter("param_key IS NOT NULL").select(
        "event_name",
        "param_key",
        "events_with_key",
        "events_repeating_key",
        (F.col("events") - F.col("events_with_key")).alias("events_without_key"),
        *(f"{value_type}_entries" for value_type in (*_PARAM_VALUE_TYPES, "empty")),
    )


def repeated_purchases(events: DataFrame, config: AttributionConfig) -> DataFrame:
    """Find transactions with multiple purchase events and the excess revenue from all but the first event."""
    purchases = dated_events(events, config, config.window).filter(
        "event_name = 'purchase'"
    )
    first_purchase_value = F.min_by(
        "event_value", F.struct("event_timestamp", -F.col("event_value"))
    )
    return (
        event_revenue(purchases.filter("ecommerce.transaction_id != ''"))
        .groupBy("ecommerce.transaction_id")
        .agg(
            F.count("*").alias("events"),
            F.min("event_timestamp").alias("first_timestamp"),
            F.max("event_timestamp").alias("last_timestamp"),
            F.sum("event_value").alias("revenue"),
            (F.sum("event_value") - first_purchase_value).alias("excess_revenue"),
        )
        .filter("events > 1")
    )


def day_boundary_noise(
    events: DataFrame,
    config: AttributionConfig,
    search_utc_offset_hours: float = SEARCH_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Report daily organic sessions and revenue that fall on a different date in the search engine's time zone."""
    sessions = organic_sessions(
        window_sessions(events, config, first_timestamp=F.col("event_timestamp")),
        config,
    )
    is_shifted = to_local_date(
        F.col("first_timestamp"), search_utc_offset_hours
    ) != F.col("data_date")
    return sessions.groupBy("data_date").agg(
        F.count("*").alias("sessions"),
        F.count_if(is_shifted).alias("shifted_sessions"),
        (F.count_if(is_shifted) / F.count("*")).alias("shifted_share"),
        total("revenue").alias("revenue"),
        total("revenue", is_shifted).alias("shifted_revenue"),
    )
