"""Pipeline for a single attribution run, from the raw search and event exports to the attribution table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig, DateWindow
from clickworth.functions.dates import in_window
from clickworth.operators import allocation
from clickworth.operators.intent import classify_intent, weight_clicks
from clickworth.operators.ranking import value_sort_order
from clickworth.operators.search import has_signals, search_buckets, sum_clicks
from clickworth.operators.sessions import (
    event_fragments,
    merge_fragments,
    outcome_buckets,
    resolve_sessions,
)
from clickworth.sources.exports import scan_events, scan_search
from clickworth.sources.scratch import materialize


def read_search_export(
    spark: SparkSession,
    source: str,
    config: AttributionConfig,
    *required_cols: str,
    window: DateWindow | None = None,
) -> DataFrame:
    """Read the search export for ``window`` (default: ``config.window``) and validate required columns."""
    return scan_search(
        spark, source, window or config.window, {*required_cols, *config.signals}
    )


def read_event_export(
    spark: SparkSession,
    source: str,
    config: AttributionConfig,
    *required_cols: str,
    window: DateWindow | None = None,
) -> DataFrame:
    """Read the event export for ``window`` (default: ``config.window``) and validate required columns."""
    # Skip shard pruning when event dates are derived from timestamps, since matching events may be in any shard.
    shard_window = (
        (window or config.window) if config.event_utc_offset_hours is None else None
    )
    return scan_events(
        spark, source, shard_window, [*required_cols, *required_event_columns(config)]
    )


def required_event_columns(config: AttributionConfig) -> list[str]:
    """Return the optional event export columns that this config requires."""
    conditions = {
        "geo": "country" in config.signals,
        "session_traffic_source_last_click": config.organic_channel_groups,
    }
    return [column for column, is_required in conditions.items() if is_required]


def window_buckets(search: DataFrame, config: AttributionConfig) -> DataFrame:
    """Build the search buckets for the configured date window."""
    return search_buckets(search.filter(in_window(config.window)), config)


def weighted_buckets(buckets: DataFrame, config: AttributionConfig) -> DataFrame:
    """Add query intent and weighted clicks to the search buckets."""
    return weight_clicks(classify_intent(buckets, config), config)


def eligible_pairs(buckets: DataFrame, config: AttributionConfig) -> DataFrame:
    """Return the query-page pairs that qualify for the attribution table. Eligibility depends only on search data."""
    pairs = (
        buckets.filter(has_signals(config.signals))
        .groupBy("query", "page")
        .agg(F.sum("clicks").alias("clicks"))
    )
    return classify_intent(pairs.filter(F.col("clicks") >= config.min_clicks), config)


def window_sessions(
    events: DataFrame, config: AttributionConfig, **extra_cols: Column
) -> DataFrame:
    """Sessionize events in the configured date window, truncating sessions that cross its boundaries."""
    return resolve_sessions(
        merge_fragments(event_fragments(events, config, config.window, **extra_cols))
    )


def window_outcomes(
    events: DataFrame, config: AttributionConfig, countries: DataFrame | None = None
) -> DataFrame:
    """Build the outcome buckets for the configured date window."""
    return outcome_buckets(window_sessions(events, config), config, countries)


class Attribution:
    """The stages of an attribution run. Each is built lazily on first access and reused downstream.

    ``outcomes`` and ``pairs`` each feed two downstream steps and are much smaller than the exports, so they are
    materialized to shared storage. The events are then scanned exactly once, regardless of the number of reports
    or executor failures.
    """

    def __init__(
        self,
        buckets: DataFrame,
        outcomes: DataFrame,
        config: AttributionConfig,
        *,
        has_shares: bool = False,
        crowded: bool = True,
    ):
        """Initialize a run from search buckets and already materialized outcome buckets.

        For buckets with precomputed weights and shares, see ``has_shares`` and ``crowded`` in ``allocate_outcomes``.
        """
        self.buckets = buckets
        self.outcomes = outcomes
        self.config = config
        self.layout = allocation.AllocationSpec(config.signals)
        self.has_shares = has_shares
        self.crowded = crowded

    @classmethod
    def of(
        cls,
        search: DataFrame,
        events: DataFrame,
        config: AttributionConfig,
        countries: DataFrame | None = None,
    ) -> Attribution:
        """Create a run from the raw exports. ``countries`` is required only when country is one of the signals."""
        return cls(
            window_buckets(search, config),
            materialize(window_outcomes(events, config, countries)),
            config,
        )

    @classmethod
    def of_days(
        cls,
        clicks: DataFrame,
        fragments: DataFrame,
        config: AttributionConfig,
        countries: DataFrame | None = None,
    ) -> Attribution:
        """Create a run from the window's daily aggregates: additive search buckets and session fragments by ``day``."""
        outcomes = outcome_buckets(
            resolve_sessions(merge_fragments(fragments.drop("day"))), config, countries
        )
        return cls(sum_clicks(clicks, config.signals), materialize(outcomes), config)

    @cached_property
    def weighted(self) -> DataFrame:
        """Search buckets with each query's intent and weighted clicks."""
        return (
            self.buckets
            if self.has_shares
            else weighted_buckets(self.buckets, self.config)
        )

    @cached_property
    def allocations(self) -> DataFrame:
        """Outcomes allocated to each query within each bucket."""
        return allocation.allocate_outcomes(
            self.weighted,
            self.outcomes,
            self.layout,
            has_shares=self.has_shares,
            crowded=self.crowded,
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """Allocated totals for each query-page pair that meets ``min_clicks``."""
        return materialize(
            allocation.query_page_rollup(
                self.allocations, self.config.min_clicks, self.layout
            )
        )

    @cached_property
    def rescaled(self) -> DataFrame:
        """Query-page pairs renormalized to their page totals, before imputation and rounding."""
        return allocation.renormalize_pages(self.pairs, self.outcomes, self.layout)

    @cached_property
    def table(self) -> DataFrame:
        """The final attribution table, unsorted."""
        return allocation.finalize_attribution(self.rescaled, self.config)


def keyword_attribution(
    search: DataFrame,
    events: DataFrame,
    config: AttributionConfig,
    countries: DataFrame | None = None,
) -> DataFrame:
    """Return attributed sessions, conversions, revenue and confidence per query-page pair, highest value first."""
    return Attribution.of(search, events, config, countries).table.orderBy(
        *value_sort_order("query", "page")
    )


def attribute(
    spark: SparkSession,
    search_source: str,
    events_source: str,
    config: AttributionConfig,
    countries: DataFrame | None = None,
) -> DataFrame:
    """Run ``keyword_attribution`` on sources given as paths or table names, reading only dates in the window."""
    search = read_search_export(spark, search_source, config)
    events = read_event_export(spark, events_source, config)
    return keyword_attribution(search, events, config, countries)
