"""Batched attribution runs that share a single scan of each export."""

from __future__ import annotations

import operator
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworth.config import (
    WEIGHT_SETTINGS,
    KEYWORD_INTENTS,
    AttributionConfig,
    DateWindow,
    SettingsError,
)
from clickworth.functions.dates import in_window
from clickworth.functions.events import exported_within
from clickworth.functions.measures import rounded_total, to_cents, total
from clickworth.functions.text import intent_of, intent_weight
from clickworth.operators import allocation, sessions
from clickworth.operators.search import search_buckets, sum_clicks
from clickworth.sources.scratch import materialize

# The query plan grows with each run, so callers split larger workloads into batches of this size.
RUNS_PER_SCAN = 12

_INTENT_SETTINGS = (
    "brand_terms",
    "brand_tokens",
    "brand_min_token_matches",
    "brand_negative_terms",
    *(
        f"{intent}_{kind}"
        for intent in KEYWORD_INTENTS
        for kind in ("words", "pattern")
    ),
)
_PER_RUN_SETTINGS = (
    *_INTENT_SETTINGS,
    *WEIGHT_SETTINGS,
    "run_date",
    "window_days",
    "lag_days",
    "min_clicks",
    "value_per_conversion",
    "conversion_events",
)


def attribute_runs(
    search: DataFrame,
    events: DataFrame,
    runs: Mapping[Hashable, AttributionConfig],
    key_col: str,
    countries: DataFrame | None = None,
) -> DataFrame:
    """Build one attribution table for all runs, with each run's key in a leading column named by ``key_col``.

    Runs may differ in window, brand and intent rules, weights, click threshold, conversion events and conversion
    value. They share search bucketing and sessionization, and are otherwise independent.
    """
    configs = list(runs.values())
    base = configs[0]
    base_settings = {name: getattr(base, name) for name in _PER_RUN_SETTINGS}
    if any(replace(config, **base_settings) != base for config in configs):
        raise SettingsError(
            f"runs that share a scan may differ only in: {', '.join(_PER_RUN_SETTINGS)}"
        )

    search, events = filter_to_windows(search, events, configs)
    spec = allocation.AllocationSpec(base.signals, scope=("run",))
    outcomes = materialize(_outcomes_per_run(events, configs, countries))
    allocations = allocation.allocate_outcomes(
        _clicks_per_run(search, configs), outcomes, spec
    )
    min_clicks = _select_by_run([F.lit(config.min_clicks) for config in configs])
    pairs = materialize(allocation.query_page_rollup(allocations, min_clicks, spec))
    rescaled = allocation.renormalize_pages(pairs, outcomes, spec).withColumn(
        key_col, _select_by_run(list(map(F.lit, runs)))
    )
    conversion_value = _select_by_run(
        [F.lit(float(config.value_per_conversion)) for config in configs]
    )
    return allocation.finalize_attribution(
        rescaled, base, key_col, value_per_conversion=conversion_value
    )


def filter_to_windows(
    search: DataFrame, events: DataFrame, configs: Sequence[AttributionConfig]
) -> tuple[DataFrame, DataFrame]:
    """Filter both exports to the union of the date windows, so other dates are pruned from the scan."""
    windows = DateWindow.united(config.window for config in configs)
    if configs[0].event_utc_offset_hours is None:
        events = events.filter(reduce(operator.or_, map(exported_within, windows)))
    return search.filter(reduce(operator.or_, map(in_window, windows))), events


def _select_by_run(exprs: Sequence[Column]) -> Column:
    return F.coalesce(
        *(F.when(F.expr(f"run = {run}"), expr) for run, expr in enumerate(exprs))
    )


def _explode_runs(df: DataFrame, configs: Sequence[AttributionConfig]) -> DataFrame:
    matching_runs = (
        F.when(in_window(config.window), run) for run, config in enumerate(configs)
    )
    return df.withColumn("run", F.explode(F.array(*matching_runs))).filter(
        "run IS NOT NULL"
    )


def _first_equivalent_runs(
    configs: Sequence[AttributionConfig], setting_names: Sequence[str]
) -> list[int]:
    """Map each run to the index of the first run with the same values for these settings, so work can be reused."""
    values = [[getattr(config, name) for name in setting_names] for config in configs]
    return [values.index(value) for value in values]


def _clicks_per_run(
    search: DataFrame, configs: Sequence[AttributionConfig]
) -> DataFrame:
    """Compute weighted clicks per run, classifying queries once per distinct rule set before exploding by run."""
    base = configs[0]
    intent_runs = _first_equivalent_runs(configs, _INTENT_SETTINGS)
    intents = {
        f"intent_{run}": intent_of(F.col("query"), configs[run])
        for run in set(intent_runs)
    }
    classified = search_buckets(search, base.by_day()).withColumns(intents)
    intent = _select_by_run([F.col(f"intent_{run}") for run in intent_runs])
    per_run = _explode_runs(classified, configs).withColumn("intent", intent)
    if "data_date" not in base.signals:
        per_run = sum_clicks(per_run, ["run", "intent", *base.signals])
    weight = _select_by_run(
        [intent_weight(F.col("intent"), config.weights) for config in configs]
    )
    return per_run.withColumn("weighted_clicks", F.col("clicks") * weight)


def _outcomes_per_run(
    events: DataFrame, configs: Sequence[AttributionConfig], countries: DataFrame | None
) -> DataFrame:
    """Build outcome buckets per run, shuffling sessions once with a set of aggregate columns per window.

    Runs with the same window and conversion events share their outcomes.
    """
    outcome_runs = _first_equivalent_runs(configs, ["window", "conversion_events"])
    window_runs = _first_equivalent_runs(configs, ["window"])
    distinct_runs = sorted(set(outcome_runs))
    metrics: dict[str, Column] = {}
    for run in distinct_runs:
        metrics |= sessions.conversion_metrics(
            configs[run].conversion_events, f"_{run}"
        )
    full_window = DateWindow.covering(config.window for config in configs)
    fragments = sessions.event_fragments(
        events, configs[0], full_window, day=F.col("data_date"), **metrics
    )
    attribute_cols = [
        name for name in fragments.columns if name.startswith(("earliest_", "any_"))
    ]

    def aggregate_in_window(run: int, name: str) -> Column:
        return sessions.merge_aggregate(
            name, F.when(in_window(configs[run].window, "day"), F.col(name))
        )

    def build_struct(run: int) -> Column:
        attribute_aggs = (
            aggregate_in_window(window_runs[run], name).alias(name)
            for name in attribute_cols
        )
        metric_aggs = (
            aggregate_in_window(run, f"{name}_{run}").alias(name)
            for name in ("conversions", "revenue")
        )
        return F.struct(F.lit(run).alias("counted_as"), *attribute_aggs, *metric_aggs)

    merged = fragments.groupBy(*sessions.SESSION_KEY).agg(
        F.array(*map(build_struct, distinct_runs)).alias("per_run")
    )
    # A session outside a run's window has no landing page for that run, so it contributes to no bucket.
    resolved = sessions.resolve_sessions(
        merged.select(*sessions.SESSION_KEY, F.inline("per_run"))
    )
    outcomes = sessions.outcome_buckets(
        resolved, configs[0], countries, scope=["counted_as"]
    )
    exploded = outcomes.select(
        "*", F.posexplode(F.lit(outcome_runs)).alias("run", "like")
    )
    return exploded.filter(F.col("like") == F.col("counted_as")).drop(
        "like", "counted_as"
    )


def period_over_period(
    search: DataFrame,
    events: DataFrame,
    config: AttributionConfig,
    countries: DataFrame | None = None,
) -> DataFrame:
    """Compare each query's clicks and revenue with the previous window, flagging new and lost queries."""
    previous_config = replace(
        config, run_date=config.run_date - timedelta(days=config.window_days)
    )
    both_periods = attribute_runs(
        search, events, {True: config, False: previous_config}, "current", countries
    )
    is_current = F.col("current")
    status = (
        F.when(F.bool_and(is_current), "new")
        .when(F.bool_or(is_current), "both")
        .otherwise("lost")
    )
    return (
        both_periods.groupBy("query", "intent")
        .agg(
            status.alias("status"),
            total("clicks", is_current).alias("clicks"),
            total("clicks", ~is_current).alias("previous_clicks"),
            rounded_total("att_revenue", is_current).alias("att_revenue"),
            rounded_total("att_revenue", ~is_current).alias("previous_revenue"),
        )
        .withColumn(
            "revenue_change", to_cents(F.col("att_revenue") - F.col("previous_revenue"))
        )
        .withColumn(
            "revenue_growth", F.try_divide("revenue_change", "previous_revenue")
        )
    )
