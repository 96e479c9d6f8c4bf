"""What-if analyses of an attribution run. Each computes all its scenarios in a single scan of the exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworth.config import CONVERSION_EVENTS, INTENTS, AttributionConfig
from clickworth.functions.measures import (
    DECIMALS,
    combine_revenue,
    rounded_total,
    round_half_away,
    to_cents,
    total,
)
from clickworth.functions.text import intent_of, intent_weight
from clickworth.operators import allocation
from clickworth.operators.allocation import METRICS, AllocationSpec
from clickworth.operators.search import has_signals
from clickworth.operators.sessions import conversion_metrics, outcome_buckets
from clickworth.operators.skew import salted_join_groups, salt_mask
from clickworth.operators.summaries import add_placeholder_rows
from clickworth.plans.attribution import (
    Attribution,
    weighted_buckets,
    window_buckets,
    window_sessions,
)
from clickworth.sources.scratch import materialize

# The standard conversion events, plus those of a typical subscription product.
GOALS = (*CONVERSION_EVENTS, "trial_start", "subscription_purchase", "signup")
THRESHOLDS = (1, 2, 5, 10, 25)


def _rescale(
    weighted: DataFrame,
    outcomes: DataFrame,
    config: AttributionConfig,
    spec: AllocationSpec,
) -> DataFrame:
    allocations = allocation.allocate_outcomes(weighted, outcomes, spec)
    pairs = materialize(
        allocation.query_page_rollup(allocations, config.min_clicks, spec)
    )
    return allocation.renormalize_pages(pairs, outcomes, spec)


def _explode_scenarios(
    df: DataFrame, scenarios: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Explode each row into one row per scenario, adding or replacing that scenario's columns."""
    structs = (
        F.struct(*(column.alias(name) for name, column in scenario.items()))
        for scenario in scenarios
    )
    return df.select(
        *(name for name in df.columns if name not in scenarios[0]),
        F.inline(F.array(*structs)),
    )


def lead_value_attribution(run: Attribution) -> DataFrame:
    """Return measured and imputed revenue alongside the result of each revenue policy."""
    measured = F.col("measured_revenue")
    imputed = F.col("imputed_revenue")
    revenues = {
        "measured_revenue": measured,
        "imputed_revenue": imputed,
        "att_revenue": combine_revenue(measured, imputed, "floor"),
        "fallback_revenue": combine_revenue(measured, imputed, "fallback"),
        "strict_revenue": combine_revenue(measured, imputed, "strict"),
    }
    attributed = allocation.finalize_attribution(
        run.rescaled, run.config, "measured_revenue", "imputed_revenue"
    )
    return attributed.select(
        "query",
        "page",
        "clicks",
        "att_conversions",
        *(to_cents(value).alias(name) for name, value in revenues.items()),
    )


def goal_attribution(
    search: DataFrame,
    events: DataFrame,
    config: AttributionConfig,
    countries: DataFrame | None = None,
    goals: Sequence[str] = GOALS,
) -> DataFrame:
    """Attribute each goal as if it were the only conversion event, keeping pairs with attributed conversions."""
    metrics: dict[str, Column] = {}
    for index, goal in enumerate(goals):
        metrics |= conversion_metrics([goal], f"_{index}")
    sessions = window_sessions(events, config, **metrics)
    outcomes = materialize(
        outcome_buckets(sessions, config, countries, tallies=list(metrics))
    )
    weighted = weighted_buckets(window_buckets(search, config), config)
    rescaled = _rescale(
        weighted,
        outcomes,
        config,
        AllocationSpec(config.signals, metrics=("sessions", *metrics)),
    )
    scenarios = [
        {
            "event_name": F.lit(goal),
            "att_conversions": F.col(f"att_conversions_{index}"),
            "att_revenue": F.col(f"att_revenue_{index}"),
        }
        for index, goal in enumerate(goals)
    ]
    converting_pairs = _explode_scenarios(rescaled, scenarios).filter(
        "att_conversions > 0"
    )
    return allocation.finalize_attribution(converting_pairs, config, "event_name").drop(
        "att_sessions", "candidates_on_page", "avg_competitors_per_bucket"
    )


def brand_tier_impact(run: Attribution) -> DataFrame:
    """Aggregate by intent for each brand matching tier: terms only, terms and tokens, and both with negative terms."""
    config = run.config
    tiers = {
        "terms": replace(config, brand_tokens=(), brand_negative_terms=()),
        "terms_tokens": replace(config, brand_negative_terms=()),
        "all": config,
    }
    intents = {
        name: intent_of(F.col("query"), tier_config)
        for name, tier_config in tiers.items()
    }
    weighted = run.weighted.withColumns(
        {
            f"weighted_clicks_{name}": F.col("clicks")
            * intent_weight(intents[name], config.weights)
            for name in tiers
        }
    )
    spec = replace(run.layout, weightings=tuple(f"_{name}" for name in tiers))
    scenarios = [
        {
            "tiers": F.lit(name),
            "intent": intents[name],
            **{f"att_{m}": F.col(f"att_{m}_{name}") for m in METRICS},
        }
        for name in tiers
    ]
    rescaled = _explode_scenarios(
        _rescale(weighted, run.outcomes, config, spec), scenarios
    )
    return (
        allocation.finalize_attribution(rescaled, config, "tiers")
        .groupBy("tiers", "intent")
        .agg(
            F.count("*").alias("pairs"),
            F.count_distinct("query").alias("queries"),
            total("clicks").alias("clicks"),
            rounded_total("att_conversions").alias("att_conversions"),
            rounded_total("att_revenue").alias("att_revenue"),
        )
    )


def weight_sensitivity(run: Attribution) -> DataFrame:
    """Halve and double each intent weight in turn, returning each pair's revenue range and most influential intent."""
    config = run.config
    variants = {
        f"_{intent}_{change}": F.expr(
            f"weighted_clicks * IF(intent = '{intent}', {factor}D, 1D)"
        )
        for intent in INTENTS
        for change, factor in (("halved", 0.5), ("doubled", 2.0))
    }
    weighted = run.weighted.withColumns(
        {f"weighted_clicks{suffix}": clicks for suffix, clicks in variants.items()}
    )
    spec = replace(
        run.layout, metrics=("conversions", "revenue"), weightings=("", *variants)
    )

    def compute_revenue(suffix: str) -> Column:
        imputed = F.col(f"att_conversions{suffix}") * config.value_per_conversion
        return to_cents(
            combine_revenue(
                F.col(f"att_revenue{suffix}"), imputed, config.revenue_policy
            )
        )

    def build_sensitivity_sort_key(intent: str) -> Column:
        delta = F.expr(
            f"round(abs(nvl(att_revenue_{intent}_doubled, 0) - nvl(att_revenue_{intent}_halved, 0)), 2)"
        )
        return F.when(
            delta > 0, F.struct((-delta).alias("rank"), F.lit(intent).alias("intent"))
        )

    revenues = {
        f"att_revenue{suffix}": compute_revenue(suffix) for suffix in spec.weightings
    }
    return (
        _rescale(weighted, run.outcomes, config, spec)
        .withColumns(revenues)
        .select(
            "query",
            "page",
            "intent",
            "att_revenue",
            F.least(*revenues).alias("min_revenue"),
            F.greatest(*revenues).alias("max_revenue"),
            F.least(*map(build_sensitivity_sort_key, INTENTS))["intent"].alias(
                "deciding_intent"
            ),
        )
    )


def signal_comparison(run: Attribution) -> DataFrame:
    """Compute attribution for every signal subset that includes ``page``, labeled in the ``signals`` column."""
    optional_signals = [signal for signal in run.config.signals if signal != "page"]
    subsets = [
        subset
        for size in range(len(optional_signals) + 1)
        for subset in combinations(optional_signals, size)
    ]
    # Exclude a signal by replacing it with the same constant in both the search and outcome buckets.
    constants = {
        signal: F.lit(run.config.window.end if signal == "data_date" else "")
        for signal in optional_signals
    }
    scenarios = [
        {
            "signals": F.lit("_".join(["page", *subset]).replace("data_date", "date")),
            **{
                signal: F.col(signal) if signal in subset else constants[signal]
                for signal in optional_signals
            },
        }
        for subset in subsets
    ]
    spec = replace(run.layout, scope=("signals",))

    def aggregate_by_scenario(
        df: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
    ) -> DataFrame:
        grouped = _explode_scenarios(df, scenarios).groupBy(*spec.bucket, *group_cols)
        return grouped.agg(*(F.sum(name).alias(name) for name in sum_cols))

    valid_buckets = run.weighted.filter(has_signals(run.config.signals))
    weighted = materialize(
        aggregate_by_scenario(
            valid_buckets, ["query", "intent"], ["clicks", "weighted_clicks"]
        )
    )
    rescaled = _rescale(
        weighted, aggregate_by_scenario(run.outcomes, [], METRICS), run.config, spec
    )
    return allocation.finalize_attribution(rescaled, run.config, "signals").drop(
        "intent", "candidates_on_page", "confidence"
    )


def min_clicks_sweep(
    run: Attribution, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Summarize coverage, revenue and confidence at each click threshold. Only rescaling is repeated per threshold."""
    thresholds = sorted(set(thresholds))
    threshold_col = F.explode(F.lit(thresholds).cast("array<bigint>"))
    pairs = materialize(
        allocation.query_page_rollup(run.allocations, thresholds[0], run.layout)
    )
    eligible_pairs = pairs.withColumn("min_clicks", threshold_col).filter(
        "clicks >= min_clicks"
    )
    spec = replace(run.layout, scope=("min_clicks",))
    rescaled = allocation.renormalize_pages(
        eligible_pairs, run.outcomes.withColumn("min_clicks", threshold_col), spec
    )
    confidence = F.col("confidence")
    return (
        add_placeholder_rows(
            allocation.finalize_attribution(rescaled, run.config, "min_clicks"),
            "min_clicks",
            thresholds,
        )
        .groupBy("min_clicks")
        .agg(
            F.count("query").alias("pairs"),
            F.count_distinct("page").alias("pages"),
            total("clicks").alias("clicks"),
            rounded_total("att_revenue").alias("att_revenue"),
            *(
                F.count_if(confidence == level).alias(f"{level.lower()}_rows")
                for level in ("HIGH", "MEDIUM", "LOW")
            ),
            rounded_total("att_revenue", confidence == "HIGH").alias("high_revenue"),
        )
    )


def uniform_baseline_comparison(run: Attribution) -> DataFrame:
    """Compare attribution with a baseline that splits page totals by click share, ignoring intent, date and device."""
    attributed = allocation.finalize_attribution(
        run.rescaled, run.config, "total_conversions", "total_revenue"
    )
    page_totals = run.pairs.groupBy("page").agg(
        F.sum("clicks").alias("page_clicks"), salt_mask("query")
    )
    share = F.col("clicks") / F.col("page_clicks")
    uniform_revenue = to_cents(share * F.col("total_revenue"))
    return salted_join_groups(attributed, page_totals, ["page"], ["query"]).select(
        "query",
        "page",
        "intent",
        "clicks",
        "att_conversions",
        "att_revenue",
        round_half_away(
            share * F.col("total_conversions"), DECIMALS["att_conversions"]
        ).alias("uniform_conversions"),
        uniform_revenue.alias("uniform_revenue"),
        to_cents(F.zeroifnull("att_revenue") - uniform_revenue).alias("revenue_shift"),
    )
