"""Poisson bootstrap confidence intervals for each row's attributed revenue."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig
from clickworth.functions.measures import combine_revenue, to_cents
from clickworth.operators import allocation
from clickworth.operators.search import with_kept_flag
from clickworth.operators.sessions import organic_sessions, outcome_buckets
from clickworth.operators.skew import salted_join
from clickworth.plans.attribution import Attribution, window_buckets, window_sessions
from clickworth.sources.scratch import materialize

# Number of resamples packed into one row as columns. This shuffles the long string keys far less often than one row
# per resample would, and keeps rows narrow enough for codegen.
_RESAMPLES_PER_BLOCK = 20
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)


def revenue_intervals(
    search: DataFrame,
    events: DataFrame,
    config: AttributionConfig,
    countries: DataFrame | None = None,
    resamples: int = 400,
    coverage: float = 0.9,
    seed: int = 0,
) -> DataFrame:
    """Return each attributed row with a bootstrap revenue interval at confidence level ``coverage``.

    Each resample gives every organic session a Poisson(1) weight, then repeats allocation and rescaling with clicks
    held fixed. Weights are derived from a hash of the session and the seed, so the result is deterministic.
    """
    sessions = materialize(organic_sessions(window_sessions(events, config), config))
    outcomes = materialize(outcome_buckets(sessions, config, countries))
    attribution = Attribution(window_buckets(search, config), outcomes, config)
    # Materialize the allocations because both the attribution table and the resamples use them.
    attribution.allocations = materialize(attribution.allocations)
    num_blocks = math.ceil(resamples / _RESAMPLES_PER_BLOCK)
    resampled = _resampled_revenue(
        attribution, _resampled_outcomes(sessions, config, countries, num_blocks, seed)
    )
    sorted_revenues = resampled.groupBy("query", "page").agg(
        F.sort_array(F.flatten(F.collect_list("lanes"))).alias("revenues")
    )

    tail_rank = max(1, round(num_blocks * _RESAMPLES_PER_BLOCK * (1 - coverage) / 2))
    low, high = (
        to_cents(F.zeroifnull(F.element_at("revenues", sign * tail_rank)))
        for sign in (1, -1)
    )
    return attribution.table.join(sorted_revenues, ["query", "page"], "left").select(
        "query",
        "page",
        "att_revenue",
        "confidence",
        low.alias("revenue_low"),
        high.alias("revenue_high"),
    )


def _poisson_count(resample_index: int) -> Column:
    """Sample Poisson(1) by inverting its CDF at a uniform 64-bit hash of ``draw`` and the resample index."""
    thresholds = (round((2 * cumulative - 1) * 2**63) for cumulative in _POISSON_CDF)
    when_clauses = " ".join(
        f"WHEN xxhash64(draw, {resample_index}) < {threshold} THEN {count}"
        for count, threshold in enumerate(thresholds)
    )
    return F.expr(f"CASE {when_clauses} ELSE {len(_POISSON_CDF)} END")


def _resampled_outcomes(
    sessions: DataFrame,
    config: AttributionConfig,
    countries: DataFrame | None,
    num_blocks: int,
    seed: int,
) -> DataFrame:
    """Aggregate outcomes per bucket and block, with resamples as columns. Skip sessions that cannot affect revenue."""
    metrics = ["revenue", "conversions"] if config.value_per_conversion else ["revenue"]
    session_hash = F.xxhash64(
        F.lit(seed), "session_id", "user_pseudo_id", F.isnull("user_pseudo_id"), "block"
    )
    weighted_metrics = {
        f"{metric}_{i}": _poisson_count(i) * F.col(metric)
        for metric in metrics
        for i in range(_RESAMPLES_PER_BLOCK)
    }
    resampled = (
        sessions.filter(" OR ".join(f"{metric} != 0" for metric in metrics))
        .withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(num_blocks))))
        .withColumn("draw", session_hash)
        .withColumns(weighted_metrics)
    )
    return materialize(
        outcome_buckets(
            resampled, config, countries, ["block"], list(weighted_metrics)
        ).drop("sessions")
    )


def _resampled_revenue(attribution: Attribution, outcomes: DataFrame) -> DataFrame:
    """Return each resample's attributed revenue in the array ``lanes``, per retained query-page pair and block."""
    config = attribution.config
    signals = list(attribution.config.signals)
    metrics = tuple(
        name for name in outcomes.columns if name not in ("block", *signals)
    )
    converting_allocations = with_kept_flag(attribution.allocations, config).filter(
        "kept AND raw_conversions > 0"
    )
    shares = materialize(converting_allocations.select("query", *signals, "share"))
    pairs = materialize(
        salted_join(shares, outcomes, signals, ["query"], "inner")
        .groupBy("block", "query", "page")
        .agg(*(F.expr(f"sum(share * {name}) AS raw_{name}") for name in metrics))
    )

    def compute_revenue(resample_index: int) -> Column:
        value = config.value_per_conversion
        imputed = (
            F.col(f"att_conversions_{resample_index}") * value if value else F.lit(0.0)
        )
        return F.zeroifnull(
            combine_revenue(
                F.col(f"att_revenue_{resample_index}"), imputed, config.revenue_policy
            )
        )

    rescaled = allocation.renormalize_pages(
        pairs, outcomes, allocation.AllocationSpec(config.signals, ("block",), metrics)
    )
    return rescaled.select(
        "query",
        "page",
        F.array(*map(compute_revenue, range(_RESAMPLES_PER_BLOCK))).alias("lanes"),
    )
