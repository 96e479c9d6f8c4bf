"""Audit for known configuration issues in a single job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig
from clickworth.diagnostics.matching import (
    LOW_JOIN_RATE,
    count_url_mismatches,
    join_rate,
)
from clickworth.functions.measures import rounded_total
from clickworth.operators.events import dated_events, is_conversion
from clickworth.operators.sessions import is_organic, outcome_buckets
from clickworth.plans.attribution import Attribution, window_buckets, window_sessions
from clickworth.reports.patterns import missed_brand_variants
from clickworth.sources.scratch import materialize

# Maps each check to the SQL predicate that flags it for a config change. Predicates may reference any audit metric.
_FLAG_CONDITIONS = {
    "unseen_conversion_events": "unseen_conversion_events > 0",
    "missed_brand_variants": "missed_brand_variants > 0",
    "attributed_revenue": "attributed_revenue = 0",
    "join_rate": f"join_rate < {LOW_JOIN_RATE}",
    "url_mismatches": f"url_mismatches > 0 AND join_rate < {LOW_JOIN_RATE}",
    "low_confidence_share": "low_confidence_share = 1",
    "excluded_organic_sessions": "excluded_organic_sessions > 0",
}


def tuning_audit(
    search: DataFrame,
    events: DataFrame,
    config: AttributionConfig,
    countries: DataFrame | None = None,
) -> DataFrame:
    """Return one row per check with its ``measured`` value and ``flagged`` status. Sessions are built only once."""
    is_organic_candidate = F.lower("medium").contains("organic") | is_organic(config)
    sessions = window_sessions(events, config).filter(
        F.isnotnull("landing_page") & is_organic_candidate
    )
    sessions = materialize(sessions.drop("user_pseudo_id", "session_id"))
    outcomes = materialize(outcome_buckets(sessions, config, countries))
    attribution = Attribution(
        materialize(window_buckets(search, config)), outcomes, config
    )

    conversions = dated_events(events, config, config.window).filter(
        is_conversion(config)
    )
    missing_event_count = len(config.conversion_events) - F.count_distinct("event_name")
    low_share = F.try_divide(
        F.count_if(F.col("confidence") == "LOW"), F.count("*")
    ).alias("low_confidence_share")
    metric_dfs = [
        conversions.agg(missing_event_count.alias("unseen_conversion_events")),
        missed_brand_variants(attribution.pairs, config).agg(
            F.count("*").alias("missed_brand_variants")
        ),
        attribution.table.agg(
            rounded_total("att_revenue").alias("attributed_revenue"), low_share
        ),
        join_rate(attribution.buckets, outcomes, config)
        .filter("level = 'all'")
        .select(F.col("rate").alias("join_rate")),
        count_url_mismatches(attribution.buckets, outcomes).toDF("url_mismatches"),
        sessions.agg(
            F.count_if(~is_organic(config)).alias("excluded_organic_sessions")
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    metrics = combined.agg(
        *(F.max(check).cast("double").alias(check) for check in _FLAG_CONDITIONS)
    )
    stack_args = ", ".join(
        f"'{check}', {check}, ({cond}) IS TRUE"
        for check, cond in _FLAG_CONDITIONS.items()
    )
    return metrics.selectExpr(
        f"stack({len(_FLAG_CONDITIONS)}, {stack_args}) AS (check_name, measured, flagged)"
    )
