"""Diagnostics that show where clicks and revenue are dropped in the attribution pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig
from clickworth.functions.dates import in_window
from clickworth.functions.measures import total
from clickworth.operators.search import (
    has_signals,
    has_visible_query,
    is_web_search,
    web_clicks,
    with_bucket_keys,
    with_kept_flag,
)
from clickworth.operators.sessions import (
    event_fragments,
    is_organic,
    merge_fragments,
    resolve_sessions,
    with_country_code,
)
from clickworth.operators.summaries import share_of_total, add_placeholder_rows

CLICK_STAGES = (
    "not_web",
    "hidden_query",
    "null_key",
    "below_threshold",
    "kept_unmatched",
    "kept_matched",
)
REVENUE_STAGES = (
    "no_session_id",
    "not_organic",
    "no_landing_page",
    "no_kept_query",
    "unmatched_bucket",
    "matched",
)


def click_loss_funnel(
    search: DataFrame, outcomes: DataFrame, config: AttributionConfig
) -> DataFrame:
    """Aggregate clicks in the window by each row's first matching stage in ``CLICK_STAGES``."""
    join_keys = list(config.signals)
    agg_exprs = total("row_count").alias("row_count"), total("clicks").alias("clicks")
    early_stage = (
        F.when(~is_web_search(config), "not_web")
        .when(~has_visible_query(), "hidden_query")
        .when(~has_signals(join_keys), "null_key")
    )
    clicks = with_bucket_keys(
        search.filter(in_window(config.window) & (F.col("clicks") > 0)), config
    )
    labeled = clicks.withColumns({"lost_early": early_stage, "row_count": F.lit(1)})
    # Null the keys of already classified rows so partial aggregation collapses them to three rows before the shuffle.
    group_keys = (
        F.when(F.isnull("lost_early"), F.col(key)).alias(key)
        for key in ("query", *join_keys)
    )
    flagged = with_kept_flag(
        labeled.groupBy("lost_early", *group_keys).agg(*agg_exprs), config
    )
    buckets = flagged.groupBy("lost_early", "kept", *join_keys).agg(*agg_exprs)
    late_stage = F.when(~F.col("kept"), "below_threshold").when(
        F.isnull("sessions"), "kept_unmatched"
    )
    stages = buckets.join(
        outcomes.select(*join_keys, "sessions"), join_keys, "left"
    ).select(
        F.coalesce("lost_early", late_stage, F.lit("kept_matched")).alias("stage"),
        "row_count",
        "clicks",
    )
    funnel = (
        add_placeholder_rows(stages, "stage", CLICK_STAGES)
        .groupBy("stage")
        .agg(*agg_exprs)
    )
    return funnel.withColumn("clicks_share", share_of_total("clicks"))


def revenue_loss_funnel(
    buckets: DataFrame,
    events: DataFrame,
    config: AttributionConfig,
    countries: DataFrame | None = None,
) -> DataFrame:
    """Aggregate conversions and revenue in the window by the first matching stage in ``REVENUE_STAGES``."""
    join_keys = list(config.signals)
    agg_exprs = total("conversions").alias("conversions"), total("revenue").alias(
        "revenue"
    )
    early_stage = (
        F.when(F.isnull("session_id"), "no_session_id")
        .when(~is_organic(config), "not_organic")
        .when(F.isnull("page"), "no_landing_page")
    )
    sessions = resolve_sessions(
        merge_fragments(event_fragments(events, config, config.window, need_id=False))
    )
    converted_sessions = sessions.filter("conversions > 0").withColumnRenamed(
        "landing_page", "page"
    )
    if "country" in join_keys:
        converted_sessions = with_country_code(converted_sessions, countries)
    eligible = (
        with_kept_flag(buckets.filter(has_signals(join_keys)), config)
        .filter("kept")
        .select(*join_keys, "kept")
    )
    bucket_totals = (
        converted_sessions.select(
            early_stage.alias("lost_early"), *join_keys, "conversions", "revenue"
        )
        .unionByName(eligible, allowMissingColumns=True)
        .groupBy("lost_early", *join_keys)
        .agg(*agg_exprs, F.count("kept").alias("kept_queries"))
    )
    page_query_count = F.sum("kept_queries").over(Window.partitionBy("page"))
    late_stage = F.when(page_query_count == 0, "no_kept_query").when(
        F.col("kept_queries") == 0, "unmatched_bucket"
    )
    stage = F.coalesce("lost_early", late_stage, F.lit("matched"))
    stages = bucket_totals.select(stage.alias("stage"), "conversions", "revenue")
    funnel = (
        add_placeholder_rows(stages, "stage", REVENUE_STAGES)
        .groupBy("stage")
        .agg(*agg_exprs)
    )
    return funnel.withColumn("revenue_share", share_of_total("revenue"))


def hidden_query_revenue(
    search: DataFrame, outcomes: DataFrame, config: AttributionConfig
) -> DataFrame:
    """Split each page's revenue into kept, long-tail, anonymized and unmatched segments.

    Matched revenue is allocated by unweighted click share. Rescaling attributes all four segments to the kept
    queries, so this shows how much of their attributed revenue comes from the other three.
    """
    join_keys = list(config.signals)
    clicks = with_bucket_keys(
        web_clicks(search.filter(in_window(config.window)), config), config
    )
    buckets = (
        clicks.filter(has_signals(join_keys))
        .groupBy("query", *join_keys)
        .agg(F.sum("clicks").alias("clicks"))
    )
    is_visible = has_visible_query()
    segments = {
        "kept": is_visible & F.col("kept"),
        "long_tail": is_visible & ~F.col("kept"),
        "hidden": ~is_visible,
    }
    click_shares = (
        with_kept_flag(buckets, config)
        .groupBy(*join_keys)
        .agg(
            *(
                (total("clicks", cond) / F.sum("clicks")).alias(f"{name}_share")
                for name, cond in segments.items()
            )
        )
    )
    return (
        outcomes.join(click_shares, join_keys, "left")
        .groupBy("page")
        .agg(
            total("revenue").alias("total_revenue"),
            *(
                total(F.col("revenue") * F.col(f"{name}_share")).alias(
                    f"{name}_revenue"
                )
                for name in segments
            ),
            total("revenue", F.isnull("kept_share")).alias("unmatched_revenue"),
        )
    )
