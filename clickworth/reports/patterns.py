"""Diagnostic reports that flag anomalies in the attribution table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig, SettingsError
from clickworth.functions.measures import DECIMALS, rounded_total, round_half_away
from clickworth.functions.urls import host_of, is_home_page
from clickworth.operators.allocation import page_outcome_totals
from clickworth.operators.intent import brand_veto
from clickworth.operators.skew import salted_join_groups, salt_mask
from clickworth.reports.totals import metric_totals
from clickworth.sources.scratch import materialize

UNUSUAL_LIFT = 2.0


def zero_conversion_pages(attribution: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return pages with HIGH-confidence traffic but no attributed conversions.

    A positive ``analytics_conversions`` means the page does convert, but only in buckets without a retained query.
    """
    page_totals = attribution.groupBy("page").agg(
        F.count_if(F.col("confidence") == "HIGH").alias("high_rows"),
        *metric_totals("clicks", "att_sessions", "att_conversions"),
    )
    flagged = page_totals.filter("high_rows > 0 AND att_conversions = 0").join(
        page_outcome_totals(outcomes), "page", "left"
    )
    return flagged.select(
        "page",
        "high_rows",
        "clicks",
        "att_sessions",
        F.zeroifnull("total_conversions").alias("analytics_conversions"),
    )


def crowded_pages(attribution: DataFrame) -> DataFrame:
    """Return pages that have only LOW-confidence rows, with their share of total revenue and top query by clicks."""
    page_totals = materialize(
        attribution.groupBy("page", "candidates_on_page").agg(
            *metric_totals("clicks", "att_revenue"),
            F.expr("min(struct(-clicks, query)).query").alias("top_query"),
            F.bool_and(F.col("confidence") == "LOW").alias("crowded"),
        )
    )
    share = F.try_divide(
        "att_revenue", page_totals.agg(rounded_total("att_revenue")).scalar()
    )
    return page_totals.filter("crowded").select(
        "page",
        "candidates_on_page",
        "clicks",
        "att_revenue",
        share.alias("revenue_share"),
        "top_query",
    )


def missed_brand_variants(pairs: DataFrame, config: AttributionConfig) -> DataFrame:
    """Find informational queries with more home page clicks than a branded query, usually gaps in the brand list.

    Requires only ``query``, ``page``, ``intent`` and ``clicks``. Branded pairs are counted per distinct click count.
    Even a page with a billion clicks has fewer than 45,000 distinct counts, so the window partitions stay small.
    """
    on_home_page = is_home_page(F.col("page")) & F.col("intent").isin(
        "branded", "informational"
    )
    home_pairs = materialize(
        pairs.filter(on_home_page).select("query", "page", "intent", "clicks")
    )
    fewer_clicks_window = (
        Window.partitionBy("page")
        .orderBy("clicks")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    branded_counts = (
        home_pairs.groupBy("page", "clicks")
        .agg(
            F.count_if(F.col("intent") == "branded").alias("branded_pairs"),
            salt_mask("query"),
        )
        .withColumn(
            "branded_outranked", F.sum("branded_pairs").over(fewer_clicks_window)
        )
        .filter("branded_outranked > 0")
    )
    candidates = salted_join_groups(
        home_pairs.filter("intent = 'informational'"),
        branded_counts,
        ["page", "clicks"],
        ["query"],
        "inner",
    )
    return brand_veto(
        candidates.select("query", "page", "clicks", "branded_outranked"), config
    )


def intent_lifts(attribution: DataFrame, factor: float = UNUSUAL_LIFT) -> DataFrame:
    """Compute each intent's ``lift`` (revenue share divided by click share), overall and per host.

    ``flag`` is ``over`` if ``lift >= factor``, ``under`` if ``lift <= 1 / factor``, ``no_revenue`` if the lift is
    null, and ``usual`` otherwise.
    """
    if factor <= 1:
        raise SettingsError("the factor of an unusual lift must be above 1")
    with_level = attribution.withColumn("level", F.explode(F.lit(["all", "host"])))
    with_host = with_level.withColumn(
        "host", F.when(F.col("level") == "host", host_of(F.col("page")))
    )
    intent_totals = with_host.groupBy("level", "host", "intent").agg(
        *metric_totals("clicks", "att_revenue")
    )
    # Round so that offsetting revenues sum to exactly zero. Each window partition has at most one row per intent.
    site_window = Window.partitionBy("level", "host")
    shares = {
        "clicks_share": F.try_divide("clicks", F.sum("clicks").over(site_window)),
        "revenue_share": F.try_divide(
            "att_revenue",
            F.round(F.sum("att_revenue").over(site_window), DECIMALS["att_revenue"]),
        ),
    }
    lift = F.col("lift")
    flag = (
        F.when(lift.isNull(), "no_revenue")
        .when(lift >= factor, "over")
        .when(lift <= 1 / factor, "under")
    )
    return (
        intent_totals.withColumns(shares)
        .withColumn(
            "lift", round_half_away(F.try_divide("revenue_share", "clicks_share"), 4)
        )
        .withColumn("flag", flag.otherwise("usual"))
    )


def filter_unusual_lifts(lifts: DataFrame) -> DataFrame:
    """Return the ``intent_lifts`` rows flagged ``over`` or ``under``."""
    return lifts.filter(F.col("flag").isin("over", "under"))
