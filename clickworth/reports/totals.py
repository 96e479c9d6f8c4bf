"""Totals of the attribution table: overall, by intent, by confidence, by day and by site section."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickworth.functions.measures import rounded_total, total
from clickworth.functions.urls import host_and_section
from clickworth.operators.allocation import METRICS, page_outcome_totals
from clickworth.operators.search import with_kept_flag
from clickworth.operators.summaries import share_of_total, totals_by_level
from clickworth.plans.attribution import Attribution

# Maps each of the four headline metrics to its column in the attribution table.
METRIC_COLUMNS = {"clicks": "clicks", **{metric: f"att_{metric}" for metric in METRICS}}


def metric_totals(*columns: str) -> list[Column]:
    """Build rounded sum expressions for the given attribution columns, defaulting to all four metrics."""
    return [
        rounded_total(name).alias(name) for name in columns or METRIC_COLUMNS.values()
    ]


def headline_totals(attribution: DataFrame) -> DataFrame:
    """Return a single row with the pair count, the four metric totals and the branded share of each."""
    is_branded = F.col("intent") == "branded"
    shares = (
        F.try_divide(rounded_total(column, is_branded), rounded_total(column)).alias(
            f"branded_{metric}_share"
        )
        for metric, column in METRIC_COLUMNS.items()
    )
    return attribution.agg(F.count("*").alias("pairs"), *metric_totals(), *shares)


def intent_split(attribution: DataFrame) -> DataFrame:
    """Compute metric totals and shares by intent, showing where revenue share exceeds click share."""
    intent_totals = attribution.groupBy("intent").agg(
        F.count("*").alias("pairs"), *metric_totals()
    )
    return intent_totals.withColumns(
        {
            f"{metric}_share": share_of_total(column)
            for metric, column in METRIC_COLUMNS.items()
        }
    )


def confidence_split(attribution: DataFrame) -> DataFrame:
    """Compute totals by intent and confidence, with each group's share of its intent's revenue."""
    group_totals = attribution.groupBy("intent", "confidence").agg(
        F.count("*").alias("pairs"),
        F.count_distinct("page").alias("pages"),
        F.count_if(F.isnull("att_sessions")).alias("unmatched_pairs"),
        *metric_totals("clicks", "att_conversions", "att_revenue"),
    )
    return group_totals.withColumn(
        "revenue_share", share_of_total("att_revenue", "intent")
    )


def content_section_rollup(attribution: DataFrame) -> DataFrame:
    """Roll up totals by first path segment, by host and overall, with revenue per click at each level."""
    host, section = host_and_section(F.col("page"))
    rollup = totals_by_level(
        attribution.withColumns({"host": host, "section": section}),
        {"section": ["host", "section"], "host": ["host"]},
        F.count_distinct("page").alias("pages"),
        F.count_distinct("query").alias("queries"),
        total("clicks").alias("clicks"),
        total("clicks", F.col("intent") == "informational").alias(
            "informational_clicks"
        ),
        *metric_totals("att_conversions", "att_revenue"),
    )
    return rollup.withColumn("revenue_per_click", F.try_divide("att_revenue", "clicks"))


def daily_intent_trend(run: Attribution) -> DataFrame:
    """Aggregate retained pairs' outcomes by day, device and intent, using scale factors from the full date window."""
    group_keys = [
        *(signal for signal in run.config.signals if signal != "page"),
        "intent",
    ]
    sums = (
        F.sum(name).alias(name)
        for name in ("clicks", *(f"raw_{metric}" for metric in METRICS))
    )
    raw_totals = (
        with_kept_flag(run.allocations, run.config)
        .filter("kept")
        .groupBy("page", *group_keys)
        .agg(*sums)
    )
    # Queries are already aggregated, so even a skewed page has only one row per day, device and intent.
    page_window = Window.partitionBy("page")
    scaled_metrics = {
        f"att_{metric}": F.col(f"raw_{metric}")
        * F.try_divide(f"total_{metric}", F.sum(f"raw_{metric}").over(page_window))
        for metric in METRICS
    }
    return (
        raw_totals.join(page_outcome_totals(run.outcomes), "page", "left")
        .withColumns(scaled_metrics)
        .groupBy(*group_keys)
        .agg(*(total(name).alias(name) for name in ("clicks", *scaled_metrics)))
    )
