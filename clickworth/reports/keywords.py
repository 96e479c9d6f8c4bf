"""Rankings of search queries by attributed value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickworth.functions.measures import to_cents
from clickworth.operators.ranking import (
    value_sort_order,
    top_n_rows,
    with_global_row_number,
    with_exclusive_prefix_sum,
)
from clickworth.operators.skew import salted_join_groups, salt_mask
from clickworth.reports.totals import METRIC_COLUMNS, metric_totals
from clickworth.sources.scratch import materialize


def top_keywords(
    attribution: DataFrame, n: int = 20, by: Sequence[str] = ("query", "page")
) -> DataFrame:
    """Return the top ``n`` rows by value with their ``position``. ``by=("query",)`` aggregates across pages first."""
    if "page" not in by:
        attribution = attribution.groupBy(*by, "intent").agg(*metric_totals())
    return top_n_rows(attribution, value_sort_order(*by), n)


def high_confidence_drivers(attribution: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` HIGH-confidence rows by value."""
    return top_keywords(attribution.filter("confidence = 'HIGH'"), n).drop(
        "avg_competitors_per_bucket", "confidence"
    )


def keyword_revenue(attribution: DataFrame) -> DataFrame:
    """Return each query's totals across pages, its best page and its global rank."""
    sort_keys = (
        f"{name} IS NULL, -{name}"
        for name in ("att_revenue", "att_conversions", "att_sessions")
    )
    best_page = F.expr(f"min(struct({', '.join(sort_keys)}, page)).page")
    query_totals = attribution.groupBy("query", "intent").agg(
        F.count("*").alias("pages"), best_page.alias("best_page"), *metric_totals()
    )
    ranked = with_global_row_number(query_totals, value_sort_order("query"))
    return ranked.select(
        "query", "position", "intent", "pages", "best_page", *METRIC_COLUMNS.values()
    )


def top_keywords_per_page(attribution: DataFrame, n: int = 3) -> DataFrame:
    """Return each page's top ``n`` queries by conversions, with their share of the page's conversions."""
    converting_pairs = materialize(attribution.filter("att_conversions > 0"))
    order = [
        *map(F.desc_nulls_last, ("att_conversions", "att_revenue", "clicks")),
        F.asc("query"),
    ]
    # Spark applies the row_number limit within each task before the shuffle, so skewed pages are not a bottleneck.
    ranked = converting_pairs.withColumn(
        "position", F.row_number().over(Window.partitionBy("page").orderBy(*order))
    )
    page_totals = converting_pairs.groupBy("page").agg(
        F.sum("att_conversions").alias("page_conversions")
    )
    return (
        ranked.filter(F.col("position") <= n)
        .join(page_totals, "page")
        .select(
            "page",
            F.col("position").cast("long"),
            "query",
            "intent",
            "clicks",
            "att_conversions",
            "att_revenue",
            (F.col("att_conversions") / F.col("page_conversions")).alias(
                "conversions_share"
            ),
            "confidence",
        )
    )


def revenue_per_click(attribution: DataFrame) -> DataFrame:
    """Compute each row's revenue per click and the number of branded rows with a lower rate.

    Avoids pairwise comparisons by counting branded rows per distinct rate and taking a prefix sum of the counts.
    """
    rate = to_cents(F.try_divide("att_revenue", "clicks")).alias("revenue_per_click")
    pairs = materialize(
        attribution.select(
            "query", "page", "intent", "clicks", "att_revenue", "confidence", rate
        )
    )
    counts_by_rate = (
        pairs.filter("revenue_per_click IS NOT NULL")
        .groupBy("revenue_per_click")
        .agg(
            F.count_if(F.col("intent") == "branded").alias("branded_rows"),
            salt_mask("query", "page"),
        )
    )
    prefix_sums = with_exclusive_prefix_sum(
        counts_by_rate,
        [F.asc("revenue_per_click")],
        F.col("branded_rows"),
        "branded_rows_beaten",
    )
    joined = salted_join_groups(
        pairs, prefix_sums, ["revenue_per_click"], ["query", "page"]
    )
    return joined.select(*pairs.columns, "branded_rows_beaten")
