"""Freshness, completeness and join key consistency checks for the search and analytics exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig
from clickworth.functions.dates import in_window
from clickworth.functions.events import (
    parse_export_date,
    exported_within,
    get_event_param,
)
from clickworth.functions.measures import total
from clickworth.operators.search import has_visible_query, normalize_pages, web_clicks
from clickworth.operators.summaries import totals_by_level
from clickworth.sources.exports import latest_event_day, latest_search_day
from clickworth.sources.scratch import materialize


def _union_sources(search: DataFrame, analytics: DataFrame) -> DataFrame:
    return search.selectExpr("'search' AS source", "*").unionByName(
        analytics.selectExpr("'analytics' AS source", "*")
    )


def _parse_event_date() -> Column:
    """Parse ``event_date``, returning null if invalid. Apply after grouping to validate each distinct value once."""
    return F.when(exported_within(None), parse_export_date()).alias("data_date")


def source_freshness(
    spark: SparkSession,
    search_source: str,
    events_source: str,
    config: AttributionConfig,
) -> DataFrame:
    """Return each export's latest date, its lag behind the run date, and whether it reaches the end of the window.

    Date-partitioned sources are scanned newest first, so older partitions are only listed, not read.
    """
    dates = latest_search_day(spark, search_source), latest_event_day(
        spark, events_source
    )
    date_dfs = (
        spark.range(1, numPartitions=1).select(
            F.lit(day).cast("date").alias("latest_date")
        )
        for day in dates
    )
    return _union_sources(*date_dfs).withColumns(
        {
            "days_behind": F.datediff(F.lit(config.run_date), "latest_date").cast(
                "long"
            ),
            "reaches_window_end": F.coalesce(
                F.col("latest_date") >= config.window.end, F.lit(False)
            ),
        }
    )


def export_completeness(
    search: DataFrame, events: DataFrame, config: AttributionConfig
) -> DataFrame:
    """Count all rows and those that arrived after the configured lag, per export and date, including missing dates."""
    lag_days = F.datediff("load_date", "data_date").cast("long")
    load_counts = _union_sources(
        search.groupBy("data_date", "load_date").count(),
        events.groupBy("event_date", "load_date")
        .count()
        .select(_parse_event_date(), "load_date", "count"),
    )
    daily_counts = load_counts.groupBy("source", "data_date").agg(
        total("count").alias("row_count"),
        total("count", lag_days > config.lag_days).alias("late_rows"),
        F.max(lag_days).alias("max_lag_days"),
    )
    # Fill date gaps by exploding each date up to the day before the next one with data. Invalid dates are dropped.
    next_date = F.lead("data_date").over(
        Window.partitionBy("source").orderBy("data_date")
    )
    date_ranges = daily_counts.withColumn(
        "through", F.coalesce(F.date_sub(next_date, 1), "data_date")
    )
    has_data = F.col("day") == F.col("data_date")
    return date_ranges.withColumn(
        "day", F.explode(F.sequence("data_date", "through"))
    ).select(
        "source",
        F.col("day").alias("data_date"),
        *(
            F.when(has_data, F.col(name)).otherwise(0).alias(name)
            for name in ("row_count", "late_rows")
        ),
        F.when(has_data, F.col("late_rows") / F.col("row_count")).alias("late_share"),
        F.when(has_data, F.col("max_lag_days")).alias("max_lag_days"),
    )


def page_url_variants(
    search: DataFrame, events: DataFrame, config: AttributionConfig
) -> DataFrame:
    """Return each distinct raw URL per source with its normalized page join key and row count."""
    urls = _union_sources(
        search.select("url"),
        events.select(get_event_param("page_location", "string_value").alias("url")),
    )
    url_counts = (
        urls.filter("url IS NOT NULL")
        .groupBy("source", "url")
        .agg(F.count("*").alias("row_count"))
    )
    return normalize_pages(url_counts, repair=config.repair_urls).select(
        "source", "url", "page", "row_count"
    )


def anonymized_share(search: DataFrame, config: AttributionConfig) -> DataFrame:
    """Return the share of web clicks from anonymized queries, per page and overall."""
    clicks = normalize_pages(
        web_clicks(search.filter(in_window(config.window)), config),
        repair=config.repair_urls,
    )
    click_totals = totals_by_level(
        clicks,
        {"page": ["page"]},
        total("clicks").alias("clicks"),
        total("clicks", ~has_visible_query()).alias("hidden_clicks"),
    )
    return click_totals.withColumn(
        "hidden_share", F.try_divide("hidden_clicks", "clicks")
    )


def country_mapping_gaps(
    search: DataFrame, events: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return search codes and analytics names missing from the country lookup, with their row share per export."""
    observed = _union_sources(
        search.select(F.lower("country").alias("country")), events.select("geo.country")
    )
    country_counts = materialize(
        observed.groupBy("source", "country").agg(F.count("*").alias("row_count"))
    )
    lookup_keys = _union_sources(
        countries.select(F.lower("alpha3").alias("country")),
        countries.select(F.col("country_name").alias("country")),
    )
    source_totals = F.broadcast(
        country_counts.groupBy("source").agg(F.sum("row_count").alias("source_rows"))
    )
    return (
        country_counts.join(lookup_keys, ["source", "country"], "left_anti")
        .join(source_totals, "source")
        .selectExpr(
            "source", "country", "row_count", "row_count / source_rows AS row_share"
        )
    )
