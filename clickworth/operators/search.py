"""Aggregate the raw search export into clicks per query and bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig
from clickworth.functions.urls import page_key, relaxed_page


def is_web_search(config: AttributionConfig) -> Column:
    """Check whether the row matches the configured search type, ignoring case."""
    return F.upper("search_type") == config.search_type.upper()


def has_visible_query() -> Column:
    """Check that the search engine has not anonymized the query. Whitespace-only queries count as visible."""
    return F.col("query").isNotNull() & (F.col("query") != "")


def has_signals(signals: Sequence[str]) -> Column:
    """Check that all signals are non-null, as they form the join key between the search and event logs."""
    return F.expr(" AND ".join(f"{signal} IS NOT NULL" for signal in signals))


def web_clicks(search: DataFrame, config: AttributionConfig) -> DataFrame:
    """Filter to clicked web results, including those with anonymized queries."""
    return search.filter((F.col("clicks") > 0) & is_web_search(config))


def filter_web_clicks(search: DataFrame, config: AttributionConfig) -> DataFrame:
    """Filter to rows eligible for attribution: clicked web results with a visible query."""
    return web_clicks(search, config).filter(has_visible_query())


def normalize_pages(df: DataFrame, url: str = "url", repair: bool = False) -> DataFrame:
    """Add ``page``, the normalized URL used as a join key between the search and event logs."""
    page = page_key(F.col(url))
    return df.withColumn("page", relaxed_page(page) if repair else page)


def with_bucket_keys(search: DataFrame, config: AttributionConfig) -> DataFrame:
    """Normalize the query, page, device and country columns for matching."""
    lowercase_cols = {
        name: F.lower(name)
        for name in ("query", "device", "country")
        if name in search.columns
    }
    return normalize_pages(search, repair=config.repair_urls).withColumns(
        lowercase_cols
    )


def sum_clicks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum clicks and impressions by query and ``keys``."""
    return df.groupBy("query", *keys).agg(
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions")
    )


def search_buckets(search: DataFrame, config: AttributionConfig) -> DataFrame:
    """Sum web clicks and their impressions by visible query and bucket. Null signals group like any other value."""
    return sum_clicks(
        with_bucket_keys(filter_web_clicks(search, config), config), config.signals
    )


def with_kept_flag(buckets: DataFrame, config: AttributionConfig) -> DataFrame:
    """Add ``kept``, true if the query has at least ``min_clicks`` on the page. Expects one row per query and bucket.

    Even a popular query has only one row per day and device on a page, so the window partitions stay small.
    """
    return buckets.withColumn(
        "kept",
        F.sum("clicks").over(Window.partitionBy("query", "page")) >= config.min_clicks,
    )


def distinct_queries(df: DataFrame) -> DataFrame:
    """Return the visible queries, lowercased and deduplicated."""
    return (
        df.filter(has_visible_query())
        .select(F.lower("query").alias("query"))
        .distinct()
    )
