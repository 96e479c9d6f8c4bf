"""Reporting queries for totals, rankings and patterns in the attribution table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickworth.config import AttributionConfig
from clickworth.jobs.report import UNUSUAL_SPLITS
from clickworth.plans.attribution import eligible_pairs
from clickworth.presets import COBALT_WREN
from clickworth.queries.shared import QueryInputs, open_store
from clickworth.reports import keywords, patterns, totals
from clickworth.sources.scratch import materialize


def headline_totals(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return total clicks, sessions, conversions and revenue, and the branded share of each."""
    return totals.headline_totals(QueryInputs(spark, folder, config).run().table)


def intent_split(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return each intent's share of clicks, sessions, conversions and revenue."""
    return totals.intent_split(QueryInputs(spark, folder, config).run().table)


def confidence_split(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Break down each intent's revenue by HIGH, MEDIUM and LOW confidence."""
    return totals.confidence_split(QueryInputs(spark, folder, config).run().table)


def daily_intent_trend(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Aggregate attributed outcomes by day, device and intent. Totals reconcile with the attribution table."""
    return totals.daily_intent_trend(QueryInputs(spark, folder, config).run())


def content_section_rollup(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Roll up attributed revenue per site section, per host and overall."""
    return totals.content_section_rollup(QueryInputs(spark, folder, config).run().table)


def top_keywords(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return the 20 highest-value rows of the attribution table."""
    return keywords.top_keywords(QueryInputs(spark, folder, config).run().table)


def high_confidence_drivers(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return the top three HIGH-confidence rows by revenue."""
    return keywords.high_confidence_drivers(
        QueryInputs(spark, folder, config).run().table
    )


def keyword_revenue(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Rank queries by total revenue across landing pages, and include each query's top page."""
    return keywords.keyword_revenue(QueryInputs(spark, folder, config).run().table)


def top_keywords_per_page(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return the three top-converting queries for each page."""
    return keywords.top_keywords_per_page(
        QueryInputs(spark, folder, config).run().table
    )


def revenue_per_click(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return each row's revenue per click and the number of branded rows it outperforms."""
    return keywords.revenue_per_click(QueryInputs(spark, folder, config).run().table)


def zero_conversion_pages(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return pages with high-confidence search traffic but no attributed conversions."""
    attribution = QueryInputs(spark, folder, config).run()
    return patterns.zero_conversion_pages(attribution.table, attribution.outcomes)


def crowded_pages(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return pages with so many candidate queries that every row has LOW confidence."""
    return patterns.crowded_pages(QueryInputs(spark, folder, config).run().table)


def missed_brand_variants(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Find likely missing brand terms: informational queries that outrank branded queries on a home page."""
    return patterns.missed_brand_variants(
        eligible_pairs(QueryInputs(spark, folder, config).buckets(), config), config
    )


def unusual_intent_splits(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
    factor: float = patterns.UNUSUAL_LIFT,
) -> DataFrame:
    """Return each intent's lift (revenue share relative to click share), overall and per site, and store outliers."""
    lifts_df = materialize(
        patterns.intent_lifts(QueryInputs(spark, folder, config).run().table, factor)
    )
    store = open_store(spark, output)
    store.replace(UNUSUAL_SPLITS, patterns.filter_unusual_lifts(lifts_df))
    store.commit()
    return lifts_df
