"""Diagnostic queries for export data quality, event tracking and configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickworth.config import AttributionConfig
from clickworth.diagnostics import (
    audit,
    exports,
    losses,
    matching,
    tracking,
    vocabulary,
)
from clickworth.presets import COBALT_WREN
from clickworth.queries import stages
from clickworth.queries.shared import QueryInputs
from clickworth.sources.exports import ExportFolder


def tuning_audit(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Measure known configuration issues and flag the settings that should change."""
    inputs = QueryInputs(spark, folder, config)
    return audit.tuning_audit(
        inputs.search(), inputs.events(), config, inputs.countries()
    )


def source_freshness(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return each export's latest date and whether it covers the window end. Raise if an export is unreadable."""
    tables = ExportFolder(spark, folder)
    return exports.source_freshness(
        spark, tables.search_source, tables.events_source, config
    )


def export_completeness(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Flag missing data and count late-arriving rows per export and day."""
    tables = ExportFolder(spark, folder)
    return exports.export_completeness(
        tables.search(need=["load_date"]), tables.events(need=["load_date"]), config
    )


def anonymized_share(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return the share of web clicks from anonymized queries, overall and per page."""
    return exports.anonymized_share(QueryInputs(spark, folder, config).search(), config)


def event_name_discovery(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """List the site's event names and volumes, to help select conversion events."""
    return tracking.event_name_discovery(
        QueryInputs(spark, folder, config).events(), config
    )


def revenue_coverage(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Report which fields hold each conversion event's value, and how much is in a field that is never read."""
    return tracking.revenue_coverage(
        QueryInputs(spark, folder, config).events(), config
    )


def medium_discovery(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return outcomes per session medium, to check whether the organic filter misses search traffic."""
    return tracking.medium_discovery(
        QueryInputs(spark, folder, config).events(), config
    )


def event_param_profile(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Profile how often each event parameter is present, duplicated, empty or stored in each value field."""
    return tracking.event_param_profile(
        QueryInputs(spark, folder, config).events(), config
    )


def repeated_purchases(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return orders with duplicate purchase events and the resulting overcounted revenue."""
    return tracking.repeated_purchases(
        QueryInputs(spark, folder, config).events("ecommerce.transaction_id"), config
    )


def day_boundary_noise(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Count organic sessions whose date differs in the search engine's time zone."""
    return tracking.day_boundary_noise(
        QueryInputs(spark, folder, config).events(), config
    )


def join_rate(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return the share of non-anonymized clicks that join to analytics outcomes: overall, per day and per device."""
    inputs = QueryInputs(spark, folder, config)
    return matching.join_rate(inputs.buckets(), inputs.outcomes(), config)


def url_mismatches(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return pages whose URLs differ between the search and analytics exports, with the affected traffic."""
    inputs = QueryInputs(spark, folder, config)
    return matching.url_mismatches(inputs.buckets(), inputs.outcomes())


def unmatched_buckets(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return buckets present in only one export, with the join key that failed to match."""
    inputs = QueryInputs(spark, folder, config)
    return matching.unmatched_buckets(inputs.buckets(), inputs.outcomes(), config)


def page_reconciliation(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Reconcile attributed and analytics totals per page, with the reason for any unattributed amount."""
    return matching.page_reconciliation(QueryInputs(spark, folder, config).run())


def click_loss_funnel(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Break down the date window's search clicks by the attribution stage that drops them."""
    inputs = QueryInputs(spark, folder, config)
    return losses.click_loss_funnel(inputs.search(), inputs.outcomes(), config)


def revenue_loss_funnel(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Break down the date window's unattributed conversions and revenue by reason."""
    inputs = QueryInputs(spark, folder, config)
    return losses.revenue_loss_funnel(
        inputs.buckets(), inputs.events(), config, inputs.countries()
    )


def hidden_query_revenue(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Estimate each page's revenue from anonymized, long-tail or unmatched searches."""
    inputs = QueryInputs(spark, folder, config)
    return losses.hidden_query_revenue(inputs.search(), inputs.outcomes(), config)


def brand_typo_candidates(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Find brand misspellings that the brand rules do not match."""
    return vocabulary.brand_typo_candidates(
        QueryInputs(spark, folder, config).buckets(), config
    )


def intent_word_candidates(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return conversion performance per word in informational queries, to suggest terms for the intent word lists."""
    return vocabulary.intent_word_candidates(
        stages.allocate_outcomes(spark, folder, config), config.min_clicks
    )


def intent_rule_accuracy(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Evaluate the intent rules against manual labels, weighting each type of misclassification by clicks."""
    inputs = QueryInputs(spark, folder, config)
    return vocabulary.intent_rule_accuracy(
        inputs.buckets(), inputs.tables.query_labels(), config
    )


def country_mapping_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List country names and codes missing from the lookup table. Resolve these before joining on country."""
    tables = ExportFolder(spark, folder)
    search_df = tables.search(need=["country"])
    events_df = tables.events(need=["geo"])
    return exports.country_mapping_gaps(search_df, events_df, tables.country_codes())
