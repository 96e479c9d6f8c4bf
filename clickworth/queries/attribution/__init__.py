"""Queries for the attribution table, its variants, and comparisons between them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth import presets
from clickworth.config import AttributionConfig, DateWindow
from clickworth.plans import portfolio, runs, saved_settings, scenarios
from clickworth.plans.attribution import attribute
from clickworth.plans.combined_exports import attribute_combined
from clickworth.plans.single_orders import attribute_deduplicated_orders
from clickworth.presets import COBALT_WREN
from clickworth.queries.shared import QueryInputs, open_store
from clickworth.sources.exports import ExportFolder

_log = logging.getLogger(__name__)


def keyword_attribution(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return attributed sessions, conversions, revenue and confidence per query and page, highest value first."""
    inputs = QueryInputs(spark, folder, config)
    return attribute(
        spark,
        inputs.tables.search_source,
        inputs.tables.events_source,
        config,
        inputs.countries(),
    )


def attribution_by_country(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Run attribution with country as a fourth join key, mapping analytics country names to search country codes."""
    return keyword_attribution(
        spark, folder, replace(config, signals=(*config.signals, "country"))
    )


def ecommerce_attribution(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Run e-commerce attribution, with a higher transactional weight and discount terms treated as transactional."""
    return keyword_attribution(spark, folder, presets.with_ecommerce_settings(config))


def repaired_url_attribution(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Run attribution with URL scheme, www, fragment and slashes normalized, to improve a low join rate."""
    return keyword_attribution(spark, folder, replace(config, repair_urls=True))


def wide_organic_attribution(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Run attribution for sites that tag organic traffic on any event, or only by channel group."""
    return keyword_attribution(spark, folder, presets.with_wide_organic_filter(config))


def timezone_aligned_attribution(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Run attribution with event dates converted to the search engine's time zone."""
    return keyword_attribution(spark, folder, presets.with_search_timezone(config))


def combined_export_attribution(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = presets.COBALT_WREN_STREAMED,
    loaded_through: Sequence[date] = (),
) -> DataFrame:
    """Run attribution on the daily and intraday exports as of each load date (default: window end and run date)."""
    inputs = QueryInputs(spark, folder, config)
    sources = (
        inputs.tables.search_source,
        inputs.tables.events_source,
        inputs.tables.source("analytics_intraday"),
    )

    def attribute_as_of(cutoff_date: date) -> DataFrame:
        attribution_df = attribute_combined(
            spark, *sources, config, cutoff_date, inputs.countries()
        )
        return attribution_df.select(F.lit(cutoff_date).alias("loaded_through"), "*")

    return reduce(
        DataFrame.union,
        map(
            attribute_as_of,
            sorted(set(loaded_through or (config.window.end, config.run_date))),
        ),
    )


def deduplicated_purchase_attribution(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Run attribution with orders deduplicated, so duplicate purchase events add no conversions or revenue."""
    inputs = QueryInputs(spark, folder, config)
    events_df = inputs.events("ecommerce.transaction_id")
    return attribute_deduplicated_orders(
        inputs.search(), events_df, config, inputs.countries()
    )


def lead_value_attribution(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = presets.COBALT_WREN_LEADS,
) -> DataFrame:
    """Compare measured revenue with revenue imputed from the configured value per conversion."""
    return scenarios.lead_value_attribution(QueryInputs(spark, folder, config).run())


def goal_attribution(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Attribute each conversion type to queries: forms, leads, purchases, trials, subscriptions and sign-ups."""
    inputs = QueryInputs(spark, folder, config)
    return scenarios.goal_attribution(
        inputs.search(), inputs.events(), config, inputs.countries()
    )


def portfolio_attribution(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
) -> DataFrame:
    """Run attribution with per-site settings, and write unconfigured hosts to ``hosts_without_settings``."""
    inputs = QueryInputs(spark, folder, config)
    site_brands_df = inputs.tables.site_brands()
    result = portfolio.portfolio_attribution(
        inputs.search(), inputs.events(), site_brands_df, config, inputs.countries()
    )
    store = open_store(spark, output)
    unconfigured_count = store.replace(
        "hosts_without_settings", result.hosts_without_settings
    ).count()
    store.commit()
    if unconfigured_count:
        _log.warning(
            "%d hosts have clicks but no settings; they are listed under %s",
            unconfigured_count,
            store.root,
        )
    return result.table


def period_over_period(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Compare each query's clicks and revenue with the previous window: gains, declines, new and lost queries."""
    inputs = QueryInputs(spark, folder, config)
    window = DateWindow.ending(config.window.end, 2 * config.window_days)
    return runs.period_over_period(
        inputs.search(window=window),
        inputs.events(window=window),
        config,
        inputs.countries(),
    )


def brand_tier_impact(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Measure how adding stems and negative terms to the brand phrases shifts clicks and revenue between intents."""
    return scenarios.brand_tier_impact(QueryInputs(spark, folder, config).run())


def weight_sensitivity(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Measure the sensitivity of each row's revenue to the manually configured intent weights."""
    return scenarios.weight_sensitivity(QueryInputs(spark, folder, config).run())


def signal_comparison(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Compare attribution with and without each of the day and device join keys."""
    return scenarios.signal_comparison(QueryInputs(spark, folder, config).run())


def min_clicks_sweep(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return coverage, revenue and confidence at several click thresholds, to help tune ``min_clicks``."""
    return scenarios.min_clicks_sweep(QueryInputs(spark, folder, config).run())


def uniform_baseline_comparison(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Compare attribution with the unweighted per-page click share baseline used by blended reports."""
    return scenarios.uniform_baseline_comparison(
        QueryInputs(spark, folder, config).run()
    )


def validate_run_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved parameter set's date window and whether it is valid, needs confirmation or is rejected."""
    return saved_settings.validate_run_settings(
        ExportFolder(spark, folder).run_settings()
    )


def attribution_by_settings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run attribution for each valid saved parameter set, and write invalid sets to ``rejected_settings``."""
    tables = ExportFolder(spark, folder)
    store = open_store(spark, output)
    settings_df = tables.run_settings()
    store.replace(
        "rejected_settings",
        saved_settings.validate_run_settings(settings_df).filter("status = 'rejected'"),
    )
    store.commit()
    return saved_settings.attribution_by_settings(
        spark, tables.search_source, tables.events_source, settings_df
    )
