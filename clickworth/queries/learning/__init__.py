"""Queries for statistical estimates and machine learning models."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clickworth.config import AttributionConfig
from clickworth.learning import (
    bootstrap,
    click_graph,
    conversion_rates,
    conversion_values,
    intent_model,
    sketches,
    themes,
)
from clickworth.presets import COBALT_WREN
from clickworth.queries import stages
from clickworth.queries.shared import QueryInputs, open_store
from clickworth.sources.exports import ExportFolder

_log = logging.getLogger(__name__)


def _report_evaluation(name: str, evaluation_df: DataFrame, output: str | None) -> None:
    store = open_store(evaluation_df.sparkSession, output)
    metrics = store.replace(name, evaluation_df).first()
    store.commit()
    _log.info("%s: %s", name, metrics.asDict())


def approx_page_reach(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct queries and visitors per page."""
    inputs = QueryInputs(spark, folder, config)
    store = open_store(spark, output)
    sketches.summarize_page_reach(inputs.search(), inputs.events(), config, store)
    return sketches.page_reach(store, config.window)


def approx_heavy_queries(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Find heavy-hitter queries with at least 0.5% of non-anonymized clicks across all dates."""
    return sketches.find_heavy_hitter_queries(
        ExportFolder(spark, folder).search(), config
    )


def approx_conversion_value_quantiles(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Estimate quantiles of observed conversion values, to help choose a fixed value per conversion."""
    return sketches.conversion_value_quantiles(
        QueryInputs(spark, folder, config).events(), config
    )


def bootstrap_revenue_intervals(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return a 90% bootstrap interval for each row's revenue, along with its heuristic confidence level."""
    inputs = QueryInputs(spark, folder, config)
    return bootstrap.revenue_intervals(
        inputs.search(), inputs.events(), config, inputs.countries()
    )


def learn_intent_weights(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Fit the five intent weights to the site's conversion data."""
    inputs = QueryInputs(spark, folder, config)
    return conversion_rates.learn_intent_weights(
        inputs.buckets(), inputs.outcomes(), config
    )


def fit_query_conversion_rates(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Fit per-query conversion rates by iteratively reallocating conversions, starting from the intent weights."""
    return conversion_rates.fit_query_conversion_rates(
        QueryInputs(spark, folder, config).run()
    )


def keyword_page_clusters(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return clusters of pages that compete for the same non-branded queries, with their clicks and revenue."""
    return click_graph.keyword_page_clusters(QueryInputs(spark, folder, config).run())


def brand_affinity_spread(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Score each non-branded query's brand affinity from the pages it shares with branded queries."""
    return click_graph.propagate_brand_affinity(
        QueryInputs(spark, folder, config).buckets(), config
    )


def learn_intent_classifier(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
    held_out_days: int = 12,
    damp_repeats: bool = True,
) -> DataFrame:
    """Train a classifier on manual labels and predict each query's intent.

    Accuracy on a holdout set of the latest labels is logged and written to ``intent_accuracy``.
    """
    tables = ExportFolder(spark, folder)
    holdout_start = config.run_date - timedelta(days=held_out_days)
    search_df = tables.search()
    labels_df = tables.query_labels()
    result = intent_model.learn_intent_classifier(
        search_df, labels_df, config, holdout_start, damp_repeats
    )
    _report_evaluation("intent_accuracy", result.evaluation, output)
    return result.predictions


def learn_conversion_values(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
    held_out_days: int = 7,
) -> DataFrame:
    """Train a model and predict the conversion value for each landing page.

    Holdout error on the last days of the date window is logged and written to ``conversion_value_error``.
    """
    holdout_start = config.window.end - timedelta(days=held_out_days - 1)
    result = conversion_values.learn_conversion_values(
        QueryInputs(spark, folder, config).events(), config, holdout_start
    )
    _report_evaluation("conversion_value_error", result.evaluation, output)
    return result.predictions


def discover_query_themes(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
    min_support: int = themes.MIN_SUPPORT,
) -> DataFrame:
    """Group queries into themes by their text, and return clicks and revenue per theme.

    If ``output`` is set, write each query's theme assignment to ``query_themes``.
    """
    result = themes.discover_query_themes(
        stages.allocate_outcomes(spark, folder, config), config, min_support
    )
    if output:
        store = open_store(spark, output)
        store.replace("query_themes", result.assignments)
        store.commit()
    return result.themes
