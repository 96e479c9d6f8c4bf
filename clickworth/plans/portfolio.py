"""Multi-site attribution with per-site brand settings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig
from clickworth.functions.dates import in_window
from clickworth.functions.text import intent_of, matches_brand
from clickworth.functions.urls import host_of
from clickworth.operators import allocation
from clickworth.operators.intent import weight_clicks
from clickworth.operators.search import filter_web_clicks, normalize_pages
from clickworth.operators.skew import join_lookup
from clickworth.plans.attribution import window_buckets, window_outcomes
from clickworth.sources.scratch import materialize

_BRAND_SETTINGS = (
    "brand_terms",
    "brand_tokens",
    "brand_min_token_matches",
    "brand_negative_terms",
)
_SITE_LIST_SETTINGS = ("brand_terms", "brand_tokens", "brand_negative_terms")
_SITE_NUMERIC_SETTINGS = (
    "brand_min_token_matches",
    "min_clicks",
    "value_per_conversion",
)


class PortfolioResult(NamedTuple):
    """The attribution table with a leading ``host`` column, and click totals for hosts that have no settings."""

    table: DataFrame
    hosts_without_settings: DataFrame


def portfolio_attribution(
    search: DataFrame,
    events: DataFrame,
    sites: DataFrame,
    config: AttributionConfig,
    countries: DataFrame | None = None,
) -> PortfolioResult:
    """Attribute each page using its host's brand lists, click threshold and conversion value from ``sites``.

    Site settings are joined as a lookup table, so the query plan does not grow with the number of sites. ``config``
    supplies all other settings, and the defaults for null numeric site settings.
    """
    settings = _fill_default_settings(sites, config)
    buckets = (
        window_buckets(search, config)
        .withColumn("host", host_of(F.col("page")))
        .filter("host IS NOT NULL")
    )
    is_branded = matches_brand(F.col("query"), *map(F.col, _BRAND_SETTINGS))
    joined = join_lookup(buckets, settings, ["host"], ["query", "page"], "inner")
    classified = joined.withColumn(
        "intent", intent_of(F.col("query"), config, is_branded)
    ).drop(*_BRAND_SETTINGS)

    spec = allocation.AllocationSpec(config.signals)
    outcomes = materialize(window_outcomes(events, config, countries))
    allocations = allocation.allocate_outcomes(
        weight_clicks(classified, config), outcomes, spec
    )
    site_cols = ("host", "min_clicks", "value_per_conversion")
    pairs = materialize(
        allocation.query_page_rollup(
            allocations, F.col("min_clicks"), spec, carry=site_cols
        )
    )
    rescaled = allocation.renormalize_pages(pairs, outcomes, spec)
    return PortfolioResult(
        allocation.finalize_attribution(
            rescaled, config, "host", value_per_conversion=F.col("value_per_conversion")
        ),
        _clicks_per_host(search, config).join(sites, "host", "left_anti"),
    )


def _clicks_per_host(search: DataFrame, config: AttributionConfig) -> DataFrame:
    web_clicks = filter_web_clicks(search.filter(in_window(config.window)), config)
    pages = normalize_pages(web_clicks, repair=config.repair_urls)
    return (
        pages.groupBy(host_of(F.col("page")).alias("host"))
        .agg(F.sum("clicks").alias("clicks"))
        .dropna()
    )


def _fill_default_settings(sites: DataFrame, config: AttributionConfig) -> DataFrame:
    return sites.select(
        "host",
        *(_normalize_list(name).alias(name) for name in _SITE_LIST_SETTINGS),
        *(
            F.coalesce(name, F.lit(getattr(config, name))).alias(name)
            for name in _SITE_NUMERIC_SETTINGS
        ),
    )


def _normalize_list(col_name: str) -> Column:
    """Lowercase and deduplicate an array column, dropping empty entries that would match every query."""
    non_empty = F.filter(F.coalesce(col_name, F.array()), lambda entry: entry != "")
    return F.array_distinct(F.transform(non_empty, lambda entry: F.lower(entry)))
