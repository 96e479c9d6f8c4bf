"""Config presets and overrides for common site types."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from clickworth.config import AttributionConfig

# Default config for the named queries, based on a fictional workshop equipment company.
COBALT_WREN = AttributionConfig(
    brand_terms=("cobalt wren", "cobaltwren"),
    brand_tokens=("cobalt", "wren"),
    brand_negative_terms=("wrench", "wren bird"),
    run_date=date(2024, 2, 1),
)

# Discount-related keywords and the transactional click weight for e-commerce sites.
BARGAIN_WORDS = ("cheap", "discount", "coupon")
SHOP_TRANSACTIONAL_WEIGHT = 2.5

# A typical fixed value per lead, for sites that do not track revenue.
LEAD_VALUE = 499.0
COBALT_WREN_LEADS = replace(COBALT_WREN, value_per_conversion=LEAD_VALUE)

# With streamed events as a fallback, the window can end on the latest date in the search export.
COBALT_WREN_STREAMED = replace(COBALT_WREN, lag_days=2)

# The search export's dates are in Pacific time. For a window during daylight saving time, use -7 instead.
SEARCH_UTC_OFFSET_HOURS = -8


def with_ecommerce_settings(config: AttributionConfig) -> AttributionConfig:
    """Increase the transactional click weight and classify discount-related queries as transactional."""
    words = config.transactional_words + BARGAIN_WORDS
    return replace(
        config, w_transactional=SHOP_TRANSACTIONAL_WEIGHT, transactional_words=words
    )


def with_wide_organic_filter(config: AttributionConfig) -> AttributionConfig:
    """Treat a session as organic if any of its events has an organic search medium or channel group."""
    return replace(
        config,
        organic_rule="any_event",
        organic_mediums=(*config.organic_mediums, "organic search"),
        organic_channel_groups=(*config.organic_channel_groups, "organic search"),
    )


def with_search_timezone(config: AttributionConfig) -> AttributionConfig:
    """Derive event dates in the search engine's time zone, so both exports use the same day boundaries."""
    return replace(config, event_utc_offset_hours=SEARCH_UTC_OFFSET_HOURS)
