"""Schemas for the input tables and the attribution output."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()
_DAY = DateType()
_STRING_ARRAY = ArrayType(_TEXT)


def _build_struct(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


SEARCH_EXPORT = _build_struct(
    data_date=_DAY,
    query=_TEXT,
    url=_TEXT,
    device=_TEXT,
    search_type=_TEXT,
    clicks=_WHOLE,
    impressions=_WHOLE,
    country=_TEXT,
    load_date=_DAY,
)
SEARCH_REVISIONS = _build_struct(*SEARCH_EXPORT, revision=_WHOLE)

# Core event fields, excluding ingestion metadata.
EVENT = _build_struct(
    event_date=_TEXT,
    event_timestamp=_WHOLE,
    event_name=_TEXT,
    user_pseudo_id=_TEXT,
    device=_build_struct(category=_TEXT, operating_system=_TEXT),
    geo=_build_struct(country=_TEXT),
    ecommerce=_build_struct(purchase_revenue=_REAL, transaction_id=_TEXT),
    event_params=ArrayType(
        _build_struct(
            key=_TEXT,
            value=_build_struct(
                string_value=_TEXT, int_value=_WHOLE, double_value=_REAL
            ),
        )
    ),
    session_traffic_source_last_click=_build_struct(
        source=_TEXT, medium=_TEXT, channel_group=_TEXT
    ),
)
ANALYTICS_EXPORT = _build_struct(*EVENT, load_date=_DAY)
ANALYTICS_INTRADAY = _build_struct(*EVENT, received_at=TimestampType())

# Columns not required for a basic attribution run. Jobs that depend on one request it explicitly.
OPTIONAL_COLUMNS = frozenset(
    {
        "country",
        "load_date",
        "device.operating_system",
        "geo",
        "ecommerce.transaction_id",
        "session_traffic_source_last_click",
        "session_traffic_source_last_click.source",
        "session_traffic_source_last_click.medium",
    }
)

SITE_BRANDS = _build_struct(
    host=_TEXT,
    brand_terms=_STRING_ARRAY,
    brand_tokens=_STRING_ARRAY,
    brand_min_token_matches=_WHOLE,
    brand_negative_terms=_STRING_ARRAY,
    min_clicks=_WHOLE,
    value_per_conversion=_REAL,
)
QUERY_LABELS = _build_struct(
    label_id=_WHOLE, query=_TEXT, intent=_TEXT, labelled_on=_DAY
)
COUNTRY_CODES = _build_struct(country_name=_TEXT, alpha3=_TEXT)
RUN_SETTINGS = _build_struct(
    settings_name=_TEXT,
    run_date=_DAY,
    window_days=_WHOLE,
    min_clicks=_WHOLE,
    value_per_conversion=_REAL,
    brand_terms=_STRING_ARRAY,
    brand_tokens=_STRING_ARRAY,
    brand_min_token_matches=_WHOLE,
    brand_negative_terms=_STRING_ARRAY,
    w_branded=_REAL,
    w_transactional=_REAL,
    w_commercial=_REAL,
    w_navigational=_REAL,
    w_informational=_REAL,
    transactional_words=_STRING_ARRAY,
    commercial_words=_STRING_ARRAY,
    navigational_words=_STRING_ARRAY,
    conversion_events=_STRING_ARRAY,
)

# Published output schema: one row per query and page.
ATTRIBUTION_TABLE = _build_struct(
    query=_TEXT,
    page=_TEXT,
    intent=_TEXT,
    clicks=_WHOLE,
    att_sessions=_REAL,
    att_conversions=_REAL,
    att_revenue=_REAL,
    candidates_on_page=_WHOLE,
    avg_competitors_per_bucket=_REAL,
    confidence=_TEXT,
)
