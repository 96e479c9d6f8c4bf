"""Attribution pipeline stages exposed as standalone queries for inspection and reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig
from clickworth.diagnostics.exports import page_url_variants
from clickworth.operators import allocation, events, intent, search, sessions
from clickworth.operators.skew import SALT_MASK, with_group_totals
from clickworth.plans.attribution import (
    eligible_pairs,
    weighted_buckets,
    window_sessions,
)
from clickworth.presets import COBALT_WREN, COBALT_WREN_LEADS
from clickworth.queries.shared import QueryInputs
from clickworth.sources.exports import ExportFolder

_RAW_METRICS = ("raw_sessions", "raw_conversions", "raw_revenue")


def scan_search(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Read the raw search export rows in the date window."""
    return QueryInputs(spark, folder, config).search()


def scan_events(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Read the event shards in the date window and select their scalar fields as columns."""
    return (
        QueryInputs(spark, folder, config)
        .events()
        .selectExpr(
            "event_date",
            "event_timestamp",
            "event_name",
            "user_pseudo_id",
            "device.category AS device",
            "device.operating_system",
            "geo.country",
            "ecommerce.*",
            "bigint(array_size(event_params)) AS parameters",
            "session_traffic_source_last_click.*",
            "load_date",
        )
    )


def filter_web_clicks(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return the date window's search rows eligible for attribution: clicked, non-anonymized web results."""
    return search.filter_web_clicks(QueryInputs(spark, folder, config).search(), config)


def normalize_pages(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Map every raw URL in both exports, across all dates, to its normalized page join key."""
    tables = ExportFolder(spark, folder)
    return page_url_variants(tables.search(), tables.events(), config)


def search_buckets(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Aggregate non-anonymized web clicks and impressions by query, page, day and device."""
    return QueryInputs(spark, folder, config).buckets()


def flatten_events(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Flatten events in the date window into rows with session ID, page, medium and monetary value."""
    return QueryInputs(spark, folder, config).flat_events()


def event_revenue(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return the monetary value and reported purchase revenue of each event in the date window."""
    revenue_df = events.event_revenue(QueryInputs(spark, folder, config).events())
    return revenue_df.select(
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        "ecommerce.purchase_revenue",
        "event_value",
    )


def sessionize(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return sessions in the date window with their day, device, landing page, medium, conversions and revenue."""
    return sessions.sessionize(QueryInputs(spark, folder, config).flat_events(), config)


def session_landing_page(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return each session's landing page."""
    return sessions.session_landing_page(
        QueryInputs(spark, folder, config).flat_events(), config
    )


def session_medium(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return each session's traffic medium."""
    return sessions.session_medium(
        QueryInputs(spark, folder, config).flat_events(), config
    )


def session_conversions(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return conversions and conversion revenue per session."""
    return sessions.session_conversions(
        QueryInputs(spark, folder, config).flat_events(), config
    )


def organic_sessions(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return the organic sessions eligible for attribution to search queries."""
    return sessions.organic_sessions(
        window_sessions(QueryInputs(spark, folder, config).events(), config), config
    )


def outcome_buckets(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Aggregate organic sessions, conversions and revenue by landing page, day and device."""
    return QueryInputs(spark, folder, config).outcomes()


def brand_term_match(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Flag queries in the search export that contain a brand phrase."""
    return intent.brand_term_match(
        search.distinct_queries(ExportFolder(spark, folder).search()), config
    )


def brand_token_match(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Count the brand stems that prefix-match a token in each query, and flag queries that meet the threshold."""
    return intent.brand_token_match(
        search.distinct_queries(ExportFolder(spark, folder).search()), config
    )


def brand_veto(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Flag queries excluded from brand matching by a negative phrase."""
    return intent.brand_veto(
        search.distinct_queries(ExportFolder(spark, folder).search()), config
    )


def brand_match(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return which of the three brand tiers match each query, and whether it is classified as branded."""
    return intent.brand_match(
        search.distinct_queries(ExportFolder(spark, folder).search()), config
    )


def classify_intent(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Classify each query's intent and add the corresponding click weight."""
    queries_df = search.distinct_queries(ExportFolder(spark, folder).search())
    return intent.with_intent_weight(intent.classify_intent(queries_df, config), config)


def weight_clicks(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return the search buckets with each query's intent and weighted clicks."""
    return weighted_buckets(QueryInputs(spark, folder, config).buckets(), config)


def bucket_totals(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return total weighted clicks and the query count per page, day and device."""
    weighted_df = weight_clicks(spark, folder, config)
    return allocation.bucket_totals(
        weighted_df, allocation.AllocationSpec(config.signals)
    ).drop(SALT_MASK)


def click_share(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return each query's share of the weighted clicks in its page, day and device bucket."""
    shares_df = allocation.click_share(
        weight_clicks(spark, folder, config), allocation.AllocationSpec(config.signals)
    )
    return shares_df.select(
        "query",
        *config.signals,
        "intent",
        "clicks",
        "weighted_clicks",
        "bucket_weight",
        "bucket_queries",
        "share",
    )


def allocate_outcomes(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Allocate each bucket's sessions, conversions and revenue across its queries."""
    weighted_df = weight_clicks(spark, folder, config)
    outcomes_df = outcome_buckets(spark, folder, config)
    allocations_df = allocation.allocate_outcomes(
        weighted_df, outcomes_df, allocation.AllocationSpec(config.signals)
    )
    return allocations_df.select(
        "query",
        *config.signals,
        "intent",
        "clicks",
        "bucket_queries",
        "matched",
        *_RAW_METRICS,
    )


def query_page_rollup(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Aggregate directly matched outcomes for query-page pairs that meet ``min_clicks``, before rescaling."""
    return allocation.query_page_rollup(
        allocate_outcomes(spark, folder, config), config.min_clicks
    )


def page_kept_totals(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Count the queries that meet ``min_clicks`` on each page and sum their allocated outcomes."""
    return allocation.page_kept_totals(query_page_rollup(spark, folder, config)).drop(
        SALT_MASK
    )


def page_outcome_totals(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Sum organic sessions, conversions and revenue per landing page, including unmatched outcomes."""
    return allocation.page_outcome_totals(outcome_buckets(spark, folder, config))


def page_scale_factors(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Compute the per-page factors that scale eligible queries' outcomes up to the analytics totals."""
    attribution = QueryInputs(spark, folder, config).run()
    pairs_df = allocation.query_page_rollup(attribution.allocations, config.min_clicks)
    return allocation.page_scale_factors(pairs_df, attribution.outcomes).drop(SALT_MASK)


def renormalize_pages(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Return raw and rescaled outcomes per eligible query-page pair, without imputation or rounding."""
    rescaled_df = QueryInputs(spark, folder, config).run().rescaled
    return rescaled_df.select(
        "query", "page", *_RAW_METRICS, "att_sessions", "att_conversions", "att_revenue"
    )


def impute_revenue(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN_LEADS
) -> DataFrame:
    """Impute unrounded revenue per eligible query-page pair using the configured value per conversion."""
    rescaled_df = QueryInputs(spark, folder, config).run().rescaled
    imputed_df = allocation.impute_revenue(
        rescaled_df, config.value_per_conversion, config.revenue_policy
    )
    return imputed_df.select(
        "query", "page", "measured_revenue", "imputed_revenue", "att_revenue"
    )


def score_confidence(
    spark: SparkSession, folder: str, config: AttributionConfig = COBALT_WREN
) -> DataFrame:
    """Score the confidence of each eligible query-page pair using only the search export."""
    pairs_df = eligible_pairs(
        QueryInputs(spark, folder, config).buckets(), config
    ).drop("intent")
    candidate_counts_df = with_group_totals(
        pairs_df, ["page"], ["query"], F.count("*").alias("candidates_on_page")
    )
    return allocation.score_confidence(
        candidate_counts_df.select("query", "page", "clicks", "candidates_on_page"),
        config,
    )
