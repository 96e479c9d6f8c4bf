"""Sketch-based distinct counts, heavy hitters and quantiles, for when a full aggregation is too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig, DateWindow
from clickworth.functions.dates import in_window
from clickworth.functions.measures import total
from clickworth.operators.events import flatten_events, is_conversion
from clickworth.operators.intent import classify_intent
from clickworth.operators.search import (
    filter_web_clicks,
    has_visible_query,
    is_web_search,
    with_bucket_keys,
)
from clickworth.sources.exports import SourceError
from clickworth.sources.store import TableStore

DAILY_REACH_TABLE = "daily_page_reach"

# 2^13 registers give a standard error near 1%. Low cardinalities are almost exact and take only a few bytes.
_SKETCH_BITS = 13
_HASH_BUCKETS = 1 << 14
_QUANTILE_ACCURACY = 10_000


def summarize_page_reach(
    search: DataFrame, events: DataFrame, config: AttributionConfig, store: TableStore
) -> None:
    """Store exact volumes and HyperLogLog sketches of queries and users for each page and day in the window."""

    def build_sketch(col_name: str, condition: Column) -> Column:
        return F.hll_sketch_agg(F.when(condition, F.xxhash64(col_name)), _SKETCH_BITS)

    def aggregate_by_page_and_day(df: DataFrame, *aggregates: Column) -> DataFrame:
        # Sketches use sort-based aggregation, and a leading hash key avoids most comparisons of similar URLs.
        keys = F.xxhash64("page", "data_date").alias("sort_key"), "page", "data_date"
        return df.filter("page IS NOT NULL").groupBy(*keys).agg(*aggregates)

    store.pin_settings(
        config.to_dict(["search_type", "repair_urls", "event_utc_offset_hours"])
    )
    search_stats = aggregate_by_page_and_day(
        with_bucket_keys(
            search.filter(in_window(config.window) & is_web_search(config)), config
        ),
        F.sum("impressions").alias("impressions"),
        build_sketch("query", has_visible_query()).alias("queries"),
    )
    event_stats = aggregate_by_page_and_day(
        flatten_events(events, config, config.window),
        F.count("*").alias("events"),
        build_sketch("user_pseudo_id", F.isnotnull("user_pseudo_id")).alias("users"),
    )
    daily_reach = search_stats.join(
        event_stats, ["sort_key", "page", "data_date"], "full"
    ).drop("sort_key")
    store.replace_partitions(
        DAILY_REACH_TABLE, daily_reach, "data_date", clear=config.window.days()
    )
    store.notes["summarized_days"] = sorted(
        {*store.notes.get("summarized_days", []), *map(str, config.window.days())}
    )
    store.commit()


def page_reach(store: TableStore, window: DateWindow) -> DataFrame:
    """Merge a window's daily summaries into volumes and approximate distinct query and user counts per page.

    Every day in the window must already be summarised, including days without rows.
    """
    missing = sorted(
        set(map(str, window.days())) - set(store.notes.get("summarized_days", []))
    )
    if missing:
        raise SourceError(
            f"{store.root} has no summary of {len(missing)} days, from {missing[0]} to {missing[-1]}"
        )
    return (
        store.read(DAILY_REACH_TABLE, window.days())
        .groupBy("page")
        .agg(
            *(total(name).alias(name) for name in ("impressions", "events")),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("queries", "users")
            ),
        )
    )


def find_heavy_hitter_queries(
    search: DataFrame, config: AttributionConfig, min_share: float = 0.005
) -> DataFrame:
    """Find queries with at least ``min_share`` of all visible clicks, without shuffling the long tail.

    The first pass sums clicks into a fixed number of hash buckets. A heavy hitter's bucket must reach ``min_share``,
    and at most ``1 / min_share`` buckets can. The second pass computes exact totals for only those buckets' queries.
    """
    clicks = filter_web_clicks(search, config).select(
        F.lower("query").alias("query"), "clicks"
    )
    hash_bucket = F.hash("query").bitwiseAND(_HASH_BUCKETS - 1)
    # The rollup adds a grand total row with a null ``cell``, which sorts first.
    bucket_totals = (
        clicks.withColumn("cell", hash_bucket)
        .rollup("cell")
        .agg(F.sum("clicks").alias("clicks"))
    )
    top_buckets = dict(
        bucket_totals.orderBy(F.desc("clicks")).take(math.ceil(1 / min_share) + 1)
    )
    total_clicks = top_buckets.pop(None, 0)
    candidate_buckets = [
        bucket_id
        for bucket_id, bucket_clicks in top_buckets.items()
        if bucket_clicks / total_clicks >= min_share
    ]
    query_totals = (
        clicks.filter(hash_bucket.isin(candidate_buckets))
        .groupBy("query")
        .agg(F.sum("clicks").alias("clicks"))
    )
    candidates = query_totals.withColumn(
        "total_clicks", F.lit(total_clicks).cast("long")
    )
    classified = classify_intent(
        candidates.filter(F.col("clicks") / F.col("total_clicks") >= min_share), config
    )
    return classified.select("query", "intent", "clicks", "total_clicks")


def conversion_value_quantiles(
    events: DataFrame,
    config: AttributionConfig,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Return approximate percentiles of positive values per conversion event name, with at most 0.01% rank error."""
    valued_events = flatten_events(
        events.filter(is_conversion(config)), config, config.window
    ).filter("event_value > 0")
    quantiles = F.percentile_approx(
        "event_value",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    percentile_map = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), "amounts"
    )
    return (
        valued_events.groupBy("event_name")
        .agg(F.count("*").alias("valued_events"), quantiles.alias("amounts"))
        .select("*", F.explode(percentile_map).alias("percentile", "amount"))
        .select("event_name", "percentile", "valued_events", "amount")
    )
