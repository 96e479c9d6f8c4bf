"""Join rates and mismatch diagnostics for the search and analytics data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig
from clickworth.functions.measures import rounded_total, round_half_away, total
from clickworth.functions.urls import relaxed_page, spelling
from clickworth.operators.allocation import (
    METRICS,
    finalize_attribution,
    page_outcome_totals,
)
from clickworth.operators.search import has_signals
from clickworth.operators.skew import (
    explode_salts,
    salted_join_groups,
    salt_mask,
    compute_salt,
)
from clickworth.operators.summaries import totals_by_level
from clickworth.plans.attribution import Attribution
from clickworth.sources.scratch import materialize

# Healthy sites match 70 to 90% of their clicks. Below 50%, the sources probably use different URL formats.
LOW_JOIN_RATE = 0.5


def join_rate(
    buckets: DataFrame, outcomes: DataFrame, config: AttributionConfig
) -> DataFrame:
    """Return the share of non-anonymized clicks with matching outcomes, overall and by each join key except page."""
    join_keys = list(config.signals)
    bucket_clicks = buckets.groupBy(*join_keys).agg(F.sum("clicks").alias("clicks"))
    click_totals = totals_by_level(
        bucket_clicks.join(outcomes.select(*join_keys, "sessions"), join_keys, "left"),
        {key.removeprefix("data_"): [key] for key in join_keys if key != "page"},
        total("clicks").alias("clicks"),
        total("clicks", F.isnotnull("sessions")).alias("matched_clicks"),
    )
    rate = F.try_divide("matched_clicks", "clicks")
    return click_totals.withColumns(
        {"rate": rate, "flagged": F.coalesce(rate < LOW_JOIN_RATE, F.lit(False))}
    )


def unmatched_buckets(
    buckets: DataFrame, outcomes: DataFrame, config: AttributionConfig
) -> DataFrame:
    """Return buckets present in only one source, each with the first join key that fails to match."""
    join_keys = ["page", *(key for key in config.signals if key != "page")]
    bucket_clicks = (
        buckets.groupBy(*join_keys)
        .agg(F.sum("clicks").alias("clicks"))
        .withColumn("side", F.lit("search"))
    )
    combined = bucket_clicks.unionByName(
        outcomes.withColumn("side", F.lit("analytics")), allowMissingColumns=True
    )
    # Each page has at most two rows per date and device here, so all checks run on small per-page window partitions.
    prefix_windows = {
        key: Window.partitionBy(*join_keys[: i + 1]) for i, key in enumerate(join_keys)
    }
    for key, window in prefix_windows.items():
        in_both = (F.count("clicks").over(window) > 0) & (
            F.count("sessions").over(window) > 0
        )
        combined = combined.withColumn(f"{key}_shared", in_both)
    cause = F.when(~has_signals(join_keys), "null_key")
    for key in join_keys:
        cause = cause.when(~F.col(f"{key}_shared"), key.removeprefix("data_"))
    labeled = combined.select(
        "side", *join_keys, cause.alias("cause"), "clicks", "sessions", "revenue"
    )
    return labeled.filter("cause IS NOT NULL")


def _spellings(buckets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per page with its normalized URL. ``clicks`` or ``sessions`` is null if its source lacks it."""
    df = buckets.select("page", "clicks").unionByName(
        outcomes.select("page", "sessions"), allowMissingColumns=True
    )
    by_page = df.filter("page IS NOT NULL").groupBy("page")
    page_traffic = by_page.agg(
        F.sum("clicks").alias("clicks"), F.sum("sessions").alias("sessions")
    )
    return page_traffic.withColumn("relaxed_page", relaxed_page(F.col("page")))


def count_url_mismatches(buckets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return a single-row count of ``url_mismatches``, computed from group sizes without generating the pairs."""
    n_pairs = F.expr("count(clicks) * count(sessions) - count(clicks, sessions)").alias(
        "couples"
    )
    return (
        _spellings(buckets, outcomes)
        .groupBy("relaxed_page")
        .agg(n_pairs)
        .agg(total("couples").alias("mismatches"))
    )


def url_mismatches(buckets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return pairs of search and analytics URLs that differ only in scheme, www, fragment or trailing slashes.

    Either source can have many URL variants of one page, which skews the join. Both sides are salted so that each
    pair of salts can be joined in its own task. Pages with a single variant (nearly all) are filtered out first.
    """
    pages = materialize(_spellings(buckets, outcomes))
    in_search = F.isnotnull("clicks")
    in_analytics = F.isnotnull("sessions")
    groups = pages.groupBy("relaxed_page").agg(
        F.count("*").alias("spellings"),
        salt_mask("page"),
        salt_mask("page", where=in_search).alias("search_mask"),
        salt_mask("page", where=in_analytics).alias("analytics_mask"),
    )
    mismatched_groups = groups.filter(
        "spellings > 1 AND search_mask IS NOT NULL AND analytics_mask IS NOT NULL"
    )
    variants = salted_join_groups(
        pages, mismatched_groups, ["relaxed_page"], ["page"], "inner"
    )

    def salt_side(source: str, other_source: str, metric_col: str) -> DataFrame:
        source_variants = variants.filter(F.isnotnull(metric_col)).select(
            "relaxed_page",
            F.col("page").alias(f"{source}_page"),
            spelling(F.col("page")).alias(source),
            metric_col,
            compute_salt("page").alias(f"{source}_salt"),
            f"{other_source}_mask",
        )
        return explode_salts(
            source_variants, f"{other_source}_mask", f"{other_source}_salt"
        )

    join_keys = ["relaxed_page", "search_salt", "analytics_salt"]
    pairs = salt_side("search", "analytics", "clicks").join(
        salt_side("analytics", "search", "sessions"), join_keys
    )
    return pairs.filter("search_page != analytics_page").selectExpr(
        "search_page",
        "analytics_page",
        "relaxed_page",
        *(
            f"search.{part} != analytics.{part} AS {part}_differs"
            for part in ("scheme", "www", "fragment", "slash")
        ),
        "clicks",
        "sessions",
    )


def page_reconciliation(attribution: Attribution) -> DataFrame:
    """Reconcile analytics and attributed totals per page and metric, reporting any unattributed amount and why."""
    factor_cols = [f"{metric}_factor" for metric in METRICS]
    attributed_totals = (
        finalize_attribution(attribution.rescaled, attribution.config, *factor_cols)
        .groupBy("page")
        .agg(
            F.count("*").alias("pairs"),
            *(F.max(factor_col).alias(factor_col) for factor_col in factor_cols),
            *(
                rounded_total(f"att_{metric}").alias(f"att_{metric}")
                for metric in METRICS
            ),
        )
    )
    stack_args = ", ".join(
        f"'{metric}', double(nvl(total_{metric}, 0)), nvl(att_{metric}, 0), {metric}_factor"
        for metric in METRICS
    )
    status = (
        F.when(F.col("analytics_total") == 0, "no_outcome")
        .when(F.isnull("pairs"), "no_kept_query")
        .when(F.isnull("factor"), "nothing_matched")
        .otherwise("conserved")
    )
    unattributed = round_half_away(
        F.col("analytics_total") - F.col("attributed_total"), 4
    )
    return (
        page_outcome_totals(attribution.outcomes)
        .join(attributed_totals, "page", "full")
        .selectExpr(
            "page",
            "pairs",
            f"stack(3, {stack_args}) AS (metric, analytics_total, attributed_total, factor)",
        )
        .withColumns({"unattributed": unattributed, "status": status})
        .drop("pairs", "factor")
    )
