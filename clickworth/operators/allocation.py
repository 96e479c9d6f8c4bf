"""Allocate each bucket's outcomes across its queries and rescale the result to page totals.

For a query ``q`` on a page ``p``, and each metric::

    raw(q, p) = sum over the page's buckets of  weighted clicks of q / weighted clicks of all queries * outcome
    att(q, p) = raw(q, p) * the page's total outcome / sum of raw over the page's queries that have enough clicks

Both formulas divide by a total over a potentially very large group, so both use ``salted_join_groups``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworth.config import SIGNALS, AttributionConfig
from clickworth.functions.measures import (
    DECIMALS,
    combine_revenue,
    confidence_level,
    round_half_away,
)
from clickworth.operators.search import has_signals
from clickworth.operators.skew import (
    SALT_MASK,
    salted_join_groups,
    salted_join,
    salt_mask,
)
from clickworth.sources.schemas import ATTRIBUTION_TABLE

METRICS = ("sessions", "conversions", "revenue")
TABLE_COLUMNS = tuple(ATTRIBUTION_TABLE.names)

# A join task handles this many rows anyway, so buckets with up to this many queries do not need salting.
MOST_UNSALTED_QUERIES = 100_000


@dataclass(frozen=True)
class AllocationSpec:
    """Columns used by an allocation. The last three fields allow multiple scenarios to be computed in one pass.

    Attributes:
        signals: Columns that form the bucket key.
        scope: Columns, present on both sides of the join, that partition the data into independent runs.
        metrics: Outcome columns to allocate.
        weightings: Suffixes ``s`` of the ``weighted_clicks<s>`` columns. Every metric is allocated once per
            weighting, and the suffix propagates to ``raw_<metric><s>`` and ``att_<metric><s>``.
    """

    signals: tuple[str, ...] = SIGNALS
    scope: tuple[str, ...] = ()
    metrics: tuple[str, ...] = METRICS
    weightings: tuple[str, ...] = ("",)

    @property
    def bucket(self) -> list[str]:
        return [*self.scope, *self.signals]

    @property
    def page(self) -> list[str]:
        return [*self.scope, "page"]

    @property
    def measures(self) -> list[tuple[str, str]]:
        """The (metric, weighting suffix) pair of each allocated measure."""
        return [
            (metric, suffix) for suffix in self.weightings for metric in self.metrics
        ]

    @property
    def figures(self) -> list[str]:
        """The name of each allocated measure."""
        return [metric + suffix for metric, suffix in self.measures]


DEFAULT_SPEC = AllocationSpec()


def bucket_totals(
    weighted: DataFrame,
    layout: AllocationSpec = DEFAULT_SPEC,
    only: Column | None = None,
) -> DataFrame:
    """Sum weighted clicks and count queries per bucket. Expects one row per query and bucket.

    If the ``only`` predicate is given, buckets with no matching row are dropped. Totals always include every row.
    """
    weight_sums = (
        F.sum(f"weighted_clicks{suffix}").alias(f"bucket_weight{suffix}")
        for suffix in layout.weightings
    )
    query_count = F.count("*").alias("bucket_queries")
    totals = weighted.groupBy(*layout.bucket).agg(
        *weight_sums, query_count, salt_mask("query", where=only)
    )
    return totals if only is None else totals.filter(F.isnotnull(SALT_MASK))


def click_share(
    weighted: DataFrame,
    layout: AllocationSpec = DEFAULT_SPEC,
    outcomes: DataFrame | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Add each query's ``share`` of its bucket's weighted clicks, or null if the bucket's total weight is zero.

    Rows with a null signal belong to no bucket and are dropped. Optional ``outcomes`` are joined to the bucket totals
    to avoid a second join on the query rows. The ``only`` predicate filters the output rows but not the denominator.
    """
    valid = weighted.filter(has_signals(layout.signals))
    buckets = bucket_totals(valid, layout, only)
    if outcomes is not None:
        buckets = buckets.join(outcomes, layout.bucket, "left")
    shares = {
        f"share{suffix}": F.try_divide(
            f"weighted_clicks{suffix}", f"bucket_weight{suffix}"
        )
        for suffix in layout.weightings
    }
    filtered = valid if only is None else valid.filter(only)
    return salted_join_groups(filtered, buckets, layout.bucket, ["query"]).withColumns(
        shares
    )


def has_skewed_bucket(shares: DataFrame) -> bool:
    """Check stored ``click_share`` output for a bucket too large for one task. Parquet statistics usually suffice."""
    return shares.filter(F.col("bucket_queries") > MOST_UNSALTED_QUERIES).count() > 0


def allocate_outcomes(
    weighted: DataFrame,
    outcomes: DataFrame,
    layout: AllocationSpec = DEFAULT_SPEC,
    *,
    has_shares: bool = False,
    crowded: bool = True,
) -> DataFrame:
    """Add ``raw_<metric>``, each query's share of ``bucket_<metric>``, which is treated as 0 unless ``matched``.

    Set ``has_shares`` if the input already comes from ``click_share`` and only needs joining to the outcomes. That
    join is salted unless ``crowded`` is false, meaning that no bucket is skewed.
    """
    per_bucket = outcomes.selectExpr(
        *layout.bucket, *(f"{metric} AS bucket_{metric}" for metric in layout.metrics)
    )
    if not has_shares:
        shares = click_share(weighted, layout, per_bucket)
    elif crowded:
        shares = salted_join(weighted, per_bucket, layout.bucket, ["query"])
    else:
        shares = weighted.join(per_bucket, layout.bucket, "left")
    return shares.selectExpr(
        "*",
        f"bucket_{layout.metrics[0]} IS NOT NULL AS matched",
        *(
            f"share{suffix} * nvl(bucket_{metric}, 0) AS raw_{metric}{suffix}"
            for metric, suffix in layout.measures
        ),
    )


def query_page_rollup(
    allocations: DataFrame,
    min_clicks: int | Column,
    layout: AllocationSpec = DEFAULT_SPEC,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by query and page, keeping pairs with at least ``min_clicks``. ``carry`` lists pass-through columns."""
    pairs = allocations.groupBy(*layout.scope, "query", "page", "intent", *carry).agg(
        F.sum("clicks").alias("clicks"),
        F.count("*").alias("buckets"),
        F.count_if("matched").alias("matched_buckets"),
        *(F.expr(f"sum(raw_{name}) AS raw_{name}") for name in layout.figures),
        F.avg("bucket_queries").alias("avg_competitors_per_bucket"),
    )
    return pairs.filter(F.col("clicks") >= min_clicks)


def page_kept_totals(
    pairs: DataFrame, layout: AllocationSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count each page's retained queries and sum their allocated outcomes."""
    raw_sums = (F.expr(f"sum(raw_{name}) AS kept_{name}") for name in layout.figures)
    return pairs.groupBy(*layout.page).agg(
        F.count("*").alias("candidates_on_page"), *raw_sums, salt_mask("query")
    )


def page_outcome_totals(
    outcomes: DataFrame, layout: AllocationSpec = DEFAULT_SPEC
) -> DataFrame:
    """Sum organic outcomes per page, including buckets with no matching search click."""
    return outcomes.groupBy(*layout.page).agg(
        *(F.sum(metric).alias(f"total_{metric}") for metric in layout.metrics)
    )


def page_scale_factors(
    pairs: DataFrame, outcomes: DataFrame, layout: AllocationSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute each page's scale factors as total / retained outcomes, or null if no outcomes were retained."""
    pages = page_kept_totals(pairs, layout).join(
        page_outcome_totals(outcomes, layout), layout.page, "left"
    )
    factors = (
        f"try_divide(total_{metric}, kept_{metric}{suffix}) AS {metric}{suffix}_factor"
        for metric, suffix in layout.measures
    )
    return pages.fillna(0, [f"total_{metric}" for metric in layout.metrics]).selectExpr(
        "*", *factors
    )


def renormalize_pages(
    pairs: DataFrame, outcomes: DataFrame, layout: AllocationSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add page-level aggregates and ``att_<metric>``, scaled so that each page's retained queries sum to its total."""
    joined = salted_join_groups(
        pairs, page_scale_factors(pairs, outcomes, layout), layout.page, ["query"]
    )
    return joined.selectExpr(
        "*", *(f"raw_{name} * {name}_factor AS att_{name}" for name in layout.figures)
    )


def impute_revenue(
    rescaled: DataFrame, value_per_conversion: float | Column, policy: str = "floor"
) -> DataFrame:
    """Set ``att_revenue`` from ``measured_revenue`` and ``imputed_revenue`` (conversions times a fixed value)."""
    measured = F.col("att_revenue")
    imputed = F.col("att_conversions") * value_per_conversion
    return rescaled.withColumns(
        {
            "measured_revenue": measured,
            "imputed_revenue": imputed,
            "att_revenue": combine_revenue(measured, imputed, policy),
        }
    )


def score_confidence(rescaled: DataFrame, config: AttributionConfig) -> DataFrame:
    """Add ``confidence``, a heuristic rating of how reliable each row's allocation is."""
    return rescaled.withColumn(
        "confidence",
        confidence_level(F.col("candidates_on_page"), F.col("clicks"), config),
    )


def finalize_attribution(
    rescaled: DataFrame,
    config: AttributionConfig,
    *leading_cols: str,
    value_per_conversion: Column | None = None,
) -> DataFrame:
    """Select ``leading_cols`` and the attribution table columns, rounding only after imputation and scoring."""
    value = (
        config.value_per_conversion
        if value_per_conversion is None
        else value_per_conversion
    )
    scored = score_confidence(
        impute_revenue(rescaled, value, config.revenue_policy), config
    )
    output_cols = (
        (
            round_half_away(F.col(name), DECIMALS[name]).alias(name)
            if name in DECIMALS
            else name
        )
        for name in TABLE_COLUMNS
    )
    return scored.select(*leading_cols, *output_cols)
