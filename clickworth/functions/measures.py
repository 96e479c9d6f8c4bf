"""Rounding, aggregation, and the revenue and confidence rules for attributed rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig

# Decimal places for each metric in the published attribution table.
DECIMALS = {
    "att_sessions": 2,
    "att_conversions": 4,
    "att_revenue": 2,
    "avg_competitors_per_bucket": 1,
}

_ROUNDING_TOLERANCE = 1e-7


def round_half_away(value: Column, decimals: int) -> Column:
    """Round half away from zero, with a tolerance for floating-point error.

    Splitting cents evenly often produces exact halves. Without the tolerance, the last digit would depend on the
    nondeterministic order in which tasks sum their rows.
    """
    return F.round(value + F.signum(value) * _ROUNDING_TOLERANCE, decimals)


def to_cents(value: Column) -> Column:
    """Round a monetary amount to its published precision."""
    return round_half_away(value, DECIMALS["att_revenue"])


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null when there is nothing to sum."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def rounded_total(column: str, where: Column | None = None) -> Column:
    """Return the ``total`` of an already rounded column, rounded again to remove floating-point error."""
    return F.round(total(column, where), max(DECIMALS.values()))


def combine_revenue(measured: Column, imputed: Column, policy: str) -> Column:
    """Combine measured and imputed revenue according to ``policy``. Either input may be null."""
    if policy == "fallback":
        return F.coalesce(measured, imputed)
    max_revenue = F.greatest(measured, imputed)
    return (
        F.when(measured.isNotNull() & imputed.isNotNull(), max_revenue)
        if policy == "strict"
        else max_revenue
    )


def confidence_level(
    candidates: Column, clicks: Column, config: AttributionConfig
) -> Column:
    """Return HIGH for many clicks and few candidate queries, LOW for few clicks or many candidates, else MEDIUM."""
    return (
        F.when(
            (candidates <= config.high_max_candidates)
            & (clicks >= config.high_min_clicks),
            "HIGH",
        )
        .when(
            (candidates >= config.low_min_candidates)
            | (clicks < config.low_below_clicks),
            "LOW",
        )
        .otherwise("MEDIUM")
    )
