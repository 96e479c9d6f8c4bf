"""Predict conversion values from conversions with a known value."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig
from clickworth.functions.measures import total
from clickworth.functions.urls import relaxed_page
from clickworth.operators.events import flatten_events, is_conversion
from clickworth.operators.skew import salted_join
from clickworth.plans.attribution import window_sessions
from clickworth.sources.scratch import materialize

# Pseudo-count that shrinks each page's offset towards zero, so one outlier order cannot determine its value.
_SHRINKAGE = 1.0
# Clamping log values to this magnitude ensures that exp() returns a positive, finite double.
_LOG_LIMIT = 700.0


class ConversionValues(NamedTuple):
    """Predicted values per event name and landing page, and one row of error metrics on held-out conversions."""

    predictions: DataFrame
    evaluation: DataFrame


def learn_conversion_values(
    events: DataFrame, config: AttributionConfig, held_out_from: date
) -> ConversionValues:
    """Train on conversions with a value before ``held_out_from``, and predict for each event name and landing page.

    Values are heavy-tailed, so the model is fitted in log space: a baseline per event name, plus an offset per landing
    page that is shared across its event names and URL variants. Pages without training data fall back to the baseline.
    """
    conversions = materialize(
        _count_conversions_by_landing_page(events, config, held_out_from)
    )
    training, held_out = (
        conversions.filter(f"log_value IS NOT NULL AND {predicate}")
        for predicate in ("NOT later", "later")
    )

    # The rollup returns one row per configured conversion event, plus an overall row with a null name. The median is
    # only an evaluation benchmark, and rounding to three decimals bounds the distinct values it keeps in memory.
    median_value = F.percentile(F.round("log_value", 3), 0.5, F.col("events"))
    event_stats = (
        training.rollup("event_name")
        .agg(_weighted_mean(F.col("log_value")), median_value)
        .collect()
    )
    mean, median = (
        _lookup_event_level({row[0]: row[stat_index] for row in event_stats})
        for stat_index in (1, 2)
    )

    offsets = training.groupBy("relaxed_page").agg(
        _weighted_mean(F.col("log_value") - mean, _SHRINKAGE).alias("offset")
    )
    predicted = mean + F.zeroifnull("offset")
    clamped = F.when(
        predicted.isNotNull(),
        F.greatest(F.lit(-_LOG_LIMIT), F.least(predicted, F.lit(_LOG_LIMIT))),
    )

    conversion_counts = conversions.groupBy(
        "event_name", "landing_page", "relaxed_page"
    ).agg(
        total("events").alias("conversions"),
        total("events", F.isnull("log_value")).alias("without_value"),
    )
    predictions = salted_join(
        conversion_counts, offsets, ["relaxed_page"], ["landing_page"]
    ).select(
        "event_name",
        "landing_page",
        "conversions",
        "without_value",
        F.exp(clamped).alias("predicted_value"),
    )
    evaluation = salted_join(
        held_out, offsets, ["relaxed_page"], ["landing_page", "log_value"]
    ).agg(
        total("events").alias("held_out_examples"),
        _weighted_mean(F.abs(F.col("log_value") - predicted)).alias("model_log_error"),
        _weighted_mean(F.abs(F.col("log_value") - median)).alias("median_log_error"),
    )
    return ConversionValues(predictions, evaluation)


def _weighted_mean(value: Column, pseudo_count: float = 0.0) -> Column:
    return F.try_divide(F.sum(value * F.col("events")), F.sum("events") + pseudo_count)


def _lookup_event_level(baselines: dict[str | None, float]) -> Column:
    """Look up the baseline for the row's event name, falling back to the overall baseline."""
    cases = (
        F.when(F.col("event_name") == name, baseline)
        for name, baseline in baselines.items()
        if name is not None
    )
    return F.coalesce(*cases, F.lit(baselines.get(None)).cast("double"))


def _count_conversions_by_landing_page(
    events: DataFrame, config: AttributionConfig, held_out_from: date
) -> DataFrame:
    """Count conversion events by name, landing page, train/holdout period and nullable ``log_value``."""
    # A struct join key makes the comparison of user IDs null-safe, consistent with sessionization.
    session_key = F.struct("session_id", "user_pseudo_id").alias("session")
    group_cols = {
        "event_name": F.col("event_name"),
        "later": F.col("data_date") >= held_out_from,
        "log_value": F.when(F.col("event_value") > 0, F.log("event_value")),
    }
    conversions = flatten_events(
        events.filter(is_conversion(config)), config, config.window
    ).filter("session_id IS NOT NULL")
    event_counts = materialize(
        conversions.withColumns(group_cols)
        .groupBy(session_key, *group_cols)
        .agg(F.count("*").alias("events"))
    )
    converting_sessions = window_sessions(events, config).filter(
        "conversions > 0 AND landing_page IS NOT NULL"
    )
    return (
        salted_join(
            event_counts,
            converting_sessions.select(session_key, "landing_page"),
            ["session"],
            list(group_cols),
            "inner",
        )
        .groupBy("landing_page", *group_cols)
        .agg(F.sum("events").alias("events"))
        .withColumn("relaxed_page", relaxed_page(F.col("landing_page")))
    )
