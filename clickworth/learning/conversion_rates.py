"""Fit per-intent and per-query conversion rates to the conversions observed in each bucket."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworth.config import INTENTS, AttributionConfig
from clickworth.functions.measures import total
from clickworth.operators.intent import classify_intent
from clickworth.operators.search import has_signals
from clickworth.operators.skew import (
    SALT_MASK,
    salted_join_groups,
    salted_join,
    salt_mask,
    with_group_totals,
)
from clickworth.plans.attribution import Attribution
from clickworth.sources.scratch import IterationCheckpoint, materialize


def learn_intent_weights(
    buckets: DataFrame, outcomes: DataFrame, config: AttributionConfig
) -> DataFrame:
    """Fit a non-negative conversion rate per intent and derive weights scaled to the largest configured weight.

    A bucket's conversions are modelled as the sum of clicks times rate over its intents. Squared errors are divided
    by the bucket's clicks, since the variance of a count grows with its size. Spark aggregates all buckets into the
    5 x 5 normal equations in one pass, and the driver solves them exactly.
    """
    signals = list(config.signals)
    examples = (
        classify_intent(buckets.filter(has_signals(signals)), config)
        .groupBy(*signals)
        .agg(
            total("clicks").alias("clicks"),
            *(total("clicks", F.col("intent") == i).alias(i) for i in INTENTS),
        )
        .join(outcomes.select(*signals, "conversions"), signals, "left")
    )

    def build_dot_products_sql(column: str) -> str:
        return f"array({', '.join(f'nvl(sum({intent} / clicks * {column}), 0)' for intent in INTENTS)})"

    clicks, target, *gram = examples.agg(
        F.array(*map(total, INTENTS)),
        *(
            F.expr(build_dot_products_sql(column))
            for column in ("conversions", *INTENTS)
        ),
    ).first()
    rates = _solve_nnls(np.array(gram), np.array(target)).tolist()

    max_weight = max(config.weights.values())
    max_rate = max(rates)
    rows = (
        F.struct(
            F.lit(intent).alias("intent"),
            F.lit(intent_clicks).cast("long").alias("clicks"),
            F.lit(config.weights[intent]).alias("default_weight"),
            F.lit(rate).alias("conversion_rate"),
            (F.try_divide(F.lit(rate), F.lit(max_rate)) * max_weight).alias(
                "learned_weight"
            ),
        )
        for intent, intent_clicks, rate in zip(INTENTS, clicks, rates)
    )
    return buckets.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*rows))
    )


def _solve_nnls(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares by trying every subset of non-zero coefficients, as there are only five."""
    size = len(target)
    # Normalize so that an intent with very few clicks does not make the matrix look rank-deficient.
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    scaled_gram = gram / np.outer(scale, scale)
    scaled_target = target / scale
    candidates = [np.zeros(size)]
    for support in (
        list(subset)
        for count in range(1, size + 1)
        for subset in combinations(range(size), count)
    ):
        submatrix = scaled_gram[np.ix_(support, support)]
        if np.linalg.matrix_rank(submatrix) == len(support):
            rates = np.zeros(size)
            rates[support] = (
                np.linalg.solve(submatrix, scaled_target[support]) / scale[support]
            )
            candidates.append(rates)
    feasible = (rates for rates in candidates if rates.min() >= 0)
    return min(feasible, key=lambda rates: rates @ gram @ rates - 2 * rates @ target)


def fit_query_conversion_rates(
    attribution: Attribution, iterations: int = 10, prior_clicks: float = 10.0
) -> DataFrame:
    """Fit a conversion rate for each query with matched clicks using expectation-maximisation (EM).

    Rates start at the intent weights. Each iteration allocates a bucket's conversions in proportion to clicks times
    rate, then sets each rate to the query's conversions per click, smoothed with ``prior_clicks`` clicks at the site's
    mean rate. Buckets without conversions have nothing to allocate, so the iterations process only the few that
    convert, and use numeric surrogate keys for queries and buckets instead of their long string keys.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    surrogate_key = F.monotonically_increasing_id()
    outcomes = attribution.outcomes.select(
        *attribution.config.signals,
        surrogate_key.alias("bucket"),
        F.col("conversions").alias("at_stake"),
    )
    joinable = attribution.weighted.filter(has_signals(attribution.config.signals))
    joined = salted_join(
        materialize(joinable.drop("impressions")),
        outcomes,
        attribution.config.signals,
        ["query"],
        "inner",
    )
    matched = materialize(
        joined.select(
            "query", "intent", "intent_weight", "bucket", "clicks", "at_stake"
        )
    )

    bucket_totals = matched.groupBy("bucket", "at_stake").agg(
        F.sum("clicks").alias("clicks")
    )
    mean_rate = (
        bucket_totals.agg(F.try_divide(F.sum("at_stake"), F.sum("clicks"))).first()[0]
        or 0.0
    )
    smoothed_rate = (F.col("conversions") + prior_clicks * mean_rate) / (
        F.col("query_clicks") + prior_clicks
    )

    query_totals = matched.groupBy("query", "intent").agg(
        F.sum("clicks").alias("query_clicks"), salt_mask("bucket")
    )
    queries = materialize(query_totals.withColumn("id", surrogate_key))
    converting = salted_join_groups(
        matched.filter("at_stake > 0"), queries.drop("intent"), ["query"], ["bucket"]
    )
    query_buckets = materialize(converting.drop("query", "intent"))

    with_rates = query_buckets.withColumn("rate", F.col("intent_weight"))
    checkpoint = IterationCheckpoint()
    for _ in range(iterations):
        with_totals = with_group_totals(
            with_rates, ["bucket"], ["id"], F.expr("sum(clicks * rate) AS all_claims")
        )
        expected_conversions = total(
            F.expr("try_divide(clicks * rate, all_claims) * at_stake")
        ).alias("conversions")
        allocated = checkpoint.materialize(
            with_totals.groupBy("id", "query_clicks").agg(
                expected_conversions, salt_mask("bucket")
            )
        )
        with_rates = salted_join_groups(
            query_buckets,
            allocated.select("id", smoothed_rate.alias("rate"), SALT_MASK),
            ["id"],
            ["bucket"],
        )

    fitted = queries.join(allocated.select("id", "conversions"), "id", "left").fillna(
        {"conversions": 0.0}
    )
    return fitted.select(
        "query",
        "intent",
        F.col("query_clicks").alias("clicks"),
        "conversions",
        smoothed_rate.alias("conversion_rate"),
    )
