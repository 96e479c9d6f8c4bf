"""An intent classifier trained on manual labels to cover queries that the keyword rules miss."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworth.config import INTENTS, AttributionConfig
from clickworth.diagnostics.vocabulary import filter_valid_labels
from clickworth.functions.measures import total
from clickworth.functions.text import intent_of, split_words
from clickworth.operators.search import distinct_queries
from clickworth.operators.skew import join_lookup
from clickworth.sources.scratch import materialize

# Pseudo-count added to each feature, distributed according to the class priors, to dampen rare features.
_SMOOTHING = 5.0
# Label weights and log-likelihood ratios are summed in fixed point, so predictions do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


class IntentPredictions(NamedTuple):
    """Predicted intent per query, and one row comparing model and rule accuracy on the held-out labels."""

    predictions: DataFrame
    evaluation: DataFrame


def learn_intent_classifier(
    search: DataFrame,
    labels: DataFrame,
    config: AttributionConfig,
    held_out_from: date,
    damp_repeats: bool = True,
) -> IntentPredictions:
    """Train naive Bayes on labels dated before ``held_out_from``, and classify every query in either input.

    A query's features are its words and its rule-based intent. Training is one aggregation by feature and the model is
    a table, so neither the labels nor the vocabulary need to fit on one machine. With ``damp_repeats``, n labels of one
    query have a total weight of 1 + ln n, so that no query dominates; otherwise all labels have equal weight.
    """
    valid_labels = filter_valid_labels(labels)
    training = materialize(
        _votes_per_query(
            valid_labels.filter(F.col("labelled_on") < held_out_from), damp_repeats
        )
    )
    class_totals = (
        training.agg(*(total(intent).alias(intent) for intent in INTENTS))
        .first()
        .asDict()
    )
    queries = distinct_queries(
        search.select("query").unionByName(labels.select("query"))
    )
    rule_predictions = _with_rule_intent(queries, config)

    if any(class_totals.values()):
        smoothed_total = sum(class_totals.values()) + len(INTENTS) * _FIXED_POINT_SCALE
        priors = {
            intent: (class_totals[intent] + _FIXED_POINT_SCALE) / smoothed_total
            for intent in INTENTS
        }
        model = materialize(
            _feature_log_likelihood_ratios(
                _explode_features(_with_rule_intent(training, config)), priors
            )
        )
        predictions = _predict(rule_predictions, model, priors)
    else:
        predictions = rule_predictions.selectExpr(
            "*", "rule_intent AS predicted_intent", "double(NULL) AS probability"
        )
    predictions = materialize(predictions)

    majority_class = max(INTENTS, key=class_totals.get)
    held_out = valid_labels.filter(F.col("labelled_on") >= held_out_from)
    return IntentPredictions(
        predictions, _evaluate(predictions, held_out, majority_class)
    )


def _votes_per_query(labels: DataFrame, damp_repeats: bool) -> DataFrame:
    label_weight = (
        _FIXED_POINT_SCALE * (1 + F.log(F.count("*"))) / F.count("*")
        if damp_repeats
        else _FIXED_POINT_SCALE
    )
    return labels.groupBy("query").agg(
        *(
            (F.count_if(F.col("intent") == intent) * label_weight)
            .cast("long")
            .alias(intent)
            for intent in INTENTS
        )
    )


def _with_rule_intent(df: DataFrame, config: AttributionConfig) -> DataFrame:
    return df.withColumn("rule_intent", intent_of(F.col("query"), config))


def _explode_features(df: DataFrame) -> DataFrame:
    # The space in the prefix prevents the rule feature from colliding with a real word.
    rule_feature = F.concat(F.lit("rule "), "rule_intent")
    features = F.array_append(
        F.array_distinct(split_words(F.col("query"))), rule_feature
    )
    return df.withColumn("cue", F.explode(features))


def _feature_log_likelihood_ratios(
    features: DataFrame, priors: dict[str, float]
) -> DataFrame:
    """Compute the smoothed log(P(intent | feature) / P(intent)) for each feature and intent, in fixed point."""
    total_weight = F.sum(F.expr(" + ".join(INTENTS)))

    def compute_log_ratio(intent: str) -> Column:
        posterior = (
            F.sum(intent) / _FIXED_POINT_SCALE + _SMOOTHING * priors[intent]
        ) / (total_weight / _FIXED_POINT_SCALE + _SMOOTHING)
        return (
            (F.log(posterior / priors[intent]) * _FIXED_POINT_SCALE)
            .cast("long")
            .alias(intent)
        )

    return features.groupBy("cue").agg(*map(compute_log_ratio, INTENTS))


def _predict(
    queries: DataFrame, model: DataFrame, priors: dict[str, float]
) -> DataFrame:
    """Predict each query's intent, using a surrogate key to avoid shuffling the query text once per word."""
    indexed_queries = materialize(
        queries.withColumn("number", F.monotonically_increasing_id())
    )
    log_ratios = join_lookup(
        _explode_features(indexed_queries).select("number", "cue"),
        model,
        ["cue"],
        ["number"],
    )
    scores = log_ratios.groupBy("number").agg(
        *(
            (total(intent) / _FIXED_POINT_SCALE + F.log(F.lit(priors[intent]))).alias(
                intent
            )
            for intent in INTENTS
        )
    )
    max_score = F.greatest(*INTENTS)
    return indexed_queries.join(scores, "number").select(
        "query",
        "rule_intent",
        F.coalesce(
            *(F.when(F.col(intent) == max_score, intent) for intent in INTENTS)
        ).alias("predicted_intent"),
        (1 / sum(F.exp(F.col(intent) - max_score) for intent in INTENTS)).alias(
            "probability"
        ),
    )


def _evaluate(
    predictions: DataFrame, held_out: DataFrame, majority_class: str
) -> DataFrame:
    label_counts = held_out.groupBy("query", "intent").agg(F.count("*").alias("labels"))
    prediction_cols = {
        "model": F.col("predicted_intent"),
        "rule": F.col("rule_intent"),
        "commonest_label": F.lit(majority_class),
    }
    accuracies = (
        F.try_divide(
            total("labels", F.col("intent") == prediction), total("labels")
        ).alias(f"{name}_accuracy")
        for name, prediction in prediction_cols.items()
    )
    return label_counts.join(predictions, "query").agg(
        total("labels").alias("held_out_labels"), *accuracies
    )
