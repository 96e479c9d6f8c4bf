"""Diagnostics for tuning the brand lists and intent keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworth.config import INTENTS, AttributionConfig
from clickworth.functions.measures import total
from clickworth.functions.text import intent_of, word_bigrams, split_words
from clickworth.operators.intent import brand_match
from clickworth.operators.search import has_visible_query
from clickworth.operators.summaries import share_of_total
from clickworth.sources.scratch import materialize


def _sum_clicks_by_query(buckets: DataFrame) -> DataFrame:
    return buckets.groupBy("query").agg(F.sum("clicks").alias("clicks"))


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Keep manual labels with a known intent and a non-empty query, and lowercase the query."""
    return labels.filter(
        has_visible_query() & F.col("intent").isin(*INTENTS)
    ).withColumn("query", F.lower("query"))


def brand_typo_candidates(
    buckets: DataFrame, config: AttributionConfig, max_distance: int = 2
) -> DataFrame:
    """Find words and bigrams in unbranded queries within ``max_distance`` edits of a brand term.

    Ties go to the term listed first. Edit distance is only computed for phrases close in length to the brand terms.
    """
    unbranded = brand_match(_sum_clicks_by_query(buckets), config).filter(
        "NOT branded AND NOT vetoed"
    )
    words = F.col("words")
    phrases = unbranded.withColumn("words", split_words(F.col("query"))).select(
        F.explode(F.array_union(words, word_bigrams(words))).alias("phrase"), "clicks"
    )
    lengths = [len(term) for term in config.brand_terms]
    candidates = phrases.filter(
        F.length("phrase").between(
            min(lengths) - max_distance, max(lengths) + max_distance
        )
    )
    phrase_totals = candidates.groupBy("phrase").agg(
        F.count("*").alias("queries"), F.sum("clicks").alias("clicks")
    )
    distances = (
        F.struct(F.levenshtein("phrase", F.lit(term)), F.lit(rank), F.lit(term))
        for rank, term in enumerate(config.brand_terms)
    )
    nearest_term = F.inline(F.array(F.array_min(F.array(*distances)))).alias(
        "distance", "rank", "brand_term"
    )
    matches = phrase_totals.select("*", nearest_term).filter(
        F.col("distance") <= max_distance
    )
    return matches.select(
        "phrase", "brand_term", F.col("distance").cast("long"), "queries", "clicks"
    )


def intent_word_candidates(allocations: DataFrame, min_clicks: int = 5) -> DataFrame:
    """Return words in informational queries with their ``lift``: conversion rate relative to all such queries."""
    metrics = {
        "clicks": "clicks",
        "conversions": "raw_conversions",
        "revenue": "raw_revenue",
    }
    totals = allocations.groupBy("query", "intent").agg(
        *(total(col).alias(name) for name, col in metrics.items())
    )
    # Filter after materializing so that bucket totals and query rows share one scan.
    queries = materialize(totals).filter("intent = 'informational'")
    baseline_rate = queries.agg(
        F.try_divide(F.sum("conversions"), F.sum("clicks"))
    ).scalar()
    return (
        queries.withColumn(
            "word", F.explode(F.array_distinct(split_words(F.col("query"))))
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("queries"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .filter(F.col("clicks") >= min_clicks)
        .withColumn(
            "lift", F.try_divide(F.col("conversions") / F.col("clicks"), baseline_rate)
        )
    )


def intent_rule_accuracy(
    buckets: DataFrame, labels: DataFrame, config: AttributionConfig
) -> DataFrame:
    """Build a confusion matrix of intent rules against each query's most common manual label, in queries and clicks."""
    votes = (
        filter_valid_labels(labels)
        .groupBy("query", "intent")
        .agg(F.count("*").alias("votes"))
    )
    labelled = votes.groupBy("query").agg(
        F.expr("min(struct(-votes, intent)).intent").alias("labelled_intent")
    )
    confusion_matrix = (
        labelled.join(_sum_clicks_by_query(buckets), "query", "left")
        .groupBy(
            "labelled_intent", intent_of(F.col("query"), config).alias("rule_intent")
        )
        .agg(F.count("*").alias("queries"), total("clicks").alias("clicks"))
    )
    return confusion_matrix.withColumn(
        "queries_share", share_of_total("queries", "labelled_intent")
    )
