"""Cluster search queries into themes by their words, so that long-tail queries can be evaluated in aggregate."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickworth.config import KEYWORD_INTENTS, AttributionConfig, SettingsError
from clickworth.functions.measures import total
from clickworth.operators.skew import join_lookup, with_group_totals
from clickworth.sources.scratch import IterationCheckpoint, materialize

NO_THEME = "(other)"
MIN_SUPPORT = 3

# Prepositions that are common in searches but missing from Spark's English stop words.
_EXTRA_STOP_WORDS = ("beside", "near", "per", "versus", "via", "within", "without")
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}\p{N}_']*"
_TOP_WORDS_PER_THEME = 5
# Odds that a query word is drawn from the query's theme rather than from the background distribution.
_THEME_ODDS = 9.0


class QueryThemes(NamedTuple):
    """Per-theme totals and the theme assigned to each query."""

    themes: DataFrame
    assignments: DataFrame


def discover_query_themes(
    allocations: DataFrame,
    config: AttributionConfig,
    min_support: int = MIN_SUPPORT,
    stop_words: Sequence[str] | None = None,
) -> QueryThemes:
    """Cluster all allocated queries into themes and aggregate their clicks, conversions and revenue.

    Queries are too short for distance-based clustering, so each theme is modelled as a word distribution and each query
    is assigned to its most likely theme. The number of themes is inferred from the data: any word that occurs in at
    least ``min_support`` queries can seed and name one. Each iteration re-estimates the distributions and reassigns the
    queries until convergence, which absorbs related words and eliminates themes that duplicate a larger one. Brand and
    intent words have their own reports and are ignored. A query that shares no word with any theme gets ``NO_THEME``.
    """
    if min_support < 2:
        raise SettingsError("a theme needs the support of at least two queries")
    metrics = {
        "clicks": "clicks",
        "conversions": "raw_conversions",
        "revenue": "raw_revenue",
    }
    totals = allocations.groupBy("query").agg(
        *(total(column).alias(name) for name, column in metrics.items())
    )
    queries = materialize(totals.withColumn("words", _topic_words(config, stop_words)))
    query_count = queries.count()
    query_words = materialize(_sort_words_by_document_frequency(queries))

    counts_checkpoint = IterationCheckpoint()
    profiles_checkpoint = IterationCheckpoint()
    seen_checksums = set()
    profiles = profiles_checkpoint.materialize(
        _build_seed_profiles(query_words, min_support)
    )
    # The profiles determine the next assignment, so a repeated checksum means convergence or a cycle.
    while (
        checksum := profiles.agg(F.bit_xor(F.xxhash64(*profiles.columns))).first()[0]
    ) not in seen_checksums:
        seen_checksums.add(checksum)
        counts = counts_checkpoint.materialize(
            _word_counts(_assign_themes(query_words, profiles))
        )
        profiles = profiles_checkpoint.materialize(
            _build_theme_profiles(counts, query_count, min_support)
        )
    assignments = materialize(_assign_themes(queries, profiles))

    is_long_tail = F.col("clicks") < config.min_clicks
    summary = assignments.groupBy("theme").agg(
        F.expr("min(struct(-clicks, query)).query").alias("top_query"),
        F.count("*").alias("queries"),
        *(F.sum(name).alias(name) for name in metrics),
        F.try_divide(F.sum("revenue"), F.sum("clicks")).alias("revenue_per_click"),
        F.count_if(is_long_tail).alias("long_tail_queries"),
        *(
            total(name, is_long_tail).alias(f"long_tail_{name}")
            for name in ("clicks", "revenue")
        ),
    )
    word_rank = F.row_number().over(
        Window.partitionBy("theme").orderBy(F.desc("uses"), "word")
    )
    ranked = (
        profiles.withColumn("rank", word_rank)
        .filter(F.col("rank") <= _TOP_WORDS_PER_THEME)
        .groupBy("theme")
    )
    top_words = ranked.agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(rank, word))).word, ', ') AS top_words"
        )
    )
    themes = summary.join(top_words, "theme", "left").select(
        "theme", "top_words", *summary.columns[1:]
    )
    return QueryThemes(themes, assignments.select("query", "theme", *metrics))


def _topic_words(config: AttributionConfig, stop_words: Sequence[str] | None) -> Column:
    if stop_words is None:
        stop_words = [
            *StopWordsRemover.loadDefaultStopWords("english"),
            *_EXTRA_STOP_WORDS,
        ]
    intent_words = [
        phrase
        for intent in KEYWORD_INTENTS
        for phrase in getattr(config, f"{intent}_words")
    ]
    ignored = " ".join(
        [*stop_words, *config.brand_terms, *config.brand_tokens, *intent_words]
    )
    return F.array_except(
        F.regexp_extract_all("query", F.lit(_WORD_PATTERN), 0),
        F.split(F.lit(ignored), "[ -]"),
    )


def _sort_words_by_document_frequency(queries: DataFrame) -> DataFrame:
    """Sort each query's ``words`` by descending document frequency (``spreads``), dropping queries without words."""
    exploded = queries.select("query", F.explode("words").alias("word"))
    frequencies = with_group_totals(
        exploded, ["word"], ["query"], F.count("*").alias("spread")
    )
    ordered = F.sort_array(F.collect_list(F.struct("spread", "word")), asc=False)
    return frequencies.groupBy("query").agg(
        ordered["word"].alias("words"), ordered["spread"].alias("spreads")
    )


def _build_seed_profiles(queries: DataFrame, min_support: int) -> DataFrame:
    """Build a one-word profile for each word with enough support, so each query is assigned to its most topical word.

    A generic word such as "manual" can be more frequent than any topic word, but co-occurs with all of them. Each word
    is therefore mapped to a ``home``: the word that most often ranks first in the queries containing it. A seed's prior
    grows with the number of queries whose words all map to it.
    """
    leads = queries.select(
        "query",
        F.col("words")[0].alias("lead"),
        F.col("spreads")[0].alias("lead_spread"),
        "words",
    )
    cooccurrences = (
        leads.withColumn("word", F.explode("words"))
        .groupBy("word", "lead", "lead_spread")
        .count()
    )
    top_lead = F.max(F.struct("count", -F.col("lead_spread"), "lead"))["lead"].alias(
        "home"
    )
    top_leads = materialize(
        cooccurrences.groupBy("word").agg(top_lead, F.sum("count").alias("uses"))
    )
    joined = join_lookup(
        queries.select("query", F.explode("words").alias("word")),
        top_leads,
        ["word"],
        ["query"],
    )
    topical = (
        joined.groupBy("query")
        .agg(F.min("home").alias("word"), F.max("home").alias("last"))
        .filter("word = last")
    )
    seeds = top_leads.filter(F.col("uses") >= min_support).join(
        topical.groupBy("word").count(), "word", "left"
    )
    prior = F.zeroifnull("count") + F.col("uses") / (F.col("uses") + 1)
    return seeds.select(
        F.col("word").alias("theme"),
        "word",
        "uses",
        prior.alias("prior"),
        F.lit(0).alias("evidence"),
    )


def _assign_themes(queries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each query's most likely ``theme``."""
    words = queries.repartition("query").withColumn("word", F.explode_outer("words"))
    scores = (
        join_lookup(words, profiles, ["word"], ["query"])
        .groupBy(*queries.columns, "theme")
        .agg((F.max("prior") + F.sum("evidence")).alias("score"))
    )
    best_theme = F.coalesce(F.max(F.struct("score", "theme"))["theme"], F.lit(NO_THEME))
    return scores.groupBy(*queries.columns).agg(best_theme.alias("theme"))


def _word_counts(assignments: DataFrame) -> DataFrame:
    """Count word occurrences per theme. The ``queries`` column counts each query once, under its first word."""
    exploded = assignments.select(
        "theme", F.posexplode(F.arrays_zip("words", "spreads")).alias("at", "use")
    )
    grouped = exploded.groupBy(
        "theme",
        F.col("use.words").alias("word"),
        F.col("use.spreads").alias("all_uses"),
    )
    return grouped.agg(
        F.count("*").alias("uses"), F.count_if(F.col("at") == 0).alias("queries")
    )


def _build_theme_profiles(
    counts: DataFrame, query_count: int, min_support: int
) -> DataFrame:
    """Compute log-likelihoods for each theme's words, as integer millionths so that sums are exact in any order.

    A word belongs to a theme if at least two, and at least half, of its occurrences are in that theme. Other words
    carry no evidence for the theme. Themes with fewer than ``min_support`` queries are dropped.
    """
    stats = with_group_totals(
        counts, ["theme"], ["word"], F.sum("queries").alias("theme_queries")
    )
    supported = (F.col("theme") != NO_THEME) & (F.col("theme_queries") >= min_support)
    lift = (F.col("uses") / F.col("theme_queries")) / (F.col("all_uses") / query_count)
    log_scores = {
        "prior": F.log("theme_queries"),
        "evidence": F.log1p(_THEME_ODDS * lift),
    }
    scaled = (
        (value * 1_000_000).cast("long").alias(name)
        for name, value in log_scores.items()
    )
    return stats.filter(supported & F.expr("uses > 1 AND 2 * uses >= all_uses")).select(
        "theme", "word", "uses", *scaled
    )
