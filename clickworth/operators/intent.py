"""Brand matching, intent classification and click weighting for DataFrames with a lowercased ``query`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig
from clickworth.functions import text


def brand_term_match(df: DataFrame, config: AttributionConfig) -> DataFrame:
    """Add ``term_match``, true if the query contains a brand term."""
    return df.withColumn(
        "term_match", text.contains_any(F.col("query"), config.brand_terms)
    )


def brand_token_match(df: DataFrame, config: AttributionConfig) -> DataFrame:
    """Add ``token_matches`` (count of brand tokens that prefix a word) and ``token_match`` (minimum count reached)."""
    query = F.col("query")
    tokens = config.brand_tokens
    return df.withColumns(
        {
            "token_matches": text.count_word_prefix_matches(query, tokens),
            "token_match": text.has_min_word_prefix_matches(
                query, tokens, config.brand_min_token_matches
            ),
        }
    )


def brand_veto(df: DataFrame, config: AttributionConfig) -> DataFrame:
    """Add ``vetoed``, true if a negative term shows that the query refers to something else with the brand's name."""
    return df.withColumn(
        "vetoed", text.contains_any(F.col("query"), config.brand_negative_terms)
    )


def brand_match(df: DataFrame, config: AttributionConfig) -> DataFrame:
    """Add the results of the term, token and negative-term rules, and the combined ``branded`` flag."""
    flagged = brand_veto(
        brand_token_match(brand_term_match(df, config), config), config
    )
    is_branded = (F.col("term_match") | F.col("token_match")) & ~F.col("vetoed")
    return flagged.withColumn("branded", is_branded).drop("token_match")


def classify_intent(df: DataFrame, config: AttributionConfig) -> DataFrame:
    """Add ``intent``: branded, transactional, commercial, navigational or, by default, informational."""
    return df.withColumn("intent", text.intent_of(F.col("query"), config))


def with_intent_weight(df: DataFrame, config: AttributionConfig) -> DataFrame:
    """Add ``intent_weight`` based on the existing ``intent`` column."""
    return df.withColumn(
        "intent_weight", text.intent_weight(F.col("intent"), config.weights)
    )


def weight_clicks(df: DataFrame, config: AttributionConfig) -> DataFrame:
    """Add ``intent_weight`` and ``weighted_clicks``, upweighting clicks that are more likely to convert."""
    return with_intent_weight(df, config).withColumn(
        "weighted_clicks", F.col("clicks") * F.col("intent_weight")
    )
