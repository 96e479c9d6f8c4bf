"""Match lowercased search queries against brand lists and intent keywords.

Only ASCII letters, digits and the underscore count as word characters. Word boundaries are written as lookarounds
because the meaning of ``\\b`` next to an accented letter differs between Java versions.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickworth.config import KEYWORD_INTENTS, AttributionConfig

_WORD_START = r"(?<!\w)"
_WORD_END = r"(?!\w)"

# Lowercased strings, matched literally: a sequence shared by all rows, or an array column of per-row values.
Texts = Sequence[str] | Column


def contains_any(query: Column, phrases: Texts) -> Column:
    """Check whether the query contains any of the phrases as a substring."""
    if isinstance(phrases, Column):
        return F.exists(phrases, lambda phrase: query.contains(phrase))
    return reduce(
        operator.or_, (query.contains(phrase) for phrase in phrases), F.lit(False)
    )


def count_word_prefix_matches(query: Column, prefixes: Texts) -> Column:
    """Count the prefixes that start a word in the query. A substring check skips the regex for most rows."""

    def mark_word_starts(text: Column) -> Column:
        # An uppercase marker cannot occur in lowercased text. Marking word starts lets one regex serve all prefixes.
        return F.concat(F.lit("A"), F.regexp_replace(text, r"\W", "$0A"))

    def is_word_prefix(prefix: Column) -> Column:
        return query.contains(prefix) & mark_word_starts(query).contains(
            mark_word_starts(prefix)
        )

    if isinstance(prefixes, Column):
        return F.size(F.filter(prefixes, is_word_prefix)).cast("long")
    return sum(
        (is_word_prefix(F.lit(prefix)).cast("long") for prefix in prefixes),
        F.lit(0).cast("long"),
    )


def has_min_word_prefix_matches(
    query: Column, prefixes: Texts, min_matches: int | Column
) -> Column:
    """Check whether at least ``min_matches`` prefixes start a word. Never true without prefixes, even if it is 0."""
    has_prefixes = (
        F.size(prefixes) > 0 if isinstance(prefixes, Column) else F.lit(bool(prefixes))
    )
    return has_prefixes & (count_word_prefix_matches(query, prefixes) >= min_matches)


def matches_brand(
    query: Column,
    terms: Texts,
    tokens: Texts,
    min_tokens: int | Column,
    negatives: Texts,
) -> Column:
    """Check whether the query contains a brand term or enough brand tokens, and no negative term."""
    mentions_brand = contains_any(query, terms) | has_min_word_prefix_matches(
        query, tokens, min_tokens
    )
    return mentions_brand & ~contains_any(query, negatives)


def is_branded(query: Column, config: AttributionConfig) -> Column:
    """Apply ``matches_brand`` with the configured brand lists."""
    return matches_brand(
        query,
        config.brand_terms,
        config.brand_tokens,
        config.brand_min_token_matches,
        config.brand_negative_terms,
    )


def intent_of(
    query: Column, config: AttributionConfig, branded: Column | None = None
) -> Column:
    """Return the first intent that matches the query. ``branded`` overrides the configured brand check."""
    intent = F.when(
        is_branded(query, config) if branded is None else branded, "branded"
    )
    for name in KEYWORD_INTENTS:
        pattern = getattr(config, f"{name}_pattern") or _whole_words(
            getattr(config, f"{name}_words")
        )
        if pattern:
            intent = intent.when(query.rlike(pattern), name)
    return intent.otherwise("informational")


def _whole_words(phrases: Sequence[str]) -> str | None:
    return (
        f"{_WORD_START}(?:{'|'.join(map(re.escape, phrases))}){_WORD_END}"
        if phrases
        else None
    )


def intent_weight(intent: Column, weights: Mapping[str, float]) -> Column:
    """Look up the weight of an intent. Unknown intents default to the informational weight."""
    weight_map = F.create_map(
        *(F.lit(part) for entry in weights.items() for part in entry)
    )
    return F.coalesce(weight_map[intent], F.lit(weights["informational"]))


def split_words(query: Column) -> Column:
    """Split the query on spaces, dropping empty strings and preserving order."""
    return F.array_remove(F.split(query, " "), "")


def word_bigrams(words: Column) -> Column:
    """Return each pair of adjacent words in the array, joined by a space."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda first, second: F.concat_ws(" ", first, second),
    )
