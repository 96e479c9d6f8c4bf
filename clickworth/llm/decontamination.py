"""Detect and remove benchmark text in a training corpus, so that memorisation does not inflate evaluation scores.

The benchmark's normalised n-grams are broadcast as a hash set, and every n-gram in the corpus is checked against it.
Only confirmed matches are shuffled, and no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworth.llm import documents as docs
from clickworth.llm.word_windows import (
    SEPARATORS,
    WORD,
    find_ngram_matches,
    build_ngram_index,
    word_count,
)
from clickworth.sources.scratch import materialize

WINDOW_WORDS = 10


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Report each document's n-gram overlap with the benchmark.

    The result has the word count (``n_words``), the number of words in matching n-grams (``n_hit``), their ``spans``,
    and the matching ``item_ids`` as sorted strings. Null and empty documents have no words.

    ``benchmark`` has ``item_id`` and ``text`` columns. An n-gram is ``window_words`` consecutive words of an item, or
    the entire item if it is shorter. Items without words match nothing, and duplicate items count once. An item with a
    null id still matches but is omitted from ``item_ids``.
    """
    joined, findings = docs.join_findings(
        docs.texts_of(documents),
        _find_contaminated_spans(documents, benchmark, window_words),
    )
    spans = docs.spans_or_empty(findings["spans"])
    return joined.select(
        "doc_id",
        word_count(F.col("text")).alias("n_words"),
        docs.total_span_length(spans).alias("n_hit"),
        spans.alias("spans"),
        F.coalesce(findings["item_ids"], F.array().cast("array<string>")).alias(
            "item_ids"
        ),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, preserving all columns."""
    return docs.drop_by_key(
        documents, _find_contaminated_spans(documents, benchmark, window_words)
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators, keeping all rows. Unmatched and null texts are unchanged."""
    joined, findings = docs.join_findings(
        documents, _find_contaminated_spans(documents, benchmark, window_words)
    )

    def concat_unmatched(tokens: Column) -> Column:
        gaps = docs.span_gaps(findings["spans"], F.size(tokens))
        return F.array_join(
            F.flatten(
                F.transform(
                    gaps, lambda gap: F.slice(tokens, gap["first"], gap["size"])
                )
            ),
            "",
        )

    words_and_separators = F.regexp_extract_all(
        "text", F.lit(f"{WORD}[{SEPARATORS}]*"), 0
    )
    leading_separators = F.regexp_extract("text", f"^[{SEPARATORS}]*", 0)
    cleaned_text = F.concat(
        leading_separators, docs.evaluate_once(words_and_separators, concat_unmatched)
    )
    return joined.withColumn(
        "text", F.when(findings.isNull(), F.col("text")).otherwise(cleaned_text)
    ).drop(findings)


def _find_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    ngram_index = build_ngram_index(
        benchmark.select("item_id", "text"),
        window_words,
        F.col("item_id").cast("string"),
    )
    item_ids = F.array_distinct(F.flatten(F.collect_set("origins")))
    spans = docs.merge_spans(
        find_ngram_matches(documents, ngram_index), item_ids.alias("origins")
    )
    aggregates = docs.collect_sorted_spans().alias("spans"), F.sort_array(
        item_ids
    ).alias("item_ids")
    return materialize(spans.groupBy("key").agg(*aggregates))
