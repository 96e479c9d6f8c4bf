"""Detect licence statements by diagonal voting, using only built-in Spark functions.

Where a document quotes a template, its word n-grams match the template's at a constant offset, called a diagonal.
Every matching n-gram votes for its diagonal. An inserted or deleted word shifts the rest of the quotation to a
neighbouring diagonal, so nearby diagonals are merged. Spans with enough votes are then verified against the template.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickworth.llm.documents import texts_of, join_findings, evaluate_once
from clickworth.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from clickworth.llm.word_windows import (
    find_ngram_matches,
    build_ngram_index,
    word_count,
    split_words,
)
from clickworth.sources.scratch import materialize


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    ngram_size: int = 3,
    min_vote_fraction: float = 0.3,
) -> DataFrame:
    """Return each document's ``n_words`` and its licence ``matches``, ordered by position and then by template.

    A match has ``start`` and ``end`` word offsets, the ``template`` index, its ``label``, and a ``similarity``: one
    minus the edit distance between span and template, normalised by the longer length. A span is only verified if it
    contains at least ``min_vote_fraction`` of the template's n-grams. Overlapping matches are all returned. Null and
    empty texts have no words and no matches, and a template without words matches nothing.
    """
    if not templates:
        raise ValueError("a scan needs at least one template")
    catalog = _build_template_catalog(templates)
    votes = find_ngram_matches(
        documents, _template_ngrams(documents.sparkSession, catalog, ngram_size)
    )
    joined, candidates = join_findings(
        texts_of(documents),
        materialize(_find_candidate_spans(votes, min_vote_fraction)),
    )
    matches = evaluate_once(
        split_words(F.col("text")),
        lambda words: _verify_candidates(candidates["spans"], words, catalog),
    )
    return joined.select(
        "doc_id",
        word_count(F.col("text")).alias("n_words"),
        F.when(candidates.isNull(), F.array()).otherwise(matches).alias("matches"),
    )


def _build_template_catalog(templates: Sequence[LicenseTemplate]) -> Column:
    """Build a constant array column of the templates, normalised in the same way as the documents."""

    def to_struct(template: LicenseTemplate) -> Column:
        return F.struct(
            F.lit(template.label).alias("label"),
            F.array_join(split_words(F.lit(template.text)), " ").alias("text"),
            F.lit(float(template.min_similarity)).alias("min_similarity"),
            F.array_join(split_words(F.lit(template.required)), " ").alias("required"),
        )

    return F.array(*map(to_struct, templates))


def _template_ngrams(
    spark: SparkSession, catalog: Column, ngram_size: int
) -> DataFrame:
    templates = spark.range(0, 1, 1, 1).select(
        F.posexplode(catalog).alias("template", "entry")
    )
    origin = F.struct(
        "template",
        F.col("start").alias("position"),
        F.size("words").alias("n_words"),
        (F.size("words") - F.col("length") + 1).alias("n_grams"),
        # Number of words that can be inserted or deleted at one position while still meeting the similarity threshold.
        F.round(F.size("words") * (1 - F.col("min_similarity")))
        .cast("int")
        .alias("drift"),
    )
    return build_ngram_index(
        templates.select("template", "entry.*"), ngram_size, origin
    )


def _find_candidate_spans(votes: DataFrame, min_vote_fraction: float) -> DataFrame:
    diagonals = (
        votes.select("key", "start", F.inline("origins"))
        .withColumn("diagonal", F.col("start") - F.col("position"))
        .groupBy("key", "template", "n_words", "n_grams", "drift", "diagonal")
        .agg(F.collect_set("position").alias("positions"))
    )
    window = Window.partitionBy("key").orderBy("template", "diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("drift")
    banded = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", F.count_if("apart").over(window)
    )
    # A span runs from the template start implied by its first votes to the template end implied by its last votes.
    bands = banded.groupBy("key", "template", "n_words", "n_grams", "band").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("positions")))).alias("votes"),
        F.min_by(
            "diagonal",
            F.struct(F.array_min("positions"), -F.size("positions"), "diagonal"),
        ).alias("first"),
        F.max_by(
            "diagonal",
            F.struct(F.array_max("positions"), F.size("positions"), "diagonal"),
        ).alias("last"),
    )
    start = F.greatest("first", F.lit(0))
    span = F.struct(
        start.alias("start"),
        F.greatest(F.col("last") + F.col("n_words"), start).alias("end"),
        "template",
    )
    candidates = bands.filter(F.col("votes") >= F.col("n_grams") * min_vote_fraction)
    return candidates.groupBy("key").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )


def _verify_candidates(spans: Column, words: Column, catalog: Column) -> Column:
    def score_span(span: Column) -> Column:
        template = catalog[span["template"]]
        passage = F.array_join(
            F.slice(words, span["start"] + 1, span["end"] - span["start"]), " "
        )
        distance = F.levenshtein(passage, template["text"]) / F.greatest(
            F.length(passage), F.length(template["text"])
        )
        similarity = F.when(passage == template["text"], 1.0).when(
            passage.contains(template["required"]), 1 - distance
        )
        return F.struct(
            span["start"].alias("start"),
            F.least(span["end"], F.size(words)).alias("end"),
            span["template"].alias("template"),
            template["label"].alias("label"),
            similarity.alias("similarity"),
        )

    def meets_threshold(match: Column) -> Column:
        return match["similarity"] >= catalog[match["template"]]["min_similarity"]

    return F.filter(F.transform(spans, score_span), meets_threshold)
