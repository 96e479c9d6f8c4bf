"""Page clustering and brand affinity propagation on the bipartite query-page click graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig
from clickworth.functions.measures import rounded_total
from clickworth.functions.text import is_branded
from clickworth.operators.graph import connected_components
from clickworth.operators.intent import brand_match, classify_intent
from clickworth.operators.skew import (
    SALT_MASK,
    salted_join_groups,
    salted_join,
    salt_mask,
    with_group_totals,
)
from clickworth.plans.attribution import Attribution
from clickworth.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 3


def _clicks_per_pair(buckets: DataFrame) -> DataFrame:
    return (
        buckets.filter("page IS NOT NULL")
        .groupBy("query", "page")
        .agg(F.sum("clicks").alias("clicks"))
    )


def keyword_page_clusters(attribution: Attribution) -> DataFrame:
    """Assign each page to a cluster of pages that compete, directly or transitively, for non-branded queries.

    Each query links its pages to one anchor page rather than pairwise, so there are never more edges than clicked
    query-page pairs. A cluster is identified by its lexicographically smallest page.
    """
    attribution = Attribution(
        materialize(attribution.buckets), attribution.outcomes, attribution.config
    )
    pairs = materialize(
        _clicks_per_pair(
            attribution.buckets.filter(~is_branded(F.col("query"), attribution.config))
        )
    )
    anchored = materialize(
        with_group_totals(pairs, ["query"], ["page"], F.min("page").alias("anchor"))
    )
    edges = (
        anchored.filter("page != anchor")
        .selectExpr("page AS node", "anchor AS neighbour")
        .distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "page")

    # Count each query on its anchor page only, to avoid double counting in the cluster totals.
    query_count = F.expr("count_if(page = anchor) AS queries")
    traffic = anchored.groupBy("page").agg(query_count, F.sum("clicks").alias("clicks"))
    revenue = (
        attribution.table.filter("intent != 'branded'")
        .groupBy("page")
        .agg(F.sum("att_revenue").alias("att_revenue"))
    )
    pages = traffic.join(revenue, "page", "left").join(components, "page", "left")
    aggregates = {
        "cluster": F.min("page"),
        "cluster_pages": F.count("*"),
        "cluster_queries": F.sum("queries"),
        "cluster_clicks": F.sum("clicks"),
        "cluster_revenue": rounded_total("att_revenue"),
    }
    page_components = materialize(
        pages.withColumn("component", F.coalesce("component", "page"))
    )
    clusters = with_group_totals(
        page_components,
        ["component"],
        ["page"],
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return clusters.select("page", *aggregates)


def propagate_brand_affinity(
    buckets: DataFrame, config: AttributionConfig, iterations: int = 8
) -> DataFrame:
    """Score brand affinity from 0 to 1 by label propagation, for queries the brand rules neither match nor veto.

    Branded queries are clamped to 1 and vetoed queries to 0. Each iteration sets a page's score to the click-weighted
    mean of its queries' scores, and an unlabelled query's score to the click-weighted mean of its pages' scores.

    Most queries link to a single page and so always share its score. The iterations therefore run on a much smaller
    graph that collapses each page's single-page queries into one node, and likewise its branded and vetoed queries.
    """
    clamped_score = (
        F.when(F.col("branded"), 1.0).when(F.col("vetoed"), 0.0).alias("held_at")
    )
    pairs = materialize(
        brand_match(_clicks_per_pair(buckets), config).select(
            "query", "page", "clicks", clamped_score
        )
    )
    # Queries are lowercased, so the uppercase prefix prevents collisions with real queries.
    node_id = F.expr(
        "CASE WHEN held_at IS NULL AND pages > 1 THEN query ELSE concat('ONLY ', page) END"
    )
    edges = materialize(
        with_group_totals(pairs, ["query"], ["page"], F.count("*").alias("pages"))
        .groupBy(node_id.alias("node"), "page", "held_at")
        .agg(F.sum("clicks").alias("clicks"))
    )

    mean_score = F.expr("sum(clicks * coalesce(held_at, score)) / sum(clicks)").alias(
        "score"
    )
    page_scores = (
        edges.withColumn("score", F.lit(0.0))
        .groupBy("page")
        .agg(mean_score, salt_mask("node"))
    )
    for iteration in range(2, iterations + 1):
        unlabelled_edges = salted_join_groups(
            edges.filter("held_at IS NULL"), page_scores, ["page"], ["node"]
        )
        node_scores = unlabelled_edges.groupBy("node").agg(
            mean_score, salt_mask("page")
        )
        page_scores = (
            salted_join_groups(edges, node_scores, ["node"], ["page"])
            .groupBy("page")
            .agg(mean_score, salt_mask("node"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            page_scores = materialize(page_scores)

    scored = salted_join(
        pairs.filter("held_at IS NULL"),
        page_scores.drop(SALT_MASK),
        ["page"],
        ["query"],
    )
    query_scores = scored.groupBy("query").agg(
        F.sum("clicks").alias("clicks"), mean_score.alias("brand_affinity")
    )
    return classify_intent(query_scores, config).select(
        "query", "intent", "clicks", "brand_affinity"
    )
