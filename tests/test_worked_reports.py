"""Test reports and diagnostics against hand-calculated results, covering ties, nulls and threshold boundaries."""

from dataclasses import replace

import pytest

from clickworth.diagnostics import matching, tracking
from clickworth.learning.sketches import find_heavy_hitter_queries
from clickworth.reports import keywords, patterns, totals
from clickworth.sources.schemas import ATTRIBUTION_TABLE
from clickworth.sources.scratch import materialize
from tests.comparing import to_sorted_rows
from tests.samples import (
    ACME,
    SITE,
    make_event,
    make_dataframe,
    january,
    make_event_param,
    search_row,
)

HOME, DOCS, BLOG, SHOP = (
    SITE,
    SITE + "/docs/a",
    SITE + "/blog",
    "http://shop.example#top",
)
# Totals: 100 clicks, 20 sessions, 8 conversions and revenue of 200.
ATTRIBUTION_ROWS = [
    ("acme", HOME, "branded", 10, 4.0, 2.0, 50.0, 3, 1.0, "HIGH"),
    ("acme login", HOME, "branded", 5, 1.0, 2.0, 10.0, 3, 1.0, "MEDIUM"),
    ("acne", HOME, "informational", 10, 4.0, 2.0, 50.0, 3, 1.0, "HIGH"),
    ("acne", DOCS, "informational", 40, None, None, None, 1, 1.0, "HIGH"),
    ("best a", BLOG, "commercial", 8, 3.0, 0.5, 1.0, 11, 1.0, "LOW"),
    ("best b", BLOG, "commercial", 8, 3.0, 1.5, 89.0, 11, 1.0, "LOW"),
    ("buy", SHOP, "transactional", 19, 5.0, 0.0, 0.0, 4, 1.0, "MEDIUM"),
]


@pytest.fixture(scope="module")
def table(spark):
    return materialize(spark.createDataFrame(ATTRIBUTION_ROWS, ATTRIBUTION_TABLE))


def test_drivers_break_ties_by_query_and_sort_nulls_last(table):
    drivers_df = keywords.high_confidence_drivers(table).select(
        "position", "query", "page"
    )
    assert to_sorted_rows(drivers_df) == [
        (1, "acme", HOME),
        (2, "acne", HOME),
        (3, "acne", DOCS),
    ]


def test_headline_totals(table):
    assert to_sorted_rows(totals.headline_totals(table)) == [
        (7, 100, 20.0, 8.0, 200.0, 0.15, 0.25, 0.5, 0.3)
    ]
    unmatched_df = table.filter("att_sessions IS NULL")
    assert to_sorted_rows(totals.headline_totals(unmatched_df)) == [
        (1, 40, 0.0, 0.0, 0.0, 0.0, None, None, None)
    ]


def test_intent_split(table):
    assert to_sorted_rows(totals.intent_split(table)) == [
        ("branded", 2, 15, 5.0, 4.0, 60.0, 0.15, 0.25, 0.5, 0.3),
        ("commercial", 2, 16, 6.0, 2.0, 90.0, 0.16, 0.3, 0.25, 0.45),
        ("informational", 2, 50, 4.0, 2.0, 50.0, 0.5, 0.2, 0.25, 0.25),
        ("transactional", 1, 19, 5.0, 0.0, 0.0, 0.19, 0.25, 0.0, 0.0),
    ]


def test_intent_lift_thresholds_are_inclusive(table):
    assert to_sorted_rows(
        patterns.intent_lifts(table).select("level", "host", "intent", "lift", "flag")
    ) == [
        ("all", None, "branded", 2.0, "over"),
        ("all", None, "commercial", 2.8125, "over"),
        ("all", None, "informational", 0.5, "under"),
        ("all", None, "transactional", 0.0, "under"),
        ("host", "example.com", "branded", 1.62, "usual"),
        ("host", "example.com", "commercial", 2.2781, "over"),
        ("host", "example.com", "informational", 0.405, "under"),
        ("host", "shop.example", "transactional", None, "no_revenue"),
    ]


def test_confidence_split(table):
    assert to_sorted_rows(
        totals.confidence_split(table).filter("intent != 'branded'")
    ) == [
        ("commercial", "LOW", 2, 1, 0, 16, 2.0, 90.0, 1.0),
        ("informational", "HIGH", 2, 2, 1, 50, 2.0, 50.0, 1.0),
        ("transactional", "MEDIUM", 1, 1, 0, 19, 0.0, 0.0, None),
    ]


def test_revenue_per_click_uses_strict_comparison_and_rounds_half_up(table):
    assert to_sorted_rows(
        keywords.revenue_per_click(table).select(
            "query", "revenue_per_click", "branded_rows_beaten"
        )
    ) == [
        ("acme", 5.0, 1),
        ("acme login", 2.0, 0),
        ("acne", 5.0, 1),
        ("acne", None, None),
        ("best a", 0.13, 0),
        ("best b", 11.13, 2),
        ("buy", 0.0, 0),
    ]


def test_keyword_revenue_aggregates_across_pages(table):
    assert to_sorted_rows(keywords.keyword_revenue(table).filter("position <= 3")) == [
        ("acme", 2, "branded", 1, HOME, 10, 4.0, 2.0, 50.0),
        ("acne", 3, "informational", 2, HOME, 50, 4.0, 2.0, 50.0),
        ("best b", 1, "commercial", 1, BLOG, 8, 3.0, 1.5, 89.0),
    ]


def test_top_keywords_per_page(table):
    top_df = keywords.top_keywords_per_page(table, 2).select(
        "page", "position", "query", "conversions_share"
    )
    home_rows = [(HOME, 1, "acme", 1 / 3), (HOME, 2, "acne", 1 / 3)]
    assert to_sorted_rows(top_df) == [
        *home_rows,
        (BLOG, 1, "best b", 0.75),
        (BLOG, 2, "best a", 0.25),
    ]


def test_content_section_rollup(table):
    assert to_sorted_rows(
        totals.content_section_rollup(table).filter("level != 'host'")
    ) == [
        ("all", None, None, 4, 6, 100, 50, 8.0, 200.0, 2.0),
        ("section", "example.com", "", 1, 3, 25, 10, 6.0, 110.0, 4.4),
        ("section", "example.com", "blog", 1, 2, 16, 0, 2.0, 90.0, 5.625),
        ("section", "example.com", "docs", 1, 1, 40, 40, 0.0, 0.0, 0.0),
        ("section", "shop.example", "", 1, 1, 19, 0, 0.0, 0.0, 0.0),
    ]


def test_zero_conversion_pages_requires_high_confidence_row(spark, table):
    outcome_rows = [(DOCS, 1, 1, 0.0), (DOCS, 1, 2, 0.0), (SHOP, 5, 0, 0.0)]
    outcomes_df = spark.createDataFrame(
        outcome_rows, "page string, sessions long, conversions long, revenue double"
    )
    assert to_sorted_rows(patterns.zero_conversion_pages(table, outcomes_df)) == [
        (DOCS, 1, 40, 0.0, 3)
    ]


def test_crowded_pages_breaks_ties_by_query(table):
    assert to_sorted_rows(patterns.crowded_pages(table)) == [
        (BLOG, 11, 16, 90.0, 0.45, "best a")
    ]


def test_missed_brand_variant_requires_strictly_more_clicks(table):
    assert to_sorted_rows(patterns.missed_brand_variants(table, ACME)) == [
        ("acne", HOME, 10, 1, False)
    ]
    negative_terms_config = replace(ACME, brand_negative_terms=["cne"])
    assert patterns.missed_brand_variants(table, negative_terms_config).first().vetoed
    assert patterns.missed_brand_variants(table.filter("clicks >= 10"), ACME).isEmpty()


def test_url_mismatches_flags_each_differing_component(spark):
    search_rows = [
        ("https://a.example/x", 3),
        ("https://a.example/x", 4),
        ("https://a.example/y", 1),
        (None, 9),
    ]
    outcome_rows = [
        ("https://a.example/x", 1),
        ("http://www.a.example/x", 2),
        ("https://a.example/x/#top", 5),
        (None, 9),
    ]
    buckets_df = spark.createDataFrame(search_rows, "page string, clicks long")
    assert to_sorted_rows(
        matching.url_mismatches(
            buckets_df,
            spark.createDataFrame(outcome_rows, "page string, sessions long"),
        )
    ) == [
        (
            "https://a.example/x",
            "http://www.a.example/x",
            "a.example/x",
            True,
            True,
            False,
            False,
            7,
            2,
        ),
        (
            "https://a.example/x",
            "https://a.example/x/#top",
            "a.example/x",
            False,
            False,
            True,
            True,
            7,
            5,
        ),
    ]


def test_event_name_discovery_is_case_sensitive_and_counts_null_user_sessions(spark):
    rows = [make_event("u", "purchase", day=2)] * 2 + [
        make_event(None, "purchase", day=29),
        make_event("v", "purchase", session=None),
    ]
    events = make_dataframe(
        spark,
        "analytics_export",
        [*rows, make_event("u", "Purchase"), make_event("u", "too late", day=30)],
    )
    assert to_sorted_rows(tracking.event_name_discovery(events, ACME)) == [
        ("Purchase", 1, 1, 1, january(10), january(10), False),
        ("purchase", 4, 2, 2, january(2), january(29), True),
    ]


def test_revenue_coverage_assigns_conversions_to_first_matching_value_category(spark):
    int_then_float_params = [
        make_event_param("value", 7),
        make_event_param("value", 1.5),
    ]
    rows = [
        make_event("u", "purchase", paid=0.0, value=9.0),
        make_event("u", "purchase", value=2.5),
    ]
    rows += [make_event("u", "generate_lead", event_params=int_then_float_params)]
    rows += [make_event("u", "generate_lead", paid=5.0, value="3")]
    assert to_sorted_rows(
        tracking.revenue_coverage(make_dataframe(spark, "analytics_export", rows), ACME)
    ) == [
        ("form_submit", 0, 0, 0, 0, 0, 0.0, 0.0),
        ("generate_lead", 2, 0, 0, 1, 1, 0.0, 7.0),
        ("purchase", 2, 1, 1, 0, 0, 2.5, 0.0),
    ]


def test_heavy_hitter_threshold_is_inclusive(spark):
    clicks_by_query = {"acme": 992, "Buy": 2, "buy": 3, "x": 3, "": 9}
    rows = [search_row(query, "/", clicks_by_query[query]) for query in clicks_by_query]
    heavy_hitters_df = find_heavy_hitter_queries(
        make_dataframe(spark, "search_export", rows), ACME
    )
    assert to_sorted_rows(heavy_hitters_df) == [
        ("acme", "branded", 992, 1000),
        ("buy", "transactional", 5, 1000),
    ]
