"""Test attribution variants on one small dataset with hand-calculated expected values.

On /p, the desktop bucket for 10 January has one purchase worth 80. "acme" has 30 weighted clicks there and "guide" has
10, so they are allocated 60 and 20. "guide" is also the only query in the next day's mobile bucket, which has a lead
worth 20.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from clickworth.queries.catalog import QUERIES
from tests.comparing import to_sorted_rows
from tests.samples import ACME, SITE, make_event, january, search_row, write_exports

ORDER = {"purchase_revenue": 80.0, "transaction_id": "T1"}
TABLES = {
    "search_export": [
        search_row("acme", "/p", 10),
        search_row("guide", "/p", 20, country="BEL"),
        search_row("guide", "/p", 5, day=11, device="MOBILE", load_date=january(15)),
        search_row(None, "/p", 10, load_date=january(13)),
        search_row("acne", "/p#faq", 4),
        search_row("guide", "/p", 5, day=1),
        search_row("old", "/p", 5, day=-26),
    ],
    "analytics_export": [
        make_event("a", "purchase", "/p", "organic", ecommerce=ORDER),
        # 07:00 UTC falls on the previous day in the search engine's time zone.
        make_event(
            "b",
            "generate_lead",
            "/p",
            "organic",
            day=11,
            at=-18_000,
            on="mobile",
            value=20.0,
            geo=None,
        ),
        make_event("c", "purchase", "/p", "organic", day=1, paid=50.0),
        make_event("d", "signup", "/p", "Organic Search"),
        make_event("e", "purchase", "/p", "cpc", at=-1, ecommerce=ORDER),
    ],
    "country_codes": [{"country_name": "Ardovia", "alpha3": "ARD"}],
    "query_labels": [
        {
            "label_id": label_id,
            "query": query,
            "intent": intent,
            "labelled_on": january(5),
        }
        for label_id, (query, intent) in enumerate(
            [("ACNE", "commercial"), ("acne", "branded"), ("acme", "branded")]
        )
    ],
}
CONFIG_BY_QUERY = {
    "lead_value_attribution": replace(ACME, value_per_conversion=50.0),
    "brand_tier_impact": replace(
        ACME,
        brand_tokens=["gui"],
        brand_min_token_matches=1,
        brand_negative_terms=["acme"],
    ),
}
METRIC_COLUMNS = "query att_sessions att_conversions att_revenue"

# Maps each query name to the columns to compare and the expected rows.
EXPECTED = {
    "keyword_attribution": (
        METRIC_COLUMNS,
        [("acme", 0.75, 0.75, 60), ("guide", 1.25, 1.25, 40)],
    ),
    "attribution_by_country": (
        METRIC_COLUMNS,
        [("acme", 2, 2, 100), ("guide", 0, 0, 0)],
    ),
    "deduplicated_purchase_attribution": (
        METRIC_COLUMNS,
        [("acme", 0.75, 0, 0), ("guide", 1.25, 1, 20)],
    ),
    "wide_organic_attribution": (
        METRIC_COLUMNS,
        [("acme", 1.5, 0.75, 60), ("guide", 1.5, 1.25, 40)],
    ),
    "timezone_aligned_attribution": (
        METRIC_COLUMNS,
        [("acme", 1.5, 1.5, 75), ("guide", 0.5, 0.5, 25)],
    ),
    "repaired_url_attribution": (
        "query att_revenue",
        [("acme", 59.41), ("guide", 40.59)],
    ),
    "lead_value_attribution": (
        "query measured_revenue imputed_revenue att_revenue fallback_revenue strict_revenue",
        [("acme", 60, 37.5, 60, 60, 60), ("guide", 40, 62.5, 62.5, 40, 62.5)],
    ),
    "impute_revenue": (
        "query imputed_revenue att_revenue",
        [("acme", 0, 60), ("guide", 0, 40)],
    ),
    "goal_attribution": (
        "event_name query att_conversions att_revenue",
        [
            ("generate_lead", "guide", 1, 20),
            ("purchase", "acme", 0.75, 60),
            ("purchase", "guide", 0.25, 20),
        ],
    ),
    "period_over_period": (
        "query status clicks previous_clicks revenue_change revenue_growth",
        [
            ("acme", "new", 10, 0, 60, None),
            ("guide", "both", 25, 5, -10, -0.2),
            ("old", "lost", 0, 5, 0, None),
        ],
    ),
    "brand_tier_impact": (
        "tiers intent clicks att_revenue",
        [
            ("all", "branded", 25, 93.85),
            ("all", "informational", 10, 6.15),
            ("terms", "branded", 10, 60),
            ("terms", "informational", 25, 40),
            ("terms_tokens", "branded", 35, 100),
        ],
    ),
    "weight_sensitivity": (
        "query min_revenue max_revenue deciding_intent",
        [("acme", 48, 68.57, "branded"), ("guide", 31.43, 52, "branded")],
    ),
    "signal_comparison": (
        "query signals att_revenue",
        [
            ("acme", "page", 70.59),
            *(
                ("acme", signals, 60)
                for signals in ("page_date", "page_date_device", "page_device")
            ),
            ("guide", "page", 29.41),
            *(
                ("guide", signals, 40)
                for signals in ("page_date", "page_date_device", "page_device")
            ),
        ],
    ),
    "min_clicks_sweep": (
        "min_clicks pairs clicks att_revenue high_rows low_rows",
        [
            *((threshold, 3, 39, 100, 2, 1) for threshold in (1, 2)),
            *((threshold, 2, 35, 100, 2, 0) for threshold in (5, 10)),
            (25, 1, 25, 100, 1, 0),
        ],
    ),
    "uniform_baseline_comparison": (
        "query uniform_conversions uniform_revenue revenue_shift",
        [("acme", 0.5714, 28.57, 31.43), ("guide", 1.4286, 71.43, -31.43)],
    ),
    "daily_intent_trend": (
        "device intent clicks att_revenue",
        [
            ("desktop", "branded", 10, 60),
            ("desktop", "informational", 20, 20),
            ("mobile", "informational", 5, 20),
        ],
    ),
    "hidden_query_revenue": (
        "total_revenue kept_revenue long_tail_revenue hidden_revenue",
        [(100, 80, 0, 20)],
    ),
    "day_boundary_noise": (
        "data_date shifted_share shifted_revenue",
        [(january(10), 0, 0), (january(11), 1, 20)],
    ),
    "repeated_purchases": (
        "transaction_id events revenue excess_revenue",
        [("T1", 2, 160, 80)],
    ),
    "revenue_loss_funnel": (
        "stage conversions revenue",
        [
            ("matched", 2, 100),
            *(
                (stage, 0, 0)
                for stage in ("no_kept_query", "no_landing_page", "no_session_id")
            ),
            ("not_organic", 1, 80),
            ("unmatched_bucket", 0, 0),
        ],
    ),
    "medium_discovery": (
        "medium is_organic sessions revenue with_organic_event",
        [
            ("cpc", False, 1, 80, 0),
            ("organic", True, 2, 100, 2),
            ("organic search", False, 1, 0, 0),
        ],
    ),
    "unmatched_buckets": (
        "side page cause clicks sessions",
        [("search", SITE + "/p#faq", "page", 4, None)],
    ),
    "brand_typo_candidates": (
        "phrase brand_term distance clicks",
        [("acne", "acme", 1, 4)],
    ),
    "intent_word_candidates": (
        "word clicks conversions revenue lift",
        [("guide", 25, 1.25, 40, 29 / 25)],
    ),
    "intent_rule_accuracy": (
        "labelled_intent rule_intent clicks queries_share",
        [("branded", "branded", 10, 0.5), ("branded", "informational", 4, 0.5)],
    ),
    "tuning_audit": (
        "check_name measured flagged",
        [
            ("attributed_revenue", 100, False),
            ("excluded_organic_sessions", 1, True),
            ("join_rate", 35 / 39, False),
            ("low_confidence_share", 0, False),
            ("missed_brand_variants", 0, False),
            ("unseen_conversion_events", 1, True),
            ("url_mismatches", 1, False),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("scenarios"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, folder):
    def run_query(name):
        return QUERIES[name](spark, folder, CONFIG_BY_QUERY.get(name, ACME)).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    columns, expected = EXPECTED[name]
    assert to_sorted_rows(results[name].result().select(columns.split())) == [
        pytest.approx(row) for row in expected
    ]


def test_zero_value_per_conversion_preserves_measured_revenue(spark, folder):
    result_df = QUERIES["lead_value_attribution"](
        spark, folder, replace(ACME, value_per_conversion=0)
    )
    assert to_sorted_rows(
        result_df.select("query", "imputed_revenue", "att_revenue")
    ) == [("acme", 0, 60), ("guide", 0, 40)]


def test_country_mapping_gaps_includes_nulls_and_ignores_code_case(spark, folder):
    gaps_df = QUERIES["country_mapping_gaps"](spark, folder)
    assert to_sorted_rows(gaps_df) == [
        ("analytics", None, 1, 1 / 5),
        ("search", "bel", 1, 1 / 7),
    ]


def test_three_day_load_lag_is_not_late(spark, folder):
    daily_df = QUERIES["export_completeness"](spark, folder, ACME).filter(
        "source = 'search' AND data_date > '2024-01-08'"
    )
    expected = [
        (january(9), 0, 0, None, None),
        (january(10), 4, 0, 0, 3),
        (january(11), 1, 1, 1, 4),
    ]
    assert to_sorted_rows(daily_df.drop("source")) == expected
