"""Test attribution on a small example with hand-calculated expected values.

On /pricing, the desktop bucket for 10 January has 2 sessions, 1 conversion and revenue of 100. Its three queries have
30, 8 and 2 weighted clicks, so they are allocated 75%, 20% and 5%. "buy widgets" is also the only query in the next
day's mobile bucket (1, 1, 20), and one tablet session has no matching click. The third query is below the click
threshold, so the retained totals (2.9, 1.95, 115) are rescaled to the page totals (4, 2, 120).
"""

from dataclasses import replace

import pytest

from clickworth import attribute
from clickworth.diagnostics import exports, losses, matching
from clickworth.operators.allocation import finalize_attribution
from clickworth.queries.shared import QueryInputs
from clickworth.reports.keywords import top_keywords
from tests.comparing import to_sorted_rows
from tests.samples import ACME, SITE


@pytest.fixture(scope="module")
def inputs(spark, worked_exports):
    return QueryInputs(spark, worked_exports, ACME)


@pytest.fixture(scope="module")
def run(inputs):
    return inputs.run()


def test_attribution_returns_expected_rows_in_order(spark, inputs):
    result_df = attribute(
        spark, inputs.tables.search_source, inputs.tables.events_source, ACME
    )
    assert list(map(tuple, result_df.collect())) == [
        (
            "acme pricing",
            SITE + "/pricing",
            "branded",
            10,
            2.07,
            0.7692,
            78.26,
            2,
            3.0,
            "HIGH",
        ),
        (
            "buy widgets",
            SITE + "/pricing",
            "transactional",
            6,
            1.93,
            1.2308,
            41.74,
            2,
            2.0,
            "MEDIUM",
        ),
        (
            "widget phone",
            SITE + "/contact",
            "navigational",
            10,
            1.0,
            1.0,
            0.0,
            1,
            1.0,
            "HIGH",
        ),
        (
            "best widgets",
            SITE + "/blog",
            "commercial",
            5,
            None,
            None,
            None,
            1,
            1.0,
            "MEDIUM",
        ),
    ]


def test_outcomes_before_rescaling(run):
    raw_metrics = {
        row.query: (row.raw_sessions, row.raw_conversions, row.raw_revenue)
        for row in run.pairs.collect()
    }
    assert raw_metrics["acme pricing"] == pytest.approx((1.5, 0.75, 75))
    assert raw_metrics["buy widgets"] == pytest.approx((1.4, 1.2, 40))
    assert "widget history" not in raw_metrics


@pytest.mark.parametrize(
    ("policy", "value", "expected"),
    [
        ("strict", 0.0, [78.26, None, 41.74, None]),
        ("strict", 50.0, [78.26, None, 61.54, None]),
        ("floor", 50.0, [78.26, None, 61.54, 50.0]),
        ("fallback", 50.0, [78.26, None, 41.74, 50.0]),
    ],
)
def test_revenue_policies(run, policy, value, expected):
    result_df = finalize_attribution(
        run.rescaled, replace(ACME, revenue_policy=policy, value_per_conversion=value)
    )
    assert [
        revenue
        for _, revenue in to_sorted_rows(result_df.select("query", "att_revenue"))
    ] == expected


def test_top_keywords_aggregates_across_pages(run):
    top_df = top_keywords(run.table, 2, by=["query"]).select(
        "position", "query", "att_revenue"
    )
    assert to_sorted_rows(top_df) == [
        (1, "acme pricing", 78.26),
        (2, "buy widgets", 41.74),
    ]


def test_join_rate(run):
    overall = (
        matching.join_rate(run.buckets, run.outcomes, ACME)
        .filter("level = 'all'")
        .first()
    )
    assert (overall.matched_clicks, overall.clicks, overall.flagged) == (30, 44, False)


def test_anonymized_share(inputs):
    assert (
        exports.anonymized_share(inputs.search(), ACME)
        .filter("level = 'all'")
        .first()
        .hidden_share
        == 0.56
    )


def test_click_loss_funnel_accounts_for_all_clicks(inputs, run):
    funnel_df = losses.click_loss_funnel(inputs.search(), run.outcomes, ACME)
    assert dict(to_sorted_rows(funnel_df.select("stage", "clicks"))) == {
        "not_web": 9,
        "hidden_query": 56,
        "null_key": 9,
        "below_threshold": 4,
        "kept_unmatched": 5,
        "kept_matched": 26,
    }


def test_only_blog_session_is_unattributed(run):
    unattributed_df = matching.page_reconciliation(run).filter("unattributed != 0")
    assert to_sorted_rows(unattributed_df) == [
        (SITE + "/blog", "sessions", 1.0, 0.0, 1.0, "nothing_matched")
    ]
