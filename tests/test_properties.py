"""Property tests for allocation invariants that must hold for any input."""

from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickworth import Attribution, SettingsError
from clickworth.plans import saved_settings
from clickworth.plans.runs import attribute_runs
from clickworth.presets import (
    COBALT_WREN,
    with_search_timezone,
    with_wide_organic_filter,
)
from clickworth.queries.attribution import attribution_by_settings, keyword_attribution
from clickworth.queries.streams import stream_attribution
from clickworth.sources.exports import ExportFolder
from tests.comparing import assert_tables_equal, run_reference_sql
from tests.samples import ACME, SITE, make_event, make_dataframe, january, search_row

_PATHS = st.sampled_from(["/a", "/b"])
_DAYS = st.sampled_from([10, 11])
_QUERIES = st.sampled_from(["acme", "buy x", "best x", "x login", "x"])
SEARCH_ROWS_STRATEGY = st.lists(
    st.builds(search_row, _QUERIES, _PATHS, st.integers(1, 9), _DAYS),
    min_size=6,
    max_size=20,
)
VISITS_STRATEGY = st.lists(
    st.tuples(_PATHS, _DAYS, st.integers(0, 50_000)), min_size=3, max_size=12
)

NON_DEFAULT_CONFIG = replace(
    with_search_timezone(with_wide_organic_filter(COBALT_WREN)),
    signals=["page", "country"],
    repair_urls=True,
)

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def run_rescaled_attribution(spark, search_rows, visits, config=ACME, partitions=1):
    events = [
        make_event(f"u{i}", "purchase", path, "organic", day=day, paid=cents / 100)
        for i, (path, day, cents) in enumerate(visits)
    ]
    search_df = make_dataframe(spark, "search_export", search_rows).repartition(
        partitions
    )
    attribution = Attribution.of(
        search_df,
        make_dataframe(spark, "analytics_export", events).repartition(partitions),
        config,
    )
    return attribution.rescaled.select(
        "query", "page", "att_sessions", "att_conversions", "att_revenue"
    )


@few_examples
@given(SEARCH_ROWS_STRATEGY, VISITS_STRATEGY)
def test_total_revenue_is_preserved_for_each_attributed_page(
    spark, search_rows, visits
):
    revenue_by_page = Counter()
    for row in (
        run_rescaled_attribution(spark, search_rows, visits)
        .filter("att_revenue IS NOT NULL")
        .collect()
    ):
        revenue_by_page[row.page] += row.att_revenue
    for page, revenue in revenue_by_page.items():
        assert revenue == pytest.approx(
            sum(cents for path, _, cents in visits if SITE + path == page) / 100
        )


@few_examples
@given(SEARCH_ROWS_STRATEGY, VISITS_STRATEGY)
def test_attribution_is_invariant_to_weight_scale_and_row_order(
    spark, search_rows, visits
):
    scaled_config = replace(
        ACME, **{f"w_{intent}": 7 * weight for intent, weight in ACME.weights.items()}
    )
    assert_tables_equal(
        run_rescaled_attribution(
            spark, search_rows[::-1], visits[::-1], scaled_config, partitions=3
        ),
        run_rescaled_attribution(spark, search_rows, visits),
    )


def test_shared_scan_runs_match_independent_runs(spark, odd_exports):
    tables = ExportFolder(spark, odd_exports)
    two_day_config = replace(
        NON_DEFAULT_CONFIG,
        run_date=january(14),
        window_days=2,
        conversion_events=["signup"],
    )
    runs = {"month": NON_DEFAULT_CONFIG, "two days": two_day_config}
    combined_df = attribute_runs(
        tables.search(), tables.events(), runs, "name", tables.country_codes()
    )
    for name, config in runs.items():
        independent_run = Attribution.of(
            tables.search(), tables.events(), config, tables.country_codes()
        )
        assert_tables_equal(
            combined_df.filter(combined_df.name == name).drop("name"),
            independent_run.table,
        )


def test_streaming_matches_batch_with_non_default_config(spark, odd_exports):
    streamed_df = stream_attribution(spark, odd_exports, NON_DEFAULT_CONFIG)
    assert_tables_equal(
        streamed_df, keyword_attribution(spark, odd_exports, NON_DEFAULT_CONFIG)
    )


def test_shared_scan_rejects_incompatible_read_settings(spark, odd_exports):
    tables = ExportFolder(spark, odd_exports)
    with pytest.raises(SettingsError, match="share a scan"):
        attribute_runs(
            tables.search(),
            tables.events(),
            {1: ACME, 2: replace(ACME, repair_urls=True)},
            "name",
        )


def test_saved_settings_results_are_independent_of_runs_per_scan(
    spark, odd_exports, monkeypatch, caplog
):
    monkeypatch.setattr(saved_settings, "RUNS_PER_SCAN", 4)
    assert_tables_equal(
        attribution_by_settings(spark, odd_exports),
        run_reference_sql("attribution_by_settings", odd_exports),
    )
    assert "'null_entry': blank_entry,long_window" in caplog.text
