"""Tests that snapshots with overlapping windows reuse intermediate results."""

from dataclasses import replace

import pytest

from clickworth.config import SIGNALS
from clickworth.jobs import backfill, search_tables
from clickworth.operators import allocation, sessions
from clickworth.plans.attribution import Attribution
from clickworth.sources.exports import ExportFolder
from tests.comparing import assert_tables_equal
from tests.samples import (
    ACME,
    make_event,
    make_dataframe,
    january,
    search_row,
    write_exports,
)

WEEKLY_CONFIG = replace(ACME, window_days=7)
# The first window is empty. The other two cover January 10-16 and January 11-17.
RUN_DATES = [january(5), january(19), january(20)]
SEARCH_ROWS = [
    *[search_row("acme", "/", 3, day=11)] * 2,
    *(search_row("enough in one window", "/", 3, day) for day in (10, 11)),
    *(search_row("enough in no window", "/", 3, day) for day in (10, 17)),
    search_row("buy rarely", "/", 1, day=11),
    search_row("buy rarely", "/", 9, day=11, device=None),
    search_row("acme", "/", 9, day=11, url=None),
    search_row(None, "/", 9, day=11),
    search_row("widgets", "/unvisited", 5, day=12),
]
REVISIONS = [
    search_row(query, "/", 3, day=10, revision=1)
    for query in ("new", "new", "acme", "rare", None)
]
EVENTS = [
    make_event("cut", "session_start", "/", "cpc", day=10),
    make_event("cut", "purchase", "/", "organic", day=11, paid=30.0),
    *[make_event(None, "purchase", "/", "organic", day=11, paid=4.0)] * 2,
    make_event("no device", "purchase", "/", "organic", day=12, paid=7.0, on=None),
]


@pytest.fixture
def tables(spark, tmp_path):
    folder = write_exports(
        tmp_path,
        search_export=SEARCH_ROWS,
        search_revisions=REVISIONS,
        analytics_export=EVENTS,
    )
    return ExportFolder(spark, folder)


def assert_snapshots_match_independent_runs(history_df, search_df, events_df, config):
    for run_date in RUN_DATES:
        expected_df = Attribution.of(
            search_df, events_df, replace(config, run_date=run_date)
        ).table
        assert_tables_equal(
            history_df.filter(history_df["run_date"] == run_date).drop("run_date"),
            expected_df,
        )


def test_only_multi_day_sessions_are_recomputed_per_snapshot(
    spark, open_store, monkeypatch
):
    event_rows = [
        make_event(f"u{i}", "purchase", "/", "organic", day=12, paid=1.0)
        for i in range(20)
    ]
    event_rows += [
        make_event("cut", "session_start", "/", "cpc", day=10),
        make_event("cut", "purchase", "/", "organic", day=11),
    ]
    events_df = make_dataframe(spark, "analytics_export", event_rows)
    search_df = make_dataframe(
        spark, "search_export", [search_row("widgets", "/", 5, day) for day in (11, 12)]
    )
    config = replace(ACME, window_days=7)
    run_dates = [january(19), january(20)]
    row_counts = []
    organic_sessions = sessions.organic_sessions

    def spy_organic_sessions(df, settings):
        row_counts.append(df.count())
        return organic_sessions(df, settings)

    monkeypatch.setattr(sessions, "organic_sessions", spy_organic_sessions)
    history_df = backfill.backfill_attribution(
        search_df, events_df, config, run_dates, open_store()
    )
    assert row_counts == [20, 1, 1]
    assert [row.att_sessions for row in history_df.orderBy("run_date").collect()] == [
        20,
        21,
    ]
    for run_date in run_dates:
        expected_df = Attribution.of(
            search_df, events_df, replace(config, run_date=run_date)
        ).table
        assert_tables_equal(
            history_df.filter(history_df["run_date"] == run_date).drop("run_date"),
            expected_df,
        )


def test_backfill_classifies_and_aggregates_each_bucket_once(
    tables, open_store, as_if_large, plans_run
):
    backfill.backfill_attribution(
        tables.search(), tables.events(), WEEKLY_CONFIG, RUN_DATES, open_store()
    )
    (plan,) = (
        plan for plan in plans_run() if "RLIKE" in plan or "bucket_weight" in plan
    )
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("signals", [SIGNALS, ("page", "device")])
def test_snapshots_match_independent_runs_on_edge_cases(tables, open_store, signals):
    search_df = tables.search()
    events_df = tables.events()
    config = replace(WEEKLY_CONFIG, signals=signals)
    history_df = backfill.backfill_attribution(
        search_df, events_df, config, RUN_DATES, open_store()
    )
    assert_snapshots_match_independent_runs(history_df, search_df, events_df, config)


def test_skewed_bucket_uses_salted_join_to_outcomes(
    tables, open_store, plans_run, monkeypatch
):
    monkeypatch.setattr(allocation, "MOST_UNSALTED_QUERIES", 2)
    history_df = backfill.backfill_attribution(
        tables.search(), tables.events(), WEEKLY_CONFIG, RUN_DATES, open_store()
    )
    rollup_plans = [
        plan for plan in plans_run() if "partial_avg(bucket_queries" in plan
    ]
    assert rollup_plans and all("SortMergeJoin [salt" in plan for plan in rollup_plans)
    assert_snapshots_match_independent_runs(
        history_df, tables.search(), tables.events(), WEEKLY_CONFIG
    )


def test_restatement_scans_export_once_and_aggregates_each_bucket_once(
    tables, open_store, plans_run
):
    backfill.backfill_attribution(
        tables.search(),
        tables.events(),
        WEEKLY_CONFIG,
        [january(18), january(19)],
        open_store(),
    )
    plans_run()
    backfill.restate_history(open_store(), tables.search(), tables.search_revisions())
    plan_lines = "".join(plans_run()).splitlines()
    aggregate_lines = [
        line for line in plan_lines if "partial_sum(weighted_clicks" in line
    ]
    assert len(aggregate_lines) == 1 and "run_date" not in aggregate_lines[0]
    assert (
        sum(
            "FileScan" in line and "search_export.parquet" in line
            for line in plan_lines
        )
        == 1
    )


@pytest.mark.parametrize(
    "signals, most_unsalted", [(SIGNALS, 1), (SIGNALS, 9), (("page", "device"), 9)]
)
def test_restated_snapshots_match_independent_runs_on_edge_cases(
    tables, open_store, monkeypatch, signals, most_unsalted
):
    monkeypatch.setattr(allocation, "MOST_UNSALTED_QUERIES", most_unsalted)
    search_df = tables.search()
    revisions_df = tables.search_revisions()
    config = replace(WEEKLY_CONFIG, signals=signals, run_date=january(19))
    backfill.backfill_attribution(
        search_df, tables.events(), config, [january(13), config.run_date], open_store()
    )
    backfill.restate_history(open_store(), search_df, revisions_df)
    revised_df = search_df.filter(search_df["data_date"] != january(10)).unionByName(
        revisions_df.drop("revision")
    )
    restated_df = (
        open_store().read(backfill.HISTORY_TABLE, [config.run_date]).drop("run_date")
    )
    assert_tables_equal(
        restated_df, Attribution.of(revised_df, tables.events(), config).table
    )


def test_initial_load_rejects_null_dates_and_accepts_empty_export(spark, open_store):
    def load_revisions(*rows):
        search_tables.apply_search_revisions(
            make_dataframe(spark, "search_revisions", rows), open_store(), all_at=0
        )

    with pytest.raises(ValueError):
        load_revisions(search_row("a", "/", 1, data_date=None, revision=0))
    assert open_store().version == 0
    load_revisions()
    assert open_store().read(search_tables.REVISED_SEARCH_TABLE).isEmpty()
    load_revisions(search_row("a", "/", 1, revision=0))
    assert search_tables.stored_revisions(open_store()) == {"2024-01-10": 0}
