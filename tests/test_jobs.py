"""Tests that table-writing jobs are idempotent, order-independent and restartable."""

from dataclasses import replace

import pyarrow.compute as pc
import pytest
from pyspark.errors import AnalysisException

from clickworth import Attribution, SettingsError, SourceError
from clickworth.jobs import (
    backfill,
    event_tables,
    refresh,
    report,
    search_tables,
    session_table,
)
from clickworth.presets import COBALT_WREN
from clickworth.queries import attribution, jobs
from clickworth.sources.exports import ExportFolder
from tests.comparing import assert_tables_equal, run_reference_sql, to_sorted_rows
from tests.samples import (
    ACME,
    SITE,
    make_event,
    make_dataframe,
    january,
    generate_edge_case_tables,
    search_row,
    write_exports,
)


@pytest.fixture
def tables(spark, odd_exports):
    return ExportFolder(spark, odd_exports)


def test_search_load_writes_each_row_unchanged_to_exactly_one_table(tables, open_store):
    search_tables.load_search_export(tables.search(), ACME, open_store())
    valid_df = open_store().read(search_tables.VALID_SEARCH_TABLE)
    rejected_df = open_store().read(search_tables.REJECTED_SEARCH_TABLE)
    assert_tables_equal(
        valid_df.unionByName(rejected_df.drop("status")), tables.search()
    )


def test_search_reload_overwrites_date_partition_in_both_tables(spark, open_store):
    first_batch = [
        search_row(query, "/", 1, day) for day in (1, 2, 3) for query in ("a", None)
    ]
    second_batch = [search_row("a", "/", 7, day=1), search_row("a", "/", 0, day=2)]
    for rows in (first_batch, second_batch):
        search_tables.load_search_export(
            make_dataframe(spark, "search_export", rows), ACME, open_store()
        )
    assert to_sorted_rows(
        search_tables.search_load_summary(open_store()).select(
            "data_date", "status", "clicks"
        )
    ) == [
        (january(1), "loaded", 7),
        (january(2), "no_clicks", 0),
        (january(3), "loaded", 1),
        (january(3), "no_query", 1),
    ]


def test_date_partition_is_replaced_atomically_and_only_by_higher_revision(
    spark, open_store, stop_at_commit
):
    def apply_revisions(*revisions):
        rows = [
            search_row("a", "/", clicks, day, revision=revision)
            for day, revision, clicks in revisions
        ]
        search_tables.apply_search_revisions(
            make_dataframe(spark, "search_revisions", rows), open_store()
        )

    def read_stored_rows():
        return to_sorted_rows(
            open_store()
            .read(search_tables.REVISED_SEARCH_TABLE)
            .selectExpr("day(data_date)", "revision", "clicks")
        )

    apply_revisions((1, 2, 20), (1, 2, 20), (2, 0, 1))
    with pytest.raises(RuntimeError):
        stop_at_commit(1)
        apply_revisions((1, 3, 30))
    apply_revisions((1, 1, 10), (1, 2, 99))
    assert read_stored_rows() == [(1, 2, 20), (1, 2, 20), (2, 0, 1)]
    apply_revisions((1, 3, 30), (3, 1, 5))
    assert read_stored_rows() == [(1, 3, 30), (2, 0, 1), (3, 1, 5)]


def test_event_shards_are_loaded_exactly_once_after_failure(
    tables, open_store, stop_at_commit
):
    stop_at_commit(1)
    with pytest.raises(RuntimeError):
        event_tables.load_event_shards(tables.events(), open_store())
    for _ in range(2):
        event_tables.load_event_shards(tables.events(), open_store())

    full_window = replace(ACME, run_date=january(60), window_days=200).window
    store = open_store()
    stored_df = event_tables.read_event_shards(store, full_window).unionByName(
        event_tables.read_quarantined_events(store)
    )
    assert stored_df.dtypes == tables.events().dtypes
    assert sorted(stored_df.toJSON().collect()) == sorted(
        tables.events().toJSON().collect()
    )
    last_day_df = event_tables.read_event_shards(
        store, replace(ACME, window_days=1).window
    )
    assert {path.split("/")[-2] for path in last_day_df.inputFiles()} == {
        "event_date=20240129"
    }


def test_event_load_overwrites_only_quarantined_rows_with_matching_dates(
    spark, open_store
):
    for event_dates in (
        ["2024-01-10", "20240132"],
        ["20240132", "20240132", "soon"],
        ["20240110"],
    ):
        rows = [
            make_event("u", "scroll", event_date=event_date)
            for event_date in event_dates
        ]
        event_tables.load_event_shards(
            make_dataframe(spark, "analytics_export", rows), open_store()
        )
    quarantined_df = event_tables.read_quarantined_events(open_store()).select(
        "event_date"
    )
    assert to_sorted_rows(quarantined_df) == [
        ("2024-01-10",),
        ("20240132",),
        ("20240132",),
        ("soon",),
    ]


def test_daily_and_intraday_merge_is_order_independent(tables, odd_exports, open_store):
    before_cutoff = "received_at < TIMESTAMP '2024-02-02 12:00:00Z'"
    event_tables.apply_intraday_events(
        tables.intraday_events().filter(before_cutoff), open_store()
    )
    event_tables.apply_daily_events(tables.events(), open_store())
    for _ in range(2):
        event_tables.apply_intraday_events(
            tables.intraday_events().filter(f"NOT {before_cutoff}"), open_store()
        )
    assert_tables_equal(
        event_tables.merged_event_summary(open_store()),
        run_reference_sql("merge_intraday_events", odd_exports),
    )


def test_late_event_updates_session_and_rewrites_only_its_shard(spark, open_store):
    def ingest_events(*events):
        session_table.ingest_event_batch(
            make_dataframe(spark, "analytics_export", events), ACME, open_store()
        )

    ingest_events(
        make_event("u", "purchase", "/pay", "referral", at=9, paid=5.0),
        make_event("v", "scroll", session=86_400),
    )
    other_shard_files = (
        open_store().read(session_table.SESSIONS_TABLE, [1]).inputFiles()
    )
    for _ in range(2):
        ingest_events(
            make_event(
                "u", "session_start", "/home", "organic", day=9, load_date=january(20)
            )
        )
    assert to_sorted_rows(
        session_table.read_sessions(open_store()).filter("session_id = 1")
    ) == [
        (
            "u",
            1,
            january(9),
            "desktop",
            SITE + "/home",
            "organic",
            2,
            1,
            5.0,
            january(11),
            january(20),
        )
    ]
    assert (
        open_store().read(session_table.SESSIONS_TABLE, [1]).inputFiles()
        == other_shard_files
    )


def test_session_upsert_resumes_after_failure(
    spark, odd_exports, open_store, stop_at_commit
):
    job_kwargs = {"output": open_store().root, "delivery_starts": [january(12)]}
    stop_at_commit(2)
    with pytest.raises(RuntimeError):
        jobs.session_store_upsert(spark, odd_exports, **job_kwargs)
    assert_tables_equal(
        jobs.session_store_upsert(spark, odd_exports, **job_kwargs),
        run_reference_sql("session_store_upsert", odd_exports),
    )


def test_session_upsert_counts_events_once_when_export_grows_or_batch_boundaries_change(
    spark, odd_exports, open_store, tmp_path
):
    root = open_store().root
    expected = run_reference_sql("session_store_upsert", odd_exports)
    initial_rows = [
        row
        for row in generate_edge_case_tables()["analytics_export"]
        if row["load_date"] <= january(30)
    ]
    jobs.session_store_upsert(
        spark, write_exports(tmp_path, analytics_export=initial_rows), output=root
    )
    assert_tables_equal(
        jobs.session_store_upsert(spark, odd_exports, output=root), expected
    )
    version = open_store().version
    assert_tables_equal(
        jobs.session_store_upsert(
            spark, odd_exports, output=root, delivery_starts=[january(31)]
        ),
        expected,
    )
    assert open_store().version == version
    with pytest.raises(SourceError, match="2024-01-11"):
        session_table.ingest_event_batch(
            make_dataframe(spark, "analytics_export", [make_event("u", "scroll")]),
            ACME,
            open_store(),
        )


def test_refresh_is_incremental_and_recovers_from_failure(
    tables, odd_exports, open_store, stop_at_commit
):
    def filter_by_load_date(condition):
        return tables.search().filter(f"load_date {condition}"), tables.events().filter(
            f"load_date {condition}"
        )

    previous_day_config = replace(COBALT_WREN, run_date=january(31))
    initial_changes_df = refresh.refresh_attribution(
        tables.search(), tables.events(), previous_day_config, open_store()
    )
    assert to_sorted_rows(initial_changes_df.select("change").distinct()) == [
        ("added",)
    ]
    stop_at_commit(1)
    with pytest.raises(RuntimeError):
        refresh.refresh_attribution(
            *filter_by_load_date("= '2024-02-01'"), COBALT_WREN, open_store()
        )
    for _ in range(2):
        changes_df = refresh.refresh_attribution(
            *filter_by_load_date("= '2024-02-01'"), COBALT_WREN, open_store()
        )
        assert_tables_equal(
            changes_df, run_reference_sql("daily_attribution_refresh", odd_exports)
        )
    assert_tables_equal(
        open_store().read(refresh.PUBLISHED_TABLE),
        Attribution.of(*filter_by_load_date("<= '2024-02-01'"), COBALT_WREN).table,
    )

    for config, message in [
        (previous_day_config, "already published"),
        (replace(COBALT_WREN, repair_urls=True), "repair_urls"),
    ]:
        with pytest.raises(SettingsError, match=message):
            refresh.refresh_attribution(
                tables.search(), tables.events(), config, open_store()
            )


def test_backfill_resumes_without_rewriting_completed_snapshots(
    spark, odd_exports, open_store, stop_at_commit
):
    def run_backfill():
        return jobs.attribution_backfill(spark, odd_exports, output=open_store().root)

    stop_at_commit(3)
    with pytest.raises(RuntimeError):
        run_backfill()
    assert open_store().partitions(backfill.HISTORY_TABLE) == [
        "2024-01-04",
        "2024-01-11",
    ]
    committed_files = set(open_store().read(backfill.HISTORY_TABLE).inputFiles())
    assert committed_files < set(run_backfill().inputFiles())
    assert_tables_equal(
        run_backfill(), run_reference_sql("attribution_backfill", odd_exports)
    )
    assert open_store().version == 5


def test_restatement_overwrites_only_snapshots_with_newly_revised_dates(
    spark, open_store, stop_at_commit
):
    search_df = make_dataframe(
        spark,
        "search_export",
        [search_row(query, "/", 5, day) for day in (9, 16, 23) for query in "ab"],
    )
    events_df = make_dataframe(
        spark,
        "analytics_export",
        [make_event("u", "purchase", "/", "organic", day=9, paid=60.0)],
    )
    run_dates = [january(day) for day in (14, 21, 28)]
    backfill.backfill_attribution(
        search_df, events_df, replace(ACME, window_days=7), run_dates, open_store()
    )

    def restate(*rows):
        rows = [
            search_row(query, "/", clicks, day, revision=revision)
            for day, revision, query, clicks in rows
        ]
        diff_df = backfill.restate_history(
            open_store(), search_df, make_dataframe(spark, "search_revisions", rows)
        )
        changed_df = diff_df.filter("change != 'same'")
        return to_sorted_rows(
            changed_df.selectExpr(
                "day(run_date)", "query", "change", "previous_revenue", "att_revenue"
            )
        )

    def get_snapshot_files(*days):
        return (
            open_store().read(backfill.HISTORY_TABLE, map(january, days)).inputFiles()
        )

    unchanged_files = get_snapshot_files(21, 28)
    revisions = [(9, 2, "a", 10), (9, 2, "c", 5), (9, 1, "b", 99), (16, 0, "a", 99)]
    stop_at_commit(3)
    with pytest.raises(RuntimeError):
        restate(*revisions)
    assert (
        open_store()
        .read(backfill.HISTORY_TABLE)
        .filter("clicks = 5 AND query != 'c'")
        .count()
        == 6
    )
    expected = [
        (14, "a", "changed", 30.0, 40.0),
        (14, "b", "removed", 30.0, None),
        (14, "c", "added", None, 20.0),
    ]
    assert restate(*revisions) == restate(*revisions) == expected
    assert get_snapshot_files(21, 28) == unchanged_files

    unchanged_files = get_snapshot_files(14, 21)
    assert restate((23, 1, "a", 1)) == [
        (28, "a", "removed", None, None),
        (28, "b", "removed", None, None),
    ]
    assert get_snapshot_files(14, 21, 28) == unchanged_files


def test_report_writes_nothing_when_validation_fails(
    spark, tables, open_store, tmp_path
):
    search_source = tables.search_source
    events_source = tables.events_source
    with pytest.raises(report.ConfirmationRequired, match="long_window"):
        report.write_report(
            spark,
            search_source,
            events_source,
            replace(ACME, window_days=91),
            open_store(),
        )
    with pytest.raises(SourceError):
        report.write_report(spark, search_source, "", ACME, open_store())
    with pytest.raises(AnalysisException, match="absent"):
        report.write_report(
            spark, search_source, str(tmp_path / "absent"), ACME, open_store()
        )
    assert not (tmp_path / "store").exists()


def test_report_overwrites_previous_run_and_builds_highlights_from_all_rows(
    spark, exports, odd_exports, open_store
):
    root = open_store().root
    jobs.attribution_report_run(
        spark, odd_exports, replace(COBALT_WREN, min_clicks=26), root, confirmed=True
    )
    jobs.attribution_report_run(spark, exports, output=root)
    store = open_store()
    assert_tables_equal(
        store.read("ranked"), run_reference_sql("attribution_report_run", exports)
    )
    assert_tables_equal(
        store.read("headline"), run_reference_sql("headline_totals", exports)
    )
    assert_tables_equal(
        store.read("sources"), run_reference_sql("source_freshness", exports)
    )
    for name in (
        "high_confidence_drivers",
        "zero_conversion_pages",
        "crowded_pages",
        "missed_brand_variants",
    ):
        assert_tables_equal(store.read(name), run_reference_sql(name, exports))
    flagged_splits = run_reference_sql("unusual_intent_splits", exports).filter(
        pc.field("flag").isin(["over", "under"])
    )
    assert_tables_equal(store.read("unusual_intent_splits"), flagged_splits)
    assert '"min_clicks": 5' in store.read("settings").first().settings


def test_dashboard_extract_writes_panels_and_attribution_table(
    spark, small_exports, open_store
):
    jobs.dashboard_extract(spark, small_exports, output=open_store().root)
    assert_tables_equal(
        open_store().read("attribution"),
        run_reference_sql("keyword_attribution", small_exports),
    )
    assert [
        open_store().read(f"panel_{panel}").count()
        for panel in ("cards", "top_queries")
    ] == [4, 12]


def test_hosts_without_settings_are_reported(spark, odd_exports, open_store):
    attribution.portfolio_attribution(spark, odd_exports, output=open_store().root)
    hosts_df = open_store().read("hosts_without_settings").select("host")
    assert to_sorted_rows(hosts_df) == [("example.com",), ("www.cobaltwren.example",)]
