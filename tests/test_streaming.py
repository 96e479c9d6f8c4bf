"""Test that streaming tables stay correct across late events, duplicate deliveries and restarts."""

import itertools
import random
import shutil
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickworth import Attribution, SettingsError, TableStore
from clickworth.config import today
from clickworth.jobs.session_table import OUTCOMES_TABLE, read_sessions
from clickworth.queries import streams
from clickworth.sources import schemas
from clickworth.streaming import attribution, events
from clickworth.streaming.feeds import Feed, replay_export
from tests.comparing import assert_tables_equal, run_reference_sql, to_sorted_rows
from tests.samples import (
    ACME,
    SITE,
    EXAMPLE_EVENTS,
    EXAMPLE_SEARCH_ROWS,
    make_arrow_table,
    make_event,
    make_dataframe,
    january,
    generate_edge_case_tables,
    search_row,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes one Parquet file per list of rows to a table's folder and returns its feed."""
    file_counter = itertools.count()

    def write_batches(table, *batches):
        (tmp_path / table).mkdir(exist_ok=True)
        for rows in batches:
            # Write, then rename atomically, so a running stream never reads a partial file.
            pq.write_table(make_arrow_table(table, rows), tmp_path / "incoming")
            (tmp_path / "incoming").rename(
                tmp_path / table / f"{next(file_counter)}.parquet"
            )
        return Feed(str(tmp_path / table), files_per_batch=1)

    return write_batches


@pytest.fixture
def drain(spark, open_store):
    """Return a function that runs a streaming job over all available input and returns the store."""

    def run_job(job, *feeds, config=ACME):
        job(spark, *feeds, open_store().root, config).awaitTermination()
        return open_store()

    return run_job


def test_committed_batch_is_not_reapplied_after_failure(deliver, drain, monkeypatch):
    feed = deliver("search_export", EXAMPLE_SEARCH_ROWS)
    original_commit = TableStore.commit

    def commit_then_fail(store):
        original_commit(store)
        raise RuntimeError("stopped after the commit")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", commit_then_fail)
        drain(attribution.stream_search_buckets, feed)
    store = drain(attribution.stream_search_buckets, feed)
    assert store.version == 1
    assert (
        store.read(attribution.SEARCH_BUCKETS).groupBy().sum("clicks").first()[0] == 53
    )


def test_running_stream_processes_new_files(spark, deliver, open_store):
    feed = deliver("analytics_intraday")
    query = events.stream_conversion_monitor(
        spark, feed, open_store().root, ACME, every="200 milliseconds"
    )
    try:
        for order_count in (1, 2):
            deliver(
                "analytics_intraday",
                [make_event("u", "purchase", at=order_count, paid=5.0)],
            )
            # Wait twice: the first call may return after a trigger that listed the folder before the file arrived.
            for _ in range(2):
                query.processAllAvailable()
            hourly_df = events.read_hourly_conversions(open_store()).drop("hour_start")
            assert to_sorted_rows(hourly_df) == [
                ("purchase", order_count, 0, 5.0 * order_count)
            ]
    finally:
        query.stop()


def test_resuming_store_without_checkpoint_raises(spark, deliver, drain, tmp_path):
    feed = deliver("search_export", EXAMPLE_SEARCH_ROWS)
    store = drain(attribution.stream_search_buckets, feed)
    copied_root = shutil.copytree(
        store.root, tmp_path / "copy", ignore=shutil.ignore_patterns("_checkpoint")
    )
    with pytest.raises(StreamingQueryException, match="stream_checkpoint"):
        attribution.stream_search_buckets(
            spark, feed, str(copied_root), ACME
        ).awaitTermination()


def test_late_event_moves_session_to_another_bucket(deliver, drain):
    def ingest_and_get_outcomes(*rows):
        return to_sorted_rows(
            drain(
                events.stream_outcome_buckets, deliver("analytics_intraday", rows)
            ).read(OUTCOMES_TABLE)
        )

    def make_purchase(user, amount):
        return make_event(user, "purchase", "/pay", "organic", at=9, paid=amount)

    page_view = make_event("w", "page_view", "/pay", "organic")
    initial_outcomes = ingest_and_get_outcomes(
        make_purchase("u", 0.1), make_purchase("v", 0.2), page_view
    )
    assert initial_outcomes == [
        (SITE + "/pay", january(10), "desktop", 3, 2, 0.1 + 0.2)
    ]
    duplicate = make_purchase("u", 0.1) | {
        "received_at": datetime(2024, 6, 1, tzinfo=timezone.utc)
    }
    late_events = make_event("u", "page_view", "/home", day=9), make_event(
        "v", "session_start", medium="cpc"
    )
    home_bucket = (SITE + "/home", january(9), "desktop", 1, 1, 0.1)
    assert ingest_and_get_outcomes(duplicate, *late_events) == [
        home_bucket,
        (SITE + "/pay", january(10), "desktop", 1, 0, 0.0),
    ]
    assert ingest_and_get_outcomes(
        make_event("w", "session_start", medium="email")
    ) == [home_bucket]


def test_events_with_invalid_dates_are_quarantined_once(deliver, drain):
    invalid_event = make_event("u", "scroll", event_date="2024-01-10")
    store = drain(
        events.stream_event_ingest,
        deliver(
            "analytics_intraday",
            [invalid_event, make_event("u", "scroll")],
            [invalid_event],
        ),
    )
    assert to_sorted_rows(store.read(events.QUARANTINE).select("event_date")) == [
        ("2024-01-10",)
    ]
    assert store.partitions(events.FLAT_EVENTS) == ["2024-01-10"]


def test_streaming_attribution_matches_batch_after_each_delivery(spark, deliver, drain):
    delivered = {"search_export": [], "analytics_export": []}
    for table, rows in [
        ("analytics_export", EXAMPLE_EVENTS[1::2]),
        ("search_export", EXAMPLE_SEARCH_ROWS),
        ("analytics_export", EXAMPLE_EVENTS[::2]),
        ("analytics_export", [make_event("u5", "page_view", "/blog", at=-1)]),
    ]:
        delivered[table] += rows
        deliver(table, rows)
        store = drain(attribution.stream_attribution, *map(deliver, delivered))
        batch_run = Attribution.of(
            *(
                make_dataframe(spark, name, all_rows)
                for name, all_rows in delivered.items()
            ),
            ACME,
        )
        assert_tables_equal(attribution.read_attribution(store), batch_run.table)


def test_batch_rewrites_only_affected_pages_and_later_run_date_advances_window(
    spark, deliver, drain, tmp_path
):
    def run_stream(search_rows=None, config=ACME):
        feeds = deliver("search_export", *filter(None, [search_rows])), deliver(
            "analytics_export"
        )
        return drain(attribution.stream_attribution, *feeds, config=config)

    boundary_rows = [
        search_row("first day", "/old", 8, day=2),
        search_row("next day", "/pricing", 8, day=30),
    ]
    event_rows = [
        *EXAMPLE_EVENTS,
        make_event("u9", "purchase", "/pricing", "organic", day=30, paid=7.0),
    ]
    deliver("analytics_export", event_rows)
    files_before = set(
        attribution.read_attribution(
            run_stream(EXAMPLE_SEARCH_ROWS + boundary_rows)
        ).inputFiles()
    )
    single_page_rows = [search_row("widget phone", "/contact", 3)]
    files_after = set(
        attribution.read_attribution(run_stream(single_page_rows)).inputFiles()
    )
    assert (
        len(files_before) > 2
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )

    written_files = set((tmp_path / "store").rglob("*.parquet"))
    assert run_stream([search_row("not clicked", "/blog", 0)]).version == 3
    assert set((tmp_path / "store").rglob("*.parquet")) == written_files

    next_day_config = replace(ACME, run_date=january(33))
    search_df = make_dataframe(
        spark, "search_export", EXAMPLE_SEARCH_ROWS + boundary_rows + single_page_rows
    )
    expected = Attribution.of(
        search_df,
        make_dataframe(spark, "analytics_export", event_rows),
        next_day_config,
    ).table
    assert_tables_equal(
        attribution.read_attribution(run_stream(config=next_day_config)), expected
    )
    with pytest.raises(SettingsError, match="already published"):
        run_stream()


def test_streaming_attribution_reads_each_event_once(
    spark, deliver, drain, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    original_event_fragments = attribution.event_fragments
    count_udf = F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()

    def event_fragments_spy(df, *args, **kwargs):
        return original_event_fragments(df.filter(count_udf()), *args, **kwargs)

    monkeypatch.setattr(attribution, "event_fragments", event_fragments_spy)
    feeds = deliver("search_export", EXAMPLE_SEARCH_ROWS), deliver(
        "analytics_export", EXAMPLE_EVENTS
    )
    store = drain(attribution.stream_attribution, *feeds, config=ACME)
    assert rows_read.value == len(EXAMPLE_EVENTS)
    exports = make_dataframe(
        spark, "search_export", EXAMPLE_SEARCH_ROWS
    ), make_dataframe(spark, "analytics_export", EXAMPLE_EVENTS)
    assert_tables_equal(
        attribution.read_attribution(store), Attribution.of(*exports, ACME).table
    )


def test_running_stream_advances_window_when_date_changes(
    spark, deliver, open_store, monkeypatch
):
    feeds = deliver("search_export"), deliver("analytics_export")
    query = attribution.stream_attribution(
        spark, *feeds, open_store().root, ACME, every="200 milliseconds"
    )
    try:
        monkeypatch.setattr(attribution, "today", lambda: today() + timedelta(days=1))
        deliver(
            "search_export",
            [search_row("left", "/", 5, day=2), search_row("reached", "/", 5, day=30)],
        )
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_rows(
        attribution.read_attribution(open_store()).select("query")
    ) == [("reached",)]


def test_file_with_missing_column_fails_stream_until_replaced(
    deliver, drain, open_store, tmp_path
):
    feed = replace(deliver("search_export", EXAMPLE_SEARCH_ROWS), files_per_batch=None)
    table = make_arrow_table("search_export", EXAMPLE_SEARCH_ROWS)
    path = tmp_path / "search_export" / "second file.parquet"
    pq.write_table(table.rename_columns({"query": "keyword"}), path)
    with pytest.raises(StreamingQueryException, match="lacks these columns: query"):
        drain(attribution.stream_search_buckets, feed)
    assert open_store().version == 0
    pq.write_table(table, path)
    store = drain(attribution.stream_search_buckets, feed)
    assert (
        store.read(attribution.SEARCH_BUCKETS).groupBy().sum("clicks").first()[0]
        == 2 * 53
    )


def test_redelivered_event_is_deduplicated_after_compaction(deliver, drain):
    batches = [
        [make_event("u", "scroll", at=time_offset)] for time_offset in (0, 1, 2, 3, 0)
    ]
    store = drain(events.stream_event_ingest, deliver("analytics_intraday", *batches))
    assert (
        store.read(events.FLAT_EVENTS).count(),
        len(store.read(events.FLAT_EVENTS).inputFiles()),
    ) == (4, 1)


def test_replay_splits_single_file_into_batches_and_reads_folder_in_place(
    spark, odd_exports, drain, tmp_path
):
    def make_feed(source, store_name):
        return replay_export(
            source, schemas.SEARCH_EXPORT, TableStore(spark, str(tmp_path / store_name))
        )

    feed = make_feed(f"{odd_exports}/search_export.parquet", "cut up")
    assert drain(attribution.stream_search_buckets, feed).version == 3
    assert make_feed(feed.folder, "unused") == feed


def test_replay_resumes_after_failure(spark, odd_exports, open_store, stop_at_commit):
    stop_at_commit(3)
    with pytest.raises(StreamingQueryException):
        streams.stream_search_buckets(spark, odd_exports, output=open_store().root)
    resumed_df = streams.stream_search_buckets(
        spark, odd_exports, output=open_store().root
    )
    assert_tables_equal(
        resumed_df, run_reference_sql("stream_search_buckets", odd_exports)
    )
