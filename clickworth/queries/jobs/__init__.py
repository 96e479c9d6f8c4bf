"""Jobs that write tables. Each reads its output back from storage and returns the rows or their control totals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig
from clickworth.jobs import (
    backfill,
    event_tables,
    refresh,
    report,
    search_tables,
    session_table,
)
from clickworth.presets import COBALT_WREN
from clickworth.queries.shared import QueryInputs, open_store
from clickworth.sources import schemas
from clickworth.sources.exports import ExportFolder


def attribution_report_run(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
    confirmed: bool = False,
) -> DataFrame:
    """Run preflight checks and attribution, then write a report of the top 200 rows with highlights."""
    tables = ExportFolder(spark, folder)
    store = open_store(spark, output)
    countries_df = QueryInputs(spark, folder, config).countries()
    return report.write_report(
        spark,
        tables.search_source,
        tables.events_source,
        config,
        store,
        confirmed,
        countries_df,
    )


def dashboard_extract(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
) -> DataFrame:
    """Write the dashboard data: four metric cards, the top 12 queries, and the breakdown by intent."""
    return report.write_dashboard(
        QueryInputs(spark, folder, config).run(), open_store(spark, output)
    )


def load_search_export(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
) -> DataFrame:
    """Load valid search export rows into a table, and quarantine invalid rows with a rejection reason."""
    store = open_store(spark, output)
    search_df = ExportFolder(spark, folder).search(need=schemas.SEARCH_EXPORT.names)
    search_tables.load_search_export(search_df, config, store)
    return search_tables.search_load_summary(store)


def upsert_search_revisions(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
) -> DataFrame:
    """Load the search export, then upsert revisions, overwriting each re-exported day."""
    tables = ExportFolder(spark, folder)
    store = open_store(spark, output)
    original_df = tables.search()
    search_tables.apply_search_revisions(
        original_df.withColumn("revision", F.lit(0).cast("long")), store
    )
    search_tables.apply_search_revisions(
        tables.search_revisions().filter("revision >= 1"), store
    )
    return search_tables.revision_summary(store, original_df)


def load_event_shards(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
) -> DataFrame:
    """Write the event export as one shard per day, and quarantine rows with invalid dates."""
    store = open_store(spark, output)
    event_tables.load_event_shards(
        ExportFolder(spark, folder).events(need=["load_date"]), store
    )
    return event_tables.event_shard_summary(store, config.window)


def merge_intraday_events(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
) -> DataFrame:
    """Merge daily and intraday events into one table, using a day's intraday rows until its daily export arrives."""
    tables = ExportFolder(spark, folder)
    store = open_store(spark, output)
    event_tables.apply_daily_events(tables.events(), store)
    event_tables.apply_intraday_events(tables.intraday_events(), store)
    return event_tables.merged_event_summary(store)


def session_store_upsert(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
    delivery_starts: Sequence[date] = (date(2024, 1, 15), date(2024, 1, 29)),
) -> DataFrame:
    """Upsert event batches into the session table. Each load date in ``delivery_starts`` begins a new batch."""
    store = open_store(spark, output)
    events_df = ExportFolder(spark, folder).events(need=["load_date"])
    for start, end in pairwise([None, *sorted(delivery_starts), None]):
        batch_df = events_df.filter(F.col("load_date") >= start) if start else events_df
        batch_df = batch_df.filter(F.col("load_date") < end) if end else batch_df
        session_table.ingest_event_batch(batch_df, config, store)
    return session_table.read_sessions(store)


def daily_attribution_refresh(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
) -> DataFrame:
    """Refresh the published table for the run date and return the changes.

    If the table does not exist, initialize it as of the previous day first.
    """
    inputs = QueryInputs(spark, folder, config)
    window = config.window_from(config.run_date - timedelta(days=1))
    search_df = inputs.search("load_date", window=window)
    events_df = inputs.events("load_date", window=window)
    store = open_store(spark, output)
    countries_df = inputs.countries()
    if refresh.PUBLISHED_TABLE not in store:
        previous_day_config = replace(
            config, run_date=config.run_date - timedelta(days=1)
        )
        refresh.refresh_attribution(
            search_df, events_df, previous_day_config, store, countries_df
        )
    return refresh.refresh_attribution(
        search_df, events_df, config, store, countries_df
    )


def attribution_backfill(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
    run_dates: Sequence[date] = (),
) -> DataFrame:
    """Backfill attribution history (five weekly snapshots by default), resuming any incomplete backfill."""
    run_dates = run_dates or [
        config.run_date - timedelta(weeks=week) for week in range(5)
    ]
    inputs = QueryInputs(spark, folder, config)
    window = config.window_from(min(run_dates))
    search_df = inputs.search(window=window)
    events_df = inputs.events(window=window)
    store = open_store(spark, output)
    return backfill.backfill_attribution(
        search_df, events_df, config, run_dates, store, inputs.countries()
    )


def restate_attribution_history(
    spark: SparkSession,
    folder: str,
    config: AttributionConfig = COBALT_WREN,
    output: str | None = None,
) -> DataFrame:
    """Restate attribution history for days with revised search data, and return the changes per snapshot."""
    tables = ExportFolder(spark, folder)
    store_root = open_store(spark, output).root
    attribution_backfill(spark, folder, config, store_root)
    return backfill.restate_history(
        open_store(spark, store_root), tables.search(), tables.search_revisions()
    )
