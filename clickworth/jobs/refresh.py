"""Daily incremental refresh of the published attribution table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworth.config import SUMMARY_SETTINGS, AttributionConfig, SettingsError
from clickworth.functions.dates import in_window
from clickworth.operators.search import search_buckets
from clickworth.operators.sessions import event_fragments, merge_fragments
from clickworth.plans.attribution import Attribution
from clickworth.sources.store import TableStore

PUBLISHED_TABLE = "attribution"

_DAILY_CLICKS_TABLE = "daily_clicks"
_SESSION_FRAGMENTS_TABLE = "daily_session_fragments"
_DIFF_COLUMNS = (
    "clicks",
    "att_sessions",
    "att_conversions",
    "att_revenue",
    "confidence",
)


def refresh_attribution(
    search: DataFrame,
    events: DataFrame,
    config: AttributionConfig,
    store: TableStore,
    countries: DataFrame | None = None,
) -> DataFrame:
    """Publish the attribution for ``config.run_date`` and return the row-level diff against the previous version.

    Only rows loaded after the previous run, up to and including the run date, are read, so schedule the run after that
    day's loads. Rows are aggregated into search buckets and session fragments and appended to the partition for their
    data date, however late they arrive. The table is then recomputed from the window's aggregates, because the click
    threshold and renormalization span the whole window. Brand rules, weights and thresholds may change between runs.

    A single commit inserts, updates and deletes the published rows and stores the aggregates and the diff table,
    ``changes_<run date>``. Rerunning the same date only returns its stored diff.
    """
    store.pin_settings(config.to_dict([*SUMMARY_SETTINGS, "window_days", "lag_days"]))
    run_date = config.run_date.isoformat()
    last_run = store.notes.get("last_run_date", "")
    if run_date < last_run:
        raise SettingsError(
            f"cannot refresh for {run_date}: the table is already published for {last_run}"
        )

    diff_table = f"changes_{run_date}"
    if run_date > last_run:
        is_new = F.col("load_date") <= config.run_date
        if last_run:
            is_new &= F.col("load_date") > date.fromisoformat(last_run)
        _update_daily_aggregates(
            search.filter(is_new), events.filter(is_new), config, store
        )

        previous = store.read(PUBLISHED_TABLE) if last_run else None
        current = store.replace(
            PUBLISHED_TABLE, _attribute_stored_days(config, store, countries)
        )
        store.replace(
            diff_table,
            diff_attribution(
                current.limit(0) if previous is None else previous, current
            ),
        )
        store.notes["last_run_date"] = run_date
        store.commit()
    return store.read(diff_table)


def _update_daily_aggregates(
    search: DataFrame, events: DataFrame, config: AttributionConfig, store: TableStore
) -> None:
    """Append daily aggregates needed by the current or a later window, and drop expired partitions."""
    retention = config.window_from(config.run_date)
    store.append(
        _DAILY_CLICKS_TABLE,
        search_buckets(search.filter(in_window(retention)), config.by_day()),
        "data_date",
    )
    fragments = event_fragments(events, config, retention, day=F.col("data_date"))
    store.append(_SESSION_FRAGMENTS_TABLE, merge_fragments(fragments, "day"), "day")
    for table in (_DAILY_CLICKS_TABLE, _SESSION_FRAGMENTS_TABLE):
        store.clear_partitions(
            table,
            [
                day
                for day in store.partitions(table)
                if day < retention.start.isoformat()
            ],
        )


def _attribute_stored_days(
    config: AttributionConfig, store: TableStore, countries: DataFrame | None
) -> DataFrame:
    days = config.window.days()
    return Attribution.of_days(
        store.read(_DAILY_CLICKS_TABLE, days),
        store.read(_SESSION_FRAGMENTS_TABLE, days),
        config,
        countries,
    ).table


def diff_attribution(previous: DataFrame, current: DataFrame, *scope: str) -> DataFrame:
    """Label each query-page pair in either table, within its ``scope``, as added, removed, changed or same."""
    join_keys = [*scope, "query", "page"]
    before, after = (
        df.select(*join_keys, F.struct(*_DIFF_COLUMNS).alias(name))
        for name, df in (("before", previous), ("now", current))
    )
    change_type = (
        F.when(F.isnull("before"), "added")
        .when(F.isnull("now"), "removed")
        .when(F.col("before") == F.col("now"), "same")
        .otherwise("changed")
    )
    return before.join(after, join_keys, "full").select(
        *join_keys,
        change_type.alias("change"),
        "now.*",
        F.col("before.clicks").alias("previous_clicks"),
        F.col("before.att_revenue").alias("previous_revenue"),
    )
