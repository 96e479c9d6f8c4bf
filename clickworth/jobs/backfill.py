"""Backfill attribution snapshots and restate them when past days of the search export are revised."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig, DateWindow
from clickworth.functions.dates import in_window
from clickworth.jobs.refresh import diff_attribution
from clickworth.jobs.search_tables import (
    REVISED_SEARCH_TABLE,
    apply_search_revisions,
    stored_revisions,
)
from clickworth.jobs.session_table import sum_outcomes
from clickworth.operators import allocation
from clickworth.operators.search import (
    has_signals,
    search_buckets,
    sum_clicks,
    with_kept_flag,
)
from clickworth.operators.sessions import (
    SESSION_KEY,
    event_fragments,
    merge_fragments,
    merge_summaries,
    outcome_buckets,
    resolve_sessions,
)
from clickworth.plans.attribution import Attribution, weighted_buckets
from clickworth.plans.runs import filter_to_windows
from clickworth.sources.exports import SourceError
from clickworth.sources.scratch import materialize, create_scratch_folder, scratch_scope
from clickworth.sources.store import TableStore

HISTORY_TABLE = "attribution_history"
RESTATEMENT_TABLE = "restatement"

_OUTCOME_HISTORY_TABLE = "outcome_history"


def backfill_attribution(
    search: DataFrame,
    events: DataFrame,
    config: AttributionConfig,
    run_dates: Iterable[date],
    store: TableStore,
    countries: DataFrame | None = None,
) -> DataFrame:
    """Write an attribution snapshot for each run date and return the full history, with ``run_date`` as first column.

    Snapshot windows overlap, so the exports are scanned once and aggregated into daily click shares and session
    fragments. Each snapshot is computed from those aggregates and committed separately, along with the outcome buckets
    needed for restatement. Snapshots already in the history, including empty ones, are skipped.
    """
    store.pin_settings(config.to_dict() | {"run_date": None})
    completed = store.notes.setdefault("finished_snapshots", [])
    pending = [
        replace(config, run_date=day)
        for day in sorted(set(run_dates))
        if day.isoformat() not in completed
    ]
    if not pending:
        return store.read(HISTORY_TABLE)

    search, events = filter_to_windows(search, events, pending)
    scan_window = DateWindow.covering(snapshot.window for snapshot in pending)
    has_shares = "data_date" in config.signals
    with scratch_scope():
        # Sort by date so that each snapshot can skip the parts of each file outside its window.
        clicks = materialize(
            _aggregate_daily_clicks(search, config).sortWithinPartitions("data_date")
        )
        is_skewed = has_shares and allocation.has_skewed_bucket(clicks)
        fragments = merge_fragments(
            event_fragments(events, config, scan_window, day=F.col("data_date")), "day"
        )
        single_day, multi_day = _preaggregate_single_day_sessions(
            fragments, config, countries
        )
        for snapshot in pending:
            buckets, in_range = clicks.filter(in_window(snapshot.window)), in_window(
                snapshot.window, "day"
            )
            if not has_shares:
                buckets = sum_clicks(buckets, config.signals)
            sessions = resolve_sessions(
                merge_summaries(multi_day.filter(in_range).drop("day"))
            )
            outcomes = (
                single_day.filter(in_range)
                .drop("day")
                .unionByName(outcome_buckets(sessions, config, countries))
            )
            run_date = F.lit(snapshot.run_date).alias("run_date")
            outcome_totals = sum_outcomes(outcomes, config).select(run_date, "*")
            partitions = store.replace_partitions(
                _OUTCOME_HISTORY_TABLE, outcome_totals, "run_date", gather=False
            )
            outcomes = store.read(_OUTCOME_HISTORY_TABLE, partitions).drop("run_date")
            with scratch_scope():
                run = Attribution(
                    buckets,
                    outcomes,
                    snapshot,
                    has_shares=has_shares,
                    crowded=is_skewed,
                )
                store.replace_partitions(
                    HISTORY_TABLE, run.table.select(run_date, "*"), "run_date"
                )
            completed.append(snapshot.run_date.isoformat())
            store.commit()
    return store.read(HISTORY_TABLE)


def _aggregate_daily_clicks(search: DataFrame, config: AttributionConfig) -> DataFrame:
    """Build daily search buckets. If the date is a signal, click shares are window-independent and are added too.

    A query below the click threshold for a page over the full date range is below it in every window. It still
    competes in its buckets, but gets no click share row.
    """
    buckets = search_buckets(search, config.by_day())
    if "data_date" not in config.signals:
        return buckets
    weighted = weighted_buckets(
        with_kept_flag(buckets.filter(has_signals(config.signals)), config), config
    )
    shares = allocation.click_share(
        weighted, allocation.AllocationSpec(config.signals), only=F.col("kept")
    )
    return shares.select(
        "query", *config.signals, "intent", "clicks", "bucket_queries", "share"
    )


def _preaggregate_single_day_sessions(
    fragments: DataFrame, config: AttributionConfig, countries: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return outcome buckets per ``day`` for single-day sessions, and daily fragments for multi-day sessions.

    A window boundary cannot split a single-day session, so it is aggregated once for all snapshots. Only multi-day
    sessions are merged per snapshot.
    """
    is_multi_day = F.count("*").over(Window.partitionBy(*SESSION_KEY)) > 1
    scratch = TableStore(
        fragments.sparkSession, create_scratch_folder(fragments.sparkSession)
    )
    scratch.replace_partitions(
        "fragments",
        fragments.withColumn("overnight", is_multi_day),
        "overnight",
        gather=False,
    )
    single_day_sessions = resolve_sessions(scratch.read("fragments", ["false"]))
    outcomes = outcome_buckets(
        single_day_sessions, config, countries, scope=["day"]
    ).sortWithinPartitions("day")
    return materialize(outcomes), scratch.read("fragments", ["true"]).drop("overnight")


def restate_history(
    store: TableStore, search: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Restate a backfilled history for revised days of its ``search`` export and return the row-level diff.

    The revised search table is persisted in the store. A snapshot is recomputed if a day in its window was revised
    after it was written. This uses the history's stored settings and outcomes, so no events are read. The snapshots
    and the diff in ``RESTATEMENT_TABLE`` are replaced in one commit. If nothing is new, the previous diff is returned.
    """
    if HISTORY_TABLE not in store:
        raise SourceError(f"{store.root} holds no attribution history")
    apply_search_revisions(
        search.withColumn("revision", F.lit(0).cast("long")), store, all_at=0
    )
    apply_search_revisions(revisions.filter("revision >= 1"), store)

    config = AttributionConfig.from_dict(store.notes["settings"])
    applied = store.notes.get("revisions_per_snapshot", {})
    revisions_by_day = stored_revisions(store)
    current = {
        day: _revisions_in_window(config, day, revisions_by_day)
        for day in store.notes["finished_snapshots"]
    }
    if current != applied:
        previous_history = store.read(HISTORY_TABLE)
        stale = [
            date.fromisoformat(day)
            for day in sorted(current)
            if current[day] != applied.get(day, {})
        ]
        with scratch_scope():
            if stale:
                store.replace_partitions(
                    HISTORY_TABLE,
                    _recompute_snapshots(stale, config, store),
                    "run_date",
                    clear=stale,
                )
            store.replace(
                RESTATEMENT_TABLE,
                diff_attribution(
                    previous_history, store.read(HISTORY_TABLE), "run_date"
                ),
            )
        store.notes["revisions_per_snapshot"] = current
        store.commit()
    return store.read(RESTATEMENT_TABLE)


def _revisions_in_window(
    config: AttributionConfig, run_date: str, revisions: Mapping[str, int]
) -> dict[str, int]:
    window = replace(config, run_date=date.fromisoformat(run_date)).window
    return {
        day: rev
        for day, rev in revisions.items()
        if rev and str(window.start) <= day <= str(window.end)
    }


def _recompute_snapshots(
    run_dates: Sequence[date], config: AttributionConfig, store: TableStore
) -> DataFrame:
    """Recompute snapshots in one plan. Each day is aggregated once, then replicated to the snapshots that cover it."""
    days = {
        day
        for run_date in run_dates
        for day in replace(config, run_date=run_date).window.days()
    }
    buckets = _aggregate_daily_clicks(store.read(REVISED_SEARCH_TABLE, days), config)
    has_shares = "data_date" in config.signals
    if has_shares:
        buckets = materialize(buckets)
    is_skewed = has_shares and allocation.has_skewed_bucket(buckets)
    days_before_window_end = F.datediff("run_date", "data_date") - config.lag_days
    replicated = buckets.withColumn("run_date", F.explode(F.lit(list(run_dates))))
    replicated = replicated.filter(
        days_before_window_end.between(0, config.window_days - 1)
    )
    if not has_shares:
        replicated = weighted_buckets(
            sum_clicks(replicated, ["run_date", *config.signals]), config
        )

    spec = allocation.AllocationSpec(config.signals, scope=("run_date",))
    outcomes = store.read(_OUTCOME_HISTORY_TABLE, run_dates)
    allocations = allocation.allocate_outcomes(
        replicated, outcomes, spec, has_shares=has_shares, crowded=is_skewed
    )
    pairs = materialize(
        allocation.query_page_rollup(allocations, config.min_clicks, spec)
    )
    return allocation.finalize_attribution(
        allocation.renormalize_pages(pairs, outcomes, spec), config, "run_date"
    )
