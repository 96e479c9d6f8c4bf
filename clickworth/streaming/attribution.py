"""Streaming jobs that maintain the search bucket and attribution tables from the two daily exports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickworth.config import AttributionConfig, SettingsError, today
from clickworth.functions.dates import in_window
from clickworth.jobs.session_table import (
    SESSIONS_TABLE,
    SHARD_OUTCOMES_TABLE,
    recompute_shard_outcomes,
    sum_outcomes,
    upsert_sessions,
)
from clickworth.operators.search import filter_web_clicks, sum_clicks, with_bucket_keys
from clickworth.operators.sessions import (
    event_fragments,
    merge_fragments,
    merge_summaries,
)
from clickworth.plans.attribution import Attribution, required_event_columns
from clickworth.sources import schemas
from clickworth.sources.scratch import materialize, scratch_scope
from clickworth.sources.store import TableStore, get_partition_values
from clickworth.streaming.feeds import Feed, apply_batches

SEARCH_BUCKETS = "search_buckets"
ATTRIBUTION_TABLE_NAME = "attribution"
PAGE_SHARDS = 16

_PAGE_CLICKS = "clicks_by_page"
_PAGE_OUTCOMES = "outcomes_by_page"


def _click_rows(search: DataFrame, config: AttributionConfig) -> DataFrame:
    clicks = with_bucket_keys(filter_web_clicks(search, config), config)
    return clicks.select("query", *config.signals, "clicks", "impressions")


def stream_search_buckets(
    spark: SparkSession,
    feed: Feed,
    root: str,
    config: AttributionConfig,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``SEARCH_BUCKETS`` table for all dates. Late rows are aggregated into their original date."""
    daily_config = config.by_day()

    def aggregate_clicks(clicks: DataFrame) -> DataFrame:
        return sum_clicks(clicks, daily_config.signals)

    def process_batch(clicks: DataFrame, store: TableStore) -> None:
        store.upsert(
            SEARCH_BUCKETS,
            materialize(aggregate_clicks(clicks)),
            "data_date",
            aggregate_clicks,
        )

    search = feed.read(spark, schemas.SEARCH_EXPORT, config.signals)
    return apply_batches(
        _click_rows(search.rows, daily_config),
        [search],
        root,
        process_batch,
        config,
        every,
    )


def stream_attribution(
    spark: SparkSession,
    search_feed: Feed,
    events_feed: Feed,
    root: str,
    config: AttributionConfig,
    every: str | None = None,
    countries: DataFrame | None = None,
    page_shards: int = PAGE_SHARDS,
) -> StreamingQuery:
    """Maintain the window's attribution over all rows received so far. Read the result with ``read_attribution``.

    Both feeds advance independently within one query, so the store has a single writer. Clicks and sessions are
    stored by day, including days after the current window, and events are never reread. The window advances when
    the stream is started with a later run date and, if ``every`` is set, in the first batch of each new day.

    A new row can change every row for its page, but none for other pages. Pages are therefore hash-partitioned into
    ``page_shards`` shards, and each batch reads and rewrites only the shards that changed.
    """
    daily_config = config.by_day()
    retention_window = config.window_from(config.run_date)
    start_date = today()
    search = search_feed.read(spark, schemas.SEARCH_EXPORT, config.signals)
    events = events_feed.read(
        spark, schemas.ANALYTICS_EXPORT, required_event_columns(config)
    )
    clicks = _click_rows(search.rows.filter(in_window(retention_window)), daily_config)
    fragments = event_fragments(
        events.rows, config, retention_window, day=F.col("data_date")
    )
    click_columns = clicks.columns
    fragment_columns = fragments.columns

    def open_table(store: TableStore) -> _IncrementalAttribution:
        store.pin_settings(
            config.to_dict() | {"run_date": None, "page_shards": page_shards}
        )
        current_config = (
            replace(config, run_date=config.run_date + (today() - start_date))
            if every
            else config
        )
        return _IncrementalAttribution(store, current_config, countries, page_shards)

    def pre_aggregate(batch_df: DataFrame, group_column: str) -> DataFrame:
        # Each feed's keys are null in the other's rows, so one aggregation yields both search buckets and sessions.
        return merge_fragments(
            batch_df, "day", "query", *daily_config.signals, group_column
        )

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        table = open_table(store)
        table.move_window()
        if ATTRIBUTION_TABLE_NAME not in store or not batch_df.isEmpty():
            buckets = batch_df.filter("query IS NOT NULL").select(*click_columns)
            table.add(
                buckets,
                batch_df.filter("session_id IS NOT NULL").select(*fragment_columns),
            )

    # Spark only runs a batch when new files arrive, but the new window must be published even if there are none.
    with scratch_scope():
        if (resumed_table := open_table(TableStore(spark, root))).move_window():
            resumed_table.store.commit()
    combined_stream = clicks.unionByName(fragments, allowMissingColumns=True)
    return apply_batches(
        combined_stream,
        [search, events],
        root,
        process_batch,
        config,
        every,
        pre_aggregate,
    )


def read_attribution(store: TableStore) -> DataFrame:
    """Read the table maintained by ``stream_attribution``."""
    return store.read(ATTRIBUTION_TABLE_NAME).drop("page_shard")


@dataclass(frozen=True)
class _IncrementalAttribution:
    """Maintains the attribution table and its upstream click, session and outcome tables."""

    store: TableStore
    config: AttributionConfig
    countries: DataFrame | None
    page_shards: int

    def add(self, buckets: DataFrame, fragments: DataFrame) -> None:
        click_shards = self.store.append(
            _PAGE_CLICKS, self._with_shard(buckets), "page_shard"
        )
        self._publish(
            {
                *click_shards,
                *self._recount(
                    upsert_sessions(fragments, self.store, "day", merge=merge_summaries)
                ),
            }
        )

    def move_window(self) -> bool:
        """Drop expired days and republish the table if the run date has advanced. Return whether it has."""
        run_date = self.config.run_date.isoformat()
        published_date = self.store.notes.setdefault("run_date", run_date)
        if run_date < published_date:
            raise SettingsError(
                f"cannot stream for {run_date}: the table is already published for {published_date}"
            )
        if run_date == published_date:
            return False
        retention_window = self.config.window_from(self.config.run_date)
        for table, date_column, partition_by in (
            (_PAGE_CLICKS, "data_date", "page_shard"),
            (SESSIONS_TABLE, "day", "shard"),
        ):
            retained = self.store.read(table).filter(
                in_window(retention_window, date_column)
            )
            self.store.replace_partitions(
                table, retained, partition_by, clear=self.store.partitions(table)
            )
        self._recount(
            sorted(
                {
                    *self.store.partitions(SESSIONS_TABLE),
                    *self.store.partitions(SHARD_OUTCOMES_TABLE),
                }
            )
        )
        self._publish(map(str, range(self.page_shards)))
        self.store.notes["run_date"] = run_date
        return True

    def _recount(self, session_shards: Sequence[str]) -> list[str]:
        """Recompute the outcomes for the given session shards and return the page shards that changed."""
        daily_sessions = self.store.read(SESSIONS_TABLE, session_shards).filter(
            in_window(self.config.window, "day")
        )
        sessions = merge_summaries(daily_sessions.drop("day"), "shard")
        buckets = recompute_shard_outcomes(
            sessions, session_shards, self.config, self.store, self.countries
        )
        changed_shards = get_partition_values(self._with_shard(buckets), "page_shard")
        outcomes = self._with_shard(
            self.store.read(SHARD_OUTCOMES_TABLE, session_shards)
        )
        outcomes = outcomes.filter(
            F.col("page_shard").isin(list(map(int, changed_shards)))
        )
        if _PAGE_OUTCOMES in self.store:
            if not changed_shards:
                return []
            stored = self.store.read(_PAGE_OUTCOMES, changed_shards)
            outcomes = outcomes.unionByName(
                stored.filter(~F.col("shard").isin(list(map(int, session_shards))))
            )
        self.store.replace_partitions(
            _PAGE_OUTCOMES, outcomes, "page_shard", clear=changed_shards
        )
        return changed_shards

    def _publish(self, page_shards: Iterable[str]) -> None:
        shards = sorted(page_shards)
        if shards or ATTRIBUTION_TABLE_NAME not in self.store:
            clicks = self.store.read(_PAGE_CLICKS, shards).filter(
                in_window(self.config.window)
            )
            buckets = sum_clicks(clicks, self.config.signals)
            result = Attribution(
                buckets,
                sum_outcomes(self.store.read(_PAGE_OUTCOMES, shards), self.config),
                self.config,
            )
            self.store.replace_partitions(
                ATTRIBUTION_TABLE_NAME,
                self._with_shard(result.table),
                "page_shard",
                clear=shards,
            )

    def _with_shard(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "page_shard", F.pmod(F.xxhash64("page"), F.lit(self.page_shards))
        )
