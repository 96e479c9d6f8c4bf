"""Load the search export and its later revisions into date-partitioned tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig
from clickworth.operators.search import has_visible_query, is_web_search
from clickworth.sources.store import TableStore

VALID_SEARCH_TABLE = "search"
REJECTED_SEARCH_TABLE = "search_set_aside"
REVISED_SEARCH_TABLE = "search_by_revision"


def _volume_aggregates() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        *(F.sum(name).alias(name) for name in ("clicks", "impressions")),
    ]


def load_search_export(
    search: DataFrame, config: AttributionConfig, store: TableStore
) -> None:
    """Split the export into valid and rejected tables, tagging each rejected row with its first failed check.

    Every date partition in ``search`` is overwritten in both tables in one commit. Other partitions are unchanged.
    """
    rejection_reason = (
        F.when(~is_web_search(config), "not_web")
        .when(F.col("clicks") <= 0, "no_clicks")
        .when(~has_visible_query(), "no_query")
        .when(F.isnull("url"), "no_url")
        .when(F.isnull("device"), "no_device")
    )
    valid_days = store.replace_partitions(
        VALID_SEARCH_TABLE, search.filter(rejection_reason.isNull()), "data_date"
    )
    rejected = search.withColumn("status", rejection_reason).filter(
        "status IS NOT NULL"
    )
    rejected_days = store.replace_partitions(
        REJECTED_SEARCH_TABLE, rejected, "data_date", clear=valid_days
    )
    store.clear_partitions(VALID_SEARCH_TABLE, set(rejected_days) - set(valid_days))
    store.commit()


def search_load_summary(store: TableStore) -> DataFrame:
    """Return row, click and impression totals per day and status from the stored tables."""
    rows = (
        store.read(VALID_SEARCH_TABLE)
        .withColumn("status", F.lit("loaded"))
        .unionByName(store.read(REJECTED_SEARCH_TABLE))
    )
    return rows.groupBy("data_date", "status").agg(*_volume_aggregates())


def apply_search_revisions(
    revisions: DataFrame, store: TableStore, *, all_at: int | None = None
) -> None:
    """Update each date partition to the highest ``revision`` seen so far. The original export is revision 0.

    Partitions without a newer revision are neither read nor rewritten, so revisions can arrive in any order. If all
    rows share one revision, pass it as ``all_at`` to skip computing each day's maximum on the initial load.
    """
    current_revisions = stored_revisions(store)
    if all_at is not None and REVISED_SEARCH_TABLE not in store:
        written_days = store.replace_partitions(
            REVISED_SEARCH_TABLE, revisions, "data_date"
        )
        # Parsing the partition values raises on a null date before anything is committed.
        current_revisions.update(
            {str(date.fromisoformat(day)): all_at for day in written_days}
        )
        store.commit()
        return
    incoming_revisions = (
        revisions.groupBy(F.col("data_date").cast("string"))
        .agg(F.max("revision"))
        .collect()
    )
    updates = {
        day: revision
        for day, revision in incoming_revisions
        if revision > current_revisions.get(day, -1)
    }
    if not updates and REVISED_SEARCH_TABLE in store:
        return
    candidates = revisions.filter(
        F.col("data_date").isin(list(map(date.fromisoformat, updates)))
    )
    is_latest = F.concat_ws("@", "data_date", "revision").isin(
        [f"{day}@{revision}" for day, revision in updates.items()]
    )
    store.replace_partitions(
        REVISED_SEARCH_TABLE, candidates.filter(is_latest), "data_date"
    )
    current_revisions.update(updates)
    store.commit()


def stored_revisions(store: TableStore) -> dict[str, int]:
    """Return the current revision of each date partition in ``REVISED_SEARCH_TABLE``."""
    return store.notes.setdefault("search_revisions", {})


def revision_summary(store: TableStore, original: DataFrame) -> DataFrame:
    """Return each stored day's revision, volumes and change in clicks relative to the ``original`` export."""
    original_totals = original.groupBy("data_date").agg(
        F.sum("clicks").alias("original_clicks")
    )
    revised_totals = (
        store.read(REVISED_SEARCH_TABLE)
        .groupBy("data_date")
        .agg(F.max("revision").alias("revision"), *_volume_aggregates())
    )
    delta = F.col("clicks") - F.zeroifnull("original_clicks")
    return (
        revised_totals.join(original_totals, "data_date", "left")
        .withColumn("clicks_change", delta)
        .drop("original_clicks")
    )
