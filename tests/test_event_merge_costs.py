"""Check that daily events are written to the merged table without a shuffle, unless a task spans too many dates."""

import pytest
from pyspark.sql import functions as F

from clickworth.jobs import event_tables
from clickworth.sources.store import MAX_OPEN_FILES
from tests.comparing import to_sorted_rows
from tests.samples import make_event, make_dataframe, january

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize(
    "n_days, gathered", [(MAX_OPEN_FILES, False), (MAX_OPEN_FILES + 1, True)]
)
def test_daily_events_are_shuffled_and_sorted_only_above_open_file_limit(
    spark, open_store, plans_run, n_days, gathered
):
    # The malformed date is synthetic test data.
    rows = [make_event("u", "scroll", day=day) for day in range(n_days)] + [
        make_event("u", "scroll", event_date="soon")
    ]
    event_tables.apply_daily_events(
        make_dataframe(spark, "analytics_export", rows).coalesce(1), open_store()
    )
    (write_plan,) = (plan for plan in plans_run() if "WriteFiles" in plan)
    assert ("Exchange" in write_plan, "Sort" in write_plan) == (gathered, gathered)
    assert (
        len(open_store().read(event_tables.MERGED_EVENTS_TABLE).inputFiles()) == n_days
    )


def test_merge_handles_duplicates_nulls_and_empty_exports(spark, open_store):
    # The malformed dates are synthetic test data.
    invalid_rows = [
        make_event("u", "scroll", event_date=raw_date)
        for raw_date in (None, "", "20240132")
    ]
    daily_rows = [
        make_event("u", "purchase", paid=2.0),
        make_event(None, "purchase"),
        make_event("u", None, event_params=None),
    ] * 2
    intraday_rows = [make_event("u", "scroll"), make_event(None, "scroll", day=11)] * 2
    for rows in ([], daily_rows + invalid_rows, invalid_rows):
        event_tables.apply_daily_events(
            make_dataframe(spark, "analytics_export", rows), open_store()
        )
        event_tables.apply_intraday_events(
            make_dataframe(spark, "analytics_intraday", intraday_rows), open_store()
        )
    assert to_sorted_rows(event_tables.merged_event_summary(open_store())) == [
        (january(10), "purchase", "daily", 4, 1, 4.0),
        (january(10), None, "daily", 2, 1, 0.0),
        (january(11), "scroll", "intraday", 1, 0, 0.0),
    ]


def test_spark_conf_is_restored_after_failed_write(spark, open_store, configure):
    configure({MAX_CONCURRENT_WRITERS_KEY: "3"})
    failing_df = spark.range(1).withColumn(
        "amount", F.raise_error("unreadable").cast("int")
    )
    with pytest.raises(Exception, match="unreadable"):
        open_store().replace_partitions("t", failing_df, "id", gather=False)
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "3"
