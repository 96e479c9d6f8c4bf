"""Check that events from a large row group are repartitioned, so the task that reads it does not sort them all."""

import pytest
from pyspark.sql import functions as F

from clickworth.operators import sessions
from clickworth.operators.events import flatten_events
from clickworth.queries.catalog import QUERIES
from tests.comparing import assert_tables_equal, run_reference_sql
from tests.samples import ACME, SITE, make_event, make_dataframe

LIMIT = 200
SESSION_QUERIES = [
    "organic_sessions",
    "outcome_buckets",
    "page_outcome_totals",
    "revenue_loss_funnel",
    "sessionize",
    "goal_attribution",
    "url_mismatches",
    "attribution_by_settings",
    "attribution_backfill",
]


@pytest.fixture
def sorted_per_task(monkeypatch):
    """Record how many session fragments each task merges, with the per-task event limit set to ``LIMIT``."""
    partition_sizes = []
    original_session_fragments = sessions.session_fragments

    def spy_session_fragments(*args, **kwargs):
        fragments = original_session_fragments(*args, **kwargs)
        partition_sizes.extend(
            size
            for _, size in fragments.groupBy(F.spark_partition_id()).count().collect()
        )
        return fragments

    monkeypatch.setattr(sessions, "MOST_EVENTS_PER_TASK", LIMIT)
    monkeypatch.setattr(sessions, "session_fragments", spy_session_fragments)
    return partition_sizes


def flatten_to_single_partition(spark, events):
    return flatten_events(
        make_dataframe(spark, "analytics_export", events), ACME, ACME.window
    ).coalesce(1)


@pytest.mark.parametrize("name", SESSION_QUERIES)
def test_large_row_group_is_split_across_tasks(
    spark, odd_exports, sorted_per_task, name
):
    assert_tables_equal(
        QUERIES[name](spark, odd_exports), run_reference_sql(name, odd_exports)
    )
    assert max(sorted_per_task) <= LIMIT < sum(sorted_per_task)


def test_skewed_session_is_split_across_tasks(spark, sorted_per_task):
    events = [
        make_event("robot", "purchase", f"/{minute}", at=60 * minute, paid=1.0)
        for minute in range(5, 1005)
    ]
    (session,) = sessions.sessionize(
        flatten_to_single_partition(spark, events), ACME
    ).collect()
    assert (session.landing_page, session.events, session.revenue) == (
        SITE + "/5",
        1000,
        1000.0,
    )
    assert max(sorted_per_task) <= LIMIT


@pytest.mark.parametrize("n_events", [0, 3])
def test_small_input_is_not_shuffled(spark, n_events):
    events_df = flatten_to_single_partition(
        spark, [make_event("visitor", "page_view", "/")] * n_events
    )
    assert sessions.rebalance_events(events_df) is events_df
