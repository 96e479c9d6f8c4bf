"""Tests that results remain correct when shuffle output is lost mid-query, as on executor failure."""

import threading

import pytest

from clickworth.queries.catalog import QUERIES
from tests.comparing import assert_tables_equal

pytestmark = pytest.mark.usefixtures("as_if_large")


def run_with_shuffle_loss(spark, action, max_losses=12):
    """Run the action while unregistering all shuffle output every 0.5 seconds, up to `max_losses` times."""
    spark_env = spark.sparkContext._jsc.sc().env()
    done = threading.Event()

    def unregister_shuffle_outputs():
        for _ in range(max_losses):
            if not done.wait(0.5):
                spark_env.mapOutputTracker().removeOutputsOnHost(
                    spark_env.blockManager().blockManagerId().host()
                )

    fault_injector = threading.Thread(target=unregister_shuffle_outputs)
    fault_injector.start()
    try:
        return action()
    finally:
        done.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "name", ["keyword_revenue", "keyword_page_clusters", "stream_outcome_buckets"]
)
def test_results_are_unchanged_after_shuffle_loss(spark, odd_exports, name):
    def run_query():
        return QUERIES[name](spark, odd_exports).toArrow()

    assert_tables_equal(run_with_shuffle_loss(spark, run_query), run_query())
