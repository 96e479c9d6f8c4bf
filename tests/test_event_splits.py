"""Check that input splits stay small regardless of export size, because each task sorts the events it reads."""

import pyarrow.parquet as pq
import pytest

from clickworth.operators import events
from clickworth.queries.catalog import QUERIES
from clickworth.sources.exports import ExportFolder
from tests import samples
from tests.comparing import assert_tables_equal, run_reference_sql

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SESSION_QUERIES = [
    "session_store_upsert",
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
def bulky_exports(spark, tmp_path, configure):
    """Write exports with six event files, which Spark estimates at 8 MB each and would pack into one partition."""
    configure({"spark.sql.files.openCostInBytes": "8m"})
    tables = samples.generate_edge_case_tables()
    for table in samples.TABLES:
        table_dir = tmp_path / f"{table}.parquet"
        n_files = 6 if table == "analytics_export" else 1
        table_dir.mkdir()
        for part in range(n_files):
            pq.write_table(
                samples.make_arrow_table(table, tables[table][part::n_files]),
                table_dir / f"{part}.parquet",
            )
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield str(tmp_path)
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.mark.parametrize("name", SESSION_QUERIES)
def test_sessions_are_built_from_small_splits(spark, bulky_exports, monkeypatch, name):
    partition_counts = set()
    original_dated_events = events.dated_events

    def spy_dated_events(df, *args):
        partition_counts.add(df.rdd.getNumPartitions())
        return original_dated_events(df, *args)

    monkeypatch.setattr(events, "dated_events", spy_dated_events)
    assert_tables_equal(
        QUERIES[name](spark, bulky_exports), run_reference_sql(name, bulky_exports)
    )
    assert partition_counts == {3}


@pytest.mark.parametrize("size, n_tasks", [("1G", 3), ("134217728", 3), ("8mb", 6)])
def test_read_preserves_spark_conf_and_respects_smaller_split_size(
    spark, bulky_exports, configure, size, n_tasks
):
    configure({MAX_PARTITION_BYTES_KEY: size})
    events_df = ExportFolder(spark, bulky_exports).events()
    assert events_df.rdd.getNumPartitions() == n_tasks
    assert (
        events_df.sparkSession is spark
        and spark.conf.get(MAX_PARTITION_BYTES_KEY) == size
    )
