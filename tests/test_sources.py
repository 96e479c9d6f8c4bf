from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickworth import DateWindow, SourceError, attribute
from clickworth.diagnostics.exports import source_freshness
from clickworth.jobs import event_tables, search_tables
from clickworth.jobs.report import write_report
from clickworth.plans.combined_exports import attribute_combined
from clickworth.sources import files
from clickworth.sources.exports import (
    ExportFolder,
    latest_event_day,
    scan_events,
    scan_search,
)
from clickworth.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_cleanup,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.comparing import assert_tables_equal, executed_plan, to_sorted_rows
from tests.samples import ACME, EXAMPLE_EVENTS, make_event, make_dataframe, january


@pytest.fixture(scope="module")
def tables(spark, worked_exports):
    return ExportFolder(spark, worked_exports)


@pytest.fixture(scope="module")
def expected(spark, tables):
    return attribute(spark, tables.search_source, tables.events_source, ACME).toArrow()


def add_corrupt_partition(partition_dir):
    """Create a partition containing an invalid Parquet file, so any attempt to read it fails."""
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.parquet").write_text("not parquet")


def test_date_partitions_outside_window_are_pruned(spark, tables, expected, tmp_path):
    tables.search().write.partitionBy("data_date").parquet(str(tmp_path / "search"))
    tables.events().write.partitionBy("event_date").parquet(str(tmp_path / "events"))
    for day in ("2023-12-01", "2024-03-01"):
        add_corrupt_partition(tmp_path / "search" / f"data_date={day}")
        add_corrupt_partition(
            tmp_path / "events" / f"event_date={day.replace('-', '')}"
        )
    assert_tables_equal(
        attribute(spark, str(tmp_path / "search"), str(tmp_path / "events"), ACME),
        expected,
    )


def test_freshness_check_reads_only_latest_partitions(
    spark, tables, tmp_path, open_store
):
    search_dir = tmp_path / "search"
    events_dir = tmp_path / "events"
    tables.search().write.partitionBy("data_date").parquet(str(search_dir))
    tables.events().write.partitionBy("event_date").parquet(str(events_dir))
    tables.search().drop("data_date").limit(0).write.parquet(
        str(search_dir / "data_date=2024-01-31")
    )
    (search_dir / "data_date=2024-02-01").mkdir()
    add_corrupt_partition(search_dir / "data_date=2023-12-01")
    for shard in ("20231201", "20240132", "2024-01-20", "latest"):
        add_corrupt_partition(events_dir / f"event_date={shard}")
    expected = [("analytics", january(11), 21, False), ("search", january(30), 2, True)]
    assert (
        to_sorted_rows(source_freshness(spark, str(search_dir), str(events_dir), ACME))
        == expected
    )
    write_report(spark, str(search_dir), str(events_dir), ACME, open_store())
    assert to_sorted_rows(open_store().read("sources")) == expected


def test_latest_event_day_uses_catalog_table_partitions(spark, tables):
    tables.events().write.partitionBy("event_date").saveAsTable("events_by_day")
    for path in spark.table("events_by_day").inputFiles():
        if "20240110" in path:
            Path(urlparse(path).path).write_text("not parquet")
    assert latest_event_day(spark, "events_by_day") == january(11)


def test_merged_event_partitions_outside_window_are_pruned(spark, tables, open_store):
    event_tables.apply_daily_events(tables.events(), open_store())
    source = f"{open_store().root}/{event_tables.MERGED_EVENTS_TABLE}"
    single_day_df = scan_events(spark, source, DateWindow(january(10), january(10)))
    assert {path.split("/")[-2] for path in single_day_df.inputFiles()} == {
        "data_date=2024-01-10"
    }
    assert (single_day_df.count(), latest_event_day(spark, source)) == (11, january(11))


def test_intraday_events_are_deduplicated_and_superseded_by_daily_export(
    spark, tables, expected, tmp_path
):
    daily_dir = tmp_path / "daily"
    intraday_dir = tmp_path / "streamed"
    intraday_only_event = make_event(
        "u9", "purchase", "/pricing", "organic", paid=1000.0
    )
    intraday_df = make_dataframe(
        spark, "analytics_intraday", [*EXAMPLE_EVENTS * 2, intraday_only_event]
    )
    intraday_df = intraday_df.withColumn(
        "received_at", F.timestamp_micros(F.monotonically_increasing_id())
    )
    intraday_df.write.partitionBy("event_date").parquet(str(intraday_dir))
    tables.events().write.partitionBy("event_date").parquet(str(daily_dir))
    for folder in daily_dir, intraday_dir:
        add_corrupt_partition(folder / "event_date=20231201")

    def run_attribution(*sources):
        return attribute_combined(
            spark, tables.search_source, *sources, ACME, loaded_through=january(11)
        )

    assert_tables_equal(run_attribution(str(daily_dir), str(intraday_dir)), expected)
    assert run_attribution(None, str(intraday_dir)).groupBy().sum(
        "att_revenue"
    ).first()[0] == pytest.approx(1120)
    assert run_attribution(str(daily_dir), None).groupBy().sum("att_revenue").first()[
        0
    ] == pytest.approx(100)
    with pytest.raises(AnalysisException, match="absent"):
        run_attribution(str(daily_dir), str(tmp_path / "absent"))
    with pytest.raises(SourceError):
        run_attribution(None, None)


def test_wildcard_source_reads_daily_shards_in_window(spark, tables, tmp_path):
    for day in ("20240110", "20240111"):
        tables.events().filter(f"event_date = '{day}'").write.parquet(
            str(tmp_path / f"events_{day}")
        )
    add_corrupt_partition(tmp_path / "events_20231201")
    add_corrupt_partition(tmp_path / "events_intraday_20240111")
    assert scan_events(spark, f"{tmp_path}/events_*", ACME.window).count() == len(
        EXAMPLE_EVENTS
    )
    assert scan_events(
        spark, f"{tmp_path}/events_*", replace(ACME, window_days=1).window
    ).isEmpty()
    with pytest.raises(SourceError, match="no daily shard"):
        scan_events(spark, f"{tmp_path}/hits_*")


def test_reads_catalog_tables_from_different_databases(spark, tables, expected):
    for database in ("console", "analytics"):
        spark.sql(f"CREATE DATABASE {database}")
    tables.search().drop("country", "load_date").write.saveAsTable("console.search")
    for day in ("20240110", "20240111"):
        tables.events().filter(f"event_date = '{day}'").drop("geo").write.saveAsTable(
            f"analytics.events_{day}"
        )
    assert_tables_equal(
        attribute(spark, "console.search", "analytics.events_*", ACME), expected
    )


def test_reads_committed_store_tables_as_sources(spark, tables, expected, open_store):
    store = open_store()
    search_tables.load_search_export(tables.search(), ACME, store)
    for _ in range(2):
        event_tables.load_event_shards(tables.events(), store)
    search_path = f"{store.root}/{search_tables.VALID_SEARCH_TABLE}"
    events_path = f"{store.root}/{event_tables.EVENT_SHARDS_TABLE}"
    assert_tables_equal(attribute(spark, search_path, events_path, ACME), expected)
    store.replace("unfinished", tables.search())
    with pytest.raises(SourceError, match="never committed"):
        scan_search(spark, f"{store.root}/unfinished")
    assert "PartitionFilters: [event_date" in executed_plan(
        scan_events(spark, events_path, ACME.window)
    )


def test_missing_column_raises_unless_optional(spark, tables, tmp_path):
    tables.search().drop("country").write.parquet(str(tmp_path / "plain"))
    tables.search().drop("query").write.parquet(str(tmp_path / "broken"))
    assert not scan_search(spark, str(tmp_path / "plain")).isEmpty()
    with pytest.raises(SourceError, match="country"):
        attribute(
            spark,
            str(tmp_path / "plain"),
            tables.events_source,
            replace(ACME, signals=["page", "country"]),
        )
    with pytest.raises(SourceError, match="query"):
        scan_search(spark, str(tmp_path / "broken"))


def test_schema_validation_checks_nested_fields(spark, tables, tmp_path):
    events = tables.events()
    events.withColumn(
        "device", events.device.dropFields("operating_system")
    ).write.parquet(str(tmp_path / "plain"))
    events.withColumn("device", events.device.dropFields("category")).write.parquet(
        str(tmp_path / "broken")
    )
    assert not scan_events(spark, str(tmp_path / "plain")).isEmpty()
    with pytest.raises(SourceError, match="device.category"):
        scan_events(spark, str(tmp_path / "broken"))


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_dir = create_scratch_folder(spark)
    with scratch_scope():
        inner_dir = create_scratch_folder(spark)
        assert files.is_folder(spark, inner_dir)
    assert files.is_folder(spark, outer_dir) and not files.exists(spark, inner_dir)


def test_intermediate_tables_are_deleted_after_result_is_materialized(spark):
    checkpoint = IterationCheckpoint()
    intermediates = []

    def build():
        intermediates.append(materialize(spark.range(3)))
        return intermediates[0]

    intermediates.append(checkpoint.materialize(materialize_with_cleanup(spark, build)))
    assert checkpoint.materialize(intermediates[1]).count() == 3
    assert not any(files.exists(spark, df.inputFiles()[0]) for df in intermediates)


def test_empty_or_missing_source_path_raises(spark, tmp_path):
    with pytest.raises(SourceError):
        scan_events(spark, "")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_search(spark, str(tmp_path / "absent"))


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    def make_mock_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )
    assert get_checkpoint_dir(make_mock_session("local[2]", {})).startswith("file://")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(make_mock_session(master, {}))
