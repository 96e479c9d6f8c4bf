from __future__ import annotations

import os
from pathlib import Path

import pytest

from clickworth.session import start_session
from clickworth.sources.store import TableStore
from tests import samples

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone, so test in one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny queries, none long enough to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Return a function that overrides Spark session settings for one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def plans_run(spark, configure):
    """Return a function that lists the final physical plans executed since its last call, including writes."""
    configure({"spark.sql.ui.explainMode": "simple"})
    status_store, last_execution_id = (
        spark._jsparkSession.sharedState().statusStore(),
        -1,
    )

    def get_new_plans():
        nonlocal last_execution_id
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions, plans = status_store.executionsList().iterator(), []
        while executions.hasNext():
            execution = executions.next()
            if execution.executionId() > last_execution_id:
                last_execution_id = execution.executionId()
                plans.append(
                    execution.physicalPlanDescription().split("== Initial Plan ==")[0]
                )
        return plans

    get_new_plans()
    return get_new_plans


@pytest.fixture(scope="session")
def small_exports():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def exports():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_exports(tmp_path_factory):
    return samples.write_exports(
        tmp_path_factory.mktemp("odd"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_exports(tmp_path_factory):
    return samples.write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def worked_exports(tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    return samples.write_exports(
        folder,
        search_export=samples.EXAMPLE_SEARCH_ROWS,
        analytics_export=samples.EXAMPLE_EVENTS,
    )


@pytest.fixture
def open_store(spark, tmp_path):
    """Return a function that reopens this test's store, simulating a job restart."""
    return lambda: TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that makes the n-th commit from now fail once, simulating a crash after data is written."""
    original_commit = TableStore.commit

    def inject_failure(nth):
        countdown = iter(range(nth - 1, -1, -1))

        def commit_or_fail(store):
            if next(countdown, None) == 0:
                raise RuntimeError("stopped before the commit")
            original_commit(store)

        monkeypatch.setattr(TableStore, "commit", commit_or_fail)

    return inject_failure
