"""Validate a table of saved parameter sets and run attribution for the valid ones."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import date
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.config import (
    MIN_CLICKS_WARNING_THRESHOLD,
    WINDOW_DAYS_WARNING_THRESHOLD,
    NUMBER_SETTINGS,
    AttributionConfig,
    DateWindow,
)
from clickworth.plans.runs import RUNS_PER_SCAN, attribute_runs
from clickworth.sources import schemas
from clickworth.sources.exports import scan_events, scan_search
from clickworth.sources.scratch import materialize_sequentially

_log = logging.getLogger(__name__)


def validate_run_settings(settings: DataFrame) -> DataFrame:
    """Return each parameter set's ``findings``, ``status`` (ok, confirm or rejected) and window (null if rejected)."""
    days = F.coalesce("window_days", F.lit(AttributionConfig.window_days))
    end = F.date_sub("run_date", AttributionConfig.lag_days)
    start = F.date_sub(
        end, F.least(days - 1, F.datediff(end, F.lit(date.min.isoformat()))).cast("int")
    )
    is_valid = F.col("status") != "rejected"
    return _with_validation_status(settings).select(
        "settings_name",
        "status",
        "findings",
        F.when(is_valid, start).alias("start_date"),
        F.when(is_valid, end).alias("end_date"),
    )


def _with_validation_status(settings: DataFrame) -> DataFrame:
    array_cols = [name for name, dtype in settings.dtypes if dtype == "array<string>"]
    errors = {
        "no_brand_terms": F.coalesce(F.array_size("brand_terms"), F.lit(0)) == 0,
        "blank_entry": F.expr(
            " OR ".join(
                f"exists({name}, entry -> nvl(entry, '') = '')" for name in array_cols
            )
        ),
        "bad_window": F.col("window_days") < 1,
        "negative_number": F.least(*NUMBER_SETTINGS) < 0,
    }
    warnings = {
        "long_window": F.col("window_days") > WINDOW_DAYS_WARNING_THRESHOLD,
        "high_min_clicks": F.col("min_clicks") > MIN_CLICKS_WARNING_THRESHOLD,
    }
    findings = F.concat_ws(
        ",",
        *(F.when(condition, name) for name, condition in (errors | warnings).items()),
    )
    status = F.when(F.greatest(*errors.values()), "rejected").when(
        F.greatest(*warnings.values()), "confirm"
    )
    return settings.withColumns(
        {"status": status.otherwise("ok"), "findings": findings}
    )


def attribution_by_settings(
    spark: SparkSession, search_source: str, events_source: str, settings: DataFrame
) -> DataFrame:
    """Build one attribution table for all valid parameter sets, with a leading ``settings_name`` column.

    Parameter sets are validated before the exports are read. Rejected sets are logged with their findings and skipped.
    The rest are fetched in batches of ``RUNS_PER_SCAN``. Each batch shares one scan and is materialized before the
    next one starts.
    """

    def attribute_batch(runs: dict[str, AttributionConfig]) -> DataFrame:
        window = DateWindow.covering(config.window for config in runs.values())
        search = scan_search(spark, search_source, window)
        events = scan_events(spark, events_source, window)
        return attribute_runs(search, events, runs, "settings_name")

    valid_runs = _iter_valid_runs(settings)
    batches = iter(lambda: dict(islice(valid_runs, RUNS_PER_SCAN)), {})
    table = materialize_sequentially(
        spark, (partial(attribute_batch, runs) for runs in batches)
    )
    if table is None:
        return spark.createDataFrame([], schemas.ATTRIBUTION_TABLE).select(
            F.lit("").alias("settings_name"), "*"
        )
    return table


def _iter_valid_runs(settings: DataFrame) -> Iterator[tuple[str, AttributionConfig]]:
    for row in _with_validation_status(settings).toLocalIterator():
        values = row.asDict()
        name = values.pop("settings_name")
        status = values.pop("status")
        findings = values.pop("findings")
        if status == "rejected":
            _log.warning("skipping the settings %r: %s", name, findings)
        else:
            yield name, AttributionConfig.from_dict(values)
