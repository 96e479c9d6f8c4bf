"""Shared helpers for the named queries. The SQL files in this package are subqueries reused by other SQL files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickworth.config import AttributionConfig, DateWindow
from clickworth.operators.events import flatten_events
from clickworth.plans.attribution import (
    Attribution,
    read_event_export,
    read_search_export,
    window_buckets,
    window_outcomes,
)
from clickworth.sources.exports import ExportFolder
from clickworth.sources.scratch import create_scratch_folder
from clickworth.sources.store import TableStore


class QueryInputs:
    """A folder's exports filtered to the date window, and DataFrames derived from them. Tables are opened lazily."""

    def __init__(self, spark: SparkSession, folder: str, config: AttributionConfig):
        self.tables = ExportFolder(spark, folder)
        self.config = config

    def search(self, *need: str, window: DateWindow | None = None) -> DataFrame:
        return read_search_export(
            self.tables.spark,
            self.tables.search_source,
            self.config,
            *need,
            window=window,
        )

    def events(self, *need: str, window: DateWindow | None = None) -> DataFrame:
        return read_event_export(
            self.tables.spark,
            self.tables.events_source,
            self.config,
            *need,
            window=window,
        )

    def countries(self) -> DataFrame | None:
        return self.tables.country_codes() if "country" in self.config.signals else None

    def flat_events(self) -> DataFrame:
        return flatten_events(self.events(), self.config, self.config.window)

    def buckets(self) -> DataFrame:
        return window_buckets(self.search(), self.config)

    def outcomes(self) -> DataFrame:
        return window_outcomes(self.events(), self.config, self.countries())

    def run(self) -> Attribution:
        return Attribution.of(
            self.search(), self.events(), self.config, self.countries()
        )


def open_store(spark: SparkSession, output: str | None) -> TableStore:
    """Open the table store at ``output``, or an empty store in a scratch folder if no path is given."""
    return TableStore(spark, output or create_scratch_folder(spark))
