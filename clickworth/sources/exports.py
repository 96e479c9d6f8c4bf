"""Readers for the search and analytics exports.

A source is a string that identifies one of the following:

* a Parquet file or folder on any file system Spark can read, recognised by a ``/`` or a ``.parquet`` suffix;
* a table written by one of this library's jobs, given as ``<store folder>/<table>``;
* a catalog table such as ``marketing.search_export``;
* date-sharded folders or tables such as ``/exports/events_*``, each with a ``yyyyMMdd`` suffix.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from clickworth.config import DateWindow
from clickworth.functions.dates import in_window
from clickworth.functions.events import parse_export_date, exported_within
from clickworth.sources import files, schemas
from clickworth.sources.store import TableStore

# Sessionization sorts events within each task, where they take over ten times their Parquet size.
EVENT_SPLIT_BYTES = 16 * 1024 * 1024

_SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"
_DATE_PATTERNS = {"data_date": "[0-9]{4}-[0-9]{2}-[0-9]{2}", "event_date": "[0-9]{8}"}


class SourceError(ValueError):
    """Raised when a source is unspecified, unavailable or missing a required column."""


def read_source(
    spark: SparkSession,
    source: str,
    schema: StructType,
    need: Iterable[str] = (),
    partitions: Sequence[str] = (),
    max_split_bytes: int | None = None,
) -> DataFrame:
    """Read a folder or table with an explicit schema, optionally limited to the given ``partitions``.

    An explicit schema fills missing columns with nulls, which would yield a plausible but empty report, so the source
    columns are validated first. Optional columns may be absent unless they are listed in ``need``.

    For plain Parquet, each task reads at most ``max_split_bytes``, or one row group if that is larger.
    """
    if not source:
        raise SourceError("no source was named")
    required = required_columns(schema, need)
    is_sharded = source.endswith("*")
    if is_plain_parquet(spark, source):
        options = {"basePath": source} if partitions and not is_sharded else {}
        partitions = partitions or [source]
        check_columns(
            partitions[0],
            spark.read.options(**options).parquet(partitions[0]),
            required,
        )
        scan_session = (
            _session_with_max_split_size(spark, max_split_bytes)
            if max_split_bytes
            else spark
        )
        df = (
            scan_session.read.schema(schema)
            .options(**options)
            .parquet(*partitions)
            .select(*schema.names)
        )
        # A union uses the session of its first DataFrame, while each scan keeps the split size it was created with.
        return (
            df
            if scan_session is spark
            else spark.range(0)
            .select()
            .limit(0)
            .unionByName(df, allowMissingColumns=True)
        )
    if "/" in source:
        store, table = _resolve_store_table(spark, source)
        return check_columns(
            source, store.read(table, partitions or None), required
        ).to(schema)
    table_names = partitions if is_sharded and partitions else [source]
    dfs = (
        check_columns(name, spark.table(name), required).to(schema)
        for name in table_names
    )
    return reduce(DataFrame.unionByName, dfs)


def _session_with_max_split_size(
    spark: SparkSession, max_split_bytes: int
) -> SparkSession:
    """Return a session with a capped split size, copying ``spark`` if needed to leave the caller's config unchanged."""
    size, unit = re.match(
        r"\s*([0-9]+)([kmgtp]?)", spark.conf.get(_SPLIT_SIZE_CONF).lower()
    ).groups()
    if int(size) * 1024 ** "bkmgtp".index(unit) <= max_split_bytes:
        return spark
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    new_session.conf.set(_SPLIT_SIZE_CONF, max_split_bytes)
    return new_session


def scan_search(
    spark: SparkSession,
    source: str,
    window: DateWindow | None = None,
    need: Iterable[str] = (),
) -> DataFrame:
    """Read the search export, optionally filtered to a date window."""
    search = read_source(
        spark,
        source,
        schemas.SEARCH_EXPORT,
        need,
        _daily_partitions_in_window(spark, source, "data_date", window),
    )
    return search.filter(in_window(window)) if window else search


def scan_events(
    spark: SparkSession,
    source: str,
    window: DateWindow | None = None,
    need: Iterable[str] = (),
) -> DataFrame:
    """Read the daily or intraday event export with the daily schema, optionally filtered to a date window."""
    shards = _daily_partitions_in_window(spark, source, "event_date", window)
    events = read_source(
        spark, source, schemas.ANALYTICS_EXPORT, need, shards, EVENT_SPLIT_BYTES
    )
    return events.filter(exported_within(window)) if window else events


def latest_search_day(spark: SparkSession, source: str) -> date | None:
    """Return the latest date with search data. For a date-partitioned source, earlier partitions are not scanned."""
    if partitions_by_day := _list_daily_partitions(spark, source, "data_date"):
        return _latest_non_empty_day(
            partitions_by_day, partial(scan_search, spark, source)
        )
    return scan_search(spark, source).agg(F.max("data_date")).first()[0]


def latest_event_day(spark: SparkSession, source: str) -> date | None:
    """Return the latest valid ``event_date``, pruning partitions like ``latest_search_day``."""
    if partitions_by_day := _list_daily_partitions(spark, source, "event_date"):
        return _latest_non_empty_day(
            partitions_by_day, partial(scan_events, spark, source)
        )
    event_dates = scan_events(spark, source).select("event_date").distinct()
    return event_dates.agg(
        F.max(F.when(exported_within(None), parse_export_date()))
    ).first()[0]


def _latest_non_empty_day(
    days: Iterable[date], scan: Callable[[DateWindow], DataFrame]
) -> date | None:
    return next(
        (
            day
            for day in sorted(days, reverse=True)
            if not scan(DateWindow(day, day)).isEmpty()
        ),
        None,
    )


def _daily_partitions_in_window(
    spark: SparkSession, source: str, column: str, window: DateWindow | None
) -> list[str]:
    """Return the daily partitions in the date window, or an empty list if the whole source should be read.

    Spark would also prune the other partitions, but only after listing years of files.
    """
    if not source or not (window or source.endswith("_*")):
        return []

    def has_files(partition: str) -> bool:
        return (
            "/" not in partition
            or not files.is_folder(spark, partition)
            or bool(files.list_folder(spark, partition, "[^._]*"))
        )

    partitions = sorted(_list_daily_partitions(spark, source, column).items())
    selected = [
        partition
        for day, partition in partitions
        if (not window or window.start <= day <= window.end) and has_files(partition)
    ]
    # If no partition matches, the scan returns no rows, but the schema is still validated against the latest partition.
    return selected or list(
        islice(
            (
                partition
                for _, partition in reversed(partitions)
                if has_files(partition)
            ),
            1,
        )
    )


def _list_daily_partitions(
    spark: SparkSession, source: str, column: str
) -> dict[date, str]:
    """Map each date to its folder, table or partition if the source is stored by day. Malformed names are skipped."""
    if not source:
        return {}
    if source.endswith("_*"):
        if shards := _list_date_shards(
            spark, source.removesuffix("*"), "|".join(_DATE_PATTERNS.values())
        ):
            return shards
        raise SourceError(f"no daily shard matches {source}")
    if is_plain_parquet(spark, source):
        return _list_date_shards(
            spark, posixpath.join(source, f"{column}="), _DATE_PATTERNS[column]
        )
    if "/" in source:
        store, table = _resolve_store_table(spark, source)
        date_pattern = _DATE_PATTERNS.get(store.partition_column(table))
        return (
            _parse_dates(store.partitions(table), date_pattern) if date_pattern else {}
        )
    if not any(
        col.isPartition and col.name == column
        for col in spark.catalog.listColumns(source)
    ):
        return {}
    partitions = spark.sql("SHOW PARTITIONS IDENTIFIER(:source)", {"source": source})
    partition_values = partitions.select(
        F.regexp_extract("partition", f"(?:^|/){column}=([^/]*)", 1)
    ).distinct()
    return _parse_dates(
        (row[0] for row in partition_values.collect()), _DATE_PATTERNS[column]
    )


def _list_date_shards(
    spark: SparkSession, prefix: str, date_pattern: str
) -> dict[date, str]:
    """Return the folders or catalog tables named ``<prefix><date>``, keyed by date."""
    if "/" in prefix:
        parent, stem = posixpath.split(prefix)
        names = files.list_folder(spark, parent, f"{stem}*")
    else:
        namespace, _, stem = prefix.rpartition(".")
        names = [
            table.name
            for table in spark.catalog.listTables(namespace or None, f"{stem}*")
        ]
    return {
        day: prefix + suffix
        for day, suffix in _parse_dates(
            (name[len(stem) :] for name in names), date_pattern
        ).items()
    }


def _parse_dates(date_strings: Iterable[str], date_pattern: str) -> dict[date, str]:
    parsed = {}
    for date_string in filter(re.compile(date_pattern).fullmatch, date_strings):
        with suppress(ValueError):
            parsed[datetime.strptime(date_string.replace("-", ""), "%Y%m%d").date()] = (
                date_string
            )
    return parsed


def is_plain_parquet(spark: SparkSession, source: str) -> bool:
    """Return whether the source is a directly readable Parquet path rather than a catalog or ``TableStore`` table."""
    if "/" not in source:
        return source.endswith(".parquet")
    return not TableStore.owns(spark, source)


def _resolve_store_table(spark: SparkSession, source: str) -> tuple[TableStore, str]:
    root, table = posixpath.split(source.rstrip("/"))
    store = TableStore(spark, root)
    if table not in store:
        raise SourceError(f"{source} has been written to, but never committed")
    return store, table


def required_columns(schema: StructType, need: Iterable[str] = ()) -> set[str]:
    """Return the schema's dotted field paths, excluding optional fields not listed in ``need``."""
    return set(_field_paths(schema, skip=schemas.OPTIONAL_COLUMNS - set(need)))


def check_columns(source: str, df: DataFrame, required: set[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SourceError`` if any required column is missing."""
    missing = required - set(_field_paths(df.schema))
    if missing:
        raise SourceError(f"{source} lacks these columns: {', '.join(sorted(missing))}")
    return df


def _field_paths(
    data_type: DataType, prefix: str = "", skip: Container[str] = ()
) -> Iterator[str]:
    """Yield the dotted path of each field, including those nested in structs and arrays."""
    if isinstance(data_type, ArrayType):
        yield from _field_paths(data_type.elementType, prefix, skip)
    elif isinstance(data_type, StructType):
        for field in data_type:
            path = prefix + field.name.lower()
            if path not in skip:
                yield path
                yield from _field_paths(field.dataType, f"{path}.", skip)


@dataclass(frozen=True)
class ExportFolder:
    """A folder that holds each input table as ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def source(self, name: str) -> str:
        return posixpath.join(self.path, f"{name}.parquet")

    @property
    def search_source(self) -> str:
        return self.source("search_export")

    @property
    def events_source(self) -> str:
        return self.source("analytics_export")

    def search(
        self, window: DateWindow | None = None, need: Iterable[str] = ()
    ) -> DataFrame:
        return scan_search(self.spark, self.search_source, window, need)

    def events(
        self, window: DateWindow | None = None, need: Iterable[str] = ()
    ) -> DataFrame:
        return scan_events(self.spark, self.events_source, window, need)

    def search_revisions(self) -> DataFrame:
        return read_source(
            self.spark, self.source("search_revisions"), schemas.SEARCH_REVISIONS
        )

    def intraday_events(self) -> DataFrame:
        return read_source(
            self.spark, self.source("analytics_intraday"), schemas.ANALYTICS_INTRADAY
        )

    def site_brands(self) -> DataFrame:
        return read_source(self.spark, self.source("site_brands"), schemas.SITE_BRANDS)

    def query_labels(self) -> DataFrame:
        return read_source(
            self.spark, self.source("query_labels"), schemas.QUERY_LABELS
        )

    def country_codes(self) -> DataFrame:
        return read_source(
            self.spark, self.source("country_codes"), schemas.COUNTRY_CODES
        )

    def run_settings(self) -> DataFrame:
        return read_source(
            self.spark, self.source("run_settings"), schemas.RUN_SETTINGS
        )
