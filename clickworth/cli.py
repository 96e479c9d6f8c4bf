"""Estimate which organic search queries earn a website its sessions, conversions and revenue."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from clickworth.config import AttributionConfig, SettingsError
from clickworth.jobs.backfill import backfill_attribution, restate_history
from clickworth.jobs.refresh import refresh_attribution
from clickworth.jobs.report import write_report
from clickworth.operators.ranking import value_sort_order
from clickworth.plans.attribution import (
    attribute,
    read_event_export,
    read_search_export,
)
from clickworth.plans.combined_exports import attribute_combined
from clickworth.queries.catalog import QUERIES
from clickworth.session import start_session
from clickworth.sources import schemas
from clickworth.sources.exports import SourceError, read_source, scan_search
from clickworth.sources.store import TableStore
from clickworth.streaming import attribution as daily_streams
from clickworth.streaming import events as event_streams
from clickworth.streaming.feeds import Feed

# Each live table's job, and the options that name its feeds.
_STREAMS = {
    "events": (event_streams.stream_event_ingest, ["events"]),
    "conversions": (event_streams.stream_conversion_monitor, ["events"]),
    "sessions": (event_streams.stream_sessions, ["events"]),
    "outcomes": (event_streams.stream_outcome_buckets, ["events"]),
    "search": (daily_streams.stream_search_buckets, ["search"]),
    "attribution": (daily_streams.stream_attribution, ["search", "events"]),
}

# Output formats and their options. Blanks around a query are part of it, so CSV must not trim them.
_FORMATS: dict[str, dict[str, Any]] = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# How a setting of each annotated type is given as an option.
_OPTION_KINDS: dict[str, dict[str, Any]] = {
    "tuple[str, ...]": {"nargs": "*", "metavar": "TEXT"},
    "str": {"metavar": "TEXT"},
    "int": {"type": int, "metavar": "N"},
    "float": {"type": float, "metavar": "X"},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "bool": {"action": argparse.BooleanOptionalAction},
}


def _attribute(
    spark: SparkSession, args: argparse.Namespace, config: AttributionConfig
) -> DataFrame:
    """Compute the attribution table, from the daily event export, the streamed one or both."""
    countries = _read_country_codes(spark, args)
    if args.events and not args.streamed_events:
        return attribute(spark, args.search, args.events, config, countries)
    table = attribute_combined(
        spark,
        args.search,
        args.events,
        args.streamed_events,
        config,
        countries=countries,
    )
    return table.orderBy(*value_sort_order("query", "page"))


def _report(
    spark: SparkSession, args: argparse.Namespace, config: AttributionConfig
) -> DataFrame:
    """Check and probe the inputs, then store a report of the top rows with its highlights."""
    store = TableStore(spark, args.store)
    return write_report(
        spark,
        args.search,
        args.events,
        config,
        store,
        args.confirm,
        _read_country_codes(spark, args),
    )


def _refresh(
    spark: SparkSession, args: argparse.Namespace, config: AttributionConfig
) -> DataFrame:
    """Bring the published table up to the run date from newly loaded rows, and list what changed."""
    days = config.window_from(config.run_date)
    search = read_search_export(spark, args.search, config, "load_date", window=days)
    events = read_event_export(spark, args.events, config, "load_date", window=days)
    return refresh_attribution(
        search,
        events,
        config,
        TableStore(spark, args.store),
        _read_country_codes(spark, args),
    )


def _backfill(
    spark: SparkSession, args: argparse.Namespace, config: AttributionConfig
) -> DataFrame:
    """Store a snapshot for each run date that the history lacks."""
    days = config.window_from(min(args.run_dates))
    search = read_search_export(spark, args.search, config, window=days)
    events = read_event_export(spark, args.events, config, window=days)
    store = TableStore(spark, args.store)
    return backfill_attribution(
        search, events, config, args.run_dates, store, _read_country_codes(spark, args)
    )


def _restate(spark: SparkSession, args: argparse.Namespace, config: None) -> DataFrame:
    """Correct a stored history, under its own settings, for revised days of the search export."""
    revisions = read_source(spark, args.revisions, schemas.SEARCH_REVISIONS)
    return restate_history(
        TableStore(spark, args.store), scan_search(spark, args.search), revisions
    )


def _stream(
    spark: SparkSession, args: argparse.Namespace, config: AttributionConfig
) -> None:
    """Keep a live table current from folders into which export files arrive."""
    job, options = _STREAMS[args.table]
    missing = [f"--{option}" for option in options if not getattr(args, option)]
    if missing:
        raise SourceError(f"this table needs {' and '.join(missing)}")
    feeds = [Feed(getattr(args, option), args.files_per_batch) for option in options]
    _call_with_supported_args(
        job,
        spark,
        *feeds,
        args.store,
        config,
        args.every,
        countries=_read_country_codes(spark, args),
    ).awaitTermination()


def _query(
    spark: SparkSession, args: argparse.Namespace, config: AttributionConfig | None
) -> DataFrame:
    """Run a named query over a folder of exports."""
    query = QUERIES[args.name]
    if args.store and "output" not in inspect.signature(query).parameters:
        raise SettingsError(
            f"{args.name} stores no tables; use --output to write its result"
        )
    options = {
        "output": args.store,
        "confirmed": args.confirm,
        "min_support": args.min_support,
        "factor": args.factor,
    }
    return _call_with_supported_args(query, spark, args.data, config=config, **options)


def _call_with_supported_args(
    function: Callable[..., Any], *arguments: Any, **offered: Any
) -> Any:
    """Call the function with those of the ``offered`` arguments that it takes and that have a value."""
    taken = inspect.signature(function).parameters
    return function(
        *arguments,
        **{name: offered[name] for name in taken if offered.get(name) is not None},
    )


def _read_country_codes(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    return (
        read_source(spark, args.countries, schemas.COUNTRY_CODES)
        if args.countries
        else None
    )


def _build_config(args: argparse.Namespace) -> AttributionConfig | None:
    if "settings" not in args:
        return None
    try:
        settings = (
            json.loads(Path(args.settings).read_text(encoding="utf-8"))
            if args.settings
            else {}
        )
    except (OSError, json.JSONDecodeError) as error:
        raise SettingsError(
            f"cannot read the settings in {args.settings}: {error}"
        ) from error
    options = {
        setting.name: getattr(args, setting.name)
        for setting in fields(AttributionConfig)
    }
    settings |= {name: value for name, value in options.items() if value is not None}
    # A named query that is given no settings has its own.
    return (
        None
        if args.command == "query" and not settings
        else AttributionConfig.from_dict(settings)
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    common.add_argument(
        "--output",
        help="a new folder to write the result to, instead of showing its first rows",
    )
    common.add_argument("--format", choices=_FORMATS, default="parquet")
    common.add_argument(
        "--show", type=int, default=20, metavar="N", help="how many rows to show"
    )
    configured = argparse.ArgumentParser(add_help=False)
    settings = configured.add_argument_group(
        "settings", "Each is described in clickworth.AttributionConfig."
    )
    settings.add_argument(
        "--settings",
        metavar="FILE",
        help="a JSON object of settings, which the options override",
    )
    for setting in fields(AttributionConfig):
        kind = _OPTION_KINDS[setting.type.removesuffix(" | None")]
        settings.add_argument(f"--{setting.name.replace('_', '-')}", **kind)

    searched = argparse.ArgumentParser(add_help=False)
    searched.add_argument(
        "--search", required=True, help="the search export, as a folder or table"
    )
    sources = argparse.ArgumentParser(add_help=False, parents=[searched, configured])
    sources.add_argument("--events", help="the analytics export, as a folder or table")
    sources.add_argument(
        "--countries", help="the country lookup, when country is one of the signals"
    )
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--store", required=True, help="the folder that holds this job's tables"
    )
    confirming = argparse.ArgumentParser(add_help=False)
    confirming.add_argument(
        "--confirm",
        action="store_true",
        help="write a report even with unusual settings",
    )

    parser = argparse.ArgumentParser(prog="clickworth", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[..., DataFrame | None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), parents=[*parents, common], help=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    command(_attribute, sources).add_argument(
        "--streamed-events", help="the streamed export, for days --events lacks"
    )
    command(_report, sources, stored, confirming)
    command(_refresh, sources, stored)
    backfill = command(_backfill, sources, stored)
    backfill.add_argument(
        "--run-dates", nargs="+", required=True, **_OPTION_KINDS["date"]
    )
    restate = command(_restate, searched, stored)
    restate.add_argument(
        "--revisions",
        required=True,
        help="the days that were exported again, as a folder or table",
    )
    stream = command(_stream, configured, stored)
    stream.add_argument("table", choices=_STREAMS)
    stream.add_argument(
        "--search", help="the folder in which search export files arrive"
    )
    stream.add_argument(
        "--events", help="the folder in which event export files arrive"
    )
    stream.add_argument(
        "--countries", help="the country lookup, when country is one of the signals"
    )
    stream.add_argument("--files-per-batch", type=int, metavar="N")
    stream.add_argument(
        "--every",
        help='keep running at this interval, such as "5 minutes", instead of draining once',
    )
    query = command(_query, configured, confirming)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--data",
        required=True,
        help="the folder that holds the input tables as <name>.parquet",
    )
    query.add_argument(
        "--store", help="the folder to keep any tables in that the query stores"
    )
    query.add_argument(
        "--min-support",
        type=int,
        metavar="N",
        help="the fewest queries that make a theme",
    )
    query.add_argument(
        "--factor",
        type=float,
        metavar="X",
        help="the lift from which an intent split is unusual",
    )
    commands.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:34} {inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("clickworth").setLevel(logging.INFO)
    try:
        config = _build_config(args)
        result = args.run(start_session(args.master), args, config)
        if result is not None and args.output:
            result.write.save(args.output, args.format, **_FORMATS[args.format])
        elif result is not None:
            result.show(args.show, truncate=60)
    except (SettingsError, SourceError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
