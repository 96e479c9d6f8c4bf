"""Write the report and dashboard tables."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig, SettingsError
from clickworth.diagnostics.exports import source_freshness
from clickworth.plans.attribution import (
    Attribution,
    read_event_export,
    read_search_export,
)
from clickworth.reports import keywords, patterns, totals
from clickworth.sources.scratch import materialize
from clickworth.sources.store import TableStore

REPORT_ROWS = 200
DASHBOARD_QUERIES = 12
UNUSUAL_SPLITS = "unusual_intent_splits"

_log = logging.getLogger(__name__)


class ConfirmationRequired(SettingsError):
    """Raised when the settings are unusual and the caller has not confirmed them."""


def write_report(
    spark: SparkSession,
    search_source: str,
    events_source: str,
    config: AttributionConfig,
    store: TableStore,
    confirmed: bool = False,
    countries: DataFrame | None = None,
    max_rows: int = REPORT_ROWS,
) -> DataFrame:
    """Validate inputs, check source freshness, run attribution and write the report. Return the ranked table.

    The report consists of the tables ``ranked``, ``settings``, ``sources``, ``headline``, ``intent_split``,
    ``high_confidence_drivers``, and the flagged patterns ``zero_conversion_pages``, ``crowded_pages``,
    ``missed_brand_variants`` and ``unusual_intent_splits``. Only ``ranked`` is limited to ``max_rows``. Missing brand
    terms are rejected by the config itself, and an unreadable source fails the run with the original Spark error. Any
    previous report is replaced atomically once the new one is complete.
    """
    if config.cautions and not confirmed:
        raise ConfirmationRequired(
            f"unusual settings need confirmation: {', '.join(config.cautions)}"
        )
    freshness = source_freshness(spark, search_source, events_source, config)
    for source in freshness.filter("NOT reaches_window_end").collect():
        _log.warning(
            "the %s export ends on %s, before the window does",
            source.source,
            source.latest_date,
        )

    search = read_search_export(spark, search_source, config)
    events = read_event_export(spark, events_source, config)
    run = Attribution.of(search, events, config, countries)
    table = materialize(run.table)
    window_cols = F.lit(config.window.start).alias("window_start"), F.lit(
        config.window.end
    ).alias("window_end")
    settings = F.lit(json.dumps(config.to_dict())).alias("settings")
    report_df = table.drop("avg_competitors_per_bucket")
    report_tables = {
        "ranked": keywords.top_keywords(report_df, max_rows).select(
            "position", *window_cols, *report_df.columns
        ),
        "settings": spark.range(1, numPartitions=1).select(*window_cols, settings),
        "sources": freshness,
        "headline": totals.headline_totals(table),
        "intent_split": totals.intent_split(table),
        "high_confidence_drivers": keywords.high_confidence_drivers(table),
        "zero_conversion_pages": patterns.zero_conversion_pages(table, run.outcomes),
        "crowded_pages": patterns.crowded_pages(table),
        "missed_brand_variants": patterns.missed_brand_variants(table, config),
        UNUSUAL_SPLITS: patterns.filter_unusual_lifts(patterns.intent_lifts(table)),
    }
    for name, df in report_tables.items():
        store.replace(name, df)
    store.commit()
    return store.read("ranked").orderBy("position")


def write_dashboard(
    run: Attribution, store: TableStore, max_queries: int = DASHBOARD_QUERIES
) -> DataFrame:
    """Write the ``attribution`` table and its ``panel_cards``, ``panel_top_queries`` and ``panel_intent_split``.

    Return the panels as one table with a row per panel, label and metric. ``share`` is relative to the metric's total.
    """
    table = store.replace("attribution", run.table)
    cards = table.agg(*totals.metric_totals())
    grand_totals = cards.first()

    def write_panel(
        name: str, df: DataFrame, label_expr: str, metrics: list[str]
    ) -> DataFrame:
        structs = (
            F.struct(
                F.lit(metric).alias("metric"),
                "intent",
                F.col(column).cast("double").alias("amount"),
                F.try_divide(column, F.lit(grand_totals[column])).alias("share"),
            )
            for metric, column in totals.METRIC_COLUMNS.items()
            if metric in metrics
        )
        panel_df = df.select(
            F.lit(name).alias("panel"),
            F.expr(label_expr).alias("label"),
            F.inline(F.array(*structs)),
        )
        return store.replace(f"panel_{name}", panel_df)

    query_totals = table.groupBy("query", "intent").agg(*totals.metric_totals())
    top_queries = query_totals.orderBy(F.desc("att_revenue"), "query").limit(
        max_queries
    )
    panels = (
        write_panel(
            "cards",
            cards.selectExpr("*", "string(NULL) AS intent"),
            "'all'",
            list(totals.METRIC_COLUMNS),
        )
        .unionByName(write_panel("top_queries", top_queries, "query", ["revenue"]))
        .unionByName(
            write_panel(
                "intent_split",
                totals.intent_split(table),
                "intent",
                ["clicks", "sessions", "revenue"],
            )
        )
    )
    store.commit()
    return panels
