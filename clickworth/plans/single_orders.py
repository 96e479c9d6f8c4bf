"""Attribution with purchase events deduplicated by transaction ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworth.config import AttributionConfig
from clickworth.operators import sessions
from clickworth.operators.events import flatten_events
from clickworth.plans.attribution import Attribution, window_buckets
from clickworth.sources.scratch import materialize

_IS_ORDER_EVENT = "event_name = 'purchase' AND nvl(ecommerce.transaction_id, '') != ''"
# Deduplication keeps the first event per transaction by this sort key.
_DEDUP_SORT_KEY = """struct(event_timestamp, -event_value, user_pseudo_id IS NULL, user_pseudo_id,
    session_id IS NULL, session_id, event_name, event_value)"""


def attribute_deduplicated_orders(
    search: DataFrame,
    events: DataFrame,
    config: AttributionConfig,
    countries: DataFrame | None = None,
) -> DataFrame:
    """Build the attribution table, counting a conversion and revenue only for the first event per ``transaction_id``.

    All order events still take part in sessionization, but with their metrics zeroed. The first event of each order
    then contributes its metrics through a separate session fragment. Orders are partially aggregated before the shuffle
    and no join is needed, so a hot key, such as a placeholder ID on a third of all purchases, causes no skew.
    """
    is_order = F.expr(_IS_ORDER_EVENT)
    metrics = sessions.conversion_metrics(config.conversion_events)
    non_order_metrics = {
        name: F.when(F.col("reports"), 0).otherwise(metric)
        for name, metric in metrics.items()
    }
    fragments = sessions.event_fragments(
        events, config, config.window, is_order.alias("reports"), **non_order_metrics
    )

    orders = flatten_events(
        events.filter(is_order), config, config.window, "ecommerce.transaction_id"
    )
    deduped = (
        orders.groupBy("transaction_id")
        .agg(F.min(F.expr(_DEDUP_SORT_KEY)).alias("original"))
        .select("original.*")
    )
    order_fragments = (
        deduped.filter("session_id IS NOT NULL")
        .withColumns(metrics)
        .select(*sessions.SESSION_KEY, *metrics)
    )

    merged = sessions.merge_fragments(
        fragments.unionByName(order_fragments, allowMissingColumns=True)
    )
    outcomes = materialize(
        sessions.outcome_buckets(sessions.resolve_sessions(merged), config, countries)
    )
    return Attribution(window_buckets(search, config), outcomes, config).table
