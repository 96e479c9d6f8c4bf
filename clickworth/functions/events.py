"""Column expressions for the nested analytics export."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickworth.config import DateWindow

_MAX_IN_LIST_DAYS = 400


def get_event_param(key: str, value_field: str) -> Column:
    """Return ``value_field`` of the first parameter with this key, or null. Other fields and later entries are ignored.

    Uses ``array_position`` because it supports whole-stage codegen, whereas ``filter`` with a lambda is interpreted.
    """
    return F.expr(
        f"get(event_params, int(array_position(event_params.key, {key!r})) - 1).value.{value_field}"
    )


def purchase_revenue() -> Column:
    """Return the order revenue for ``purchase`` events, and null for all other events."""
    return F.expr("IF(event_name = 'purchase', ecommerce.purchase_revenue, NULL)")


def event_value() -> Column:
    """Return the event's purchase revenue, falling back to its ``value`` parameter's ``double_value``, then to 0."""
    return F.coalesce(
        purchase_revenue(), get_event_param("value", "double_value"), F.lit(0.0)
    )


def shard_name(day: date) -> str:
    """Format a date as ``YYYYMMDD`` to match the export's ``event_date``."""
    return day.isoformat().replace("-", "")


def parse_export_date() -> Column:
    """Convert ``event_date`` to a date. Only valid for rows that pass ``exported_within``.

    Date arithmetic is several times faster than string parsing and cannot fail on a malformed row.
    """
    date_int = "try_cast(event_date AS INT)"
    epoch_months = (
        f"int(({date_int} div 10000 - 1970) * 12 + {date_int} div 100 % 100 - 1)"
    )
    return F.expr(
        f"date_add(add_months(DATE '1970-01-01', {epoch_months}), {date_int} % 100 - 1)"
    )


def exported_within(window: DateWindow | None) -> Column:
    """Check whether ``event_date`` is a valid ``YYYYMMDD`` date and falls within the window, if one is given.

    Compares the raw string so that the predicate can prune daily shards and Parquet row groups.
    """
    if window and window.length <= _MAX_IN_LIST_DAYS:
        return F.expr(
            f"event_date IN ({', '.join(repr(shard_name(day)) for day in window.days())})"
        )
    raw_date = F.col("event_date")
    iso_date = F.concat_ws(
        "-", raw_date.substr(1, 4), raw_date.substr(5, 2), raw_date.substr(7, 2)
    )
    is_valid = (
        raw_date.rlike(r"\A(?!0000)[0-9]{8}\z") & iso_date.try_cast("date").isNotNull()
    )
    return (
        raw_date.between(shard_name(window.start), shard_name(window.end)) & is_valid
        if window
        else is_valid
    )


def row_hash(columns: Iterable[str]) -> Column:
    """Return a SHA-256 hash that matches for rows equal in all these columns, including nulls and array order."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
