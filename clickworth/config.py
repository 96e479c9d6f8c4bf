"""Configuration for an attribution run, validated once before any data is read."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, fields, replace
from datetime import date, datetime, timezone
from typing import Any

# In order of precedence: a query is assigned the first matching intent.
INTENTS = ("branded", "transactional", "commercial", "navigational", "informational")
KEYWORD_INTENTS = ("transactional", "commercial", "navigational")

# Default keywords for intent classification, tuned for business and lead-generation sites.
TRANSACTIONAL_WORDS = (
    "buy",
    "price",
    "prices",
    "pricing",
    "demo",
    "signup",
    "sign up",
    "sign-up",
    "order",
    "trial",
    "quote",
)
COMMERCIAL_WORDS = (
    "best",
    "top",
    "review",
    "reviews",
    "compare",
    "compares",
    "comparison",
    "alternative",
    "alternatives",
    "vs",
)
NAVIGATIONAL_WORDS = (
    "login",
    "signin",
    "sign in",
    "sign-in",
    "contact",
    "contacts",
    "hours",
    "address",
    "phone",
)

# Analytics event names that count as conversions by default.
CONVERSION_EVENTS = ("form_submit", "generate_lead", "purchase")

# Default join keys between search and analytics data. Adding "country" requires a country lookup table.
SIGNALS = ("page", "data_date", "device")

REVENUE_POLICIES = ("floor", "fallback", "strict")
ORGANIC_RULES = ("session_medium", "any_event")

# Values above these thresholds are valid, but unusual enough to require user confirmation.
WINDOW_DAYS_WARNING_THRESHOLD = 90
MIN_CLICKS_WARNING_THRESHOLD = 25

WEIGHT_SETTINGS = tuple(f"w_{intent}" for intent in INTENTS)
NUMBER_SETTINGS = (
    *WEIGHT_SETTINGS,
    "min_clicks",
    "brand_min_token_matches",
    "value_per_conversion",
)
# Settings that control how raw rows are aggregated into buckets and sessions. All others only apply downstream.
SUMMARY_SETTINGS = (
    "search_type",
    "signals",
    "repair_urls",
    "event_utc_offset_hours",
    "conversion_events",
    "organic_rule",
    "organic_mediums",
    "organic_channel_groups",
)
_CASE_INSENSITIVE_LIST_SETTINGS = (
    "brand_terms",
    "brand_tokens",
    "brand_negative_terms",
    "transactional_words",
    "commercial_words",
    "navigational_words",
    "organic_mediums",
    "organic_channel_groups",
)
_LIST_SETTINGS = (*_CASE_INSENSITIVE_LIST_SETTINGS, "conversion_events", "signals")


class SettingsError(ValueError):
    """Raised when the configuration is invalid."""


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range."""

    start: date
    end: date

    @classmethod
    def ending(cls, end: date, days: int) -> DateWindow:
        """Return the window of ``days`` days ending on ``end``, with its start clamped to ``date.min``."""
        return cls(date.fromordinal(max(1, end.toordinal() - days + 1)), end)

    @classmethod
    def covering(cls, windows: Iterable[DateWindow]) -> DateWindow:
        """Return the smallest window that contains all the given windows."""
        windows = list(windows)
        return cls(
            min(window.start for window in windows),
            max(window.end for window in windows),
        )

    @classmethod
    def united(cls, windows: Iterable[DateWindow]) -> list[DateWindow]:
        """Merge overlapping or adjacent windows and return them sorted by start date."""
        merged: list[DateWindow] = []
        for window in sorted(windows, key=lambda window: window.start):
            can_merge = merged and (window.start - merged[-1].end).days <= 1
            merged.append(cls.covering([merged.pop(), window]) if can_merge else window)
        return merged

    @property
    def length(self) -> int:
        return (self.end - self.start).days + 1

    def days(self) -> list[date]:
        return [
            date.fromordinal(day)
            for day in range(self.start.toordinal(), self.end.toordinal() + 1)
        ]


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class AttributionConfig:
    """Configuration for an attribution run. Only ``brand_terms`` is required.

    Brand terms, tokens and intent keywords are matched literally and case-insensitively. Use ``dataclasses.replace``
    to derive one configuration from another. Invalid settings raise ``SettingsError``.

    Attributes:
        brand_terms: Phrases that classify a query as branded when they appear anywhere in it.
        brand_tokens: Word prefixes; a query is also branded when at least ``brand_min_token_matches`` of them match.
        brand_negative_terms: Phrases that prevent a brand match, for brand names that are also common words.
        run_date: Logical date of the run. The window spans ``window_days`` days and ends ``lag_days`` before this
            date, because search data arrives a few days late.
        min_clicks: Minimum clicks a query-page pair needs over the window to be included in the output.
        value_per_conversion: Assumed value of a conversion, for sites that do not track revenue.
        revenue_policy: How to combine measured and assumed revenue. ``floor`` takes the larger available value,
            ``fallback`` uses assumed revenue only where none was measured, ``strict`` takes the larger but needs both.
        w_branded: Weight of a branded click. The other ``w_`` settings weight the remaining intents.
        transactional_words: Whole-word keywords for transactional intent. The other ``_words`` settings do the same
            for their intents.
        transactional_pattern: Java regular expression that overrides the keyword list and may match anywhere in the
            lowercased query. The other ``_pattern`` settings do the same for their intents.
        conversion_events: Event names that count as conversions, matched exactly.
        search_type: Search result type whose clicks are attributed.
        signals: Join keys between clicks and sessions; must include ``page``.
        organic_rule: ``session_medium`` classifies a session as organic when its own medium is in ``organic_mediums``.
            ``any_event`` does so when any of its events has such a medium or one of ``organic_channel_groups``.
        repair_urls: Match pages regardless of scheme, ``www.``, fragment and trailing slashes.
        event_utc_offset_hours: Derive event dates from timestamps at this UTC offset instead of the exported date.
        high_max_candidates: Together with ``high_min_clicks``, the thresholds for HIGH confidence.
        low_min_candidates: Together with ``low_below_clicks``, the thresholds for LOW confidence.
    """

    brand_terms: tuple[str, ...] = ()
    brand_tokens: tuple[str, ...] = ()
    brand_min_token_matches: int = 2
    brand_negative_terms: tuple[str, ...] = ()

    run_date: date = field(default_factory=today)
    window_days: int = 28
    lag_days: int = 3
    min_clicks: int = 5

    value_per_conversion: float = 0.0
    revenue_policy: str = "floor"

    # Default click weight for each intent.
    w_branded: float = 3.0
    w_transactional: float = 2.0
    w_commercial: float = 1.5
    w_navigational: float = 1.0
    w_informational: float = 0.5

    transactional_words: tuple[str, ...] = TRANSACTIONAL_WORDS
    commercial_words: tuple[str, ...] = COMMERCIAL_WORDS
    navigational_words: tuple[str, ...] = NAVIGATIONAL_WORDS
    transactional_pattern: str | None = None
    commercial_pattern: str | None = None
    navigational_pattern: str | None = None

    conversion_events: tuple[str, ...] = CONVERSION_EVENTS
    search_type: str = "WEB"
    signals: tuple[str, ...] = SIGNALS
    organic_rule: str = "session_medium"
    organic_mediums: tuple[str, ...] = ("organic",)
    organic_channel_groups: tuple[str, ...] = ()
    repair_urls: bool = False
    event_utc_offset_hours: float | None = None

    # Default thresholds for HIGH and LOW confidence.
    high_max_candidates: int = 3
    high_min_clicks: int = 10
    low_min_candidates: int = 11
    low_below_clicks: int = 5

    def __post_init__(self) -> None:
        for name in _LIST_SETTINGS:
            object.__setattr__(
                self, name, _deduplicate_entries(name, getattr(self, name))
            )
        errors = self._faults()
        if errors:
            raise SettingsError(f"unusable settings: {', '.join(errors)}")

    def _faults(self) -> list[str]:
        checks = {
            "no_brand_terms": not self.brand_terms,
            "blank_entry": any("" in getattr(self, name) for name in _LIST_SETTINGS),
            "bad_window": self.window_days < 1 or self.lag_days < 0,
            "negative_number": any(getattr(self, name) < 0 for name in NUMBER_SETTINGS),
            "bad_signals": "page" not in self.signals
            or not set(self.signals) <= {*SIGNALS, "country"},
            "unknown_revenue_policy": self.revenue_policy not in REVENUE_POLICIES,
            "unknown_organic_rule": self.organic_rule not in ORGANIC_RULES,
            "channel_groups_need_any_event": bool(self.organic_channel_groups)
            and self.organic_rule != "any_event",
        }
        return [error for error, triggered in checks.items() if triggered]

    @property
    def cautions(self) -> list[str]:
        """Warnings that the user should confirm before running with these settings."""
        checks = {
            "long_window": self.window_days > WINDOW_DAYS_WARNING_THRESHOLD,
            "high_min_clicks": self.min_clicks > MIN_CLICKS_WARNING_THRESHOLD,
        }
        return [warning for warning, triggered in checks.items() if triggered]

    @property
    def window(self) -> DateWindow:
        return DateWindow.ending(
            date.fromordinal(self.run_date.toordinal() - self.lag_days),
            self.window_days,
        )

    @property
    def weights(self) -> dict[str, float]:
        return {intent: float(getattr(self, f"w_{intent}")) for intent in INTENTS}

    def window_from(self, run_date: date) -> DateWindow:
        """Return an open-ended window covering all dates needed by runs on or after ``run_date``."""
        return DateWindow(replace(self, run_date=run_date).window.start, date.max)

    def by_day(self) -> AttributionConfig:
        """Return a copy with ``data_date`` added to the join keys, as required by date-partitioned tables."""
        return replace(self, signals=(*self.signals, "data_date"))

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> AttributionConfig:
        """Build a configuration from JSON-compatible values, using defaults for nulls."""
        unknown_keys = set(settings) - {setting.name for setting in fields(cls)}
        if unknown_keys:
            raise SettingsError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
        kwargs = {name: value for name, value in settings.items() if value is not None}
        if isinstance(kwargs.get("run_date"), str):
            kwargs["run_date"] = date.fromisoformat(kwargs["run_date"])
        return cls(**kwargs)

    def to_dict(self, only: Iterable[str] | None = None) -> dict[str, Any]:
        """Serialize to a JSON-compatible dict that ``from_dict`` accepts, optionally limited to keys in ``only``."""
        values = {
            name: list(value) if name in _LIST_SETTINGS else value
            for name, value in asdict(self).items()
        }
        values["run_date"] = self.run_date.isoformat()
        return values if only is None else {name: values[name] for name in only}


def _deduplicate_entries(
    name: str, entries: Iterable[str | None] | None
) -> tuple[str, ...]:
    if isinstance(entries, str):
        raise SettingsError(f"{name} must be a list of texts, not one text")
    values = [entry or "" for entry in entries or ()]
    return tuple(
        dict.fromkeys(
            map(str.lower, values)
            if name in _CASE_INSENSITIVE_LIST_SETTINGS
            else values
        )
    )
