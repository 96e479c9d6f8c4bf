"""Estimate which organic search queries earn a website its sessions, conversions and revenue."""

from clickworth.config import AttributionConfig, DateWindow, SettingsError
from clickworth.plans.attribution import Attribution, attribute, keyword_attribution
from clickworth.sources.exports import SourceError
from clickworth.sources.store import TableStore

__all__ = [
    "Attribution",
    "AttributionConfig",
    "DateWindow",
    "SettingsError",
    "SourceError",
    "TableStore",
    "attribute",
    "keyword_attribution",
]
