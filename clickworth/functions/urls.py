"""URL normalization for the page keys used to join the search and analytics logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"\Ahttps?://"
_WWW = r"\Awww\."
# The lookbehind ensures each run of slashes is tried once, which keeps matching linear on any input.
_TRAILING_SLASHES = r"(?<!/)/++\z"


def page_key(url: Column) -> Column:
    """Normalize a URL by removing its query string and one trailing slash, then lowercasing it."""
    # This runs once per event. Most URLs need neither removal, and the two checks are far cheaper than a regex.
    path = F.when(url.contains("?"), F.substring_index(url, "?", 1)).otherwise(url)
    return F.lower(
        F.when(path.endswith("/"), F.left(path, F.length(path) - 1)).otherwise(path)
    )


def relaxed_page(page: Column) -> Column:
    """Strip the fragment, scheme, leading ``www.`` and trailing slashes from a page."""
    return _split_url(page)[0]


def spelling(page: Column) -> Column:
    """Return a struct of the URL parts ``relaxed_page`` removes: ``fragment``, ``scheme``, ``www`` and ``slash``."""
    return F.struct(*_split_url(page)[1])


def _split_url(page: Column) -> tuple[Column, list[Column]]:
    removed_parts = [F.regexp_extract(page, r"(?s)#.*", 0).alias("fragment")]
    remainder = F.substring_index(page, "#", 1)
    for name, pattern in (
        ("scheme", _SCHEME),
        ("www", _WWW),
        ("slash", _TRAILING_SLASHES),
    ):
        removed_parts.append(F.regexp_extract(remainder, pattern, 0).alias(name))
        remainder = F.regexp_replace(remainder, pattern, "")
    return remainder, removed_parts


def _strip_scheme(page: Column) -> Column:
    return F.get(F.split(page, "://", 2), 1)


def host_of(page: Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/`` or ``#``, or null if the page has no scheme."""
    return F.substring_index(F.substring_index(_strip_scheme(page), "/", 1), "#", 1)


def is_home_page(page: Column) -> Column:
    """Check whether the page consists of only a scheme and host."""
    return F.coalesce(~_strip_scheme(page).rlike("[/#]"), F.lit(False))


def host_and_section(page: Column) -> tuple[Column, Column]:
    """Return the host and first path segment, ignoring the scheme and fragment. The segment may be empty."""
    without_fragment = F.substring_index(page, "#", 1)
    segments = F.split(
        F.coalesce(_strip_scheme(without_fragment), without_fragment), "/", 3
    )
    return F.get(segments, 0), F.coalesce(F.get(segments, 1), F.lit(""))
