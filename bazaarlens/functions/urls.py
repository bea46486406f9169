"""Store numbers in store page URLs, and absolute product links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store pages end in ``m-<digits>``; the first such run anywhere in the URL is
# the store number.  The match is unanchored and case-sensitive, so
# ``/kalem-24-m-107703`` gives ``24`` and ``M-`` does not match.
STORE_ID_PATTERN = r"m-([0-9]+)"

# Site origin that listing links are relative to.
SITE_ORIGIN = "https://www.trendyol.com"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_store_id(url: Column | str, pattern: str = STORE_ID_PATTERN) -> Column:
    """The store number of a URL as text (leading zeros kept), null when absent."""
    return F.nullif(F.regexp_extract(_col(url), pattern, 1), F.lit(""))


def absolute_link(path: Column | str, base_url: str = SITE_ORIGIN) -> Column:
    """The origin followed by the site-relative path, with no slash handling."""
    return F.concat(F.lit(base_url), _col(path))
