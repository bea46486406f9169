"""Rating arithmetic: two-decimal rounding, star buckets, percentage labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_rating(x: Column | str) -> Column:
    """A double rounded to two decimals as DECIMAL(3,2).

    Rounds the exact binary value, ties to even, as ``'{:.2f}'`` formatting
    does: 2.675 gives 2.67 (it is stored just below), 4.125 gives 4.12.
    ``format_number`` has exactly these semantics; ``round`` and decimal casts
    round the shortest decimal text half-up and differ on such values.
    Values that do not fit DECIMAL(3,2) give null.
    """
    text = F.regexp_replace(F.format_number(_col(x), 2), ",", "")
    return text.try_cast("decimal(3,2)")


def star_bucket(r: Column | str) -> Column:
    """Star level of a rounded rating: 1 for [1, 1.5) ... 5 for [4.5, 5], else null."""
    r = _col(r)
    return F.when((r >= 1) & (r <= 5), F.floor(r + F.lit(0.5)).cast("int"))


def percent_label(pct: Column | str) -> Column:
    """A percentage as ``(12.5%)``, one decimal from the exact binary value, ties to even."""
    text = F.regexp_replace(F.format_number(_col(pct), 1), ",", "")
    return F.concat(F.lit("("), text, F.lit("%)"))


def share_pct(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as a double, null when whole is 0 or null."""
    return F.try_divide(_col(part).cast("double") * 100.0, _col(whole).cast("double"))
