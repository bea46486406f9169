"""Date handling: review dates, local dates of epoch times, Turkish labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Turkish month names, January to December, as the dashboard labels them.
MONTH_NAMES = ["Ocak", "Şubat", "Mart", "Nisan", "Mayıs", "Haziran",
               "Temmuz", "Ağustos", "Eylül", "Ekim", "Kasım", "Aralık"]

# Turkish weekday names, Monday to Sunday.
WEEKDAY_NAMES = ["Pazartesi", "Salı", "Çarşamba", "Perşembe", "Cuma", "Cumartesi", "Pazar"]

# Local time zone of the marketplace, used to turn epoch times into dates.
DEFAULT_TZ = "Europe/Istanbul"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def review_date(comment_date: Column | str) -> Column:
    """The first ten characters of an ISO date text as a DATE, null unless a valid yyyy-MM-dd.

    Any time or offset after the date is ignored, so an offset never moves the
    day.  ``''``, short texts and day-first junk give null.
    """
    head = F.substring(_col(comment_date), 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  head.try_cast("date"))


def month_name(month: Column | str) -> Column:
    """Month 1-12 to its Turkish name; anything else gives null."""
    return F.get(F.array(*[F.lit(n) for n in MONTH_NAMES]), _col(month) - 1)


def weekday_index(date: Column | str) -> Column:
    """0 for Monday through 6 for Sunday (``dayofweek`` starts on Sunday)."""
    return F.weekday(_col(date))


def weekday_name(index: Column | str) -> Column:
    """Weekday 0-6 (Monday first) to its Turkish name."""
    return F.get(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), _col(index))


def epoch_ms_to_local_date(ms: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Epoch milliseconds to the calendar date in ``tz``.

    Works on zone-free timestamps, so the result does not depend on the
    session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    wall_utc = F.timestamp_add("MILLISECOND", _col(ms), epoch)
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), wall_utc)
    return F.to_date(local)


def day_month_text(date: Column | str) -> Column:
    """A date as ``dd/MM/yyyy``."""
    return F.date_format(_col(date), "dd/MM/yyyy")


def day_month_swapped(date: Column | str) -> Column:
    """The date a month-first parser reads from a day-first text.

    For days 1 to 12 the day and month trade places within the same year
    (05/03/2023 is read as 3 May 2023); later days are read correctly.
    """
    d = _col(date)
    return F.when(F.dayofmonth(d) <= 12,
                  F.make_date(F.year(d), F.dayofmonth(d), F.month(d))).otherwise(d)


def month_start(date: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(date), "month")
