"""Seller reviews: cleaned facts with local dates and votes, calendar counts, vote averages.

``seller_review_facts`` takes seller review slots (one row per store, page
and position); the other operators take its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.calendar import (
    DEFAULT_TZ, day_month_swapped, day_month_text, epoch_ms_to_local_date, month_name,
    month_start, weekday_index, weekday_name,
)
from bazaarlens.functions.votes import CARGO_VOTE, SELLER_VOTE, vote_rate

SELLER_SLOTS_CTE = """seller_slots AS (
    SELECT DISTINCT ON (store_id, page, pos) * FROM seller_reviews)"""

# DuckDB: the local date of creation_ms (Istanbul is UTC+3 over the data's span).
LOCAL_DATE_SQL = "CAST(make_timestamp(creation_ms * 1000) + INTERVAL 3 HOUR AS DATE)"

MONTH_NAMES_SQL = ("['Ocak','Şubat','Mart','Nisan','Mayıs','Haziran','Temmuz','Ağustos',"
                   "'Eylül','Ekim','Kasım','Aralık']")
WEEKDAY_NAMES_SQL = "['Pazartesi','Salı','Çarşamba','Perşembe','Cuma','Cumartesi','Pazar']"

SELLER_REVIEW_FACTS_SQL = f"""
WITH {SELLER_SLOTS_CTE},
dated AS (SELECT *, {LOCAL_DATE_SQL} AS d FROM seller_slots)
SELECT store_id, page, pos, review_id, creation_ms, d AS review_date,
       strftime(d, '%d/%m/%Y') AS date_text,
       {MONTH_NAMES_SQL}[month(d)] AS month_name,
       {WEEKDAY_NAMES_SQL}[isodow(d)] AS weekday_name,
       list_filter(ratings, lambda x: x.voteType = 'SELLER')[1].vote.rate AS seller_rate,
       list_filter(ratings, lambda x: x.voteType = 'CARGO')[1].vote.rate AS cargo_rate,
       comment
FROM dated
"""

SELLER_REVIEWS_BY_MONTH_SQL = f"""
WITH facts AS ({SELLER_REVIEW_FACTS_SQL})
SELECT store_id, month(review_date)::INTEGER AS month, any_value(month_name) AS month_name,
       count(*)::BIGINT AS review_count
FROM facts WHERE review_date IS NOT NULL GROUP BY store_id, month(review_date)
"""

SELLER_REVIEWS_BY_WEEKDAY_SQL = f"""
WITH facts AS ({SELLER_REVIEW_FACTS_SQL})
SELECT store_id, (isodow(review_date) - 1)::INTEGER AS weekday,
       {WEEKDAY_NAMES_SQL}[isodow(review_date)] AS weekday_name,
       count(*)::BIGINT AS review_count
FROM facts WHERE review_date IS NOT NULL GROUP BY store_id, isodow(review_date)
"""

SELLER_REVIEWS_BY_WEEKDAY_COMPAT_SQL = f"""
WITH facts AS ({SELLER_REVIEW_FACTS_SQL}),
read_back AS (
    SELECT store_id, CASE WHEN day(review_date) <= 12
                          THEN make_date(year(review_date), day(review_date), month(review_date))
                          ELSE review_date END AS d
    FROM facts WHERE review_date IS NOT NULL)
SELECT store_id, (isodow(d) - 1)::INTEGER AS weekday, {WEEKDAY_NAMES_SQL}[isodow(d)] AS weekday_name,
       count(*)::BIGINT AS review_count
FROM read_back GROUP BY store_id, isodow(d)
"""

STORE_VOTE_AVERAGES_SQL = f"""
WITH facts AS ({SELLER_REVIEW_FACTS_SQL})
SELECT store_id, count(*)::BIGINT AS reviews,
       count(seller_rate)::BIGINT AS seller_votes, avg(seller_rate)::DOUBLE AS avg_seller_rate,
       count(cargo_rate)::BIGINT AS cargo_votes, avg(cargo_rate)::DOUBLE AS avg_cargo_rate
FROM facts GROUP BY store_id
"""

STORE_MONTHLY_VOTES_SQL = f"""
WITH facts AS ({SELLER_REVIEW_FACTS_SQL})
SELECT store_id, date_trunc('month', review_date)::DATE AS month_start, count(*)::BIGINT AS reviews,
       avg(seller_rate)::DOUBLE AS avg_seller_rate, avg(cargo_rate)::DOUBLE AS avg_cargo_rate
FROM facts WHERE review_date IS NOT NULL GROUP BY ALL
"""


def seller_review_facts(seller_slots: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Seller review slots without personal fields, with votes and local date labels."""
    date = epoch_ms_to_local_date("creation_ms", tz)
    facts = seller_slots.select(
        "store_id", "page", "pos", "review_id", "creation_ms",
        date.alias("review_date"),
        vote_rate("ratings", SELLER_VOTE).alias("seller_rate"),
        vote_rate("ratings", CARGO_VOTE).alias("cargo_rate"),
        "comment")
    return facts.select(
        "store_id", "page", "pos", "review_id", "creation_ms", "review_date",
        day_month_text("review_date").alias("date_text"),
        month_name(F.month("review_date")).alias("month_name"),
        weekday_name(weekday_index("review_date")).alias("weekday_name"),
        "seller_rate", "cargo_rate", "comment")


def seller_reviews_by_month(facts: DataFrame) -> DataFrame:
    """Seller reviews per month of the year for every store, years pooled."""
    counts = (facts.where(F.col("review_date").isNotNull())
                   .groupBy("store_id", F.month("review_date").alias("month"))
                   .agg(F.count("*").alias("review_count")))
    return counts.select("store_id", "month", month_name("month").alias("month_name"), "review_count")


def seller_reviews_by_weekday(facts: DataFrame, compat: bool = False) -> DataFrame:
    """Seller reviews per weekday (0 Monday ... 6 Sunday) with Turkish day names.

    ``compat=True`` counts the weekday of the day-month swapped date for
    days 1 to 12, as a month-first re-parse of ``dd/MM/yyyy`` text does.
    """
    dated = facts.where(F.col("review_date").isNotNull())
    date = day_month_swapped("review_date") if compat else F.col("review_date")
    counts = (dated.groupBy("store_id", weekday_index(date).alias("weekday"))
                   .agg(F.count("*").alias("review_count")))
    return counts.select("store_id", F.col("weekday").cast("int"),
                         weekday_name("weekday").alias("weekday_name"), "review_count")


def store_vote_averages(facts: DataFrame) -> DataFrame:
    """Per store: reviews, and count and mean of seller and shipping votes."""
    return facts.groupBy("store_id").agg(
        F.count("*").alias("reviews"),
        F.count("seller_rate").alias("seller_votes"), F.avg("seller_rate").alias("avg_seller_rate"),
        F.count("cargo_rate").alias("cargo_votes"), F.avg("cargo_rate").alias("avg_cargo_rate"))


def store_monthly_votes(facts: DataFrame) -> DataFrame:
    """Per store and calendar month: reviews and mean seller and shipping votes."""
    return (facts.where(F.col("review_date").isNotNull())
                 .groupBy("store_id", month_start("review_date").alias("month_start"))
                 .agg(F.count("*").alias("reviews"),
                      F.avg("seller_rate").alias("avg_seller_rate"),
                      F.avg("cargo_rate").alias("avg_cargo_rate")))


STORE_REPLY_RATE_SQL = f"""
WITH {SELLER_SLOTS_CTE},
dated AS (SELECT store_id, customer_satisfaction_response AS reply, {LOCAL_DATE_SQL} AS d FROM seller_slots)
SELECT store_id, date_trunc('month', d)::DATE AS month_start, count(*)::BIGINT AS reviews,
       count(*) FILTER (WHERE regexp_matches(reply, '[^\\s\\p{{Z}}]'))::BIGINT AS replied,
       (count(*) FILTER (WHERE regexp_matches(reply, '[^\\s\\p{{Z}}]')) / count(*))::DOUBLE AS reply_rate
FROM dated WHERE d IS NOT NULL GROUP BY ALL
"""

STORE_REVIEW_FORECAST_SQL = f"""
WITH {SELLER_SLOTS_CTE},
dated AS (SELECT store_id, date_trunc('month', {LOCAL_DATE_SQL})::DATE AS m FROM seller_slots),
counts AS (SELECT store_id, m, count(*) AS n FROM dated WHERE m IS NOT NULL GROUP BY ALL),
spans AS (SELECT store_id, min(m) AS lo, max(m) AS hi FROM counts GROUP BY ALL),
series AS (SELECT store_id, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS m FROM spans),
filled AS (SELECT s.store_id, s.m, coalesce(c.n, 0) AS n,
                  date_diff('month', min(s.m) OVER (PARTITION BY s.store_id), s.m)::DOUBLE AS t
           FROM series s LEFT JOIN counts c USING (store_id, m)),
fits AS (SELECT store_id, count(*) AS k, regr_slope(n, t) AS slope, regr_intercept(n, t) AS intercept,
                max(m) AS last_month
         FROM filled GROUP BY store_id HAVING count(*) >= 2)
SELECT store_id, k::INTEGER AS months, slope::DOUBLE AS slope, intercept::DOUBLE AS intercept,
       (last_month + INTERVAL 1 MONTH)::DATE AS next_month, (intercept + slope * k)::DOUBLE AS forecast
FROM fits
"""


def store_reply_rate(seller_slots: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per store and calendar month: dated seller reviews, those with a store reply, and their share.

    A reply counts when ``customer_satisfaction_response`` holds more than
    blanks.  Slots carry only the store, date and reply columns.
    """
    reply = F.col("customer_satisfaction_response")
    answered = F.coalesce(reply.rlike(r"[^\s\p{Z}]"), F.lit(False))
    dated = (seller_slots.withColumn("_date", epoch_ms_to_local_date("creation_ms", tz))
                         .where(F.col("_date").isNotNull()))
    counts = dated.groupBy("store_id", month_start("_date").alias("month_start")).agg(
        F.count("*").alias("reviews"), F.count_if(answered).alias("replied"))
    return counts.withColumn("reply_rate", F.col("replied") / F.col("reviews"))


def store_review_forecast(facts: DataFrame) -> DataFrame:
    """Next month's seller review count per store from a straight-line trend of its zero-filled months."""
    from bazaarlens.operators.reviews import review_count_forecast, zero_filled_monthly_counts
    dated = facts.where(F.col("review_date").isNotNull())
    series = zero_filled_monthly_counts(dated, "store_id", "review_date")
    return review_count_forecast(series, key="store_id")
