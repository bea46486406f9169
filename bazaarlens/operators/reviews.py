"""Product review figures: rating mix, calendar counts, trends, the feed tail and prompts.

Operators take product review slots (see ``distinct_slots``).  A review's
date is the first ten characters of ``comment_date`` when they form a valid
``yyyy-MM-dd`` date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.calendar import month_name, month_start, review_date
from bazaarlens.functions.ratings import share_pct
from bazaarlens.operators.common import top_k_per_group
from bazaarlens.operators.sellers import PRODUCT_SLOTS_CTE

# Reviews a summary is written from: the last rows of the feed.
TAIL_SIZE = 70

# Lead-in of every summariser prompt ("Summarise: "), then three stars.
PROMPT_PREFIX = "Özetle: ***"

# DuckDB expression for the review date rule.
REVIEW_DATE_SQL = """CASE WHEN regexp_full_match(substr(comment_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
     THEN try_strptime(substr(comment_date, 1, 10), '%Y-%m-%d')::DATE END"""

# DuckDB list of Turkish month names, for the check SQL.
MONTH_NAMES_SQL = ("['Ocak','Şubat','Mart','Nisan','Mayıs','Haziran','Temmuz','Ağustos',"
                   "'Eylül','Ekim','Kasım','Aralık']")

RATING_DISTRIBUTION_SQL = f"""
WITH {PRODUCT_SLOTS_CTE}
SELECT product_id, rate, count(*)::BIGINT AS review_count,
       (100.0 * count(*) / sum(count(*)) OVER (PARTITION BY product_id))::DOUBLE AS pct
FROM product_slots WHERE rate IS NOT NULL
GROUP BY product_id, rate
"""

PRODUCT_REVIEWS_BY_MONTH_SQL = f"""
WITH {PRODUCT_SLOTS_CTE},
dated AS (SELECT product_id, {REVIEW_DATE_SQL} AS d FROM product_slots)
SELECT product_id, month(d)::INTEGER AS month,
       {MONTH_NAMES_SQL}[month(d)] AS month_name,
       count(*)::BIGINT AS review_count
FROM dated WHERE d IS NOT NULL
GROUP BY product_id, month(d)
"""

MONTHLY_REVIEW_COUNTS_SQL = f"""
WITH {PRODUCT_SLOTS_CTE},
dated AS (SELECT product_id, date_trunc('month', {REVIEW_DATE_SQL})::DATE AS m FROM product_slots),
counts AS (SELECT product_id, m, count(*) AS n FROM dated WHERE m IS NOT NULL GROUP BY ALL),
spans AS (SELECT product_id, min(m) AS lo, max(m) AS hi FROM counts GROUP BY ALL),
series AS (SELECT product_id, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS m FROM spans)
SELECT s.product_id, s.m AS month_start, coalesce(c.n, 0)::BIGINT AS review_count
FROM series s LEFT JOIN counts c USING (product_id, m)
"""

REVIEW_COUNT_FORECAST_SQL = f"""
WITH series AS ({MONTHLY_REVIEW_COUNTS_SQL}),
numbered AS (
    SELECT product_id, month_start, review_count,
           (date_diff('month', min(month_start) OVER (PARTITION BY product_id), month_start))::DOUBLE AS t
    FROM series),
fits AS (
    SELECT product_id, count(*) AS n, regr_slope(review_count, t) AS slope,
           regr_intercept(review_count, t) AS intercept, max(month_start) AS last_month
    FROM numbered GROUP BY product_id HAVING count(*) >= 2)
SELECT product_id, n::INTEGER AS months, slope::DOUBLE AS slope, intercept::DOUBLE AS intercept,
       (last_month + INTERVAL 1 MONTH)::DATE AS next_month,
       (intercept + slope * n)::DOUBLE AS forecast
FROM fits
"""

MONTHLY_RATING_TREND_SQL = f"""
WITH {PRODUCT_SLOTS_CTE},
dated AS (SELECT product_id, rate, date_trunc('month', {REVIEW_DATE_SQL})::DATE AS m FROM product_slots)
SELECT product_id, m AS month_start, count(*)::BIGINT AS reviews, count(rate)::BIGINT AS rated,
       avg(rate)::DOUBLE AS average_rate
FROM dated WHERE m IS NOT NULL GROUP BY product_id, m
"""

TAIL_REVIEWS_SQL = f"""
WITH {PRODUCT_SLOTS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY page DESC, pos DESC) AS tail_rank
    FROM product_slots)
SELECT product_id, tail_rank::INTEGER AS tail_rank, page, pos, review_id, rate, comment, seller_name
FROM ranked WHERE tail_rank <= {TAIL_SIZE}
"""

SUMMARY_PROMPTS_SQL = f"""
WITH tail AS ({TAIL_REVIEWS_SQL})
SELECT product_id, count(*)::INTEGER AS review_count,
       '{PROMPT_PREFIX}' || string_agg(coalesce(comment, ''), ' ' ORDER BY page, pos) AS prompt
FROM tail GROUP BY product_id
"""


def with_review_date(slots: DataFrame) -> DataFrame:
    """Adds ``review_date`` (null when the text is not a valid date)."""
    return slots.withColumn("review_date", review_date("comment_date"))


def review_table(slots: DataFrame) -> DataFrame:
    """Every review slot with its date and month (1 to 12), text and seller exactly as stored."""
    return with_review_date(slots).select(
        "product_id", "page", "pos", "review_date", F.month("review_date").alias("month"),
        "rate", "comment", "seller_name")


def rating_distribution(slots: DataFrame, key: str = "product_id") -> DataFrame:
    """Count and percentage of slots per observed non-null rate; no zero rows."""
    counts = (slots.where(F.col("rate").isNotNull())
                   .groupBy(key, "rate").agg(F.count("*").alias("review_count")))
    all_rated = F.sum("review_count").over(Window.partitionBy(key))
    return counts.select(key, "rate", "review_count",
                         share_pct(F.col("review_count"), all_rated).alias("pct"))


def reviews_by_month(slots: DataFrame, key: str = "product_id") -> DataFrame:
    """Slots per month of the year (years pooled), with Turkish month names."""
    dated = with_review_date(slots).where(F.col("review_date").isNotNull())
    counts = (dated.groupBy(key, F.month("review_date").alias("month"))
                   .agg(F.count("*").alias("review_count")))
    return counts.select(key, "month", month_name("month").alias("month_name"), "review_count")


def zero_filled_monthly_counts(dated: DataFrame, key: str, date_col: str) -> DataFrame:
    """Counts per key and calendar month of ``date_col``, zero-filled from the key's first to last month.

    ``dated`` has no null dates.  Counts are aggregated first; only the month
    series of each key (one row per month of its span) is generated and
    outer-joined to them.
    """
    counts = (dated.groupBy(key, month_start(date_col).alias("month_start"))
                   .agg(F.count("*").alias("review_count")))
    spans = counts.groupBy(key).agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    series = spans.select(key, F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return (series.join(counts, [key, "month_start"], "left")
                  .select(key, "month_start",
                          F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count")))


def monthly_review_counts(slots: DataFrame) -> DataFrame:
    """Zero-filled review counts per calendar month, from each product's first to last dated month."""
    dated = with_review_date(slots).where(F.col("review_date").isNotNull())
    return zero_filled_monthly_counts(dated, "product_id", "review_date")


def review_count_forecast(series: DataFrame, key: str = "product_id") -> DataFrame:
    """Least-squares line of monthly review counts on month number; next month's value.

    ``series`` is a zero-filled monthly series (``monthly_review_counts``).
    Keys need at least two months.  The forecast is not clipped at zero.
    """
    first = F.min("month_start").over(Window.partitionBy(key))
    numbered = series.withColumn("t", F.months_between("month_start", first).cast("double"))
    fits = (numbered.groupBy(key)
                    .agg(F.count("*").alias("n"),
                         F.regr_slope(F.col("review_count").cast("double"), "t").alias("slope"),
                         F.regr_intercept(F.col("review_count").cast("double"), "t").alias("intercept"),
                         F.max("month_start").alias("last_month"))
                    .where(F.col("n") >= 2))
    return fits.select(key, F.col("n").cast("int").alias("months"), "slope", "intercept",
                       F.add_months("last_month", 1).alias("next_month"),
                       (F.col("intercept") + F.col("slope") * F.col("n")).alias("forecast"))


def monthly_rating_trend(slots: DataFrame) -> DataFrame:
    """Per product and calendar month: dated slots, rated slots and their mean rate."""
    dated = with_review_date(slots).where(F.col("review_date").isNotNull())
    return (dated.groupBy("product_id", month_start("review_date").alias("month_start"))
                 .agg(F.count("*").alias("reviews"), F.count("rate").alias("rated"),
                      F.avg("rate").alias("average_rate")))


def tail_reviews(slots: DataFrame, n: int = TAIL_SIZE, key: str = "product_id") -> DataFrame:
    """The last ``n`` slots of every key in feed order; ``tail_rank`` 1 is the very last."""
    order = [F.col("page").desc(), F.col("pos").desc()]
    return top_k_per_group(slots, [key], order, n, rank_col="tail_rank",
                           spread_by=["page", "pos"])


def summary_prompts(tail: DataFrame, key: str = "product_id") -> DataFrame:
    """The summariser prompt per key: the lead-in, then the tail comments in feed order.

    The tail is bounded (at most ``n`` rows per key), so collecting it per
    key is safe.  Comments are used exactly; a null comment counts as ``''``.
    """
    rows = F.array_sort(F.collect_list(F.struct("page", "pos",
                                                F.coalesce("comment", F.lit("")).alias("c"))))
    return (tail.groupBy(key)
                .agg(F.count("*").cast("int").alias("review_count"), rows.alias("_rows"))
                .select(key, "review_count",
                        F.concat(F.lit(PROMPT_PREFIX),
                                 F.array_join(F.transform("_rows", lambda r: r["c"]), " "))
                        .alias("prompt")))
