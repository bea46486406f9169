"""Data quality measures of the flattened product review table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.calendar import review_date
from bazaarlens.operators.sellers import PRODUCT_SLOTS_CTE

REPEATED_REVIEWS_SQL = """
WITH slot_copies AS (
    SELECT product_id, page, pos, count(*) AS copies FROM product_reviews GROUP BY ALL),
per_slot AS (
    SELECT product_id, count(*) AS slots, sum(copies) AS stored_rows,
           count(*) FILTER (WHERE copies > 1) AS repeated_slots
    FROM slot_copies GROUP BY product_id),
review_slots AS (
    SELECT product_id, review_id, count(DISTINCT (page, pos)) AS n
    FROM product_reviews WHERE review_id IS NOT NULL GROUP BY ALL),
repeats AS (
    SELECT product_id, count(*) FILTER (WHERE n >= 2) AS repeated_reviews FROM review_slots GROUP BY ALL)
SELECT p.product_id, p.stored_rows::BIGINT AS stored_rows, p.slots::BIGINT AS slots,
       p.repeated_slots::BIGINT AS repeated_slots, coalesce(r.repeated_reviews, 0)::BIGINT AS repeated_reviews
FROM per_slot p LEFT JOIN repeats r USING (product_id)
"""

REVIEW_FIELD_ISSUES_SQL = f"""
WITH {PRODUCT_SLOTS_CTE},
flags AS (
    SELECT product_id, page, pos,
           (CASE WHEN regexp_full_match(substr(comment_date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 THEN try_strptime(substr(comment_date, 1, 10), '%Y-%m-%d') END) IS NULL AS bad_date,
           (rate IS NULL OR rate < 1 OR rate > 5) AS no_rate,
           (seller_name IS NULL OR seller_name = '') AS no_seller,
           (comment IS NULL OR regexp_full_match(comment, '[\\s\\p{{Z}}]*')) AS empty_comment
    FROM product_slots)
SELECT * FROM flags WHERE bad_date OR no_rate OR no_seller OR empty_comment
"""


def repeated_reviews(reviews: DataFrame) -> DataFrame:
    """Per product: stored rows, distinct slots, slots stored twice or more, and
    reviews shown at two or more different slots.

    Both measures are two-level group-bys (per slot or per review first), so
    a hot product is combined map-side.
    """
    per_slot = reviews.groupBy("product_id", "page", "pos").agg(F.count("*").alias("_copies"))
    slots = per_slot.groupBy("product_id").agg(
        F.sum("_copies").alias("stored_rows"), F.count("*").alias("slots"),
        F.count_if(F.col("_copies") > 1).alias("repeated_slots"))
    per_review = (reviews.where(F.col("review_id").isNotNull())
                         .select("product_id", "review_id", "page", "pos").distinct()
                         .groupBy("product_id", "review_id").agg(F.count("*").alias("_slots")))
    repeats = per_review.groupBy("product_id").agg(
        F.count_if(F.col("_slots") >= 2).alias("repeated_reviews"))
    return (slots.join(repeats, "product_id", "left")
                 .select("product_id", "stored_rows", "slots", "repeated_slots",
                         F.coalesce("repeated_reviews", F.lit(0)).cast("bigint")
                         .alias("repeated_reviews")))


def review_field_issues(slots: DataFrame) -> DataFrame:
    """Slots whose date, rating, seller or comment cannot be used, with one flag each."""
    flags = slots.select(
        "product_id", "page", "pos",
        review_date("comment_date").isNull().alias("bad_date"),
        (F.col("rate").isNull() | (F.col("rate") < 1) | (F.col("rate") > 5)).alias("no_rate"),
        (F.col("seller_name").isNull() | (F.col("seller_name") == "")).alias("no_seller"),
        (F.col("comment").isNull() | F.col("comment").rlike(r"^[\s\p{Z}]*$")).alias("empty_comment"))
    return flags.where(F.col("bad_date") | F.col("no_rate") | F.col("no_seller")
                       | F.col("empty_comment"))
