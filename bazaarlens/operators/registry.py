"""Registry of dashboard users: store URL registration, store numbers and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.urls import extract_store_id

# DuckDB version of the store number rule.
STORE_ID_SQL = "nullif(regexp_extract({url}, 'm-([0-9]+)', 1), '')"

SUBMISSION_STORE_IDS_SQL = f"""
SELECT DISTINCT ON (submission_id) submission_id, user_email, url,
       {STORE_ID_SQL.format(url='url')} AS store_id
FROM url_submissions
"""

REGISTER_STORE_URLS_SQL = """
WITH subs AS (SELECT DISTINCT ON (submission_id) * FROM url_submissions),
picked AS (
    SELECT user_email,
           arg_min(url, (submitted_at, submission_id)) FILTER (WHERE url IS NOT NULL AND url <> '')
               AS first_set,
           arg_max(url, (submitted_at, submission_id)) AS last_url
    FROM subs GROUP BY user_email),
applied AS (
    SELECT r.user_email, r.user_login, r.store_url AS old_url, r.registered_at,
           CASE WHEN p.user_email IS NOT NULL AND (r.store_url IS NULL OR r.store_url = '')
                THEN coalesce(p.first_set, p.last_url) ELSE r.store_url END AS store_url
    FROM store_registry r LEFT JOIN picked p USING (user_email))
SELECT user_email, user_login, store_url, registered_at,
       old_url IS DISTINCT FROM store_url AS changed
FROM applied
"""

LOOKUP_STORES_SQL = f"""
WITH users AS (SELECT DISTINCT user_email FROM report_requests)
SELECT u.user_email, r.user_login, r.store_url, {STORE_ID_SQL.format(url='r.store_url')} AS store_id
FROM users u LEFT JOIN store_registry r USING (user_email)
"""


SUBMISSION_COLUMNS = ("submission_id", "user_email", "submitted_at", "url")


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission; rows with equal ``submission_id`` are copies (a hash distinct)."""
    return submissions.select(*SUBMISSION_COLUMNS).distinct()


def submission_store_ids(submissions: DataFrame) -> DataFrame:
    """The store number of every posted URL (null when there is none)."""
    return distinct_submissions(submissions).select(
        "submission_id", "user_email", "url", extract_store_id("url").alias("store_id"))


def register_store_urls(registry: DataFrame, submissions: DataFrame) -> DataFrame:
    """Apply posted URLs write-once: a stored non-empty URL never changes.

    For a user whose URL is null or ``''`` the new URL is that of their first
    submission (by ``submitted_at``, then ``submission_id``) that is neither
    null nor ``''``, else that of their last submission.  Submissions reduce
    to one row per user with ``min_by``/``max_by`` before the join, so a busy
    user costs one partial row per task.  Emails match exactly; unknown users
    are ignored.  ``changed`` compares null-safely with the stored URL.
    """
    order = F.struct("submitted_at", "submission_id")
    usable = F.col("url").isNotNull() & (F.col("url") != "")
    picked = (distinct_submissions(submissions)
              .groupBy("user_email")
              .agg(F.min_by(F.when(usable, F.col("url")),
                            F.when(usable, order)).alias("_first_set"),
                   F.max_by("url", order).alias("_last_url"),
                   F.lit(True).alias("_has_subs")))
    joined = registry.join(picked, "user_email", "left")
    unset = F.col("store_url").isNull() | (F.col("store_url") == "")
    new_url = F.when(F.col("_has_subs") & unset,
                     F.coalesce("_first_set", "_last_url")).otherwise(F.col("store_url"))
    return joined.select(
        "user_email", "user_login", new_url.alias("store_url"), "registered_at",
        (~new_url.eqNullSafe(F.col("store_url"))).alias("changed"))


def lookup_stores(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Login, stored URL and store number of every requesting user (nulls when unknown)."""
    users = requests.select("user_email").distinct()
    return (users.join(registry.select("user_email", "user_login", "store_url"), "user_email", "left")
                 .select("user_email", "user_login", "store_url",
                         extract_store_id("store_url").alias("store_id")))


def registered_store_reports(registry: DataFrame, store_means: DataFrame,
                             seller_slots: DataFrame) -> DataFrame:
    """Store headline per registered user whose stored URL names a store.

    ``store_means`` is ``store_mean_rating``; ``seller_slots`` are seller
    review slots, counted per store before joining.
    """
    users = (registry.select("user_email", "user_login",
                             extract_store_id("store_url").alias("store_id"))
                     .where(F.col("store_id").isNotNull()))
    reviews = seller_slots.groupBy("store_id").agg(F.count("*").alias("_reviews"))
    return (users.join(store_means, "store_id", "left")
                 .join(reviews, "store_id", "left")
                 .select("user_email", "user_login", "store_id",
                         F.coalesce("rated_products", F.lit(0)).cast("bigint").alias("rated_products"),
                         "mean_rating",
                         F.coalesce("_reviews", F.lit(0)).cast("bigint").alias("seller_reviews")))
