"""Registry jobs: store URL registration, store numbers and user lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.operators import listings, registry
from bazaarlens.plans.stores import rated, seller_slots
from bazaarlens.sources.storage import write_snapshot
from bazaarlens.sources.tables import REPORT_REQUESTS, STORE_REGISTRY, URL_SUBMISSIONS, read_table


def register_store_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The registry with posted store URLs applied write-once."""
    return registry.register_store_urls(read_table(spark, folder, STORE_REGISTRY),
                                        read_table(spark, folder, URL_SUBMISSIONS))


def write_registry_snapshot(spark: SparkSession, folder: str, registry_dir: str) -> str:
    """Write the updated registry as a new snapshot version; returns its path."""
    return write_snapshot(register_store_urls(spark, folder), registry_dir)


def submission_store_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The store number of every posted store URL."""
    return registry.submission_store_ids(read_table(spark, folder, URL_SUBMISSIONS))


def lookup_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Login, store URL and store number of every requesting user."""
    return registry.lookup_stores(read_table(spark, folder, REPORT_REQUESTS),
                                  read_table(spark, folder, STORE_REGISTRY))


def registered_store_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The store headline of every registered user's own store."""
    means = listings.store_mean_rating(rated(spark, folder))
    return registry.registered_store_reports(read_table(spark, folder, STORE_REGISTRY), means,
                                             seller_slots(spark, folder, ()))


def _registered_store_reports_sql() -> str:
    rated_sql = listings.RATED_PRODUCTS_SQL
    return f"""
WITH rated AS ({rated_sql}),
means AS (SELECT store_id, count(*) AS n, sum(average_rating)::DOUBLE / count(average_rating) AS mean_rating
          FROM rated GROUP BY store_id),
seller_counts AS (SELECT store_id, count(*) AS n FROM
                  (SELECT DISTINCT store_id, page, pos FROM seller_reviews) GROUP BY store_id),
users AS (SELECT user_email, user_login, {registry.STORE_ID_SQL.format(url='store_url')} AS store_id
          FROM store_registry)
SELECT u.user_email, u.user_login, u.store_id, coalesce(m.n, 0)::BIGINT AS rated_products,
       m.mean_rating::DOUBLE AS mean_rating, coalesce(c.n, 0)::BIGINT AS seller_reviews
FROM users u LEFT JOIN means m USING (store_id) LEFT JOIN seller_counts c USING (store_id)
WHERE u.store_id IS NOT NULL
"""


REGISTERED_STORE_REPORTS_SQL = _registered_store_reports_sql()
