"""Readers for the stored marketplace tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRODUCT_REVIEWS = "product_reviews"
FEED_PAGES = "feed_pages"
STORE_PRODUCTS = "store_products"
SELLER_REVIEWS = "seller_reviews"
STORE_REGISTRY = "store_registry"
URL_SUBMISSIONS = "url_submissions"
REPORT_REQUESTS = "report_requests"
STORE_OFFERS = "store_offers"
SELLER_REVIEW_ITEMS = "seller_review_items"

TABLES = (PRODUCT_REVIEWS, FEED_PAGES, STORE_PRODUCTS, SELLER_REVIEWS,
          STORE_REGISTRY, URL_SUBMISSIONS, REPORT_REQUESTS,
          STORE_OFFERS, SELLER_REVIEW_ITEMS)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; filters and projections push down to the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_store_registry(spark: SparkSession, source: str, table: str = "store_registry",
                        **jdbc_options: str) -> DataFrame:
    """The registry of dashboard users from a Parquet folder or a JDBC database URL.

    Only the login email, display login, store URL and sign-up time are read;
    password columns of the source are never selected.
    """
    if source.startswith("jdbc:"):
        df = spark.read.jdbc(source, table, properties=jdbc_options)
    else:
        df = read_table(spark, source, table)
    return df.select("user_email", "user_login", "store_url", "registered_at")
