"""Feed ingestion jobs: saved pages to typed tables, rejects, failed stores, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.operators.common import PRODUCT_SLOT
from bazaarlens.sources import feeds
from bazaarlens.sources.storage import split_by_key, write_snapshot
from bazaarlens.sources.tables import FEED_PAGES, PRODUCT_REVIEWS, read_table


# Stored reviews that one task compares with each other.
TASK_ROWS = 50_000


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_PAGES)


def ingest_product_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Typed product reviews from the saved product review pages."""
    return feeds.read_product_reviews(_pages(spark, folder))


def ingest_store_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Rated listed products of stores whose listing pages all read cleanly."""
    return feeds.ingest_store_listings(_pages(spark, folder))


def ingest_seller_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Seller reviews with votes and local dates of stores whose pages all read cleanly."""
    return feeds.ingest_seller_reviews(_pages(spark, folder))


def feed_page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Newest saved pages with an error status or a body that is not JSON."""
    return feeds.feed_page_rejects(_pages(spark, folder))


def failed_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Stores whose listing or seller review feed fails, with the failing page."""
    return feeds.failed_stores(_pages(spark, folder))


def write_ingested_feeds(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Parse all feeds and write each table as a new snapshot version under ``out_dir``.

    Tables are split and sorted by product or store, so a read of one skips
    the other files.  A rerun writes an identical new version; readers
    only ever see complete versions.
    """
    pages = _pages(spark, folder)
    tables = {
        "product_reviews": split_by_key(feeds.read_product_reviews(pages), "product_id"),
        "store_products": split_by_key(feeds.ingest_store_listings(pages), "store_id"),
        "seller_reviews": split_by_key(feeds.ingest_seller_reviews(pages), "store_id"),
        "feed_page_rejects": feeds.feed_page_rejects(pages),
        "failed_stores": feeds.failed_stores(pages),
    }
    return {name: write_snapshot(df, f"{out_dir.rstrip('/')}/{name}") for name, df in tables.items()}


def recrawl_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The page to fetch again for every product and store whose saved feed breaks off."""
    return feeds.recrawl_plan(_pages(spark, folder))


def merge_reviews(stored: DataFrame, crawled: DataFrame) -> DataFrame:
    """Replace re-crawled products whole: new rows, plus stored products the crawl lacks.

    The crawl's product keys are distinct product ids (broadcast at runtime by
    adaptive execution when small).  Copies of slots go first, as this spreads
    a hot product over all tasks, while a join on the product gathers it in
    one.  An anti-join would be moved below that step, an outer join is not.
    The number of tasks follows the number of stored rows.
    """
    columns = list(feeds.PRODUCT_REVIEW_COLUMNS)
    crawled_products = crawled.select("product_id").distinct().withColumn("_crawled", F.lit(True))
    tasks = stored.count() // TASK_ROWS + 1
    kept = stored.select(*columns).repartition(tasks, *PRODUCT_SLOT).distinct().join(crawled_products, "product_id", "left").where("_crawled IS NULL").select(*columns)
    return crawled.select(*columns).unionByName(kept)


def merge_product_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The stored review table merged with a new crawl of the saved pages."""
    stored = read_table(spark, folder, PRODUCT_REVIEWS)
    return merge_reviews(stored, feeds.read_product_reviews(_pages(spark, folder)))


def write_merged_reviews(spark: SparkSession, folder: str, table_dir: str) -> str:
    """Write the merged review table as a new snapshot version (visible once complete)."""
    return write_snapshot(merge_product_reviews(spark, folder), table_dir)


MERGE_PRODUCT_REVIEWS_SQL = f"""
WITH crawled AS ({feeds.INGEST_PRODUCT_REVIEWS_SQL}),
kept AS (SELECT DISTINCT ON (product_id, page, pos) product_id, page, pos, review_id, comment_date, rate,
                comment, seller_name
         FROM product_reviews WHERE product_id NOT IN (SELECT product_id FROM crawled))
SELECT * FROM crawled UNION ALL SELECT * FROM kept
"""
