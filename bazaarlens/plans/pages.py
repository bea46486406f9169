"""Report pages of one chosen product or store, and the nightly refresh of all product reports.

The choice is a filter on the stored tables, so it reaches the Parquet scan and
nothing else is read, staged or counted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.functions.urls import STORE_ID_PATTERN
from bazaarlens.operators import listings, registry, reviews
from bazaarlens.operators.wanted import keep_wanted
from bazaarlens.plans.feeds import MERGE_PRODUCT_REVIEWS_SQL
from bazaarlens.plans.products import PRODUCT_REPORT_SQL, product_report_tables, product_slots
from bazaarlens.plans.stores import facts, rated, store_report_tables
from bazaarlens.session import stage, work_path
from bazaarlens.sources import entities, feeds
from bazaarlens.sources.sinks import write_report
from bazaarlens.sources.storage import split_by_key, write_snapshot
from bazaarlens.sources.tables import (
    FEED_PAGES, PRODUCT_REVIEWS, REPORT_REQUESTS, URL_SUBMISSIONS, read_table,
)


def _most_frequent(rows: DataFrame, column: str) -> str | None:
    """The most frequent value of a text column, ties to the smallest; None when there is none."""
    top = (rows.groupBy(column).agg(F.count("*").alias("_n"))
               .orderBy(F.col("_n").desc(), F.col(column).asc()).first())
    return None if top is None else top[column]


def most_requested_product(spark: SparkSession, folder: str) -> str | None:
    """The product with the most report requests among those that have reviews."""
    reviewed = read_table(spark, folder, PRODUCT_REVIEWS).select("product_id")
    return _most_frequent(read_table(spark, folder, REPORT_REQUESTS)
                          .join(reviewed, "product_id", "left_semi"), "product_id")


def most_posted_store(spark: SparkSession, folder: str) -> str | None:
    """The store number that most posted URLs name, among stores with rated products."""
    posted = registry.submission_store_ids(read_table(spark, folder, URL_SUBMISSIONS))
    return _most_frequent(posted.join(rated(spark, folder).select("store_id"), "store_id", "left_semi"), "store_id")


def product_page(spark: SparkSession, folder: str, product_id: str | None = None,
                 out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """One product's review table with months; its report tables are written beside it.

    Without ``product_id`` the most requested product is shown.  A product
    without reviews gives empty tables.
    """
    chosen = product_id if product_id is not None else most_requested_product(spark, folder)
    slots = stage(product_slots(spark, folder).where(F.col("product_id") == F.lit(chosen)), spark, "product_page")
    write_report(product_report_tables(slots), out_dir or work_path(spark, "product_page", unique=True), fmt)
    return reviews.review_table(slots)


def store_page(spark: SparkSession, folder: str, url: str | None = None,
               out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """All rated products of the store that a URL names, worst first; its report tables are written beside it.

    Without ``url`` the store that most posted URLs name is shown.  A URL
    without a store number, or of a store without rated products, gives no rows.
    """
    if url is None:
        store = most_posted_store(spark, folder)
    else:
        found = re.search(STORE_ID_PATTERN, url)
        store = found and found.group(1)
    own = F.col("store_id") == F.lit(store)
    rated_rows = stage(rated(spark, folder).where(own), spark, "store_page_products")
    seller_facts = stage(facts(spark, folder).where(own), spark, "store_page_reviews")
    write_report(store_report_tables(rated_rows, seller_facts),
                 out_dir or work_path(spark, "store_page", unique=True), fmt)
    return listings.all_products_by_rating(rated_rows)


def refresh_product_reports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Take in a new crawl: the review table, the rejected pages and every product's report.

    The first run copies the stored review table to ``out_dir`` and reports on
    every product.  Later runs with the same ``out_dir`` go on from there: they
    write the re-crawled products' reviews, and report again only on products
    whose reviews changed since the last report, those of a run that stopped
    half-way included.  The inputs are never changed, and a run after a stop
    gives the same tables.  ``recrawled`` tells which products the crawl renewed.
    """
    out_dir = (out_dir or work_path(spark, "refresh", unique=True)).rstrip("/")
    reviews_dir, report_dir = f"{out_dir}/product_reviews", f"{out_dir}/product_report"
    pages = read_table(spark, folder, FEED_PAGES)
    write_snapshot(feeds.feed_page_rejects(pages), f"{out_dir}/feed_page_rejects")
    crawled = stage(feeds.read_product_reviews(pages), spark, "crawled_reviews")
    renewed = stage(crawled.select("product_id").distinct(), spark, "crawled_products")
    if entities.last_change(spark, reviews_dir) is None:
        stored = read_table(spark, folder, PRODUCT_REVIEWS).select(*feeds.PRODUCT_REVIEW_COLUMNS)
        entities.write_base(split_by_key(stored, "product_id", distinct=True), reviews_dir, 0)
    number = entities.last_change(spark, reviews_dir) + 1
    entities.write_change_set(crawled, renewed, "product_id", reviews_dir, number)
    merged = entities.read_entities(spark, reviews_dir, "product_id")
    reported = entities.last_change(spark, report_dir)
    if reported is None:
        entities.write_base(product_report_tables(merged)["product_report"], report_dir, number)
    else:
        changed = stage(entities.changed_after(spark, reviews_dir, "product_id", reported).select("product_id"), spark, "changed_products")
        own = keep_wanted(merged, changed, ["product_id"]).join(changed, "product_id", "left_semi")
        report = product_report_tables(stage(own, spark, "changed_reviews"))["product_report"]
        entities.write_change_set(report, changed, "product_id", report_dir, number)
    report = entities.read_entities(spark, report_dir, "product_id").join(renewed.withColumn("recrawled", F.lit(True)), "product_id", "left")
    return report.withColumn("recrawled", F.coalesce("recrawled", F.lit(False)))


# Equivalent DuckDB SQL with the default choices, used to check the jobs.
PRODUCT_PAGE_SQL = f"""
WITH chosen AS (
    SELECT product_id FROM report_requests WHERE product_id IN (SELECT product_id FROM product_reviews)
    GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1),
slots AS (SELECT DISTINCT ON (product_id, page, pos) * FROM product_reviews JOIN chosen USING (product_id))
SELECT product_id, page, pos, {reviews.REVIEW_DATE_SQL} AS review_date,
       month({reviews.REVIEW_DATE_SQL})::INTEGER AS month, rate, comment, seller_name
FROM slots
"""

STORE_PAGE_SQL = f"""
WITH rated AS ({listings.RATED_PRODUCTS_SQL}),
posted AS ({registry.SUBMISSION_STORE_IDS_SQL}),
chosen AS (SELECT store_id FROM posted WHERE store_id IN (SELECT store_id FROM rated)
           GROUP BY store_id ORDER BY count(*) DESC, store_id LIMIT 1)
SELECT store_id, (row_number() OVER (ORDER BY average_rating, page, pos))::INTEGER AS rank,
       page, pos, id, brand, title, current, total_rating, average_rating, link
FROM rated JOIN chosen USING (store_id)
"""

REFRESH_PRODUCT_REPORTS_SQL = f"""
WITH merged AS ({MERGE_PRODUCT_REVIEWS_SQL}),
crawled AS ({feeds.INGEST_PRODUCT_REVIEWS_SQL}),
report AS ({PRODUCT_REPORT_SQL.replace("FROM product_reviews", "FROM merged")})
SELECT *, product_id IN (SELECT product_id FROM crawled) AS recrawled FROM report
"""
