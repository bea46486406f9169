"""Store jobs: rated listings, rankings, store figures, and seller review calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.functions.urls import SITE_ORIGIN
from bazaarlens.operators import listings, offers, seller_reviews
from bazaarlens.operators.common import PRODUCT_SLOT, STORE_SLOT, distinct_slots, slots_by_page
from bazaarlens.sources.storage import split_by_key
from bazaarlens.sources.tables import (
    PRODUCT_REVIEWS, SELLER_REVIEW_ITEMS, SELLER_REVIEWS, STORE_OFFERS, STORE_PRODUCTS, read_table,
)


LISTING_COLUMNS = ("id", "brand", "title", "link", "price", "rating")
SELLER_REVIEW_COLUMNS = ("review_id", "creation_ms", "ratings", "comment")


def store_slots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (store, page, position) of the stored listing table."""
    return distinct_slots(read_table(spark, folder, STORE_PRODUCTS), STORE_SLOT, LISTING_COLUMNS)


def seller_slots(spark: SparkSession, folder: str,
                 columns: tuple[str, ...] = SELLER_REVIEW_COLUMNS) -> DataFrame:
    """One row per (store, page, position) of the stored seller review table.

    Only the columns the reports use are carried; personal fields are never read.
    """
    return distinct_slots(read_table(spark, folder, SELLER_REVIEWS), STORE_SLOT, columns)


def rated(spark: SparkSession, folder: str, base_url: str = SITE_ORIGIN) -> DataFrame:
    """Rated listed products with rounded ratings and absolute links."""
    return listings.rated_products(store_slots(spark, folder), base_url)


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    """Rated listed products as stored, copies included, for operators that drop copies later themselves."""
    return listings.rated_products(read_table(spark, folder, STORE_PRODUCTS))


def rated_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every store's listed products with enough ratings."""
    return rated(spark, folder)


def products_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's 3,000 worst-rated products, worst first."""
    return listings.products_by_rating(_listed(spark, folder))


def highest_rated_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's best-rated product over all rated products."""
    return listings.highest_rated_product(rated(spark, folder))


def highest_rated_product_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's last product of the 3,000 worst-rated, as the dashboard picks it."""
    return listings.highest_rated_product_compat(_listed(spark, folder))


def lowest_rated_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's worst-rated product."""
    return listings.lowest_rated_product(rated(spark, folder))


def store_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's plain mean of rounded product ratings."""
    return listings.store_mean_rating(rated(spark, folder))


def store_star_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's product count and percentage per star level."""
    return listings.store_star_histogram(rated(spark, folder))


def rating_bubble_points(spark: SparkSession, folder: str) -> DataFrame:
    """Chart points of each store's ranked products."""
    return listings.rating_bubble_points(_listed(spark, folder))


def store_brand_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Brands within each store compared by rounded ratings."""
    return listings.store_brand_ratings(rated(spark, folder))


def approx_store_rating_median(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's approximate median rounded rating."""
    return listings.approx_store_rating_median(rated(spark, folder))


def facts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned seller reviews with votes and local date labels."""
    return seller_reviews.seller_review_facts(seller_slots(spark, folder))


def seller_review_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned seller review table."""
    return facts(spark, folder)


def seller_reviews_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Seller reviews per month of the year for every store."""
    return seller_reviews.seller_reviews_by_month(facts(spark, folder))


def seller_reviews_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Seller reviews per weekday for every store."""
    return seller_reviews.seller_reviews_by_weekday(facts(spark, folder))


def seller_reviews_by_weekday_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Seller reviews per weekday with the dashboard's day-month swap."""
    return seller_reviews.seller_reviews_by_weekday(facts(spark, folder), compat=True)


def store_vote_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Seller against shipping satisfaction for every store."""
    return seller_reviews.store_vote_averages(facts(spark, folder))


def store_monthly_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Seller and shipping vote averages per store and calendar month."""
    return seller_reviews.store_monthly_votes(facts(spark, folder))


def store_comment_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words of each store's seller review comments."""
    from bazaarlens.operators import words
    slots = slots_by_page(read_table(spark, folder, SELLER_REVIEWS), STORE_SLOT, ("comment",))
    return words.top_words(words.review_tokens(slots, key=STORE_SLOT), group=["store_id"])


def store_reply_rate(spark: SparkSession, folder: str) -> DataFrame:
    """How often each store answers its seller reviews, per calendar month."""
    slots = seller_slots(spark, folder, ("creation_ms", "customer_satisfaction_response"))
    return seller_reviews.store_reply_rate(slots)


def store_review_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's seller review count of every store from a straight-line trend."""
    return seller_reviews.store_review_forecast(facts(spark, folder))


def store_product_review_report(spark: SparkSession, folder: str) -> DataFrame:
    """How buyers review the products that each store sells: its own sales, its rivals' and issues."""
    slots = distinct_slots(read_table(spark, folder, PRODUCT_REVIEWS), PRODUCT_SLOT,
                           ("rate", "comment", "seller_name"))
    return offers.store_product_review_report(read_table(spark, folder, STORE_OFFERS), slots)


def product_seller_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Seller and shipping votes of each store's products beside the products' own ratings."""
    return offers.product_seller_satisfaction(
        facts(spark, folder), read_table(spark, folder, SELLER_REVIEW_ITEMS), rated(spark, folder))


def store_headline_report(rated_rows: DataFrame, seller_rows: DataFrame) -> DataFrame:
    """The store report's headline row per store with rated products."""
    reviews = seller_rows.groupBy("store_id").agg(F.count("*").alias("_reviews"))
    return (listings.store_headline(rated_rows)
            .join(reviews, "store_id", "left")
            .select("store_id", "rated_products", "mean_rating", "lowest_id", "highest_id",
                    "star_counts",
                    F.coalesce("_reviews", F.lit(0)).cast("bigint").alias("seller_reviews")))


def store_report_tables(rated_rows: DataFrame, seller_facts: DataFrame) -> dict[str, DataFrame]:
    """All tables of the store report."""
    return {
        "store_report": store_headline_report(rated_rows, seller_facts),
        "products_by_rating": listings.products_by_rating(rated_rows),
        "store_star_histogram": listings.store_star_histogram(rated_rows),
        "rating_bubble_points": listings.rating_bubble_points(rated_rows),
        "seller_reviews_by_month": seller_reviews.seller_reviews_by_month(seller_facts),
        "seller_reviews_by_weekday": seller_reviews.seller_reviews_by_weekday(seller_facts),
        "rated_products": split_by_key(rated_rows, "store_id"),
        "seller_review_facts": split_by_key(seller_facts, "store_id"),
    }


def store_report(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of every store with rated products."""
    return store_headline_report(rated(spark, folder), seller_slots(spark, folder, ()))


# Equivalent DuckDB SQL for the store report headline, used to check it.
def _store_report_sql() -> str:
    rated_sql = listings.RATED_PRODUCTS_SQL
    return f"""
WITH rated AS ({rated_sql}),
seller_counts AS (SELECT store_id, count(*) AS n FROM
                  (SELECT DISTINCT store_id, page, pos FROM seller_reviews) GROUP BY store_id),
starred AS (SELECT *, CASE WHEN average_rating >= 1 AND average_rating <= 5
                           THEN floor(average_rating + 0.5)::INTEGER END AS star FROM rated)
SELECT store_id, count(*)::BIGINT AS rated_products,
       (sum(average_rating)::DOUBLE / count(average_rating))::DOUBLE AS mean_rating,
       arg_min(id, (average_rating, page, pos)) AS lowest_id,
       arg_max(id, (average_rating, page, pos)) AS highest_id,
       [count(*) FILTER (WHERE star = 1), count(*) FILTER (WHERE star = 2), count(*) FILTER (WHERE star = 3),
        count(*) FILTER (WHERE star = 4), count(*) FILTER (WHERE star = 5)]::BIGINT[] AS star_counts,
       coalesce(any_value(c.n), 0)::BIGINT AS seller_reviews
FROM starred LEFT JOIN seller_counts c USING (store_id)
GROUP BY store_id
"""


STORE_REPORT_SQL = _store_report_sql()
