"""Product review jobs: each reads a folder of tables and returns one result.

Every job starts from the slots of ``product_reviews`` (copies of a slot
count once) and composes operators; Catalyst prunes the scan to the columns
each job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.operators import quality, reviews, sellers, words
from bazaarlens.operators.common import PRODUCT_SLOT, distinct_slots, ranked_list
from bazaarlens.session import stage
from bazaarlens.sources.storage import split_by_key
from bazaarlens.sources.tables import PRODUCT_REVIEWS, read_table


# Columns each kind of job carries past the slot de-duplication.
SELLER_COLUMNS = ("rate", "seller_name")
DATE_COLUMNS = ("comment_date", "rate")
TEXT_COLUMNS = ("comment", "rate")
TAIL_COLUMNS = ("review_id", "rate", "comment", "seller_name")
ALL_COLUMNS = ("review_id", "comment_date", "rate", "comment", "seller_name")


def product_slots(spark: SparkSession, folder: str,
                  columns: tuple[str, ...] = ALL_COLUMNS) -> DataFrame:
    """One row per (product, page, position) of the stored review table, with ``columns``."""
    return distinct_slots(read_table(spark, folder, PRODUCT_REVIEWS), PRODUCT_SLOT, columns)


def seller_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rated reviews and mean rating of every seller of every product."""
    return sellers.seller_stats(product_slots(spark, folder, SELLER_COLUMNS))


def seller_review_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each seller's percentage of its product's rated reviews."""
    return sellers.seller_review_share(sellers.seller_stats(product_slots(spark, folder, SELLER_COLUMNS)))


def seller_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers of every product ranked by mean rating, best first."""
    return sellers.seller_leaderboard(sellers.seller_stats(product_slots(spark, folder, SELLER_COLUMNS)))


def most_reviewed_seller(spark: SparkSession, folder: str) -> DataFrame:
    """The seller with the most rated reviews of every product."""
    return sellers.most_reviewed_seller(sellers.seller_stats(product_slots(spark, folder, SELLER_COLUMNS)))


def seller_marketplace_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every seller across the marketplace: products, rated reviews, mean rating."""
    return sellers.seller_marketplace_stats(product_slots(spark, folder, SELLER_COLUMNS))


def approx_seller_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of products of every seller, from bounded sketches."""
    return sellers.approx_seller_reach(read_table(spark, folder, PRODUCT_REVIEWS))


def product_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Every seller's mean rating against the best seller of the same product."""
    return sellers.product_rating_gap(sellers.seller_stats(product_slots(spark, folder, SELLER_COLUMNS)))


def seller_rivals(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers that share products, and on how many each is rated higher."""
    return sellers.seller_rivals(sellers.seller_stats(product_slots(spark, folder, SELLER_COLUMNS)))


def seller_monthly_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Every seller's mean star rating per calendar month across its products."""
    return sellers.seller_monthly_rating(product_slots(spark, folder, DATE_COLUMNS + ("seller_name",)))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percentage of reviews per star rating of every product."""
    return reviews.rating_distribution(product_slots(spark, folder, ("rate",)))


def product_reviews_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per month of the year of every product, years pooled."""
    return reviews.reviews_by_month(product_slots(spark, folder, DATE_COLUMNS))


def monthly_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled calendar-month review counts of every product."""
    return reviews.monthly_review_counts(product_slots(spark, folder, DATE_COLUMNS))


def review_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's review count of every product from a straight-line trend."""
    return reviews.review_count_forecast(reviews.monthly_review_counts(product_slots(spark, folder, DATE_COLUMNS)))


def monthly_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean star rating of every product per calendar month."""
    return reviews.monthly_rating_trend(product_slots(spark, folder, DATE_COLUMNS))


def tail_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The last 70 reviews of every product in feed order."""
    tail = reviews.tail_reviews(product_slots(spark, folder, TAIL_COLUMNS))
    return tail.select("product_id", "tail_rank", "page", "pos", "review_id", "rate",
                       "comment", "seller_name")


def repeated_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated slots and reviews shown at several slots, per product."""
    return quality.repeated_reviews(read_table(spark, folder, PRODUCT_REVIEWS))


def review_field_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Review slots with an unusable date, rating, seller or comment."""
    return quality.review_field_issues(product_slots(spark, folder))


def product_report_tables(slots: DataFrame) -> dict[str, DataFrame]:
    """All tables of the product report from one set of review slots.

    Seller figures and top words feed several tables, so each is computed once and staged.
    """
    spark = slots.sparkSession
    stats = stage(sellers.seller_stats(slots), spark, "seller-stats")
    top = stage(words.top_words(words.review_tokens(slots)), spark, "top-words")
    headline = (slots.groupBy("product_id")
                     .agg(F.count("*").alias("review_count"),
                          F.count("rate").alias("rated_count"),
                          F.avg("rate").alias("average_rate")))
    seller_counts = stats.groupBy("product_id").agg(F.count("*").alias("seller_count"))
    best = sellers.most_reviewed_seller(stats).select(
        "product_id", F.col("seller_name").alias("most_reviewed_seller"))
    word_lists = ranked_list(top, ["product_id"], "rank", "word", "top_words")
    report = (headline.join(seller_counts, "product_id", "left")
                      .join(best, "product_id", "left")
                      .join(word_lists, "product_id", "left")
                      .select("product_id", "review_count", "rated_count", "average_rate",
                              F.coalesce("seller_count", F.lit(0)).cast("bigint").alias("seller_count"),
                              "most_reviewed_seller",
                              F.coalesce("top_words", F.array().cast("array<string>"))
                              .alias("top_words")))
    return {
        "product_report": report,
        "seller_stats": stats.orderBy("product_id", "seller_name"),
        "rating_distribution": reviews.rating_distribution(slots),
        "product_reviews_by_month": reviews.reviews_by_month(slots),
        "top_words": top,
        "seller_review_share": sellers.seller_review_share(stats),
        "review_table": split_by_key(reviews.review_table(slots), "product_id"),
        "review_field_issues": split_by_key(quality.review_field_issues(slots), "product_id"),
    }


def product_report(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of every product: counts, mean, sellers, top seller, top words.

    The review table is read and de-duplicated once: the slots are staged in
    the shared folder and every branch scans only its columns of them.
    """
    slots = stage(product_slots(spark, folder), spark, "product_slots")
    return product_report_tables(slots)["product_report"]


# Equivalent DuckDB SQL for the report headline, used to check it.
def _product_report_sql() -> str:
    from bazaarlens.operators.words import TOP_WORDS_SQL
    top = TOP_WORDS_SQL.replace("WITH product_slots AS", "WITH product_slots_w AS", 1) \
                       .replace("FROM product_slots", "FROM product_slots_w")
    return f"""
WITH product_slots AS (SELECT DISTINCT ON (product_id, page, pos) * FROM product_reviews),
stats AS (SELECT product_id, seller_name, count(rate) AS total_reviews FROM product_slots
          WHERE seller_name IS NOT NULL GROUP BY ALL),
top_seller AS (SELECT product_id, count(*) AS seller_count,
                      arg_min(seller_name, (-total_reviews, seller_name)) AS most_reviewed_seller
               FROM stats GROUP BY product_id),
words AS (SELECT product_id, list(word ORDER BY rank) AS top_words FROM ({top}) GROUP BY product_id)
SELECT p.product_id, count(*)::BIGINT AS review_count, count(rate)::BIGINT AS rated_count,
       avg(rate)::DOUBLE AS average_rate,
       coalesce(any_value(t.seller_count), 0)::BIGINT AS seller_count,
       any_value(t.most_reviewed_seller) AS most_reviewed_seller,
       coalesce(any_value(w.top_words), []::VARCHAR[]) AS top_words
FROM product_slots p LEFT JOIN top_seller t USING (product_id) LEFT JOIN words w USING (product_id)
GROUP BY p.product_id
"""


PRODUCT_REPORT_SQL = _product_report_sql()
