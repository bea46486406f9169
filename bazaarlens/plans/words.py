"""Review text jobs: tokens, word counts, top words, prompts and summaries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.operators import reviews, summaries, words
from bazaarlens.operators.common import PRODUCT_SLOT, slots_by_page
from bazaarlens.plans.products import TEXT_COLUMNS, product_slots
from bazaarlens.session import stage
from bazaarlens.sources import feeds
from bazaarlens.sources.tables import FEED_PAGES, PRODUCT_REVIEWS, read_table


def _comments(spark: SparkSession, folder: str) -> DataFrame:
    """One row per review slot with its comment and rating, dealt out for counting words."""
    return slots_by_page(read_table(spark, folder, PRODUCT_REVIEWS), PRODUCT_SLOT, TEXT_COLUMNS)


def review_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept word of every review with its position."""
    return words.review_tokens(_comments(spark, folder))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word in each product's reviews."""
    return words.word_counts(words.review_tokens(_comments(spark, folder)))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words of every product."""
    return words.top_words(words.review_tokens(_comments(spark, folder)))


def tail_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words of every product's last 70 reviews (longer filler list)."""
    tail = reviews.tail_reviews(product_slots(spark, folder, TEXT_COLUMNS))
    return words.top_words(words.tail_tokens(tail), bounded=True)


def summary_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """The summariser prompt of every product."""
    return reviews.summary_prompts(reviews.tail_reviews(product_slots(spark, folder, TEXT_COLUMNS)))


def issues_needing_action(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent words of every product's one- and two-star reviews."""
    low = _comments(spark, folder).where(F.col("rate").isin(1, 2))
    counts = low.groupBy("product_id").agg(F.count("*").alias("low_reviews"))
    top = words.top_words(words.review_tokens(low))
    return top.join(counts, "product_id").select("product_id", "rank", "word", "occurrences",
                                                 "low_reviews")


def top_words_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words per product and star rating."""
    rated = _comments(spark, folder).where(F.col("rate").isNotNull())
    tokens = words.review_tokens(rated, carry=["rate"])
    return words.top_words(tokens, group=["product_id", "rate"])


def marketplace_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent words of the whole marketplace."""
    return words.marketplace_top_words(words.review_tokens(_comments(spark, folder)))


def approx_marketplace_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter words of the whole marketplace from bounded per-task sketches."""
    return words.approx_heavy_hitters(words.review_tokens(_comments(spark, folder)))


def summarize_reviews(spark: SparkSession, folder: str,
                      summarizer: Callable[[str], str] | None = None,
                      store: str | None = None) -> DataFrame:
    """One summary per product from its prompt, answered once and kept for reuse."""
    prompts = reviews.summary_prompts(reviews.tail_reviews(product_slots(spark, folder, TEXT_COLUMNS)))
    return summaries.summarize_reviews(spark, prompts, summarizer or summaries.central_sentence,
                                       store=store)


def refresh_review_summaries(spark: SparkSession, folder: str,
                             summarizer: Callable[[str], str] | None = None,
                             store: str | None = None) -> DataFrame:
    """After a new crawl: every product's summary, asked for again only where its last reviews changed.

    Re-crawled products are replaced whole, so only their prompts are built
    anew.  ``changed`` is true where that gives another prompt than the stored
    reviews do.  The other products' answers are found in ``store``, unless
    they are missing there or failed.
    """
    crawled = stage(feeds.read_product_reviews(read_table(spark, folder, FEED_PAGES)), spark, "crawled_reviews")
    before = stage(reviews.summary_prompts(reviews.tail_reviews(product_slots(spark, folder, TEXT_COLUMNS))), spark, "stored_prompts")
    after = reviews.summary_prompts(reviews.tail_reviews(crawled))
    prompts = before.select("product_id", F.col("prompt").alias("old")).join(
        after.select("product_id", F.col("prompt").alias("new")), "product_id", "full")
    prompts = stage(prompts.select("product_id", F.coalesce("new", "old").alias("prompt"),
                                   (F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))).alias("changed")), spark, "refreshed_prompts")
    answers = summaries.summarize_reviews(spark, prompts, summarizer or summaries.central_sentence, store=store)
    return prompts.select("product_id", "changed").join(answers, "product_id")
