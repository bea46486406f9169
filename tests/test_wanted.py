"""Only wanted rows are shuffled: reviews of requested products, and the worst-rated products of a store."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaarlens.operators import listings, wanted
from bazaarlens.operators.common import PRODUCT_SLOT
from helpers import shuffled_rows

REQ = ("request_id long, user_email string, product_id string, sellers array<string>, "
       "rates array<string>, sort string, requested_at timestamp")


def many_reviews(spark, n=4000):
    """Made-up reviews of 400 products, each slot twice."""
    rows = spark.range(n).select(
        F.concat(F.lit("p"), F.col("id") % 400).alias("product_id"), (F.col("id") / 400).cast("int").alias("page"), F.lit(0).alias("pos"),
        F.lit("S").alias("seller_name"), (F.col("id") % 5 + 1).cast("int").alias("rate"), F.lit("2024-01-05").alias("comment_date"),
        F.lit("iyi").alias("comment"))
    return rows.union(rows)


def test_many_keys_share_a_table_of_bits(spark, monkeypatch):
    monkeypatch.setattr(wanted, "BROADCAST_KEYS", 100)
    rows = spark.range(40000).select(F.col("id").alias("a"), (F.col("id") % 7).alias("b"), F.lit("text").alias("c"))
    keys = rows.where("a % 10 = 3")
    kept = wanted.keep_wanted(rows, keys, ["a", "b"])
    assert kept.columns == ["a", "b", "c"]
    assert kept.where("a % 10 = 3").count() == 4000 and kept.count() < 4050


def listings_of_stores(spark):
    """Made-up listings: one store with 3,000 products, many equally rated, one with 8, one without ratings rounded."""
    rows = spark.range(3008).select(
        F.when(F.col("id") < 3000, "big").otherwise("small").alias("store_id"), (F.col("id") / 20).cast("int").alias("page"), (F.col("id") % 20).cast("int").alias("pos"),
        F.col("id"), F.lit("b").alias("brand"), F.concat(F.lit("t"), "id").alias("title"), F.lit(1.0).alias("current"), F.lit(5).cast("long").alias("total_rating"),
        F.when(F.col("id") % 100 != 0, (F.col("id") % 4 + 1) / 2).cast("decimal(3,2)").alias("average_rating"), F.lit("l").alias("link"))
    return rows.union(rows.where("id % 3 = 0"))


@pytest.mark.parametrize("limit", [1, 30, 750, 751, 2965, 2999, 3000, 5000])
def test_worst_rated_products_are_selected_before_the_shuffle(spark, limit):
    rated = listings_of_stores(spark)
    ranked = listings.products_by_rating(rated, limit)
    order = Window.partitionBy("store_id").orderBy(F.col("average_rating").asc_nulls_last(), "page", "pos")
    plain = rated.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    assert sorted(map(tuple, ranked.select("store_id", "rank", "id").collect())) == sorted(map(tuple, plain.select("store_id", "rank", "id").collect()))
    # a page has 20 slots, and every row may be written twice, once for copies and once for the ranks
    assert shuffled_rows(ranked) <= 4 * (min(limit, 3000) + 20 + 8)
