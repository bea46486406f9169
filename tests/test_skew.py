"""A product holding a third of all rows: bounded rounds give the exact answer."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaarlens.operators import reviews, words
from bazaarlens.operators.common import distinct_slots, top_k_per_group

VOCABULARY = ["kargo", "güzel", "iade", "kumaş", "hızlı", "geç", "renk", "beden", "kalite", "fiyat",
              "paket", "sağlam", "yırtık", "küçük", "büyük"]


def _skewed_reviews(spark, n=60000):
    # Made-up reviews: product p0 holds a third of all rows, the rest spread over 200 products.
    ids = spark.range(n).withColumnRenamed("id", "i")
    vocab = F.array(*[F.lit(w) for w in VOCABULARY])
    word = lambda k: F.get(vocab, F.pmod(F.xxhash64("i", F.lit(k)), F.lit(len(VOCABULARY))).cast("int"))
    rows = ids.select(
        F.when(F.col("i") % 3 == 0, F.lit("p0")).otherwise(F.concat(F.lit("p"), (F.col("i") % 200 + 1).cast("string")))
        .alias("product_id"),
        (F.col("i") / 97).cast("int").alias("page"), (F.col("i") % 97).cast("int").alias("pos"),
        F.col("i").alias("review_id"), F.lit("2023-05-01").alias("comment_date"),
        (F.col("i") % 5 + 1).cast("int").alias("rate"),
        F.concat_ws(" ", word(1), word(2), word(3)).alias("comment"),
        F.lit("S").alias("seller_name"))
    return rows.unionByName(rows.where(F.col("i") % 50 == 0)).repartition(16)


def test_tail_of_hot_product_matches_a_plain_window(spark):
    slots = distinct_slots(_skewed_reviews(spark))
    got = reviews.tail_reviews(slots, n=70).select("product_id", "tail_rank", "page", "pos")
    w = Window.partitionBy("product_id").orderBy(F.col("page").desc(), F.col("pos").desc())
    want = (slots.withColumn("tail_rank", F.row_number().over(w)).where("tail_rank <= 70")
                 .select("product_id", "tail_rank", "page", "pos"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_large_k_on_hot_group_matches_a_plain_window(spark):
    slots = distinct_slots(_skewed_reviews(spark))
    order = [F.col("rate").asc(), F.col("page").asc(), F.col("pos").asc()]
    got = top_k_per_group(slots, ["product_id"], order, 3000, spread_by=["page", "pos"])
    w = Window.partitionBy("product_id").orderBy(*order)
    want = slots.withColumn("rank", F.row_number().over(w)).where("rank <= 3000")
    cols = ["product_id", "rank", "page", "pos"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_top_words_of_hot_product_match_brute_force(spark):
    slots = distinct_slots(_skewed_reviews(spark))
    tokens = words.review_tokens(slots)
    got = words.top_words(tokens).where("product_id = 'p0'").orderBy("rank").collect()
    counts = {}
    first = {}
    for r in tokens.where("product_id = 'p0'").collect():
        counts[r.word] = counts.get(r.word, 0) + 1
        key = (r.page, r.pos, r.token_pos)
        first[r.word] = min(first.get(r.word, key), key)
    want = sorted(counts, key=lambda w: (-counts[w], first[w]))[:10]
    assert [r.word for r in got] == want
    assert [r.occurrences for r in got] == [counts[w] for w in want]
