"""Bounded-memory estimates against exact answers on the stored tables."""

import math

from pyspark.sql import functions as F

from bazaarlens.plans import products, stores, words


def test_seller_reach_within_bounds(spark, sf001):
    est = products.approx_seller_reach(spark, sf001)
    exact = products.seller_marketplace_stats(spark, sf001).select("seller_name", "products")
    rows = est.join(exact, "seller_name", "full").collect()
    assert rows and all(r.est_products is not None and r.products is not None for r in rows)
    errors = [abs(r.est_products - r.products) / r.products for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_store_median_rank_within_one_percent(spark, sf001):
    rated = stores.rated(spark, sf001)
    est = {r.store_id: (r.n, r.est_median) for r in stores.approx_store_rating_median(spark, sf001).collect()}
    values = {}
    for r in rated.select("store_id", F.col("average_rating").cast("double").alias("r")).collect():
        values.setdefault(r.store_id, []).append(r.r)
    assert set(est) == set(values)
    for store, vals in values.items():
        vals.sort()
        n, m = est[store]
        assert n == len(vals)
        target = math.ceil(n / 2)
        slack = max(1, 0.01 * n)
        positions = [i + 1 for i, v in enumerate(vals) if v == m]
        assert positions and min(abs(p - target) for p in positions) <= slack


def test_heavy_hitters_meet_the_share_bands(spark, sf001):
    exact = words.word_counts(spark, sf001).groupBy("word").agg(F.sum("occurrences").alias("n")).collect()
    total = sum(r.n for r in exact)
    truth = {r.word: r.n for r in exact}
    est = {r.word: r.est_occurrences for r in words.approx_marketplace_top_words(spark, sf001).collect()}
    for w, n in truth.items():
        if n >= 0.006 * total:
            assert w in est
    for w, e in est.items():
        assert truth[w] >= 0.004 * total
        assert abs(e - truth[w]) <= 0.001 * total


def test_heavy_hitters_of_a_small_sketch_stay_within_bound(spark):
    from bazaarlens.operators.words import approx_heavy_hitters
    # Skewed made-up word stream: a few frequent words and a long tail.
    data = [("w0",)] * 3000 + [("w1",)] * 2000 + [("w2",)] * 1000 + [(f"t{i}",) for i in range(4000)]
    tokens = spark.createDataFrame(data, "word string").repartition(4)
    est = {r.word: r.est_occurrences for r in approx_heavy_hitters(tokens, tracked=500, share=0.05).collect()}
    n = len(data)
    assert set(est) == {"w0", "w1", "w2"}
    for w, true in (("w0", 3000), ("w1", 2000), ("w2", 1000)):
        assert true <= est[w] <= true + 3.5 * n / 500
