"""Properties over generated review rows (Hypothesis)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bazaarlens.operators import listings, reviews, sellers
from bazaarlens.operators.common import distinct_slots
from helpers import LISTING_SCHEMA, REVIEW_SCHEMA

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

review_rows = st.lists(st.tuples(
    st.sampled_from(["p1", "p2", "p3"]), st.integers(0, 3), st.integers(0, 5),
    st.one_of(st.none(), st.integers(1, 5)),
    st.sampled_from(["A", "B", "", None, "a", "A "]),
    st.sampled_from(["2023-01-02", "2024-12-31T23:59:59+03:00", "", None, "01.02.2023"]),
), min_size=1, max_size=40)


def _reviews(spark, rows):
    data = [(i, p, page, pos, d, r, "güzel ürün", s) for i, (p, page, pos, r, s, d) in enumerate(rows)]
    return distinct_slots(spark.createDataFrame(data, REVIEW_SCHEMA))


@SETTINGS
@given(review_rows)
def test_shares_sum_to_hundred(spark, rows):
    stats = sellers.seller_stats(_reviews(spark, rows))
    sums = sellers.seller_review_share(stats).groupBy("product_id").agg(
        F.sum("share_pct").alias("s"), F.sum("total_reviews").alias("n")).collect()
    for r in sums:
        assert (r.n == 0 and r.s is None) or abs(r.s - 100.0) < 1e-9


@SETTINGS
@given(review_rows)
def test_rating_percentages_sum_to_hundred(spark, rows):
    dist = reviews.rating_distribution(_reviews(spark, rows))
    for r in dist.groupBy("product_id").agg(F.sum("pct").alias("s")).collect():
        assert abs(r.s - 100.0) < 1e-9


@SETTINGS
@given(review_rows, st.integers(1, 7))
def test_repartitioning_changes_no_result(spark, rows, parts):
    slots = _reviews(spark, rows)
    a = sellers.seller_leaderboard(sellers.seller_stats(slots)).collect()
    b = sellers.seller_leaderboard(sellers.seller_stats(slots.repartition(parts))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    ta = reviews.tail_reviews(slots, n=3).select("product_id", "tail_rank", "page", "pos").collect()
    tb = reviews.tail_reviews(slots.repartition(parts), n=3).select("product_id", "tail_rank", "page", "pos").collect()
    assert sorted(map(tuple, ta)) == sorted(map(tuple, tb))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(0, 6, allow_nan=False)), min_size=1, max_size=30))
def test_histogram_counts_add_up(spark, averages):
    rows = [("s1", 0, i, i, "b", "t", "/x", None, None if a is None else (5, a)) for i, a in enumerate(averages)]
    rated = listings.rated_products(spark.createDataFrame(rows, LISTING_SCHEMA))
    hist = listings.store_star_histogram(rated).collect()
    n = rated.count()
    if n == 0:
        assert hist == []
        return
    outside = rated.where((F.col("average_rating") < 1) | (F.col("average_rating") > 5)).count()
    assert len(hist) == 5
    assert sum(r.product_count for r in hist) + outside == n
