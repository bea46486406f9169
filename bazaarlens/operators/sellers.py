"""Seller comparisons: per-product seller figures, shares, ranks and the top seller.

All operators take product review *slots* (one row per product, page and
position; see ``distinct_slots``).  Sellers compare exactly: case, blanks and
Unicode form matter, ``''`` (key missing in the feed) is a seller of its own
and a null seller belongs to no group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.ratings import share_pct
from bazaarlens.operators.common import rank_within

# Equivalent DuckDB SQL over the stored tables, used to check the jobs.
PRODUCT_SLOTS_CTE = """product_slots AS (
    SELECT DISTINCT ON (product_id, page, pos) * FROM product_reviews)"""

SELLER_STATS_SQL = f"""
WITH {PRODUCT_SLOTS_CTE}
SELECT product_id, seller_name,
       count(rate)::BIGINT AS total_reviews,
       avg(rate)::DOUBLE AS average_rating
FROM product_slots
WHERE seller_name IS NOT NULL
GROUP BY product_id, seller_name
"""

SELLER_REVIEW_SHARE_SQL = f"""
WITH stats AS ({SELLER_STATS_SQL})
SELECT product_id, seller_name, total_reviews,
       CASE WHEN sum(total_reviews) OVER (PARTITION BY product_id) = 0 THEN NULL
            ELSE 100.0 * total_reviews / sum(total_reviews) OVER (PARTITION BY product_id)
       END::DOUBLE AS share_pct
FROM stats
"""

SELLER_LEADERBOARD_SQL = f"""
WITH stats AS ({SELLER_STATS_SQL})
SELECT product_id,
       row_number() OVER (PARTITION BY product_id
                          ORDER BY average_rating DESC NULLS LAST, seller_name)::INTEGER AS rank,
       seller_name, total_reviews, average_rating
FROM stats
"""

MOST_REVIEWED_SELLER_SQL = f"""
WITH stats AS ({SELLER_STATS_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY total_reviews DESC, seller_name) AS rn
    FROM stats)
SELECT product_id, seller_name, total_reviews, average_rating FROM ranked WHERE rn = 1
"""

SELLER_MARKETPLACE_STATS_SQL = f"""
WITH {PRODUCT_SLOTS_CTE}
SELECT seller_name,
       count(DISTINCT product_id)::BIGINT AS products,
       count(rate)::BIGINT AS total_reviews,
       avg(rate)::DOUBLE AS average_rating
FROM product_slots
WHERE seller_name IS NOT NULL
GROUP BY seller_name
"""


def seller_stats(slots: DataFrame, key: str = "product_id") -> DataFrame:
    """Per (key, seller): ``total_reviews`` rated slots and their unrounded mean rate.

    A group-by with map-side partial aggregation, so a hot product is
    reduced to one partial row per seller and task before the shuffle.
    """
    return (slots.where(F.col("seller_name").isNotNull())
                 .groupBy(key, "seller_name")
                 .agg(F.count("rate").alias("total_reviews"),
                      F.avg("rate").alias("average_rating")))


def seller_review_share(stats: DataFrame, key: str = "product_id") -> DataFrame:
    """Each seller's percentage of the key's rated reviews (null when the total is 0)."""
    all_reviews = F.sum("total_reviews").over(Window.partitionBy(key))
    return stats.select(key, "seller_name", "total_reviews",
                        share_pct(F.col("total_reviews"), all_reviews).alias("share_pct"))


def seller_leaderboard(stats: DataFrame, key: str = "product_id") -> DataFrame:
    """Sellers numbered from 1 by mean rating, best first, nulls last, ties by name."""
    ranked = rank_within(stats, [key], [F.col("average_rating").desc_nulls_last(),
                                        F.col("seller_name").asc()])
    return ranked.select(key, F.col("rank").cast("int"), "seller_name",
                         "total_reviews", "average_rating")


def most_reviewed_seller(stats: DataFrame, key: str = "product_id") -> DataFrame:
    """The seller with the most rated reviews per key; ties to the smallest name.

    An aggregate (``min_by`` over ``(-count, name)``) rather than a window, so
    it combines partially before the shuffle.
    """
    best = F.min_by(F.struct("seller_name", "total_reviews", "average_rating"),
                    F.struct((-F.col("total_reviews")).alias("neg"), F.col("seller_name")))
    return (stats.groupBy(key).agg(best.alias("_best"))
                 .select(key, "_best.seller_name", "_best.total_reviews", "_best.average_rating"))


def seller_marketplace_stats(slots: DataFrame) -> DataFrame:
    """Per seller across all products: products sold, rated reviews and mean rate.

    Aggregates per (seller, product) first, so the distinct product count
    needs no separate distinct pass and a hot seller is combined map-side.
    """
    per_product = (slots.where(F.col("seller_name").isNotNull())
                        .groupBy("seller_name", "product_id")
                        .agg(F.count("rate").alias("_n"), F.sum("rate").alias("_s")))
    return (per_product.groupBy("seller_name")
                       .agg(F.count("*").alias("products"),
                            F.sum("_n").alias("total_reviews"),
                            F.sum("_s").alias("_sum"))
                       .select("seller_name", "products", "total_reviews",
                               F.try_divide(F.col("_sum").cast("double"),
                                            F.col("total_reviews").cast("double"))
                               .alias("average_rating")))


def approx_seller_reach(reviews: DataFrame, lg_size: int = 14) -> DataFrame:
    """Estimated distinct products per seller with HyperLogLog sketches.

    A sketch of a small seller holds just its products' hashes and grows up to
    2^``lg_size`` cells (about 1% error).  Copies of a slot do not change a
    distinct count, so no de-duplication pass is needed.
    """
    sketch = F.hll_sketch_agg("product_id", F.lit(lg_size))
    return (reviews.where(F.col("seller_name").isNotNull())
                   .groupBy("seller_name")
                   .agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("est_products")))


SELLER_MONTHLY_RATING_SQL = f"""
WITH {PRODUCT_SLOTS_CTE},
dated AS (
    SELECT seller_name, rate, product_id,
           date_trunc('month', CASE WHEN regexp_full_match(substr(comment_date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                    THEN try_strptime(substr(comment_date, 1, 10), '%Y-%m-%d')::DATE END)::DATE AS m
    FROM product_slots WHERE seller_name IS NOT NULL)
SELECT seller_name, m AS month_start, count(DISTINCT product_id)::BIGINT AS products,
       count(*)::BIGINT AS reviews, count(rate)::BIGINT AS rated, avg(rate)::DOUBLE AS average_rate
FROM dated WHERE m IS NOT NULL GROUP BY seller_name, m
"""


def seller_monthly_rating(slots: DataFrame) -> DataFrame:
    """Each seller's dated reviews, rated reviews and mean rate per calendar month, across products.

    Follows a competitor over time.  Aggregated per (seller, month, product)
    first, so the distinct product count needs no extra distinct pass.
    """
    from bazaarlens.functions.calendar import month_start, review_date
    dated = (slots.where(F.col("seller_name").isNotNull())
                  .withColumn("_month", month_start(review_date("comment_date")))
                  .where(F.col("_month").isNotNull()))
    per_product = dated.groupBy("seller_name", "_month", "product_id").agg(
        F.count("*").alias("_n"), F.count("rate").alias("_rated"), F.sum("rate").alias("_sum"))
    return (per_product.groupBy("seller_name", F.col("_month").alias("month_start"))
                       .agg(F.count("*").alias("products"), F.sum("_n").alias("reviews"),
                            F.sum("_rated").alias("rated"), F.sum("_sum").alias("_s"))
                       .select("seller_name", "month_start", "products", "reviews", "rated",
                               F.try_divide(F.col("_s").cast("double"), F.col("rated").cast("double"))
                               .alias("average_rate")))


PRODUCT_RATING_GAP_SQL = f"""
WITH stats AS ({SELLER_STATS_SQL})
SELECT product_id, seller_name, total_reviews, average_rating,
       max(average_rating) OVER (PARTITION BY product_id) AS best_rating,
       (average_rating - max(average_rating) OVER (PARTITION BY product_id))::DOUBLE AS gap
FROM stats
"""


def product_rating_gap(stats: DataFrame, key: str = "product_id") -> DataFrame:
    """Each seller's mean rating beside the best mean among the key's sellers, and the gap.

    ``gap`` is 0 for the best seller(s) and negative for the rest; sellers
    without rated reviews have a null gap.  ``stats`` is ``seller_stats``.
    """
    best = stats.groupBy(key).agg(F.max("average_rating").alias("best_rating"))
    return (stats.join(best, key)
                 .select(key, "seller_name", "total_reviews", "average_rating", "best_rating",
                         (F.col("average_rating") - F.col("best_rating")).alias("gap")))


SELLER_RIVALS_SQL = f"""
WITH rated AS (SELECT * FROM ({SELLER_STATS_SQL}) WHERE average_rating IS NOT NULL)
SELECT a.seller_name, b.seller_name AS rival_name, count(*)::BIGINT AS shared_products,
       count(*) FILTER (WHERE a.average_rating > b.average_rating)::BIGINT AS better_on,
       count(*) FILTER (WHERE a.average_rating < b.average_rating)::BIGINT AS worse_on
FROM rated a JOIN rated b ON a.product_id = b.product_id AND a.seller_name <> b.seller_name
GROUP BY a.seller_name, b.seller_name
"""


def seller_rivals(stats: DataFrame) -> DataFrame:
    """Sellers that share products, with the products on which either is rated higher.

    ``stats`` is ``seller_stats``, so a product counts each seller once however
    many reviews it has.  Each pair is matched and counted in name order and
    then shown from both sides, which halves the join.
    """
    rated = stats.where(F.col("average_rating").isNotNull())
    first = rated.select("product_id", F.col("seller_name").alias("a"), F.col("average_rating").alias("_a"))
    second = rated.select("product_id", F.col("seller_name").alias("b"), F.col("average_rating").alias("_b"))
    pairs = (first.join(second, "product_id").where(F.col("a") < F.col("b"))
                  .groupBy("a", "b")
                  .agg(F.count("*").alias("shared"), F.count_if(F.col("_a") > F.col("_b")).alias("a_better"),
                       F.count_if(F.col("_a") < F.col("_b")).alias("b_better")))

    def side(seller: str, rival: str, better: str, worse: str):
        return F.struct(F.col(seller).alias("seller_name"), F.col(rival).alias("rival_name"),
                        F.col("shared").alias("shared_products"), F.col(better).alias("better_on"),
                        F.col(worse).alias("worse_on"))

    return pairs.select(F.inline(F.array(side("a", "b", "a_better", "b_better"),
                                         side("b", "a", "b_better", "a_better"))))
