"""Store listings: rated products, rankings, store means, star histograms, brands.

``rated_products`` takes store listing slots (one row per store, page and
position); the other operators take its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.ratings import percent_label, round_rating, share_pct, star_bucket
from bazaarlens.functions.urls import SITE_ORIGIN, absolute_link
from bazaarlens.operators.common import rank_within
from bazaarlens.session import stage

# The store report's product table holds the worst-rated products, this many.
RANKED_LIMIT = 3000

# Rated products need strictly more ratings than this.
MIN_RATINGS = 1

STORE_SLOTS_CTE = """store_slots AS (
    SELECT DISTINCT ON (store_id, page, pos) * FROM store_products)"""

RATED_PRODUCTS_SQL = f"""
WITH {STORE_SLOTS_CTE}
SELECT store_id, page, pos, id, brand, title, price.current AS current,
       rating.total AS total_rating,
       printf('%.2f', rating.average)::DECIMAL(3,2) AS average_rating,
       '{SITE_ORIGIN}' || link AS link
FROM store_slots
WHERE rating IS NOT NULL AND rating.total IS NOT NULL AND rating.average IS NOT NULL
  AND rating.total > {MIN_RATINGS}
"""

PRODUCTS_BY_RATING_SQL = f"""
WITH rated AS ({RATED_PRODUCTS_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY average_rating, page, pos) AS rank
           FROM rated)
SELECT store_id, rank::INTEGER AS rank, page, pos, id, title, average_rating, total_rating
FROM ranked WHERE rank <= {RANKED_LIMIT}
"""

HIGHEST_RATED_PRODUCT_SQL = f"""
WITH rated AS ({RATED_PRODUCTS_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id
                                        ORDER BY average_rating DESC, page DESC, pos DESC) AS rn
           FROM rated)
SELECT store_id, page, pos, id, title, average_rating FROM ranked WHERE rn = 1
"""

LOWEST_RATED_PRODUCT_SQL = f"""
WITH rated AS ({RATED_PRODUCTS_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY average_rating, page, pos) AS rn
           FROM rated)
SELECT store_id, page, pos, id, title, average_rating FROM ranked WHERE rn = 1
"""

HIGHEST_RATED_PRODUCT_COMPAT_SQL = f"""
WITH ranked AS (
    SELECT r.*, row_number() OVER (PARTITION BY store_id ORDER BY average_rating, page, pos) AS rnk
    FROM ({RATED_PRODUCTS_SQL}) r),
capped AS (SELECT * FROM ranked WHERE rnk <= {RANKED_LIMIT}),
last AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY rnk DESC) AS rn FROM capped)
SELECT store_id, page, pos, id, title, average_rating FROM last WHERE rn = 1
"""

STORE_MEAN_RATING_SQL = f"""
WITH rated AS ({RATED_PRODUCTS_SQL})
SELECT store_id, count(*)::BIGINT AS rated_products,
       (sum(average_rating)::DOUBLE / count(average_rating))::DOUBLE AS mean_rating
FROM rated GROUP BY store_id
"""

STORE_STAR_HISTOGRAM_SQL = f"""
WITH rated AS ({RATED_PRODUCTS_SQL}),
starred AS (SELECT store_id,
                   CASE WHEN average_rating >= 1 AND average_rating <= 5
                        THEN floor(average_rating + 0.5)::INTEGER END AS star FROM rated),
totals AS (SELECT store_id, count(*) AS n FROM starred GROUP BY store_id),
grid AS (SELECT store_id, n, unnest([1, 2, 3, 4, 5]) AS star FROM totals),
counts AS (SELECT store_id, star, count(*) AS c FROM starred WHERE star IS NOT NULL GROUP BY ALL)
SELECT g.store_id, g.star::INTEGER AS star, coalesce(c.c, 0)::BIGINT AS product_count,
       (100.0 * coalesce(c.c, 0) / g.n)::DOUBLE AS pct,
       '(' || printf('%.1f', 100.0 * coalesce(c.c, 0) / g.n) || '%)' AS pct_label
FROM grid g LEFT JOIN counts c USING (store_id, star)
"""

RATING_BUBBLE_POINTS_SQL = f"""
WITH rated AS ({RATED_PRODUCTS_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY average_rating, page, pos) AS rank
           FROM rated)
SELECT store_id, rank::INTEGER AS rank, average_rating, total_rating, brand, title, current
FROM ranked WHERE rank <= {RANKED_LIMIT}
"""

STORE_BRAND_RATINGS_SQL = f"""
WITH rated AS ({RATED_PRODUCTS_SQL})
SELECT store_id, brand, count(*)::BIGINT AS rated_products,
       (sum(average_rating)::DOUBLE / count(average_rating))::DOUBLE AS mean_rating,
       min(average_rating) AS min_rating, max(average_rating) AS max_rating
FROM rated GROUP BY store_id, brand
"""


def rated_products(store_slots: DataFrame, base_url: str = SITE_ORIGIN,
                   more_than: int = MIN_RATINGS) -> DataFrame:
    """Listed products with a complete rating and more than ``more_than`` ratings.

    The rating is rounded to two decimals (``round_rating``) and the link is
    made absolute.  A product listed at two slots gives two rows.
    """
    rating = F.col("rating")
    return (store_slots
            .where(rating.isNotNull() & rating["total"].isNotNull()
                   & rating["average"].isNotNull() & (rating["total"] > more_than))
            .select("store_id", "page", "pos", "id", "brand", "title",
                    F.col("price.current").alias("current"),
                    rating["total"].alias("total_rating"),
                    round_rating(rating["average"]).alias("average_rating"),
                    absolute_link("link", base_url).alias("link")))


def _worst_first():
    return [F.col("average_rating").asc_nulls_last(), F.col("page").asc(), F.col("pos").asc()]


def worst_rated(rated: DataFrame, limit: int = RANKED_LIMIT) -> DataFrame:
    """Rows of each store among its ``limit`` worst-rated ones, and at most a feed page more; copies of a slot once.

    Counts per rating tell up to which rating a store's rows are needed, and
    counts per page how many pages of those with that very rating.  These
    cut-offs, of stores with more than ``limit`` rows only, are written first.
    Spark then knows their size and broadcasts them if it can, so that whole
    rows are filtered where they are read and only the needed ones shuffled.
    """
    slots = rated.select("store_id", "page", "pos", "average_rating").distinct()
    by_rating = Window.partitionBy("store_id").orderBy(F.col("average_rating").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    upto, n = F.col("_upto"), F.col("_n")
    last = (slots.groupBy("store_id", "average_rating").agg(F.count("*").alias("_n")).withColumn("_upto", F.sum("_n").over(by_rating))
            .where((upto > limit) & (upto - n < limit)).select(F.col("store_id").alias("_store"), F.col("average_rating").alias("_rating"), (limit - upto + n).alias("_left")))
    by_page = Window.partitionBy("_store").orderBy("page").rowsBetween(Window.unboundedPreceding, 0)
    same = (F.col("store_id") == F.col("_store")) & F.col("average_rating").eqNullSafe(F.col("_rating"))
    cuts = (slots.join(last, same).groupBy("_store", "_rating", "_left", "page").agg(F.count("*").alias("_n")).withColumn("_upto", F.sum("_n").over(by_page))
            .where((upto >= F.col("_left")) & (upto - n < F.col("_left"))).select(F.col("_store").alias("store_id"), "_rating", F.col("page").alias("_page")))
    cuts = stage(cuts, rated.sparkSession, "worst-rated-cuts")
    rating, cut = F.col("average_rating"), F.col("_rating")
    needed = F.col("_page").isNull() | (rating < cut) | (cut.isNull() & rating.isNotNull()) | (rating.eqNullSafe(cut) & (F.col("page") <= F.col("_page")))
    return rated.join(cuts, "store_id", "left").where(needed).drop("_rating", "_page").distinct()


def ranked_products(rated: DataFrame, limit: int = RANKED_LIMIT) -> DataFrame:
    """Rated rows with their worst-first ``rank`` per store, the first ``limit`` only."""
    return rank_within(worst_rated(rated, limit), ["store_id"], _worst_first()).where(F.col("rank") <= limit)


def products_by_rating(rated: DataFrame, limit: int = RANKED_LIMIT) -> DataFrame:
    """Each store's worst-rated products first, ties by feed slot, the first ``limit``."""
    return ranked_products(rated, limit).select(
        "store_id", F.col("rank").cast("int"), "page", "pos", "id", "title",
        "average_rating", "total_rating")


def all_products_by_rating(rated: DataFrame) -> DataFrame:
    """Every rated row with its worst-first ``rank`` in the store, without a limit.

    A rank is the number of rows with a lower rating plus the place among those
    with the same one.  Ratings have two decimals, so a store has a few hundred
    at most, and no task sorts all products of a large store.
    """
    counts = rated.groupBy("store_id", "average_rating").agg(F.count("*").alias("_n"))
    lower = Window.partitionBy("store_id").orderBy("average_rating").rowsBetween(Window.unboundedPreceding, -1)
    below = counts.select("store_id", "average_rating",
                          F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_below"))
    same = Window.partitionBy("store_id", "average_rating").orderBy("page", "pos")
    return (rated.withColumn("_place", F.row_number().over(same))
                 .join(below, ["store_id", "average_rating"])
                 .select("store_id", (F.col("_below") + F.col("_place")).cast("int").alias("rank"),
                         "page", "pos", "id", "brand", "title", "current", "total_rating",
                         "average_rating", "link"))


def rating_bubble_points(rated: DataFrame, limit: int = RANKED_LIMIT) -> DataFrame:
    """Chart points of the ranked products: rating, rating count, brand, title, price."""
    return ranked_products(rated, limit).select(
        "store_id", F.col("rank").cast("int"), "average_rating", "total_rating",
        "brand", "title", "current")


_PICKED = ("page", "pos", "id", "title", "average_rating")


def highest_rated_product(rated: DataFrame) -> DataFrame:
    """The last row of the worst-first order over all rated rows (ties to the latest slot)."""
    best = F.max_by(F.struct(*_PICKED), F.struct("average_rating", "page", "pos"))
    return rated.groupBy("store_id").agg(best.alias("_p")).select("store_id", *[f"_p.{c}" for c in _PICKED])


def lowest_rated_product(rated: DataFrame) -> DataFrame:
    """The first row of the worst-first order (ties to the earliest slot)."""
    worst = F.min_by(F.struct(*_PICKED), F.struct("average_rating", "page", "pos"))
    return rated.groupBy("store_id").agg(worst.alias("_p")).select("store_id", *[f"_p.{c}" for c in _PICKED])


def highest_rated_product_compat(rated: DataFrame, limit: int = RANKED_LIMIT) -> DataFrame:
    """The dashboard's pick: the last of the ``limit`` worst-rated rows of each store."""
    ranked = ranked_products(rated, limit)
    last = F.max_by(F.struct(*_PICKED), F.col("rank"))
    return ranked.groupBy("store_id").agg(last.alias("_p")).select("store_id", *[f"_p.{c}" for c in _PICKED])


def _decimal_mean(c: str):
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def store_mean_rating(rated: DataFrame) -> DataFrame:
    """Rated rows per store and the plain mean of their two-decimal ratings.

    The decimals are summed exactly and divided once, so nothing is rounded
    again and rating counts do not weigh.
    """
    return rated.groupBy("store_id").agg(F.count("*").alias("rated_products"),
                                         _decimal_mean("average_rating").alias("mean_rating"))


def store_star_histogram(rated: DataFrame) -> DataFrame:
    """Five rows per store: products per star level, their percentage and its label.

    Percentages divide by all rated rows, those outside 1 to 5 included.
    """
    star = star_bucket("average_rating")
    counts = rated.groupBy("store_id").agg(
        F.count("*").alias("_all"),
        F.array(*[F.struct(F.lit(s).alias("star"), F.count_if(star == s).alias("product_count"))
                  for s in range(1, 6)]).alias("_stars"))
    rows = counts.select("store_id", "_all", F.explode("_stars").alias("_s"))
    pct = share_pct(F.col("_s.product_count"), F.col("_all"))
    return rows.select("store_id", F.col("_s.star").cast("int").alias("star"),
                       F.col("_s.product_count").alias("product_count"),
                       pct.alias("pct"), percent_label(pct).alias("pct_label"))


def store_brand_ratings(rated: DataFrame) -> DataFrame:
    """Per store and brand (null brand its own group): count, mean, min and max rating."""
    return rated.groupBy("store_id", "brand").agg(
        F.count("*").alias("rated_products"),
        _decimal_mean("average_rating").alias("mean_rating"),
        F.min("average_rating").alias("min_rating"),
        F.max("average_rating").alias("max_rating"))


def approx_store_rating_median(rated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact row count and an approximate median rating per store.

    ``percentile_approx`` keeps a bounded quantile summary per store and
    returns a value that occurs in the data, within ``n / accuracy`` ranks of
    the middle one.
    """
    return rated.groupBy("store_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx("average_rating", 0.5, accuracy).cast("double").alias("est_median"))


def store_headline(rated: DataFrame) -> DataFrame:
    """Rated count, plain mean, lowest and highest product id and the five star counts per store.

    One aggregation over the rated rows (partial per task, then per store), so
    the headline needs a single scan and shuffle rather than one per figure.
    """
    order = F.struct("average_rating", "page", "pos")
    star = star_bucket("average_rating")
    return rated.groupBy("store_id").agg(
        F.count("*").alias("rated_products"),
        _decimal_mean("average_rating").alias("mean_rating"),
        F.min_by("id", order).alias("lowest_id"),
        F.max_by("id", order).alias("highest_id"),
        F.array(*[F.count_if(star == s) for s in range(1, 6)]).alias("star_counts"))
