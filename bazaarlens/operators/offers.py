"""What stores offer, tied to how buyers review those products and the service around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.operators.common import ranked_list, top_k_per_group
from bazaarlens.operators.listings import RATED_PRODUCTS_SQL
from bazaarlens.operators.seller_reviews import SELLER_REVIEW_FACTS_SQL
from bazaarlens.operators.sellers import PRODUCT_SLOTS_CTE
from bazaarlens.operators.words import TOP_WORDS, review_tokens, tokens_sql

# Star ratings of unhappy buyers.
LOW_RATES = (1, 2)

STORE_PRODUCT_REVIEW_REPORT_SQL = f"""
WITH {PRODUCT_SLOTS_CTE},
sold AS (SELECT DISTINCT store_id, product_id FROM store_offers),
judged AS (
    SELECT o.store_id, s.*,
           EXISTS (SELECT 1 FROM store_offers x WHERE x.store_id = o.store_id AND x.product_id = s.product_id
                   AND x.seller_name = s.seller_name) AS own
    FROM sold o JOIN product_slots s USING (product_id)),
figures AS (
    SELECT store_id, count(DISTINCT product_id) AS reviewed, count(*) FILTER (WHERE own) AS own_reviews,
           avg(rate) FILTER (WHERE own) AS own_rate,
           count(*) FILTER (WHERE NOT own AND seller_name IS NOT NULL) AS rival_reviews,
           avg(rate) FILTER (WHERE NOT own AND seller_name IS NOT NULL) AS rival_rate
    FROM judged GROUP BY store_id),
low AS (SELECT * FROM judged WHERE own AND rate IN {LOW_RATES}),
tokens AS ({tokens_sql('low', 'store_id, product_id, page, pos')}),
top AS (SELECT store_id, word, count(*) AS n FROM tokens GROUP BY store_id, word
        QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY n DESC, word) <= {TOP_WORDS}),
issues AS (SELECT store_id, list(word ORDER BY n DESC, word) AS words FROM top GROUP BY store_id)
SELECT s.store_id, count(*)::BIGINT AS products, coalesce(any_value(reviewed), 0)::BIGINT AS reviewed_products,
       coalesce(any_value(own_reviews), 0)::BIGINT AS own_reviews, any_value(own_rate)::DOUBLE AS own_rate,
       coalesce(any_value(rival_reviews), 0)::BIGINT AS rival_reviews, any_value(rival_rate)::DOUBLE AS rival_rate,
       coalesce(any_value(words), []::VARCHAR[]) AS issue_words
FROM sold s LEFT JOIN figures USING (store_id) LEFT JOIN issues USING (store_id)
GROUP BY s.store_id
"""

PRODUCT_SELLER_SATISFACTION_SQL = f"""
WITH facts AS ({SELLER_REVIEW_FACTS_SQL}),
rated AS ({RATED_PRODUCTS_SQL}),
listed AS (SELECT DISTINCT ON (store_id, id) store_id, id AS item_id, title, average_rating
           FROM rated ORDER BY store_id, id, page, pos),
votes AS (SELECT store_id, item_id, count(*) AS reviews, avg(seller_rate) AS s, avg(cargo_rate) AS c
          FROM facts JOIN seller_review_items USING (review_id) WHERE item_id IS NOT NULL GROUP BY ALL)
SELECT store_id, item_id, title, average_rating, reviews::BIGINT AS reviews,
       s::DOUBLE AS avg_seller_rate, c::DOUBLE AS avg_cargo_rate
FROM votes LEFT JOIN listed USING (store_id, item_id)
"""


def store_product_review_report(offers: DataFrame, slots: DataFrame) -> DataFrame:
    """Per store: products sold, reviews of its own sales and its rivals', and its issue words.

    A review belongs to the store's own sales when its seller is a name under
    which the store offers that product; other named sellers are rivals.
    Reviews are first counted per product and seller, and rivals are the
    product's total less the store's own, so no store is paired with reviews.
    """
    sold = offers.select("store_id", "product_id").distinct()
    names = (offers.where(F.col("seller_name").isNotNull())
                   .select("store_id", "product_id", "seller_name").distinct())
    by_seller = slots.groupBy("product_id", "seller_name").agg(
        F.count("*").alias("n"), F.count("rate").alias("rated"), F.sum("rate").alias("stars"))
    named = F.col("seller_name").isNotNull()
    by_product = by_seller.groupBy("product_id").agg(
        *[F.sum(F.when(named, F.col(c))).alias(f"all_{c}") for c in ("n", "rated", "stars")],
        F.lit(1).alias("reviewed"))
    own = (names.join(by_seller, ["product_id", "seller_name"]).groupBy("store_id", "product_id")
                .agg(*[F.sum(c).alias(f"own_{c}") for c in ("n", "rated", "stars")]))

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0))

    sums = (sold.join(by_product, "product_id", "left").join(own, ["store_id", "product_id"], "left")
                .groupBy("store_id")
                .agg(F.count("*").alias("products"), F.count("reviewed").alias("reviewed_products"),
                     *[total(f"{side}_{c}").alias(f"{side}_{c}")
                       for side in ("own", "all") for c in ("n", "rated", "stars")]))
    issues = ranked_list(_issue_words(names, slots), ["store_id"], "rank", "word", "issue_words")
    rival = {c: F.col(f"all_{c}") - F.col(f"own_{c}") for c in ("n", "rated", "stars")}
    return (sums.join(issues, "store_id", "left")
                .select("store_id", "products", "reviewed_products",
                        F.col("own_n").alias("own_reviews"),
                        F.try_divide(F.col("own_stars").cast("double"), F.col("own_rated")).alias("own_rate"),
                        rival["n"].alias("rival_reviews"),
                        F.try_divide(rival["stars"].cast("double"), rival["rated"]).alias("rival_rate"),
                        F.coalesce("issue_words", F.array().cast("array<string>")).alias("issue_words")))


def _issue_words(names: DataFrame, slots: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Each store's most frequent words in low-rated reviews of its own sales, ties by word."""
    low = slots.where(F.col("rate").isin(*LOW_RATES) & F.col("seller_name").isNotNull())
    counts = (review_tokens(low, carry=("seller_name",))
              .groupBy("product_id", "seller_name", "word").agg(F.count("*").alias("n")))
    per_store = (names.join(counts, ["product_id", "seller_name"])
                      .groupBy("store_id", "word").agg(F.sum("n").alias("n")))
    return top_k_per_group(per_store, ["store_id"], [F.col("n").desc(), F.col("word").asc()], k, spread_by=["word"])


def product_seller_satisfaction(facts: DataFrame, review_items: DataFrame, rated: DataFrame) -> DataFrame:
    """Per store and product: mean seller and shipping votes beside the product's own rating.

    ``review_items`` tells which product a seller review is about; reviews
    without one are left out.  A product listed at several slots shows its first
    listing, and one that is no longer listed keeps its votes without a title.
    """
    items = review_items.where(F.col("item_id").isNotNull()).select("review_id", "item_id")
    votes = (facts.select("store_id", "review_id", "seller_rate", "cargo_rate").join(items, "review_id")
                  .groupBy("store_id", "item_id")
                  .agg(F.count("*").alias("reviews"), F.avg("seller_rate").alias("avg_seller_rate"),
                       F.avg("cargo_rate").alias("avg_cargo_rate")))
    first = F.min_by(F.struct("title", "average_rating"), F.struct("page", "pos"))
    listed = rated.groupBy("store_id", F.col("id").alias("item_id")).agg(first.alias("_listed"))
    return (votes.join(listed, ["store_id", "item_id"], "left")
                 .select("store_id", "item_id", "_listed.title", "_listed.average_rating",
                         "reviews", "avg_seller_rate", "avg_cargo_rate"))
