from decimal import Decimal

from bazaarlens.operators import listings, seller_reviews
from helpers import LISTING_SCHEMA, SELLER_REVIEW_SCHEMA

# One store's listing, in feed order (page 0).  Made up for the tests.
LISTING = [(1, 10, 4.125), (2, 2, 4.496), (3, 1, 5.0), (4, None, None), (5, 7, 2.675), (6, 3, 0.9), (7, 40, 1.5)]


def _listing(spark):
    rows = []
    for pos, (pid, total, avg) in enumerate(LISTING):
        rating = None if total is None else (total, avg)
        rows.append(("s1", 0, pos, pid, "Marka", f"Ürün {pid}", f"/urun-p-{pid}", (10.0 * pid,), rating))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def test_rated_products_round_and_filter(spark):
    rated = listings.rated_products(_listing(spark), base_url="https://shop.example")
    got = sorted((r.id, r.average_rating, r.link) for r in rated.collect())
    assert got == [(1, Decimal("4.12"), "https://shop.example/urun-p-1"),
                   (2, Decimal("4.50"), "https://shop.example/urun-p-2"),
                   (5, Decimal("2.67"), "https://shop.example/urun-p-5"),
                   (6, Decimal("0.90"), "https://shop.example/urun-p-6"),
                   (7, Decimal("1.50"), "https://shop.example/urun-p-7")]


def test_store_figures(spark):
    rated = listings.rated_products(_listing(spark))
    mean = listings.store_mean_rating(rated).first()
    assert mean.rated_products == 5 and abs(mean.mean_rating - 2.738) < 1e-12
    hist = sorted((r.star, r.product_count, r.pct, r.pct_label)
                  for r in listings.store_star_histogram(rated).collect())
    assert hist == [(1, 0, 0.0, "(0.0%)"), (2, 1, 20.0, "(20.0%)"), (3, 1, 20.0, "(20.0%)"),
                    (4, 1, 20.0, "(20.0%)"), (5, 1, 20.0, "(20.0%)")]
    ranked = listings.products_by_rating(rated).orderBy("rank").collect()
    assert [r.id for r in ranked] == [6, 7, 5, 1, 2]
    assert listings.lowest_rated_product(rated).first().id == 6
    assert listings.highest_rated_product(rated).first().id == 2
    assert listings.highest_rated_product_compat(rated, limit=3).first().id == 5
    assert listings.highest_rated_product_compat(rated).first().id == 2
    capped = listings.products_by_rating(rated, limit=3).orderBy("rank").collect()
    assert [r.id for r in capped] == [6, 7, 5]


def test_ties_go_to_feed_order(spark):
    rows = [("s1", 0, 0, 1, "B", "t", "/a", None, (5, 4.0)), ("s1", 0, 1, 2, "B", "t", "/b", None, (5, 4.0)),
            ("s1", 1, 0, 3, "b", "t", "/c", None, (5, 4.001))]
    rated = listings.rated_products(spark.createDataFrame(rows, LISTING_SCHEMA))
    assert listings.lowest_rated_product(rated).first().id == 1
    assert listings.highest_rated_product(rated).first().id == 3
    brands = sorted((r.brand, r.rated_products) for r in listings.store_brand_ratings(rated).collect())
    assert brands == [("B", 2), ("b", 1)]
    median = listings.approx_store_rating_median(rated).first()
    assert median.n == 3 and median.est_median == 4.0


def _seller_reviews(spark):
    # Made-up seller reviews; the name column stands for personal data the jobs drop.
    rows = [
        (1, "s1", 0, 0, 1677965400000, [("SELLER", (5,)), ("CARGO", (3,))], "iyi", "A*** B***"),
        (2, "s1", 0, 1, 1679745600000, [("CARGO", (2,)), ("CARGO", (4,))], "geç", "C*** D***"),
        (3, "s1", 0, 2, 1672522200000, [], "", "E*** F***"),
        (4, "s1", 0, 3, None, None, None, None),
    ]
    return spark.createDataFrame(rows, SELLER_REVIEW_SCHEMA)


def test_seller_review_facts(spark):
    facts = seller_reviews.seller_review_facts(_seller_reviews(spark))
    assert "user_full_name" not in facts.columns
    got = [(r.date_text, r.month_name, r.weekday_name, r.seller_rate, r.cargo_rate)
           for r in facts.orderBy("pos").collect()]
    assert got == [("05/03/2023", "Mart", "Pazar", 5, 3), ("25/03/2023", "Mart", "Cumartesi", None, 2),
                   ("01/01/2023", "Ocak", "Pazar", None, None), (None, None, None, None, None)]


def test_seller_calendar_counts(spark):
    facts = seller_reviews.seller_review_facts(_seller_reviews(spark))
    months = sorted((r.month, r.month_name, r.review_count)
                    for r in seller_reviews.seller_reviews_by_month(facts).collect())
    assert months == [(1, "Ocak", 1), (3, "Mart", 2)]
    days = sorted((r.weekday, r.weekday_name, r.review_count)
                  for r in seller_reviews.seller_reviews_by_weekday(facts).collect())
    assert days == [(5, "Cumartesi", 1), (6, "Pazar", 2)]
    compat = sorted((r.weekday, r.weekday_name, r.review_count)
                    for r in seller_reviews.seller_reviews_by_weekday(facts, compat=True).collect())
    assert compat == [(2, "Çarşamba", 1), (5, "Cumartesi", 1), (6, "Pazar", 1)]
    votes = seller_reviews.store_vote_averages(facts).first()
    assert (votes.reviews, votes.seller_votes, votes.avg_seller_rate, votes.cargo_votes,
            votes.avg_cargo_rate) == (4, 1, 5.0, 2, 2.5)
